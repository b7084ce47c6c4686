"""Options for the built-in reports, and the model cache they share."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starcast.cluster import (
    in_background,
    run_concurrently,
    scratch_scope,
    get_shared_folder,
)
from starcast.operators.ensemble import Ensemble
from starcast.operators.factor_fit import fit_factors
from starcast.operators.features import FeatureTable, build_design_matrix, user_table
from starcast.operators.tuning import FACTOR_GRID, TREE_GRID
from starcast.plans.score import load_for_scoring
from starcast.plans.train import fit_ensemble, train_tree_model
from starcast.settings import EnsembleSettings
from starcast.sources import files
from starcast.sources.feature_store import FeatureStore
from starcast.sources.inputs import DataFolder, Layout
from starcast.sources.model_store import SavedTreeModel, save_factor_model
from starcast.sources.tables import VersionedFolder

_TRAINING_INPUTS = ("ratings", "user_profiles", "business_profiles")


@dataclass(frozen=True)
class Options:
    """Report options, defaulting to the production settings and full hyperparameter grids.

    ``model_dir`` points to a saved ensemble to report on. If it is unset, a new ensemble is
    trained, with ``member_trees`` optionally overriding the number of trees per member. Tenure is
    computed up to the fixed ``as_of`` date so that reports are reproducible.
    """

    settings: EnsembleSettings = EnsembleSettings()
    member_trees: int | None = None
    tree_grid: Mapping[str, Sequence] = field(default_factory=TREE_GRID.copy)
    factor_grid: Mapping[str, Sequence] = field(default_factory=FACTOR_GRID.copy)
    model_dir: str | None = None
    as_of: date = date(2020, 1, 1)
    layout: Layout = field(default_factory=Layout)


DEFAULT_OPTIONS = Options()


class Workspace(DataFolder):
    """A data folder read in non-strict mode, with a per-application cache of fitted models.

    Models are fitted and saved on first use, then reused by later reports. The cache key includes
    the model settings and the size and modification time of the inputs, so changing either the
    settings or the data invalidates the cached model.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Options = DEFAULT_OPTIONS
    ):
        super().__init__(spark, path, options.layout, strict=False)
        self._options = options
        self._settings = options.settings

    def _folder_for(self, kind: str, inputs: Sequence[str], *settings) -> str:
        signatures = [
            (path, files.get_signature(self.spark, path))
            for path in map(self.locate, inputs)
        ]
        digest = hashlib.sha256(
            repr((signatures, self.layout, settings)).encode()
        ).hexdigest()[:16]
        return f"{get_shared_folder(self.spark)}/{kind}-{digest}"

    def _is_missing(self, path: str) -> bool:
        return not VersionedFolder(self.spark, path).exists()

    @property
    def ensemble_settings(self) -> EnsembleSettings:
        """Ensemble training settings, with the ``member_trees`` override applied."""
        n_trees = self._options.member_trees or self._settings.tree.trees
        return replace(self._settings, tree=replace(self._settings.tree, trees=n_trees))

    @property
    def store_path(self) -> str:
        """Cache path of the business feature store."""
        return self._folder_for(
            "features", ["business_profiles"], self._settings.embedding
        )

    @property
    def factors_path(self) -> str:
        """Cache path of the factor model trained on all ratings."""
        return self._folder_for("factors", ["ratings"], self._settings.factor)

    @property
    def trees_path(self) -> str:
        """Cache path of the tree model trained on all ratings."""
        return self._folder_for(
            "trees", _TRAINING_INPUTS, self._settings, self._options.as_of
        )

    @property
    def ensemble_path(self) -> str:
        """Cache path of the ensemble trained by this workspace."""
        settings = self.ensemble_settings, self._options.as_of
        return self._folder_for("ensemble", _TRAINING_INPUTS, *settings)

    def saved_store(self) -> FeatureStore:
        """Return the business feature store, building it if it is not cached."""
        path = self.store_path
        if self._is_missing(path):
            return FeatureStore.build(self.businesses(), path, self._settings.embedding)
        return FeatureStore(self.spark, path)

    def saved_factors(self) -> str:
        """Return ``factors_path``, fitting and saving the model if it is not cached."""
        path = self.factors_path
        if self._is_missing(path):
            save_factor_model(fit_factors(self.ratings(), self._settings.factor), path)
        return path

    def saved_trees(self) -> SavedTreeModel:
        """Return the tree model at ``trees_path``, training it if it is not cached."""
        path, as_of = self.trees_path, self._options.as_of
        if self._is_missing(path):
            return train_tree_model(
                self, self.saved_store(), path, self._settings.tree, as_of
            )
        return SavedTreeModel(self.spark, path)

    def saved_ensemble(self, store: Callable[[], FeatureStore] | None = None) -> str:
        """Return ``model_dir`` if set, else ``ensemble_path``, training the ensemble if needed."""
        if self._options.model_dir:
            return self._options.model_dir
        path = self.ensemble_path
        as_of = self._options.as_of
        if self._is_missing(path):
            with scratch_scope():
                kwargs = {"store": store} if store else {}
                fit_ensemble(
                    self.training_data(), path, self.ensemble_settings, as_of, **kwargs
                )
        return path

    def saved_trees_and_ensemble(self) -> tuple[SavedTreeModel, str]:
        """Run ``saved_trees`` and ``saved_ensemble`` concurrently, sharing one feature store."""
        with (
            in_background(self.spark, self.saved_store) as store_future,
            in_background(
                self.spark, lambda: self.saved_ensemble(store_future.result)
            ) as ensemble_future,
        ):
            store_future.result()
            return self.saved_trees(), ensemble_future.result()

    def scorer(self) -> tuple[Ensemble, FeatureTable]:
        """Load the saved ensemble and return it with freshly computed user features."""
        return load_for_scoring(self, self.saved_ensemble(), self._options.as_of)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Score ``pairs`` with the saved ensemble."""
        ensemble, user_features = self.scorer()
        return ensemble.score(pairs, user_features)

    def feature_tables(self) -> list[FeatureTable]:
        """Return the user and business feature tables."""
        return run_concurrently(
            self.spark,
            lambda: user_table(self.users(), self._options.as_of),
            lambda: self.saved_store().feature_table(),
        )

    def designs(self, *pairs: DataFrame) -> list[DataFrame]:
        """Return each DataFrame in ``pairs`` with a ``features`` column added."""
        tables = self.feature_tables()
        return [
            build_design_matrix(df, *tables).select(*df.columns, "features")
            for df in pairs
        ]
