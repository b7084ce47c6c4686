"""Persistence for tree models, factor models and ensembles.

An ensemble's directory contains numbered versions, one per training run:

    v00000001/
        run.json       settings, as-of date and input fingerprints
        features/      the business feature store
        members/0/ ... each member's tree and factor model, committed as it finishes
        factors/       all members' factor terms combined into one table, for scoring
        reports/       fold metrics and the blend sweep
        _COMMITTED     written once all members are saved; scoring ignores the version until then
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from starcast.operators.ensemble import Ensemble, EnsembleMember
from starcast.operators.factor_model import FactorModelSet, FactorModel
from starcast.operators.features import FeatureTable
from starcast.operators.forest import Forest
from starcast.settings import EnsembleSettings, TreeSettings
from starcast.sources import files
from starcast.sources.feature_store import FeatureStore
from starcast.sources.tables import (
    StoredTable,
    VersionedFolder,
    read_parquet,
    write_parquet,
)

# The subset of Spark ML's saved tree schema that this module reads.
_SAVED_NODES_SCHEMA = (
    "treeID INT, nodeData STRUCT<id: INT, prediction: DOUBLE, rawCount: BIGINT, gain: DOUBLE, "
    "leftChild: INT, rightChild: INT, "
    "split: STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>>>"
)


def save_trees(spark: SparkSession, model: GBTRegressionModel, folder: str) -> None:
    """Save a GBT model and its tree weights to a new directory that Spark ML can also load."""
    model.write().session(spark).save(folder)
    files.write_json(spark, f"{folder}/weights.json", list(model.treeWeights))


def load_tree_nodes(spark: SparkSession, folders: Sequence[str]) -> list[pd.DataFrame]:
    """Load each saved GBT model as a pandas DataFrame of nodes, sorted by tree and node ID.

    The nodes are collected to the driver; their count is bounded by the tree settings.
    """
    node_dfs = (
        spark.read.schema(_SAVED_NODES_SCHEMA)
        .parquet(f"{folder}/data")
        .selectExpr("*", f"{model_index} AS model")
        for model_index, folder in enumerate(folders)
    )
    nodes_df = reduce(DataFrame.union, node_dfs).selectExpr(
        "model",
        "treeID AS tree",
        "nodeData.id AS node",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        "nodeData.prediction AS value",
        "nodeData.gain * nodeData.rawCount AS gain",
    )
    sorted_pdf = nodes_df.toArrow().to_pandas().sort_values(["model", "tree", "node"])
    return [
        pdf.assign(
            weight=np.take(
                files.read_json(spark, f"{folders[model_index]}/weights.json"),
                pdf["tree"],
            )
        ).drop(columns="model")
        for model_index, pdf in sorted_pdf.groupby("model")
    ]


class SavedTreeModel:
    """A GBT model saved at ``path``, with its settings and the business features used in training."""

    MANIFEST = "trees.json"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, path).current()
        manifest = files.read_json(spark, f"{self._folder}/{self.MANIFEST}")
        self.settings = TreeSettings(**manifest["settings"])
        self.n_train = manifest["n_train"]
        businesses_df = read_parquet(spark, f"{self._folder}/businesses")
        self.businesses = FeatureTable(
            "business", businesses_df, manifest["business_means"]
        )

    @classmethod
    def save(
        cls,
        model: GBTRegressionModel,
        settings: TreeSettings,
        n_train: int,
        businesses: FeatureTable,
        path: str,
    ) -> SavedTreeModel:
        """Save a model trained on ``n_train`` ratings as the latest version at ``path``."""
        spark = businesses.rows.sparkSession
        manifest = {
            "settings": asdict(settings),
            "n_train": n_train,
            "business_means": businesses.means,
        }
        with VersionedFolder(spark, path).new_version() as folder:
            save_trees(spark, model, f"{folder}/tree")
            write_parquet(businesses.rows, f"{folder}/businesses")
            files.write_json(spark, f"{folder}/{cls.MANIFEST}", manifest)
        return cls(spark, path)

    def nodes(self) -> pd.DataFrame:
        """Return one row per tree node."""
        return load_tree_nodes(self._spark, [f"{self._folder}/tree"])[0]

    def load(self) -> GBTRegressionModel:
        """Load the Spark ML model."""
        return (
            GBTRegressionModel.read().session(self._spark).load(f"{self._folder}/tree")
        )


def save_factor_model(model: FactorModel, path: str) -> None:
    """Save a factor model as the latest version at ``path``."""
    table = StoredTable(model.terms.sparkSession, path)
    table.replace(model.terms, global_mean=model.global_mean, n_factors=model.n_factors)


def load_factor_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the latest factor model saved at ``path``."""
    terms_df, metadata = StoredTable(spark, path).read_with_notes()
    return FactorModel(metadata["global_mean"], metadata["n_factors"], terms_df)


def save_factor_bank(model_set: FactorModelSet, path: str) -> None:
    """Save a set of factor models in the scoring format, regardless of where they were fitted."""
    table = StoredTable(model_set.rows.sparkSession, path)
    table.replace(
        model_set.rows,
        global_means=model_set.global_means,
        n_factors=model_set.n_factors,
    )


def load_factor_bank(spark: SparkSession, path: str) -> FactorModelSet:
    """Load the latest set of factor models saved at ``path``."""
    factors_df, metadata = StoredTable(spark, path).read_with_notes()
    return FactorModelSet(metadata["global_means"], metadata["n_factors"], factors_df)


class ModelVersion:
    """The artifact directory of a single training run, which may be incomplete."""

    MANIFEST = "run.json"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.features_path = f"{path}/features"
        self._bank_path = f"{path}/factors"
        manifest = files.read_json(spark, f"{path}/{self.MANIFEST}")
        self.settings = EnsembleSettings.from_dict(manifest["settings"])
        self.as_of = date.fromisoformat(manifest["as_of"])
        self.fingerprints = manifest["fingerprints"]

    def _member_folder(self, member_index: int) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/members/{member_index}")

    def missing_members(self) -> list[int]:
        """Return the indices of members that are missing or only partially written."""
        return [
            i
            for i in range(self.settings.members)
            if not self._member_folder(i).exists()
        ]

    def _finished_members(self) -> list[str]:
        return [self._member_folder(i).current() for i in range(self.settings.members)]

    def save_member(self, member_index: int, member: EnsembleMember) -> None:
        """Save a member's tree and factor models atomically."""
        with self._member_folder(member_index).new_version() as folder:
            save_trees(self.spark, member.tree, f"{folder}/tree")
            save_factor_model(member.factors, f"{folder}/factors")

    def factor_models(self) -> list[FactorModel]:
        """Load each member's factor model."""
        return [
            load_factor_model(self.spark, f"{m}/factors")
            for m in self._finished_members()
        ]

    def gather_factors(self, fitted_models: FactorModelSet | None = None) -> None:
        """Save all members' factor terms as one table, so scoring does not have to combine them.

        Does nothing if the table exists. The terms are read from the saved members, unless a single
        run fitted all of them and passes them as ``fitted_models``.
        """
        if not StoredTable(self.spark, self._bank_path).exists():
            model_set = fitted_models or FactorModelSet.of(self.factor_models())
            save_factor_bank(model_set.in_single_precision(), self._bank_path)

    def feature_store(self) -> FeatureStore:
        """Return the business feature store saved by this run."""
        return FeatureStore(self.spark, self.features_path)

    def tree_nodes(self) -> list[pd.DataFrame]:
        """Load each member's tree nodes."""
        return load_tree_nodes(
            self.spark, [f"{m}/tree" for m in self._finished_members()]
        )

    def load(self) -> Ensemble:
        """Load the ensemble, including the saved business features and all members."""
        forest = Forest.of(self.tree_nodes())
        factors = load_factor_bank(self.spark, self._bank_path)
        return Ensemble(
            self.settings, self.feature_store().feature_table(), forest, factors
        )

    def report(self, name: str) -> StoredTable:
        """Return this run's report table with the given name."""
        return StoredTable(self.spark, f"{self.path}/reports/{name}")


class ModelFolder:
    """A directory of versioned training runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)

    def current(self) -> ModelVersion:
        """Return the latest committed run, which is the one used for scoring."""
        return ModelVersion(self.spark, self.versions.current())

    def begin(
        self, settings: EnsembleSettings, as_of: date, fingerprints: dict
    ) -> ModelVersion:
        """Start a new run and write its manifest."""
        path = self.versions.begin()
        manifest = {
            "settings": asdict(settings),
            "as_of": as_of.isoformat(),
            "fingerprints": fingerprints,
        }
        files.write_json(self.spark, f"{path}/{ModelVersion.MANIFEST}", manifest)
        return ModelVersion(self.spark, path)

    def resumable(
        self, settings: EnsembleSettings, as_of: date | None, fingerprints: dict
    ) -> ModelVersion | None:
        """Return the latest run if it saved its features and its settings and inputs match."""
        version_paths = self.versions.started()
        if (
            not version_paths
            or not VersionedFolder(self.spark, f"{version_paths[-1]}/features").exists()
        ):
            return None
        run = ModelVersion(self.spark, version_paths[-1])
        is_match = (run.settings, run.fingerprints) == (settings, fingerprints)
        return run if is_match and as_of in (None, run.as_of) else None
