"""Training jobs that build features, fit ensemble members and save them with their metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starcast.cluster import (
    in_background,
    map_concurrently,
    run_concurrently,
    choose_concurrency,
)
from starcast.operators.boosting import TreeRequest
from starcast.operators.ensemble import EnsembleMember
from starcast.operators.evaluation import fold_metrics_and_sweep
from starcast.operators.factor_fit import FitRequest, fit_factor_models
from starcast.operators.factor_model import FactorModelSet
from starcast.operators.features import FeatureTable, build_design_matrix, user_table
from starcast.operators.ordering import assign_folds, fingerprint
from starcast.operators.trees import TreeTrainer
from starcast.settings import EnsembleSettings, TreeSettings
from starcast.sources.feature_store import FeatureStore
from starcast.sources.inputs import DataFolder, TrainingData
from starcast.sources.model_store import ModelFolder, ModelVersion, SavedTreeModel
from starcast.sources.tables import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """Result of a training run.

    ``fitted`` holds the members fitted by this run, as they were before saving. If the run fitted
    every member, ``bank`` holds their factor models as a single ``FactorModelSet``.
    """

    version: ModelVersion
    folded_ratings: DataFrame
    users: FeatureTable
    fitted: dict[int, EnsembleMember]
    bank: FactorModelSet | None = None


def _load_feature_tables(
    version: ModelVersion, data: TrainingData, store: Callable[[], FeatureStore] | None
) -> list[FeatureTable]:
    """Return the user and business feature tables, creating the feature store if it is missing."""

    def load_business_features() -> FeatureTable:
        path = version.features_path
        if not VersionedFolder(version.spark, path).exists():
            if store:
                store().copy_to(path)
            else:
                FeatureStore.build(data.businesses, path, version.settings.embedding)
        return version.feature_store().feature_table()

    build_user_features = partial(user_table, data.users, version.as_of)
    return run_concurrently(version.spark, build_user_features, load_business_features)


def _fit_members(
    version: ModelVersion,
    folded_ratings: DataFrame,
    features_future: Future,
    member_ids: list[int],
) -> tuple[dict[int, EnsembleMember], FactorModelSet | None]:
    """Fit all tree models in one job and all factor models in another, then save each member."""
    spark, settings = version.spark, version.settings
    requests = [
        FitRequest(settings.factor, held_out_fold=member_id) for member_id in member_ids
    ]
    n_ratings = folded_ratings.count()
    if n_ratings < 2:
        raise ValueError(
            "training needs at least two ratings, since each member omits a fold"
        )

    def fit_trees() -> list[GBTRegressionModel]:
        trainer = TreeTrainer(
            build_design_matrix(folded_ratings, *features_future.result()), n_ratings
        )
        return trainer.fit_all(
            [TreeRequest(settings.tree, member_id) for member_id in member_ids]
        )

    fit_tasks = fit_trees, partial(fit_factor_models, folded_ratings, requests)
    workers = choose_concurrency(spark, n_ratings)
    trees, factors = map_concurrently(spark, lambda fit: fit(), fit_tasks, workers)
    members = dict(zip(member_ids, map(EnsembleMember, trees, factors.models())))

    def save_member(member_id: int) -> None:
        version.save_member(member_id, members[member_id])
        log.info("saved member %d of %s", member_id, version.path)

    map_concurrently(spark, save_member, member_ids)
    return members, factors.bank() if len(member_ids) == settings.members else None


def fit_ensemble(
    data: TrainingData,
    model_dir: str,
    settings: EnsembleSettings = EnsembleSettings(),
    as_of: date | None = None,
    resume: bool = True,
    only_members: Collection[int] | None = None,
    store: Callable[[], FeatureStore] | None = None,
) -> TrainingRun:
    """Fit and save an ensemble as a version under ``model_dir``.

    With ``resume``, an earlier run with the same inputs and settings is resumed, reusing its
    features, as-of date and completed members. Otherwise a new version is created, with ``as_of``
    defaulting to today. ``only_members`` restricts which members this call fits, so a long run can
    be split across jobs. The version is committed, and used for scoring, once its last member is
    saved. ``store`` can supply a feature store built from the same profiles and settings, which is
    copied instead of rebuilt.
    """
    spark = data.ratings.sparkSession
    folder = ModelFolder(spark, model_dir)
    fingerprints = dict(
        zip(vars(data), map_concurrently(spark, fingerprint, vars(data).values()))
    )
    version = folder.resumable(settings, as_of, fingerprints) if resume else None
    version = version or folder.begin(settings, as_of or date.today(), fingerprints)

    missing_ids = version.missing_members()
    ids_to_fit = [
        member_id
        for member_id in missing_ids
        if only_members is None or member_id in only_members
    ]
    log.info("fitting members %s of %s", ids_to_fit, version.path)
    # Features use all profiles and are independent of the folds. Only tree fitting blocks on them.
    with in_background(
        spark, partial(_load_feature_tables, version, data, store)
    ) as features_future:
        folded_ratings = assign_folds(data.ratings, settings.members, settings.seed)
        fitted, factor_models = (
            _fit_members(version, folded_ratings, features_future, ids_to_fit)
            if ids_to_fit
            else ({}, None)
        )
        users, _ = features_future.result()
    if ids_to_fit == missing_ids:
        version.gather_factors(factor_models)
        folder.versions.commit(version.path)
    return TrainingRun(version, folded_ratings, users, fitted, factor_models)


def write_reports(run: TrainingRun) -> None:
    """Score the ratings with the reloaded members and save ``fold_metrics`` and ``blend_sweep``."""
    version = run.version
    scored = version.load().score(run.folded_ratings, run.users)
    reports = fold_metrics_and_sweep(
        scored, version.settings.members, "factor_mean", "tree_mean"
    )
    for name, report_df in zip(("fold_metrics", "blend_sweep"), reports):
        version.report(name).replace(report_df)


def train(
    data: DataFolder,
    model_dir: str,
    settings: EnsembleSettings = EnsembleSettings(),
    as_of: date | None = None,
    resume: bool = True,
    store: Callable[[], FeatureStore] | None = None,
) -> TrainingRun:
    """Read the data folder, fit and save the ensemble, and write its evaluation reports."""
    run = fit_ensemble(
        data.training_data(), model_dir, settings, as_of, resume, store=store
    )
    write_reports(run)
    return run


def train_tree_model(
    data: DataFolder,
    store: FeatureStore,
    path: str,
    settings: TreeSettings = TreeSettings(),
    as_of: date | None = None,
) -> SavedTreeModel:
    """Fit a single gradient-boosted tree model on all ratings and save it to ``path``."""
    ratings = data.ratings()
    businesses = store.feature_table()
    design_matrix = build_design_matrix(
        ratings, user_table(data.users(), as_of), businesses
    )
    n_ratings = ratings.count()
    model = TreeTrainer(design_matrix, n_ratings).fit(settings)
    return SavedTreeModel.save(model, settings, n_ratings, businesses, path)


def member_summary(run: TrainingRun) -> DataFrame:
    """Return each member's RMSE on its held-out fold and whether ``run`` reused the member."""
    validation_metrics = (
        run.version.report("fold_metrics").read().filter("split = 'validation'")
    )
    is_reused = ~col("member").isin(list(run.fitted))
    return validation_metrics.groupBy("member", is_reused.alias("reused")).agg(
        F.max("n").alias("n_validation"),
        expr("max(rmse) FILTER (WHERE family = 'tree') AS tree_rmse"),
        expr("max(rmse) FILTER (WHERE family = 'factor') AS factor_rmse"),
    )
