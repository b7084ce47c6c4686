"""Reports on baseline predictors, which need no training and serve as ensemble benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.operators import baselines, evaluation
from starcast.operators.ordering import assign_round_robin_folds
from starcast.queries.workspace import DEFAULT_OPTIONS, Options, Workspace
from starcast.settings import EnsembleSettings

# Fallback for the published average rating when a profile is missing.
DEFAULT_STARS = 3.5
FOLDS = EnsembleSettings.members


def rating_matrix_stats(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return rating count, distinct pairs and mean stars per user, per business and overall."""
    return baselines.rating_matrix_stats(Workspace(spark, sf_dir, options).ratings())


def baseline_holdout_rmse(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return holdout errors for the global mean, user mean, business mean and additive models."""
    workspace = Workspace(spark, sf_dir, options)
    scored = baselines.MeanModel.fit(workspace.ratings()).predict(
        workspace.labelled_holdout()
    )
    model_names = ("global_mean", "user_mean", "business_mean", "additive")
    return evaluation.model_errors(scored, {name: col(name) for name in model_names})


def baseline_fold_metrics(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return training and validation errors of the mean predictors on round-robin folds."""
    ratings = Workspace(spark, sf_dir, options).ratings()
    return baselines.mean_fold_metrics(assign_round_robin_folds(ratings, FOLDS), FOLDS)


def _holdout_with_published_stars(data: Workspace, default: float | None) -> DataFrame:
    return baselines.with_published_stars(
        data.labelled_holdout(), data.users(), data.businesses(), default
    )


def baseline_blend_sweep(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the holdout error for weighted blends of the published user and business averages."""
    scored = _holdout_with_published_stars(Workspace(spark, sf_dir, options), None)
    return evaluation.blend_sweep(scored, "user_stars", "business_stars")


def error_histogram(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return a five-bucket histogram of holdout errors for the published business average."""
    scored = _holdout_with_published_stars(
        Workspace(spark, sf_dir, options), DEFAULT_STARS
    )
    return evaluation.error_histogram(
        scored.withColumnRenamed("business_stars", "prediction")
    )


def rmse_confidence_interval(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare holdout RMSE of the published user and business averages with a paired bootstrap."""
    predictors = {"user": col("user_stars"), "business": col("business_stars")}
    scored = _holdout_with_published_stars(
        Workspace(spark, sf_dir, options), DEFAULT_STARS
    )
    return evaluation.bootstrap_rmse(scored, predictors)
