"""Inference jobs that use saved models for scoring, validation and recommendation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starcast.cluster import run_concurrently
from starcast.functions.literals import double_sql
from starcast.operators.ensemble import Ensemble
from starcast.operators.evaluation import mean_stars, validation_report
from starcast.operators.features import FeatureTable, feature_array, user_table
from starcast.operators.ordering import append_rows
from starcast.operators.recommendation import recommend_top_businesses
from starcast.schemas import PAIR_KEY
from starcast.sources.inputs import DataFolder, read_labelled_pairs, read_pairs
from starcast.sources.model_store import ModelFolder, load_factor_model
from starcast.sources.predictions import write_predictions
from starcast.sources.tables import StoredTable


def load_for_scoring(
    data: DataFolder, model_dir: str, as_of: date | None = None
) -> tuple[Ensemble, FeatureTable]:
    """Load the current ensemble and recompute user features from the data folder's profiles."""
    ensemble, users = run_concurrently(
        data.spark,
        ModelFolder(data.spark, model_dir).current().load,
        lambda: user_table(data.users(), as_of),
    )
    return ensemble, users


def score(
    data: DataFolder,
    pairs_path: str,
    output_path: str,
    model_dir: str,
    as_of: date | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Score every user-business pair in a file and write the predictions as CSV.

    Returns the scored pairs, including the mean factor model and tree model predictions.
    """
    ensemble, users = load_for_scoring(data, model_dir, as_of)
    scored = ensemble.score(read_pairs(data.spark, pairs_path), users)
    output_df = scored.select(
        "line_no", *PAIR_KEY, "factor_mean", "tree_mean", "prediction"
    )
    return write_predictions(output_df, output_path, single_file)


def validate(
    data: DataFolder, labelled_path: str, model_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the ensemble's error metrics and error distribution on a file of labelled pairs."""
    ensemble, users = load_for_scoring(data, model_dir, as_of)
    labelled = read_labelled_pairs(data.spark, labelled_path).filter(
        "stars IS NOT NULL"
    )
    return validation_report(
        ensemble.score(labelled, users), baseline=mean_stars(data.ratings())
    )


def rescore_with_delivery(
    ensemble: Ensemble,
    pairs: DataFrame,
    profiles: DataFrame,
    delivered: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Score pairs before and after applying the delivered user profiles.

    The saved models and business features are used unchanged. Adds ``user_source`` (``delivered``,
    ``loaded`` or ``none``), the ``average_stars`` used for the new prediction,
    ``prediction_before`` and ``prediction_after``.
    """
    users_before, users_after = run_concurrently(
        pairs.sparkSession,
        lambda: user_table(profiles, as_of),
        lambda: user_table(append_rows(profiles, delivered), as_of),
    )
    delivered_ids = delivered.selectExpr(
        "user_id", "'delivered' AS user_source"
    ).distinct()
    updated_features = users_after.rows.select(
        "user_id",
        col("average_stars").alias("_average_stars"),
        feature_array(users_after.names).alias("_fresh"),
    )
    scored = ensemble.score(pairs, users_before, updated_features, delivered_ids)
    scored = scored.withColumnRenamed("prediction", "prediction_before")
    fallback_stars_sql = double_sql(users_after.means["average_stars"])
    return ensemble.rescore(scored, users_after.or_means("_fresh")).selectExpr(
        *pairs.columns,
        "IF(_fresh IS NULL, 'none', coalesce(user_source, 'loaded')) AS user_source",
        f"coalesce(_average_stars, {fallback_stars_sql}) AS average_stars",
        "prediction_before",
        "prediction AS prediction_after",
    )


def recommend(
    ratings: DataFrame, model_path: str, output_path: str, k: int = 10
) -> StoredTable:
    """Write each user's top ``k`` unrated businesses to a table, ranked by a saved factor model."""
    spark = ratings.sparkSession
    table = StoredTable(spark, output_path)
    table.replace(
        recommend_top_businesses(load_factor_model(spark, model_path), ratings, k)
    )
    return table
