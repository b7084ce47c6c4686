"""Reports that upsert the data folder's incremental delivery into tables and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.cluster import new_scratch_path
from starcast.operators import merging
from starcast.plans import upsert
from starcast.queries.workspace import DEFAULT_OPTIONS, Options, Workspace
from starcast.schemas import EMBEDDED_TEXT_COLUMNS
from starcast.sources.feature_store import FeatureStore
from starcast.sources.tables import BatchTable, KeyedTable


def _create_keyed_table(rows: DataFrame, key: str) -> KeyedTable:
    table = KeyedTable(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "profiles"), key
    )
    table.initialise(rows)
    return table


def upsert_user_profiles(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Upsert delivered user profiles and return the current profiles with their merge actions."""
    workspace = Workspace(spark, sf_dir, options)
    table = _create_keyed_table(merging.current_users(workspace.users()), "user_id")
    upsert.upsert_users(
        table, workspace.locate("user_lines"), workspace.layout.json_keys
    )
    return merging.get_actions_since(table.read())


def upsert_business_features(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the business features after the upsert, flagging missing or stale embeddings."""
    workspace = Workspace(spark, sf_dir, options)
    table = _create_keyed_table(
        merging.current_businesses(workspace.businesses()), "business_id"
    )
    upsert.upsert_businesses(
        table, workspace.locate("business_lines"), workspace.layout.json_keys
    )
    return merging.get_actions_since(table.read()).drop(*EMBEDDED_TEXT_COLUMNS)


def refresh_business_store(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the feature store rows after upserting and embedding new and changed businesses."""
    workspace = Workspace(spark, sf_dir, options)
    store = FeatureStore.build(
        workspace.businesses(),
        new_scratch_path(spark, "features"),
        options.settings.embedding,
    )
    upsert.upsert_businesses(
        store.businesses, workspace.locate("business_lines"), workspace.layout.json_keys
    )
    upsert.refresh_embeddings(store)
    return merging.get_actions_since(store.businesses.read()).drop(
        *EMBEDDED_TEXT_COLUMNS
    )


def merge_ratings(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Merge delivered ratings and return the latest and previous rating per user-business pair."""
    workspace = Workspace(spark, sf_dir, options)
    table = BatchTable(spark, new_scratch_path(spark, "ratings"))
    table.initialise(merging.build_rating_log(workspace.ratings()))
    upsert.upsert_ratings(table, workspace.locate("rating_lines"))
    return merging.get_latest_ratings(table.read())
