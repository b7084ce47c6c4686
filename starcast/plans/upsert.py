"""Incremental updates to stored tables and models between training runs.

Each delivery adds a table version containing only its own rows, so an interrupted job leaves the
previous table readable. Every job is idempotent for a given delivery. Rejected lines are not
applied; they are quarantined in ``last_delivery`` next to the table's versions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starcast.cluster import materialize
from starcast.operators import merging
from starcast.operators.fold_in import fold_in_users
from starcast.operators.lookup import prune_dimension
from starcast.operators.ordering import fingerprint
from starcast.plans.ingest import ingest_businesses, ingest_ratings, ingest_users
from starcast.settings import FactorSettings
from starcast.sources.feature_store import FeatureStore
from starcast.sources.lines import has_sender_line_numbers
from starcast.sources.model_store import load_factor_model, save_factor_model
from starcast.sources.tables import BatchTable, KeyedTable


def _delivery_folder(table: BatchTable) -> str:
    return f"{table.versions.path}/last_delivery"


def upsert_users(
    table: KeyedTable, source: str, json_keys: Mapping[str, str] | None = None
) -> None:
    """Upsert a JSON Lines delivery into a table initialised from ``merging.current_users``."""
    delivery = ingest_users(
        table.spark, source, _delivery_folder(table), json_keys
    ).accepted.read()
    table.upsert(merging.compute_user_changes(table.read(), delivery))


def upsert_businesses(
    table: KeyedTable, source: str, json_keys: Mapping[str, str] | None = None
) -> None:
    """Upsert a JSON Lines delivery into a feature store or ``current_businesses`` table."""
    delivery = ingest_businesses(
        table.spark, source, _delivery_folder(table), json_keys
    ).accepted.read()
    table.upsert(merging.compute_business_changes(table.read(), delivery))


def upsert_ratings(table: BatchTable, source: str) -> None:
    """Append a CSV delivery to a rating log created by ``merging.build_rating_log``.

    Only new lines are written. Lines with sender-assigned line numbers are deduplicated on that
    number and keep their order, even when deliveries overlap. A plain-text delivery is appended
    after all existing lines, or skipped if its fingerprint is already in the log. Do not mix the
    two formats in one table. Read the log with ``merging.get_latest_ratings``.
    """
    delivery = ingest_ratings(
        table.spark, source, _delivery_folder(table)
    ).accepted.read()
    rating_log = table.read()
    digest = fingerprint(delivery)
    if has_sender_line_numbers(source):
        existing_lines = prune_dimension(
            rating_log.select("line_no"), delivery, "line_no"
        )
        delivery = delivery.join(existing_lines, "line_no", "anti")
    elif rating_log.filter(col("fingerprint") == digest).isEmpty():
        max_line_no = rating_log.agg(F.max("line_no")).first()[0] or 0
        delivery = delivery.withColumn("line_no", col("line_no") + max_line_no)
    else:
        return
    batch_id = table.last_batch() + 1
    table.add(batch_id, merging.to_log_entries(delivery, batch_id, digest))


def refresh_embeddings(store: FeatureStore) -> None:
    """Embed businesses flagged ``needs_embedding`` with the saved projection, without refitting."""
    businesses = store.businesses.read()
    passthrough_cols = businesses.drop(
        "business_id", "embedding", "needs_embedding"
    ).columns
    embedded = store.projection().embed(
        businesses.filter("needs_embedding"), *passthrough_cols
    )
    refreshed = embedded.withColumn("needs_embedding", lit(False))
    store.businesses.upsert(refreshed.select(businesses.columns))


def add_new_users(
    model_path: str, ratings: DataFrame, penalty: float = FactorSettings.penalty
) -> DataFrame:
    """Fold unseen users from ``ratings`` into a saved factor model and return the added rows."""
    model = load_factor_model(ratings.sparkSession, model_path)
    new_users = materialize(fold_in_users(model, ratings, penalty))
    if not new_users.isEmpty():
        new_terms = new_users.selectExpr(
            "'user' AS side", "user_id AS id", "n", "bias", "factors"
        )
        save_factor_model(
            replace(model, terms=model.terms.unionByName(new_terms)), model_path
        )
    return new_users
