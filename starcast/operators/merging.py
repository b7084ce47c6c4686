"""Upsert a delivery (an incoming batch) into stored tables. Delivered rows always count as newer.

Both sides are deduplicated by key before the join, so the join cannot be skewed. It outputs only
the delivered keys, and a small delivery shuffles only the matching stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from starcast.functions.profile import parse_date
from starcast.operators.features import business_features
from starcast.operators.lookup import prune_dimension
from starcast.operators.ordering import get_latest_rows
from starcast.schemas import BUSINESS_FEATURES, EMBEDDED_TEXT_COLUMNS, PAIR_KEY


def _join_old_and_new(
    existing_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return ``new`` and ``old`` structs for each incoming key. ``old`` is null for a new key."""

    def pack_struct(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            key, struct(*df.drop(key, "action").columns).alias(struct_name)
        )

    old_df = pack_struct(prune_dimension(existing_df, incoming_df, key), "old")
    return pack_struct(incoming_df, "new").join(old_df, key, "left")


def current_users(profiles: DataFrame) -> DataFrame:
    """Return each user's latest profile, with ``member_since`` parsed and ``action`` as ``kept``."""
    latest_df = get_latest_rows(profiles, "user_id").selectExpr(
        "user_id", "'kept' AS action", "* EXCEPT (user_id, line_no)"
    )
    return latest_df.withColumn("member_since", parse_date(col("member_since")))


def compute_user_changes(existing_df: DataFrame, delivery_df: DataFrame) -> DataFrame:
    """Return each delivered user's full new row; ``action`` is inserted, unchanged or updated."""
    incoming_df = current_users(delivery_df)
    return _join_old_and_new(
        existing_df.select(*incoming_df.columns), incoming_df, "user_id"
    ).selectExpr(
        "user_id",
        "IF(old IS NULL, 'inserted', IF(old = new, 'unchanged', 'updated')) AS action",
        "new.*",
    )


def current_businesses(profiles: DataFrame) -> DataFrame:
    """Return each business's latest numeric features and the source text for its embedding."""
    return business_features(profiles, *EMBEDDED_TEXT_COLUMNS).selectExpr(
        "business_id",
        "'kept' AS action",
        "* EXCEPT (business_id)",
        "false AS needs_embedding",
    )


def compute_business_changes(
    existing_df: DataFrame, delivery_df: DataFrame
) -> DataFrame:
    """Return each delivered business's full new row; ``action`` is ``inserted`` or ``replaced``.

    Existing embeddings are preserved. ``needs_embedding`` is set when the embedding is missing or
    its source text has changed, and stays set until the business is re-embedded.
    """
    text_unchanged_sql = " AND ".join(
        f"old.{name} <=> new.{name}" for name in EMBEDDED_TEXT_COLUMNS
    )
    return _join_old_and_new(
        existing_df, current_businesses(delivery_df), "business_id"
    ).selectExpr(
        "business_id",
        "IF(old IS NULL, 'inserted', 'replaced') AS action",
        *(f"new.{name}" for name in BUSINESS_FEATURES + EMBEDDED_TEXT_COLUMNS),
        f"old IS NULL OR old.needs_embedding OR NOT ({text_unchanged_sql}) AS needs_embedding",
        *(["old.embedding"] if "embedding" in existing_df.columns else []),
    )


def get_actions_since(df: DataFrame, batch_id: int = 0) -> DataFrame:
    """Return a keyed table's rows, with ``action`` as ``kept`` if written before ``batch_id``."""
    action = when(col("batch_id") >= batch_id, col("action")).otherwise("kept")
    return df.withColumn("action", action).drop("batch_id")


def build_rating_log(ratings: DataFrame) -> DataFrame:
    """Build the initial rating log, with each pair's latest stars and number of versions."""
    latest_df = ratings.groupBy(*PAIR_KEY).agg(
        expr("max_by(stars, line_no) AS stars"), expr("count(*) AS n_versions")
    )
    return latest_df.selectExpr(
        "*",
        "bigint(NULL) AS line_no",
        "-1L AS delivery_no",
        "string(NULL) AS fingerprint",
    )


def to_log_entries(
    delivery_df: DataFrame, delivery_no: int, fingerprint: str
) -> DataFrame:
    """Convert delivered ratings to entries to append to a log from ``build_rating_log``."""
    return delivery_df.selectExpr(
        *PAIR_KEY,
        "stars",
        "1L AS n_versions",
        "line_no",
        f"{delivery_no}L AS delivery_no",
    ).withColumn("fingerprint", lit(fingerprint))


def get_latest_ratings(log_df: DataFrame, since_delivery: int = 0) -> DataFrame:
    """Return each pair's latest stars by ``line_no``, and its stars before ``since_delivery``.

    ``action`` is inserted, kept, unchanged or updated.
    """
    is_new_sql = f"delivery_no >= {since_delivery}"
    latest_stars_sql = "max_by(stars, coalesce(line_no, -1))"
    return (
        log_df.groupBy(*PAIR_KEY)
        .agg(
            expr(f"{latest_stars_sql} AS stars"),
            expr(
                f"{latest_stars_sql} FILTER (WHERE NOT {is_new_sql}) AS previous_stars"
            ),
            expr("sum(n_versions) AS n_versions"),
            expr(f"bool_or({is_new_sql}) AS is_delivered"),
        )
        .selectExpr(
            "* EXCEPT (is_delivered)",
            """CASE WHEN previous_stars IS NULL THEN 'inserted' WHEN NOT is_delivered THEN 'kept'
                    WHEN stars = previous_stars THEN 'unchanged' ELSE 'updated' END AS action""",
        )
    )
