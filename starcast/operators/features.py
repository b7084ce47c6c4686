"""Compute numeric user and business features and join them to user-business pairs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, inline, lit

from starcast.cluster import materialize, repartition_small_input
from starcast.functions.literals import double_sql
from starcast.functions.profile import friend_count, tenure_days
from starcast.operators.lookup import join_dimensions, prune_dimension
from starcast.operators.ordering import get_latest_rows
from starcast.schemas import BUSINESS_FEATURES, SIDE_KEYS, USER_FEATURES

# Maps each side ("user" or "business") to one or more extra tables to join with its features.
ExtraTables = dict[str, DataFrame | list[DataFrame]]


def user_feature_columns(as_of: date) -> list[Column]:
    """Return the eight user feature columns, with tenure computed as of ``as_of``."""
    feature_exprs = (
        tenure_days(col("member_since"), as_of),
        col("review_count"),
        col("average_stars"),
        F.pow("fans", 2),
        F.pow(friend_count(col("friends")), 2),
        col("useful"),
        col("funny"),
        col("cool"),
    )
    return [
        expr.cast("double").alias(name)
        for name, expr in zip(USER_FEATURES, feature_exprs)
    ]


def business_feature_columns() -> list[Column]:
    """Return the four numeric business feature columns. Coordinates may be null."""
    source_cols = ("stars", "review_count", "latitude", "longitude")
    return [
        col(c).cast("double").alias(name)
        for name, c in zip(BUSINESS_FEATURES, source_cols)
    ]


def user_features(profiles: DataFrame, as_of: date) -> DataFrame:
    """Return the features of each user's latest profile, counting friends before the shuffle."""
    features_df = profiles.select("line_no", "user_id", *user_feature_columns(as_of))
    return get_latest_rows(features_df, "user_id").drop("line_no")


def business_features(profiles: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the features and ``extra_cols`` of each business's latest profile."""
    features_df = profiles.select(
        "line_no", "business_id", *business_feature_columns(), *extra_cols
    )
    return get_latest_rows(features_df, "business_id").drop("line_no")


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(feature, n, mean_value)`` for each column, ignoring nulls per column."""
    stats_sql = ", ".join(
        f"struct('{name}' AS feature, count({name}) AS n, avg({name}) AS mean_value)"
        for name in columns
    )
    return df.selectExpr(f"array({stats_sql}) AS means").select(inline("means"))


@dataclass(frozen=True)
class FeatureTable:
    """User or business features, one row per id, with the means used to impute unknown ids."""

    side: str
    rows: DataFrame
    means: dict[str, float | None]

    @classmethod
    def of(cls, side: str, df: DataFrame) -> FeatureTable:
        """Compute the means and build a table from ``df``, which has the side's id and features."""
        feature_cols = [name for name in df.columns if name != SIDE_KEYS[side]]
        means = df.selectExpr(
            *(f"avg({name}) AS {name}" for name in feature_cols)
        ).first()
        return cls(side, df, means.asDict())

    @property
    def names(self) -> list[str]:
        """Feature names in model input order."""
        return list(self.means)

    def or_means(self, packed: str) -> Column:
        """Return the ``feature_array`` column ``packed``, imputing the means for unknown ids."""
        return coalesce(
            packed, feature_array(list(map(double_sql, self.means.values())))
        )


def user_table(profiles: DataFrame, as_of: date | None = None) -> FeatureTable:
    """Build the user feature table as of the given date, which defaults to today."""
    return FeatureTable.of(
        "user", materialize(user_features(profiles, as_of or date.today()))
    )


def _join_features(
    pairs: DataFrame,
    tables: Sequence[FeatureTable],
    extra_tables: ExtraTables | None,
    packed: bool = False,
) -> DataFrame:
    """Join features as in ``enrich_pairs``. If ``packed``, also add each known id's feature array."""
    dimensions = []
    flag_exprs = []
    feature_exprs = []
    passthrough_cols = []
    for table in tables:
        key, flag_col = SIDE_KEYS[table.side], f"has_{table.side}"
        features_df = prune_dimension(table.rows, pairs, key).withColumn(
            flag_col, lit(True)
        )
        if packed:
            features_df = features_df.withColumn(
                f"_{table.side}_features", feature_array(table.names)
            )
            passthrough_cols.append(f"_{table.side}_features")
        dimensions.append((features_df, key))
        side_extras = extra_tables[table.side] if extra_tables else []
        for extra_df in side_extras if isinstance(side_extras, list) else [side_extras]:
            dimensions.append((prune_dimension(extra_df, pairs, key), key))
            passthrough_cols += [name for name in extra_df.columns if name != key]
        flag_exprs.append(f"{flag_col} IS NOT NULL AS {flag_col}")
        feature_exprs += [
            f"IF({flag_col}, {name}, {double_sql(mean)}) AS {name}"
            for name, mean in table.means.items()
        ]
    return join_dimensions(pairs, *dimensions).selectExpr(
        *pairs.columns, *flag_exprs, *feature_exprs, *passthrough_cols
    )


def enrich_pairs(
    pairs: DataFrame,
    users: FeatureTable,
    businesses: FeatureTable,
    extra_tables: ExtraTables | None = None,
) -> DataFrame:
    """Add ``has_user``, ``has_business`` and the user and business features to each pair.

    Means are imputed only for unknown ids, not for null values: a known business with a null
    latitude keeps it. ``extra_tables`` may provide additional tables per side, with the same join
    key as that side's features. Their columns are passed through unchanged, without reshuffling the
    pairs. For a small batch of pairs, only the matching rows of each table are shuffled.
    """
    return _join_features(pairs, (users, businesses), extra_tables)


def feature_array(columns: Sequence[str]) -> Column:
    """Pack ``columns`` into an array of 32-bit floats, replacing nulls with NaN."""
    elements_sql = ", ".join(
        f"coalesce(float({name}), float('NaN'))" for name in columns
    )
    return F.expr(f"array({elements_sql})")


def build_design_matrix(
    pairs: DataFrame,
    users: FeatureTable,
    businesses: FeatureTable,
    extra_tables: ExtraTables | None = None,
) -> DataFrame:
    """Return the output of ``enrich_pairs`` plus ``features``, the input array for the tree models.

    Each side's features are packed before the joins, as the array is half the size of its columns.
    """
    tables_by_col = {"_user_features": users, "_business_features": businesses}
    enriched_df = _join_features(
        repartition_small_input(pairs), (users, businesses), extra_tables, packed=True
    )
    features = concat(*(table.or_means(name) for name, table in tables_by_col.items()))
    return enriched_df.withColumn("features", features).drop(*tables_by_col)
