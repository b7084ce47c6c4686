"""Data quality checks on the inputs: missing values, duplicates, stale profiles and leakage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length

from starcast.cluster import materialize
from starcast.operators.baselines import explode_by_side, published_averages
from starcast.operators.lookup import join_dimensions
from starcast.schemas import PAIR_KEY, SIDE_KEYS


def _unpivot_cells(table_name: str, rows: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its value in ``as_string``, ``as_bigint`` or ``as_double``."""

    def build_cell_sql(column_name: str, dtype: str) -> str:
        exprs_by_type = {
            "string": "NULL",
            "bigint": "NULL",
            "double": "NULL",
            dtype: column_name,
        }
        values = ", ".join(
            f"{sql_type}({expr}) AS as_{sql_type}"
            for sql_type, expr in exprs_by_type.items()
        )
        return f"struct('{table_name}' AS table_name, '{column_name}' AS column_name, {values})"

    cells_sql = ", ".join(starmap(build_cell_sql, rows.drop("line_no").dtypes))
    return rows.selectExpr(f"inline(array({cells_sql}))")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, empty-string and exact distinct counts and value ranges for each column.

    ``line_no`` is excluded, and strings are measured by length. Cells are pre-aggregated by value,
    so a frequent value is shuffled only once per task.
    """
    cells = reduce(DataFrame.union, starmap(_unpivot_cells, tables.items()))
    value_or_length = coalesce("as_double", "as_bigint", length("as_string"))
    return (
        cells.groupBy(*cells.columns)
        .agg(count("*").alias("n"))
        .withColumn("size", value_or_length)
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(IF(size IS NULL, n, 0)) AS n_null"),
            F.expr("sum(IF(as_string = '', n, 0)) AS n_empty"),
            F.expr("count(size) AS n_distinct"),
            F.expr("min(size) AS min_value"),
            F.expr("max(size) AS max_value"),
            F.expr("sum(n * size) / sum(IF(size IS NULL, NULL, n)) AS mean_value"),
        )
    )


def find_duplicate_keys(
    table_name: str, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the duplicate keys, each with its total and distinct row counts."""
    variants = rows.groupBy(*rows.drop("line_no").columns).agg(
        F.expr("count(*) AS n"),
        F.expr("min(line_no) AS first"),
        F.expr("max(line_no) AS last"),
    )
    key_counts = variants.groupBy(*keys).agg(
        F.expr("min(first) AS first_line_no"),
        F.expr("max(last) AS last_line_no"),
        F.expr("sum(n) AS n"),
        F.expr("count(*) AS n_variants"),
    )
    id_exprs = (key if key in keys else f"string(NULL) AS {key}" for key in PAIR_KEY)
    return key_counts.filter("n > 1").selectExpr(
        f"'{table_name}' AS table_name",
        "first_line_no",
        "last_line_no",
        *id_exprs,
        "n",
        "n_variants",
    )


def id_activity(ratings: DataFrame, profiles: DataFrame, key: str) -> DataFrame:
    """Return ``n_ratings`` and ``has_profile`` for every id that occurs in either table."""
    occurrences = ratings.selectExpr(key, "true AS is_rating").union(
        profiles.selectExpr(key, "false")
    )
    return occurrences.groupBy(key).agg(
        F.expr("count_if(is_rating) AS n_ratings"),
        F.expr("bool_or(NOT is_rating) AS has_profile"),
    )


def cold_start_coverage(
    holdout: DataFrame, ratings: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Count holdout rows by whether each id has ratings and a profile, and the pair is rated."""
    holdout_pairs = holdout.groupBy(*PAIR_KEY).agg(
        F.expr("count(*) AS n"),
        F.expr("count(stars) AS n_labelled"),
        F.expr("sum(stars) AS total"),
    )
    activity_dimensions = [
        (
            id_activity(ratings, profiles, key).selectExpr(
                key, f"n_ratings > 0 AS {side}_seen", f"has_profile AS has_{side}"
            ),
            key,
        )
        for (side, key), profiles in zip(SIDE_KEYS.items(), (users, businesses))
    ]
    rated_pairs = ratings.selectExpr(*PAIR_KEY, "true AS pair_seen").distinct()
    return (
        join_dimensions(
            materialize(holdout_pairs),
            (rated_pairs, PAIR_KEY, None),
            *activity_dimensions,
        )
        .fillna(False)
        .groupBy("user_seen", "business_seen", "pair_seen", "has_user", "has_business")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("count(*) AS n_pairs"),
            F.expr("sum(n_labelled) AS n_labelled"),
            F.expr("try_divide(sum(total), sum(n_labelled)) AS mean_stars"),
        )
    )


def profile_rating_gap(
    ratings: DataFrame, holdout: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Compare each rated id's published average and review count with its observed ratings.

    A profile ``is_stale`` if it reports fewer reviews than were observed. A large ``holdout_share``
    means that the published average may leak the holdout labels.
    """
    all_ratings = ratings.selectExpr(
        *PAIR_KEY, "stars AS train", "double(NULL) AS holdout"
    ).union(
        holdout.filter("stars IS NOT NULL").selectExpr(
            *PAIR_KEY, "double(NULL)", "stars"
        )
    )
    observed = (
        explode_by_side(all_ratings, "train", "holdout")
        .groupBy("side", "id")
        .agg(
            F.expr("count(train) AS n_train"),
            F.expr("count(holdout) AS n_holdout"),
            F.expr("avg(train) AS train_mean"),
            F.expr("avg(holdout) AS holdout_mean"),
        )
    )
    published = reduce(
        DataFrame.union,
        (
            averages.selectExpr(
                f"'{side}' AS side",
                f"{SIDE_KEYS[side]} AS id",
                "published_stars",
                "review_count",
            )
            for side, averages in published_averages(users, businesses).items()
        ),
    )
    return published.join(observed, ["side", "id"]).selectExpr(
        "*",
        "n_train + n_holdout > review_count AS is_stale",
        "IF(review_count > 0, n_holdout / review_count, NULL) AS holdout_share",
    )
