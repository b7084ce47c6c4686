"""Summary statistics for the training data. Most pre-aggregate ratings by id before joining."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    xxhash64,
)

from starcast.cluster import create_small_df
from starcast.operators.audit import id_activity
from starcast.operators.baselines import explode_by_side
from starcast.operators.lookup import join_dimensions
from starcast.operators.ordering import get_latest_rows, add_running_totals
from starcast.operators.vocabulary import explode_categorical_values
from starcast.schemas import PAIR_KEY, SIDE_KEYS

# Placeholder for a null state or city in reports.
MISSING_LABEL = "(none)"

# Distinct counts are exact up to 2^14 and have a standard error of 0.8% above that.
_SKETCH_LOG_SIZE = 14
# Pre-merge sketches in groups of this many partitions so that no single task merges them all.
_SKETCHES_PER_MERGE = 1_000


def current_states(businesses: DataFrame) -> DataFrame:
    """Return ``(business_id, state)`` from the latest profile of each business."""
    states = businesses.select("line_no", "business_id", "state")
    return get_latest_rows(states, "business_id").drop("line_no")


def fill_missing_label(col_name: str) -> Column:
    """Replace nulls in a state or city column with ``MISSING_LABEL``."""
    return coalesce(col_name, lit(MISSING_LABEL))


def rated_feature_values(
    ratings: DataFrame, feature_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the rating count ``n`` and star statistics per rated id and ``(feature, value)``.

    ``feature_tables`` maps a join key to a table with one row per id. All ratings of an id share
    its feature values, so they are pre-aggregated to avoid join skew. Null values are dropped.
    """

    def unpivot_features(key: str, feature_df: DataFrame) -> DataFrame:
        stats = ratings.groupBy(key).agg(
            expr("count(*) AS n"),
            *(
                expr(f"{agg_func}(stars) AS stars_{agg_func}")
                for agg_func in ("avg", "var_pop", "min", "max")
            ),
        )
        return stats.join(feature_df, key).unpivot(
            stats.columns[1:], feature_df.drop(key).columns, "feature", "value"
        )

    return reduce(
        DataFrame.union, starmap(unpivot_features, feature_tables.items())
    ).filter("value IS NOT NULL")


def pair_feature_values(
    pairs: DataFrame, feature_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the pair count ``n`` per id and ``(feature, value)``; unknown values are null."""

    def unpivot_features(key: str, feature_df: DataFrame) -> DataFrame:
        counts = (
            pairs.groupBy(key).agg(expr("count(*) AS n")).join(feature_df, key, "left")
        )
        return counts.unpivot("n", feature_df.drop(key).columns, "feature", "value")

    return reduce(DataFrame.union, starmap(unpivot_features, feature_tables.items()))


def label_correlations(values: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's Pearson correlation with the stars from ``rated_feature_values``.

    Uses two passes (means, then deviations) to stay numerically stable for large, similar values.
    """
    means = values.groupBy("feature").agg(
        expr("sum(n * value) / sum(n)"), expr("sum(n * stars_avg) / sum(n)")
    )
    means_lookup = create_small_df(
        values.sparkSession, means.collect(), "feature STRING, x DOUBLE, y DOUBLE"
    )
    all_features = create_small_df(values.sparkSession, zip(features), "feature STRING")
    has_variance = "min(value) < max(value) AND min(stars_min) < max(stars_max)"
    denominator = "sqrt(sum(n * dx * dx)) * sqrt(sum(n * (dy * dy + stars_var_pop)))"
    return (
        values.join(broadcast(means_lookup), "feature")
        .selectExpr("*", "value - x AS dx", "stars_avg - y AS dy")
        .unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            expr("coalesce(sum(n), 0) AS n"),
            expr(
                f"IF({has_variance}, try_divide(sum(n * dx * dy), {denominator}), NULL) AS correlation"
            ),
        )
    )


def feature_percentiles(values: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute percentiles 1 to 99 of each feature over the ratings from ``rated_feature_values``.

    A distributed sort of the distinct values, weighted by rating count, gives exact results and
    is cheaper than building a quantile sketch over every rating.
    """
    counts = values.groupBy("feature", "value").agg(expr("sum(n) AS n"))
    # A value is percentile p if less than p% of ratings are below it and at least p% are <= it.
    first_percentile = "int((n_so_far - n) * 100 DIV n_total) + 1 AS first"
    last_percentile = "least(int(n_so_far * 100 DIV n_total), 99) AS last"
    percentiles = (
        add_running_totals(counts, "feature", "value", "n")
        .selectExpr("*", first_percentile, last_percentile)
        .filter("first <= last")
        .selectExpr(
            "feature",
            "explode(sequence(first, last)) AS percentile",
            "n_total",
            "value",
        )
    )
    percentile_grid = create_small_df(
        values.sparkSession,
        product(features, range(1, 100)),
        "feature STRING, percentile INT",
    )
    return percentile_grid.join(
        percentiles, percentile_grid.columns, "left"
    ).selectExpr(*percentile_grid.columns, "coalesce(n_total, 0) AS n", "value")


def feature_drift(
    training: DataFrame, scoring: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Measure each feature's distribution drift between two ``pair_feature_values`` outputs.

    ``distance`` is the exact Kolmogorov-Smirnov statistic: the maximum absolute difference between
    the two empirical CDFs. Null values are counted but excluded from the statistic.
    """
    datasets = {"train": training, "score": scoring}
    tagged = (df.withColumn("set", lit(name)) for name, df in datasets.items())
    counts = (
        reduce(DataFrame.union, tagged)
        .groupBy("feature", "value")
        .agg(
            *(
                expr(
                    f"sum(IF(set = '{name}' AND value IS {null_check}, n, 0)) AS n_{name}{suffix}"
                )
                for null_check, suffix in (("NOT NULL", ""), ("NULL", "_missing"))
                for name in datasets
            )
        )
    )
    cdf_diff = " - ".join(
        f"try_divide(n_{name}_so_far, n_{name}_total)" for name in datasets
    )
    all_features = create_small_df(
        training.sparkSession, zip(features), "feature STRING"
    )
    return (
        add_running_totals(counts, "feature", "value", "n_train", "n_score")
        .unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in counts.columns[2:]
            ),
            *(
                expr(f"try_divide(sum(n_{s} * value), sum(n_{s})) AS {s}_mean")
                for s in datasets
            ),
            expr(f"max(abs({cdf_diff})) AS distance"),
        )
    )


def star_distribution(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the star distribution by state, city and category token for businesses with a profile.

    Ratings are pre-aggregated by business, so the join and explode never fan out individual ratings.
    """
    star_levels = range(1, 6)
    level_expr = f"least({star_levels[-1]}, greatest({star_levels[0]}, floor(stars)))"
    per_business = ratings.groupBy("business_id").agg(
        expr("count(*) AS n"),
        expr("sum(stars) AS total"),
        *(
            expr(f"count_if({level_expr} = {stars}) AS n_{stars}")
            for stars in star_levels
        ),
    )
    rated_businesses = per_business.join(
        get_latest_rows(businesses, "business_id"), "business_id"
    )
    return (
        explode_categorical_values(
            rated_businesses, *per_business.columns, once_per_row=True
        )
        .fillna({"value": MISSING_LABEL})
        .groupBy("block", "value")
        .agg(
            expr("sum(n) AS n"),
            expr("count(*) AS n_businesses"),
            expr("sum(total) / sum(n) AS mean_stars"),
            *(expr(f"sum(n_{stars}) AS n_{stars}") for stars in star_levels),
        )
    )


def activity_histogram(
    ratings: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Count users and businesses by number of ratings, in power-of-two buckets (0, 1, 2, 4...)."""
    activity = reduce(
        DataFrame.union,
        (
            id_activity(ratings, profiles, key).selectExpr(
                f"'{side}' AS side", "n_ratings", "has_profile"
            )
            for (side, key), profiles in zip(SIDE_KEYS.items(), (users, businesses))
        ),
    )
    bucket = "IF(n_ratings = 0, 0, shiftleft(1L, length(bin(n_ratings)) - 1)) AS bucket"
    return (
        activity.groupBy("side", expr(bucket))
        .agg(
            expr("count(*) AS n_ids"),
            expr("count_if(NOT has_profile) AS n_without_profile"),
            expr("sum(n_ratings) AS n_ratings"),
        )
        .withColumn(
            "rating_share", try_divide("n_ratings", ratings.agg(count("*")).scalar())
        )
    )


def distinct_counts_by_state(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Estimate the number of distinct users, businesses and pairs, per state and overall.

    A theta sketch retains the smallest hashes, so estimates are unaffected by row order or
    duplicates. The overall counts come from the union of the per-state sketches.
    """
    keys = {
        "n_users": ["user_id"],
        "n_businesses": ["business_id"],
        "n_pairs": PAIR_KEY,
    }
    sketches, estimates = [], []
    for name, key_cols in keys.items():
        sketches.append(
            theta_sketch_agg(xxhash64(*key_cols), _SKETCH_LOG_SIZE).alias(name)
        )
        merged = theta_union_agg(name, _SKETCH_LOG_SIZE)
        estimates.append(theta_sketch_estimate(merged).alias(name))
    return (
        join_dimensions(ratings, (current_states(businesses), "business_id"))
        .withColumn("merge", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy(fill_missing_label("state").alias("state"), "merge")
        .agg(count("*").alias("n"), *sketches)
        .selectExpr(
            "explode(map('state', state, 'all', '')) AS (scope, state)", "n", *keys
        )
        .groupBy("scope", "state")
        .agg(F.sum("n").alias("n"), *estimates)
    )


def find_heavy_hitters(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the users and businesses that account for at least ``min_share`` of all ratings.

    A frequent-items sketch yields a bounded candidate set with no false negatives. A second scan
    counts only those candidates, so the long tail of ids is never shuffled.
    """
    frequent_ids = ratings.stat.freqItems(
        list(SIDE_KEYS.values()), min_share / 2
    ).first()
    candidates = (
        (side, value) for side, ids in zip(SIDE_KEYS, frequent_ids) for value in ids
    )
    candidates_df = create_small_df(
        ratings.sparkSession, candidates, "side STRING, id STRING"
    )
    return (
        explode_by_side(ratings)
        .join(broadcast(candidates_df), ["side", "id"])
        .groupBy("side", "id")
        .agg(count("*").alias("n_estimate"))
        .selectExpr("*", f"{ratings.count()}L AS n_total")
        .selectExpr("*", "n_estimate / n_total AS share")
        .filter(col("share") >= min_share)
    )
