"""Evaluation metrics for scored DataFrames. Each report is a single aggregation over the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starcast.cluster import materialize, create_small_df
from starcast.functions.scores import blend, rmse, squared_error
from starcast.settings import MAX_STARS, MIN_STARS, SEED

# Candidate blend weights: 0 to 0.5 in steps of 0.05.
SWEEP_WEIGHTS = tuple(step / 20 for step in range(11))
# Error histogram buckets: < 1, [1, 2), [2, 3), [3, 4) and >= 4.
ERROR_BUCKETS = 5
CALIBRATION_BAND = 0.5
# Z-score for a 95% confidence interval.
CONFIDENCE_Z = 1.96

_FAMILIES = ("tree", "factor")


def aggregate_rows(
    df: DataFrame, row_specs: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Compute one output row per spec in a single scan.

    Each spec maps column names to aggregates or constants. Unlike ``groupBy``, this emits a row
    even when there is no data for it.
    """
    structs = [
        struct(*(lit(v).alias(name) for name, v in spec.items())) for spec in row_specs
    ]
    return df.agg(array(*structs).alias("reports")).select(inline("reports"))


def mean_stars(ratings: DataFrame) -> Column:
    """Return the global mean rating as a literal column, for use as the baseline prediction."""
    return lit(ratings.agg(avg("stars")).first()[0]).cast("double")


def model_errors(scored: DataFrame, models: Mapping[str, Column]) -> DataFrame:
    """Return ``(model, n, rmse, mae)`` for each model, computed over the labelled rows."""
    stars = F.col("stars")
    return aggregate_rows(
        scored,
        [
            {
                "model": name,
                "n": F.count(stars),
                "rmse": rmse(prediction),
                "mae": avg(F.abs(stars - prediction)),
            }
            for name, prediction in models.items()
        ],
    )


def compare_models(
    scored: DataFrame, models: Mapping[str, Column], baseline: Column
) -> DataFrame:
    """Return each model's RMSE and its relative reduction from the ``baseline`` RMSE."""
    shared_aggs = {"n": F.count("stars"), "baseline_rmse": rmse(baseline)}
    errors = aggregate_rows(
        scored,
        [
            {"model": name, "rmse": rmse(col), **shared_aggs}
            for name, col in models.items()
        ],
    )
    reduction = 1 - try_divide("rmse", "baseline_rmse")
    return errors.select(
        "model", "n", "rmse", "baseline_rmse", reduction.alias("reduction")
    )


def summarise_folds(
    errors: DataFrame, n_members: int, families: Sequence[str]
) -> DataFrame:
    """Aggregate per-fold error sums into ``(member, family, split, n, rmse)``.

    ``errors`` has columns ``(member, family, fold, n, squared_error)``. A member's held-out fold
    is its ``validation`` split and the other folds are ``train``. Empty splits are included.
    """
    empty_splits = create_small_df(
        errors.sparkSession,
        product(range(n_members), families, ("train", "validation"), [0], [None]),
        "member INT, family STRING, split STRING, n BIGINT, squared_error DOUBLE",
    )
    split = "IF(fold = member, 'validation', 'train') AS split"
    return (
        empty_splits.unionByName(
            errors.selectExpr("member", "family", split, "n", "squared_error")
        )
        .groupBy("member", "family", "split")
        .agg(
            F.sum("n").alias("n"),
            expr("sqrt(try_divide(sum(squared_error), sum(n))) AS rmse"),
        )
    )


def _aggregate_by_fold(
    scored: DataFrame, n_members: int, *extra_aggs: Column
) -> DataFrame:
    """Compute the row count, each model's sum of squared errors and ``extra_aggs`` per fold."""
    error_sums = ", ".join(
        f"struct({member} AS member, '{family}' AS family, "
        f"sum(pow(stars - {family}_estimates[{member}], 2)) AS squared_error)"
        for member, family in product(range(n_members), _FAMILIES)
    )
    base_aggs = F.count("*").alias("n"), expr(f"array({error_sums}) AS sums")
    return scored.groupBy("fold").agg(*base_aggs, *extra_aggs)


def _member_errors(by_fold: DataFrame, n_members: int) -> DataFrame:
    return summarise_folds(
        by_fold.select("fold", "n", inline("sums")), n_members, _FAMILIES
    )


def fold_metrics(scored: DataFrame, n_members: int) -> DataFrame:
    """Return train and validation RMSE per member and family from scored ratings with folds."""
    return _member_errors(_aggregate_by_fold(scored, n_members), n_members)


def fold_metrics_and_sweep(
    scored: DataFrame, n_members: int, first_col: str, second_col: str
) -> tuple[DataFrame, DataFrame]:
    """Compute ``fold_metrics`` and ``blend_sweep`` in one scan, materializing one row per fold."""
    blends = (
        blend(F.col(first_col), F.col(second_col), weight) for weight in SWEEP_WEIGHTS
    )
    error_sums = array(*(F.sum(squared_error(blended)) for blended in blends)).alias(
        "squares"
    )
    counts = (
        "count(stars) AS labelled",
        f"count(stars, {first_col}, {second_col}) AS blended",
    )
    by_fold = materialize(
        _aggregate_by_fold(scored, n_members, error_sums, *map(expr, counts))
    )
    errors = (
        f"sqrt(sum(squares[{step}]) / sum(blended))"
        for step in range(len(SWEEP_WEIGHTS))
    )
    totals = by_fold.selectExpr(
        "coalesce(sum(labelled), 0) AS n", f"array({', '.join(errors)}) AS errors"
    )
    return _member_errors(by_fold, n_members), _explode_sweep_errors(
        totals, SWEEP_WEIGHTS
    )


def blend_sweep(
    scored: DataFrame,
    first_col: str,
    second_col: str,
    weights: Sequence[float] = SWEEP_WEIGHTS,
) -> DataFrame:
    """Return the RMSE of the unclamped blend for each candidate weight of ``first_col``.

    If several weights tie for the lowest RMSE, the earliest is marked ``is_best``.
    """
    errors = array(
        *(rmse(blend(F.col(first_col), F.col(second_col), w)) for w in weights)
    )
    return _explode_sweep_errors(
        scored.agg(F.count("stars").alias("n"), errors.alias("errors")), weights
    )


def _explode_sweep_errors(totals: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Explode the single ``(n, errors)`` row into one row per weight."""
    best_step = array_position("errors", array_min("errors")) - 1
    return totals.select(
        posexplode("errors").alias("step", "rmse"), "n", best_step.alias("best")
    ).select(
        "step",
        lit(list(weights))[F.col("step")].alias("weight"),
        "n",
        "rmse",
        F.col("step").eqNullSafe(F.col("best")).alias("is_best"),
    )


def best_blend_weight(estimates: DataFrame, default_weight: float) -> DataFrame:
    """Find the weight in [0, 1] of ``factor_estimate`` vs ``tree_estimate`` that minimizes RMSE.

    MSE is quadratic in the weight, so the minimum has a closed form in three residual moments.
    """
    factor_error, tree_error = (
        F.col("stars") - F.col(f"{family}_estimate") for family in ("factor", "tree")
    )
    moments = estimates.agg(
        F.count("stars").alias("n"),
        avg(factor_error * factor_error).alias("factor_mse"),
        avg(tree_error * tree_error).alias("tree_mse"),
        avg(factor_error * tree_error).alias("cross_mean"),
    )
    factor_mse = F.col("factor_mse")
    tree_mse = F.col("tree_mse")
    cross_mean = F.col("cross_mean")
    curvature = tree_mse + factor_mse - 2 * cross_mean
    optimum = greatest(lit(0.0), least(lit(1.0), (tree_mse - cross_mean) / curvature))

    def rmse_at(w: Column) -> Column:
        mse = (
            w * w * factor_mse
            + (1 - w) * (1 - w) * tree_mse
            + 2 * w * (1 - w) * cross_mean
        )
        return sqrt(F.abs(mse))

    weighted = moments.withColumn(
        "weight", when(curvature > 0, optimum).otherwise(default_weight)
    )
    return weighted.withColumns(
        {"rmse": rmse_at(F.col("weight")), "default_rmse": rmse_at(lit(default_weight))}
    )


def error_histogram(scored: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Count labelled rows by absolute and signed error bucket (``stars - prediction``).

    All negative signed errors fall into bucket 0. ``extra_aggs`` are computed over all rows and
    repeated in each bucket's row.
    """
    error = F.col("stars") - F.col("prediction")

    def bucketize(value: Column) -> Column:
        return sum((value >= edge).cast("int") for edge in range(1, ERROR_BUCKETS))

    bucketed = scored.withColumns(
        {"_absolute": bucketize(F.abs(error)), "_signed": bucketize(error)}
    )
    return aggregate_rows(
        bucketed,
        [
            {
                "bucket": bucket,
                "n_absolute": expr(f"count_if(_absolute = {bucket})"),
                "n_signed": expr(f"count_if(_signed = {bucket})"),
                **extra_aggs,
            }
            for bucket in range(ERROR_BUCKETS)
        ],
    )


def validation_report(scored: DataFrame, baseline: Column) -> DataFrame:
    """Return the error histogram with the overall RMSE of the model and of ``baseline``."""
    return error_histogram(
        scored,
        n_total=F.count("stars"),
        rmse=rmse(F.col("prediction")),
        baseline_rmse=rmse(baseline),
    )


def calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and actual stars of labelled rows per prediction band, even if empty."""
    n_bands = round((MAX_STARS - MIN_STARS) / CALIBRATION_BAND)
    prediction = F.col("prediction")
    band = least(floor((prediction - MIN_STARS) / CALIBRATION_BAND), lit(n_bands - 1))
    labelled = scored.filter("stars IS NOT NULL").select(
        band.cast("int").alias("band"), "stars", prediction
    )
    all_bands = create_small_df(scored.sparkSession, zip(range(n_bands)), "band INT")
    return (
        labelled.unionByName(all_bands, allowMissingColumns=True)
        .groupBy(
            "band", (MIN_STARS + F.col("band") * CALIBRATION_BAND).alias("lower_edge")
        )
        .agg(
            F.count("stars").alias("n"),
            avg(prediction).alias("mean_prediction"),
            avg("stars").alias("mean_stars"),
            rmse(prediction).alias("rmse"),
        )
    )


def error_by_segment(
    scored: DataFrame, dimensions: Mapping[str, Column], baseline: Column
) -> DataFrame:
    """Compute error metrics per segment over the labelled rows.

    ``dimensions`` maps each dimension name to the expression that assigns a row to a segment.
    """
    segments = create_map(*(lit(item) for pair in dimensions.items() for item in pair))
    return (
        scored.filter("stars IS NOT NULL")
        .select(explode(segments).alias("dimension", "segment"), "stars", "prediction")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("n"),
            avg("stars").alias("mean_stars"),
            avg("prediction").alias("mean_prediction"),
            rmse(F.col("prediction")).alias("rmse"),
            rmse(baseline).alias("baseline_rmse"),
        )
    )


def _poisson_draw(random_long: Column) -> Column:
    """Convert a uniform 64-bit integer to a Poisson(1) sample using the inverse CDF."""
    cdf = list(accumulate(math.exp(-1) / math.factorial(count) for count in range(14)))
    case_expr = F
    for count, cumulative_prob in enumerate(cdf):
        case_expr = case_expr.when(
            random_long < int((cumulative_prob - 0.5) * 2**64), count
        )
    return case_expr.otherwise(len(cdf))


def bootstrap_rmse(
    scored: DataFrame,
    predictors: Mapping[str, Column],
    n_resamples: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Compute confidence intervals for the RMSE of two predictors and for their difference.

    Uses a Poisson bootstrap. Each labelled row's weight in a resample is derived from a hash, so
    resampling does not shuffle the rows and is deterministic across task retries.
    """
    (first_name, first), (second_name, second) = predictors.items()
    resample = F.col("resample")
    resampled = (
        scored.filter("stars IS NOT NULL")
        .select(
            "line_no", squared_error(first).alias("a"), squared_error(second).alias("b")
        )
        .withColumn("resample", explode(sequence(lit(0), lit(n_resamples))))
        .withColumn("random", xxhash64(lit(seed), "line_no", resample))
        .withColumn(
            "times", when(resample == 0, 1).otherwise(_poisson_draw(F.col("random")))
        )
    )
    errors = resampled.groupBy(resample).agg(
        F.sum("times").alias("n"),
        *(
            expr(f"sqrt(try_divide(sum(times * {c}), sum(times))) AS {c}")
            for c in ("a", "b")
        ),
    )
    statistics = {
        first_name: F.col("a"),
        second_name: F.col("b"),
        "difference": expr("a - b"),
    }
    # Resample 0 is the original data and provides the point estimate.
    summary = aggregate_rows(
        errors,
        [
            {
                "statistic": name,
                "n": coalesce(F.max(when(resample == 0, F.col("n"))), lit(0)),
                "estimate": F.max(when(resample == 0, value)),
                "std_error": stddev_samp(when(resample > 0, value)),
            }
            for name, value in statistics.items()
        ],
    )
    margin = CONFIDENCE_Z * F.col("std_error")
    return summary.withColumns(
        {"ci_low": F.col("estimate") - margin, "ci_high": F.col("estimate") + margin}
    )
