"""Test error metrics against hand-computed values and approximate reports against exact ones."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starcast.cluster import create_small_df
from starcast.operators import evaluation
from starcast.operators.baselines import mean_fold_metrics
from starcast.operators.exploration import (
    distinct_counts_by_state,
    feature_percentiles,
    label_correlations,
    rated_feature_values,
)
from starcast.queries import baselines, exploration, shared_sql
from starcast.schemas import NUMERIC_FEATURES, SIDE_KEYS
from tests.support import assert_same_rows, to_sorted_pandas, run_sql, table


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_with_features(folder, table_name):
    return run_sql(
        folder,
        f"""FROM {table_name} LEFT JOIN ({shared_sql.USER_FEATURES}) USING (user_id)
            LEFT JOIN ({shared_sql.BUSINESS_FEATURES}) USING (business_id)""",
    )


def make_predictions_df(spark, rows):
    return create_small_df(spark, rows, "stars DOUBLE, prediction DOUBLE")


def test_model_errors_skip_unlabelled_rows(spark):
    models = {"m": col("prediction")}
    df = make_predictions_df(spark, [(1, 2), (5, 3), (None, 4)])
    assert_same_rows(
        evaluation.model_errors(df, models), [("m", 2, math.sqrt(2.5), 1.5)]
    )
    assert_same_rows(
        evaluation.model_errors(make_predictions_df(spark, []), models),
        [("m", 0, None, None)],
    )


def test_error_reduction_is_null_for_perfect_baseline(spark):
    comparison_df = evaluation.compare_models(
        make_predictions_df(spark, [(3, 2)]), {"m": col("prediction")}, lit(3.0)
    )
    assert_same_rows(comparison_df, [("m", 1, 1.0, 0.0, None)])


def test_signed_errors_below_one_fall_in_first_bucket(spark):
    df = make_predictions_df(spark, [(1, 4), (3, 2.5), (3, 2), (5, 1), (None, 1)])
    expected = zip(range(5), [1, 1, 0, 1, 1], [2, 1, 0, 0, 1])
    assert_same_rows(evaluation.error_histogram(df), list(expected))


def test_blend_sweep_breaks_ties_by_lowest_step(spark):
    def run_sweep(*rows):
        return to_sorted_pandas(
            evaluation.blend_sweep(
                create_small_df(spark, rows, "stars DOUBLE, a DOUBLE, b DOUBLE"),
                "a",
                "b",
            ),
            "step",
        )

    decreasing_sweep = run_sweep((4, 5, 3))
    np.testing.assert_allclose(decreasing_sweep.rmse, 1 - 2 * decreasing_sweep.weight)
    assert list(decreasing_sweep.step[decreasing_sweep.is_best]) == [10]
    assert list(run_sweep((4, 3.3, 3.3)).is_best) == [True] + [False] * 10
    assert run_sweep().rmse.isna().all()


@pytest.mark.parametrize(
    ("factor", "tree", "weight", "error"),
    [(5, 1, 0.75, 0), (3, 2, 1, 1), (2, 3, 0, 1), (3, 3, 0.2, 1)],
)
def test_best_blend_weight_is_clamped_to_unit_interval(
    spark, factor, tree, weight, error
):
    df = create_small_df(
        spark,
        [(4, factor, tree)],
        "stars DOUBLE, factor_estimate DOUBLE, tree_estimate DOUBLE",
    )
    best = evaluation.best_blend_weight(df, 0.2).first()
    assert (best.weight, best.rmse) == pytest.approx((weight, error))
    assert best.default_rmse == pytest.approx(abs(4 - 0.2 * factor - 0.8 * tree))


def test_last_calibration_band_includes_five_stars(spark):
    bands = to_sorted_pandas(
        evaluation.calibration(
            make_predictions_df(spark, [(1, 1), (2, 1.5), (4, 4.5), (4, 5), (None, 3)])
        ),
        "band",
    )
    assert list(bands.n) == [1, 1, 0, 0, 0, 0, 0, 2]
    assert list(bands.iloc[7]) == pytest.approx([7, 4.5, 2, 4.75, 4, math.sqrt(0.625)])
    assert bands.rmse[bands.n == 0].isna().all()


def test_error_is_null_for_empty_folds_and_members(spark):
    ratings = create_small_df(
        spark,
        [("u", "b", 4, 0)],
        "user_id STRING, business_id STRING, stars DOUBLE, fold INT",
    )
    metrics = mean_fold_metrics(ratings, 2).where("family = 'user_mean'").drop("family")
    assert_same_rows(
        metrics,
        [
            (0, "train", 0, None),
            (0, "validation", 1, None),
            (1, "train", 1, 0.0),
            (1, "validation", 0, None),
        ],
    )


def test_bootstrap_standard_errors_match_delta_method(spark, data_dir):
    rows = query_with_features(data_dir, "holdout_ratings").dropna(subset="stars")
    user_sq_err, business_sq_err = (
        (rows.stars - rows[name].fillna(3.5)) ** 2
        for name in ("average_stars", "business_stars")
    )
    user_rmse = np.sqrt(user_sq_err.mean())
    business_rmse = np.sqrt(business_sq_err.mean())
    influences = [
        business_sq_err / (2 * business_rmse),
        user_sq_err / (2 * user_rmse) - business_sq_err / (2 * business_rmse),
        user_sq_err / (2 * user_rmse),
    ]

    actual = to_sorted_pandas(
        baselines.rmse_confidence_interval(spark, data_dir), "statistic"
    )
    assert list(actual.n) == [len(rows)] * 3
    np.testing.assert_allclose(
        actual.estimate, [business_rmse, user_rmse - business_rmse, user_rmse]
    )
    np.testing.assert_allclose(
        actual.std_error, [z.std() / np.sqrt(len(rows)) for z in influences], rtol=0.2
    )
    np.testing.assert_allclose(
        actual.ci_high - actual.ci_low, 2 * 1.96 * actual.std_error
    )


def test_percentiles_are_exact(spark, spark_conf, folder):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = query_with_features(folder, "ratings")
    actual = to_sorted_pandas(
        exploration.approx_feature_quantiles(spark, folder), "percentile"
    )
    for name in NUMERIC_FEATURES:
        values, quantiles = np.sort(rows[name].dropna()), actual[actual.feature == name]
        assert list(quantiles.percentile) == list(range(1, 100)) and set(
            quantiles.n
        ) == {len(values)}
        assert list(quantiles.value) == [
            values[math.ceil(p * len(values) / 100) - 1] for p in range(1, 100)
        ]


def test_all_null_feature_is_still_reported(spark):
    ratings = create_small_df(
        spark, [("a", 1), ("b", 5)], "user_id STRING, stars DOUBLE"
    )
    users = create_small_df(
        spark,
        [("a", None, 1e9), ("b", None, 1e9 + 1)],
        "user_id STRING, x DOUBLE, y DOUBLE",
    )
    values = rated_feature_values(ratings, {"user_id": users})
    assert_same_rows(
        label_correlations(values, ["x", "y"]), [("x", 0, None), ("y", 2, 1.0)]
    )
    null_feature_df = feature_percentiles(values, ["x", "y"]).where("feature = 'x'")
    assert_same_rows(null_feature_df, [("x", p, 0, None) for p in range(1, 100)])


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT IF(grouping(segment), 'all', 'state') AS scope, coalesce(segment, '') AS state,
                   count(*), count(DISTINCT user_id), count(DISTINCT business_id),
                   count(DISTINCT (user_id, business_id))
            FROM (SELECT user_id, business_id, coalesce(state, '(none)') AS segment
                  FROM ratings LEFT JOIN ({shared_sql.CURRENT_BUSINESSES}) USING (business_id))
            GROUP BY ROLLUP (segment) ORDER BY 1, 2""",
    )
    actual = to_sorted_pandas(
        exploration.approx_distinct_raters(spark, folder), "scope", "state"
    )
    np.testing.assert_array_equal(actual.iloc[:, :3], exact.iloc[:, :3])
    np.testing.assert_allclose(actual.iloc[:, 3:], exact.iloc[:, 3:], rtol=0.03)


def test_distinct_counts_are_invariant_to_duplicates_and_partitioning(spark):
    ratings = spark.range(90_000, numPartitions=1).selectExpr(
        "string(id) AS user_id", "'b' AS business_id"
    )
    businesses = create_small_df(
        spark, [(1, "b", "ZZ")], "line_no BIGINT, business_id STRING, state STRING"
    )
    expected = distinct_counts_by_state(ratings, businesses).drop("n")
    assert_same_rows(
        distinct_counts_by_state(
            ratings.union(ratings).repartition(7), businesses
        ).drop("n"),
        expected,
    )


def test_hot_keys_are_detected_with_exact_counts(spark, folder):
    ratings = table(folder, "ratings")
    expected = [
        (side, value, n, len(ratings), n / len(ratings))
        for side, key in SIDE_KEYS.items()
        for value, n in ratings[key].value_counts().items()
        if n * 200 >= len(ratings)
    ]
    assert_same_rows(exploration.approx_hot_keys(spark, folder), expected)
