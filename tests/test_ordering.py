"""Tests for row numbering and fold assignment."""

from starcast.operators.ordering import (
    append_rows,
    assign_folds,
    assign_contiguous_folds,
    fingerprint,
    add_row_numbers,
)
from starcast.queries import features
from tests.support import to_sorted_pandas, table


def make_line_numbers_df(spark, n_rows, n_partitions=4):
    return (
        spark.range(n_rows)
        .repartition(n_partitions)
        .selectExpr("id * id + 5000000000 AS line_no")
    )


def test_row_numbers_are_consecutive_across_partitions(spark, spark_conf):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = add_row_numbers(make_line_numbers_df(spark, 1000), ["line_no"], "row_no")
    assert len(numbered.inputFiles()) > 1
    assert list(to_sorted_pandas(numbered, "line_no").row_no) == list(range(1, 1001))
    assert add_row_numbers(
        make_line_numbers_df(spark, 0), ["line_no"], "row_no"
    ).isEmpty()


def test_remainder_rows_are_assigned_to_first_folds(spark):
    shuffled = to_sorted_pandas(
        assign_folds(make_line_numbers_df(spark, 23), 10), "line_no"
    )
    assert list(shuffled.fold.value_counts().sort_index()) == [3] * 3 + [2] * 7
    contiguous = to_sorted_pandas(
        assign_contiguous_folds(make_line_numbers_df(spark, 7), 5), "line_no"
    )
    assert list(contiguous.fold) == [0, 0, 1, 1, 2, 3, 4]


def test_folds_depend_on_seed_but_not_partitioning(spark, spark_conf):
    baseline = to_sorted_pandas(
        assign_folds(make_line_numbers_df(spark, 500, 1), 10), "line_no"
    )
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert baseline.equals(
        to_sorted_pandas(
            assign_folds(make_line_numbers_df(spark, 500, 7), 10), "line_no"
        )
    )
    assert not baseline.equals(
        to_sorted_pandas(
            assign_folds(make_line_numbers_df(spark, 500), 10, seed=1), "line_no"
        )
    )


def test_folds_are_uncorrelated_with_row_order_and_business(spark, data_dir):
    folded_ratings = to_sorted_pandas(features.assign_folds(spark, data_dir), "line_no")
    assert folded_ratings.drop(columns="fold").equals(table(data_dir, "ratings"))
    assert 0.08 < (folded_ratings.fold.diff() == 0).mean() < 0.12
    top_business_ratings = folded_ratings[
        folded_ratings.business_id == folded_ratings.business_id.mode()[0]
    ]
    assert (
        top_business_ratings.fold.value_counts(normalize=True).between(0.05, 0.15).all()
    )


def test_appended_rows_are_numbered_after_existing_rows(spark):
    new_df = spark.range(1, 3).toDF("line_no")
    combined = to_sorted_pandas(
        append_rows(make_line_numbers_df(spark, 2), new_df), "line_no"
    )
    assert list(combined.line_no - 5_000_000_000) == [0, 1, 2, 3]


def test_fingerprint_depends_on_content_but_not_partitioning(spark):
    assert fingerprint(make_line_numbers_df(spark, 50, 1)) == fingerprint(
        make_line_numbers_df(spark, 50, 5)
    )
    assert fingerprint(make_line_numbers_df(spark, 50)) != fingerprint(
        make_line_numbers_df(spark, 50).selectExpr("line_no + 1 AS line_no")
    )
