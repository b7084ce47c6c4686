"""Tests for scratch disk usage in training and scoring when tables are too large to broadcast."""

import re

import pytest

from starcast.cluster import (
    SATURATION_ROWS_PER_CORE,
    create_small_df,
    choose_concurrency,
)
from starcast.operators.features import FeatureTable, build_design_matrix
from starcast.schemas import SIDE_KEYS
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("n_pairs", [12, 120])
def test_design_matrix_shuffles_each_table_once_and_pairs_twice(
    spark, everything_is_large, n_pairs
):
    rows = [(n, str(n % 3), str(n % 2)) for n in range(n_pairs)]
    pairs = create_small_df(
        spark, rows, "line_no BIGINT, user_id STRING, business_id STRING"
    )
    tables, extra_dimensions = [], {}
    for side, key in SIDE_KEYS.items():
        features_df = create_small_df(
            spark, [("0", 1.0), ("9", 2.0)], f"{key} STRING, {side}_size DOUBLE"
        )
        tables.append(FeatureTable.of(side, features_df))
        extra_dimensions[side] = create_small_df(
            spark, [("1", 7)], f"{key} STRING, {side}_term INT"
        )
    design_matrix = build_design_matrix(pairs, *tables, extra_dimensions)
    actual = design_matrix.select("line_no", "features", "user_term", "business_term")
    assert (
        len(re.findall("Exchange hashpartitioning", get_physical_plan(actual))) == 4 + 2
    )
    expected = [
        (
            n,
            [1.0 if entity_id == "0" else 1.5 for entity_id in ids],
            *({"1": 7}.get(entity_id) for entity_id in ids),
        )
        for n, *ids in rows
    ]
    assert_same_rows(actual, expected)


def test_steps_run_sequentially_above_saturation_threshold(spark):
    threshold = SATURATION_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    assert [
        choose_concurrency(spark, n_rows) for n_rows in (threshold, threshold + 1)
    ] == [None, 1]
