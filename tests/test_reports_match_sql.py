"""Tests for the query plans of reports that have an exact SQL definition."""

import pytest

from starcast.queries import (
    baselines,
    features,
)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    baselines.baseline_blend_sweep(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(stars)]" in plan
    assert "friends" not in plan and "categories" not in plan
