"""Tests for column expressions against hand-computed values."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starcast.cluster import create_small_df
from starcast.functions import profile, scores
from starcast.functions.literals import double_array
from starcast.settings import EnsembleSettings, FactorSettings


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="STRING"):
        df = create_small_df(spark, zip(values), f"value {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_tenure_days_requires_valid_date_with_optional_zero_padding(apply):
    expected = {
        "2019-01-01": 365,
        "2019-1-1": 365,
        "2020-1-3": -2,
        "2019-02-29": None,
        "2019-01-01 10:00:00": None,
        "2019-01-01\n": None,
        " 2019-01-01": None,
        "2019": None,
        "0000-01-01": None,
        None: None,
    }
    days = apply(lambda col: profile.tenure_days(col, date(2020, 1, 1)), expected)
    assert days == list(expected.values())


def test_friend_count_counts_every_comma_separated_token(apply):
    friend_lists = [None, "", "None", "a, b", "a,b,", ",", "é,\U0001f600"]
    assert apply(profile.friend_count, friend_lists) == [0, 0, 1, 2, 3, 2, 2]


def test_friend_ids_are_deduplicated_and_exclude_self(apply):
    actual = apply(
        lambda col: profile.friend_ids(col, lit("me")),
        [None, "None", "a, b,, a,me, A "],
    )
    assert actual == [[], [], ["a", "b", "A"]]


def test_category_tokens_preserve_whitespace_and_duplicates(apply):
    assert apply(profile.category_tokens, ["A, B,, ,A", "", None]) == [
        ["A", " B", " ", "A"],
        [],
        [],
    ]


def test_clamp_rating_preserves_null_and_nan(apply):
    *clamped, nan_result = apply(
        scores.clamp_rating, [0.4, 3.2, 5.3, None, math.nan], "DOUBLE"
    )
    assert clamped == [1.0, 3.2, 5.0, None]
    assert math.isnan(nan_result)


def test_blend_applies_weight_to_first_score(apply):
    assert apply(lambda x: scores.blend(x, lit(4.0), 0.2), [3.0, 4.0], "DOUBLE") == [
        3.8,
        4.0,
    ]


def test_array_arithmetic(apply):
    arrays = [[1.0, 2.0], [], None]
    assert apply(scores.array_mean, arrays, "ARRAY<DOUBLE>") == [1.5, None, None]
    assert apply(lambda x: scores.dot(x, x), arrays, "ARRAY<DOUBLE>") == [
        5.0,
        0.0,
        None,
    ]


def test_double_literals_are_exact(apply):
    values = [0.1 + 0.2, -1e-300, 2.0**70, math.inf, None]
    assert apply(lambda _: double_array(values), ["row"]) == [values]


def test_default_settings_match_production_values():
    settings = EnsembleSettings.from_dict({})
    tree, factor = settings.tree, settings.factor
    assert (settings.members, settings.blend_weight, settings.seed) == (10, 0.2, 553)
    assert (tree.trees, tree.max_depth, tree.min_leaf_rows, tree.learning_rate) == (
        500,
        5,
        5,
        0.1,
    )
    assert (factor.n_factors, factor.penalty, factor.passes) == (2, 0.1, 50)


@pytest.mark.parametrize("wrong", [{"penalty": 0}, {"passes": 0}, {"relaxation": 2}])
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError):
        FactorSettings(**wrong)
