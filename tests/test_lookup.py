"""Tests for dimension joins with skewed (hot) keys."""

import pytest
from pyspark.sql.functions import lit, raise_error, spark_partition_id, xxhash64

from starcast.cluster import materialize, create_small_df
from starcast.operators import graph
from starcast.operators import lookup as lookup_module
from starcast.operators.features import FeatureTable, enrich_pairs
from starcast.operators.lookup import join_dimensions
from starcast.schemas import RATINGS
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def facts(spark):
    return spark.range(3000).selectExpr(
        "id AS line_no",
        "IF(id % 3 = 0, 'hot', nullif(string(id % 500), '7')) AS a",
        "id % 5 AS b",
    )


@pytest.fixture
def names(spark):
    return spark.range(400).selectExpr(
        "IF(id < 2, 'hot', string(id)) AS a", "id AS name"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("max_salted_keys", [2, 100])
def test_salted_join_matches_plain_join(
    spark, everything_is_large, monkeypatch, facts, names, how, max_salted_keys
):
    monkeypatch.setattr(lookup_module, "MAX_SALTED_KEYS", max_salted_keys)
    pairs = spark.range(3).selectExpr("'hot' AS a", "id AS b", "-id AS note")
    joined = join_dimensions(facts, (names, "a"), (pairs, ["a", "b"]), how=how)
    assert joined.columns == ["line_no", "a", "b", "name", "note"]
    assert_same_rows(
        joined,
        facts.join(names, "a", how).join(pairs, ["a", "b"], how).select(joined.columns),
    )


def test_hot_key_is_spread_across_partitions(
    everything_is_large, spark_conf, facts, names
):
    spark_conf("spark.sql.adaptive.enabled", "false")
    joined = join_dimensions(facts, (names.filter("name > 0"), "a"))
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 600


def test_salt_count_scales_per_key_with_thousands_of_hot_keys(
    spark, everything_is_large
):
    key_counts = spark.range(6000).selectExpr(
        "id", "CASE WHEN id = 0 THEN 50000 WHEN id <= 5000 THEN 30 ELSE 20 END AS n"
    )
    hot_keys = lookup_module.get_hot_keys(key_counts.union(key_counts), "id", "n")
    assert_same_rows(hot_keys.groupBy("_n_salts").count(), [(5000, 1), (3, 5000)])
    assert lookup_module.get_hot_keys(key_counts.filter("id > 5000"), "id", "n") is None


def test_dimension_is_broadcast_only_within_threshold(spark_conf, capsys, facts, names):
    for threshold, expected_join in (
        ("1MB", "BroadcastHashJoin"),
        ("100", "SortMergeJoin"),
    ):
        spark_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
        join_dimensions(facts, (names, "a")).explain()
        assert expected_join in capsys.readouterr().out


def test_precomputed_counts_skip_hot_key_scan(everything_is_large, facts):
    key_counts = materialize(facts.groupBy("a").count())
    failing_facts = facts.filter(raise_error(lit("the facts were scanned")).isNull())
    assert "_salt" in get_physical_plan(
        join_dimensions(failing_facts, (key_counts, "a", "count"))
    )


def test_few_pairs_with_long_friend_list_are_spread_across_partitions(
    spark, everything_is_large, spark_conf, monkeypatch
):
    spark_conf("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(lookup_module, "HOT_KEY_ROWS", 100)
    friends = [f"f{i}" for i in range(60)]
    users = create_small_df(
        spark,
        [(1, "hub", ",".join(friends))],
        "line_no BIGINT, user_id STRING, friends STRING",
    )
    pairs = spark.range(16).selectExpr(
        "'hub' AS user_id", "concat('b', id) AS business_id"
    )
    rating_rows = [(1, friend, f"b{i}", 4.0) for friend in friends for i in range(16)]
    ratings = create_small_df(spark, rating_rows, RATINGS)
    materialized_dfs = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )

    actual = graph.add_friend_rating_features(pairs, ratings, users)
    assert_same_rows(
        actual.select("n_friends_rated", "friend_mean_stars"), [(60, 4.0)] * 16
    )
    exploded_df = next(
        df for df in materialized_dfs if df.columns == [*pairs.columns, "friend_id"]
    )
    partition_sizes = [
        row["count"]
        for row in exploded_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 16 * 60
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_small_batch_prefilters_dimensions_with_semi_join(spark, spark_conf):
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "1000")

    def make_dimension(side: str, value_col: str):
        return spark.range(10_000).selectExpr(
            f"string(id) AS {side}_id", f"double(id) AS {value_col}"
        )

    tables = [
        FeatureTable.of(side, make_dimension(side, side))
        for side in ("user", "business")
    ]
    extra_dimensions = {
        side: make_dimension(side, f"{side}_term") for side in ("user", "business")
    }
    pairs = create_small_df(
        spark, [("7", "unknown")], "user_id STRING, business_id STRING"
    )
    enriched = enrich_pairs(pairs, *tables, extra_dimensions)
    assert get_physical_plan(enriched).count("LeftSemi, BuildRight") == 4
    assert_same_rows(enriched, [("7", "unknown", True, False, 7.0, 4999.5, 7.0, None)])


@pytest.mark.parametrize(
    ("words", "most"), [(1, 5_000), (lookup_module.SIEVE_WORDS, 110)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(lookup_module, "SIEVE_WORDS", words)
    df = spark.range(5_000).selectExpr(
        "id", "IF(id % 100 = 0, NULL, string(id)) AS name"
    )
    target_df = df.filter("id % 50 = 0")
    filtered_df = lookup_module.bloom_filter_rows(
        df, df.columns, target_df.select(xxhash64(*df.columns))
    )
    assert set(target_df.collect()) <= set(filtered_df.collect())
    assert filtered_df.count() <= most
