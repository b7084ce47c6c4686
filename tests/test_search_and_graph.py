"""Test nearest-neighbour search and connected components against brute-force references."""

import numpy as np
import pytest

from starcast.cluster import create_small_df
from starcast.operators import cells, graph, nearest, recommendation
from starcast.operators.factor_model import FactorModel
from starcast.operators.graph import add_friend_rating_features, rating_components
from starcast.operators.recommendation import find_similar_businesses
from starcast.queries import exploration
from starcast.queries.workspace import Workspace
from tests.support import assert_same_rows, to_sorted_pandas, table


@pytest.mark.parametrize(
    ("metric", "cost"),
    [
        (cells.SQUARED_DISTANCE, lambda query, point: ((query - point) ** 2).sum()),
        (cells.NEGATIVE_DOT_PRODUCT, lambda query, point: -query @ point),
    ],
    ids=["distance", "dot product"],
)
def test_nearest_is_exact_with_ties_duplicates_and_exclusions(
    spark, everything_is_large, monkeypatch, metric, cost
):
    for name, value in {
        "CELL_POINTS": 1,
        "TILE_POINTS": 25,
        "TILE_QUERIES": 10,
        "SPARE_COPIES": 4,
    }.items():
        monkeypatch.setattr(nearest, name, value)
    rng = np.random.default_rng(5)
    vectors = np.vstack([np.full((200, 3), 7.0), rng.integers(-6, 7, (400, 3))])
    points = {f"p{i:03}": vector for i, vector in enumerate(vectors)}
    queries = {f"q{i}": vector for i, vector in enumerate(vectors[196:260])} | {
        "zero": np.zeros(3)
    }
    ids = list(points)
    excluded = {
        "q0": ids[:150],
        "q1": ids[2:],
        "q2": ids,
        "q3": ids[:4],
        "q9": ids[::2],
        "absent": ["p000"],
    }

    actual = nearest.nearest(
        create_small_df(
            spark, queries.items(), "query_id STRING, vector ARRAY<DOUBLE>"
        ),
        create_small_df(spark, points.items(), "point_id STRING, vector ARRAY<DOUBLE>"),
        3,
        metric,
        create_small_df(
            spark,
            ((q, p) for q in excluded for p in excluded[q]),
            "query_id STRING, point_id STRING",
        ),
    )
    expected = []
    for query_id, query in queries.items():
        costs = sorted(
            (float(cost(query, points[p])), p)
            for p in set(ids) - set(excluded.get(query_id, ()))
        )
        expected += [
            (query_id, p, value, rank)
            for rank, (value, p) in enumerate(costs[:3], start=1)
        ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("leaders_per_place", "most_searched"), [(50, 5), (1, 100)])
def test_only_unresolved_users_fall_back_to_full_search(
    spark, monkeypatch, leaders_per_place, most_searched
):
    rng = np.random.default_rng(3)
    users = {f"u{i}": rng.integers(-8, 9, 3) / 4 for i in range(100)}
    businesses = {f"b{i:04}": rng.normal(0, 8, 3).round() / 4 for i in range(2000)}
    rated = {user: set(rng.choice(list(businesses), 200).tolist()) for user in users}
    rated |= {"u0": set(businesses), "u1": set(list(businesses)[2:])}
    terms = create_small_df(
        spark,
        (
            (side, name, 1, values[0], values[1:])
            for side, vectors in (("user", users), ("business", businesses))
            for name, values in vectors.items()
        ),
        "side STRING, id STRING, n BIGINT, bias DOUBLE, factors ARRAY<DOUBLE>",
    )
    pairs = [
        (user, business) for user, rated_ids in rated.items() for business in rated_ids
    ]
    ratings = create_small_df(
        spark, pairs + pairs[::7], "user_id STRING, business_id STRING"
    )
    query_counts = []

    def nearest_spy(queries, *args, **kwargs):
        query_counts.append(queries.count())
        return nearest.nearest(queries, *args, **kwargs)

    monkeypatch.setattr(recommendation, "nearest", nearest_spy)
    monkeypatch.setattr(recommendation, "LEADERS_PER_PLACE", leaders_per_place)
    actual = recommendation.recommend_top_businesses(
        FactorModel(3.0, 2, terms), ratings, k=3
    )
    expected = []
    for user, p in users.items():
        unrated = (
            (name, q) for name, q in businesses.items() if name not in rated[user]
        )
        costs = sorted(
            (-float(3 + p[0] + q[0] + p[1:] @ q[1:]), name) for name, q in unrated
        )
        ranked = enumerate(costs[:3], start=1)
        expected += [
            (user, rank, len(costs), name, -cost) for rank, (cost, name) in ranked
        ]
    assert_same_rows(actual.drop("prediction"), expected)
    assert 2 <= sum(query_counts) <= most_searched


def test_similar_businesses_match_brute_force_top_five(spark, data_dir, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_POINTS", 200)
    businesses = to_sorted_pandas(
        Workspace(spark, data_dir).saved_store().businesses.read(), "business_id"
    )
    vectors = np.stack(businesses.embedding)
    distances = np.stack(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)

    actual = to_sorted_pandas(
        exploration.similar_businesses(spark, data_dir), "business_id", "list_rank"
    )
    indices = (
        businesses.business_id.searchsorted(actual.business_id),
        businesses.business_id.searchsorted(actual.neighbor_id),
    )
    np.testing.assert_allclose(actual.distance, distances[indices])
    np.testing.assert_allclose(actual.distance, np.sort(distances)[:, :5].ravel())
    assert not actual.duplicated(["business_id", "neighbor_id"]).any()


def test_similar_businesses_returns_all_others_when_fewer_than_k(spark):
    businesses = create_small_df(
        spark,
        [("a", [0.0]), ("b", [0.0]), ("c", [2.0])],
        "business_id STRING, embedding ARRAY<DOUBLE>",
    )
    neighbours = {
        "a": [("b", 0.0), ("c", 2.0)],
        "b": [("a", 0.0), ("c", 2.0)],
        "c": [("a", 2.0), ("b", 2.0)],
    }
    expected = [
        (name, rank, *entry)
        for name in neighbours
        for rank, entry in enumerate(neighbours[name], start=1)
    ]
    assert_same_rows(find_similar_businesses(businesses), expected)


def reference_connected_components(pairs):
    neighbours = {}
    for user_id, business_id in pairs:
        neighbours.setdefault(("user", user_id), []).append(("business", business_id))
        neighbours.setdefault(("business", business_id), []).append(("user", user_id))
    rows, unvisited = [], set(neighbours)
    while unvisited:
        members = [unvisited.pop()]
        for node in members:
            reached = unvisited.intersection(neighbours[node])
            members += reached
            unvisited -= reached
        users = [node for node in members if node[0] == "user"]
        summary = (
            min(users)[1],
            len(users),
            len(members) - len(users),
            sum(len(neighbours[u]) for u in users),
        )
        rows += [(*node, *summary) for node in members]
    return rows


def test_components_match_reference_on_sample_ratings(spark, data_dir):
    pairs = table(data_dir, "ratings")[["user_id", "business_id"]].to_numpy()
    assert_same_rows(
        exploration.rating_graph_components(spark, data_dir),
        reference_connected_components(pairs),
    )


def test_components_handle_long_chain_hub_and_overlapping_ids(
    spark, everything_is_large
):
    chain = [(f"c{(i + 1) // 2}", f"c{i // 2}") for i in range(1500)]
    hub = [(f"fan{i}", "hub") for i in range(700)]
    pairs = [*chain, *hub, ("hub", "fan1"), ("hub", "fan1"), ("", "")]
    ratings = create_small_df(spark, pairs, "user_id STRING, business_id STRING")
    assert_same_rows(rating_components(ratings), reference_connected_components(pairs))
    assert rating_components(ratings.limit(0)).isEmpty()


def test_friend_features_use_latest_rating_without_materializing_all_ratings(
    spark, monkeypatch
):
    rating_rows = [
        ("f", "busy", 1.0),
        ("f", "busy", 5.0),
        ("f", "quiet", 4.0),
        ("f", "quiet", 2.0),
    ]
    rating_rows += [(f"stranger{i}", "busy", 3.0) for i in range(100)]
    ratings = create_small_df(
        spark,
        ((line_no, *row) for line_no, row in enumerate(rating_rows)),
        "line_no BIGINT, user_id STRING, business_id STRING, stars DOUBLE",
    )
    users = create_small_df(
        spark, [(1, "u", "f,g,h")], "line_no INT, user_id STRING, friends STRING"
    )
    expected = [
        ("u", "busy", 3, 1, 5.0),
        ("u", "quiet", 3, 1, 2.0),
        ("v", "busy", 0, 0, None),
    ]
    pairs = create_small_df(
        spark, (row[:2] for row in expected), "user_id STRING, business_id STRING"
    )
    materialized, materialize = [], graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    assert_same_rows(add_friend_rating_features(pairs, ratings, users), expected)
    assert max(df.count() for df in materialized) == 3


def test_candidate_count_deduplicates_repeated_ratings(spark):
    terms = [("user", name, 1, 0.0, [1.0]) for name in "uv"]
    terms += [
        ("business", name, 1, float(bias), [1.0]) for bias, name in enumerate("abcd")
    ]
    schema = "side STRING, id STRING, n BIGINT, bias DOUBLE, factors ARRAY<DOUBLE>"
    model = FactorModel(0.0, 1, create_small_df(spark, terms, schema))
    pairs = ["ud", "ud", "ud", "uc", "uc", "va"]
    ratings = create_small_df(spark, pairs, "user_id STRING, business_id STRING")
    actual = recommendation.recommend_top_businesses(model, ratings, k=1)
    assert_same_rows(
        actual.select("user_id", "business_id", "n_candidates"),
        [("u", "b", 2), ("v", "d", 3)],
    )
