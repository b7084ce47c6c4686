"""Test Hamming nearest-neighbour search against a brute-force scan."""

import random
from collections import Counter

import numpy as np
import pytest

from starcast.cluster import create_small_df
from starcast.llm import hamming_search
from starcast.llm.hamming_search import MultiIndex, find_nearest_codes, sign_code

CODES_SCHEMA = "id BIGINT, code BINARY"


def brute_force_search(
    codes: dict[int, int], queries: dict[int, int], k: int
) -> Counter:
    """Return the exact k nearest neighbours of each query, with codes given as integers."""
    neighbours = Counter()
    for query_id, query in queries.items():
        nearest = sorted(
            ((query ^ code).bit_count(), row_id) for row_id, code in codes.items()
        )[:k]
        neighbours.update(
            (query_id, i, d, rank) for rank, (d, i) in enumerate(nearest, start=1)
        )
    return neighbours


@pytest.mark.parametrize(
    ("n_bytes", "shard_rows", "wave_growth"),
    [(3, 300, 8), (8, 300, 8), (16, 300, 8), (3, 150, 2), (8, 150, 2)],
)
def test_tiled_search_matches_brute_force(
    spark, monkeypatch, n_bytes, shard_rows, wave_growth
):
    monkeypatch.setattr(hamming_search, "SHARD_ROWS", (shard_rows, shard_rows))
    monkeypatch.setattr(hamming_search, "WAVE_GROWTH", wave_growth)
    monkeypatch.setattr(hamming_search, "BLOCK_QUERIES", (40, 40))
    rng = random.Random(n_bytes)
    base_code = rng.getrandbits(8 * n_bytes)
    code_generators = (
        lambda: base_code,
        lambda: base_code ^ 1 << rng.randrange(8 * n_bytes),
        lambda: rng.getrandbits(8 * n_bytes),
    )
    codes = {row_id: rng.choice(code_generators)() for row_id in range(-300, 600)}
    codes_df = create_small_df(
        spark, [(i, code.to_bytes(n_bytes)) for i, code in codes.items()], CODES_SCHEMA
    )
    actual = find_nearest_codes(codes_df, codes_df.filter("id % 10 = 0"), k=7).collect()
    queries = {row_id: code for row_id, code in codes.items() if row_id % 10 == 0}
    assert Counter(map(tuple, actual)) == brute_force_search(codes, queries, 7)


def test_search_stops_once_radius_covers_kth_neighbour(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 2**16, (1000, 4), np.uint16)
    codes[1] = codes[0] ^ np.array([3, 1, 1, 1], np.uint16)
    index = MultiIndex(codes, 2)
    steps = []
    probe = MultiIndex._probe
    monkeypatch.setattr(
        index,
        "_probe",
        lambda queries, *step: steps.append(step) or probe(index, queries, *step),
    )
    assert index.search(codes[:1]).T.tolist() == [[0, 0, 0], [0, 5, 1]]
    assert steps == [(0, 0), (1, 0), (2, 0), (3, 0), (0, 1), (1, 1)]
    steps.clear()
    assert index.search(codes[:1], reach=2).T.tolist() == [[0, 0, 0]]
    assert steps == [(0, 0), (1, 0), (2, 0)]


def test_next_wave_is_not_pruned_for_query_with_fewer_than_k_neighbours(
    spark, monkeypatch
):
    monkeypatch.setattr(hamming_search, "SHARD_ROWS", (3, 3))
    monkeypatch.setattr(hamming_search, "WAVE_GROWTH", 2)
    codes = {f"row {number}": number * 37 % 256 for number in range(15)}
    rows = [(row_id, code.to_bytes(1)) for row_id, code in codes.items()]
    codes_df = create_small_df(spark, rows, "id STRING, code BINARY")
    assert Counter(
        map(tuple, find_nearest_codes(codes_df, codes_df).collect())
    ) == brute_force_search(codes, codes, 10)


def test_search_handles_edge_cases_and_fewer_than_k_rows(spark):
    edge_case_rows = [
        (1, b"\xff\xff"),
        (1, b"\x00"),
        *[(2, b"\x01")] * 2,
        (3, None),
        (None, b"a"),
        (4, b""),
    ]
    codes_df = create_small_df(spark, edge_case_rows, CODES_SCHEMA).selectExpr(
        "*", "0 AS shard", "0 AS block", "0 AS rank"
    )
    codes = {1: 0xFFFF, 2: 0x0100, 4: 0}
    assert Counter(
        map(tuple, find_nearest_codes(codes_df, codes_df).collect())
    ) == brute_force_search(codes, codes, 10)
    assert find_nearest_codes(codes_df.limit(0), codes_df).collect() == []
    assert find_nearest_codes(codes_df, codes_df.limit(0)).collect() == []


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, -0.0, 1e-9, 3.0], [], None]
    vectors_df = create_small_df(
        spark, [(vector,) for vector in vectors], "vector ARRAY<FLOAT>"
    )
    assert vectors_df.select(sign_code("vector")).collect() == [
        (b"\x85\x80",),
        (None,),
        (None,),
    ]
