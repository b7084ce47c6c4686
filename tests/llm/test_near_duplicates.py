"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starcast.cluster import materialize, create_small_df
from starcast.llm import linking, near_duplicates
from starcast.llm.minhash import MinHash
from starcast.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents,
    random_words,
    random_sentence,
    with_conflicting_columns,
    split_words,
)


def brute_force_groups(texts: dict[int, str], width: int) -> Counter:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {" ".join(words[start : start + width]) for start in starts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return Counter(
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i])) for i in shingles
    )


def make_near_duplicate_texts() -> list[str]:
    """Generate copies near the similarity threshold, a long transitive chain and partial overlaps."""
    rng = random.Random(4)
    original, chain_words, shared_passage = (
        random_words(rng, count) for count in (100, 400, 60)
    )

    def make_edited_copy(n_edits: int) -> list[str]:
        positions = rng.sample(range(100), n_edits)
        return [
            random_sentence(rng, 1) if i in positions else w
            for i, w in enumerate(original)
        ]

    word_lists = [
        *(make_edited_copy(rng.randrange(6)) for _ in range(70)),
        *(chain_words[start : start + 100] for start in range(0, 300, 8)),
        *(shared_passage + random_words(rng, rng.randrange(4, 40)) for _ in range(40)),
        *[original] * 30,
    ]
    # With four-word shingles, these pairs have Jaccard similarities of exactly 0.8 and just below.
    for n_shared in (80, 79):
        words = random_words(rng, 103)
        word_lists += [words, words[: n_shared + 3]]
    texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2
    texts += [
        texts[0].upper().replace(" ", "\n\t"),
        "a b c",
        "A  B C",
        "a b",
        "a b c d",
    ]
    return rng.sample(texts, len(texts))


def test_groups_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    actual = group_near_duplicates(
        make_documents(spark, texts), MinHash(shingle_words=4)
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_groups(dict(enumerate(texts)), 4)


def test_groups_match_brute_force_with_small_blocks_and_salted_joins(
    spark, everything_is_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 6)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 4)
    texts = make_near_duplicate_texts()
    actual = group_near_duplicates(make_documents(spark, texts)).collect()
    assert Counter(map(tuple, actual)) == brute_force_groups(dict(enumerate(texts)), 5)


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(n_chunks=15, chunk_length=8, chunk_errors=2)]
)
def test_signatures_within_max_distance_share_a_bucket_key(minhash):
    rng = np.random.default_rng(5)

    def get_keys(signature):
        return set(minhash.bucket_keys(pa.array([signature.tobytes()]))[0])

    for _ in range(50):
        # Worst case: every chunk exceeds its error limit by one, then a single error is reverted.
        original = rng.integers(
            0, 2**16, (minhash.n_chunks, minhash.chunk_length), np.uint16
        )
        errors = rng.random(original.shape).argsort(axis=1) <= minhash.chunk_errors
        assert not get_keys(original) & get_keys(original ^ errors)
        errors.flat[rng.choice(np.flatnonzero(errors))] = False
        assert errors.sum() == minhash.max_distance and get_keys(original) & get_keys(
            original ^ errors
        )


def test_minhash_rejects_threshold_with_high_miss_probability():
    assert MinHash().miss_probability < 1e-6
    with pytest.raises(ValueError, match="miss"):
        MinHash(threshold=0.6)
    assert MinHash(threshold=0.6, chunk_errors=2).miss_probability < 1e-4


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rng = random.Random(6)
    long_text, duplicate_text, null_id_text, unique_text = (
        random_sentence(rng, count) for count in (300_000, 30, 30, 30)
    )
    rows = [
        (9, long_text),
        (7, long_text + " tail"),
        (8, long_text[: len(long_text) // 2] + random_sentence(rng, 150_000)),
        *[(1, duplicate_text, None, None)] * 2,
        (None, duplicate_text),
        *[(None, null_id_text)] * 2,
        (1, unique_text),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = deduplicated_df.collect()
    assert to_multiset(actual, "doc_id", "text") == Counter(
        rows[i][:2] for i in (1, 2, 3, 6, 8, 9, 10)
    )
    assert_conflicting_columns_preserved(actual)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("in_memory", [0, 1000], ids=["contracted", "in memory"])
def test_connected_components_handles_long_chains(spark, monkeypatch, in_memory):
    monkeypatch.setattr(linking, "LINKS_IN_MEMORY", in_memory)
    nodes = random.Random(7).sample(range(60), 60)
    chains = [nodes[:45], nodes[45:58], nodes[58:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    stored_edges = materialize(create_small_df(spark, edges * 2, "a BIGINT, b BIGINT"))
    components = dict(linking.connected_components(stored_edges).collect())
    assert all(
        {components[node] for node in chain} == {components[chain[0]]} & {*chain}
        for chain in chains
    )
