"""Test sum-of-squares bin packing against brute force, and that packing preserves every token."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from pyspark.sql.functions import spark_partition_id

from starcast.llm import packing
from starcast.llm.packing import pack_documents, pack_sum_of_squares
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_reference_tokenizer,
    random_sentence,
    with_conflicting_columns,
)


def count_gapless_sequences(pieces: list, capacity: int) -> int:
    """Count sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def test_each_bin_assignment_minimizes_sum_of_squares():
    lengths = np.sort(np.random.default_rng(17).integers(1, 21, 200))[::-1]
    bins, offsets = pack_sum_of_squares(lengths, 20)
    loads = Counter()

    def sum_of_squares(bin_id: int, length: int) -> int:
        gaps = Counter(
            20 - load for load in (loads + Counter({bin_id: length})).values()
        )
        return sum(n**2 for gap, n in gaps.items() if gap)

    for length, chosen_bin, offset in zip(lengths, bins, offsets):
        candidates = [bin_id for bin_id, load in loads.items() if load + length <= 20]
        if not candidates or len(loads) < math.ceil(lengths.sum() / 20):
            candidates.append(len(loads))
        assert chosen_bin in candidates and offset == loads[chosen_bin]
        assert sum_of_squares(chosen_bin, length) == min(
            sum_of_squares(bin_id, length) for bin_id in candidates
        )
        loads[chosen_bin] += length


def test_bin_count_is_near_optimal():
    lengths = np.random.default_rng(18).lognormal(6, 1, 8000).astype(int) % 1024 + 1
    assert (
        pack_sum_of_squares(lengths, 1024)[0].max() + 1 < 1.003 * lengths.sum() / 1024
    )


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 60_000)
    rng = random.Random(19)
    tokenizer = load_reference_tokenizer()
    texts = (
        [random_sentence(rng, rng.randrange(60)) for _ in range(200)]
        + [random_sentence(rng, 20_000)]
        + EDGE_CASE_TEXTS
    )
    texts += [" a" * n_tokens for n_tokens in (62, 63, 64, 127)]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0]), (0, "the same id")]
    expected = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "").ids + [2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -64))):
            start = max(end - 64, 0)
            token_bytes = np.array(ids[start:end], "<u4").tobytes()
            expected[doc_id, piece, start, end - start, token_bytes] += 1

    docs = with_conflicting_columns(make_documents(spark, rows))
    pieces = pack_documents(docs, capacity=64).collect()
    assert Counter(piece[:5] for piece in pieces) == expected
    assert (
        count_gapless_sequences(pieces, 64)
        < 1.02 * sum(piece.length for piece in pieces) / 64
    )
    assert Counter(
        pack_documents(docs.repartition(5), capacity=64).collect()
    ) == Counter(pieces)


def test_shard_of_duplicate_rows_is_packed_in_batches(spark, spark_conf, monkeypatch):
    monkeypatch.setattr(packing, "MAX_HELD_TOKENS", 100)
    spark_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    pieces = pack_documents(
        make_documents(spark, [(1, " a a a")] * 100), capacity=8
    ).collect()
    assert (len(pieces), count_gapless_sequences(pieces, 8)) == (100, 50)


def test_heavily_duplicated_row_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 12_000)
    rows = [*[(None, " a a a")] * 1001, *[(-1, None)] * 3, *enumerate([" b b"] * 1000)]
    packed_df = pack_documents(make_documents(spark, rows), capacity=8)
    pieces = packed_df.withColumn("task", spark_partition_id()).collect()
    expected = Counter((doc_id, len(text or "") // 2 + 1) for doc_id, text in rows)
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == expected
    assert count_gapless_sequences(pieces, 8) < 1020
    assert max(Counter(piece.task for piece in pieces).values()) < 400


def test_large_corpus_increases_shard_size_to_limit_shard_count(spark, monkeypatch):
    monkeypatch.setattr(packing, "SMALL_SHARDS", 2)
    monkeypatch.setattr(packing, "SHARD_BYTES", 700)
    monkeypatch.setattr(packing, "MAX_SHARD_BYTES", 7000)
    packed_df = pack_documents(make_documents(spark, [" a a a"] * 300), capacity=8)
    pieces = packed_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(piece.doc_id for piece in pieces) == list(range(300))
    assert {piece.task for piece in pieces} == {0, 1, 2}
    assert count_gapless_sequences(pieces, 8) <= 151


def test_packing_handles_empty_input(spark):
    assert pack_documents(make_documents(spark, [])).collect() == []
