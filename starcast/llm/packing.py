"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) counts open sequences by their gap (remaining capacity), and
places each piece so as to minimize the sum of the squared counts. This keeps many different gap
sizes available, so later pieces tend to find an exact fit.

Documents are hash-partitioned into shards of bounded size, and each shard is tokenized and packed
independently. Texts are shuffled once, tokens are never shuffled, and the result doesn't depend on
the cluster. If a row has enough duplicates to overfill its shard, an extra shuffle first counts
them, and they are then distributed across shards in batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from starcast.cluster import compute_task_count
from starcast.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from starcast.llm.bpe import Vocabulary
from starcast.llm.frames import clean_text
from starcast.llm.words import slice_by_bytes

# Beyond this many default-size shards, the shard size grows instead to avoid tiny shuffle blocks:
# 100 TB then takes a hundred thousand tasks rather than four million.
SMALL_SHARDS = 4096
SHARD_BYTES = 24 << 20
MAX_SHARD_BYTES = 1 << 30
# Maximum fraction of a shard that one batch of duplicate rows may fill.
BATCH_FRACTION = 0.25
# Large shards, and shards with very long texts, are packed in chunks of this many tokens.
MAX_HELD_TOKENS = 24 << 20

# Per-row overhead added to the text size when estimating shard sizes.
_ROW_BYTES = 64
_NO_FIT = np.iinfo(np.int64).max


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and its offset within that bin.

    Items are placed longest first, and ties go to the fullest bin. All items are known up front,
    which gives a lower bound on the bin count; past it, a bin is opened only if no open bin fits.
    """
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    bins_by_gap = [[] for _ in range(capacity)]
    gap_counts = np.zeros(capacity + 1, np.int64)
    n_bins = 0
    min_bins = math.ceil(lengths.sum() / capacity)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        # Change in the sum of squares, indexed by the new gap. Full and unopened bins are excluded.
        delta = 2 * (gap_counts[: capacity + 1 - length] - gap_counts[length:] + 1)
        delta[0] -= 1
        delta[-1] = delta[-1] - 1 if n_bins < min_bins else _NO_FIT - 1
        delta[:-1][gap_counts[length:capacity] == 0] = _NO_FIT
        new_gap = int(delta.argmin())
        gap = new_gap + length
        if gap == capacity:
            bin_id, n_bins = n_bins, n_bins + 1
        else:
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if new_gap:
            bins_by_gap[new_gap].append(bin_id)
            gap_counts[new_gap] += 1
        bins[item], offsets[item] = bin_id, capacity - gap
    return bins, offsets


def _pieces(
    doc_ids: pa.Array, tokens: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    """Append ``end_id`` to each document and split it so that only its first piece can be short."""
    token_offsets = tokens.offsets.to_numpy()
    ids = np.insert(tokens.values.to_numpy(), token_offsets[1:], end_id).astype("<u4")
    sizes = np.diff(token_offsets).astype(np.int64) + 1
    n_pieces = -(-sizes // capacity)
    doc_index = np.repeat(np.arange(len(sizes)), n_pieces)
    piece_index = concat_ranges(np.zeros_like(sizes), n_pieces)
    end = sizes[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(ids, lengths_to_offsets(end - start) * ids.itemsize),
        }
    )


def _bounded_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        n_tokens += batch["length"].sum().as_py()
        if n_tokens >= MAX_HELD_TOKENS:
            yield pa.Table.from_batches(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _partition_by_shard(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``(doc_id, text)`` rows with one partition per shard, and the shard count."""
    row_bytes = octet_length("text") + _ROW_BYTES
    max_batch_bytes = BATCH_FRACTION * SHARD_BYTES
    total_bytes, max_duplicate_bytes = (
        rows.groupBy(xxhash64(*rows.columns))
        .agg(F.sum(row_bytes).alias("size"), count("*").alias("n"))
        .selectExpr(
            "coalesce(sum(size), 1)", "coalesce(max(size) FILTER (WHERE n > 1), 0)"
        )
        .first()
    )
    n_shards = compute_task_count(
        total_bytes, SHARD_BYTES, MAX_SHARD_BYTES, SMALL_SHARDS
    )

    def hash_partition(df: DataFrame) -> DataFrame:
        shard = pmod(xxhash64(*df.columns), lit(n_shards))
        return df.repartitionById(n_shards, shard.cast("int"))

    if max_duplicate_bytes <= max_batch_bytes:
        return hash_partition(rows), n_shards
    row_batches = (
        rows.groupBy(rows.columns)
        .agg(
            count("*").alias("n"),
            greatest(floor(max_batch_bytes / row_bytes), lit(1)).alias("step"),
        )
        .selectExpr("*", "explode(sequence(0L, n - 1, step)) AS earlier")
    )
    exploded = hash_partition(row_batches).selectExpr(
        "*", "explode(sequence(1L, least(step, n - earlier)))"
    )
    return exploded.select(rows.columns), n_shards


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    *,
    capacity: int = 1024,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences of up to ``capacity`` tokens, returning one row per piece.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text is one
    token. Only documents longer than ``capacity`` are split: the first piece holds the remainder
    and the rest are full. Every row is packed, including duplicates and rows with a null id; other
    input columns are ignored.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (within the document),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``
    (within the sequence).
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    spark = docs.sparkSession
    get_vocabulary = Vocabulary.load(spark, vocabulary_path).on_workers(spark)
    rows = docs.select(
        col(id_column).alias("doc_id"), clean_text(text_column).alias("text")
    )
    shards, n_shards = _partition_by_shard(rows)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = get_vocabulary()
        shard = TaskContext.get().partitionId()
        n_sequences = 0
        pieces = (
            _pieces(
                batch["doc_id"][row_slice],
                vocabulary.encode(batch["text"][row_slice]),
                capacity,
                end_id,
            )
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], 4 << 20)
        )
        for table in _bounded_tables(pieces):
            bins, offsets = pack_sum_of_squares(table["length"].to_numpy(), capacity)
            sequence_ids = (n_sequences + bins) * n_shards + shard
            n_sequences += bins.max() + 1
            table = table.append_column("sequence_id", pa.array(sequence_ids))
            yield from table.append_column("offset", pa.array(offsets)).to_batches()

    schema = (
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece INT, start BIGINT,"
        " length BIGINT, ids BINARY, sequence_id BIGINT, offset BIGINT"
    )
    return shards.sortWithinPartitions(xxhash64(*rows.columns)).mapInArrow(
        pack_shard, schema
    )
