"""Aggregate n-gram counts across the cluster, shuffling only a few bytes per n-gram.

Nearly every trigram in a corpus is unique, so one row per n-gram would shuffle several times the
corpus size. Instead, each task pre-aggregates its counts and sends one compressed, columnar block
to each shard. N-grams are partitioned by the hash of the whole n-gram, so neither frequent words
nor frequent contexts cause skew. When there are so many shards that blocks would be tiny, the
shuffle runs in multiple hops, each partitioning on a few more leading bits of the hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from starcast.llm.arrays import (
    lengths_to_offsets,
    hash_columns,
    downcast_unsigned,
    to_python_list,
    run_start_mask,
    stable_argsort,
)
from starcast.llm.hash_arrays import ShardedHashTable, leading_bits

BLOCKS_SCHEMA = "shard INT, block BINARY"

# A task splits its counts into at most 2 ** HOP_BITS blocks.
HOP_BITS = 10
# Hash n-grams in batches of this size so that the working set fits in the CPU cache.
_CPU_CACHE_ROWS = 1 << 14


@dataclass(frozen=True)
class NgramCounts:
    """Columnar n-gram counts: one unsigned array per token position, and one per count type."""

    grams: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def concat(cls, parts: Iterable[NgramCounts]) -> NgramCounts:
        grams, counts = zip(*((part.grams, part.counts) for part in parts))
        return cls(
            [*map(np.concatenate, zip(*grams))], [*map(np.concatenate, zip(*counts))]
        )

    def summed(self) -> tuple[np.ndarray, NgramCounts]:
        """Return the sorted hashes of the distinct n-grams, and their totals in the same order."""
        hashes = np.empty(len(self.grams[0]), np.uint64)
        for start in range(0, len(hashes), _CPU_CACHE_ROWS):
            rows = slice(start, start + _CPU_CACHE_ROWS)
            hashes[rows] = hash_columns(column[rows] for column in self.grams)
        order = stable_argsort(hashes)
        is_first = run_start_mask(hashes[order])
        # Most n-grams occur once, so start from each first occurrence and add only the duplicates.
        dup_positions = np.flatnonzero(~is_first)
        first_rows = order[is_first]
        dup_rows = order[dup_positions]
        group_ids = dup_positions - np.arange(1, len(dup_positions) + 1)
        totals = []
        for column in self.counts:
            total = column.take(first_rows).astype(np.int64)
            np.add.at(total, group_ids, column.take(dup_rows).astype(np.int64))
            totals.append(downcast_unsigned(total))
        return hashes[first_rows], NgramCounts(
            [column[first_rows] for column in self.grams], totals
        )

    def blocks(self, table: ShardedHashTable, prefix_bits: int = 0) -> pa.RecordBatch:
        """Serialize the totals into blocks for the next shuffle hop to their shards of ``table``.

        Each block is sorted by the first token, which is delta-encoded. It stores the byte width of
        each column, followed by each column's byte planes: all lowest bytes, all second bytes, etc.
        """
        hashes, totals = self.summed()
        shards = downcast_unsigned(
            leading_bits(hashes, min(prefix_bits + HOP_BITS, table.shard_bits))
        )
        order = stable_argsort(totals.grams[0])
        order = order[np.argsort(shards[order], kind="stable")]
        starts = np.flatnonzero(run_start_mask(shards[order]))
        first_tokens, *other_columns = (
            downcast_unsigned(column)[order]
            for column in (*totals.grams, *totals.counts)
        )
        deltas = first_tokens - np.roll(first_tokens, 1)
        deltas[starts] = first_tokens[starts]

        widths = bytes(column.itemsize for column in (deltas, *other_columns))
        planes = [
            plane
            for column in (deltas, *other_columns)
            for plane in column.view("u1").reshape(-1, column.itemsize).T.copy()
        ]
        compressor = zstandard.ZstdCompressor(level=1)
        blocks = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(order)]):
            stream = compressor.compressobj((end - start) * len(planes))
            chunks = [widths]
            for plane in planes:
                chunks.append(stream.compress(plane[start:end]))
                chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
            blocks.append(b"".join([*chunks, stream.flush()]))
        shard_ids = shards[order[starts]].astype(np.int32)
        return pa.record_batch(
            {"shard": shard_ids, "block": pa.array(blocks, pa.binary())}
        )

    @classmethod
    def from_block(cls, block: bytes, order: int, n_counts: int) -> NgramCounts:
        """Deserialize a block of n-grams of ``order`` tokens. An empty block yields no n-grams."""
        widths, payload = block[: order + n_counts], block[order + n_counts :]
        widths = list(widths) or [1] * (order + n_counts)
        planes = np.frombuffer(payload and zstandard.decompress(payload), "u1").reshape(
            sum(widths), -1
        )
        deltas, *other_columns = (
            column_planes.T.copy().view(f"u{len(column_planes)}").ravel()
            for column_planes in np.split(planes, lengths_to_offsets(widths)[1:-1])
        )
        columns = [np.cumsum(deltas, dtype=deltas.dtype), *other_columns]
        return cls(columns[:order], columns[order:])


def sum_by_shard(
    blocks: DataFrame,
    table: ShardedHashTable,
    shape: tuple[int, int],
    finalize: Callable[[int, np.ndarray, NgramCounts], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Sum the counts by shard and call ``finalize(shard, hashes, totals)`` in each shard's task.

    ``finalize`` is also called for empty shards, and the result contains the blocks it returns.
    ``shape`` is the number of tokens and the number of counts per n-gram.
    """

    def decode_blocks(rows: pa.Table) -> NgramCounts:
        return NgramCounts.concat(
            NgramCounts.from_block(block, *shape)
            for block in to_python_list(rows["block"])
        )

    def merge_and_split(
        prefix_bits: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if received := list(batches):
            yield decode_blocks(pa.Table.from_batches(received)).blocks(
                table, prefix_bits
            )

    def sum_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        yield from finalize(rows["shard"][0].as_py(), *decode_blocks(rows).summed())

    for prefix_bits in range(HOP_BITS, table.shard_bits, HOP_BITS):
        # Salt by source partition, not block content, so a retried task routes counts identically.
        n_salts = table.n_shards >> prefix_bits
        target_partition = col("shard") * n_salts + spark_partition_id() % n_salts
        shuffled = blocks.withColumn("place", target_partition).repartitionById(
            table.n_shards, "place"
        )
        blocks = shuffled.mapInArrow(
            partial(merge_and_split, prefix_bits), BLOCKS_SCHEMA
        )
    shard_ids = blocks.sparkSession.range(table.n_shards, numPartitions=1)
    empty_blocks = shard_ids.selectExpr("int(id) AS shard", "x'' AS block")
    shards = blocks.union(empty_blocks).repartitionById(table.n_shards, "shard")
    return shards.mapInArrow(sum_shard, BLOCKS_SCHEMA)
