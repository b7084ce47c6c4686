"""Exact k-nearest-neighbor search over binary codes by multi-index hashing (Norouzi et al., 2012).

Each code is split into ``m`` segments, each with its own hash table. Two codes that differ by more
than ``r`` bits in every segment have a Hamming distance of at least ``m * (r + 1)``, so the search
increases the radius one segment at a time and stops once ``k`` verified neighbors lie within the
distance searched exhaustively.

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
indexes one shard and searches it for one query block, and the results are merged into a top-k per
query. Shards are searched in waves of increasing size. A query's current ``k``-th neighbor bounds
the next wave, which searches only up to that distance and emits only rows that rank ahead of it.
The number of shuffled results therefore grows logarithmically with the number of shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    get,
    length,
    lit,
    lpad,
    nanvl,
    row_number,
    sequence,
    size,
    transform,
    unhex,
    when,
)

from starcast.cluster import create_small_df, compute_task_count
from starcast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    run_start_mask,
)
from starcast.llm.frames import settle

# (min, max) rows per shard and queries per block.
SHARD_ROWS = (1 << 14, 1 << 18)
BLOCK_QUERIES = (1 << 8, 1 << 18)
# Number of shards in the first wave, and the growth factor of the total searched per later wave.
WAVE_GROWTH = 8

_SEGMENT_DTYPE = np.dtype(np.uint16)
_SEGMENT_BITS = 8 * _SEGMENT_DTYPE.itemsize
# Queries per vectorized search, which bounds the number of candidates held in memory.
_QUERY_BATCH_SIZE = 32


def sign_code(vector: str | Column) -> Column:
    """Binarize a vector to one bit per component, set if positive; null for a null vector."""
    vector = col(vector) if isinstance(vector, str) else vector

    def encode_byte(offset: Column) -> Column:
        values = (nanvl(get(vector, offset + bit), lit(0.0)) for bit in range(8))
        bits = (
            when(value > 0, 128 >> bit).otherwise(0) for bit, value in enumerate(values)
        )
        return lpad(F.hex(sum(bits)), 2, "0")

    offsets = sequence(lit(0), size(vector) - 1, lit(8))
    return when(
        size(vector) > 0, unhex(array_join(transform(offsets, encode_byte), ""))
    )


def _first_k_mask(group_ids: np.ndarray, k: int) -> np.ndarray:
    """Return a mask selecting the first ``k`` entries in each run of equal ``group_ids``."""
    indices = np.arange(len(group_ids))
    return indices - np.maximum.accumulate(indices * run_start_mask(group_ids)) < k


class MultiIndex:
    """Per-segment hash tables over ``codes`` (one per row) for finding the ``k`` nearest rows."""

    def __init__(self, codes: np.ndarray, k: int):
        # Earlier rows win ties, so only the first k duplicates of a code can appear in a result.
        code_ids = np.unique(codes, axis=0, return_inverse=True)[1].ravel()
        sort_order = np.argsort(code_ids, kind="stable")
        self._rows = sort_order[_first_k_mask(code_ids[sort_order], k)]
        self._codes = codes[self._rows]
        self._k = min(k, len(codes))
        self._tables = [
            (
                np.argsort(values),
                lengths_to_offsets(np.bincount(values, minlength=1 << _SEGMENT_BITS)),
            )
            for values in self._codes.T
        ]
        masks = np.arange(1 << _SEGMENT_BITS)
        self._flips = [
            masks[np.bitwise_count(masks) == r] for r in range(_SEGMENT_BITS + 1)
        ]

    def _probe(self, queries: np.ndarray, segment: int, radius: int) -> np.ndarray:
        """Return ``(query, distance, row)`` for candidates that no earlier probe has found."""
        entries, offsets = self._tables[segment]
        buckets = queries[:, segment, None] ^ self._flips[radius]
        bucket_sizes = offsets[buckets + 1] - offsets[buckets]
        candidates = entries[
            concat_ranges(offsets[buckets].ravel(), bucket_sizes.ravel())
        ]
        query_idx = np.repeat(np.arange(len(queries)), bucket_sizes.sum(axis=1))
        segment_distances = np.bitwise_count(
            self._codes[candidates] ^ queries[query_idx]
        )
        is_new = segment_distances.argmin(axis=1) == segment
        distances = segment_distances[is_new].sum(axis=1, dtype=np.int64)
        return np.stack((query_idx[is_new], distances, self._rows[candidates[is_new]]))

    def search(
        self, queries: np.ndarray, reach: np.ndarray | float = np.inf
    ) -> np.ndarray:
        """Return sorted ``(query, distance, row)`` arrays of the nearest rows within ``reach``."""
        top_k = np.empty((3, 0), np.int64)
        active = np.arange(len(queries))
        kth_distance = np.full(len(queries), reach, float)
        probes = product(range(_SEGMENT_BITS + 1), range(len(self._tables)))
        # Any code not found by probes 0 through d has a Hamming distance greater than d.
        for searched_distance, (radius, segment) in enumerate(probes):
            candidates = self._probe(queries[active], segment, radius)
            candidates[0] = active[candidates[0]]
            top_k = np.hstack(
                (top_k, candidates[:, candidates[1] <= kth_distance[candidates[0]]])
            )
            top_k = top_k[:, np.lexsort(top_k[::-1])]
            top_k = top_k[:, _first_k_mask(top_k[0], self._k)]
            query_idx, distances, _ = top_k[:, ~_first_k_mask(top_k[0], self._k - 1)]
            kth_distance[query_idx] = distances
            active = np.flatnonzero(kth_distance > searched_distance)
            if not len(active):
                break
        return top_k


def _split_segments(codes: pa.ChunkedArray) -> np.ndarray:
    return (
        to_byte_buffer(codes.combine_chunks())[0]
        .view(_SEGMENT_DTYPE)
        .reshape(len(codes), -1)
    )


def _shard_waves(n_shards: int) -> Iterator[range]:
    start, stop = 0, WAVE_GROWTH
    while start < n_shards:
        yield range(start, min(stop, n_shards))
        start, stop = stop, stop * WAVE_GROWTH


def _neighbors_schema(rows: DataFrame, queries: DataFrame) -> str:
    row_id_type, query_id_type = (
        df.schema["id"].dataType.simpleString() for df in (rows, queries)
    )
    return f"query_id {query_id_type}, neighbor_id {row_id_type}, distance INT"


def _search_wave(
    rows: DataFrame, queries: DataFrame, k: int, shards: range, n_blocks: int
) -> DataFrame:
    """Find the ``k`` nearest rows per query and shard that rank ahead of ``(reach, last_id)``."""

    def group_by_tile(df: DataFrame, *columns: str) -> GroupedData:
        tile_expr = f"block * {len(shards)} + shard - {shards.start} AS tile"
        # Tiles are small but CPU-heavy, so each gets a partition that Spark must not coalesce.
        tiled_df = df.selectExpr(*columns, tile_expr).repartitionById(
            n_blocks * len(shards), "tile"
        )
        return tiled_df.groupBy("tile")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        max_distances = block["reach"].cast(pa.float64()).fill_null(np.inf).to_numpy()
        if len(shard) and len(block):
            shard = shard.sort_by("id")
            index = MultiIndex(_split_segments(shard["code"]), k)
            codes = _split_segments(block["code"])
            for start in range(0, len(codes), _QUERY_BATCH_SIZE):
                batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
                results.append(
                    index.search(codes[batch_slice], max_distances[batch_slice])
                )
                results[-1][0] += start
        query_idx, distances, row_idx = np.hstack(results)
        neighbors = pa.table(
            [
                block["id"].take(query_idx),
                shard["id"].take(row_idx),
                distances.astype(np.int32),
            ],
            names=["query_id", "neighbor_id", "distance"],
        )
        wins_tie = pc.less(neighbors["neighbor_id"], block["last_id"].take(query_idx))
        return neighbors.filter(
            pc.or_kleene(distances < max_distances[query_idx], wins_tie)
        )

    index_df = rows.filter(col("shard").between(shards[0], shards[-1])).selectExpr(
        "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
    )
    query_df = queries.selectExpr(
        "*",
        f"pmod(hash(id), {n_blocks}) AS block",
        f"explode(sequence({shards[0]}, {shards[-1]})) AS shard",
    )
    tiles = group_by_tile(index_df, "id", "code").cogroup(
        group_by_tile(query_df, *queries.columns)
    )
    return tiles.applyInArrow(search_tile, _neighbors_schema(rows, queries))


def find_nearest_codes(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    id_column: str = "id",
    code_column: str = "code",
) -> DataFrame:
    """Return each query's ``k`` nearest rows as ``(query_id, neighbor_id, distance, rank)``.

    Codes are binary values; shorter ones are right-padded with zero bits. Ties are broken by the
    lower id, and a query that is also in ``rows`` matches itself. If there are fewer than ``k``
    rows, all are returned. Rows and queries with a null id or code are dropped, and repeated ids
    are deduplicated by keeping the maximum code. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def prepare_codes(df: DataFrame) -> DataFrame:
        codes_df = df.select(col(id_column).alias("id"), col(code_column).alias("code"))
        return settle(codes_df.groupBy("id").agg(F.max("code").alias("code")).dropna())

    rows, queries = prepare_codes(rows), prepare_codes(queries)
    (n_rows, max_row_bytes), (n_queries, max_query_bytes) = (
        df.agg(count("*"), F.max(length("code"))).first() for df in (rows, queries)
    )
    width = max(max_row_bytes or 1, max_query_bytes or 1)
    width += -width % _SEGMENT_DTYPE.itemsize
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_shards = compute_task_count(n_rows, *SHARD_ROWS, parallelism)
    padded_code = f"rpad(code, {width}, x'00') AS code"
    rows = rows.selectExpr("id", padded_code, f"pmod(hash(id), {n_shards}) AS shard")
    queries = queries.selectExpr("id", padded_code)

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    )
    top_k_df = create_small_df(
        rows.sparkSession, [], f"{_neighbors_schema(rows, queries)}, rank INT"
    )
    for shards in _shard_waves(n_shards):
        previous_df = settle(top_k_df) if shards.start else top_k_df
        kth_df = (
            previous_df.filter(col("rank") == k)
            .drop("rank")
            .toDF("id", "last_id", "reach")
        )
        n_blocks = compute_task_count(
            n_queries, *BLOCK_QUERIES, parallelism // len(shards)
        )
        candidates_df = _search_wave(
            rows, queries.join(kth_df, "id", "left"), k, shards, n_blocks
        )
        top_k_df = (
            previous_df.drop("rank")
            .union(candidates_df)
            .withColumn("rank", rank)
            .filter(col("rank") <= k)
        )
    return top_k_df
