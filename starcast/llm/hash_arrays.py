"""Read-only tables from 64-bit hashes to counts, stored as sorted arrays that workers memory-map.

The leading bits of a hash select a shard file, the next bits select a small bucket within it, and
only the bits after those are stored. Count rows are dictionary-encoded: each file stores its
distinct rows once, plus a row index per hash. An entry takes about six bytes, and a lookup touches
about three pages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from starcast.llm.arrays import (
    lengths_to_offsets,
    distinct,
    hash_columns,
    downcast_unsigned,
    concat_ranges,
)

# The average bucket holds at most about 2 ** _BUCKET_SIZE_BITS hashes.
_BUCKET_SIZE_BITS = 4
# Shards cached per table and task: memory-mapped, or loaded if the file system can't be mapped.
_MAX_MAPPED_SHARDS = 8192
_MAX_FETCHED_SHARDS = 4
# Shards are searched in batches covering about this many hashes, so they stay in the CPU cache.
_HASHES_IN_STEP = 1 << 13


def leading_bits(hashes: np.ndarray, n_bits: int | np.ndarray) -> np.ndarray:
    """Return the ``n_bits`` most significant bits of each hash as an integer."""
    return (hashes >> 1 >> (63 - n_bits)).view(np.int64)


@dataclass(frozen=True)
class _Shard:
    """One shard file, in which bucket ``b`` spans entries ``directory[b]:directory[b + 1]``."""

    directory: np.ndarray
    remainders: np.ndarray
    row_places: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, counts: list[np.ndarray], stored_bits: int
    ) -> _Shard:
        bucket_bits = max(len(hashes).bit_length() - _BUCKET_SIZE_BITS, 0)
        bucket_sizes = np.bincount(
            leading_bits(hashes, bucket_bits), minlength=1 << bucket_bits
        )
        remainders = (hashes << bucket_bits >> (64 - stored_bits)).astype(
            f"uint{stored_bits}"
        )
        unique_idx, row_idx = distinct(hash_columns(counts))
        rows = np.stack(
            [downcast_unsigned(column[unique_idx]) for column in counts], axis=1
        )
        return cls(
            downcast_unsigned(lengths_to_offsets(bucket_sizes)),
            remainders,
            downcast_unsigned(row_idx),
            rows,
        )

    @property
    def bucket_bits(self) -> int:
        return (len(self.directory) - 1).bit_length() - 1


def _lookup_counts(
    shards: list[_Shard], sizes: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the count row for each hash, or zeros if the hash is absent.

    ``hashes`` is grouped by shard, with ``sizes[i]`` consecutive hashes for ``shards[i]``. The
    binary search within each bucket is vectorized across shards, so spreading the same lookups
    over thousands of shards adds little overhead.
    """
    slices = [slice(*bounds) for bounds in pairwise(lengths_to_offsets(sizes).tolist())]

    def gather(attr: str, indices: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [getattr(s, attr).take(indices[r], 0) for s, r in zip(shards, slices)]
        )

    bucket_bits = np.array([shard.bucket_bits for shard in shards], np.uint64).repeat(
        sizes
    )
    buckets = leading_bits(hashes, bucket_bits)
    remainder_dtype = shards[0].remainders.dtype
    targets = (hashes << bucket_bits >> (64 - 8 * remainder_dtype.itemsize)).astype(
        remainder_dtype
    )
    first = gather("directory", buckets).astype(np.int64)
    last = gather("directory", buckets + 1).astype(np.int64) - 1
    position = np.minimum(first, last)
    for bit in reversed(range(int((last - first).max()).bit_length())):
        probe = np.minimum(position + (1 << bit), last)
        position += (probe - position) * (gather("remainders", probe) <= targets)
    found = (gather("remainders", position) == targets) & (first <= last)
    return (
        gather("rows", gather("row_places", position).astype(np.int64)) * found[:, None]
    )


@dataclass(frozen=True)
class ShardedHashTable:
    """A table in ``2 ** shard_bits`` files under ``folder``, a URI accessible to all executors.

    Each hash maps to ``width`` counts. With 32 ``stored_bits``, an absent hash gives a false
    positive about once in 400 million lookups, regardless of table size; with 64, lookups are
    exact. Files are memory-mapped on a mounted file system, and read into memory from any other
    file system that PyArrow supports.
    """

    folder: str
    shard_bits: int
    width: int
    stored_bits: int = 32

    @property
    def n_shards(self) -> int:
        return 1 << self.shard_bits

    def _location(self, shard_id: int) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(f"{self.folder}/shard-{shard_id:06d}.arrow")

    def write_shard(
        self, shard_id: int, hashes: np.ndarray, counts: list[np.ndarray]
    ) -> None:
        """Write a shard's distinct, sorted hashes and their counts; idempotent on task retry."""
        shard = _Shard.of(hashes << self.shard_bits, counts, self.stored_bits)
        arrays = {name: array.ravel() for name, array in vars(shard).items()}
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        filesystem, path = self._location(shard_id)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(temp_path) as sink:
            with pa.ipc.new_file(sink, batch.schema) as writer:
                writer.write(batch)
        filesystem.move(temp_path, path)

    def _open_shard(self, shard_id: int) -> _Shard:
        filesystem, path = self._location(shard_id)
        opener = pa.memory_map if self._is_mounted() else filesystem.open_input_file
        with opener(path) as source:
            batch = pa.ipc.open_file(source.read_buffer()).get_batch(0)
        *index_arrays, rows = (column.values.to_numpy() for column in batch.columns)
        return _Shard(*index_arrays, rows.reshape(-1, self.width))

    def _is_mounted(self) -> bool:
        return isinstance(self._location(0)[0], LocalFileSystem)

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a per-task function that maps hashes to ``width`` count arrays, 0 if absent."""
        cache_size = _MAX_MAPPED_SHARDS if self._is_mounted() else _MAX_FETCHED_SHARDS
        open_shard = lru_cache(cache_size)(self._open_shard)

        def lookup(hashes: np.ndarray) -> np.ndarray:
            # Deduplicate and sort the hashes so that each file is read once, sequentially.
            unique_idx, inverse_idx = distinct(hashes)
            hashes = hashes[unique_idx]
            sizes = np.bincount(leading_bits(hashes, self.shard_bits))
            offsets = lengths_to_offsets(sizes)
            shard_ids = np.flatnonzero(sizes).tolist()
            batch_size = min(
                1 + _HASHES_IN_STEP * len(shard_ids) // (len(hashes) + 1), cache_size
            )
            counts = np.zeros((len(hashes), self.width), np.int64)
            for start in range(0, len(shard_ids), batch_size):
                shards = {
                    n: open_shard(n) for n in shard_ids[start : start + batch_size]
                }
                if non_empty := [
                    n for n, shard in shards.items() if len(shard.remainders)
                ]:
                    idx = concat_ranges(offsets[non_empty], sizes[non_empty])
                    counts[idx] = _lookup_counts(
                        [shards[n] for n in non_empty],
                        sizes[non_empty],
                        hashes[idx] << self.shard_bits,
                    )
            return counts.take(inverse_idx, axis=0).T

        return lookup

    def histogram(self, spark: SparkSession) -> DataFrame:
        """Return per-shard histograms of the first count column as ``(count, n_hashes)`` rows."""

        def compute_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in map(self._open_shard, batch["id"].to_pylist()):
                    first_counts = shard.rows[:, 0][shard.row_places].astype(np.int64)
                    count, n_hashes = np.unique(first_counts, return_counts=True)
                    yield pa.record_batch({"count": count, "n_hashes": n_hashes})

        n_tasks = min(self.n_shards, spark.sparkContext.defaultParallelism)
        shard_ids_df = spark.range(self.n_shards, numPartitions=n_tasks)
        return shard_ids_df.mapInArrow(
            compute_histograms, "count BIGINT, n_hashes BIGINT"
        )
