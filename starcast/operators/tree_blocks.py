"""Executor-side gradient boosting: bin features and accumulate residual histograms.

A histogram has a row per tree node and a *cell* for each interval between two split candidates of a
feature. A cell is a complex number, count + 1j * residual sum, so one addition updates both.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starcast.functions.arrays import to_matrix

# Spark's trees accept only finite values. A sentinel below all other values lets a split isolate
# missing values and, unlike mean imputation, doesn't change when profiles are refreshed.
MISSING_VALUE = -1e300

# A block is flushed once it reaches this many rows or bin codes; a task can process many blocks.
BLOCK_ROWS = 130_000
_MAX_BLOCK_CODES = 32_000_000
_MAX_CHUNK_VALUES = 4_000_000
_CODEC = "zstd"
# Minimum average sizes at which run-length encoding and feature bundling are worthwhile.
_MIN_RUN_ROWS = 3
_RUNS_PER_COMBINATION = 16


class Split(NamedTuple):
    """A split of ``node``: rows go to ``left``, or to ``left + 1`` if their bin exceeds ``code``."""

    node: int
    feature: int
    code: int
    left: int


class HistogramCellMap(NamedTuple):
    """Maps bin codes to histogram cells; ``firsts`` holds each feature's offset into ``cells``."""

    cells: np.ndarray
    firsts: np.ndarray


def find_split_candidates(
    value_counts: pd.Series, n_rows: int, max_bins: int
) -> np.ndarray:
    """Compute a feature's split thresholds as Spark ML does, from its non-zero value counts."""
    if n_zeros := n_rows - value_counts.sum():
        value_counts = value_counts.reindex(
            [*value_counts.index, 0.0], fill_value=n_zeros
        ).sort_index()
    values = value_counts.index.to_numpy(float)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    stride = target = n_rows / max_bins
    selected = []
    cumulative_counts = value_counts.cumsum().tolist()
    for index, (count, next_count) in enumerate(
        zip(cumulative_counts, cumulative_counts[1:])
    ):
        if abs(count - target) < abs(next_count - target):
            selected.append(index)
            target += stride
    return midpoints[selected]


def _to_finite(values: np.ndarray) -> np.ndarray:
    values = np.array(values, float, order="C")
    values[~np.isfinite(values)] = MISSING_VALUE
    return values


def _codes(batch: pa.RecordBatch, bin_edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return a row of bin codes per feature. For sparse input, only stored values are searched."""
    codes = np.empty(
        (len(bin_edges), len(batch)), np.min_scalar_type(max(map(len, bin_edges)))
    )
    if "places" not in batch.schema.names:
        for feature_codes, edges, values in zip(
            codes, bin_edges, _to_finite(to_matrix(batch["numbers"]).T)
        ):
            feature_codes[:] = edges.searchsorted(values)
        return codes
    feature_indices = np.asarray(pc.list_flatten(batch["places"]))
    order = feature_indices.argsort(kind="stable")
    values = _to_finite(pc.list_flatten(batch["numbers"]))[order]
    row_indices = np.asarray(pc.list_parent_indices(batch["places"]))[order]
    bounds = feature_indices[order].searchsorted(range(len(bin_edges) + 1))
    for feature_codes, edges, start, stop in zip(codes, bin_edges, bounds, bounds[1:]):
        feature_codes[:] = edges.searchsorted(0.0)
        feature_codes[row_indices[start:stop]] = edges.searchsorted(values[start:stop])
    return codes


def encode_binned_chunks(
    batch: pa.RecordBatch, bin_edges: Sequence[np.ndarray]
) -> Iterator[bytes]:
    """Yield compressed chunks with each value replaced by its bin code (count of edges below it)."""
    for chunk in pa.Table.from_batches([batch]).to_batches(
        max(_MAX_CHUNK_VALUES // len(bin_edges), 1)
    ):
        extra_columns = (
            chunk[name].to_numpy() for name in ("label", "fold", "line_no")
        )
        serialized = pickle.dumps([_codes(chunk, bin_edges), *extra_columns])
        yield pickle.dumps(
            (pa.compress(serialized, _CODEC, asbytes=True), len(serialized))
        )


class FeatureBundle(NamedTuple):
    """Features with few distinct bin code combinations, which can share one aggregation.

    ``codes`` has a row per feature and a column per combination; ``keys`` gives each run's column.
    """

    features: list[int]
    codes: np.ndarray
    keys: np.ndarray


def _bundle_features(features: np.ndarray, codes: np.ndarray) -> list[FeatureBundle]:
    """Greedily bundle adjacent features while their ``codes`` have few distinct combinations."""
    max_combinations = codes.shape[1] // _RUNS_PER_COMBINATION
    groups = []
    for index, feature_codes in enumerate(codes):
        if groups and len(groups[-1][1]) <= max_combinations:
            indices, _, keys = groups[-1]
            combined_keys = keys * (int(feature_codes.max()) + 1) + feature_codes
            _, first_runs, keys = np.unique(
                combined_keys, return_index=True, return_inverse=True
            )
            if len(first_runs) <= max_combinations:
                groups[-1] = [*indices, index], first_runs, keys
                continue
        groups.append(
            (
                [index],
                *np.unique(feature_codes, return_index=True, return_inverse=True)[1:],
            )
        )
    return [
        FeatureBundle(
            features[indices].tolist(),
            codes[np.ix_(indices, first_runs)],
            keys.astype(np.min_scalar_type(len(first_runs) - 1)),
        )
        for indices, first_runs, keys in groups
    ]


def _downcast_if_lossless(values: np.ndarray, dtype: type) -> np.ndarray:
    """Cast ``values`` to ``dtype`` if that is lossless; otherwise return them unchanged."""
    with np.errstate(over="ignore"):
        downcast = values.astype(dtype)
    return downcast if np.array_equal(downcast, values) else values


@dataclass(frozen=True)
class BinnedBlock:
    """A block of binned rows, stored compactly because every pass rereads it.

    The ratings of a business are contiguous and share most features. Those features are run-length
    encoded in ``bundles``, with run sizes in ``lengths``. The rest are stored per row in ``codes``.
    """

    codes: dict[int, np.ndarray]
    bundles: list[FeatureBundle]
    lengths: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    line_nos: np.ndarray | None

    @classmethod
    def of(
        cls, chunks: Sequence[Sequence[np.ndarray]], keep_line_nos: bool
    ) -> BinnedBlock:
        """Concatenate decoded chunks and detect their runs. Sampling requires ``keep_line_nos``."""
        codes, labels, folds, line_nos = (
            np.concatenate(parts, axis=-1) for parts in zip(*chunks)
        )
        changes = codes[:, 1:] != codes[:, :-1]
        is_bundled = np.zeros(len(codes), bool)
        is_run_start = np.zeros(len(labels) - 1, bool)
        for feature in np.argsort(
            [np.count_nonzero(mask) for mask in changes], kind="stable"
        ):
            if _MIN_RUN_ROWS * np.count_nonzero(
                boundaries := is_run_start | changes[feature]
            ) < len(labels):
                is_bundled[feature], is_run_start = True, boundaries
        run_starts = np.flatnonzero(np.append(True, is_run_start))
        return cls(
            {int(feature): codes[feature] for feature in np.flatnonzero(~is_bundled)},
            _bundle_features(
                np.flatnonzero(is_bundled), codes.take(run_starts, axis=1)[is_bundled]
            ),
            _downcast_if_lossless(np.diff(run_starts, append=len(labels)), np.uint16),
            _downcast_if_lossless(labels, np.int8),
            _downcast_if_lossless(folds, np.int8),
            line_nos if keep_line_nos else None,
        )

    def runs(self) -> np.ndarray:
        """Return the run index of each row."""
        return np.arange(len(self.lengths)).repeat(self.lengths)

    def _run_turns(self, splits: Sequence[Split]) -> Iterator[np.ndarray]:
        """Yield a mask per split on a bundled feature, non-zero for rows that would go right."""
        bundled = {
            f: (f_codes, b.keys)
            for b in self.bundles
            for f, f_codes in zip(b.features, b.codes)
        }
        # Expanding runs to rows dominates the cost, so pack eight splits into each byte first.
        for start in range(0, len(splits), 8):
            split_batch = splits[start : start + 8]
            bits = np.zeros(len(self.lengths), np.uint8)
            for bit, split in enumerate(split_batch):
                codes, keys = bundled[split.feature]
                bits |= ((codes > split.code) * np.uint8(1 << bit)).take(keys)
            bits = bits.repeat(self.lengths)
            for bit in range(len(split_batch)):
                yield bits & (1 << bit)

    def nodes(self, splits: Sequence[Split]) -> np.ndarray:
        """Return the node that each row reaches. ``splits`` must list parents before children."""
        n_rows = len(self.labels)
        # Store each node's rows as a bitset, so a split processes eight rows per operation.
        node_bitsets = {0: np.full((n_rows + 7) // 8, 255, np.uint8)}
        bundled_masks = self._run_turns(
            [split for split in splits if split.feature not in self.codes]
        )
        for node, feature, code, left in splits:
            goes_right = (
                self.codes[feature] > code
                if feature in self.codes
                else next(bundled_masks)
            )
            node_bitsets[left + 1] = node_bitsets[node] & np.packbits(goes_right)
            node_bitsets[left] = node_bitsets.pop(node) ^ node_bitsets[left + 1]
        node_ids = np.zeros(n_rows, np.min_scalar_type(2 * len(splits)))
        for bit in reversed(range(max(node_bitsets).bit_length())):
            node_ids += node_ids
            if matching := [
                bitset for node, bitset in node_bitsets.items() if node >> bit & 1
            ]:
                node_ids |= np.unpackbits(reduce(np.bitwise_or, matching), count=n_rows)
        return node_ids

    def sampled(self, fraction: float, salt: np.uint64) -> np.ndarray:
        """Return a mask sampling ``fraction`` of the rows, by a hash of line number and ``salt``."""
        return (
            pd.util.hash_array(self.line_nos.astype(np.uint64) ^ salt)
            < fraction * 2.0**64
        )

    def add_to(
        self,
        histogram: np.ndarray,
        cell_map: HistogramCellMap,
        rows: np.ndarray | slice,
        run_ids: np.ndarray,
        slots: np.ndarray | int,
        stats: np.ndarray,
    ) -> None:
        """Add the ``stats`` of ``rows``, whose runs are ``run_ids``, to the histogram's ``slots``."""
        n_slots, (cells, offsets) = len(histogram), cell_map
        row_updates = _HistogramUpdates(histogram, slots, stats)
        for feature, codes in self.codes.items():
            row_updates.add(
                codes[rows], cells[None, offsets[feature] : offsets[feature + 1]]
            )
        run_stats = np.zeros(len(self.lengths) * n_slots, complex)
        np.add.at(
            run_stats, run_ids * n_slots + slots if n_slots > 1 else run_ids, stats
        )
        non_empty = np.flatnonzero(run_stats.real > 0)
        run_ids = non_empty // n_slots
        run_updates = _HistogramUpdates(
            histogram, non_empty - run_ids * n_slots, run_stats.take(non_empty)
        )
        for features, codes, keys in self.bundles:
            run_updates.add(
                keys.take(run_ids), cells.take(codes + offsets[features, None])
            )


class _HistogramUpdates:
    """Count and residual statistics to accumulate into the histogram rows given by ``slots``."""

    def __init__(
        self, histogram: np.ndarray, slots: np.ndarray | int, stats: np.ndarray
    ):
        self._flat = histogram.reshape(-1)
        self._amounts = stats
        self._starts = np.arange(0, histogram.size, histogram.shape[1])
        self._offsets = slots * histogram.shape[1]
        self._short_slots = np.asarray(slots, np.min_scalar_type(len(histogram)))

    def add(self, keys: np.ndarray, cells: np.ndarray) -> None:
        """Add each statistic to every cell in the column of ``cells`` indexed by its key."""
        n_slots = len(self._starts)
        n_sums = len(self._starts) * cells.shape[1]
        if len(keys) * len(cells) < n_sums * (len(cells) + 1):
            self._spread(cells.take(keys, axis=1) + self._offsets, self._amounts)
            return
        if n_slots > 1:
            keys = keys * np.min_scalar_type(n_sums).type(n_slots) + self._short_slots
        sums = np.zeros(n_sums, complex)
        np.add.at(sums, keys.astype(np.intp), self._amounts)
        self._spread(
            cells[:, None] + self._starts[:, None], sums.reshape(-1, n_slots).T.ravel()
        )

    def _spread(self, indices: np.ndarray, stats: np.ndarray) -> None:
        """Scatter-add the same ``stats`` at each feature's ``indices``."""
        if len(indices) > 1:
            stats = np.tile(stats, len(indices))
        np.add.at(self._flat, indices.ravel(), stats)


def build_blocks(
    payloads: Iterable[bytes], keep_line_nos: bool
) -> Iterator[BinnedBlock]:
    """Decode the output of ``encode_binned_chunks`` and group it into blocks of bounded size."""
    chunks, n_rows = [], 0
    for payload in payloads:
        chunks.append(pickle.loads(pa.decompress(*pickle.loads(payload), _CODEC)))
        n_features, n_chunk_rows = chunks[-1][0].shape
        n_rows += n_chunk_rows
        if n_rows >= min(BLOCK_ROWS, _MAX_BLOCK_CODES / n_features):
            yield BinnedBlock.of(chunks, keep_line_nos)
            chunks, n_rows = [], 0
    if chunks:
        yield BinnedBlock.of(chunks, keep_line_nos)
