"""Gradient-boosted regression trees that follow Spark ML, with data passes shared across models.

Spark ML keeps several wide copies of the rows for every model that it fits. Here the rows are binned
once, to a few dozen bytes each, and cached with each model's current predictions. One Spark job per
tree level aggregates the node histograms for all models; only those are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.sql import DataFrame

from starcast.cluster import (
    checkpoint,
    freeze_imports,
    materialized,
    compute_task_count,
)
from starcast.operators import tree_blocks
from starcast.operators.tree_blocks import (
    MISSING_VALUE,
    BinnedBlock,
    HistogramCellMap,
    Split,
)
from starcast.settings import TreeSettings

NO_FOLD = -1

# Each task sends a full set of histograms per tree level, so small tasks aren't worth the overhead.
MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 2_000_000
# Models are batched into the same passes as long as one task's histograms fit in this many cells.
MAX_HISTOGRAM_CELLS_PER_PASS = 1_000_000
TREES_PER_CHECKPOINT = 20
# Below this many predictions per task, caching them after every tree costs more than reapplying
# the latest trees in each pass, so they are cached every ``_TREES_PER_CACHE`` trees instead.
_SMALL_ESTIMATE_COUNT = 500_000
_TREES_PER_CACHE = 2
# Above this many tasks, partial results are first combined on the executors with ``treeReduce``.
_MAX_DIRECT_TASKS = 16
# Spark sees blocks as opaque bytes. Any other storage level would decompress them on every pass.
_CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# A block, each model's predictions, and the held-out squared error indexed by tree and model.
BlockState = tuple[BinnedBlock, list[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TreeRequest:
    """A request to fit one model, on all rows or with one fold held out."""

    settings: TreeSettings
    held_out_fold: int = NO_FOLD

    def random(self, *stream_key: int) -> np.random.Generator:
        """Return a random generator that depends only on the seed and ``stream_key``."""
        return np.random.default_rng([self.settings.seed % 2**64, *stream_key])


@dataclass
class Node:
    """A tree node. ``mean`` is its mean residual; ``gain`` is its split's squared error reduction."""

    n_rows: int
    mean: float
    feature: int = -1
    threshold: float | None = None
    gain: float = 0.0
    left: int = -1

    @classmethod
    def of(cls, total: complex) -> Node:
        """Create a leaf from the sum of its histogram cells for any one feature."""
        if not total.real:
            return cls(0, 0.0)
        return cls(int(total.real), float(total.imag / total.real))


@dataclass
class BoostingResult:
    """Each tree's nodes, root first, and the held-out MSE after each tree."""

    trees: list[list[Node]] = field(default_factory=list)
    held_out_mse: list[float] = field(default_factory=list)


class _SplitBins:
    """One model's split candidates, as histogram cells over the bin codes shared by all models."""

    def __init__(self, candidates: Sequence[np.ndarray], edges: Sequence[np.ndarray]):
        bin_counts = [len(thresholds) + 1 for thresholds in candidates]
        self.starts = np.cumsum([0, *bin_counts])
        self.feature = np.arange(len(bin_counts)).repeat(bin_counts)
        self.threshold = np.concatenate(
            [np.append(thresholds, np.inf) for thresholds in candidates]
        )
        self.cells = [
            start + thresholds.searchsorted(np.append(shared_edges, np.inf))
            for start, thresholds, shared_edges in zip(self.starts, candidates, edges)
        ]
        self.cell_map = HistogramCellMap(
            np.concatenate(self.cells), np.cumsum([0, *map(len, self.cells)])
        )


class _TreeGrower:
    """Grows a tree by one level per pass.

    ``wanted`` lists the nodes whose histograms the next pass must compute. Only the smaller of two
    siblings is listed; the other's histogram is derived by subtraction from the parent's.
    """

    def __init__(self, request: TreeRequest, tree_index: int, bins: _SplitBins):
        self._request = request
        self._number = tree_index
        self._bins = bins
        self.nodes: list[Node] = []
        self.splits: list[Split] = []
        self.wanted = [0]
        self._siblings: list[tuple[int, np.ndarray]] = []

    def extend(self, histograms: np.ndarray, depth: int) -> None:
        """Split the nodes at ``depth``, given the histograms of the nodes in ``wanted``."""
        max_depth = self._request.settings.max_depth
        if depth == 0:
            self.nodes.append(Node.of(histograms[0, : self._bins.starts[1]].sum()))
        level = list(zip(self.wanted, histograms))
        level += [
            (node_id, parent - sibling)
            for (node_id, parent), sibling in zip(self._siblings, histograms)
        ]
        self.wanted, self._siblings = [], []
        for node_id, histogram in level if depth < max_depth else ():
            if (children := self._split(node_id, histogram)) and depth + 1 < max_depth:
                smaller, larger = sorted(
                    children, key=lambda child: self.nodes[child].n_rows
                )
                self.wanted.append(smaller)
                self._siblings.append((larger, histogram))

    def _split(self, node_id: int, histogram: np.ndarray) -> tuple[int, ...]:
        """Apply a node's best split and return the child ids, or ``()`` if none lowers the error."""
        bins = self._bins
        settings = self._request.settings
        node = self.nodes[node_id]
        total = histogram[: bins.starts[1]].sum()
        left_sums = histogram.copy()
        # Every feature's cells sum to the total, so this resets the cumulative sum at each feature.
        left_sums[bins.starts[1:-1]] -= total
        left_sums = left_sums.cumsum()
        is_valid = (
            np.minimum(left_sums.real, total.real - left_sums.real)
            >= settings.min_leaf_rows
        )
        if settings.column_sample < 1:
            feature_ranks = self._request.random(self._number, 1 + node_id).permutation(
                len(bins.cells)
            )
            is_valid &= feature_ranks[bins.feature] < math.ceil(
                settings.column_sample * len(feature_ranks)
            )
        valid_cells = np.flatnonzero(is_valid)
        left = left_sums[valid_cells]
        right = total - left_sums[valid_cells]
        mean_diffs = left.imag / left.real - right.imag / right.real
        gains = left.real * right.real / total.real * mean_diffs**2
        if not gains.any():
            return ()
        best = gains.argmax()
        best_cell = valid_cells[best]
        node.feature, node.threshold = int(bins.feature[best_cell]), float(
            bins.threshold[best_cell]
        )
        node.gain, node.left = float(gains[best]), len(self.nodes)
        bin_code = int(bins.cells[node.feature].searchsorted(best_cell, "right")) - 1
        self.splits.append(Split(node_id, node.feature, bin_code, node.left))
        self.nodes += [Node.of(left[best]), Node.of(right[best])]
        return node.left, node.left + 1

    def step(self) -> tuple[list[Split], np.ndarray]:
        """Return the splits and each node's prediction update; the first tree has full weight."""
        learning_rate = self._request.settings.learning_rate if self._number else 1.0
        return self.splits, learning_rate * np.array([node.mean for node in self.nodes])


def _compute_histograms(
    states: Iterable[BlockState],
    asked: Sequence[tuple[TreeRequest, list[Split], list[int]]],
    tree: int,
    bins: Broadcast,
    unit: float,
) -> list[np.ndarray]:
    """Compute the histograms of the requested nodes in each model's current tree."""
    model_bins = [bins.value[request.held_out_fold] for request, _, _ in asked]
    histograms = [
        np.zeros((len(spec[2]), b.starts[-1]), complex)
        for spec, b in zip(asked, model_bins)
    ]
    for block, predictions, _ in states:
        runs = block.runs()
        for model_index, (request, splits, requested_nodes) in enumerate(asked):
            if not requested_nodes:
                continue
            train_mask = block.folds != request.held_out_fold
            if (fraction := request.settings.row_sample) < 1:
                train_mask &= block.sampled(
                    fraction, request.random(tree).integers(2**64, dtype=np.uint64)
                )
            # The root trains on most rows, so zero-weight the rest instead of filtering them out.
            rows, slots, weights = slice(None), 0, train_mask
            if splits:
                node_ids, slot_by_node = block.nodes(splits), np.zeros(
                    2 * len(splits) + 1, np.intp
                )
                slot_by_node[requested_nodes] = range(len(requested_nodes))
                rows = np.flatnonzero(
                    train_mask
                    & reduce(np.logical_or, (node_ids == n for n in requested_nodes))
                )
                slots = slot_by_node.take(node_ids.take(rows))
                weights = 1
            residuals = block.labels[rows] - predictions[model_index][rows]
            row_stats = np.empty(len(residuals), complex)
            row_stats.real, row_stats.imag = weights, np.rint(residuals / unit) * (
                unit * weights
            )
            block.add_to(
                histograms[model_index],
                model_bins[model_index].cell_map,
                rows,
                runs[rows],
                slots,
                row_stats,
            )
    return histograms


def _held_out_errors(
    states: Iterable[BlockState], folds: Sequence[int]
) -> list[np.ndarray]:
    """Return the held-out squared errors by tree and model, and each model's held-out row count."""
    squared_errors = np.zeros((1, len(folds)))
    row_counts = np.zeros(len(folds))
    for block, _, block_errors in states:
        squared_errors = squared_errors + block_errors
        row_counts += [np.count_nonzero(block.folds == fold) for fold in folds]
    return [squared_errors, row_counts]


def _advance_state(
    state: BlockState,
    steps: Sequence[tuple[list[Split], np.ndarray]],
    folds: Sequence[int],
) -> BlockState:
    block, previous_predictions, error_history = state
    predictions, squared_errors = [], []
    for previous, (splits, node_values), fold in zip(
        previous_predictions, steps, folds
    ):
        predictions.append(previous + node_values.take(block.nodes(splits)))
        held_out = np.flatnonzero(block.folds == fold)
        squared_errors.append(
            np.square(
                block.labels.take(held_out) - predictions[-1].take(held_out)
            ).sum()
        )
    return block, predictions, np.vstack([error_history, squared_errors])


def _run(
    work: Callable[[Iterable[BlockState]], list], states: Iterable[BlockState]
) -> list[list]:
    freeze_imports()
    return [work(states)]


def _add_elementwise(some: list, others: list) -> list:
    return list(map(np.add, some, others))


def _find_split_candidates(
    rows: DataFrame, n_rows: int, max_bins: int
) -> dict[int, list[np.ndarray]]:
    """Return each feature's split candidates, keyed by held-out fold.

    As in Spark ML, they are the quantiles of a sample. Rows are sampled by a hash of the line
    number, so the result doesn't depend on partitioning.
    """
    sampled_rows = rows.where(
        f"pmod(xxhash64(line_no), {n_rows}) < {max(max_bins**2, 10_000)}"
    )
    with materialized(sampled_rows) as sample:
        fold_counts = sample.groupBy("fold", "width").count().collect()
        (width,) = {width for _, width, _ in fold_counts}
        held_out_sizes = {NO_FOLD: 0} | {fold: size for fold, _, size in fold_counts}
        n_sampled = sum(held_out_sizes.values())

        def find_feature_thresholds(counts: pd.DataFrame) -> pd.DataFrame:
            records = []
            for fold, size in held_out_sizes.items():
                train_counts = (
                    counts[counts["fold"] != fold].groupby("value")["count"].sum()
                )
                thresholds = tree_blocks.find_split_candidates(
                    train_counts, n_sampled - size, max_bins
                )
                records.append((fold, counts["feature"].iloc[0], thresholds))
            return pd.DataFrame(records)

        is_sparse = "places" in rows.columns
        explode_sql = (
            "inline(arrays_zip(places, numbers))"
            if is_sparse
            else "posexplode(numbers)"
        )
        finite_value_sql = f"IF(abs(x) < double('inf'), x, {MISSING_VALUE}D) AS value"
        threshold_rows = (
            sample.selectExpr("fold", f"{explode_sql} AS (feature, x)")
            .selectExpr("fold", "feature", finite_value_sql)
            .where("value != 0")
            .groupBy("feature", "fold", "value")
            .count()
            .groupBy("feature")
            .applyInPandas(
                find_feature_thresholds,
                "fold INT, feature INT, thresholds ARRAY<DOUBLE>",
            )
            .collect()
        )
    candidates = {fold: [np.empty(0)] * width for fold in held_out_sizes}
    for fold, feature, thresholds in threshold_rows:
        candidates[fold][feature] = np.array(thresholds)
    return candidates


class BinnedDataset:
    """Rows ``(line_no, fold, label, width, numbers)``, binned and checkpointed until ``close``.

    ``numbers`` holds all ``width`` features or, for sparse input, those at the indices given by an
    additional ``places`` column.
    """

    def __init__(
        self, rows: DataFrame, n_rows: int, max_bins: int, folds: Iterable[int]
    ):
        if not n_rows:
            raise ValueError("trees need at least one row to learn from")
        sc = rows.sparkSession.sparkContext
        all_candidates = _find_split_candidates(rows, n_rows, max_bins)
        candidates = {
            fold: all_candidates.get(fold, all_candidates[NO_FOLD]) for fold in folds
        }
        edges = [
            np.unique(np.concatenate(thresholds))
            for thresholds in zip(*candidates.values())
        ]
        self.width = len(edges)
        self._bins = sc.broadcast(
            {f: _SplitBins(thresholds, edges) for f, thresholds in candidates.items()}
        )
        # Residuals of up to 16 stars sum without rounding error when quantized to this unit, so the
        # trees don't depend on row order or task count.
        self._unit = 2.0 ** (n_rows.bit_length() - 49)
        n_tasks = compute_task_count(
            n_rows, MIN_TASK_ROWS, MAX_TASK_ROWS, sc.defaultParallelism
        )
        self._tasks = n_tasks
        self._task_rows = n_rows / n_tasks

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                c
                for batch in batches
                for c in tree_blocks.encode_binned_chunks(batch, edges)
            )
            for index, chunk in enumerate(chunks, TaskContext.get().partitionId()):
                yield pa.record_batch(
                    {"task": np.int32([index % n_tasks]), "piece": [chunk]}
                )

        chunks_df = rows.mapInArrow(encode_partition, "task INT, piece BINARY")
        self._pieces = checkpoint(chunks_df.repartitionById(n_tasks, "task"))

    def close(self) -> None:
        """Release the checkpointed rows and the broadcast bins."""
        self._pieces.drop()
        self._bins.unpersist()

    def _sum(
        self, states: RDD, work: Callable[[Iterable[BlockState]], list]
    ) -> list[np.ndarray]:
        """Run ``work`` on every partition and sum the results element-wise."""
        partial_sums = states.mapPartitions(partial(_run, work))
        if self._tasks <= _MAX_DIRECT_TASKS:
            return reduce(_add_elementwise, partial_sums.collect())
        return partial_sums.treeReduce(
            _add_elementwise, math.ceil(math.log(self._tasks, _MAX_DIRECT_TASKS))
        )

    def boost(
        self, requests: Sequence[TreeRequest]
    ) -> Iterator[tuple[TreeRequest, BoostingResult]]:
        """Fit one model per request, batching those with the same number of trees."""
        cells_per_node = max(bins.starts[-1] for bins in self._bins.value.values())
        for n_trees in {request.settings.trees for request in requests}:
            batch, batch_cells = [], 0
            for request in (r for r in requests if r.settings.trees == n_trees):
                request_cells = cells_per_node * 2 ** max(
                    request.settings.max_depth - 2, 0
                )
                if batch and batch_cells + request_cells > MAX_HISTOGRAM_CELLS_PER_PASS:
                    yield from zip(batch, self._boost_together(batch, n_trees))
                    batch, batch_cells = [], 0
                batch.append(request)
                batch_cells += request_cells
            yield from zip(batch, self._boost_together(batch, n_trees))

    def _grow(
        self, states: RDD, requests: Sequence[TreeRequest], tree_index: int
    ) -> list[_TreeGrower]:
        """Grow the next tree of every model."""
        trees = [
            _TreeGrower(r, tree_index, self._bins.value[r.held_out_fold])
            for r in requests
        ]
        depth = 0
        while any(tree.wanted for tree in trees):
            specs = [(r, tree.splits, tree.wanted) for r, tree in zip(requests, trees)]
            histogram_fn = partial(
                _compute_histograms,
                asked=specs,
                tree=tree_index,
                bins=self._bins,
                unit=self._unit,
            )
            for tree, histograms in zip(trees, self._sum(states, histogram_fn)):
                tree.extend(histograms, depth)
            depth += 1
        return trees

    def _boost_together(
        self, requests: Sequence[TreeRequest], n_trees: int
    ) -> list[BoostingResult]:
        models = [BoostingResult() for _ in requests]
        folds = [r.held_out_fold for r in requests]
        needs_line_numbers = any(
            request.settings.row_sample < 1 for request in requests
        )
        cache_interval = (
            _TREES_PER_CACHE
            if self._task_rows * len(requests) < _SMALL_ESTIMATE_COUNT
            else 1
        )

        def init_states(rows: Iterable) -> Iterator[BlockState]:
            for block in tree_blocks.build_blocks(
                (row.piece for row in rows), needs_line_numbers
            ):
                yield block, [np.zeros(len(block.labels)) for _ in folds], np.zeros(
                    (0, len(folds))
                )

        states = self._pieces.rows.rdd.mapPartitions(init_states).persist(_CACHE_LEVEL)
        cached_rdds, checkpoints = [states], []
        try:
            for tree_index in range(n_trees):
                trees = self._grow(states, requests, tree_index)
                # The latest states are materialized by now, so the previous ones can be released.
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                if len(checkpoints) > 1:
                    checkpoints.pop(0).drop()
                for model, tree in zip(models, trees):
                    model.trees.append(tree.nodes)
                steps = [tree.step() for tree in trees]
                states = states.map(partial(_advance_state, steps=steps, folds=folds))
                should_checkpoint = (
                    tree_index and tree_index % TREES_PER_CHECKPOINT == 0
                )
                if should_checkpoint or tree_index % cache_interval == 0:
                    cached_rdds.append(states.persist(_CACHE_LEVEL))
                if should_checkpoint:
                    checkpoints.append(checkpoint(states))
            if set(folds) != {NO_FOLD}:
                squared_errors, row_counts = self._sum(
                    states, partial(_held_out_errors, folds=folds)
                )
                for model, model_errors, row_count in zip(
                    models, squared_errors.T, row_counts
                ):
                    model.held_out_mse = (
                        model_errors / (row_count or math.nan)
                    ).tolist()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
            for ckpt in checkpoints:
                ckpt.drop()
        return models
