"""Vectorised scoring and feature attribution for saved boosted tree models, using flat arrays.

Spark ML traverses linked nodes one row at a time, which dominates scoring time with thousands of
trees. Traversing a batch of rows level by level gives the same predictions several times faster.
Array size depends on the model settings, not on the data: about 10 MB for 5,000 trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starcast.functions.arrays import to_list_array, to_matrix

# Rows and trees are processed in tiles small enough to fit in the CPU cache.
_TILE_ROWS = 1024
_TILE_TREES = 8


@dataclass(frozen=True)
class Forest:
    """The trees of one or more boosted models, stored as flat arrays.

    ``roots`` holds each model's root node indices; the other arrays are indexed by node. A node's
    two ``children`` entries are adjacent, and a leaf points to itself, so every traversal takes
    ``depth`` steps. ``value`` is already multiplied by the tree's weight.
    """

    roots: list[np.ndarray]
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def of(cls, node_tables: Sequence[pd.DataFrame]) -> Forest:
        """Build a forest from per-model node tables, as read by ``starcast.sources.model_store``."""
        nodes = pd.concat(
            node_tables, keys=range(len(node_tables)), names=["model"]
        ).reset_index("model")
        node_idx = np.arange(len(nodes))
        root_idx = node_idx - nodes["node"].to_numpy()
        child_ids = nodes[["left", "right"]].to_numpy()
        children = np.where(
            child_ids >= 0, child_ids + root_idx[:, None], node_idx[:, None]
        )
        depth, frontier = 0, np.unique(root_idx)
        while (frontier := frontier[child_ids[frontier, 0] >= 0]).size:
            depth = depth + 1
            frontier = children[frontier].ravel()
        return cls(
            roots=[
                np.unique(root_idx[nodes["model"] == m])
                for m in range(len(node_tables))
            ],
            children=children.ravel(),
            feature=nodes["feature"].clip(lower=0).to_numpy(np.intp),
            threshold=nodes["threshold"].to_numpy(float),
            value=(nodes["value"] * nodes["weight"]).to_numpy(),
            depth=depth,
        )

    def _walks(
        self, inputs: np.ndarray
    ) -> Iterator[tuple[slice, int, list[np.ndarray]]]:
        """Yield each tile's row slice, model index and decision paths.

        The paths hold the node reached by each tree and row at each level. Missing and infinite
        values always take the left branch, as in training.
        """
        for row_start in range(0, len(inputs), _TILE_ROWS):
            rows = slice(row_start, row_start + _TILE_ROWS)
            flat_inputs = (
                np.where(np.isinf(inputs[rows]), np.nan, inputs[rows])
                .astype(float)
                .ravel()
            )
            row_offsets = np.arange(0, len(flat_inputs), inputs.shape[1])
            for model_idx, roots in enumerate(self.roots):
                for tree_start in range(0, len(roots), _TILE_TREES):
                    path = [roots[tree_start : tree_start + _TILE_TREES, None]]
                    for _ in range(self.depth):
                        nodes = path[-1]
                        values = flat_inputs.take(
                            self.feature.take(nodes) + row_offsets
                        )
                        path.append(
                            self.children.take(
                                2 * nodes + (values > self.threshold.take(nodes))
                            )
                        )
                    yield rows, model_idx, path

    def estimate(self, inputs: np.ndarray) -> np.ndarray:
        """Return each model's prediction for each row of ``inputs``."""
        predictions = np.zeros((len(inputs), len(self.roots)))
        for rows, model_idx, path in self._walks(inputs):
            predictions[rows, model_idx] += self.value.take(path[-1]).cumsum(axis=0)[-1]
        return predictions

    def staged_errors(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return a single model's sum of squared errors after each boosting iteration."""
        (roots,) = self.roots
        sse, tree_idx = np.zeros(len(roots)), 0
        for rows, _, path in self._walks(inputs):
            if tree_idx == 0:
                residuals = labels[rows].astype(float)
            for leaf_values in self.value.take(path[-1]):
                residuals -= leaf_values
                sse[tree_idx] += residuals @ residuals
                tree_idx = (tree_idx + 1) % len(roots)
        return sse

    def staged_mse(self, design_df: DataFrame) -> list[float]:
        """Return a single model's MSE against ``stars`` after each boosting iteration."""

        def compute_partition_sse(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            n_rows, sse = 0, np.zeros(len(self.roots[0]))
            for batch in batches:
                sse += self.staged_errors(
                    to_matrix(batch["features"]), batch["label"].to_numpy()
                )
                n_rows += len(batch)
            yield pa.record_batch({"n": [n_rows], "sums": to_list_array(sse[None])})

        labeled_df = design_df.selectExpr("features", "float(stars) AS label")
        partition_sse_df = labeled_df.mapInArrow(
            compute_partition_sse, "n BIGINT, sums ARRAY<DOUBLE>"
        )
        by_tree = partition_sse_df.selectExpr("n", "posexplode(sums)").groupBy("pos")
        return [
            mse for _, mse in sorted(by_tree.agg(F.sum("col") / F.sum("n")).collect())
        ]

    def base_value(self) -> float:
        """Return the prediction before any split, averaged over the models."""
        return float(np.mean([self.value[roots].sum() for roots in self.roots]))

    def attribute(self, inputs: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to each row's mean prediction.

        The change in node value at each split on a decision path is attributed to the split feature.
        """
        contributions = np.zeros(inputs.shape)
        for rows, _, path in self._walks(inputs):
            tile = contributions[rows].reshape(-1)
            row_offsets = np.arange(0, len(tile), inputs.shape[1])
            for parents, children in zip(path, path[1:]):
                deltas = self.value.take(children) - self.value.take(parents)
                flat_idx = self.feature.take(parents) + row_offsets
                tile += np.bincount(flat_idx.ravel(), deltas.ravel(), len(tile))
        return contributions / len(self.roots)

    def with_estimates(self, design_df: DataFrame) -> DataFrame:
        """Add ``tree_estimates``, each model's unclipped prediction from ``features``."""
        return design_df.withColumn("tree_estimates", _apply_batch_udf(self.estimate))

    def estimate_of(self, model_idx_col: Column) -> Column:
        """Predict from ``features``, evaluating only the model ``model_idx_col`` selects per row."""

        @arrow_udf("DOUBLE")
        def predict_udf(features: pa.Array, model_indices: pa.Array) -> pa.Array:
            inputs = to_matrix(features)
            predictions = np.full(len(model_indices), np.nan)
            for model_idx, roots in enumerate(self.roots):
                mask = model_indices.to_numpy() == model_idx
                predictions[mask] = replace(self, roots=[roots]).estimate(inputs[mask])[
                    :, 0
                ]
            return pa.array(predictions)

        return predict_udf("features", model_idx_col)

    def contributions(self) -> Column:
        """Return a column of feature contributions by applying ``attribute`` to ``features``."""
        return _apply_batch_udf(self.attribute)


def _apply_batch_udf(func) -> Column:
    @arrow_udf("ARRAY<DOUBLE>")
    def batch_udf(features: pa.Array) -> pa.Array:
        return to_list_array(func(to_matrix(features)))

    return batch_udf("features")
