"""Tests for the per-partition Gram matrix used in PCA."""

import tracemalloc

import numpy as np
import pyarrow as pa

from starcast.operators import embedding


def test_partition_gram_does_not_densify_sparse_rows():
    rng, width = np.random.default_rng(4), 400
    sparse_rows = [
        rng.permutation(width)[: n % 7] for n in range(embedding.DENSE_ROWS + 50)
    ]
    dense = np.zeros((len(sparse_rows), width))
    batch = pa.record_batch({"ones": sparse_rows})
    for dense_row, indices in zip(dense, sparse_rows):
        dense_row[indices] = 1

    tracemalloc.start()
    (gram_batch,) = embedding._partition_gram(iter([batch]), width)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    actual = np.bincount(
        gram_batch["cell"].to_numpy(), gram_batch["n"].to_numpy(), width**2
    )
    np.testing.assert_array_equal(actual, (dense.T @ dense).ravel())
    assert peak_bytes < 2 * embedding.DENSE_ROWS * width
