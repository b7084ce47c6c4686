"""Reduce each indicator block to its principal components.

The covariance of an indicator matrix X follows from its column totals and its Gram matrix X'X,
which Spark aggregates exactly. Matrices collected to the driver scale with the vocabulary size,
never with the number of businesses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, explode, expr

from starcast.cluster import (
    map_concurrently,
    materialize,
    create_small_df,
    repartition_small_input,
)
from starcast.functions.literals import double_sql
from starcast.operators.lookup import join_dimensions
from starcast.operators.vocabulary import Vocabulary
from starcast.schemas import INDICATOR_BLOCKS
from starcast.settings import SEED

# Wider blocks use a matrix-free eigensolver instead of building the covariance matrix.
MAX_DENSE_WIDTH = 3_000
# Number of indicator rows that a task converts to a dense matrix at a time.
DENSE_ROWS = 4_096
# Components with less variance than this are treated as numerical noise.
MIN_VARIANCE = 1e-12

# Loadings are rounded to a multiple of this, so their sums are exact in any summation order.
_LOADING_UNIT = 2.0**-42
# Counting one co-occurrence takes about as long as this many multiply-adds in a matrix product.
_PAIR_COST = 200
_RESIDUAL_TOLERANCE = 1e-9
_MAX_MATRIX_PRODUCTS = 200


@dataclass(frozen=True)
class PrincipalComponents:
    """One block's principal components. ``loadings`` has shape ``(indicators, components)``.

    Components beyond the block's width, or with negligible variance, are all zeros.
    """

    means: np.ndarray
    variances: np.ndarray
    loadings: np.ndarray
    total_variance: float


def embedding_names(components: int) -> list[str]:
    """Return the feature names (``state_1`` and so on) in embedding order."""
    return [
        f"{block}_{number}"
        for block in INDICATOR_BLOCKS
        for number in range(1, components + 1)
    ]


def _collect_matrix(rows: DataFrame, width: int) -> np.ndarray:
    """Collect a matrix from rows whose first column is the row index; missing rows are zeros."""
    row_indices, *columns = rows.toArrow().columns
    matrix = np.zeros((width, len(columns)))
    matrix[row_indices.to_numpy()] = np.column_stack(columns)
    return matrix


class _OneHotBlock:
    """A block with at most one 1 per row, whose Gram matrix is the diagonal of its column totals."""

    def __init__(self, vocabulary: Vocabulary, block: str):
        counts = vocabulary.entries.filter(col("block") == block).select("idx", "n")
        self.totals = _collect_matrix(counts, vocabulary.widths[block]).ravel()

    def gram(self) -> np.ndarray:
        return np.diag(self.totals)

    def gram_times(self, vectors: np.ndarray) -> np.ndarray:
        return self.totals[:, None] * vectors


class _MultiHotBlock:
    """A block with any number of ones per row, stored as one ``(line_no, idx)`` row per non-zero."""

    def __init__(self, profiles: DataFrame, vocabulary: Vocabulary, block: str):
        self._width = vocabulary.widths[block]
        matched = vocabulary.match(repartition_small_input(profiles), "line_no")
        nonzeros = (
            matched.filter(col("block") == block).select("line_no", "idx").dropna()
        )
        self._ones = (
            materialize(nonzeros) if self._width > MAX_DENSE_WIDTH else nonzeros
        )

    @property
    def totals(self) -> np.ndarray:
        return _collect_matrix(self._ones.groupBy("idx").count(), self._width).ravel()

    def gram(self) -> np.ndarray:
        """Compute the Gram matrix of each partition and sum the results."""
        sparse_rows = self._ones.groupBy("line_no").agg(
            collect_list("idx").alias("ones")
        )
        partial_grams = sparse_rows.mapInArrow(
            partial(_partition_gram, width=self._width), "cell BIGINT, n DOUBLE"
        )
        flat_gram = _collect_matrix(
            partial_grams.groupBy("cell").sum("n"), self._width**2
        )
        return flat_gram.reshape(self._width, self._width)

    def gram_times(self, vectors: np.ndarray) -> np.ndarray:
        """Compute X'(X V) with a join and two aggregations, by profile and then by indicator."""
        vectors_df = create_small_df(
            self._ones.sparkSession, enumerate(vectors), "idx INT, v ARRAY<DOUBLE>"
        )
        columns = range(vectors.shape[1])
        scores = (
            join_dimensions(self._ones, (vectors_df, "idx"))
            .groupBy("line_no")
            .agg(
                collect_list("idx").alias("ones"),
                *(expr(f"sum(v[{c}]) AS s{c}") for c in columns),
            )
        )
        exploded = scores.withColumn("idx", explode("ones"))
        return _collect_matrix(
            exploded.groupBy("idx").sum(*(f"s{c}" for c in columns)), self._width
        )


def _count_cooccurrences(
    gram: np.ndarray, places: np.ndarray, lengths: np.ndarray
) -> None:
    """Add co-occurrence counts to ``gram`` in place.

    ``places`` holds the rows' concatenated non-zero column indices, and ``lengths`` the count per row.
    """
    flat_gram = gram.reshape(-1)
    ends = lengths.cumsum().repeat(lengths)
    cursors = ends - lengths.repeat(lengths)
    offsets = places.astype(np.intp) * len(gram)
    while len(cursors):
        np.add.at(flat_gram, offsets + places.take(cursors), 1.0)
        has_next = cursors + 1 < ends
        offsets = offsets[has_next]
        cursors = cursors[has_next] + 1
        ends = ends[has_next]


def _partition_gram(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero entries of one partition's Gram matrix."""
    gram = np.zeros((width, width))
    for batch in batches:
        for start in range(0, len(batch), DENSE_ROWS):
            sparse_rows = batch["ones"][start : start + DENSE_ROWS]
            col_indices = pc.list_flatten(sparse_rows).to_numpy()
            lengths = pc.list_value_length(sparse_rows).to_numpy().astype(np.int64)
            if _PAIR_COST * (lengths @ lengths) < len(sparse_rows) * width**2:
                _count_cooccurrences(gram, col_indices, lengths)
                continue
            dense = np.zeros((len(sparse_rows), width), np.float32)
            dense[pc.list_parent_indices(sparse_rows).to_numpy(), col_indices] = 1
            gram += dense.T @ dense
    nonzero_indices = np.flatnonzero(gram)
    yield pa.record_batch({"cell": nonzero_indices, "n": gram.ravel()[nonzero_indices]})


def _krylov_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray], width: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the ``count`` largest eigenpairs, ascending, by restarted block Krylov iteration."""
    block_size = min(2 * count, width)
    basis = np.linalg.qr(np.random.default_rng(SEED).normal(size=(width, block_size)))[
        0
    ]
    products = matmul(basis)
    for _ in range(_MAX_MATRIX_PRODUCTS):
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        basis = basis @ rotation[:, -4 * block_size :]
        products = products @ rotation[:, -4 * block_size :]
        residuals = (
            products[:, -block_size:]
            - basis[:, -block_size:] * eigenvalues[-block_size:]
        )
        if (
            np.abs(residuals[:, -count:]).max()
            <= _RESIDUAL_TOLERANCE * eigenvalues[-1] + MIN_VARIANCE
        ):
            return eigenvalues[-count:], basis[:, -count:]
        new_vectors = np.linalg.qr(np.hstack([basis, residuals]))[0][
            :, basis.shape[1] :
        ]
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, matmul(new_vectors)])
    raise RuntimeError(
        f"principal components did not settle in {_MAX_MATRIX_PRODUCTS} products"
    )


def _fit_block_components(
    block: _OneHotBlock | _MultiHotBlock, width: int, n_rows: int, count: int
) -> PrincipalComponents:
    gram = block.gram() if width <= MAX_DENSE_WIDTH else None
    totals = block.totals if gram is None else gram.diagonal()
    means = totals / max(n_rows, 1)
    divisor = max(n_rows - 1, 1)

    def multiply_by_covariance(vectors: np.ndarray) -> np.ndarray:
        return (block.gram_times(vectors) - np.outer(totals, means @ vectors)) / divisor

    if gram is None:
        eigenvalues, eigenvectors = _krylov_eigenpairs(
            multiply_by_covariance, width, count
        )
    else:
        eigenvalues, eigenvectors = np.linalg.eigh(
            (gram - np.outer(totals, means)) / divisor
        )

    variances = np.zeros(count)
    loadings = np.zeros((width, count))
    for i, (eigenvalue, eigenvector) in enumerate(
        zip(eigenvalues[::-1][:count], eigenvectors.T[::-1])
    ):
        if eigenvalue >= MIN_VARIANCE:
            # The sign is arbitrary; make the largest loading positive so results are reproducible.
            largest_loading = eigenvector[np.argmax(np.abs(eigenvector).round(9))]
            variances[i], loadings[:, i] = eigenvalue, eigenvector * np.sign(
                largest_loading
            )
    loadings = np.rint(loadings / _LOADING_UNIT) * _LOADING_UNIT
    return PrincipalComponents(
        means, variances, loadings, float(totals @ (1 - means)) / divisor
    )


def fit_components(
    profiles: DataFrame, vocabulary: Vocabulary, count: int
) -> dict[str, PrincipalComponents]:
    """Fit each block's top ``count`` components on all rows of ``profiles``, centred but unscaled."""
    n_rows = profiles.count()

    def fit_block(block: str) -> PrincipalComponents:
        if block == "category":
            indicators = _MultiHotBlock(profiles, vocabulary, block)
        else:
            indicators = _OneHotBlock(vocabulary, block)
        return _fit_block_components(
            indicators, vocabulary.widths[block], n_rows, count
        )

    return dict(
        zip(
            INDICATOR_BLOCKS,
            map_concurrently(profiles.sparkSession, fit_block, INDICATOR_BLOCKS),
        )
    )


def describe_components(
    spark: SparkSession, components: dict[str, PrincipalComponents]
) -> DataFrame:
    """Return each component's explained variance, share of its block's variance, and loadings."""
    rows = []
    for block, pca in components.items():
        for number, (variance, loadings) in enumerate(
            zip(pca.variances, pca.loadings.T), start=1
        ):
            if variance:
                rows.append(
                    (block, number, variance, variance / pca.total_variance, loadings)
                )
            else:
                rows.append((block, number, 0.0, 0.0, []))
    return create_small_df(
        spark,
        rows,
        "block STRING, component INT, explained_variance DOUBLE, explained_share DOUBLE, "
        "loadings ARRAY<DOUBLE>",
    )


@dataclass(frozen=True)
class Projection:
    """A fitted PCA projection for embedding businesses, including those unseen during fitting.

    The vocabulary's entries also hold their column's ``mean`` and ``loading``. ``origins`` are the
    scores of a business without indicators, to which each indicator adds its loading.
    """

    vocabulary: Vocabulary
    origins: dict[str, list[float]]

    @classmethod
    def of(
        cls, vocabulary: Vocabulary, components: dict[str, PrincipalComponents]
    ) -> Projection:
        """Combine a vocabulary with the components that were fitted on it."""
        loadings_df = create_small_df(
            vocabulary.entries.sparkSession,
            (
                (block, idx, mean, loading)
                for block, pca in components.items()
                for idx, (mean, loading) in enumerate(zip(pca.means, pca.loadings))
            ),
            "block STRING, idx INT, mean DOUBLE, loading ARRAY<DOUBLE>",
        )
        entries = vocabulary.entries.join(loadings_df, ["block", "idx"])
        origins = {
            block: (0.0 - pca.means @ pca.loadings).tolist()
            for block, pca in components.items()
        }
        return cls(Vocabulary(entries, vocabulary.widths), origins)

    def embed(self, businesses: DataFrame, *keep: str) -> DataFrame:
        """Return each distinct business's ``embedding`` and its vocabulary coverage.

        Identical indicators give identical scores, regardless of the other businesses in the batch.
        The ``keep`` columns are passed through to avoid joining them back.
        """
        scores_sql = ", ".join(
            f"{double_sql(origin)} + coalesce(sum(IF(block = '{block}', loading[{i}], NULL)), 0)"
            for block in INDICATOR_BLOCKS
            for i, origin in enumerate(self.origins[block])
        )
        known_count_sql = {
            block: f"count(IF(block = '{block}', idx, NULL))"
            for block in INDICATOR_BLOCKS
        }
        return (
            self.vocabulary.match(businesses, "business_id", *keep)
            .groupBy("business_id", *keep)
            .agg(
                expr(f"{known_count_sql['state']} > 0 AS state_known"),
                expr(f"{known_count_sql['city']} > 0 AS city_known"),
                expr(f"int({known_count_sql['category']}) AS n_known_categories"),
                expr(f"array({scores_sql}) AS embedding"),
            )
        )
