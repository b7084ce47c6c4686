"""Exact k-nearest-neighbour search between two large sets of vectors, without a cross join.

A k-d tree partitions the points into cells of similar size, each with a bounding box. Each query
first probes its most promising cell. The k-th best cost there is an upper bound, so the query then
probes only the other cells whose bounding box could contain a point within it. A probe is an
equi-join on the cell. Cells with many points or queries are split into tiles to bound group size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    collect_set,
    concat_ws,
    explode,
    lit,
    posexplode,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.cluster import materialize, create_small_df
from starcast.functions.arrays import to_matrix
from starcast.operators.cells import KDTree, Metric, QueryRouter
from starcast.operators.lookup import join_dimensions
from starcast.settings import SEED

CELL_POINTS = 2_048
# The driver collects only a small sample and a few statistics per cell. Past this limit, cells
# get larger instead of more numerous.
MAX_CELLS = 32_768
TILE_POINTS = 20_000
TILE_QUERIES = 10_000
# Number of duplicates of one vector a query can exclude before falling back to a full search.
SPARE_COPIES = 100

_SAMPLE_PER_CELL = 32
_QUERY_CHUNK_SIZE = 256
# Exceeds the floating-point error of a cost matrix, so rounding never drops a true neighbour.
_TOLERANCE = 1e-9

_NEIGHBOURS_SCHEMA = pa.schema(
    [("query_id", pa.string()), ("point_id", pa.string()), ("cost", pa.float64())]
)


def with_vector_key(rows: DataFrame) -> DataFrame:
    """Add ``vector_key``, a 128-bit digest that is cheaper to sort and join on than the vector."""
    hashes = (F.hex(xxhash64(lit(seed), "vector")) for seed in (0, 1))
    return rows.withColumn("vector_key", concat_ws("-", *hashes))


def _top_n_per_group(
    rows: DataFrame, group: str, order: list[str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group. Each task applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("list_rank", rank).where(f"list_rank <= {count}")


def _tile_counts(
    spark: SparkSession, sizes: dict[int, int], per_tile: int, name: str
) -> DataFrame:
    """Return a broadcast table of tile counts per cell. ``MAX_CELLS`` bounds its size."""
    counts = ((cell, math.ceil(size / per_tile)) for cell, size in sizes.items())
    return broadcast(create_small_df(spark, counts, f"cell INT, {name} INT"))


def _add_probe_cells(
    batches: Iterator[pa.RecordBatch], route: Callable
) -> Iterator[pa.RecordBatch]:
    """Add a ``cells`` column listing the cells each query probes."""
    for batch in batches:
        for chunk in pa.Table.from_batches([batch]).to_batches(_QUERY_CHUNK_SIZE):
            query_idx, cells = route(
                to_matrix(chunk["vector"]), chunk["limit"].to_numpy()
            )
            end_offsets = np.cumsum(np.bincount(query_idx, minlength=len(chunk)))
            cell_lists = pa.ListArray.from_arrays(
                [0, *end_offsets], cells[np.argsort(query_idx)]
            )
            yield chunk.append_column("cells", cell_lists)


def _top_k_indices(
    probes: pa.RecordBatch,
    point_ids: pa.ChunkedArray,
    points: np.ndarray,
    metric: Metric,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return query indices, point indices and costs of each query's top ``k`` within its limit.

    Ties are broken by the lower point index.
    """
    queries = to_matrix(probes["vector"])
    costs = metric.matrix(queries, points)
    if "excluded" in probes.schema.names:
        query_idx = pc.list_parent_indices(probes["excluded"])
        point_idx = pc.index_in(pc.list_flatten(probes["excluded"]), point_ids)
        costs[query_idx.to_numpy(), point_idx.to_numpy()] = np.inf

    # Pre-filter on the fast approximate costs; partially sort only queries with too many candidates.
    is_candidate = costs < probes["limit"].to_numpy()[:, None] + _TOLERANCE
    if (
        overflow_idx := np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > 4 * k)
    ).size:
        kth_cost = np.partition(costs[overflow_idx], k - 1, axis=1)[:, k - 1 : k]
        is_candidate[overflow_idx] = costs[overflow_idx] < kth_cost + _TOLERANCE
    query_idx, point_idx = np.divmod(np.flatnonzero(is_candidate), len(points))

    exact_costs = metric.bound(queries[query_idx], points[point_idx], points[point_idx])
    rank_in_query = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    top_k = np.lexsort((exact_costs, query_idx))[rank_in_query < k]
    return query_idx[top_k], point_idx[top_k], exact_costs[top_k]


def _top_k_points(
    probes: pa.RecordBatch,
    point_ids: pa.ChunkedArray,
    points: np.ndarray,
    metric: Metric,
    k: int,
) -> pa.Table:
    query_idx, point_idx, costs = _top_k_indices(probes, point_ids, points, metric, k)
    return pa.table(
        [probes["query_id"].take(query_idx), point_ids.take(point_idx), costs],
        schema=_NEIGHBOURS_SCHEMA,
    )


def nearest_among_candidates(
    candidates: pa.Table, k: int, metric: Metric, lower_bound_fn: Callable
) -> Column:
    """Return each query's ordered top ``k`` ``candidates``, or null if another point may tie or win.

    ``candidates`` is a small table sorted by ``point_id``. Each query has a ``vector`` and the
    indices of its ``excluded`` candidates. ``lower_bound_fn(vectors)`` returns a lower bound on the
    cost of all points outside the candidate set.
    """
    point_ids = candidates["point_id"].combine_chunks()
    vectors = to_matrix(candidates["vector"])
    positions = pa.array(np.arange(len(point_ids), dtype=np.int32))

    def search_chunk(queries: pa.RecordBatch) -> pa.Array:
        limits = lower_bound_fn(to_matrix(queries["vector"]))
        probes = queries.append_column("limit", pa.array(limits))
        query_idx, point_idx, costs = _top_k_indices(
            probes, positions, vectors, metric, k
        )
        n_confirmed = np.bincount(
            query_idx[costs < limits[query_idx] - _TOLERANCE], minlength=len(queries)
        )
        is_resolved = (n_confirmed == k) | (limits == np.inf)
        keep_mask = is_resolved[query_idx]
        field_arrays = [
            point_ids.take(point_idx[keep_mask]),
            pa.array(costs[keep_mask]),
        ]
        end_offsets = np.cumsum(
            np.bincount(query_idx[keep_mask], minlength=len(queries))
        )
        neighbours = pa.StructArray.from_arrays(field_arrays, ["point_id", "cost"])
        return pa.ListArray.from_arrays(
            [0, *end_offsets], neighbours, mask=pa.array(~is_resolved)
        )

    @arrow_udf("ARRAY<STRUCT<point_id: STRING, cost: DOUBLE>>")
    def search_udf(vector: pa.Array, excluded: pa.Array) -> pa.Array:
        chunks = pa.table({"vector": vector, "excluded": excluded}).to_batches(
            _QUERY_CHUNK_SIZE
        )
        return pa.concat_arrays(list(map(search_chunk, chunks)))

    return search_udf("vector", "excluded")


class _CellIndex:
    """Spatial index that partitions a set of points into cells for queries to probe."""

    def __init__(
        self,
        points: DataFrame,
        n_points: int,
        k: int,
        metric: Metric,
        excluded: DataFrame | None,
    ):
        self._k = k
        tree = self._fit_cells(points, n_points)

        @arrow_udf("INT")
        def assign_cell_udf(vectors: pa.Array) -> pa.Array:
            return pa.array(tree.locate(to_matrix(vectors)))

        assigned_df = materialize(
            points.select("point_id", "vector", assign_cell_udf("vector").alias("cell"))
        )
        self._router, sizes = self._measure_cells(assigned_df, tree, metric)
        self._point_tiles = _tile_counts(
            points.sparkSession, sizes, TILE_POINTS, "point_tiles"
        )
        self._points = assigned_df.join(self._point_tiles, "cell").selectExpr(
            "cell",
            "int(pmod(xxhash64(point_id), point_tiles)) AS point_tile",
            "point_id",
            "vector",
        )
        self._excluded = None
        if excluded is not None:
            exclusions_df = join_dimensions(
                excluded, (self._points.drop("vector"), "point_id"), how="inner"
            )
            by_tile = exclusions_df.groupBy("query_id", "cell", "point_tile")
            self._excluded = materialize(
                by_tile.agg(collect_set("point_id").alias("excluded"))
            )

    def _fit_cells(self, points: DataFrame, n_points: int) -> KDTree:
        """Fit a k-d tree on a sample. Sampling affects only cell boundaries, never the results."""
        # The first cell probed needs at least k points to provide an upper bound.
        cell_size = max(CELL_POINTS, 16 * self._k, n_points / MAX_CELLS)
        fraction = min(1.0, _SAMPLE_PER_CELL / cell_size)
        sample = points.sample(fraction, SEED).select("vector").toArrow()["vector"]
        return KDTree.fit(
            to_matrix(sample) if len(sample) else np.empty((0, 0)), fraction * cell_size
        )

    @staticmethod
    def _measure_cells(
        assigned_df: DataFrame, tree: KDTree, metric: Metric
    ) -> tuple[QueryRouter, dict]:
        """Return a router with the cells' exact bounding boxes, and the point count per cell."""
        extents = (
            assigned_df.select("cell", posexplode("vector"))
            .groupBy("cell", "pos")
            .agg(F.count("*"), F.min("col"), F.max("col"))
            .toArrow()
        )
        cell_ids, axes, sizes, mins, maxs = (
            column.to_numpy() for column in extents.columns
        )
        box_min, box_max = np.zeros((2, len(tree.child), axes.max() + 1))
        box_min[cell_ids, axes], box_max[cell_ids, axes] = mins, maxs
        return QueryRouter.from_leaves(tree, metric, box_min, box_max), dict(
            zip(cell_ids, sizes)
        )

    def _visit(self, queries: DataFrame, route: Callable) -> DataFrame:
        """Probe the cells that ``route`` selects for each query."""
        metric, k = self._router.metric, self._k

        def search_tile(probes: pa.Table, points: pa.Table) -> pa.Table:
            if not (probes.num_rows and points.num_rows):
                return _NEIGHBOURS_SCHEMA.empty_table()
            points = points.sort_by("point_id")
            point_ids = points["point_id"]
            vectors = to_matrix(points["vector"])
            chunks = probes.to_batches(_QUERY_CHUNK_SIZE)
            return pa.concat_tables(
                [_top_k_points(c, point_ids, vectors, metric, k) for c in chunks]
            )

        schema = f"{queries.schema.toDDL()}, cells ARRAY<INT>"
        routed_df = materialize(
            queries.mapInArrow(partial(_add_probe_cells, route=route), schema)
        )
        probes_df = routed_df.withColumn("cell", explode("cells")).drop("cells")
        queries_per_cell = dict(probes_df.groupBy("cell").count().collect())
        query_tiles_df = _tile_counts(
            queries.sparkSession, queries_per_cell, TILE_QUERIES, "query_tiles"
        )
        probes_df = (
            probes_df.join(query_tiles_df, "cell")
            .join(self._point_tiles, "cell")
            .selectExpr(
                *probes_df.columns,
                "int(pmod(xxhash64(query_id), query_tiles)) AS query_tile",
                "explode(sequence(0, point_tiles - 1)) AS point_tile",
            )
        )
        if self._excluded is not None:
            probes_df = probes_df.join(
                self._excluded, ["query_id", "cell", "point_tile"], "left"
            )
        points_df = self._points.join(query_tiles_df, "cell").selectExpr(
            *self._points.columns, "explode(sequence(0, query_tiles - 1)) AS query_tile"
        )
        tile_key = ["cell", "point_tile", "query_tile"]
        cogrouped = probes_df.groupBy(*tile_key).cogroup(points_df.groupBy(*tile_key))
        return cogrouped.applyInArrow(
            search_tile, from_arrow_schema(_NEIGHBOURS_SCHEMA)
        )

    def candidates(self, queries: DataFrame) -> DataFrame:
        """Return each query's distinct candidates and costs, including its true top ``k``."""
        unbounded_df = queries.withColumn("limit", lit(math.inf))
        first_pass_df = materialize(
            self._visit(unbounded_df, self._router.first_visits)
        )
        kth_cost = when(F.count("*") >= self._k, F.max("cost"))
        limits_df = first_pass_df.groupBy("query_id").agg(kth_cost.alias("limit"))
        bounded_df = queries.join(limits_df, "query_id", "left").fillna(
            math.inf, "limit"
        )
        return first_pass_df.union(self._visit(bounded_df, self._router.further_visits))


def nearest(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    metric: Metric,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return the ``k`` lowest-cost points for each query, or all points if there are fewer.

    Takes ``(query_id, vector)`` and ``(point_id, vector)`` with unique ids, and optional
    ``(query_id, point_id)`` pairs to exclude. Returns ``(query_id, point_id, cost, list_rank)``,
    with ties broken by the lower ``point_id``.

    When many points share a vector, only the first few can be selected, so the remaining duplicates
    are not indexed. The rare query that excludes more than ``SPARE_COPIES`` duplicates of a vector
    falls back to searching all points.
    """
    build_index = partial(_CellIndex, k=k, metric=metric, excluded=excluded)
    duplicate_limit = k if excluded is None else k + SPARE_COPIES
    keyed_df = with_vector_key(points)
    shortlist_df = materialize(
        _top_n_per_group(keyed_df, "vector_key", ["point_id"], duplicate_limit)
    )
    n_points, max_duplicates = shortlist_df.agg(
        F.count("*"), F.max("list_rank")
    ).first()

    candidates_df = points.sparkSession.createDataFrame(
        _NEIGHBOURS_SCHEMA.empty_table()
    )
    if excluded is not None and max_duplicates == duplicate_limit:
        exclusions_df = join_dimensions(
            excluded, (shortlist_df, "point_id"), how="inner"
        )
        exclusion_counts_df = exclusions_df.groupBy("query_id", "vector_key").count()
        over_limit_df = exclusion_counts_df.where(f"count > {SPARE_COPIES}")
        fallback_queries_df = materialize(
            queries.join(over_limit_df, "query_id", "left_semi")
        )
        if not fallback_queries_df.isEmpty():
            candidates_df = build_index(points, points.count()).candidates(
                fallback_queries_df
            )
            queries = queries.join(fallback_queries_df, "query_id", "left_anti")
    if n_points:
        candidates_df = candidates_df.union(
            build_index(shortlist_df, n_points).candidates(queries)
        )
    return _top_n_per_group(candidates_df, "query_id", ["cost", "point_id"], k)
