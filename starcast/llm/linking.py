"""Connected components of similar pairs within groups, without materializing the pairs.

Each group is split into blocks of bounded size. A task compares the members of a block and emits
only a spanning forest of their edges; members that are already connected are never compared.

1. Each block is processed independently, together with its group's pivot. This fully resolves
   small groups, and connects a group of near-duplicates of any size in linear time.
2. If a large group still has several components, members outside the largest one are compared with
   all other members, in tiles of two blocks. No edge is missed, and no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, expr, struct

from starcast.llm.frames import settle
from starcast.operators.graph import component_leaders
from starcast.operators.lookup import join_dimensions

# Maximum number of edges to resolve in memory; larger graphs use iterative distributed contraction.
LINKS_IN_MEMORY = 1 << 20

# Takes a tile's rows and returns a function that selects the candidate rows linked to a given row.
LinkPredicate = Callable[[pa.StructArray], Callable[[int, np.ndarray], np.ndarray]]


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each root into its smallest adjacent root until no edge connects two trees."""
    edges = pa.Table.from_batches(list(batches))
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]).size:
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of the materialized ``(a, b)`` edges.

    Each component is identified by one of its nodes.
    """
    n_edges = edges.count()
    if not n_edges:
        return edges.toDF("node", "component")
    if n_edges <= LINKS_IN_MEMORY:
        return settle(
            edges.coalesce(1).mapInArrow(_union_find, "node BIGINT, component BIGINT")
        )
    return settle(component_leaders(edges).toDF("node", "component"))


def _merge_labels(labels: np.ndarray, find_matches: Callable) -> np.ndarray:
    """Assign the same label to linked rows, comparing only rows whose labels still differ."""
    labels, pending = labels.copy(), np.arange(len(labels))
    while len(pending) > 1:
        row, pending = pending[0], pending[1:]
        candidates = pending[labels[pending] != labels[row]]
        if not len(candidates):
            break
        if len(matches := find_matches(row, candidates)):
            labels[np.isin(labels, labels[matches])] = labels[row]
        # Defer this component's rows, so a large component comes last and has no candidates left.
        pending = pending[np.argsort(labels[pending] == labels[row], kind="stable")]
    return labels


def _link_within_tiles(
    assignments: DataFrame, features: DataFrame, predicate: LinkPredicate
) -> DataFrame:
    """Return edges between the labels of linked ``(group, tile, node, label)`` rows per tile."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["rows"].values
            offsets = batch["rows"].offsets.to_numpy().tolist()
            old_labels = rows.field("label").to_numpy()
            new_labels = old_labels.copy()
            for start, end in pairwise(offsets):
                new_labels[start:end] = _merge_labels(
                    old_labels[start:end], predicate(rows[start:end])
                )
            yield pa.record_batch({"a": old_labels, "b": new_labels}).filter(
                old_labels != new_labels
            )

    tiles_df = (
        assignments.join(features, "node")
        .repartition("group", "tile")
        .groupBy("group", "tile")
        .agg(collect_list(struct("label", *features.columns)).alias("rows"))
    )
    return tiles_df.select("rows").mapInArrow(find_edges, "a BIGINT, b BIGINT")


def _pivot_tiles(members: DataFrame) -> DataFrame:
    tiles_expr = "if(node = pivot, sequence(0L, n_blocks - 1), array(pmod(xxhash64(node), n_blocks)))"
    return members.selectExpr(
        "group", f"explode({tiles_expr}) AS tile", "node", "node AS label"
    )


def _remaining_tiles(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Assign nodes to a tile per block pair, skipping pairs within a group's largest component."""
    labeled_df = settle(
        members.join(components, "node", "left").selectExpr(
            "group", "node", "weight", "coalesce(component, node) AS label"
        )
    )
    component_sizes_df = labeled_df.groupBy("group", "label").agg(
        F.sum("weight").alias("weight"), count("*").alias("n_members")
    )
    disconnected_groups_df = settle(
        component_sizes_df.groupBy("group")
        .agg(
            expr("max(struct(weight, label)).label AS core"),
            expr(f"ceil(max(weight) / {block_weight}) AS n_core"),
            expr(f"ceil((sum(weight) - max(weight)) / {block_weight}) AS n_outer"),
            expr("sum(n_members) AS n_members"),
        )
        .filter("n_outer > 0")
    )
    node_hash = "xxhash64(node)"
    block_id = f"if(label = core, n_outer + pmod({node_hash}, n_core), pmod({node_hash}, n_outer))"
    paired_blocks = "sequence(0L, n_outer + if(label = core, 0, n_core) - 1)"
    return (
        join_dimensions(
            labeled_df, (disconnected_groups_df, "group", "n_members"), how="inner"
        )
        .selectExpr("*", f"{block_id} AS own", f"explode({paired_blocks}) AS other")
        # Skip self-pairs: every block shares a tile with another, which also compares its own rows.
        .filter("own != other")
        .selectExpr("group", "sort_array(array(own, other)) AS tile", "node", "label")
    )


def find_components_in_groups(
    members: DataFrame, features: DataFrame, predicate: LinkPredicate, block_weight: int
) -> DataFrame:
    """Return ``(node, component)`` for nodes that ``predicate`` links to another in the same group.

    ``members`` is a materialized table of ``(group, node, weight, group_weight, pivot)``, where the
    pivot is any one node of the group. ``features`` has one row per ``node``, with the columns that
    the predicate needs.
    """
    members = members.withColumn("n_blocks", ceil(col("group_weight") / block_weight))
    components = connected_components(
        settle(_link_within_tiles(_pivot_tiles(members), features, predicate))
    )
    large_groups_df = members.filter(col("group_weight") > block_weight)
    if large_groups_df.isEmpty():
        return components
    edges = _link_within_tiles(
        _remaining_tiles(large_groups_df, components, block_weight), features, predicate
    )
    return connected_components(
        settle(edges.union(components.filter("node != component")))
    )
