"""Near-duplicate detection by a multi-index Hamming join of b-bit MinHash signatures.

1. Documents with identical shingle sets are collapsed into one node.
2. The Hamming join groups nodes with close signatures into candidate components.
3. Full shingle sets are recomputed for those nodes only, to verify the edges in each component.

See :mod:`starcast.llm.minhash` for why the join finds every close pair, and
:mod:`starcast.llm.linking` for how steps 2 and 3 avoid materializing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from starcast.llm.arrays import stable_argsort
from starcast.llm.frames import (
    ROW_KEY,
    row_key,
    settle,
    nest_columns,
    batched_text_udf,
    clean_text,
    unnest_columns,
)
from starcast.llm.linking import find_components_in_groups
from starcast.llm.minhash import SKETCH_SCHEMA, MinHash
from starcast.operators.lookup import get_hot_keys, join_dimensions

# Per-block limits: signatures when finding candidates; sets and total shingles when verifying them.
BLOCK_SIGNATURES = 2048
BLOCK_SETS = 256
SHINGLES_PER_BLOCK = 1 << 20


def _find_bucket_collisions(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(node, group)`` rows for every index bucket that contains more than one node.

    Two entries from a batch are enough to detect a collision. Any further entries are salted, so no
    task receives an entire hot bucket and the index is shuffled only once.
    """

    def build_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = minhash.bucket_keys(batch["signature"])
            order = stable_argsort(keys.ravel())
            group = keys.ravel()[order]
            node = batch["node"].to_numpy()[order // keys.shape[1]]
            salt = np.zeros_like(node)
            salt[2:] = np.where(group[2:] == group[:-2], node[2:] + 1, 0)
            yield pa.record_batch(
                {"node": node, "group": group.view(np.int64), "salt": salt}
            )

    return (
        nodes.select("node", "signature")
        .mapInArrow(build_index_entries, "node BIGINT, group BIGINT, salt BIGINT")
        .selectExpr("*", "count(*) OVER (PARTITION BY group, salt) AS n")
        .filter("n > 1 OR salt > 0")
        .select("node", "group")
    )


def _candidate_components(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the connected components of nodes whose signatures are within ``max_distance``."""
    collisions = settle(_find_bucket_collisions(nodes, minhash))
    # Similar nodes collide in many buckets, so deduplicate buckets that have the same members.
    buckets = settle(
        collisions.groupBy("group")
        .agg(
            count("*").alias("group_weight"),
            F.min("node").alias("pivot"),
            bit_xor(xxhash64("node")).alias("members"),
        )
        .groupBy("group_weight", "pivot", "members")
        .agg(F.min("group").alias("group"))
        .drop("members")
    )
    members = settle(
        join_dimensions(collisions, (buckets, "group", "group_weight"), how="inner")
    )
    return find_components_in_groups(
        members.withColumn("weight", lit(1)),
        nodes.select("node", "signature"),
        minhash.signature_test,
        BLOCK_SIGNATURES,
    )


def _verified_components(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the connected components of candidate pairs that meet the exact Jaccard threshold."""
    # Clamp each set's weight to between 1 / BLOCK_SETS of a block and one full block.
    weight = f"least(greatest(n_shingles, {SHINGLES_PER_BLOCK // BLOCK_SETS}), {SHINGLES_PER_BLOCK})"
    candidates = settle(
        nodes.join(_candidate_components(nodes, minhash), "node").selectExpr(
            "node", "component AS group", f"{weight} AS weight", "first.*", "signature"
        )
    )
    groups = settle(
        candidates.groupBy("group").agg(
            F.sum("weight").alias("group_weight"),
            F.min("node").alias("pivot"),
            count("*").alias("n_members"),
        )
    )
    members = join_dimensions(
        candidates.select("group", "node", "weight"),
        (groups, "group", "n_members"),
        how="inner",
    )
    shingles = batched_text_udf(minhash.full_sets, "binary")(col("text"))
    shingle_sets = texts.join(candidates, ROW_KEY).select(
        "node", "signature", shingles.alias("shingles")
    )
    return find_components_in_groups(
        members, settle(shingle_sets.distinct()), minhash.set_test, SHINGLES_PER_BLOCK
    )


def _assign_components(
    docs: DataFrame, minhash: MinHash, id_column: str, text_column: str
) -> DataFrame:
    texts = docs.select(
        col(id_column).alias("doc_id"),
        *(
            column.alias(name)
            for name, column in row_key(id_column, text_column).items()
        ),
        clean_text(text_column).alias("text"),
    )
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), "doc_id", *ROW_KEY)
    sketch = batched_text_udf(minhash.sketches, SKETCH_SCHEMA)(col("text"))
    sketches = settle(
        texts.select(sort_key.alias("place"), sketch.alias("s")).select("place", "s.*")
    )
    non_empty_docs = sketches.filter("n_shingles > 0")
    empty_docs = sketches.filter("n_shingles = 0")
    nodes = settle(
        non_empty_docs.groupBy("fingerprint", "n_shingles", "signature")
        .agg(F.min("place").alias("first"), count("*").alias("n_rows"))
        .withColumn("node", monotonically_increasing_id())
    )

    matched_nodes = settle(
        nodes.select("node", "first").join(
            _verified_components(texts, nodes, minhash), "node"
        )
    )
    canonical_docs = settle(
        matched_nodes.groupBy("component").agg(
            F.min("first").alias("head"), count("*").alias("n")
        )
    )
    canonical_by_node = join_dimensions(
        matched_nodes, (canonical_docs, "component", "n"), how="inner"
    )
    canonical_by_fingerprint = nodes.join(
        canonical_by_node.select("node", "head"), "node", "left"
    ).selectExpr("fingerprint", "coalesce(head, first) AS head")
    hot_keys = get_hot_keys(nodes, "fingerprint", "n_rows")
    return (
        join_dimensions(
            non_empty_docs.select("*", "place.*"),
            (canonical_by_fingerprint, "fingerprint", hot_keys),
        )
        .select("place", "n_shingles", "head")
        .union(empty_docs.select("place", "n_shingles", "place"))
        .selectExpr(
            "place.*",
            "n_shingles",
            "head.doc_id AS component_id",
            "place = head AS kept",
        )
    )


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    A connected component contains all documents that match directly or transitively. Its id is the
    lowest document id (nulls last), and that document is marked as kept. A text that is null or has
    no words matches nothing. Matching depends only on the text; if different texts share the lowest
    id, a hash breaks the tie. Rows with the same id and text get identical results.
    """
    assignments = _assign_components(docs, minhash, id_column, text_column)
    return assignments.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the full rows that :func:`group_near_duplicates` keeps, unique by id and text."""
    assignments = _assign_components(docs, minhash, id_column, text_column)
    kept_keys = settle(assignments.filter("kept").groupBy(*ROW_KEY).count())
    keyed_docs = nest_columns(docs, **row_key(id_column, text_column))
    kept_docs = join_dimensions(keyed_docs, (kept_keys, ROW_KEY, "count"), how="inner")
    return unnest_columns(
        kept_docs
        if kept_keys.filter("count > 1").isEmpty()
        else kept_docs.dropDuplicates(ROW_KEY)
    )
