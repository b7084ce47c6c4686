"""Spark stages for ALS training.

The ratings are partitioned into blocks twice, by user and by business, and cached. Each half-pass
consists of one shuffle, which sends every block the opposite side's terms, and one task per block,
which solves for its ids. A hot key with too many ratings for one block is salted across several.
Its partial sums are sent in the same shuffle, and each receiving block merges and solves them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from starcast.cluster import (
    Checkpoint,
    checkpoint,
    freeze_imports,
    map_concurrently,
    materialize,
    choose_concurrency,
    compute_task_count,
)
from starcast.operators import factor_blocks, lookup
from starcast.operators.factor_blocks import (
    MESSAGE_SCHEMA,
    Mailbox,
    ModelSpec,
    SideUpdate,
)
from starcast.schemas import SIDE_KEYS

# Block size bounds in numeric values: per rating, one partner's terms plus working memory. Below
# the minimum, task overhead dominates; the maximum limits a task to a few hundred megabytes.
MIN_BLOCK_VALUES = 500_000
MAX_BLOCK_VALUES = 50_000_000
_WORKING_VALUES_PER_RATING = 50

_OTHER_SIDE = {"user": "business", "business": "user"}
_MESSAGE_SCHEMA = from_arrow_schema(MESSAGE_SCHEMA)


class BlockedRatings:
    """Ratings partitioned into user and business blocks, and the stages that process them.

    Blocks are sized for ``width`` terms per id.
    They stay cached until ``close`` is called; a lost block is restored from its checkpoint.
    """

    def __init__(self, ratings: DataFrame, n_ratings: int, width: int):
        spark = ratings.sparkSession
        bounds = MIN_BLOCK_VALUES / width, MAX_BLOCK_VALUES / (
            width + _WORKING_VALUES_PER_RATING
        )
        self._n_blocks = compute_task_count(
            n_ratings, *bounds, spark.sparkContext.defaultParallelism
        )

        self._split_sides = set()
        assigned_df = ratings
        for side in SIDE_KEYS:
            assigned_df = self._place(
                assigned_df, side, self._heavy_ids(ratings, side, n_ratings)
            )
        workers = choose_concurrency(spark, n_ratings)
        self._stored = map_concurrently(
            spark, partial(self._pack, assigned_df), SIDE_KEYS, workers
        )
        packed = [side_checkpoint.rows for side_checkpoint in self._stored]
        self._packed = dict(zip(SIDE_KEYS, packed))
        self._ratings = dict(
            zip(SIDE_KEYS, map_concurrently(spark, self._cache_blocks, packed))
        )

    def _cache_blocks(self, packed: DataFrame) -> DataFrame:
        blocks = self._by_block(packed.where("kind = 'ratings'")).persist()
        # The planner only knows a cache's partitioning once the cache is materialized.
        blocks.write.format("noop").mode("append").save()
        return blocks

    def close(self) -> None:
        """Unpersist the cached blocks and drop their checkpoints."""
        for blocks, side_checkpoint in zip(self._ratings.values(), self._stored):
            blocks.unpersist()
            side_checkpoint.drop()

    def _by_block(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._n_blocks, "block")

    def _heavy_ids(
        self, ratings: DataFrame, side: str, n_ratings: int
    ) -> DataFrame | None:
        """Return hashes and salt counts (``pieces``) of ids exceeding half a block, or None."""
        threshold = max(lookup.HOT_KEY_ROWS, n_ratings // (2 * self._n_blocks))
        if n_ratings <= threshold:
            return None
        counts = ratings.groupBy(xxhash64(SIDE_KEYS[side]).alias("id_hash")).count()
        counts = counts.where(f"count > {threshold}")
        hot_keys = materialize(
            counts.selectExpr("*", f"ceil(2 * count / {threshold}) AS pieces")
        )
        return None if hot_keys.isEmpty() else hot_keys

    def _place(
        self, rows: DataFrame, side: str, hot_keys: DataFrame | None
    ) -> DataFrame:
        """Assign each rating to a block on the given side, salting hot keys."""
        if hot_keys is None:
            rows = rows.selectExpr("*", "bigint(NULL) AS pieces")
        else:
            rows = rows.withColumn("id_hash", xxhash64(SIDE_KEYS[side]))
            rows = lookup.join_dimensions(rows, (hot_keys, "id_hash", "count")).drop(
                "id_hash", "count"
            )
            self._split_sides.add(side)
        salt = "pmod(xxhash64(line_no), coalesce(pieces, 1))"
        return rows.selectExpr(
            "* EXCEPT (pieces)",
            f"int(pmod(hash({SIDE_KEYS[side]}) + {salt}, {self._n_blocks})) AS {side}_block",
            f"pieces IS NOT NULL AS {side}_split",
        )

    def _per_block(
        self, rows: DataFrame, func: Callable[[pa.Table], Iterable[pa.RecordBatch]]
    ) -> DataFrame:
        """Repartition ``rows`` by ``block`` and apply ``func`` to each non-empty partition."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            freeze_imports()
            if buffered := list(batches):
                yield from func(pa.Table.from_batches(buffered))
            # Workers are reused, and Arrow would otherwise retain the largest block's memory.
            buffered.clear()
            pa.default_memory_pool().release_unused()

        return self._by_block(rows).mapInArrow(process_partition, _MESSAGE_SCHEMA)

    def _pack(self, assigned_df: DataFrame, side: str) -> Checkpoint:
        other_side = _OTHER_SIDE[side]
        rows = assigned_df.selectExpr(
            f"{side}_block AS block",
            f"{SIDE_KEYS[side]} AS id",
            f"{side}_split AS split",
            f"{SIDE_KEYS[other_side]} AS partner",
            f"{other_side}_block AS partner_block",
            "line_no",
            "fold",
            "stars",
        )
        return checkpoint(self._per_block(rows, factor_blocks.pack))

    def _stage(
        self,
        messages: DataFrame,
        side: str,
        steps: Sequence[Callable],
        pre_steps: Sequence[Callable[[Mailbox], None]],
    ) -> DataFrame:
        """Shuffle ``messages``; run ``pre_steps`` on all blocks, then ``steps`` on this side's."""

        def run_steps(incoming: pa.Table, ratings: pa.Table) -> pa.Table:
            freeze_imports()
            box = Mailbox.of(
                pa.concat_tables(t.cast(MESSAGE_SCHEMA) for t in (incoming, ratings))
            )
            for step in pre_steps:
                step(box)
            if box.has("ratings"):
                block = box.take_block()
                for step in steps:
                    step(box, block)
            return box.rows

        return self._beside_ratings(messages, side, run_steps, _MESSAGE_SCHEMA)

    def _beside_ratings(
        self, messages: DataFrame, side: str, func: Callable, schema: StructType | str
    ) -> DataFrame:
        """Cogroup ``messages`` with one side's cached blocks and apply ``func`` to each block."""
        # Re-alias the columns to avoid ambiguity with earlier uses of the blocks in the same plan.
        blocks = self._ratings[side].toDF(*MESSAGE_SCHEMA.names).groupBy("block")
        grouped_messages = self._by_block(messages).groupBy("block")
        return grouped_messages.cogroup(blocks).applyInArrow(func, schema)

    def _half_pass(
        self,
        messages: DataFrame,
        previous: SideUpdate,
        update: SideUpdate,
        is_last: bool,
    ) -> DataFrame:
        side = update.side
        solve_steps = [partial(update.solve, n_blocks=self._n_blocks)]
        send_steps = [partial(factor_blocks.send_terms, side=side)]
        if is_last:
            solve_steps = [factor_blocks.keep_measured_terms, *solve_steps]
            send_steps = []
        return self._stage(
            messages, side, solve_steps + send_steps, [previous.solve_split]
        )

    def start(self, problems: Sequence[ModelSpec]) -> DataFrame:
        """Return the initial training state, with randomly initialized terms."""
        users, businesses = (
            packed.where("kind = 'ids'").mapInArrow(
                partial(factor_blocks.first_terms, side=side, problems=problems),
                _MESSAGE_SCHEMA,
            )
            for side, packed in self._packed.items()
        )
        return users.union(businesses)

    def advance(
        self,
        state: DataFrame,
        before: Sequence[ModelSpec],
        problems: Sequence[ModelSpec],
        passes: range,
    ) -> Checkpoint:
        """Run ``passes`` as one job on ``state``, which holds terms for the models in ``before``.

        Each pass updates the businesses and then the users. Its metrics are computed during the
        next business update, when both sides' terms are available for each rating. Businesses
        therefore run half a pass ahead, and their terms as of the last evaluated pass are stored
        as ``measured``.
        """
        updates = [SideUpdate("business", 1, problems)] if passes[0] == 1 else []
        for pass_no in passes:
            updates += [
                SideUpdate("user", pass_no, problems),
                SideUpdate("business", pass_no + 1, problems),
            ]

        source_side = _OTHER_SIDE[updates[0].side]
        previous = SideUpdate(source_side, passes[0], before)
        drop_finished = partial(
            factor_blocks.drop_problems, before=before, after=problems
        )
        messages = self._stage(
            state.where("kind IN ('user', 'business', 'share')"),
            source_side,
            [partial(factor_blocks.send_terms, side=source_side)],
            [previous.solve_split, drop_finished],
        )
        for update in updates:
            messages = self._half_pass(
                messages, previous, update, update is updates[-1]
            )
            previous = update
        return checkpoint(messages)

    @staticmethod
    def errors(state: DataFrame) -> list[float]:
        """Sum the per-block errors into a flat list ordered by pass, model and metric."""
        totals = {}
        error_rows = (
            state.where("kind = 'errors'")
            .select("pass_no", "sender", "errors")
            .collect()
        )
        for pass_no, _, errors in sorted(error_rows):
            totals[pass_no] = np.add(totals.get(pass_no, 0), errors)
        return np.concatenate(list(totals.values())).tolist()

    def unpack(
        self,
        state: DataFrame,
        problems: Sequence[ModelSpec],
        selected: Sequence[ModelSpec],
    ) -> DataFrame:
        """Return the ``selected`` models' counts and last evaluated terms per side and id."""
        count_cols = [spec.count_name for spec in selected]
        term_cols = [name for spec in selected for name in spec.term_names]
        schema = [
            "id STRING",
            *(f"{c} BIGINT" for c in count_cols),
            *(f"{c} FLOAT" for c in term_cols),
        ]

        def unpack_side(side: str, kind: str) -> DataFrame:
            def unpack_block(terms: pa.Table, blocks: pa.Table) -> pa.Table:
                combined = pa.concat_tables(
                    table.cast(MESSAGE_SCHEMA) for table in (terms, blocks)
                )
                return factor_blocks.unpack(combined, kind, problems, selected)

            ids = self._packed[side].where("kind = 'ids'")
            messages = ids.union(state.where(f"kind = '{kind}'"))
            df = self._beside_ratings(messages, side, unpack_block, ", ".join(schema))
            if side in self._split_sides:
                df = df.groupBy("id", *term_cols).agg(
                    *(F.sum(c).alias(c) for c in count_cols)
                )
            return df.selectExpr(f"'{side}' AS side", "id", *count_cols, *term_cols)

        return unpack_side("user", "user").union(unpack_side("business", "measured"))
