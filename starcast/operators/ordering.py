"""Row numbering, deduplication, appends and fold assignment without a single-partition window."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from starcast.cluster import materialize, create_small_df
from starcast.settings import SEED


def add_row_numbers_from_runs(
    rows: DataFrame,
    run_keys: Sequence[str],
    output_col: str,
    run_order: Callable | None = None,
) -> DataFrame:
    """Add 1-based row numbers as ``output_col`` to rows that are already in sorted runs.

    A run is a contiguous range of one partition, such as a file split, identified by ``run_keys``.
    Runs are ordered by these keys, or by the sort key function ``run_order``. The rows are not
    shuffled: only one count per run is collected to the driver.
    """
    rows = materialize(rows.withColumn("_serial", monotonically_increasing_id()))
    run_stats = rows.groupBy(*run_keys).agg(F.min("_serial"), F.count("*")).collect()
    offsets, next_row_number = [], 1
    for *key, first_id, run_size in sorted(run_stats, key=run_order):
        offsets.append((*key, next_row_number - first_id))
        next_row_number += run_size
    schema = f"{rows.select(*run_keys).schema.toDDL()}, _shift BIGINT"
    return (
        rows.join(create_small_df(rows.sparkSession, offsets, schema), list(run_keys))
        .withColumn(output_col, col("_serial") + col("_shift"))
        .drop("_serial", "_shift", *run_keys)
    )


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers using a distributed sort. ``order`` must not have ties."""
    return add_row_numbers_from_runs(
        rows.orderBy(*order).withColumn("_run", spark_partition_id()),
        ["_run"],
        output_col,
    )


def add_running_totals(
    rows: DataFrame, group_col: str, order: str, *weight_cols: str
) -> DataFrame:
    """Add each weight's per-group running total ``{weight}_so_far`` and sum ``{weight}_total``.

    Rows accumulate by ``order`` using a distributed sort. Only one sum per group and partition is
    collected to the driver, so the number of groups should be small.
    """
    sorted_df = materialize(
        rows.orderBy(group_col, order).withColumn("_run", spark_partition_id())
    )
    totals, offsets = Counter(), []
    for group, run, *sums in sorted(
        sorted_df.groupBy(group_col, "_run").sum(*weight_cols).collect()
    ):
        offsets.append((group, run, *(totals[group, weight] for weight in weight_cols)))
        totals.update(
            {(group, weight): total for weight, total in zip(weight_cols, sums)}
        )
    sums = ", ".join(
        f"{w}_{suffix} BIGINT" for suffix in ("so_far", "total") for w in weight_cols
    )
    offsets_df = create_small_df(
        rows.sparkSession,
        (
            (*offset, *(totals[offset[0], weight] for weight in weight_cols))
            for offset in offsets
        ),
        f"{sorted_df.select(group_col, '_run').schema.toDDL()}, {sums}",
    )
    window = f"OVER (PARTITION BY {group_col}, _run ORDER BY {order})"
    running_totals = {
        f"{w}_so_far": expr(f"{w}_so_far + sum({w}) {window}") for w in weight_cols
    }
    return (
        sorted_df.join(offsets_df, [group_col, "_run"])
        .withColumns(running_totals)
        .drop("_run")
    )


def get_latest_rows(rows: DataFrame, *keys: str, order: str = "line_no") -> DataFrame:
    """Return the row with the highest ``order`` per key, pre-aggregating before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *(expr(f"max_by({c}, {order}) AS {c}") for c in value_cols)
    )


def append_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union both tables, offsetting ``line_no`` in ``new_df`` to follow ``existing_df``."""
    max_line_no = existing_df.agg(F.max("line_no")).first()[0] or 0
    cast_df = new_df.select(*(col(c.name).cast(c.dataType) for c in existing_df.schema))
    return existing_df.unionByName(
        cast_df.withColumn("line_no", col("line_no") + max_line_no)
    )


def fingerprint(rows: DataFrame) -> str:
    """Return a short digest of a table of distinct rows, independent of order and partitioning."""
    count, digest = rows.agg(F.count("*"), bit_xor(xxhash64(*rows.columns))).first()
    return f"{count}:{digest}"


def assign_folds(rows: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Randomly assign rows to ``folds`` folds whose sizes differ by at most one, larger first.

    Rows are sorted by a hash of ``line_no``, so the assignment depends only on the rows and the
    seed. It is reproducible across restarts and cluster sizes.
    """
    shuffled_df = add_row_numbers(
        rows, [xxhash64(lit(seed), "line_no"), "line_no"], "_place"
    )
    return shuffled_df.withColumn(
        "fold", ((col("_place") - 1) % folds).cast("int")
    ).drop("_place")


def assign_contiguous_folds(rows: DataFrame, folds: int) -> DataFrame:
    """Assign contiguous folds by ``line_no``. Sizes differ by at most one, larger folds first."""
    numbered_df = add_row_numbers(rows, ["line_no"], "_place")
    fold_size, remainder = divmod(numbered_df.count(), folds)
    fold_ends = [
        (fold + 1) * fold_size + min(fold + 1, remainder) for fold in range(folds)
    ]
    fold = sum((col("_place") > end).cast("int") for end in fold_ends)
    return numbered_df.withColumn("fold", fold).drop("_place")


def assign_round_robin_folds(rows: DataFrame, folds: int) -> DataFrame:
    """Assign folds by ``line_no`` modulo ``folds``. Avoids a sort, but folds may be unbalanced."""
    return rows.withColumn("fold", (col("line_no") % folds).cast("int"))
