"""Fit a vocabulary of states, cities and category tokens, and encode businesses as indicators.

Strings are matched exactly, and a null state or city is treated as its own value. The vocabulary is
a DataFrame and indicators are stored as sorted sparse indices, so both scale to high cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    col,
    concat,
    inline,
    posexplode,
    size,
)

from starcast.cluster import materialize
from starcast.functions.profile import category_tokens
from starcast.operators.lookup import join_dimensions
from starcast.operators.ordering import add_row_numbers
from starcast.schemas import INDICATOR_BLOCKS
from starcast.settings import EmbeddingSettings

# Null-safe join key for a block's value: null matches null, but not the empty string.
_ENTRY_EXPR = "concat_ws(':', block, value) AS entry"


def explode_categorical_values(
    profiles: DataFrame, *keep_cols: str, once_per_row: bool = False
) -> DataFrame:
    """Explode each profile's state, city and tokens into ``(*keep_cols, block, value)`` rows."""
    tokens = category_tokens(col("categories"))
    values = concat(
        array("state", "city"), array_distinct(tokens) if once_per_row else tokens
    )
    return profiles.select(*keep_cols, posexplode(values)).selectExpr(
        *keep_cols,
        "CASE pos WHEN 0 THEN 'state' WHEN 1 THEN 'city' ELSE 'category' END AS block",
        "col AS value",
    )


def _per_block(value_by_block: dict[str, int]) -> str:
    cases = " ".join(
        f"WHEN '{block}' THEN {value}" for block, value in value_by_block.items()
    )
    return f"CASE block {cases} END"


@dataclass(frozen=True)
class Vocabulary:
    """One ``(block, idx, value, n)`` row per indicator in ``entries``; block sizes in ``widths``."""

    entries: DataFrame
    widths: dict[str, int]

    def match(self, profiles: DataFrame, *keep_cols: str) -> DataFrame:
        """Join each profile's distinct values to the vocabulary; ``idx`` is null if unmatched."""
        values_df = explode_categorical_values(
            profiles, *keep_cols, once_per_row=True
        ).selectExpr(*keep_cols, "block", _ENTRY_EXPR)
        lookup_df = self.entries.selectExpr(_ENTRY_EXPR, "* EXCEPT (block, value)")
        return join_dimensions(values_df, (lookup_df, "entry", "n")).drop("n")

    def encode(self, profiles: DataFrame, key_col: str) -> DataFrame:
        """Return one row per profile, keyed by ``key_col``, with ``n_tokens`` and an array per block.

        Each array holds the distinct indices of the active indicators in ascending order.
        """
        counted_df = profiles.withColumn(
            "n_tokens", size(category_tokens(col("categories")))
        )
        index_exprs = (
            f"sort_array(collect_list(IF(block = '{block}', idx, NULL))) AS {block}"
            for block in INDICATOR_BLOCKS
        )
        return (
            self.match(counted_df, key_col, "n_tokens")
            .groupBy(key_col, "n_tokens")
            .agg(*map(F.expr, index_exprs))
        )


def fit_vocabulary(
    profiles: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> Vocabulary:
    """Build a vocabulary of all states, plus the cities and tokens that meet their minimum counts.

    Counts include every row and repeated tokens within a row. Each block is indexed from 0, null
    first and then by code point, so indices don't depend on the input order.
    """
    min_counts = {
        "state": 1,
        "city": settings.min_city_count,
        "category": settings.min_category_count,
    }
    counts_df = (
        explode_categorical_values(profiles)
        .groupBy("block", "value")
        .agg(F.expr("count(*) AS n"))
    )
    frequent_df = counts_df.filter(f"n >= {_per_block(min_counts)}")
    numbered_df = add_row_numbers(
        frequent_df, ["block", asc_nulls_first("value")], "place"
    )
    widths = dict.fromkeys(INDICATOR_BLOCKS, 0) | dict(
        numbered_df.groupBy("block").count().collect()
    )
    offsets = {
        block: 1 + sum(widths[other] for other in INDICATOR_BLOCKS if other < block)
        for block in INDICATOR_BLOCKS
    }
    idx_expr = f"int(place - {_per_block(offsets)}) AS idx"
    return Vocabulary(numbered_df.selectExpr("block", idx_expr, "value", "n"), widths)


def threshold_coverage(profiles: DataFrame, min_counts: Sequence[int]) -> DataFrame:
    """Report how many cities and tokens each threshold retains and how many rows they cover.

    A row is covered if its most frequent value is retained, so one join serves all thresholds.
    """
    values_df = (
        explode_categorical_values(profiles, "line_no")
        .filter("block != 'state'")
        .selectExpr("line_no", "block", _ENTRY_EXPR)
    )
    value_counts_df = materialize(
        values_df.groupBy("block", "entry").agg(F.expr("count(*) AS n"))
    )
    row_max_counts_df = (
        join_dimensions(values_df, (value_counts_df.drop("block"), "entry", "n"))
        .groupBy("block", "line_no")
        .agg(F.expr("max(n) AS n"))
    )
    combined_df = value_counts_df.selectExpr("block", "n", "false AS is_row").union(
        row_max_counts_df.selectExpr("block", "n", "true")
    )
    histogram_df = combined_df.groupBy("block", "n").agg(
        F.expr("count_if(NOT is_row) AS n_values"), F.expr("count_if(is_row) AS n_rows")
    )

    def build_summary_expr(block: str, min_count: int) -> str:
        def filtered_sum(expr: str) -> str:
            return f"coalesce(sum({expr}) FILTER (WHERE block = '{block}' AND n >= {min_count}), 0)"

        return f"""struct(
            '{block}' AS block,
            {min_count} AS min_count,
            {filtered_sum("n_values")} AS n_values,
            {filtered_sum("n_values * n")} AS n_occurrences,
            {filtered_sum("n_rows")} AS n_rows_covered,
            coalesce({filtered_sum("n_rows")} / sum(IF(block = 'city', n_rows, 0)), 0) AS coverage)"""

    summary_exprs = ", ".join(
        build_summary_expr(block, min_count)
        for block in ("city", "category")
        for min_count in min_counts
    )
    return histogram_df.selectExpr(f"array({summary_exprs}) AS summaries").select(
        inline("summaries")
    )
