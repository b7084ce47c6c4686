"""Quality rules with adaptive thresholds per language and source. Uses only built-in functions.

A single pass computes metrics for every document. Mergeable quantile sketches then estimate the
quartiles of each signal per language and source, and a document is dropped if a signal lies far
outside its group's quartiles. Unlike a fixed percentile cutoff, this drops nothing from a group
that has no outliers.

A sketch counts values in buckets of equal relative width (DDSketch; Masson et al., 2019). Sketches
merge by adding counts, so each bucket is aggregated independently regardless of group size, and the
thresholds don't depend on the order or the partitioning of the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    grouping,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from starcast.llm.frames import (
    ROW_KEY,
    row_key,
    settle,
    nest_columns,
    clean_text,
    unnest_columns,
)
from starcast.operators.lookup import join_dimensions

# Base rules, applied to every group: a minimum word count, and a maximum percentage of words
# covered by repeated windows of REPEAT_WINDOW words.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Ratio of a sketch bucket's upper to lower bound; limits the relative quantile error to 0.5%.
_BUCKET_RATIO = 1.01


@dataclass(frozen=True)
class QualityRule:
    """A quality signal, as SQL over a document's counts, and which tails indicate bad text.

    ``least_spread`` is a floor on the interquartile range (IQR), so that a signal with very low
    variance in a group doesn't reject every document that deviates slightly.
    """

    name: str
    signal: str
    least_spread: float
    too_low: bool = False
    too_high: bool = False


RULES = (
    QualityRule(
        "word_length", "word_chars / n_words", 0.4, too_low=True, too_high=True
    ),
    QualityRule("symbols", "n_symbols / n_words", 0.02, too_high=True),
    QualityRule("non_letters", "n_non_letters / word_chars", 0.05, too_high=True),
    QualityRule("capitals", "n_capitals / word_chars", 0.04, too_high=True),
    QualityRule("repeated_lines", "n_dup_lines / n_lines", 0.15, too_high=True),
    QualityRule(
        "word_variety", "ln(n_distinct_words) / ln(n_words)", 0.04, too_low=True
    ),
)


def _count_repeated_words(window_hashes: Column) -> Column:
    """Count the words covered by a window whose hash occurs more than once in ``window_hashes``."""

    def let(value: Column, body) -> Column:
        """Return ``body(value)``, evaluating ``value`` once instead of once per use in a lambda."""
        return transform(array(value), body)[0]

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            adjacent_hashes = (
                get(sorted_windows, index + offset)["hash"] for offset in (-1, 1)
            )
            return window["hash"].isin(*adjacent_hashes)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, n: acc + n)

    indexed_windows = transform(
        window_hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
    )
    return when(
        size(array_distinct(window_hashes)) == size(window_hashes), 0
    ).otherwise(
        let(
            let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
        )
    )


def _measure(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the count columns that the rules use."""
    text, words, hashes, lines = map(col, ("text", "words", "hashes", "lines"))
    n_windows = greatest(size(hashes) - (REPEAT_WINDOW - 1), lit(0))
    sliding_windows = arrays_zip(
        *(F.slice(hashes, i + 1, n_windows) for i in range(REPEAT_WINDOW))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(hashes)),
        "n_non_letters": regexp_count(text, lit(r"[^a-z\s\p{L}\p{M}]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    return (
        df.withColumn("words", regexp_extract_all(text, lit(r"\S+"), 0))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        )
        .withColumn("hashes", transform(words, lambda word: xxhash64(word)))
        .withColumn(
            "windows", transform(sliding_windows, lambda window: xxhash64(window))
        )
        .select(
            *df.drop("text").columns,
            *(c.cast("long").alias(n) for n, c in counts.items()),
        )
    )


def _build_quantile_sketches(
    metrics_df: DataFrame, signals: dict[str, str]
) -> DataFrame:
    """Count documents per group, ``signal`` and bucket ``value`` (null if base rules failed)."""

    def bucket_value(sql: str) -> Column:
        midpoint = F.pow(_BUCKET_RATIO, F.round(log(_BUCKET_RATIO, expr(sql))))
        return when(~col("base_failed"), coalesce(midpoint, lit(0.0)))

    group_cols = ["language", "group"]
    bucketed_df = metrics_df.select(
        *group_cols, *(bucket_value(sql).alias(n) for n, sql in signals.items())
    )
    unpivoted_df = bucketed_df.unpivot(group_cols, list(signals), "signal", "value")
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(count("*").alias("n"))


def _group_quartiles(
    metrics_df: DataFrame, rules: Sequence[QualityRule], min_group_size: int
) -> DataFrame:
    """Return each ``group`` with its ``n_rows`` and the ``quartiles`` of word count and signals.

    A group with too few documents passing the base rules falls back to the quartiles of its
    language, and then to those of the whole corpus.
    """
    signals = {"n_words": "n_words"} | {rule.name: rule.signal for rule in rules}
    quartiles = (
        expr(
            f"percentile(value, array(0.25, 0.5, 0.75), n) FILTER (WHERE signal = '{name}')"
        ).alias(name)
        for name in signals
    )
    n_valid = expr("sum(n) FILTER (WHERE signal = 'n_words' AND value IS NOT NULL)")
    use_own_quartiles = (n_valid >= min_group_size) | (grouping("language") == 1)
    rollup_df = settle(
        _build_quantile_sketches(metrics_df, signals)
        .rollup("language", "group")
        .agg(
            expr("sum(n) FILTER (WHERE signal = 'n_words') AS n_rows"),
            when(use_own_quartiles, struct(*quartiles)).alias("quartiles"),
        )
    )
    corpus_quartiles = rollup_df.filter("language IS NULL").select("quartiles").scalar()
    languages_df = rollup_df.filter("group IS NULL").selectExpr(
        "language", "quartiles AS wider"
    )
    groups_df = rollup_df.filter("group IS NOT NULL").join(
        languages_df, "language", "left"
    )
    resolved_quartiles = coalesce("quartiles", "wider", corpus_quartiles)
    return settle(
        groups_df.select("group", "n_rows", resolved_quartiles.alias("quartiles"))
    )


def _violates_rule(rule: QualityRule, iqr_multiplier: float) -> Column:
    """Check whether the signal is outside the Tukey fences, which are widened for short texts."""
    q1, _, q3 = (col("quartiles")[rule.name][i] for i in range(3))
    # Ratios are noisier for short texts: sampling error scales with 1 / sqrt(word count).
    noise_factor = sqrt(greatest(col("quartiles.n_words")[1] / col("n_words"), lit(1)))
    margin = iqr_multiplier * noise_factor * greatest(q3 - q1, lit(rule.least_spread))
    signal = expr(rule.signal)
    return ((signal < q1 - margin) & rule.too_low) | (
        (signal > q3 + margin) & rule.too_high
    )


@dataclass(frozen=True)
class QualityFilter:
    """Evaluates documents against the base rules and against ``rules`` with per-group thresholds.

    A null language or source forms its own group. A null or empty text fails the base rules, and
    documents that fail those don't influence the thresholds. A signal exactly on a threshold
    passes. Duplicate rows are each counted and get the same result.
    """

    rules: Sequence[QualityRule] = RULES
    fence: float = 3.0
    min_group: int = 50
    id_column: str = "doc_id"
    text_column: str = "text"
    language_column: str = "lang"
    source_column: str = "source"

    def _row_key(self) -> dict[str, Column]:
        return row_key(
            self.id_column, self.text_column, self.language_column, self.source_column
        )

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        language_hash = xxhash64(self.language_column)
        keyed_df = docs.select(
            col(self.id_column).alias("doc_id"),
            *(column.alias(name) for name, column in self._row_key().items()),
            language_hash.alias("language"),
            xxhash64(language_hash, self.source_column).alias("group"),
            clean_text(self.text_column).alias("text"),
        )
        is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col(
            "n_words"
        )
        base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
        metrics_df = settle(_measure(keyed_df).withColumn("base_failed", base_failed))
        quartiles_df = _group_quartiles(metrics_df, self.rules, self.min_group)
        violations = (
            when(col("base_failed"), None).when(
                _violates_rule(rule, self.fence), rule.name
            )
            for rule in self.rules
        )
        return (
            join_dimensions(metrics_df, (quartiles_df, "group", "n_rows"))
            .withColumn("broken_rules", concat_ws(",", *violations))
            .withColumn("kept", expr("NOT base_failed AND broken_rules = ''"))
        )

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``broken_rules``."""
        return self._verdicts(docs).select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "broken_rules"
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass all rules, with their original columns."""
        rejected_keys = settle(
            self._verdicts(docs).filter("NOT kept").select(*ROW_KEY).distinct()
        )
        # The rejected keys grow with the corpus, so use a sort-merge join instead of a broadcast.
        return unnest_columns(
            nest_columns(docs, **self._row_key()).join(
                rejected_keys.hint("merge"), ROW_KEY, "anti"
            )
        )
