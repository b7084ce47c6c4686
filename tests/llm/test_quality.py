"""Test the quality filter's per-group thresholds, and its counts against a Python reference."""

import random
import re
from collections import Counter

from starcast.llm.quality import COUNT_COLUMNS, QualityFilter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents,
    random_sentence,
    with_conflicting_columns,
    split_words,
)


def reference_quality_counts(text: str | None) -> tuple:
    """Return the ``COUNT_COLUMNS`` values for a text and whether it fails the base rules."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[start:] for start in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_and_base_rules_match_reference(spark):
    rng = random.Random(11)
    fragments = ["a ", "b ", "a\n", "\n", " \t", "#é|\U0001f600 "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    texts += [
        random_sentence(rng, 9),
        random_sentence(rng, 10),
        random_sentence(rng, 200_000, vocabulary=30),
    ]
    texts += [
        f"a b c d e {random_sentence(rng, n_between)} a b c d e"
        for n_between in (39, 40)
    ]
    rows = sorted(QualityFilter().assess(make_documents(spark, texts)).collect())
    assert [tuple(row[c] for c in (*COUNT_COLUMNS, "base_failed")) for row in rows] == [
        reference_quality_counts(text) for text in texts
    ]
    assert [row.base_failed for row in rows[-5:]] == [True, False, False, True, False]
    assert not any(row.kept for row in rows if row.base_failed)


def test_thresholds_are_computed_per_group(spark, everything_is_large):
    rng = random.Random(12)

    def make_prose():
        return random_sentence(rng, rng.randrange(15, 300))

    def make_table():
        return random_sentence(rng, 150).replace(" ", " | ")

    def make_compound_words():
        return random_sentence(rng, 150).replace(" ", "schaftlich ")

    groups = [
        (make_prose, "en", "news", 120, True),
        (make_table, "en", "news", 10, False),
        (make_compound_words, "en", "news", 3, False),
        (lambda: random_sentence(rng, 150).upper(), "en", "news", 3, False),
        (make_table, None, "tables", 60, True),
        (make_compound_words, "de", "news", 60, True),
        # These groups are too small, so they fall back to per-language or corpus-wide thresholds.
        (make_compound_words, "de", None, 2, True),
        (lambda: random_sentence(rng, 150), "de", "blog", 2, False),
        (make_prose, "rare", "blog", 2, True),
        (lambda: random_sentence(rng, 150).upper(), "rarer", "blog", 2, False),
    ]
    rows = [
        (int(should_keep), make_text(), *group)
        for make_text, *group, size, should_keep in groups
        for _ in range(size)
    ]
    actual = QualityFilter().assess(make_documents(spark, rows)).collect()
    assert len(actual) == len(rows) and all(row.kept == row.doc_id for row in actual)
    assert {"capitals", "word_length"} < {row.broken_rules for row in actual}


def test_filter_preserves_rows_with_null_or_duplicate_ids(spark):
    rng = random.Random(13)
    valid_rows = [
        (rng.choice([None, 1]), random_sentence(rng, 100), None, None) for _ in range(5)
    ] * 2
    docs = with_conflicting_columns(
        make_documents(spark, valid_rows + [(1, text) for text in EDGE_CASE_TEXTS])
    )
    filtered_df = QualityFilter().filter(docs)
    assert filtered_df.columns == docs.columns
    actual = filtered_df.collect()
    assert to_multiset(actual, "doc_id", "text", "lang", "source") == Counter(
        valid_rows
    )
    assert_conflicting_columns_preserved(actual)


def test_handles_input_without_valid_documents(spark):
    assert (
        QualityFilter().filter(make_documents(spark, [None, "too short"])).collect()
        == []
    )
    assert QualityFilter().assess(make_documents(spark, [])).collect() == []
