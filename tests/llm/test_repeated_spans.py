"""Tests for repeated span removal, including a comparison with a brute-force reference."""

import random
from collections import Counter

import pytest

from starcast.llm.repeated_spans import SpanSize, remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents,
    random_sentence,
    with_conflicting_columns,
    split_words,
)


def reference_remove_repeated_spans(
    texts: list[list[str]], size: SpanSize
) -> list[list[str]]:
    """Return each text's words after removing repeated spans that meet the size thresholds.

    Each text is given as a list of sentences.
    """
    seen, remaining_words = set(), []
    for sentences in texts:
        duplicate_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(split_words(" ".join(sentences[start:end])))
                meets_minimums = (
                    end - start >= size.sentences and len(span) >= size.min_words
                )
                if (meets_minimums or len(span) >= size.enough_words) and span in seen:
                    duplicate_indices.update(range(start, end))
                seen.add(span)
        remaining_words.append(
            split_words(
                " ".join(
                    s for i, s in enumerate(sentences) if i not in duplicate_indices
                )
            )
        )
    return remaining_words


def test_removes_only_sentences_in_repeated_spans(spark, everything_is_large):
    rng = random.Random(20)
    size = SpanSize(sentences=3, min_words=6, enough_words=10)
    pool = [
        random_sentence(rng, n) + suffix
        for n in (1, 1, 1, 2, 3, 6, 11)
        for suffix in ("", '"', "é?")
    ]
    common = pool[:5]
    sentences = [
        rng.choices(pool, k=rng.randrange(12)) + common * (n % 3 == 0)
        for n in range(90)
    ]
    texts = [
        "".join(s + rng.choice([" ", "  ", "\n"]) for s in doc_sentences)
        for doc_sentences in sentences
    ]
    shuffled = rng.sample(list(enumerate(texts)), len(texts))
    rows = sorted(
        remove_repeated_spans(make_documents(spark, shuffled), size).collect()
    )
    assert [split_words(row.text) for row in rows] == reference_remove_repeated_spans(
        sentences, size
    )
    for row, text in zip(rows, texts):
        removed_offsets = {
            offset for span in row.removed for offset in range(span.start, span.end)
        }
        assert row.n_removed_chars == len(removed_offsets) and (
            removed_offsets or row.text == text
        )
        remaining_text = "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )
        assert split_words(remaining_text) == split_words(row.text)


def test_keeps_first_occurrence_and_preserves_line_breaks(spark):
    rng = random.Random(21)
    passage = " ".join(random_sentence(rng, 18) for _ in range(3))
    unpunctuated = random_sentence(rng, 55).rstrip(".")
    cases = [
        (f"Start. {passage}\n{unpunctuated}", f"Start. {passage}\n{unpunctuated}"),
        (f"One. {passage} Two.", "One. Two."),
        (f"Three. {passage}\n\nFour.\n{unpunctuated}\nFive.", "Three.\n\nFour.\nFive."),
        (f"{passage} Only this.", "Only this."),
        (passage, ""),
        *[("Yes. No. Maybe. Yes.",) * 2] * 2,
    ]
    rows = sorted(
        remove_repeated_spans(
            make_documents(spark, [text for text, _ in cases])
        ).collect()
    )
    assert [row.text for row in rows] == [cleaned for _, cleaned in cases]


def test_detects_long_repeated_passage_at_any_offset(spark):
    rng = random.Random(23)

    def random_words(count: int, max_sentence_words: int) -> list[str]:
        sentences = (
            random_sentence(rng, rng.randint(1, max_sentence_words))
            for _ in range(count)
        )
        return " ".join(sentences).split()[:count]

    cases = []
    for max_sentence_words in (5, 25, 45, 200) * 40:
        passage = random_words(rng.choice([50, 51, 60, 170]), max_sentence_words)
        for is_first in (True, False):
            before, after = (random_words(rng.randrange(70), 60) for _ in range(2))
            cases.append(
                (is_first, [*before, str(is_first)], passage, [str(is_first), *after])
            )
    texts = [" ".join(before + passage + after) for _, before, passage, after in cases]
    rows = sorted(remove_repeated_spans(make_documents(spark, texts)).collect())
    for row, text, (is_first, before, passage, after) in zip(
        rows, texts, cases, strict=True
    ):
        remaining = split_words(row.text)
        assert remaining[: len(before)] == before and remaining[-len(after) :] == after
        n_remaining = len(remaining) - len(before) - len(after)
        assert (
            row.text == text
            if is_first
            else n_remaining <= len(passage) - SpanSize.min_words
        )
        windows = (
            " ".join(passage[start : start + 50]) for start in range(len(passage) - 49)
        )
        assert all((window in row.text) == is_first for window in windows)


def test_rejects_sure_words_too_small_for_a_window():
    with pytest.raises(ValueError, match="sure_words"):
        SpanSize(sure_words=29)


def test_handles_edge_case_rows(spark):
    rng = random.Random(22)
    shared = random_sentence(rng, 60)
    null_id_text = random_sentence(rng, 60)
    long_text = " ".join(random_sentence(rng, 10) for _ in range(30_000))
    cases = [
        *[(5, shared, shared)] * 2,
        (5, f"Tie. {shared}", f"Tie. {shared}"),
        (6, f"{long_text} {shared} {long_text}", long_text),
        (None, shared, ""),
        *[(None, null_id_text, null_id_text)] * 2,
        *((7, text, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [(i, text, None, None) for i, text, _ in cases])
    )
    actual = remove_repeated_spans(docs).collect()
    assert to_multiset(actual, "doc_id", "text") == Counter(
        (i, cleaned) for i, _, cleaned in cases
    )
    assert_conflicting_columns_preserved(actual)
    assert remove_repeated_spans(docs.limit(0)).collect() == []
