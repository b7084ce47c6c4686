"""Deduplicate passages across the corpus using sliding spans of sentences.

Every run of a few consecutive sentences is hashed. A global aggregation finds the first document
for each hash, and all other occurrences are removed. Only hashes and offsets are shuffled in this
step; even a passage shared by a third of the corpus is pre-aggregated to one row per task.

A passage that begins and ends inside long sentences may contain no such run. Only in that case, a
word window selected by winnowing (Schleimer et al., 2003) is used as a fallback.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    struct,
    when,
)

from starcast.cluster import materialized
from starcast.llm.arrays import GOLDEN_GAMMA, distinct, hash_columns, to_python_list
from starcast.llm.frames import (
    ROW_KEY,
    row_key,
    settle,
    nest_columns,
    clean_text,
    unnest_columns,
)
from starcast.llm.words import TokenizedTexts, slice_by_bytes
from starcast.operators.lookup import join_dimensions

_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")
_WHITESPACE_CHARS = " \t\n\v\f\r"

_REMOVAL_SCHEMA = "text STRING, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_RANGES_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class SpanSize:
    """Size thresholds that define a span.

    A span is the shortest run of sentences that reaches both ``sentences`` and ``min_words``, or
    reaches ``enough_words``. ``min_words`` prevents chance matches between a few very short
    sentences, and ``enough_words`` catches long passages with few sentence boundaries.

    Any ``sure_words`` consecutive words are guaranteed to contain a span: if they contain no
    complete run, their window of ``enough_words`` words with the minimum hash is used.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    sure_words: int = 50

    def __post_init__(self):
        if self.sure_words < self.enough_words:
            raise ValueError("sure_words must be at least enough_words")


def _sentence_offsets(words: TokenizedTexts) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_bytes = words.data[words.ends - 1]
    end_chars = np.where(
        np.isin(last_bytes, _CLOSING_PUNCTUATION),
        words.data[words.ends - 2],
        last_bytes,
    )
    is_sentence_start = np.concatenate(
        ([True], np.isin(end_chars, _SENTENCE_TERMINATORS))
    )
    is_sentence_start[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    return np.flatnonzero(is_sentence_start)


def _sentence_spans(
    words: TokenizedTexts, size: SpanSize
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word indices of the spans that start or end at each sentence.

    Together these cover every sentence of any run that is at least one span long.
    """
    offsets = _sentence_offsets(words)
    indices = np.arange(len(offsets))

    def find_span_ends(offsets: np.ndarray) -> np.ndarray:
        min_word_ends = np.searchsorted(offsets, offsets + size.min_words)
        default_ends = np.maximum(indices + size.sentences, min_word_ends)
        return np.minimum(
            default_ends, np.searchsorted(offsets, offsets + size.enough_words)
        )

    forward_ends = find_span_ends(offsets)
    backward_starts = indices[-1] - find_span_ends(-offsets[::-1])[::-1]
    forward_mask = forward_ends < len(offsets)
    backward_mask = (backward_starts >= 0) & (forward_ends[backward_starts] != indices)
    starts = offsets[
        np.concatenate((indices[forward_mask], backward_starts[backward_mask]))
    ]
    ends = offsets[np.concatenate((forward_ends[forward_mask], indices[backward_mask]))]
    return starts, ends


def _range_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each range of ``hashes`` using prefix sums."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), base)) for base in (GOLDEN_GAMMA, inverse)
    )
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers)))
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


def _fallback_window_starts(
    words: TokenizedTexts, size: SpanSize, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the winnowed window start for each word range that contains no sentence span.

    ``starts`` and ``ends`` delimit the sentence spans. A span at the very edge of a range is
    ignored, since its sentence may continue in another text. The selection therefore depends only
    on the range's content, and is the same for all of its duplicates.
    """
    positions = np.arange(len(words.hashes))
    earliest_end = np.full(len(positions) + 1, len(positions))
    np.minimum.at(earliest_end, starts, ends)
    earliest_end = np.minimum.accumulate(earliest_end[::-1])[::-1]
    text_end = np.repeat(words.bounds[1:], np.diff(words.bounds))
    uncovered = np.flatnonzero(
        positions + size.sure_words <= np.minimum(earliest_end[1:], text_end)
    )

    window_starts = np.arange(len(positions) - size.enough_words + 1)
    hashes = _range_hashes(
        words.hashes, window_starts, window_starts + size.enough_words
    )
    min_hash_starts = uncovered
    for shift in range(1, size.sure_words - size.enough_words + 1):
        min_hash_starts = np.where(
            hashes[uncovered + shift] <= hashes[min_hash_starts],
            uncovered + shift,
            min_hash_starts,
        )
    return min_hash_starts


def _span_word_ranges(
    words: TokenizedTexts, size: SpanSize
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and the start and end word of each distinct span, in text order."""
    starts, ends = _sentence_spans(words, size)
    window_starts = _fallback_window_starts(words, size, starts, ends)
    starts = np.append(starts, window_starts)
    ends = np.append(ends, window_starts + size.enough_words)
    unique_indices = distinct(
        (starts * (len(words.hashes) + 1) + ends).astype(np.uint64)
    )[0]
    starts = starts[unique_indices]
    ends = ends[unique_indices]
    text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    within_text = ends <= words.bounds[text_indices + 1]
    return text_indices[within_text], starts[within_text], ends[within_text]


def _extract_spans(df: DataFrame, size: SpanSize) -> DataFrame:
    """Return each span's hash, its byte range, and whether it occurs earlier in the same text."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                words = TokenizedTexts.of(batch["text"][chunk], lower=False)
                text_indices, starts, ends = _span_word_ranges(words, size)
                hashes = _range_hashes(words.hashes, starts, ends)
                is_duplicate = np.ones(len(text_indices), bool)
                is_duplicate[
                    distinct(hash_columns([text_indices.astype(np.uint64), hashes]))[0]
                ] = False
                yield pa.record_batch(
                    {
                        name: batch[name][chunk].take(text_indices)
                        for name in ("id", *ROW_KEY)
                    }
                    | {
                        "span": hashes.view(np.int64),
                        "start": (
                            words.starts[starts] - words.text_starts[text_indices]
                        ).astype(np.int32),
                        "end": (
                            words.ends[ends - 1] - words.text_starts[text_indices]
                        ).astype(np.int32),
                        "again": is_duplicate,
                    }
                )

    key_schema = df.select("id", *ROW_KEY).schema.toNullable().toDDL()
    schema = f"{key_schema}, span BIGINT, start INT, end INT, again BOOLEAN"
    return df.select("id", *ROW_KEY, "text").mapInArrow(hash_spans, schema)


def _remove_ranges(
    text: str, byte_ranges: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Return the text with ``byte_ranges`` removed, and the removed ranges in code points.

    Of the whitespace before and after a removed range, the side with more line breaks is kept.
    """
    data, merged_ranges = text.encode(), []
    for start, end in sorted(byte_ranges):
        if merged_ranges and not data[merged_ranges[-1][1] : start].strip():
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([start, end])

    segments = [data[: merged_ranges[0][0]].decode()]
    removed_ranges = []
    char_offset = len(segments[0])
    for (start, end), (next_start, _) in zip(
        merged_ranges, [*merged_ranges[1:], (None, None)]
    ):
        removed_ranges.append(
            (char_offset, char_offset + len(data[start:end].decode()))
        )
        before = segments.pop()
        after = data[end:next_start].decode()
        char_offset = removed_ranges[-1][1] + len(after)
        head = before.rstrip(_WHITESPACE_CHARS)
        tail = after.lstrip(_WHITESPACE_CHARS)
        separators = before[len(head) :], after[: len(after) - len(tail)]
        segments += [
            head,
            max(separators, key=lambda sep: sep.count("\n")) if head and tail else "",
            tail,
        ]
    return "".join(segments), removed_ranges


def _remove_ranges_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    starts, ends = (field.to_numpy().tolist() for field in cuts.values.flatten())
    offsets = cuts.offsets.to_numpy().tolist()
    results = [
        (
            None
            if text is None
            else _remove_ranges(text, list(zip(starts[low:high], ends[low:high])))
        )
        for text, low, high in zip(to_python_list(texts), offsets, offsets[1:])
    ]
    return pa.array(
        results, pa.struct([("text", pa.string()), ("removed", _RANGES_TYPE)])
    )


def remove_repeated_spans(
    docs: DataFrame,
    size: SpanSize = SpanSize(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sentence covered by a span that occurs earlier in the corpus.

    A sentence ends at a line break, or with a word that ends in ``.``, ``!`` or ``?`` and an
    optional closing quote or bracket. Spans match if their words are equal. "Earlier" means in a
    document with a lower id, or at a lower offset in the same text. All rows are returned, with the
    text rewritten and two added columns: ``removed``, the removed passages as code point ranges in
    the original text, and ``n_removed_chars``, their total length.

    No later duplicate of ``size.sure_words`` words with the same line breaks is left intact,
    wherever it begins and ends. A sentence is only partially removed when the duplicate contains
    too few complete sentences.

    Null ids sort last. Rows with the same id are not deduplicated against each other, so duplicate
    rows get identical results. A null text stays null; a fully duplicated text becomes empty.
    """
    keyed_df = nest_columns(
        docs,
        id=col(id_column),
        **row_key(id_column, text_column),
        text=clean_text(text_column),
    )
    with materialized(_extract_spans(keyed_df, size)) as spans:
        span_counts = spans.groupBy("span").agg(
            F.min("id").alias("first_id"), count("*").alias("n")
        )
        duplicate_spans = settle(span_counts.filter("n > 1"))
        ranges_df = settle(
            join_dimensions(spans, (duplicate_spans, "span", "n"), how="inner")
            .filter("again OR NOT id <=> first_id")
            .groupBy(*ROW_KEY)
            .agg(collect_set(struct("start", "end")).alias("cuts"))
        )

    # Only send texts that have ranges to remove to the Python UDF.
    affected_text = when(col("cuts").isNotNull(), col("text"))
    deduplicated_df = keyed_df.join(ranges_df, ROW_KEY, "left").withColumn(
        "cut", arrow_udf(_remove_ranges_batch, _REMOVAL_SCHEMA)(affected_text, "cuts")
    )
    removed_ranges = coalesce("cut.removed", array())
    return unnest_columns(
        deduplicated_df,
        **{text_column: coalesce("cut.text", col("row")[text_column])},
        removed=removed_ranges,
        n_removed_chars=aggregate(
            removed_ranges,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
    )
