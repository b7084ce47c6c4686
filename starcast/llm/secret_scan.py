"""Detect credentials in text using regex patterns and a compression-based novelty score.

A string that follows a sensitive name is either a secret or a harmless identifier such as
``settings.DEFAULT_ADMIN_PASSWORD``. Zstandard distinguishes them when it is primed with the
surrounding text and a dictionary of identifier words: an identifier then compresses to a few bytes,
while a secret compresses no better than random characters.

A first pass counts the words that appear near sensitive names across the corpus, and adds the most
frequent ones to the dictionary. A second pass scans the texts. Neither pass shuffles the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode_outer

from starcast.llm.arrays import to_python_list
from starcast.llm.frames import batched_text_udf, clean_text, with_kernel_columns

# Tie-break order for findings with the same start offset. All but the last are regex-based.
KINDS = ("assign", "access", "hex", "novel")
PATTERN_KINDS = KINDS[:-1]

# Maps each kind to a regex whose last group captures the secret, and that group's minimum length.
_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Names that mark the rest of their line, up to _CONTEXT_CHARS characters, as a sensitive context.
_SENSITIVE_NAME_PATTERN = (
    r"(?i:pass|pwd|secret|token|key|auth|bearer|credential|cookie|session|signature)"
)
_CONTEXT_CHARS = 40
_CANDIDATE_PATTERN = re.compile(
    r"[A-Za-z0-9+/_~-]+(?:[.!$%^*#@]+[A-Za-z0-9+/_~-]+)*={0,2}"
)
_PLAIN_WORDS_PATTERN = re.compile(
    r"[A-Z]?[a-z]*(?:[./_-][A-Z]?[a-z]*)*|[A-Z_]+|[0-9.-]+"
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]{3,15}|[A-Z]{3,15}")

# Common identifier and placeholder words that seed the dictionary, independent of the corpus.
COMMON_WORDS = """
    access account admin api_key application authentication authorization cache certificate change
    client config configuration connection context cookie create credential current database default
    development directory dummy encrypted endpoint environment example expiration factory field file
    generate handler header here identifier insert internal length local login manager name number
    option parameter password path placeholder private production provider public redacted refresh
    replace request required response sample secret security server service session settings
    signature storage store string test timeout token type update user validate value variable your
""".split()

_SURROUNDING_CHARS = 2048
_SPANS_SCHEMA = (
    "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, match_start: BIGINT>>"
)
_OFFSET_FIELDS = [(name, pa.int64()) for name in ("start", "end", "match_start")]
_SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), *_OFFSET_FIELDS]))

Span = tuple[str, int, int, int]


def _filter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return ``(index, text)`` for texts matching ``pattern``; only these become Python strings."""
    has_match = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    return zip(
        np.flatnonzero(has_match).tolist(), to_python_list(texts.filter(has_match))
    )


def _find_candidate_secrets(text: str) -> Iterator[re.Match]:
    """Yield the strings that start shortly after a sensitive name on the same line."""
    pos = 0
    for name_match in re.finditer(_SENSITIVE_NAME_PATTERN, text, re.ASCII):
        context = text[name_match.end() : name_match.end() + _CONTEXT_CHARS].partition(
            "\n"
        )[0]
        pos = max(pos, name_match.start())
        context_end = name_match.end() + len(context)
        while prefix_match := _CANDIDATE_PATTERN.search(text, pos, context_end):
            candidate = _CANDIDATE_PATTERN.match(text, prefix_match.start())
            pos = candidate.end()
            if candidate.start() > name_match.start():
                yield candidate


def _extract_context_words(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words in sensitive contexts, skipping strings with digits."""
    words = [[]] * len(texts)
    for index, text in _filter_matching_texts(texts, _SENSITIVE_NAME_PATTERN):
        identifiers = (
            m[0] for m in _find_candidate_secrets(text) if not re.search("[0-9]", m[0])
        )
        words[index] = list(
            {
                word
                for name in identifiers
                for word in _IDENTIFIER_WORD_PATTERN.findall(name)
            }
        )
    return pa.array(words, pa.list_(pa.string()))


def novelty_score(candidate: str, context: str) -> float:
    """Return the compressed size of ``candidate`` given ``context``, relative to random text."""
    dictionary = zstandard.ZstdCompressionDict(
        context.encode(), zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=14,
        chain_log=14,
        search_log=4,
        min_match=4,
        strategy=zstandard.STRATEGY_LAZY2,
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    # Padding lets a match reach the end of the string, and gives a baseline for the frame overhead.
    padding = bytes(32)
    added_bytes = len(compress(candidate.encode() + padding)) - len(compress(padding))
    bits_per_char = 4 if re.fullmatch("[0-9A-Fa-f-]+", candidate) else 6
    return 8 * added_bytes / (bits_per_char * len(candidate))


@dataclass(frozen=True)
class SecretScanner:
    """Finds secrets as spans ``(kind, start, end, match_start)``, ordered by start and kind.

    Offsets are in code points. The secret runs from ``start`` to ``end``; the full match begins at
    ``match_start``, which for an assignment is the start of the name before the secret.

    * ``assign``: six or more characters assigned to a password, secret, token or API key.
    * ``access``: an access key id, ``AKIA`` followed by at least 16 uppercase letters or digits.
    * ``hex``: a run of at least 24 lowercase hexadecimal digits.
    * ``novel``: any other string of at least ``min_length`` characters in a sensitive context whose
      :func:`novelty_score` is at least ``min_novelty``, unless it is unquoted and only plain words
      or a number. Every occurrence in that text is reported.

    A null or empty text has no spans. Duplicate rows get identical results, and all non-text
    columns may be null. The dictionary includes up to ``dictionary_words`` words from the corpus.
    """

    min_length: int = 16
    min_novelty: float = 0.9
    dictionary_words: int = 1000
    text_column: str = "text"

    def _dictionary(self, docs: DataFrame) -> str:
        words = batched_text_udf(_extract_context_words, "array<string>", 8 << 20)(
            clean_text(self.text_column)
        )
        word_counts = (
            docs.select(explode_outer(words).alias("word"))
            .dropna()
            .groupBy("word")
            .count()
        )
        frequent_df = word_counts.filter("count > 2").orderBy(desc("count"), "word")
        corpus_words = [row.word for row in frequent_df.take(self.dictionary_words)]
        common_words = "_".join(COMMON_WORDS)
        return "_".join(
            [
                *reversed(corpus_words),
                common_words.upper(),
                common_words.title(),
                common_words,
            ]
        )

    def _is_novel(self, candidate: re.Match, dictionary: str) -> bool:
        text, (start, end) = candidate.string, candidate.span()
        if end - start < self.min_length:
            return False
        if text[start - 1] not in "\"'" and _PLAIN_WORDS_PATTERN.fullmatch(
            candidate[0]
        ):
            return False
        preceding_text = text[max(start - _SURROUNDING_CHARS, 0) : start]
        context = (
            f"{dictionary}\n{text[end : end + _SURROUNDING_CHARS]}\n{preceding_text}"
        )
        # Strip other occurrences so that a repeated secret can't be compressed against itself.
        return (
            novelty_score(candidate[0], context.replace(candidate[0], ""))
            >= self.min_novelty
        )

    def _scan(self, text: str, dictionary: str) -> list[Span]:
        spans = [
            (kind, *match.span(1), match.start())
            for kind, (pattern, min_length) in _PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        covered = np.zeros(len(text), bool)
        for _, start, end, _ in spans:
            covered[start:end] = True

        def drop_covered(matches: Iterator[re.Match]) -> Iterator[re.Match]:
            return (
                match for match in matches if not covered[slice(*match.span())].all()
            )

        candidates = drop_covered(_find_candidate_secrets(text))
        if novel_strings := {
            match[0] for match in candidates if self._is_novel(match, dictionary)
        }:
            occurrences = (
                match
                for match in _CANDIDATE_PATTERN.finditer(text)
                if match[0] in novel_strings
            )
            spans += [
                ("novel", *m.span(), m.start()) for m in drop_covered(occurrences)
            ]
        return sorted(spans, key=lambda span: span[1])

    def _scan_all(
        self, texts: pa.Array, dictionary: str
    ) -> Iterator[tuple[int, str, list[Span]]]:
        prefilter = "|".join(
            [_SENSITIVE_NAME_PATTERN, *(pattern for pattern, _ in _PATTERNS.values())]
        )
        for index, text in _filter_matching_texts(texts, prefilter):
            yield index, text, self._scan(text, dictionary)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``secrets`` column with the spans found in each text."""
        dictionary = self._dictionary(docs)

        def find_spans(texts: pa.Array) -> list[pa.Array]:
            spans_by_index = {
                index: spans for index, _, spans in self._scan_all(texts, dictionary)
            }
            return [
                pa.array(
                    [spans_by_index.get(index, []) for index in range(len(texts))],
                    _SPANS_TYPE,
                )
            ]

        schema = f"secrets {_SPANS_SCHEMA}"
        return with_kernel_columns(docs, self.text_column, find_spans, schema, 8 << 20)

    def redact(self, docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
        """Replace each secret, merging overlaps, with ``mask``. Null texts become empty."""
        dictionary = self._dictionary(docs)

        def mask_spans(texts: pa.Array) -> list[pa.Array]:
            masked = [None] * len(texts)
            for index, text, spans in self._scan_all(texts, dictionary):
                segments, last_end = [], 0
                for _, start, end, _ in spans:
                    if start >= last_end:
                        segments += [text[last_end:start], mask]
                    last_end = max(last_end, end)
                masked[index] = "".join([*segments, text[last_end:]])
            return [pc.coalesce(pa.array(masked, texts.type), texts)]

        schema = f"{self.text_column} STRING"
        return with_kernel_columns(docs, self.text_column, mask_spans, schema, 8 << 20)
