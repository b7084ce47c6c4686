"""Interpolated modified Kneser-Ney language model (Chen and Goodman, 1999) for perplexity scoring.

Training makes two passes over the corpus. The first counts words and assigns ids, most frequent
first. The second counts the highest-order n-grams; each lower order is then derived from the
distinct n-grams of the order above, with one shuffle per order. No pruning is applied. Every order
is stored as sorted hash arrays, so scoring is a narrow transformation in which workers memory-map
the model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, octet_length
from pyspark.sql.types import StructType

from starcast.cluster import new_scratch_path, eager_shuffle_cleanup
from starcast.llm.arrays import (
    lengths_to_offsets,
    hash_columns,
    mix64,
    downcast_unsigned,
    concat_ranges,
)
from starcast.llm.frames import nest_columns, clean_text, unnest_columns
from starcast.llm.hash_arrays import ShardedHashTable
from starcast.llm.ngram_counts import BLOCKS_SCHEMA, NgramCounts, sum_by_shard
from starcast.llm.words import TokenizedTexts, slice_by_bytes
from starcast.sources import files

# Limits that bound task memory: input bytes per vocabulary shard, input tokens per n-gram shard,
# and bytes of text per counting or scoring batch.
BYTES_PER_WORD_SHARD = 32 << 20
TOKENS_PER_SHARD = 2 << 20
_COUNTING_BATCH_BYTES = 8 << 20
_SCORING_BATCH_BYTES = 2 << 20

# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Hash of the end-of-text token. Id 0 is reserved for unknown words and id 1 for start padding.
_END_HASH = 1
_START_ID = 1

_MANIFEST_FILE = "model.json"
_SCORES_SCHEMA = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE, perplexity DOUBLE"


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and the token count per text, both including end tokens."""
    words = TokenizedTexts.of(texts, lower=True)
    return (
        np.insert(words.hashes, words.bounds[1:], _END_HASH),
        np.diff(words.bounds) + 1,
    )


def _pad_with_start_tokens(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens per text; return the result and the ids' new positions."""
    offsets = lengths_to_offsets(lengths + order - 1)
    positions = concat_ranges(offsets[:-1] + order - 1, lengths)
    padded_ids = np.full(offsets[-1], _START_ID, downcast_unsigned(ids).dtype)
    padded_ids[positions] = ids
    return padded_ids, positions


def _count_ngrams(
    texts: DataFrame, table: ShardedHashTable, extractor_factory: Callable
) -> DataFrame:
    """Return blocks of partial n-gram counts.

    ``extractor_factory()`` returns a function that maps token hashes and text lengths to n-grams.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract_ngrams = extractor_factory()
        for batch in batches:
            for batch_slice in slice_by_bytes(batch["text"], _COUNTING_BATCH_BYTES):
                ngrams = extract_ngrams(*_hash_tokens(batch["text"][batch_slice]))
                yield NgramCounts(ngrams, [np.ones(len(ngrams[0]), np.uint8)]).blocks(
                    table
                )

    return texts.mapInArrow(count_partition, BLOCKS_SCHEMA)


def _run(steps: DataFrame) -> None:
    with eager_shuffle_cleanup(steps.sparkSession):
        steps.write.format("noop").mode("append").save()


def _write_vocabulary(texts: DataFrame, vocab: ShardedHashTable) -> None:
    """Write each word's count and id. Frequent words get low ids, which compress well."""

    def finalize_shard(shard_id: int, hashes: np.ndarray, totals: NgramCounts) -> list:
        counts = totals.counts[0]
        ids = np.empty(len(counts), np.uint64)
        ids[np.argsort(~counts, kind="stable")] = (
            np.arange(len(counts)) * vocab.n_shards + shard_id
        )
        vocab.write_shard(shard_id, hashes, [counts, ids + _START_ID + 1])
        return []

    blocks = _count_ngrams(texts, vocab, lambda: lambda tokens, _: [tokens])
    _run(sum_by_shard(blocks, vocab, (1, 1), finalize_shard))


def _lower_order_counts(totals: NgramCounts) -> NgramCounts:
    """Compute what distinct n-grams contribute to the five count columns of the (n-1)-grams.

    The first column is the continuation count (the number of distinct preceding tokens), or the
    raw count if the (n-1)-gram starts a text. The other four are its statistics as a context: the
    total count of the n-grams that extend it, and how many of those have a count of 1, 2 and 3+.
    """
    counts = totals.counts[0]
    is_padding = totals.grams[1] == _START_ID
    unpadded = counts * ~is_padding
    zeros = np.zeros(len(counts), np.uint8)
    suffixes = NgramCounts(
        totals.grams[1:], [np.where(is_padding, counts, 1), zeros, zeros, zeros, zeros]
    )
    contexts = NgramCounts(
        totals.grams[:-1], [zeros, unpadded, unpadded == 1, unpadded == 2, unpadded > 2]
    )
    return NgramCounts.concat([suffixes, contexts])


def _write_ngrams(
    texts: DataFrame, vocab: ShardedHashTable, tables: list[ShardedHashTable]
) -> None:
    """Write the counts for every order; ``tables[n - 1]`` holds the n-grams."""
    order = len(tables)

    def create_extractor() -> Callable:
        lookup = vocab.reader()

        def extract_ngrams(tokens: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
            padded_ids, positions = _pad_with_start_tokens(
                lookup(hash_columns([tokens]))[1], lengths, order
            )
            return [padded_ids[positions - lag] for lag in reversed(range(order))]

        return extract_ngrams

    def finalize_shard(
        n: int, shard_id: int, hashes: np.ndarray, totals: NgramCounts
    ) -> list[pa.RecordBatch]:
        non_padding = totals.grams[1] != _START_ID if n > 1 else slice(None)
        tables[n - 1].write_shard(
            shard_id,
            hashes[non_padding],
            [column[non_padding] for column in totals.counts],
        )
        return [_lower_order_counts(totals).blocks(tables[n - 2])] if n > 1 else []

    blocks = _count_ngrams(texts, tables[-1], create_extractor)
    for n in range(order, 0, -1):
        blocks = sum_by_shard(
            blocks, tables[n - 1], (n, tables[n - 1].width), partial(finalize_shard, n)
        )
    _run(blocks)


def _summarize_tables(spark: SparkSession, tables: list[ShardedHashTable]) -> list[Row]:
    """Return each table's count ``total``, nonzero entries (``seen``) and ``n1`` to ``n4``."""
    histograms = (
        t.histogram(spark).withColumn("place", lit(i)) for i, t in enumerate(tables)
    )
    conditions = {"seen": "count > 0"} | {
        f"n{count}": f"count = {count}" for count in range(1, 5)
    }
    sum_exprs = {
        name: f"if({condition}, n_hashes, 0)" for name, condition in conditions.items()
    }
    sum_exprs["total"] = "count * n_hashes"
    grouped = reduce(DataFrame.union, histograms).groupBy("place")
    rows = grouped.agg(
        *(F.sum(expr(sql)).alias(name) for name, sql in sum_exprs.items())
    ).collect()
    stats_by_table = {row.place: row for row in rows}
    empty_stats = Row(**dict.fromkeys(sum_exprs, 0))
    return [stats_by_table.get(i, empty_stats) for i in range(len(tables))]


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams with a count of 1 to 4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _shard_bits(size: int, shard_size: int) -> int:
    return (max(math.ceil(size / shard_size), 1) - 1).bit_length()


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its table locations, discounts and corpus statistics.

    Texts are tokenized into words, with ASCII letters lowercased, followed by one end token.
    ``root`` holds the four context statistics of the empty context.
    """

    words: ShardedHashTable
    tables: list[ShardedHashTable]
    discounts: list[list[float]]
    root: list[int]
    n_tokens: int
    n_types: int

    def _probabilities(
        self, token_ids: np.ndarray, readers: list[Callable]
    ) -> np.ndarray:
        """Return each token's conditional probability, interpolating from the lowest order up."""
        probs = np.full(len(token_ids), 1 / (self.n_types + 1))
        hashes = hash_columns([token_ids])
        context_stats = np.array(self.root)[:, None]
        for n, (lookup, discounts) in enumerate(zip(readers, self.discounts)):
            # The first n tokens have no context of length n.
            if n:
                hashes = mix64(hashes[:-1] + token_ids[n:])
            counts = lookup(hashes)
            total, *counts_of_counts = context_stats
            discounted_counts = (
                counts[0] - np.array([0, *discounts])[np.minimum(counts[0], 3)]
            )
            backoff_mass = sum(
                discount * freq for discount, freq in zip(discounts, counts_of_counts)
            )
            lower_probs = probs[n:]
            np.divide(
                discounted_counts + backoff_mass * lower_probs,
                total,
                out=lower_probs,
                where=total > 0,
            )
            context_stats = counts[1:, :-1]
        return probs

    def scorer(self) -> Callable[[pa.Array], list[np.ndarray]]:
        """Return a per-task function that maps a batch of texts to its score columns."""
        lookup_word, *readers = (table.reader() for table in (self.words, *self.tables))
        smoothed_total = self.n_tokens + BASELINE_SMOOTHING * (self.n_types + 1)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            tokens, lengths = _hash_tokens(texts)
            counts, ids = lookup_word(hash_columns([tokens]))
            padded_ids, positions = _pad_with_start_tokens(
                ids, lengths, len(self.tables)
            )
            n_known, base_score, score = (
                np.add.reduceat(per_token, lengths_to_offsets(lengths)[:-1])
                for per_token in (
                    np.minimum(counts, 1),
                    np.log10((counts + BASELINE_SMOOTHING) / smoothed_total),
                    np.log10(self._probabilities(padded_ids, readers)[positions]),
                )
            )
            return [lengths, n_known, base_score, score, 10 ** (-score / lengths)]

        return score_batch


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    *,
    order: int = 3,
    text_column: str = "text",
) -> LanguageModel:
    """Train a model on n-grams up to ``order`` and save it to a new ``folder`` (default: scratch).

    Only the text column is used, and rows are not deduplicated. A null or empty text contributes
    only its end token. A model trained on no rows treats every token as the single unknown word,
    with probability 1.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "language-model")
    if files.exists(spark, f"{folder}/{_MANIFEST_FILE}"):
        raise FileExistsError(f"{folder} already holds a model")
    texts = docs.select(clean_text(text_column).alias("text"))
    base_uri = files.to_uri(spark, folder)

    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    vocab_bits = _shard_bits(total_bytes, BYTES_PER_WORD_SHARD)
    vocab = ShardedHashTable(f"{base_uri}/words", vocab_bits, width=2, stored_bits=64)
    _write_vocabulary(texts, vocab)
    (corpus_stats,) = _summarize_tables(spark, [vocab])

    ngram_bits = _shard_bits(corpus_stats.total, TOKENS_PER_SHARD)
    tables = [
        ShardedHashTable(
            f"{base_uri}/{n}-grams",
            ngram_bits if n > 1 else vocab_bits,
            width=5 if n < order else 1,
        )
        for n in range(1, order + 1)
    ]
    _write_ngrams(texts, vocab, tables)
    ngram_stats = _summarize_tables(spark, tables)
    unigrams = ngram_stats[0]
    model = LanguageModel(
        vocab,
        tables,
        discounts=[
            list(estimate_discounts(s.n1, s.n2, s.n3, s.n4)) for s in ngram_stats
        ],
        root=[
            unigrams.total,
            unigrams.n1,
            unigrams.n2,
            unigrams.seen - unigrams.n1 - unigrams.n2,
        ],
        n_tokens=corpus_stats.total,
        n_types=corpus_stats.seen,
    )
    files.write_json(spark, f"{folder}/{_MANIFEST_FILE}", asdict(model))
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model saved in ``folder``, even if the folder has been moved since training."""
    manifest = files.read_json(spark, f"{folder}/{_MANIFEST_FILE}")
    base_uri = files.to_uri(spark, folder)
    vocab, *tables = (
        ShardedHashTable(
            **table | {"folder": f"{base_uri}/{table['folder'].rpartition('/')[2]}"}
        )
        for table in (manifest.pop("words"), *manifest.pop("tables"))
    )
    return LanguageModel(vocab, tables, **manifest)


def score_texts(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add each text's ``score`` (log10 probability) and per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (log10
    probability under a smoothed unigram model). Rows are scored independently. A null or empty
    text has one token, and unknown words get a small nonzero probability.
    """
    field_names = StructType.fromDDL(_SCORES_SCHEMA).names

    def score_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_batch = model.scorer()
        for texts in batches:
            for batch_slice in slice_by_bytes(texts, _SCORING_BATCH_BYTES):
                yield pa.StructArray.from_arrays(
                    score_batch(texts[batch_slice]), field_names
                )

    scored_df = nest_columns(
        docs, scores=arrow_udf(score_partition, _SCORES_SCHEMA)(clean_text(text_column))
    )
    return unnest_columns(
        scored_df, **{name: col("scores")[name] for name in field_names}
    )
