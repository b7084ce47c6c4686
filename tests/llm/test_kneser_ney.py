"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import random
import shutil
from collections import Counter, defaultdict

import numpy as np
import pytest

from starcast.llm import kneser_ney, ngram_counts
from starcast.llm.hash_arrays import ShardedHashTable, leading_bits
from starcast.llm.kneser_ney import (
    load_language_model,
    score_texts,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
    split_words,
)

START, END = "<start mark>", "<end mark>"


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        raw_counts = Counter()
        preceding = defaultdict(set)
        for tokens in map(self.tokens, texts):
            for end in range(2, len(tokens) + 1):
                for start in range(max(end - order, 0), end):
                    raw_counts[tokens[start:end]] += 1
                    preceding[tokens[start + 1 : end]].add(tokens[start])
        self.unigrams = Counter(
            {ngram[0]: n for ngram, n in raw_counts.items() if len(ngram) == 1}
        )
        self.following = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in raw_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == START
                else len(preceding[ngram])
            )
            self.following[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram) - 1][count] += 1
        self.discounts = {
            n: self.estimate(histogram) for n, histogram in counts_of_counts.items()
        }

    @staticmethod
    def tokens(text):
        return (START, *split_words(text, lower=True), END)

    @staticmethod
    def estimate(t):
        if t[1] and t[2] and t[3]:
            discounts = [
                k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def probability(self, context, token):
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.unigrams) + 1)
        )
        if not (counts := self.following.get(context)):
            return lower_order_prob
        discounts = self.discounts[len(context)]
        count = counts.get(token, 0)
        discount_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(counts.values())

    def row(self, text):
        tokens = self.tokens(text)
        counts = [self.unigrams[token] for token in tokens[1:]]
        total = self.unigrams.total() + 0.1 * (len(self.unigrams) + 1)
        score = sum(
            math.log10(
                self.probability(tokens[max(i - self.order + 1, 0) : i], tokens[i])
            )
            for i in range(1, len(tokens))
        )
        base_score = sum(math.log10((count + 0.1) / total) for count in counts)
        return [
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        ]


def random_markov_text(rng, length):
    """Generate random text in which most words are determined by the previous word."""
    word_ids = [0]
    for _ in range(length):
        use_previous = rng.random() < 0.6
        word_ids.append(
            (3 * word_ids[-1] + 1) % 90 if use_previous else int(rng.paretovariate(0.6))
        )
    return " ".join(rng.choice("wW") + str(word_id) for word_id in word_ids[1:])


RNG = random.Random(1)
TRAINING_TEXTS = [
    random_markov_text(RNG, RNG.randrange(60)) for _ in range(120)
] + EDGE_CASE_TEXTS * 2
UNSEEN_TEXTS = [random_markov_text(RNG, 40) for _ in range(10)] + [
    "never seen",
    "w1 never w1",
]


def assert_scores_match_reference(rows, reference):
    for row in rows:
        actual = [row.n_tokens, row.n_known, row.base_score, row.score, row.perplexity]
        assert actual == pytest.approx(reference.row(row.text), rel=1e-9)


@pytest.mark.parametrize(("order", "hop_bits"), [(1, 10), (3, 1), (5, 10)])
def test_sharded_model_scores_match_reference(spark, monkeypatch, order, hop_bits):
    monkeypatch.setattr(ngram_counts, "HOP_BITS", hop_bits)
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_SHARD", 1000)
    monkeypatch.setattr(kneser_ney, "BYTES_PER_WORD_SHARD", 8000)
    model = train_language_model(
        make_documents(spark, [(None, t) for t in TRAINING_TEXTS]), order=order
    )
    assert min(table.n_shards for table in model.tables) > 1
    docs = with_conflicting_columns(
        make_documents(spark, TRAINING_TEXTS[100:] + UNSEEN_TEXTS)
    )
    rows = score_texts(docs.selectExpr("*", "'old' AS score"), model).collect()
    assert len(rows) == len(TRAINING_TEXTS[100:] + UNSEEN_TEXTS)
    assert_scores_match_reference(rows, ReferenceKneserNey(TRAINING_TEXTS, order))
    assert_conflicting_columns_preserved(rows)


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey(TRAINING_TEXTS, 3)
    assert reference.discounts[2] != [0, 0.5, 1, 1.5]
    for context in [
        (START,),
        (START, "w1"),
        ("w1", "w4"),
        ("never", "w1"),
        ("never", "seen"),
    ]:
        tokens = [*reference.unigrams, "any unknown word"]
        assert sum(
            reference.probability(context, token) for token in tokens
        ) == pytest.approx(1)


def test_saved_model_of_one_long_text_gives_unshuffled_text_lower_perplexity(
    spark, tmp_path
):
    rng = random.Random(2)
    corpus = make_documents(spark, [random_markov_text(rng, 400_000)])
    assert train_language_model(corpus, str(tmp_path / "a model")).n_tokens == 400_001
    with pytest.raises(FileExistsError):
        train_language_model(corpus, str(tmp_path / "a model"))
    model = load_language_model(
        spark, str(shutil.copytree(tmp_path / "a model", tmp_path / "b"))
    )
    words = random_markov_text(rng, 700_000).split()
    held_out = make_documents(
        spark, [" ".join(words), " ".join(rng.sample(words, 2000))]
    )
    original, shuffled = sorted(score_texts(held_out, model).drop("text").collect())
    assert (
        original.n_tokens == 700_001 and original.perplexity < shuffled.perplexity / 2
    )


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(make_documents(spark, []))
    assert_scores_match_reference(
        score_texts(make_documents(spark, EDGE_CASE_TEXTS), model).collect(),
        ReferenceKneserNey([], 3),
    )
    assert score_texts(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("stored_bits", [32, 64])
@pytest.mark.parametrize("is_mounted", [True, False], ids=["mapped", "fetched"])
def test_hash_table_lookup_matches_only_stored_hashes(
    tmp_path, monkeypatch, size, stored_bits, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(ShardedHashTable, "_is_mounted", lambda table: False)
    hashes = np.random.default_rng(3).integers(0, 2**64, size + 500, np.uint64)
    table = ShardedHashTable(tmp_path.as_uri(), 2, 2, stored_bits)
    stored = np.sort(hashes[:size])
    for shard in range(table.n_shards):
        shard_hashes = stored[leading_bits(stored, 2) == shard]
        table.write_shard(
            shard, shard_hashes, [shard_hashes % 1000 + 1, shard_hashes % 7]
        )
    expected = np.stack([hashes % 1000 + 1, hashes % 7]) * (
        np.arange(len(hashes)) < size
    )
    np.testing.assert_array_equal(table.reader()(hashes), expected)


@pytest.mark.parametrize("hashes_in_step", [1, 100, 10_000])
def test_hash_table_lookup_handles_skewed_shards(tmp_path, monkeypatch, hashes_in_step):
    monkeypatch.setattr("starcast.llm.hash_arrays._HASHES_IN_STEP", hashes_in_step)
    rng = np.random.default_rng(4)
    stored, absent = rng.integers(0, 2**64, (2, 1000), np.uint64)
    # The right shift skews hashes towards the first shard and leaves many of the last shards empty.
    stored = np.sort(stored >> rng.integers(0, 12, 1000, np.uint64))
    table = ShardedHashTable(tmp_path.as_uri(), shard_bits=7, width=1)
    for shard in range(table.n_shards):
        shard_hashes = stored[leading_bits(stored, 7) == shard]
        table.write_shard(shard, shard_hashes, [(shard_hashes >> 44) + 1])
    lookup = table.reader()
    (counts,) = lookup(np.concatenate([stored, absent]))
    assert counts.tolist() == ((stored >> 44) + 1).tolist() + [0] * len(absent)
    assert lookup(stored[:0]).shape == (1, 0)
