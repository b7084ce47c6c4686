"""Test BPE encoding, decoding and round trips against the tokenizers library."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.cluster import create_small_df
from starcast.llm import bpe
from starcast.llm.bpe import Vocabulary, decode_ids, encode_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    load_reference_tokenizer,
    random_sentence,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [*"a s.,'1 \n\r\t\x1c\x85\xa0   　é—՘", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer()


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_and_round_trips(library, vocabulary, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_cache_is_bounded_and_does_not_change_token_ids(spark, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_CHUNKS", 40)
    vocabulary = Vocabulary.load(spark)
    text = random_sentence(random.Random(14), 500)
    for _ in range(2):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [
            library.encode(text).ids
        ]
    assert 0 < len(vocabulary.cache) <= 40


def test_encode_handles_edge_cases_and_very_long_words(spark, library):
    rng = random.Random(15)
    texts = EDGE_CASE_TEXTS * 2 + [
        random_sentence(rng, 100_000),
        random_sentence(rng, 20_000).replace(" ", ""),
        "a" * 99_999,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    rows = encode_texts(docs.selectExpr("*", "0 AS ids"), round_trip=True).collect()
    assert [row.ids for row in rows] == [
        library.encode(text or "").ids for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert_conflicting_columns_preserved(rows)
    assert encode_texts(docs.limit(0)).collect() == []


def test_decode_matches_reference_for_arbitrary_ids(spark, library):
    rng = random.Random(16)
    id_lists = [
        rng.choices(range(limit), k=n) + [50256]
        for limit in (256, 60_000)
        for n in range(40)
    ]
    ids_df = create_small_df(
        spark, [(ids,) for ids in (*id_lists, None, [None, -1, 64])], "ids ARRAY<INT>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.decoded for row in decode_ids(ids_df).collect()] == [*expected, "", "a"]


def test_load_rejects_unsupported_tokenizer(spark, library, tmp_path):
    spec = json.loads(library.to_str()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "tokenizer.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary.load(spark, str(tmp_path / "tokenizer.json"))
