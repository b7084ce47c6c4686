"""Tests for the array helpers and for tokenizing texts into hashed words."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.arrays import distinct, stable_argsort
from starcast.llm.words import TokenizedTexts, slice_by_bytes
from tests.llm.corpus import split_words

hypothesis_settings = settings(deadline=None, database=None)
texts_strategy = st.lists(
    st.lists(st.sampled_from([*"aAb \n\x0b\x00\x1fé ", "a" * 15])).map("".join)
)


@hypothesis_settings
@given(texts_strategy.filter(len), st.booleans())
def test_hashes_are_equal_iff_words_are_equal(texts, lower):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts])[1:], lower)
    expected = [split_words(text, lower) for text in texts]
    assert list(np.diff(tokenized.bounds)) == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    assert (
        len(set(zip(all_words, tokenized.hashes)))
        == len(set(all_words))
        == len(set(tokenized.hashes))
    )


@hypothesis_settings
@given(texts_strategy, st.integers(1, 60))
def test_slices_cover_every_text_once(texts, max_bytes):
    chunks = [
        texts[chunk_slice]
        for chunk_slice in slice_by_bytes(pa.array(texts, pa.string()), max_bytes)
    ]
    assert all(chunks) and sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1]).encode()) <= max_bytes for chunk in chunks)


@hypothesis_settings
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_sort_is_stable_for_keys_differing_only_in_low_bits(values):
    keys = np.array(values, np.uint64)
    assert list(stable_argsort(keys)) == list(np.argsort(keys, kind="stable"))
    unique_indices, ranks = distinct(keys)
    assert (
        list(keys[unique_indices]) == sorted(set(values))
        and list(keys[unique_indices][ranks]) == values
    )
