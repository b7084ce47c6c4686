"""Tokenize batches of texts into hashed words without allocating a Python object per word."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starcast.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, to_byte_buffer

# Texts are processed in slices of this size so that the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20

# Hashing is vectorized, 8 bytes at a time, for words up to this size; longer ones use a loop.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split non-null texts into balanced slices that exceed ``max_bytes`` by less than one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    target_offsets = np.linspace(0, offsets[-1], math.ceil(offsets[-1] / max_bytes) + 1)
    split_points = sorted(set(np.searchsorted(offsets, target_offsets).tolist()))
    return (slice(start, stop) for start, stop in pairwise(split_points))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    first_block = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(lengths.view(np.uint64) * GOLDEN_GAMMA + first_block)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + block)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(padded[starts[index] : ends[index]])
    return hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts; text ``i`` has the word indices ``bounds[i]:bounds[i + 1]``.

    ``data`` holds the concatenated bytes of the texts, each followed by a newline. ``text_starts``,
    ``starts`` and ``ends`` are byte offsets into it.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool) -> TokenizedTexts:
        """Tokenize non-null texts on whitespace, lowercasing ASCII letters first if ``lower``."""
        texts = (pc.ascii_lower(texts) if lower else texts).cast(pa.string())
        data, text_starts = to_byte_buffer(pc.binary_join_element_wise(texts, "", "\n"))
        is_word_byte = (data > 0x20) | (data < 0x09) | ((data > 0x0D) & (data < 0x20))
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        bounds = np.searchsorted(starts, text_starts)
        return cls(
            data, text_starts, starts, ends, bounds, _hash_words(data, starts, ends)
        )
