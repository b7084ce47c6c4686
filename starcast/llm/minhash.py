"""Shingle sets, b-bit MinHash signatures, and bucket keys for a multi-index Hamming join.

A signature stores 16 bits of each of 120 minimum hashes, and signatures are compared by Hamming
distance, the number of positions in which they differ. If the distance is at most 47, then by the
pigeonhole principle one of their 24 chunks differs in at most one position. Each chunk is therefore
indexed once per position that may mismatch, which guarantees that all pairs within that distance
share a key. A pair with a Jaccard similarity of 0.8 has an expected distance of 24, and exceeds 47
with a probability below one in a million.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from starcast.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    distinct,
    hash_columns,
    mix64,
    concat_ranges,
    to_byte_buffer,
    run_start_mask,
)
from starcast.llm.words import TokenizedTexts

SKETCH_SCHEMA = "n_shingles BIGINT, fingerprint BINARY, signature BINARY"

_SIGNATURE_DTYPE = np.dtype(np.uint16)
_MAX_MISS_PROBABILITY = 1e-3


def _signature_matrix(signatures: pa.Array) -> np.ndarray:
    return (
        to_byte_buffer(signatures)[0]
        .view(_SIGNATURE_DTYPE)
        .reshape(len(signatures), -1)
    )


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and signature layout for near-duplicate detection.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words, with ASCII
    letters lowercased. A shorter text yields one shingle, and a text without words yields none. Two
    texts match if the Jaccard similarity of their sets is at least ``threshold``. The default chunk
    layout would miss matches at a threshold much below 0.8, so such a threshold is rejected unless
    ``chunk_errors`` is increased.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_chunks: int = 24
    chunk_length: int = 5
    chunk_errors: int = 1

    def __post_init__(self):
        if self.miss_probability > _MAX_MISS_PROBABILITY:
            raise ValueError("these chunks would miss too many pairs at this threshold")

    @property
    def n_hashes(self) -> int:
        return self.n_chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance at which two signatures are guaranteed to share a key."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    @property
    def miss_probability(self) -> float:
        """The probability that a pair exactly at the threshold exceeds ``max_distance``."""
        n, p_match = self.n_hashes, self.threshold
        distances = range(self.max_distance + 1, n + 1)
        return sum(
            math.comb(n, d) * (1 - p_match) ** d * p_match ** (n - d) for d in distances
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        words = TokenizedTexts.of(texts, lower=True)
        width = self.shingle_words
        n_words = np.diff(words.bounds)
        # Zero-pad each text so that a short one yields one shingle containing only its own words.
        padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width), 0)
        n_windows = np.maximum(n_words - width + 1, n_words > 0)
        starts = concat_ranges(
            words.bounds[:-1] + width * np.arange(len(texts)), n_windows
        )
        hashes = hash_columns(
            padded[i : len(padded) - width + i] for i in range(width)
        )[starts]

        offsets = lengths_to_offsets(n_windows)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = run_start_mask(hashes)
        is_first[offsets[:-1][n_windows > 0]] = True
        return hashes[is_first], lengths_to_offsets(is_first)[offsets]

    def full_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set, serialized as an array of 64-bit hashes."""
        shingles, offsets = self._shingles(texts)
        return to_binary_array(shingles, offsets * shingles.itemsize)

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
        shingles, offsets = self._shingles(texts)
        sizes = np.diff(offsets)
        values = shingles.astype(np.uint32) | 1
        non_empty = np.flatnonzero(sizes)
        # The values are already hashed, so multiplying by an odd number is an adequate permutation.
        factors = (
            mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
        )
        minima = np.zeros((self.n_hashes, len(texts)), np.uint64)
        permuted = np.empty_like(values)
        for min_hashes, factor in zip(minima, factors.astype(np.uint32)):
            np.multiply(values, factor, out=permuted)
            min_hashes[non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
        matrix = mix64(minima.T).astype(_SIGNATURE_DTYPE, order="C")
        signatures = to_binary_array(
            matrix, np.arange(len(texts) + 1) * matrix[0].nbytes
        )
        shingle_sets = (
            shingles[start:end] for start, end in pairwise(offsets.tolist())
        )
        fingerprints = pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())
        return pa.StructArray.from_arrays(
            [sizes, fingerprints, signatures],
            ["n_shingles", "fingerprint", "signature"],
        )

    def bucket_keys(self, signatures: pa.Array) -> np.ndarray:
        """Return a row of keys per signature: one hash per chunk and choice of masked positions."""
        subsets = combinations(
            range(self.chunk_length), self.chunk_length - self.chunk_errors
        )
        chunk_starts = self.chunk_length * np.arange(self.n_chunks)
        positions = np.concatenate(
            [chunk_starts[:, None] + subset for subset in subsets]
        )
        matrix = _signature_matrix(signatures)
        key_ids = np.arange(len(positions), dtype=np.uint64)
        return hash_columns([key_ids, *(matrix[:, column] for column in positions.T)])

    def signature_test(self, rows: pa.StructArray) -> Callable:
        """Build a filter that selects the candidates within ``max_distance`` of a given row.

        ``rows`` must have a ``signature`` field.
        """
        matrix = _signature_matrix(rows.field("signature"))

        def filter_by_distance(row: int, candidates: np.ndarray) -> np.ndarray:
            return candidates[
                (matrix[candidates] != matrix[row]).sum(axis=1) <= self.max_distance
            ]

        return filter_by_distance

    def set_test(self, rows: pa.StructArray) -> Callable:
        """Build a filter that applies :meth:`signature_test`, then checks exact Jaccard similarity.

        ``rows`` must have a ``signature`` field and a non-empty ``shingles`` field.
        """
        prefilter = self.signature_test(rows)
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        data, byte_offsets = to_byte_buffer(rows.field("shingles"))
        representatives, shingle_ids = distinct(data.view(np.uint64))
        offsets = byte_offsets // 8
        sizes = np.diff(offsets)
        in_row = np.zeros(len(representatives), bool)

        def filter_by_jaccard(row: int, candidates: np.ndarray) -> np.ndarray:
            candidates = prefilter(row, candidates)
            row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
            in_row[row_shingles] = True
            hits = in_row[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_row[row_shingles] = False
            intersection = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[row] + sizes[candidates] - intersection
            return candidates[
                intersection * threshold.denominator >= union * threshold.numerator
            ]

        return filter_by_jaccard
