"""Byte-level BPE encoding and decoding.

Texts are split at boundaries that no token can span, and each distinct chunk is encoded once per
worker: its bytes form a doubly linked list of symbols, and a priority queue ordered by merge rank
selects the next pair to merge. Encoding and decoding are narrow transformations with no shuffle.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from starcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_python_list,
    to_byte_buffer,
)
from starcast.llm.frames import with_kernel_columns
from starcast.sources import files

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Per-worker token id cache limits: the number of chunks, and the largest chunk to cache.
CACHED_CHUNKS = 1 << 20
MAX_CACHED_CHUNK_BYTES = 24

# Vocabulary files store printable bytes as is and remap the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REMAPPED_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)

# A heap entry packs the merge rank, merged token id and left symbol's position into one integer.
_FIELD_BITS = 32
_FIELD_MASK = (1 << _FIELD_BITS) - 1


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which texts can be split without changing their tokenization.

    Splits occur where whitespace begins and where a comma or period follows a letter. Non-ASCII
    whitespace is a two-byte sequence starting with C2 or a three-byte sequence starting with E1, E2
    or E3, so no split is made after a character with one of those lead bytes.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_byte, curr_byte = data[:-1], data[1:]
    is_boundary[1:-1] = (prev_byte > 0x20) & ((curr_byte == 0x20) | (curr_byte == 0x0A))
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_boundary[1:-1] |= after_letter & (
        (curr_byte == ord(",")) | (curr_byte == ord("."))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _validate_tokenizer_spec(spec: dict) -> None:
    """Raise ``ValueError`` if the tokenizer uses unsupported options that affect token ids."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, unsupported_options))
        and not any(
            re.search(r"[\s,.]", token["content"])
            or any(map(token.get, ("single_word", "lstrip", "rstrip")))
            for token in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("only plain byte-level BPE vocabularies are supported")


@dataclass
class Vocabulary:
    """The token strings and merge rules of a byte-level BPE tokenizer.

    ``merges[left][right]`` is the heap entry for merging the two ids, with the position set to 0.
    """

    strings: pa.Array
    byte_ids: list[int]
    merges: list[dict[int, int]]
    added_ids: dict[str, int]
    added_pattern: re.Pattern
    splitter: ByteLevel
    cache: dict[bytes, bytes] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Read a ``tokenizer.json`` file; by default the 50k vocabulary in ``$TOKENIZER_DIR``."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
        )
        spec = files.read_json(spark, path)
        _validate_tokenizer_spec(spec)
        token_to_id = spec["model"]["vocab"]
        added_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}

        strings = [b""] * (max((token_to_id | added_ids).values()) + 1)
        for token, token_id in (token_to_id | added_ids).items():
            byte_chars = token.translate(_REMAPPED_BYTES)
            strings[token_id] = (
                token.encode() if token in added_ids else byte_chars.encode("latin-1")
            )
        merges = [{} for _ in strings]
        for rank, merge in enumerate(spec["model"]["merges"], start=1):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            entry = rank << _FIELD_BITS | token_to_id[left + right]
            merges[token_to_id[left]][token_to_id[right]] = entry << _FIELD_BITS

        added_regex = "|".join(map(re.escape, sorted(added_ids, key=len, reverse=True)))
        return cls(
            strings=pa.array(strings, pa.binary()),
            byte_ids=[strings.index(bytes([byte])) for byte in range(256)],
            merges=merges,
            added_ids=added_ids,
            added_pattern=re.compile(f"({added_regex or '(?!)'})"),
            splitter=ByteLevel(add_prefix_space=False),
        )

    def on_workers(self, spark: SparkSession) -> Callable[[], Vocabulary]:
        """Broadcast the fixed-size tables and return a getter. Worker caches persist across tasks."""
        broadcast_tables = spark.sparkContext.broadcast(vars(self))
        return lambda: Vocabulary(**broadcast_tables.value)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge adjacent symbols until no rule applies, lowest rank first and leftmost on ties.

        Stale heap entries, whose symbols have changed since they were pushed, are skipped.
        """
        merges = self.merges
        byte_ids = self.byte_ids
        end = len(piece)
        symbols = [byte_ids[byte] for byte in piece]
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))
        # The valid entry for the pair starting at each position, or 0 if the pair has no merge.
        current_entries = [
            merges[a].get(b, 0) for a, b in zip(symbols, symbols[1:])
        ] + [0]
        heap = [entry | pos for pos, entry in enumerate(current_entries) if entry]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            pos = entry & _FIELD_MASK
            if current_entries[pos] != entry - pos:
                continue
            removed_pos = next_pos[pos]
            symbols[pos] = merged_id = entry >> _FIELD_BITS & _FIELD_MASK
            symbols[removed_pos], current_entries[removed_pos], current_entries[pos] = (
                None,
                0,
                0,
            )
            next_pos[pos] = right = next_pos[removed_pos]
            prev_pos[right] = pos
            if right < end and (entry := merges[merged_id].get(symbols[right])):
                current_entries[pos] = entry
                heappush(heap, entry | pos)
            if (left := prev_pos[pos]) >= 0:
                current_entries[left] = entry = merges[symbols[left]].get(merged_id, 0)
                if entry:
                    heappush(heap, entry | left)
        return [symbol for symbol in symbols if symbol is not None]

    def _encode_chunk(self, chunk: bytes) -> list[int]:
        """Split a chunk on added tokens, pre-tokenize the rest and apply BPE to each piece."""
        text = chunk.decode()
        if text.removeprefix(" ").isalpha():
            return self._merge(chunk)
        ids = []
        for part in self.added_pattern.split(text):
            if part in self.added_ids:
                ids.append(self.added_ids[part])
                continue
            for piece, _ in self.splitter.pre_tokenize_str(part):
                ids += self._merge(piece.translate(_REMAPPED_BYTES).encode("latin-1"))
        return ids

    def _learn(self, chunk: bytes) -> bytes:
        packed_ids = array("i", self._encode_chunk(chunk)).tobytes()
        if len(chunk) <= MAX_CACHED_CHUNK_BYTES:
            if len(self.cache) >= CACHED_CHUNKS:
                # Evict the newest entries, since the chunks seen first tend to be the most frequent.
                for _ in range(CACHED_CHUNKS // 4):
                    self.cache.popitem()
            self.cache[chunk] = packed_ids
        return packed_ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to a list of token ids. Texts must be non-null."""
        data, text_offsets = to_byte_buffer(texts)
        chunk_offsets = _chunk_offsets(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        get_cached = self.cache.get
        packed_ids = [
            get_cached(chunk) or self._learn(chunk)
            for chunk in to_python_list(chunks.dictionary)
        ]
        id_bytes, id_offsets = to_byte_buffer(
            pa.array(packed_ids, pa.large_binary()).take(chunks.indices)
        )
        list_offsets = id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), id_bytes.view(np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. See :func:`decode_ids` for invalid input handling."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.strings)))
        data, token_offsets = to_byte_buffer(
            self.strings.take(valid_ids).fill_null(b"")
        )
        list_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = to_python_list(to_binary_array(data, token_offsets[list_offsets]))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode_texts(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    *,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add an ``ids`` column of token ids and, if ``round_trip`` is set, a ``decoded`` text column.

    Null or empty text produces no ids. Special tokens are encoded where they appear in the text but
    are never inserted. Rows are encoded independently, so duplicate rows get identical results.
    """
    get_vocabulary = Vocabulary.load(docs.sparkSession, vocabulary_path).on_workers(
        docs.sparkSession
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        vocabulary = get_vocabulary()
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)] if round_trip else [ids]

    schema = "ids ARRAY<INT>, decoded STRING" if round_trip else "ids ARRAY<INT>"
    return with_kernel_columns(docs, text_column, encode, schema, max_bytes=4 << 20)


def decode_ids(
    rows: DataFrame, vocabulary_path: str | None = None, *, ids_column: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each token id list, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    get_vocabulary = Vocabulary.load(rows.sparkSession, vocabulary_path).on_workers(
        rows.sparkSession
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        return get_vocabulary().decode(id_lists)

    return rows.withColumn("decoded", arrow_udf(decode, "string")(ids_column))
