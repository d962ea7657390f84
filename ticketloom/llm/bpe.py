"""Exact linear-time byte-pair encoding (BPE) with backtracking, and decoding via an offset table.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its concatenated strings (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
The encoder therefore does not replay merges. It greedily picks the longest token compatible with
the previous one and backtracks at dead ends.
"""

from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from ticketloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    unpack_binary_array,
    unpack_list_array,
)
from ticketloom.llm.batches import map_column
from ticketloom.llm.vocabulary import ChunkCache, Vocabulary, split_chunks

# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onward.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted({*range(256)} - {*_VISIBLE_BYTES}))
}


class PairCompatibilityCache(dict[int, bool]):
    """Cache of whether two tokens can be adjacent in BPE output, keyed by `left * size + right`.

    The full table has billions of entries, so they are computed lazily and at most `capacity`
    are cached.
    """

    capacity = 2**17

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.size = vocabulary.size
        self._left, self._right, merged = vocabulary.merges.T.tolist()
        pairs = vocabulary.merges[:, 0] * self.size + vocabulary.merges[:, 1]
        self._rank = {pair: rank for rank, pair in enumerate(pairs.tolist())}
        self._made_by = [-1] * self.size
        for rank, token in enumerate(merged):
            self._made_by[token] = rank

    def __missing__(self, pair: int) -> bool:
        if len(self) >= self.capacity:
            self.clear()
        self[pair] = is_compatible = self.stay_apart(
            *divmod(pair, self.size), len(self._rank)
        )
        return is_compatible

    def stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check that no merge ranked before `rank_limit` crosses the boundary between two tokens.

        Merges are undone in reverse order to visit every pair that was adjacent at the boundary.
        """
        while self._rank.get(left * self.size + right, rank_limit) >= rank_limit:
            left_rank = self._made_by[left]
            right_rank = self._made_by[right]
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._right[left_rank]
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right = self._left[right_rank]
            else:
                return True
        return False


class BacktrackingEncoder:
    """Encoder for individual pre-tokens in the vocabulary's byte-level alphabet."""

    def __init__(self, vocabulary: Vocabulary):
        self._compatible = PairCompatibilityCache(vocabulary)
        unreachable: set[int] = set()
        for rank, (left, right, merged) in enumerate(vocabulary.merges.tolist()):
            if unreachable & {left, right} or not self._compatible.stay_apart(
                left, right, rank
            ):
                unreachable.add(merged)
        ids = {
            text: token
            for text, token in vocabulary.ids.items()
            if token not in unreachable
        }

        # Match reversed tokens in the reversed word to find the tokens starting at each position.
        self._automaton = ahocorasick.Automaton()
        self._length = [0] * vocabulary.size
        self._shorter = [-1] * vocabulary.size
        for text, token in ids.items():
            self._automaton.add_word(text[::-1], token)
            self._length[token] = len(text)
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (ids[prefix] for prefix in prefixes if prefix in ids), -1
            )
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Encode a non-empty word as token ids, backtracking from each position at most once."""
        lengths = self._length
        prefix_tokens = self._shorter
        compatible = self._compatible
        longest_match = dict(reversed(list(self._automaton.iter(word[::-1]))))
        tokens: list[int] = []
        dead_ends: set[int] = set()
        pos = len(word) - 1
        token = longest_match[pos]
        while True:
            next_pos = pos - lengths[token]
            if next_pos not in dead_ends and (
                not tokens or compatible[tokens[-1] * compatible.size + token]
            ):
                tokens.append(token)
                if next_pos < 0:
                    return tokens
                pos, token = next_pos, longest_match[next_pos]
            elif prefix_tokens[token] >= 0:
                token = prefix_tokens[token]
            else:
                dead_ends.add(pos)
                token = tokens.pop()
                pos += lengths[token]


class BatchCodec:
    """Encoder and decoder for Arrow arrays. Lookup tables are built lazily in each process."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.word_end or not _CHAR_TO_BYTE.keys() <= vocabulary.ids.keys():
            raise ValueError(
                "the vocabulary must hold all 256 bytes and have no word-end suffix"
            )
        self.vocabulary = vocabulary
        self.size = vocabulary.size

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(self.vocabulary)

    @cached_property
    def _memo(self) -> ChunkCache:
        return ChunkCache(self._encode_chunks)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Binary array of token bytes indexed by id, with a final empty entry for unknown ids."""
        token_bytes = [b""] * (self.size + 1)
        for text, token in self.vocabulary.ids.items():
            token_bytes[token] = bytes(_CHAR_TO_BYTE[char] for char in text)
        for text, token in self.vocabulary.special_ids.items():
            token_bytes[token] = text.encode()
        return pa.array(token_bytes, pa.binary())

    def _encode_chunks(self, chunks: Iterable[str]) -> pa.ListArray:
        words, word_offsets = self.vocabulary.pre_tokens(chunks)
        encode = self._encoder.encode
        ids: list[int] = []
        id_offsets = [0]
        for word in words:
            ids += encode(word) if isinstance(word, str) else [word]
            id_offsets.append(len(ids))
        return to_list_array(
            np.array(ids, np.int32), np.array(id_offsets)[word_offsets]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each string as a list of token ids."""
        chunks, chunk_offsets = split_chunks(texts)
        ids, id_offsets = unpack_list_array(self._memo(chunks))
        return to_list_array(ids, id_offsets[chunk_offsets])

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids, id_offsets = unpack_list_array(token_ids)
        indices = np.where((ids >= 0) & (ids < self.size), ids, self.size).astype(
            np.int32
        )
        data, byte_offsets = unpack_binary_array(self._spellings.take(indices))
        texts = to_binary_array(data, byte_offsets[id_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class BytePairCodec:
    """Column functions that encode and decode using a byte-level BPE file from `tokenizers`.

    They require no shuffle and leave rows and other columns unchanged. Null strings and lists are
    treated as empty, and input is never truncated. Special token strings are encoded as their ids.
    Decoding skips null and unknown ids and replaces invalid UTF-8 with U+FFFD.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        self._spark = spark
        self._shared = spark.sparkContext.broadcast(BatchCodec(Vocabulary(path)))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without adding special tokens."""
        codec_bc = self._shared
        return map_column(
            self._spark, text, lambda texts: codec_bc.value.encode(texts), "array<int>"
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens."""
        codec_bc = self._shared
        return map_column(
            self._spark, token_ids, lambda ids: codec_bc.value.decode(ids), "string"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of `token_ids` and their `decoded` text, using a single UDF call."""
        codec_bc = self._shared

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec_bc.value.encode(texts)
            names = ["token_ids", "decoded"]
            return pa.StructArray.from_arrays([ids, codec_bc.value.decode(ids)], names)

        return map_column(
            self._spark, text, encode_and_decode, "token_ids array<int>, decoded string"
        )
