"""Tokenization of training data using a `tiktoken` rank file."""

import base64
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import tiktoken

from ticketloom.llm.arrays import to_list_array, unpack_list_array
from ticketloom.llm.vocabulary import ChunkCache, split_chunks

# The standard pre-tokenization regex for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class RankFileEncoder:
    """Encodes text without special tokens, so that input cannot inject a document boundary token.

    `size` is one greater than the highest token id in the file.
    """

    def __init__(self, path: str | Path):
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.size = max(self._ranks.values()) + 1

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _memo(self) -> ChunkCache:
        return ChunkCache(self._encode_chunks)

    def _encode_chunks(self, chunks: Iterable[str]) -> pa.Array:
        return pa.array(
            map(self._encoding.encode_ordinary, chunks), pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null texts produce an empty list."""
        chunks, chunk_offsets = split_chunks(texts)
        token_ids, token_offsets = unpack_list_array(self._memo(chunks))
        return to_list_array(token_ids, token_offsets[chunk_offsets])
