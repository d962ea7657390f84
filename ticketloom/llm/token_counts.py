"""BPE token counting, vectorized over all pre-tokens in a batch using ragged NumPy arrays."""

from collections.abc import Iterable, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from ticketloom.llm.arrays import lengths_to_offsets, run_start_mask, sum_by_row
from ticketloom.llm.batches import map_column
from ticketloom.llm.vocabulary import ChunkCache, Vocabulary, split_chunks


class BatchTokenCounter:
    """Token counter for Arrow text arrays. Lookup tables are built lazily on first use."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    @cached_property
    def _memo(self) -> ChunkCache:
        return ChunkCache(self._count_chunks)

    @cached_property
    def _ranked_pairs(self) -> pd.Index:
        left, right, _ = self.vocabulary.merges.T
        return pd.Index(left * self.vocabulary.size + right)

    @cached_property
    def _symbol_of(self) -> np.ndarray:
        """Token IDs by code point for non-final and word-final positions; -1 if unknown."""
        ids = self.vocabulary.ids
        suffixes = ("", self.vocabulary.word_end)
        return np.array(
            [[ids.get(chr(code) + end, -1) for code in range(512)] for end in suffixes]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of merges if it has no merge rule."""
        ranks = self._ranked_pairs.get_indexer(left * self.vocabulary.size + right)
        return np.where(ranks < 0, len(self.vocabulary.merges), ranks)

    def _symbols(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols, one per byte, and the symbol count for each word."""
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        codes = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbols = self._symbol_of[0, codes]
        symbols[offsets[1:] - 1] = self._symbol_of[1, codes[offsets[1:] - 1]]
        return symbols[symbols >= 0], sum_by_row(symbols >= 0, offsets)

    def surviving_symbols(self, words: Sequence[str]) -> np.ndarray:
        """Count the symbols left in each pre-token after applying all BPE merges.

        Each iteration merges all occurrences of the lowest-ranked pair in each word. Only pairs
        adjacent to a merge are re-ranked, and fully merged words are dropped from the arrays.
        """
        merged_by_rank = self.vocabulary.merges[:, 2]
        no_merge_rank = len(self.vocabulary.merges)
        symbols, counts = self._symbols(words)
        active = np.flatnonzero(counts)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active):
            lengths = counts[active]
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = no_merge_rank
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            keep_mask = np.repeat(min_ranks < no_merge_rank, lengths)
            idx = np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))

            # Pairs overlap in runs such as "aaa", so merge only every other occurrence.
            run_start = np.maximum.accumulate(
                np.where(run_start_mask(idx - np.arange(len(idx))), idx, 0)
            )
            idx = idx[(idx - run_start) % 2 == 0]

            symbols[idx] = merged_by_rank[ranks[idx]]
            keep_mask[idx + 1] = False
            counts[active] -= np.diff(np.searchsorted(idx, offsets))
            active = active[min_ranks < no_merge_rank]

            ranks[idx] = -1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merged_idx = np.flatnonzero(ranks < 0)
            stale = np.concatenate([merged_idx - 1, merged_idx])
            ranks[stale] = self._ranks(
                symbols[stale], symbols.take(stale + 1, mode="wrap")
            )
        return counts

    def _count_chunks(self, chunks: Iterable[str]) -> pa.Array:
        words, offsets = self.vocabulary.pre_tokens(chunks)
        is_word = np.array([isinstance(word, str) for word in words], bool)
        counts = np.ones(len(words), np.int64)
        counts[is_word] = self.surviving_symbols(
            [word for word in words if isinstance(word, str)]
        )
        return pa.array(sum_by_row(counts, offsets), pa.int32())

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count for each text."""
        chunks, offsets = split_chunks(texts)
        return pa.array(sum_by_row(self._memo(chunks).to_numpy(), offsets))


def token_count(spark: SparkSession, text: Column | str, path: str | Path) -> Column:
    """Count tokens using a byte-level BPE `tokenizers` file, without adding special tokens.

    Requires no shuffle and leaves rows and other columns unchanged. Null or empty texts have 0
    tokens, long texts are not truncated, and a special token literal counts as one token.
    """
    counter = spark.sparkContext.broadcast(BatchTokenCounter(Vocabulary(path)))
    return map_column(spark, text, lambda texts: counter.value.count(texts), "long")
