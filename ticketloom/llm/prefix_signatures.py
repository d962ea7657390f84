"""Shingle sets and prefix-filter signatures. Similar sets are guaranteed to share a signature.

Tokens are ordered globally, rarest first. At most `n - ceil(threshold * n)` tokens of a set of
size n can be missing from a matching set, so a prefix one token longer must contain a shared token.
However, a single frequent token would generate many candidate pairs. Frequent tokens are therefore
indexed in combinations of k, and the prefix is extended to compensate (Wang, Xiao, Qin,
Wang, Zhang and Ishikawa, "Local similarity search for unstructured text", 2016).
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ticketloom.llm.arrays import splitmix64, lengths_to_offsets, run_start_mask

# Document frequency cutoffs: tokens above the first are indexed in pairs, above the second in triples.
CLASS_BOUNDARIES = (16, 512)
SKETCH_WORDS = 8


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct `width`-word shingles as 64-bit hashes in ascending order.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `width` words
    produces a single shingle. A null or a text without words produces none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[encoded.indices.to_numpy()]
    multipliers = splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for start, end in pairwise(
        lengths_to_offsets(words.value_lengths().fill_null(0).to_numpy()).tolist()
    ):
        n_shingles = max(end - start - width + 1, min(end - start, 1))
        shingles = np.zeros(n_shingles, np.uint64)
        for offset, multiplier in zip(range(start, end), multipliers):
            shingles += hashes[offset : offset + n_shingles] * multiplier
        shingles = np.sort(shingles.view(np.int64))
        yield shingles[run_start_mask(shingles)]


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """Flip one sketch bit per token. Hamming distance is a lower bound on the symmetric difference."""
    counts = np.bincount(tokens % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS)
    return np.packbits(counts % 2).view(np.int64)


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix and length filters for a Jaccard threshold, with no false negatives."""

    threshold: Fraction
    class_borders: Sequence[int] = CLASS_BOUNDARIES

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap for a match, which is also the minimum size of a matching set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def head(self, size: int) -> tuple[int, int]:
        """Return a prefix length and the prefix overlap a match requires, for any global token order."""
        min_overlap = self.least_overlap(size)
        return size - min_overlap + 1 + size // 50, 1 + min_overlap // 50

    def signatures(
        self, size: int, tokens: list[int], frequencies: list[int]
    ) -> set[int]:
        """Return a set's signatures, given its `size` and the `tokens` other sets share, rarest first.

        Combinations are formed within groups of a frequency class, which keeps their number
        proportional to the prefix length. The number of groups depends on the size band. Signatures
        are generated for the set's own band and for the bands of smaller sets that could match it.
        """
        bands = range(self.least_overlap(size).bit_length() - 1, size.bit_length())
        return {
            signature
            for n_groups in {self._groups(2**band) for band in bands}
            for signature in self._signed_prefix(size, tokens, frequencies, n_groups)
        }

    def _groups(self, min_size: int) -> int:
        """Return the group count that every set in a band supports; zero disables combinations."""
        slack_per_group = max(1, math.comb(len(self.class_borders) + 1, 2))
        min_overlap = self.least_overlap(min_size)
        return min(min_size - min_overlap + 1, (min_overlap - 1) // slack_per_group)

    def _signed_prefix(
        self, size: int, tokens: list[int], frequencies: list[int], n_groups: int
    ) -> Iterator[int]:
        """Yield signatures, extending the prefix until a set that shares none cannot be a match.

        Such a set contains at most k - 1 tokens of a group, so each additional token counts as missing.
        """
        n_missing = size - len(tokens)
        max_missing = size - self.least_overlap(size)
        tokens_by_group: dict[tuple[int, int], list[int]] = defaultdict(list)
        for token, frequency in zip(tokens, frequencies):
            if n_missing > max_missing:
                return
            frequency_class = (
                bisect_left(self.class_borders, frequency) if n_groups else 0
            )
            group = (
                tokens_by_group[frequency_class, token % n_groups]
                if frequency_class
                else []
            )
            n_missing += len(group) >= frequency_class
            for combination in combinations(group, frequency_class):
                yield sum(combination, token) % 2**63
            group.append(token)
