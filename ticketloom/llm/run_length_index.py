"""A run-length encoded Burrows-Wheeler transform (BWT) index over the passages of one shard.

Like the r-index (Gagie, Navarro and Prezza, 2018), it stores a few integers per BWT run and samples
the suffix array only at run ends, so duplicate passages add almost nothing to its size.
Positions are offsets into the concatenated passages, with one separator after each passage.
"""

import numpy as np

from ticketloom.llm.arrays import label_components, lengths_to_offsets, run_start_mask

# Two ranks and a position are packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_POSITIONS = 2**POSITION_BITS


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array, built by prefix doubling, and the ranks for prefix lengths 1, 2, 4, ..."""
    suffix_array = np.empty(len(text), np.int64)
    rank = np.empty(len(text), np.int32)
    tied_rows = positions = np.arange(len(text))
    keys = text << POSITION_BITS | np.roll(text, -1)
    rank_levels = [text.astype(np.int32)]
    while len(tied_rows):
        keys = np.sort(keys << POSITION_BITS | positions)
        suffix_array[tied_rows] = positions = keys & (MAX_POSITIONS - 1)
        is_run_start = run_start_mask(keys >> POSITION_BITS)
        ranks = np.maximum.accumulate(tied_rows * is_run_start)
        rank[positions] = ranks.astype(np.int32)
        unresolved = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied_rows = tied_rows[unresolved]
        positions = positions[unresolved]
        keys = ranks[unresolved] << POSITION_BITS | rank[2 ** len(rank_levels) :].take(
            positions
        )
        rank_levels.append(rank.copy())
    return suffix_array, rank_levels[:-1]


def _common_prefix_lengths(
    rank_levels: list[np.ndarray], a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of suffixes at distinct positions `a` and `b`."""
    lengths = np.zeros(len(a), np.int64)
    for level, rank in reversed(list(enumerate(rank_levels))):
        lengths += (rank.take(a + lengths) == rank.take(b + lengths)) * 2**level
    return lengths


class _RunRankBitVector:
    """A bit vector marking the first row of each run. Rank queries are faster than binary search."""

    def __init__(self, run_starts: np.ndarray, n_rows: int):
        bits = np.zeros(n_rows + -n_rows % 64, bool)
        bits[run_starts] = True
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.run_before = (
            lengths_to_offsets(np.bitwise_count(self.words).astype(np.int64)) - 1
        )

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's run index and whether the row starts that run."""
        word_index = rows >> 6
        prefix_bits = self.words.take(word_index) << (~rows & 63).view(np.uint64)
        return (
            self.run_before.take(word_index) + np.bitwise_count(prefix_bits),
            prefix_bits >= 2**63,
        )


class RunLengthIndex:
    """Stores the BWT runs and their samples, without retaining the text or full suffix array."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        n_passages = len(offsets) - 1
        text = np.insert(
            data.astype(np.int64) + n_passages, offsets[1:], np.arange(n_passages)
        )
        if max(len(text), n_passages + 256) > MAX_POSITIONS:
            raise ValueError(f"an index holds at most {MAX_POSITIONS} symbols")
        self.separators = offsets[1:] + np.arange(n_passages)
        suffix_array, rank_levels = _build_suffix_array(text)
        bwt = text[suffix_array - 1]
        self.run_starts = np.flatnonzero(run_start_mask(bwt))
        run_lengths = np.diff(self.run_starts, append=len(text))

        # LF mapping moves each run as a block, to just after the preceding run in symbol order.
        sort_keys = bwt[self.run_starts] << POSITION_BITS | np.arange(len(run_lengths))
        runs_by_symbol = np.sort(sort_keys) & (MAX_POSITIONS - 1)
        self.shifts = np.empty_like(runs_by_symbol)
        self.samples = np.empty_like(runs_by_symbol)
        self.shifts[runs_by_symbol] = lengths_to_offsets(run_lengths[runs_by_symbol])[
            :-1
        ]
        self.shifts -= self.run_starts
        run_ends = suffix_array[self.run_starts + run_lengths - 1]
        self.samples[runs_by_symbol] = (run_ends[np.roll(runs_by_symbol, 1)] - 1) % len(
            text
        )
        self.sample_lengths = _common_prefix_lengths(
            rank_levels, suffix_array[self.run_starts] - 1, self.samples
        )

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and length of each suffix's longest match among those sorted before it.

        All passages are traversed through the BWT at once, from right to left. Within a run, a match
        extends by one symbol. At the start of a run, it resets to a sampled run end.
        """
        sizes = np.diff(self.separators, prepend=-1) - 1
        rows = np.argsort(-sizes)
        active_counts = np.searchsorted(-sizes[rows], -np.arange(sizes.max()))
        position = self.separators[rows]
        match = self.separators[rows - 1]
        length = np.zeros_like(rows)
        matches, lengths = np.zeros((2, self.separators[-1] + 1), np.int64)
        run_lookup = _RunRankBitVector(self.run_starts, len(matches))
        run_table = np.stack(
            [self.samples, self.sample_lengths, self.shifts], axis=1, dtype=np.int32
        )
        for n_active in active_counts.tolist():
            rows = rows[:n_active]
            position = position[:n_active] - 1
            run, is_run_start = run_lookup.locate(rows)
            sample, sample_length, shift = run_table.take(run, axis=0).T
            matches[position] = match = np.where(
                is_run_start, sample, match[:n_active] - 1
            )
            lengths[position] = length = np.where(
                is_run_start, sample_length, length[:n_active] + 1
            )
            rows = rows + shift
        return matches, lengths

    def repeats(self, window: int) -> np.ndarray:
        """Return a mask of the passage offsets whose `window`-byte substring also occurs earlier.

        Matches of at least `window` bytes link all occurrences into one connected component, in
        which every position but the smallest is flagged.
        """
        matches, lengths = self.matching_statistics()
        matched_positions = np.flatnonzero(lengths >= window)
        first_occurrence = label_components(
            len(lengths), matched_positions, matches[matched_positions]
        )
        return np.delete(
            first_occurrence < np.arange(len(first_occurrence)), self.separators
        )
