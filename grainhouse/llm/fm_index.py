"""An FM-index over integer symbols, with vectorized operations.

See Ferragina and Manzini, "Indexing compressed text", JACM 2005, and for the level-wise layout of the
wavelet tree Claude and Navarro, "The wavelet matrix", SPIRE 2012.
"""

from __future__ import annotations

import numpy as np

from grainhouse.llm.vectors import (
    lengths_to_offsets,
    run_start_mask,
    duplicate_run_mask,
    stable_argsort,
)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit position.

    Each level stably sorts the sequence by one more bit, least significant first. Tracing a position through
    all levels therefore yields the number of smaller symbols plus the rank of the symbol at that position.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the symbols smaller than each query symbol, plus its occurrences before the given position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for bit, level in enumerate(self._levels):
            is_set = level.get(positions) if symbols is None else symbols >> bit & 1
            ranks = level.rank(positions)
            positions = np.where(is_set, level.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A substring index over positive symbols that stores neither the text nor its full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count of each pattern, using backward search.

        Each pattern is a slice of ``symbols``. Symbols that do not occur in the text must be encoded as 0.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero((lengths > step) & (low < high))
            symbol = symbols[starts[active] + lengths[active] - step - 1]
            low[active] = self._preceding.sorted_rank(low[active], symbol)
            high[active] = np.where(
                symbol > 0,
                self._preceding.sorted_rank(high[active], symbol),
                low[active],
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text offset of each row's suffix by following the LF mapping back to a sampled position."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The text must end in a unique 0."""
    suffixes = np.arange(len(text))
    tied = np.arange(len(text))
    ranks = text.astype(np.int64)
    prefix_length = 1
    base = max(len(text), int(text.max()) + 1)
    while len(tied):
        starts = suffixes[tied]
        keys = ranks[starts] * base + ranks.take(starts + prefix_length, mode="clip")
        order = stable_argsort(keys)
        starts = starts[order]
        is_run_start = run_start_mask(keys[order])
        suffixes[tied] = starts
        ranks[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(duplicate_run_mask(is_run_start))
        prefix_length = 2 * prefix_length
    return suffixes
