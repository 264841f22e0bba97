"""An FM-index over an integer sequence, with vectorized batch search.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The
wavelet tree is laid out level by level, as in Claude and Navarro, "The Wavelet Matrix" (2012).
"""

from __future__ import annotations

import numpy as np

from spendreach.llm.batches import lengths_to_offsets

# Pads shorter phrases to the length of the longest one.
PADDING = -1

# Suffix array sampling interval. Locating an occurrence takes fewer steps than this.
SAMPLE_INTERVAL = 16

_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._set_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._set_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & _BIT_MASKS[positions & 63] != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        lower_bits = self._words[word_indices] & (_BIT_MASKS[positions & 63] - 1)
        return self._set_before[word_indices] + np.bitwise_count(lower_bits)


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit; each level stably moves zeros first.

    Bits are processed from least to most significant, so the leaves are sorted by symbol, and
    descending from a position counts all smaller symbols as well as the earlier equal ones.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols in the sequence plus the equal ones before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            goes_right = bits[positions] if symbols is None else symbols & (1 << level)
            ones = bits.rank(positions)
            positions = np.where(goes_right, bits.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """A phrase index over a sequence of positive symbols that does not store the sequence."""

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SAMPLE_INTERVAL == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first matching suffix array row and its number of matches.

        Each row of ``phrases`` must hold symbols that occur in the sequence, then any padding.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._size)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((symbols != PADDING) & (low < high))
            bounds = np.stack([low[active], high[active]])
            low[active], high[active] = self._preceding.rank(bounds, symbols[active])
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to sequence positions by LF-mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.rank(rows[~is_sampled])
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only zero.

    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    ranks = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return order
