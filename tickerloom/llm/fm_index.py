"""An FM-index over integer symbols with vectorized batch search.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The
wavelet tree is stored level by level, as in Claude and Navarro, "The Wavelet Matrix" (2012).
"""

import numpy as np

from tickerloom.llm.slabs import counts_to_offsets

SAMPLE_RATE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only 0.

    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    base = max(size, int(symbols.max()) + 1)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * base + rank.take(suffixes + prefix_length, mode="clip")
        by_key = np.argsort(keys)
        suffixes, keys = suffixes[by_key], keys[by_key]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_length *= 2
    return order


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = counts_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where all zeros precede all ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """Supports symbol rank queries. Levels split on the lowest bit first, so leaves are sorted."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the count of all smaller symbols plus the symbol's count before each position.

        ``symbols`` defaults to the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            branch = bits.at(positions) if symbols is None else (symbols >> level) & 1
            positions = bits.descend(positions, branch)
        return positions


class FMIndex:
    """Phrase index over positive symbols that stores the Burrows-Wheeler transform, not the text."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        text = np.append(symbols, 0).astype(np.int32)
        order = suffix_array(text)
        is_sampled = order % sample_rate == 0
        self._size, self._highest = len(text), text.max()
        self._preceding = WaveletTree(text[order - 1])
        self._sampled = _RankBitVector(is_sampled)
        self._samples = order[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for each phrase ``symbols[start : start + length]``.

        Returns the half-open range of suffix array rows whose suffixes begin with each phrase.
        """
        rows = np.repeat([[0], [self._size]], len(starts), axis=1)
        active, matched = np.flatnonzero(lengths), 0
        while len(active):
            matched += 1
            symbol = symbols[starts[active] + lengths[active] - matched]
            in_alphabet = (symbol > 0) & (symbol <= self._highest)
            rows[:, active[~in_alphabet]] = 0
            active = active[in_alphabet]
            rows[:, active] = self._preceding.sorted_rank(
                rows[:, active], symbol[in_alphabet]
            )
            active = active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > matched)
            ]
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by stepping back to the nearest sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions
