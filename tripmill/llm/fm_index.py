"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorized batch queries."""

import numpy as np

from tripmill.llm.texts import bounds

SAMPLE_RATE = 16


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._before = bounds(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def follow(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions with the given bits through a stable partition that puts zeros before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, least significant bit first.

    Traversing the levels radix-sorts the symbols, so a position maps to its rank plus the number of smaller
    symbols. This is the FM-index's LF mapping, so no separate table of symbol counts is needed.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count each symbol's occurrences before its position, plus the total number of smaller symbols.

        If `symbols` is omitted, use the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            positions = bits.follow(
                positions, bits[positions] if symbols is None else symbols >> level & 1
            )
        return positions


class FmIndex:
    """Counts and locates phrases in a sequence of positive symbols without storing the original sequence."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(text)
        self._largest = int(text.max())
        self._preceding = WaveletTree(text[suffixes - 1])
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search and return each phrase's first suffix array row and match count.

        Phrases are the slices of `symbols` given by `starts` and `lengths`. The search for a phrase stops as soon
        as its row range is empty. Symbols below 1 never match.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        invalid_cumsum = bounds((symbols < 1) | (symbols > self._largest))
        high[invalid_cumsum[starts + lengths] > invalid_cumsum[starts]] = 0
        active = np.flatnonzero(high)
        for step in range(1, int(lengths.max(initial=0)) + 1):
            active = active[(high[active] > low[active]) & (lengths[active] >= step)]
            preceding = symbols[starts[active] + lengths[active] - step]
            low[active], high[active] = self._preceding.sorted_rank(
                np.stack([low[active], high[active]]), preceding
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's position in the sequence by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of `text`, which must end with a unique 0 sentinel.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes still tied.
    """
    size = len(text)
    ranks = text.astype(np.int64)
    order = np.arange(size)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_length = 2 * prefix_length
    return order
