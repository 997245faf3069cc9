"""Simple-8b encoding of unsigned integers into 64-bit words (Anh and Moffat, 2010).

The top 4 bits of each word select the layout of its 60-bit payload. Each block of `BLOCK_SIZE` values starts on a
word boundary, so encoding is vectorized across blocks and any block can be decoded independently.
"""

from dataclasses import dataclass

import numpy as np

from tripmill.llm.texts import bounds

BLOCK_SIZE = 1024
PAYLOAD_BITS = 60

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

# Sentinel: an all-ones 60-bit value means the actual value is the next entry in the escapes array.
ESCAPE = np.uint64(2**PAYLOAD_BITS - 1)


@dataclass(frozen=True)
class PackedBlocks:
    """Encoded values. `word_offsets` and `escape_offsets` mark the block boundaries in `words` and `escapes`."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the values in [`start`, `stop`), or all values by default, reading only the required blocks."""
        num_blocks = len(self.word_offsets) - 1
        start_block = min(num_blocks, start // BLOCK_SIZE)
        stop_block = (
            num_blocks if stop is None else min(num_blocks, -(-stop // BLOCK_SIZE))
        )
        values = _unpack(
            self.words[self.word_offsets[start_block] : self.word_offsets[stop_block]]
        )
        values[values == ESCAPE] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[stop_block]
        ]
        return values[
            start
            - start_block
            * BLOCK_SIZE : None if stop is None else stop - start_block * BLOCK_SIZE
        ]


def encode(values: np.ndarray) -> PackedBlocks:
    """Encode unsigned integers of up to 64 bits, greedily packing as many values as fit into each word."""
    escape_indices = np.flatnonzero(values >= ESCAPE)
    escapes = values[escape_indices].astype(np.uint64)
    if len(escape_indices):
        values = np.minimum(values, ESCAPE)
    block_bounds = np.append(np.arange(0, len(values), BLOCK_SIZE), len(values))
    selectors = _densest_selectors(values)
    starts = _word_starts(selectors, block_bounds)
    words = _pack(values, starts, selectors[starts])
    return PackedBlocks(
        words,
        escapes,
        np.searchsorted(starts, block_bounds),
        np.searchsorted(escape_indices, block_bounds),
    )


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest selector for a word starting at each position, without crossing a block boundary."""
    size = len(values)
    selectors = np.full(size, len(COUNTS) - 1, np.uint8)
    remaining_in_block = np.resize(np.arange(BLOCK_SIZE, 0, -1, dtype=np.uint16), size)
    window_max, window_size = values, 1
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        if count > size:
            break
        # Each count is at most twice the previous one, so two previous windows cover the new window.
        window_max = np.maximum(
            window_max[: size - count + 1], window_max[count - window_size :]
        )
        window_size = count
        fits = (window_max < 2**width) & (
            remaining_in_block[: len(window_max)] >= count
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the index of the first value in each word, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors), np.bool_)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)


def _pack(values: np.ndarray, starts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    words = np.empty(len(starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        width = int(WIDTHS[selector])
        packed = np.full(len(word_indices), selector << PAYLOAD_BITS, np.uint64)
        for slot in range(COUNTS[selector] if width else 0):
            packed |= values[offsets + slot].astype(np.uint64) << slot * width
        words[word_indices] = packed
    return words


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = bounds(COUNTS[selectors])
    values = np.zeros(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        packed = words[word_indices]
        width = int(WIDTHS[selector])
        for slot in range(COUNTS[selector] if width else 0):
            values[offsets + slot] = (packed >> slot * width) & (2**width - 1)
    return values
