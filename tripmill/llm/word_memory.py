"""A per-task word cache backed by flat arrays rather than one Python object per word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm.texts import unflatten_bytes, flatten_bytes


class WordCache:
    """Caches a binary value per word, and evicts all entries once its size exceeds `max_bytes`.

    Lookups binary-search sorted hashes and then compare the words, so hash collisions affect speed, not correctness.
    """

    def __init__(self, max_bytes: int) -> None:
        self._max_bytes = max_bytes
        self._forget()

    def values_of(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value of each word. `words` must be distinct and non-empty; `compute` gets only cache misses."""
        if (
            self._words.nbytes
            + self._values.nbytes
            + self._hashes.nbytes
            + self._places.nbytes
            > self._max_bytes
        ):
            self._forget()
        hashes = _hashes_of(words)
        hash_order = np.argsort(hashes)
        slots = np.empty(len(words), np.int64)
        slots[hash_order] = np.searchsorted(self._hashes, hashes[hash_order])
        entry_indices = self._places[slots]

        misses = hash_order[
            np.asarray(pc.not_equal(self._words.take(entry_indices), words))[hash_order]
        ]
        entry_indices[misses] = len(self._places) + np.arange(len(misses))
        new_words = words.take(misses)
        self._values.extend(compute(new_words))
        self._words.extend(new_words)
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._places = np.insert(self._places, slots[misses], entry_indices[misses])
        return self._values.take(entry_indices)

    def _forget(self) -> None:
        """Clear the cache, leaving an empty sentinel word with the maximum hash so lookups stay in bounds."""
        self._words, self._values = _BinaryBuffer(), _BinaryBuffer()
        self._hashes, self._places = np.array([np.iinfo(np.int64).max]), np.zeros(
            1, np.int32
        )


class _BinaryBuffer:
    """An append-only buffer of binary values. The value at index 0 is empty."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = bytearray(np.zeros(2, np.int64).tobytes())

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_bytes(values)
        self._offsets += (offsets[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        return unflatten_bytes(self._data, np.frombuffer(self._offsets, np.int64)).take(
            indices
        )


def _hashes_of(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
    )
