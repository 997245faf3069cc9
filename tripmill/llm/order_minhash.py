"""Order MinHash (Marçais et al., 2019): locality-sensitive document fingerprints for edit distance.

Standard MinHash treats a text as a set of k-mers, so it misses reordered and repeated passages. Order MinHash tags
each k-mer with its occurrence number, and each signature slot hashes its few smallest k-mers in document order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    arrow_udf,
    lit,
    regexp_extract_all,
    zip_with,
)

from tripmill.llm.texts import bounds, text_or_empty

DIGITS_PER_SLOT = 8

# The increment and the multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of `slots` hashes, each over the `tuple_size` smallest k-mers of `kmer_size` code points.

    Each slot has its own ranking of the occurrence-numbered k-mers. A k-mer's hash defines a probe sequence over
    all slots, and a slot ranks k-mers by probe step, breaking ties by the smaller hash. Probing stops once every
    slot is full, so the cost grows with the sum of text length and slot count rather than their product.
    """

    kmer_size: int = 8
    tuple_size: int = 2
    slots: int = 64

    def __post_init__(self) -> None:
        if min(self.kmer_size, self.tuple_size) < 1 or self.slots not in [
            2**bits for bits in range(13)
        ]:
            raise ValueError(
                "Sizes must be at least 1, and the slots a power of two up to 4096"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the hex-encoded signature of the full text, treating null as an empty string."""

        @arrow_udf("string")
        def compute_signatures(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    self.signature(text.as_py()).astype(">u4").tobytes().hex()
                    for text in texts
                ],
                pa.string(),
            )

        return compute_signatures(text_or_empty(text))

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching slots (0 to 1) between two fingerprints, or null if either is null."""
        left, right = (
            regexp_extract_all(digits, lit(f".{{{DIGITS_PER_SLOT}}}"), 0)
            for digits in (left, right)
        )
        return (
            array_size(array_remove(zip_with(left, right, lambda a, b: a == b), False))
            / self.slots
        )

    def signature(self, text: str) -> np.ndarray:
        """Return a 32-bit hash per slot. The text is padded at both ends, so even an empty text has k-mers."""
        kmers = self._kmers(text)
        positions = np.sort(
            self._smallest(_mix_hash(kmers + _STEP * _occurrence_numbers(kmers))),
            axis=1,
        )
        slot_hashes = np.arange(self.slots, dtype=np.uint64)
        for column in kmers[positions].T:
            slot_hashes = _mix_hash(slot_hashes + column)
        return (slot_hashes >> 32).astype(np.uint32)

    def _kmers(self, text: str) -> np.ndarray:
        """Return the hash of the k-mer ending at each position."""
        num_kmers = max(len(text) + self.kmer_size - 1, self.tuple_size)
        code_points = np.full(num_kmers + self.kmer_size - 1, 2**32, np.uint64)
        code_points[self.kmer_size - 1 :][: len(text)] = np.frombuffer(
            text.encode("utf-32-le"), "<u4"
        )
        kmers = code_points[:num_kmers].copy()
        for offset in range(1, self.kmer_size):
            kmers *= _STEP
            kmers += code_points[offset : offset + num_kmers]
        return _mix_hash(kmers)

    def _smallest(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of the `tuple_size` smallest k-mers for each slot."""
        max_probes = self.slots * (2 * self.tuple_size + 8)
        while True:
            candidates = (
                np.argpartition(hashes, max_probes)[:max_probes]
                if max_probes < len(hashes)
                else np.arange(len(hashes))
            )
            candidates = candidates[np.argsort(hashes[candidates])]
            start = hashes[candidates].astype(np.uint16)
            stride = (hashes[candidates] >> 16).astype(np.uint16) | 1
            steps = np.arange(
                min(self.slots, max_probes // len(candidates)), dtype=np.uint16
            )[:, None]
            probed_slots = ((start + steps * stride) & (self.slots - 1)).ravel()
            probe_counts = np.bincount(probed_slots, minlength=self.slots)
            if probe_counts.min() >= self.tuple_size:
                first_probes = bounds(probe_counts)[:-1, None] + np.arange(
                    self.tuple_size
                )
                return candidates[
                    np.argsort(probed_slots, kind="stable")[first_probes]
                    % len(candidates)
                ]
            max_probes *= 2


def fingerprint_documents(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a `fingerprint` of each full `text` for comparison with `hasher.likeness`. Requires no shuffle.

    Identical texts have identical fingerprints, and null is treated as an empty string. Duplicate rows are
    retained. An existing `fingerprint` column is overwritten; all others are preserved. Empty input produces an
    empty result.
    """
    return docs.withColumn("fingerprint", hasher.fingerprint("text"))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def _occurrence_numbers(kmers: np.ndarray) -> np.ndarray:
    """Count the prior occurrences of each k-mer. Positions are packed into the low bits so a single sort suffices."""
    positions = np.arange(len(kmers), dtype=np.uint64)
    position_mask = np.uint64(2 ** len(kmers).bit_length() - 1)
    keys = np.sort(kmers & ~position_mask | positions)
    duplicate_indices = np.flatnonzero((keys[1:] ^ keys[:-1]) <= position_mask) + 1
    group_starts = np.maximum.accumulate(
        np.where(np.diff(duplicate_indices, prepend=-1) > 1, duplicate_indices - 1, 0)
    )
    prior_counts = np.zeros(len(kmers), np.uint64)
    prior_counts[keys[duplicate_indices] & position_mask] = (
        duplicate_indices - group_starts
    )
    return prior_counts
