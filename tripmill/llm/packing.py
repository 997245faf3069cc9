"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
)

from tripmill.llm.spreading import estimate_task_count
from tripmill.llm.texts import bounds, expand_ranges, text_or_empty
from tripmill.llm.tokens import Encoder, Vocabulary, id_column

LOOKAHEAD_BYTES = 8 * 2**20
LOOKAHEAD_ROWS = 10_000
SEQUENCE_BITS_PER_TASK = 36

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class BestFitPacker:
    """Best-fit bin packer with at most `max_open` open bins. At the limit, opening a bin closes the fullest one.

    Free space is tracked in a bitmask: bit f is set while some open bin has f free slots. The best fit for a piece
    is the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._free_bits = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Permanently assign a piece to a bin and return the bin id and the piece's offset within it."""
        if candidate_bits := self._free_bits >> length:
            free = length + _lowest_bit(candidate_bits)
            bin_id = self._take(free)
        else:
            if self._open == self._max_open and length < self._capacity:
                self._take(_lowest_bit(self._free_bits))
            bin_id, free = self._opened, self._capacity
            self._opened += 1
        if free > length:
            self._put(bin_id, free - length)
        return bin_id, self._capacity - free

    def _take(self, free: int) -> int:
        bin_id = self._bins_by_free[free].pop()
        if not self._bins_by_free[free]:
            self._free_bits ^= 1 << free
        self._open -= 1
        return bin_id

    def _put(self, bin_id: int, free: int) -> None:
        self._bins_by_free[free].append(bin_id)
        self._free_bits |= 1 << free
        self._open += 1


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024, open_bins: int = 4096
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token `ids`, `sequence_id` and `offset`.

    A document is split only if it exceeds `capacity` tokens, including the end token. The first piece holds the
    remainder and the rest are full length. `start` is the piece's token offset within the document, and `ids`
    holds its token ids as little-endian unsigned 32-bit integers.

    No shuffle is needed. Each task streams its documents through its own `open_bins` bins, buffering up to
    `LOOKAHEAD_BYTES` of text and placing the longest pieces first. Partitions are sorted so that retries are
    deterministic. The session's Arrow batch size does not affect the output, so it can be lowered to save memory.

    Null or empty text produces one piece containing only the end token. Duplicate rows and null ids are packed
    like any other row. Other columns are ignored, and empty input returns an empty result.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("The capacity and the number of open bins must be at least 1")
    df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Coalesce small partitions, since every task ends with partially filled bins.
    df = df.coalesce(estimate_task_count(df)).sortWithinPartitions("doc_id", "text")
    return df.mapInArrow(
        partial(
            _pack_batches, vocabulary=vocabulary, capacity=capacity, open_bins=open_bins
        ),
        PIECES,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output to one row per sequence, with `ids`, `doc_ids` and `offsets` in order."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _iter_lookahead_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield groups of rows with at most `LOOKAHEAD_BYTES` of text, regardless of input batch boundaries.

    An oversized text gets its own group. Groups also flush every `LOOKAHEAD_ROWS` rows, as empty texts add no bytes.
    """
    buffer, buffered_bytes, rows_seen = [], 0, 0
    for batch in batches:
        start = 0
        for i, length in enumerate(pc.binary_length(batch["text"]).to_pylist()):
            if rows_seen and (
                rows_seen % LOOKAHEAD_ROWS == 0
                or buffered_bytes + length > LOOKAHEAD_BYTES
            ):
                yield pa.Table.from_batches([*buffer, batch[start:i]])
                buffer, buffered_bytes, start = [], 0, i
            buffered_bytes = buffered_bytes + length
            rows_seen = rows_seen + 1
        buffer.append(batch[start:])
    if rows_seen:
        yield pa.Table.from_batches(buffer)


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    capacity: int,
    open_bins: int,
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    packer = BestFitPacker(capacity, open_bins)
    base_sequence_id = TaskContext.get().partitionId() << SEQUENCE_BITS_PER_TASK
    for docs in _iter_lookahead_groups(batches):
        token_ids, doc_bounds = encoder.encode(docs["text"].combine_chunks())
        num_full_pieces, remainders = np.divmod(np.diff(doc_bounds) - 1, capacity)
        doc_indices = np.repeat(np.arange(len(docs)), num_full_pieces + 1)
        piece_indices = expand_ranges(np.zeros_like(remainders), num_full_pieces + 1)
        lengths = np.where(piece_indices == 0, remainders[doc_indices] + 1, capacity)
        piece_bounds = bounds(lengths)

        longest_first = np.argsort(-lengths, kind="stable")
        placements = np.empty((len(lengths), 2), np.int64)
        placements[longest_first] = [
            packer.place(length) for length in lengths[longest_first].tolist()
        ]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].combine_chunks().take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_bounds[:-1] - doc_bounds[doc_indices],
                "length": lengths,
                "ids": id_column(token_ids, piece_bounds),
                "sequence_id": base_sequence_id + placements[:, 0],
                "offset": placements[:, 1],
            }
        )
