"""Store a corpus as binary files of Simple-8b encoded token ids, sorted by ascending `doc_id`.

A folder contains `part-*.s8b` files and a Parquet table, `manifest`, that lists them. Each file is a sequence of
segments. A segment consists of `MAGIC`, seven array lengths and the seven arrays, as little-endian 64-bit words:

    doc ids | doc id null mask (1 = null) | token offsets of each document
    packed words | escaped values | word offset of each block | escape offset of each block
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tripmill.folders import Folder
from tripmill.llm import simple8b
from tripmill.llm.spreading import BYTES_PER_TASK, estimate_task_count
from tripmill.llm.texts import iter_chunk_slices, text_or_empty
from tripmill.llm.tokens import Encoder, Vocabulary, id_column

MAGIC = b"S8BTOKv1"
ARRAYS_PER_SEGMENT = 7

MANIFEST_SCHEMA = "part int, file string, n_segments long, n_documents long, n_tokens long, n_bytes long"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class Segment:
    """A batch of consecutive documents in a file. `doc_bounds` holds their token offsets into `packed`."""

    doc_ids: pa.Array
    doc_bounds: np.ndarray
    packed: simple8b.PackedBlocks

    def ids_of(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at `doc_index`, decoding only the blocks it spans."""
        return self.packed.decode(*self.doc_bounds[doc_index : doc_index + 2].tolist())

    def write(self, stream: BinaryIO) -> None:
        """Append the segment to a file."""
        packed = self.packed
        arrays = [
            self.doc_ids.fill_null(0).to_numpy(),
            np.asarray(self.doc_ids.is_null()),
            self.doc_bounds,
        ]
        arrays += [
            packed.words,
            packed.escapes,
            packed.word_offsets,
            packed.escape_offsets,
        ]
        stream.write(MAGIC)
        for values in [np.array([len(values) for values in arrays]), *arrays]:
            stream.write(values.astype("<u8").tobytes())

    @classmethod
    def read(cls, stream: BinaryIO) -> "Segment":
        """Read the next segment. Raises `ValueError` if the file has the wrong format or is truncated."""
        if stream.read(len(MAGIC)) != MAGIC:
            raise ValueError("No segment of token ids starts here")
        arrays = [
            _read_uint64s(stream, length)
            for length in _read_uint64s(stream, ARRAYS_PER_SEGMENT).tolist()
        ]
        doc_ids, is_null, doc_bounds = (values.view("<i8") for values in arrays[:3])
        return cls(
            pa.array(doc_ids, mask=is_null == 1),
            doc_bounds,
            simple8b.PackedBlocks(*arrays[3:]),
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    input_bytes_per_file: int = BYTES_PER_TASK,
) -> DataFrame:
    """Tokenize each text in full, append the end id, and write the token ids to `folder`. Returns the manifest.

    Each task writes one uniquely named file for its `doc_id` range. Only the task attempt that Spark commits is
    listed in the manifest, so orphaned files from a lost executor are never read. Executors must be able to open
    the folder with Arrow (a shared mount, HDFS, S3 or GCS), and it must not already contain a manifest.

    A null or empty text is encoded as just the end id. Null doc ids sort first. Rows with duplicate doc ids are
    all kept, ordered by text hash. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    path = Folder(spark, folder).create().path
    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(
        estimate_task_count(texts_df, input_bytes_per_file), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    manifest_df = sorted_df.mapInArrow(
        partial(_write_file, folder=path, vocabulary=vocabulary), MANIFEST_SCHEMA
    )
    manifest_df.write.parquet(f"{path}/manifest")
    return _manifest(spark, path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. Each file is streamed by one task, a segment at a time.
    """
    path = Folder(spark, folder).path
    manifest_df = _manifest(spark, path)
    # The unpartitioned window is cheap because the manifest has only one row per file.
    files_df = manifest_df.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    )
    return files_df.repartition(max(1, manifest_df.count())).mapInArrow(
        partial(_read_files, folder=path), DOCUMENTS_SCHEMA
    )


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _read_uint64s(stream: BinaryIO, count: int) -> np.ndarray:
    return np.frombuffer(stream.read(8 * count), "<u8", count)


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style folder URI to an Arrow file system and path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    )
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    encoder = Encoder(vocabulary)
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.s8b"
    file_system, path = _resolve_file_system(folder)
    n_segments = n_documents = n_tokens = 0
    with file_system.open_output_stream(f"{path}/{file_name}") as stream:
        for docs in chain([first_chunk], chunks):
            ids, doc_bounds = encoder.encode(docs["text"])
            Segment(docs["doc_id"], doc_bounds, simple8b.encode(ids)).write(stream)
            n_segments, n_documents, n_tokens = (
                n_segments + 1,
                n_documents + len(docs),
                n_tokens + len(ids),
            )
        counts = dict(
            n_segments=[n_segments],
            n_documents=[n_documents],
            n_tokens=[n_tokens],
            n_bytes=[stream.tell()],
        )
    yield pa.record_batch(
        {"part": pa.array([partition_id], pa.int32()), "file": [file_name], **counts}
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_file_system(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        token_offset = entry["start"]
        with file_system.open_input_file(f"{path}/{entry['file']}") as stream:
            for _ in range(entry["n_segments"]):
                segment = Segment.read(stream)
                yield pa.record_batch(
                    {
                        "doc_id": segment.doc_ids,
                        "start": token_offset + segment.doc_bounds[:-1],
                        "n_tokens": np.diff(segment.doc_bounds),
                        "ids": id_column(segment.packed.decode(), segment.doc_bounds),
                    }
                )
                token_offset += int(segment.doc_bounds[-1])
