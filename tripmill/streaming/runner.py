"""Write a stream to warehouse tables with exactly-once semantics across interruptions.

Spark's checkpoint guarantees that an uncommitted batch is retried with the same rows. Every job therefore
makes its writes idempotent, either inherently or through `MicroBatch.append_once`.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tripmill.folders import Folder
from tripmill.runtime import small_splits
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.spec import TableSpec
from tripmill.warehouse.table import Table
from tripmill.warehouse.writers import delete_where, compact_small_files, write_append

STREAMS_FOLDER = "_streams"
BATCH_TAG_COLUMN = "stream_batch"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, its unique tag, and a flag indicating whether it may be a retry."""

    rows: DataFrame
    tag: str
    may_be_retry: bool

    def append_once(self, df: DataFrame, table: Table) -> None:
        """Append `df` idempotently with this batch's tag, first deleting any rows written by an earlier attempt."""
        if (
            self.may_be_retry
            and table.exists()
            and BATCH_TAG_COLUMN in table.schema.names
        ):
            delete_where(table, col(BATCH_TAG_COLUMN) == self.tag)
        write_append(df.withColumn(BATCH_TAG_COLUMN, lit(self.tag)), table)


@dataclass(frozen=True)
class StreamJob:
    """A streaming source and its micro-batch handler.

    Attributes:
        warehouse: Stores the tables and, under `name`, the job's checkpoint.
        name: The job name. Jobs with the same name share a checkpoint.
        source: A streaming DataFrame.
        handle: Writes one micro-batch. Must be idempotent.
        tables: The tables that `handle` writes to. Interrupted writes are recovered before the job starts.
        output_mode: `update` if `source` is an aggregation.
        tidy_every: The number of batches between small-file compactions of `tables`.
    """

    warehouse: Warehouse
    name: str
    source: DataFrame
    handle: Callable[[MicroBatch], None]
    tables: Sequence[TableSpec]
    output_mode: str = "append"
    tidy_every: int = 50

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint with a `trigger_interval` such as `1 minute`, or with `availableNow` if omitted."""
        self.warehouse.recover(self.tables)
        stream_id = self._stream_id()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.handle(
                MicroBatch(
                    batch_df, f"{stream_id}-{batch_id}", self._note_attempt(batch_id)
                )
            )
            if (batch_id + 1) % self.tidy_every == 0:
                for spec in self.tables:
                    compact_small_files(self.warehouse.table(spec))

        with small_splits(self.source.sparkSession):
            return (
                self.source.writeStream.foreachBatch(process_batch)
                .outputMode(self.output_mode)
                .option("checkpointLocation", f"{self._progress.path}/checkpoint")
                .trigger(
                    **(
                        {"processingTime": trigger_interval}
                        if trigger_interval
                        else {"availableNow": True}
                    )
                )
                .start()
            )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    @cached_property
    def _progress(self) -> Folder:
        return self.warehouse.root.child(f"{STREAMS_FOLDER}/{self.name}")

    def _note_attempt(self, batch_id: int) -> bool:
        """Record the start of a batch and return whether it may be a retry. This avoids table scans on a clean restart."""
        last_started_id = self._progress.read_text("last_begun")
        self._progress.update_text("last_begun", str(batch_id))
        return last_started_id in (str(batch_id), "")

    def _stream_id(self) -> str:
        """Get or create the stream ID, stored next to the checkpoint so a reset stream cannot reuse old batch tags."""
        if self._progress.read_text("id") is None:
            self._progress.write_text("id", uuid.uuid4().hex)
        return self._progress.read_text("id")
