"""Replay stored data into a landing folder in chunks to backfill or test a streaming job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from tripmill.folders import TempFolder, create_scratch_folder
from tripmill.functions.times import date_of
from tripmill.runtime import PARQUET_OPTIONS, run_concurrently, small_splits
from tripmill.sources.monthly import MonthlyFile
from tripmill.streaming.runner import StreamJob

NUM_CHUNKS = 3


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read Parquet files under `folder` recursively as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


@dataclass(frozen=True)
class ReplayFeed:
    """Pending chunks of data to be moved into a landing folder."""

    waiting: TempFolder
    landing: TempFolder
    schema: StructType | None = None

    @classmethod
    def of_rows(cls, df: DataFrame, chunk_id: Column | None = None) -> ReplayFeed:
        """Create a feed from `df`, partitioned by `chunk_id`. The default is a row hash, so rows arrive out of order."""
        spark = df.sparkSession
        feed = cls(
            create_scratch_folder(spark, "waiting"),
            create_scratch_folder(spark, "landing"),
            df.schema,
        )
        chunk_id = (
            pmod(F.hash(*df.columns), lit(NUM_CHUNKS)) if chunk_id is None else chunk_id
        )
        writer = df.withColumn("instalment", chunk_id).write.options(**PARQUET_OPTIONS)
        with small_splits(spark):
            writer.parquet(feed.waiting.path, mode="append", partitionBy="instalment")
        return feed

    @classmethod
    def of_days(cls, df: DataFrame, time_column: str) -> ReplayFeed:
        """Create a feed from `df`, ordered by the date of `time_column`, with no date split across chunks."""
        date_col = date_of(time_column)
        dates = sorted(row[0] for row in df.select(date_col).distinct().collect())
        boundaries = [
            dates[len(dates) * i // NUM_CHUNKS] for i in range(1, NUM_CHUNKS) if dates
        ]
        return cls.of_rows(
            df,
            sum(
                ((date_col >= boundary).cast("int") for boundary in boundaries), lit(0)
            ),
        )

    @classmethod
    def of_files(
        cls, spark: SparkSession, chunks: Sequence[Sequence[MonthlyFile]]
    ) -> ReplayFeed:
        """Create a feed by copying monthly files on the executors, preserving each file's name and schema."""
        feed = cls(
            create_scratch_folder(spark, "waiting"),
            create_scratch_folder(spark, "landing"),
        )

        def copy_file(chunk_id: int, file: MonthlyFile) -> None:
            writer = spark.read.parquet(*file.paths).write.options(**PARQUET_OPTIONS)
            writer.parquet(f"{feed.waiting.path}/part_{chunk_id}/{file.name}.parquet")

        run_concurrently(
            spark,
            [
                partial(copy_file, chunk_id, file)
                for chunk_id, files in enumerate(chunks)
                for file in files
            ],
        )
        return feed

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the landing folder."""
        return read_landing_stream(self.landing.spark, self.landing.path, self.schema)


def replay(job: StreamJob, *feeds: ReplayFeed) -> None:
    """Move one chunk per feed into its landing folder at a time, running the job to completion after each round.

    This consumes the feeds and deletes their copies of the data.
    """
    for chunk_name in sorted(
        {name for feed in feeds for name in feed.waiting.names() if name[0] not in "._"}
    ):
        for feed in feeds:
            if chunk_name in feed.waiting.names():
                feed.waiting.hand_over(chunk_name, feed.landing)
        job.catch_up()
    for feed in feeds:
        feed.landing.discard()
