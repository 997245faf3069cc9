"""Spark session utilities for materializing results, cloning sessions and running concurrent jobs."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.folders import (
    Folder,
    TempFolder,
    create_scratch_folder,
    get_checkpoint_folder,
)

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8
BYTES_PER_TASK = 64 * 2**20

# Row groups cannot be split across tasks, and a default-sized row group holds five million trips.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": "250000"}

# Sorting trips takes about ten times their on-disk size in memory.
SORTED_BYTES_PER_TASK = 32 * 2**20
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Maps each session to its number of active `small_splits` contexts and its original split size setting.
_split_size_overrides: dict[SparkSession, tuple[int, str | None]] = {}
_SPLIT_SIZE_LOCK = Lock()


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write `rows` to shared scratch storage and read them back.

    This truncates the lineage, tolerates executor loss and gives the planner accurate size statistics.
    """
    return write_and_read(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def snapshot(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the context, reading them back with `spark` if given."""
    folder = TempFolder(get_checkpoint_folder(spark or rows.sparkSession), "snapshot")
    try:
        yield write_and_read(rows, folder)
    finally:
        folder.discard()


def write_and_read(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write `rows` as Parquet to a new or empty folder and read them back."""
    rows.write.options(**PARQUET_OPTIONS).mode("append").parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the input files of `rows`. Inputs of unknown size are treated as very large."""
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition `rows` if the input is too small to use all cores. Use before steps far costlier than a shuffle."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if estimate_input_bytes(rows) < parallelism * BYTES_PER_TASK
        else rows
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size for jobs and streams started in this context so each task can sort in memory.

    A smaller session setting is preserved. Contexts may overlap; the last to exit restores the original value.
    """
    with _SPLIT_SIZE_LOCK:
        ref_count, original_value = _split_size_overrides.get(spark) or (
            0,
            spark.conf.get(MAX_PARTITION_BYTES_KEY, None),
        )
        spark.conf.set(
            MAX_PARTITION_BYTES_KEY,
            min(spark._jconf.filesMaxPartitionBytes(), SORTED_BYTES_PER_TASK),
        )
        _split_size_overrides[spark] = (ref_count + 1, original_value)
    try:
        yield
    finally:
        with _SPLIT_SIZE_LOCK:
            ref_count, _ = _split_size_overrides.pop(spark)
            if ref_count > 1:
                _split_size_overrides[spark] = (ref_count - 1, original_value)
            elif original_value is None:
                spark.conf.unset(MAX_PARTITION_BYTES_KEY)
            else:
                spark.conf.set(MAX_PARTITION_BYTES_KEY, original_value)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few metadata rows, using Arrow to avoid a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the catalog and config of `spark` plus `overrides`, leaving `spark` unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value and (
            key in overrides or session.conf.isModifiable(key)
        ):
            session.conf.set(key, value)
    return session


@contextmanager
def background(
    spark: SparkSession, workers: int = 1
) -> Iterator[Callable[..., Future]]:
    """Yield `submit(job, *args)`, which runs Spark jobs in background threads. Wait for all jobs on exit."""
    with ThreadPoolExecutor(workers) as pool:
        yield lambda job, *args: pool.submit(
            inheritable_thread_target(spark)(job), *args
        )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with background(spark, MAX_CONCURRENT_JOBS) as submit:
        futures = [submit(job) for job in jobs]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
