"""Tests for input split sizing, which limits how much data each task sorts."""

from contextlib import ExitStack

import pyarrow.parquet as pq
import pytest

from tests.build import count_rows, raw, trip
from tripmill import Warehouse
from tripmill.plans.tables import RAW
from tripmill.runtime import (
    SORTED_BYTES_PER_TASK,
    MAX_PARTITION_BYTES_KEY,
    clone_session,
    small_splits,
)
from tripmill.warehouse.writers import truncate_insert, write_append


@pytest.mark.parametrize(
    "own, inside",
    [(None, SORTED_BYTES_PER_TASK), ("1g", SORTED_BYTES_PER_TASK), ("1m", 2**20)],
)
def test_split_size_is_capped_until_last_context_exits(spark, own, inside):
    session = clone_session(spark, {MAX_PARTITION_BYTES_KEY: own} if own else {})
    with ExitStack() as stack:
        with small_splits(session):
            stack.enter_context(small_splits(session))
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == str(inside)
    assert session.conf.get(MAX_PARTITION_BYTES_KEY, None) == own


def take_in(rows, table):
    table.adopt(*rows.inputFiles())
    table.take_in_adopted()


@pytest.mark.parametrize("write", [take_in, write_append, truncate_insert])
def test_rows_per_write_task_stay_bounded_as_input_grows(spark, tmp_path, write):
    # Each tiny file counts as 8 MB when Spark packs files into partitions, and idle cores must not cause extra splits.
    session = clone_session(
        spark,
        {
            "spark.sql.files.openCostInBytes": "8m",
            "spark.sql.files.minPartitionNum": "1",
        },
    )

    def measure_max_rows_per_task(num_files):
        trips_df = raw(
            session, [trip("2023-01-05", minutes) for minutes in range(num_files)]
        )
        trips_df.write.option("maxRecordsPerFile", 1).parquet(
            input_dir := str(tmp_path / str(num_files))
        )
        table = Warehouse.scratch(session).table(RAW)
        write(session.read.parquet(input_dir), table)
        assert count_rows(table.read()) == count_rows(trips_df)
        return max(
            pq.read_metadata(file).num_rows for file in table.read().inputFiles()
        )

    assert measure_max_rows_per_task(4) == measure_max_rows_per_task(16) == 4
    assert session.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
