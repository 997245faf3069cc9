import random
import uuid
from datetime import date, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.build import at, count_rows, create_df, values
from tripmill import TimeWindow, Warehouse
from tripmill.folders import Folder
from tripmill.plans.drills import run_until
from tripmill.warehouse import writers
from tripmill.warehouse.spec import TableSpec
from tripmill.warehouse.table import BatchRefused

EVENTS = TableSpec("layer.events", "time")
EXISTING_ROWS = [
    (1, "2023-01-01", "a"),
    (2, "2023-01-02", "b"),
    (3, "2023-01-02", "c"),
    (4, "2023-01-03 12:00", "d"),
    (6, "2023-02-01", "e"),
    (None, None, "f"),
]
BATCH = [(2, "2023-01-02", "B"), (5, "2023-01-02", "N")]


def events(spark, rows):
    return create_df(
        spark,
        "id bigint, time timestamp_ntz, name string",
        [(n, t and at(t), v) for n, t, v in rows],
    )


def names(table):
    return "".join(values(table.read(), "name"))


def make_window_writer(start, end, write=writers.replace_time_window):
    return partial(write, window=TimeWindow.of(start, end))


def data_files(table, partition="*"):
    return set(Path(urlparse(table.folder.path).path).glob(f"{partition}/*.parquet"))


def reopened(warehouse, **options):
    """Reopen the warehouse directory under a new catalog name to simulate a process restart."""
    return Warehouse(
        warehouse.spark, warehouse.root.path, f"again_{uuid.uuid4().hex}", **options
    )


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(EVENTS)
    writers.write_append(events(spark, EXISTING_ROWS), table)
    return table


@pytest.mark.parametrize(
    ("write", "batch", "expected"),
    [
        pytest.param(writers.create_replace, BATCH, "BN", id="create_replace"),
        pytest.param(writers.truncate_insert, BATCH, "BN", id="truncate_insert"),
        pytest.param(
            make_window_writer("2023-01-02", "2023-01-03 12:00"),
            BATCH,
            "BNadef",
            id="time window",
        ),
        pytest.param(
            make_window_writer(
                "2023-01-02 06:00", "2023-01-03 01:00", writers.replace_date_window
            ),
            BATCH,
            "BNaef",
            id="dates",
        ),
        pytest.param(
            make_window_writer("2023-01-01", "2023-02-01"),
            BATCH,
            "BNef",
            id="whole month",
        ),
        pytest.param(
            make_window_writer("2023-02-01", "2023-03-01"),
            [],
            "abcdf",
            id="emptied month",
        ),
        pytest.param(
            partial(writers.replace_days, days=[date(2023, 1, 2), date(2023, 2, 1)]),
            BATCH,
            "BNadf",
            id="days",
        ),
        pytest.param(
            partial(writers.delete_insert, key=["time"]),
            [*BATCH, (9, None, "X")],
            "BNXade",
            id="delete",
        ),
        pytest.param(
            partial(writers.delete_insert, key=["time"]),
            [],
            "abcdef",
            id="delete nothing",
        ),
        pytest.param(
            partial(writers.merge_upsert, primary_key=["id"]),
            [*BATCH, (6, "2023-03-01", "E"), (None, "2023-03-01", "F")],
            "BEFNacd",
            id="merge that moves rows between partitions",
        ),
    ],
)
def test_write_is_idempotent(spark, warehouse, table, write, batch, expected):
    for _ in range(2):
        write(events(spark, batch), table)
        assert names(table) == expected
    assert names(reopened(warehouse).table(EVENTS)) == expected


def test_append_evolves_schema_without_rewriting_files(spark, warehouse, table):
    files_before = data_files(table)
    writers.write_append(
        events(spark, BATCH).selectExpr("name", "1.5D AS fee", "time"), table
    )
    assert files_before < data_files(table)
    for stored_table in (table, reopened(warehouse).table(EVENTS)):
        assert stored_table.read().columns == ["id", "time", "name", "fee"]
        assert {(1, "a", None), (None, "B", 1.5)} < set(
            count_rows(stored_table.read(), "id", "name", "fee")
        )


def test_upsert_rewrites_only_matched_partitions(spark, table):
    february_files = data_files(table, "part_month=2023-02-01")
    writers.merge_upsert(events(spark, [*BATCH, (7, "2023-02-02", "G")]), table, ["id"])
    assert february_files < data_files(table) and names(table) == "BGNacdef"


def test_truncate_preserves_schema_and_replace_overwrites_it(spark, warehouse, table):
    schema = table.schema
    writers.truncate_insert(
        events(spark, []).selectExpr("name", "time", "int(id)"), table
    )
    assert table.read().isEmpty() and table.schema == schema

    table_without_spec = warehouse.table(EVENTS.name)
    writers.create_replace(
        create_df(spark, "total double", [(1.0,)]), table_without_spec
    )
    assert [row.asDict() for row in table_without_spec.read().collect()] == [
        {"total": 1.0}
    ]


@pytest.mark.parametrize(
    ("write", "batch"),
    [
        pytest.param(
            make_window_writer("2023-01-01", "2023-02-01"),
            [(7, "2023-02-01", "X")],
            id="at the end of a month",
        ),
        pytest.param(
            make_window_writer("2023-01-02", "2023-01-03"),
            [(7, None, "X")],
            id="without a time",
        ),
        pytest.param(
            partial(writers.merge_upsert, primary_key=["id"]),
            [(None, "2023-01-01", "X"), (None, "2023-03-01", "Y")],
            id="repeated key",
        ),
    ],
)
def test_rejected_batch_leaves_table_unchanged(spark, table, write, batch):
    with pytest.raises(BatchRefused):
        write(events(spark, BATCH + batch), table)
    assert names(table) == "abcdef"


def test_merge_by_precedence_ignores_arrival_order(spark, table):
    merge = partial(
        writers.merge_by_precedence, table=table, key=["time", "id"], order_by=["name"]
    )
    files_before = data_files(table)
    merge(events(spark, [(1, "2023-01-01", "a"), (2, "2023-01-02", "z")]))
    assert data_files(table) == files_before
    merge(
        events(
            spark,
            [*BATCH, (2, "2023-01-02", "C"), (None, None, "F"), (7, "2023-02-02", "G")],
        )
    )
    assert names(table) == "BFGNacde"


def test_rewrite_recovers_deleted_partition_without_catalog_state(
    spark, warehouse, table
):
    def crash_during_swap(name, event):
        if event == "prepared":
            for file in data_files(table, "part_month=2023-01-01"):
                file.unlink()
            raise InterruptedError

    failing_table = reopened(warehouse, on_write=crash_during_swap).table(EVENTS)
    with pytest.raises(InterruptedError):
        make_window_writer("2023-01-02", "2023-03-01")(
            events(spark, BATCH), failing_table
        )

    reopened_table = reopened(warehouse).table(EVENTS)
    for name in "XY":
        writers.write_append(events(spark, [(8, "2023-01-05", name)]), reopened_table)
    assert names(reopened_table) == "BNXYaf"


@pytest.mark.parametrize("moved_files", [0, 1])
@pytest.mark.parametrize(
    ("write", "expected"),
    [
        pytest.param(
            make_window_writer("2023-01-02", "2023-03-01"),
            "BGNaf",
            id="some partitions",
        ),
        pytest.param(writers.create_replace, "BGN", id="whole table"),
    ],
)
def test_recovery_completes_rewrite_interrupted_between_file_moves(
    spark, warehouse, table, monkeypatch, write, expected, moved_files
):
    original_move = Folder._move
    allowed_moves = iter(range(moved_files))

    def move_or_fail(folder, name, target):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(folder, name, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "_move", move_or_fail)
        write(events(spark, [*BATCH, (7, "2023-02-02", "G")]), table)

    reopened_warehouse = reopened(warehouse)
    reopened_warehouse.recover([EVENTS, EVENTS])
    assert names(reopened_warehouse.table(EVENTS)) == expected


def test_bulk_merge_matches_sort_based_deduplication(spark, table, tmp_path):
    rng = random.Random(1)
    days = ["2023-01-01", "2023-01-02", "2023-03-01", None]
    batch = [
        (rng.randrange(3000), rng.choice(days), rng.randbytes(20).hex())
        for _ in range(10_000)
    ]
    events(spark, batch).write.parquet(str(tmp_path / "batch"))
    expected = {
        (n, time and at(time)): name
        for n, time, name in sorted(EXISTING_ROWS + batch, key=lambda row: row[2])[::-1]
    }

    february_files = data_files(table, "part_month=2023-02-01")
    for _ in range(2):
        writers.merge_by_precedence(
            spark.read.parquet(str(tmp_path / "batch")), table, ["time", "id"], ["name"]
        )
        assert count_rows(table.read()) == {
            (*key, name): 1 for key, name in expected.items()
        }
    assert february_files < data_files(table)


@pytest.mark.parametrize(
    ("write", "expected"),
    [
        pytest.param(
            make_window_writer("2023-01-02", "2023-01-03"), "BNXadef", id="time window"
        ),
        pytest.param(writers.create_replace, "BN", id="create_replace"),
        pytest.param(
            lambda df, table: writers.delete_where(table, col("id") > 2),
            "abf",
            id="delete",
        ),
    ],
)
def test_adopted_files_are_queryable_and_never_modified(
    spark, warehouse, tmp_path, write, expected
):
    events(spark, EXISTING_ROWS).write.parquet(str(tmp_path / "old"))
    warehouse.table(EVENTS).adopt(str(tmp_path / "old"))
    reopened_warehouse = reopened(warehouse)
    table = reopened_warehouse.table(EVENTS)
    assert names(table) == "abcdef" and not data_files(table)

    writers.write_append(
        events(spark, [(8, "2023-02-05", "X")]).withColumn("fee", lit(1.5)), table
    )
    assert count_rows(table.read([date(2023, 2, 1)]), "name", "fee") == {
        ("e", None): 1,
        ("X", 1.5): 1,
    }
    assert reopened_warehouse.sql("SELECT * FROM layer_events").count() == 7

    write(events(spark, BATCH), table)
    assert names(table) == names(reopened(warehouse).table(EVENTS)) == expected
    assert count_rows(spark.read.parquet(str(tmp_path / "old"))) == count_rows(
        events(spark, EXISTING_ROWS)
    )


def test_overwriting_adopted_table_from_itself_does_not_duplicate_rows(
    spark, warehouse, tmp_path
):
    events(spark, EXISTING_ROWS).write.parquet(str(tmp_path / "old"))
    table = warehouse.table(EVENTS)
    january = TimeWindow.month("2023-01-01")
    table.adopt(str(tmp_path / "old"))
    writers.replace_time_window(
        table.read().filter(january.contains("time")).replace("a", "A"), table, january
    )
    assert names(table) == "Abcdef"


def test_adopt_rejects_overlapping_path_and_schema_mismatch(spark, warehouse, tmp_path):
    table = warehouse.table(TableSpec(EVENTS.name, "time", events(spark, []).schema))
    with pytest.raises(ValueError, match="apart"):
        table.adopt(warehouse.root.path)
    events(spark, EXISTING_ROWS).selectExpr("id", "date(time)", "name").write.parquet(
        str(tmp_path / "old")
    )
    with pytest.raises(ValueError, match="time TIMESTAMP_NTZ"):
        table.adopt(str(tmp_path / "old"))
    assert not table.exists()


def test_optimized_write_produces_one_file_per_small_partition(spark):
    table = Warehouse.scratch(spark, grain="day").table(EVENTS)
    writers.write_append(events(spark, EXISTING_ROWS * 20).repartition(6), table)
    assert len(data_files(table)) == len(table.periods()) == 5


@pytest.mark.parametrize(
    "spec", [EVENTS, EVENTS.name], ids=["partitioned", "unpartitioned"]
)
def test_compaction_preserves_all_rows(spark, warehouse, spec):
    table = warehouse.table(spec)
    df = events(spark, EXISTING_ROWS * 20)
    writers.write_append(df.repartition(6), table)
    writers.compact_small_files(table, most_files=6)
    assert set(map(len, table.files().values())) == {6}
    writers.compact_small_files(table, most_files=5)
    assert (
        count_rows(table.read()) == count_rows(df)
        and max(map(len, table.files().values())) <= 2
    )


def test_table_keeps_original_partition_grain(spark):
    warehouse = Warehouse.scratch(spark, grain="day")
    writers.write_append(events(spark, EXISTING_ROWS), warehouse.table(EVENTS))
    table = reopened(warehouse, grain="month").table(EVENTS)
    first_day_files = data_files(table, "part_day=2023-01-01")
    make_window_writer("2023-01-02", "2023-01-03")(events(spark, BATCH), table)
    assert (
        names(table) == "BNadef"
        and first_day_files
        and first_day_files < data_files(table)
    )


def test_empty_table_keeps_schema_and_partition_grain_after_restart(spark):
    warehouse = Warehouse.scratch(spark, grain="day")
    empty_df = events(spark, [])
    writers.write_append(empty_df, warehouse.table(EVENTS))
    table = reopened(warehouse).table(EVENTS.name)
    assert table.read().schema == empty_df.schema and table.grain.column == "part_day"


def test_sql_parameters_are_bound_as_literals(spark, warehouse, table):
    query = "SELECT name FROM layer_events WHERE time >= :start AND array_contains(:names, name)"
    parameters = {
        "start": at("2023-01-02"),
        "names": ["a", "b", "c') OR true --", "\\'"],
    }
    assert values(warehouse.sql(query, parameters), "name") == ["b"]
    assert not spark.catalog.tableExists("layer_events")


def test_sql_with_time_window_prunes_partitions(warehouse, table):
    df = warehouse.sql(
        "SELECT * FROM layer_events WHERE time >= :start",
        window=TimeWindow.month("2023-02-01"),
    )
    assert (
        count_rows(df) == {(6, at("2023-02-01"), "e"): 1}
        and df.inputFiles() == table.files()[date(2023, 2, 1)]
    )


def test_warehouse_roots_cannot_share_an_environment(spark, warehouse, table, tmp_path):
    with pytest.raises(ValueError, match="another environment"):
        Warehouse(spark, str(tmp_path), warehouse.environment).table(EVENTS)


def test_rejects_batch_requiring_lossy_cast(spark, warehouse, table):
    fractional_ids_df = events(spark, BATCH).withColumn("id", col("id") / 2)
    with pytest.raises(BatchRefused, match="id DOUBLE"):
        writers.truncate_insert(fractional_ids_df, table)
    for spec in (TableSpec(EVENTS.name, "time", table.schema), EVENTS.name):
        with pytest.raises(BatchRefused, match="id DOUBLE"):
            writers.write_append(fractional_ids_df, warehouse.table(spec))
    writers.write_append(fractional_ids_df, table)
    assert values(table.read(), "id") == [1, 1, 2, 2.5, 3, 4, 6, None]


def test_read_window_skips_adopted_files_outside_window(spark, warehouse, tmp_path):
    rows_by_folder = {
        "january 2023": EXISTING_ROWS[:3],
        "mixed": EXISTING_ROWS[3:5],
        "undated": EXISTING_ROWS[5:],
    }
    for name, rows in rows_by_folder.items():
        events(spark, rows).write.parquet(str(tmp_path / name))
    warehouse.table(EVENTS).adopt(*(str(tmp_path / name) for name in rows_by_folder))
    table = reopened(warehouse).table(EVENTS)
    for month, expected_names, file_count in (
        ("2023-01-01", "abcd", 2),
        ("2023-02-01", "e", 1),
        ("2023-03-01", "", 0),
    ):
        rows = table.read_window(TimeWindow.month(month))
        assert ("".join(values(rows, "name")), len(rows.inputFiles())) == (
            expected_names,
            file_count,
        )
    assert values(table.read([None]), "name") == ["f"]


def daily_events(spark, days, name):
    return events(
        spark, [(n, at("2023-01-01") + timedelta(days=n), name) for n in range(days)]
    )


def test_upsert_job_count_does_not_grow_with_partition_count(spark):
    table = Warehouse.scratch(spark, grain="day").table(EVENTS)
    job_counts = []
    writers.write_append(daily_events(spark, 50, "a"), table)
    # Avoid parallel partition discovery, whose listing jobs would inflate the merge's job count.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", 100)
    try:
        for days, name in ((47, "b"), (2, "c")):
            spark.sparkContext.setJobGroup(job_group := uuid.uuid4().hex, "merge")
            writers.merge_upsert(daily_events(spark, days, name), table, ["id"])
            job_counts.append(
                len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
            )
    finally:
        spark.conf.unset("spark.sql.sources.parallelPartitionDiscovery.threshold")
    assert job_counts[0] <= job_counts[1] and names(table) == "aaa" + "b" * 45 + "cc"


@pytest.mark.parametrize("event", ["prepared", "cleared", "replaced"])
def test_recovery_completes_interrupted_multi_partition_rewrite(
    spark, warehouse, event
):
    rows = [(n, f"2023-{n % 6 + 1:02d}-01" if n % 7 else None, "a") for n in range(200)]
    writers.write_append(events(spark, rows).repartition(3), warehouse.table(EVENTS))

    def delete_rows(failing_warehouse):
        writers.delete_where(
            failing_warehouse.table(EVENTS),
            expr("id < 100 AND id % 6 != 0 OR month(time) = 2"),
        )

    assert run_until(warehouse, delete_rows, EVENTS, event)
    reopened_table = reopened(warehouse).table(EVENTS)
    reopened_table.recover()
    expected_rows = [
        row
        for row in rows
        if (row[0] >= 100 or row[0] % 6 == 0) and row[1] != "2023-02-01"
    ]
    assert count_rows(reopened_table.read()) == count_rows(events(spark, expected_rows))


def test_qualified_name_resolves_to_full_table_in_current_warehouse(
    spark, warehouse, tmp_path
):
    default_warehouse = Warehouse(spark, str(tmp_path / "default"))
    for name in (EVENTS.name, "layer.elsewhere"):
        writers.write_append(events(spark, BATCH), default_warehouse.table(name))
    events(spark, EXISTING_ROWS).write.parquet(str(tmp_path / "old"))
    warehouse.table(EVENTS).adopt(str(tmp_path / "old"))
    writers.write_append(
        events(spark, EXISTING_ROWS[:1]), warehouse.table("other.events")
    )
    query = """WITH events AS (SELECT 1) -- it's not layer.elsewhere
        SELECT count(events.name), count(layer.events.id), count(o.id), 'layer.events'
        FROM `Layer` . events LEFT JOIN other.events o ON o.id = events.id"""
    try:
        assert tuple(warehouse.sql(query).first()) == (6, 5, 1, "layer.events")
        assert count_rows(
            default_warehouse.sql("SELECT * FROM layer.events")
        ) == count_rows(events(spark, BATCH))
        with pytest.raises(LookupError, match="another warehouse"):
            warehouse.sql("SELECT * FROM layer.elsewhere")
    finally:
        spark.sql("DROP DATABASE layer CASCADE")
