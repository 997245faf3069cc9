"""Tests for user-defined tables: SQL, keys, logged checks and data dictionary entries."""

import tomllib
from dataclasses import replace

import pytest

from tests.build import NAN, count_rows, create_df, staged, trip, values
from tests.compare import run_sql
from tripmill import TimeWindow, Warehouse, cli
from tripmill.plans import queries, sql
from tripmill.plans.checking import CHECK_LOG
from tripmill.plans.tables import CORE_TABLES, STAGED
from tripmill.plans.user_tables import SqlTable, run_sql_table
from tripmill.schemas import OPTIONAL_SCHEMA
from tripmill.warehouse.dictionary import describe_tables
from tripmill.warehouse.table import BatchRefused
from tripmill.warehouse.writers import create_replace, merge_upsert, write_append

DEFINITION = '''
name = "reports.tips"
strategy = "merge"
time_column = "day"
primary_key = ["day", "taxi_type"]
sql = """
    SELECT taxi_type, date(pickup_datetime) AS day, sum(tip_amount) * :rate AS tips, 1 AS undeclared
    FROM staging.trips
    WHERE pickup_datetime >= :start AND pickup_datetime < :end AND array_contains(:taxi_types, taxi_type)
    GROUP BY ALL
"""
variables = { taxi_types = ["yellow", "green"], rate = 1 }
checks = [{ name = "few_rows", sql = "SELECT int(count(*) > 2) FROM reports.tips" }]

[columns]
day = { type = "date", description = "The day of the pickups.", checks = ["not_null"] }
taxi_type = { type = "string", accepted_values = ["yellow", "green", "o'range"] }
tips = { type = "double", checks = ["unique", "positive"] }
'''
JANUARY = TimeWindow.month("2023-01-01")


@pytest.fixture
def defined(spark):
    return SqlTable.from_settings(tomllib.loads(DEFINITION))


@pytest.fixture
def filled(spark, warehouse):
    trips = [
        trip("2023-01-05", tip_amount=1.0),
        trip("2023-01-05 09:00", tip_amount=2.0, taxi_type="green"),
    ]
    create_replace(
        staged(spark, [*trips, trip("2023-02-05", tip_amount=3.0)]),
        warehouse.table(STAGED),
    )
    return warehouse


def tips(warehouse):
    return values(warehouse.table("reports.tips").read(), "tips")


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        ("merge", [2, 3, 10]),
        ("append", [1, 2, 3, 10]),
        ("create_replace", [10]),
        ("truncate_insert", [10]),
        ("delete_insert", [3, 10]),
        ("time_window", [3, 10]),
    ],
)
def test_second_run_uses_declared_write_strategy(filled, defined, strategy, expected):
    table = replace(defined, strategy=strategy, spec=replace(defined.spec, checks=()))
    run_sql_table(filled, table, TimeWindow.of("2023-01-01", "2023-03-01"))
    run_sql_table(filled, table, JANUARY, {"taxi_types": ["yellow"], "rate": 10})
    assert (
        tips(filled) == expected
        and filled.table(table.spec).read().schema == table.spec.schema
    )


def test_schema_or_primary_key_violation_leaves_table_unchanged(filled, defined):
    run_sql_table(filled, defined, JANUARY)
    missing_column_sql = defined.sql.replace("AS tips", "AS other")
    wrong_type_sql = defined.sql.replace("date(pickup", "(pickup")
    for invalid_sql in (
        missing_column_sql,
        wrong_type_sql,
        f"({defined.sql}) UNION ALL ({defined.sql})",
    ):
        with pytest.raises(BatchRefused):
            run_sql_table(
                filled, replace(defined, sql=invalid_sql), JANUARY, {"rate": 10}
            )
    assert tips(filled) == [1, 2]


def test_cli_runs_table_definition_and_logs_checks(filled, tmp_path):
    (tmp_path / "tips.toml").write_text(DEFINITION)
    command = [
        "--warehouse",
        filled.root.path,
        "--environment",
        filled.environment,
        "table",
        f"{tmp_path}/tips.toml",
    ]
    assert (
        cli.main(
            [
                *command,
                "--start",
                "2023-01-01",
                "--var",
                'taxi_types=["yellow"]',
                "--var",
                "rate=2",
            ]
        )
        == 0
    )
    assert cli.main([*command, "--start", "2023-01-01", "--end", "2023-02-01"]) == 1
    log_df = filled.table(CHECK_LOG).read()
    assert tips(filled) == [1, 2, 6] and log_df.count() == 10
    assert count_rows(log_df.where("NOT passed"), "table_name", "check_name") == {
        ("reports.tips", "few_rows"): 1
    }


def test_primary_key_checks_and_descriptions_persist_across_sessions(
    spark, filled, defined
):
    run_sql_table(filled, defined, JANUARY)
    reopened = Warehouse(spark, filled.root.path, f"{filled.environment}_anew")
    merge_upsert(
        reopened.table("reports.tips").read().replace(2.0, NAN),
        reopened.table("reports.tips"),
    )
    write_append(create_df(spark, "note string", []), reopened.table("reports.empty"))

    assert (
        reopened.definition("reports.tips") == defined.spec
        and reopened.definition(STAGED.name) == STAGED
    )
    assert set(
        count_rows(describe_tables(reopened).where("table_name LIKE 'reports.%'"))
    ) == {
        (
            "reports.tips",
            "day",
            "date",
            True,
            "The day of the pickups.",
            True,
            "not_null",
            0,
        ),
        ("reports.tips", "taxi_type", "string", True, None, True, "accepted_values", 0),
        ("reports.tips", "tips", "double", True, None, False, "positive,unique", 1),
        ("reports.empty", "note", "string", False, None, False, None, 0),
    }


def test_data_dictionary_describes_core_tables(spark, tables):
    entries = {
        row[:2]: row for row in queries.describe_stored_tables(spark, tables).collect()
    }
    assert (
        len(entries) == 20 + 2 + 17 + 11
        and sum(row.primary_key for row in entries.values()) == 1 + 5 + 3
    )
    assert {
        row.column_name
        for row in entries.values()
        if not (row.declared and row.description)
    } == {*OPTIONAL_SCHEMA.names}

    check_names_expr = "string_agg(check_name, ',' ORDER BY check_name)"
    checks = run_sql(
        f"SELECT table_name, column_name, {check_names_expr} FROM ({sql.RUN_DECLARED_CHECKS}) GROUP BY ALL",
        tables,
    )
    actual = {
        (*key, row.check_names) for key, row in entries.items() if row.check_names
    }
    assert actual == {tuple(row.values()) for row in checks.to_pylist()}
    for spec, source in zip(
        CORE_TABLES, ("payment_lookup", "raw_trips", sql.STAGED, sql.REPORT)
    ):
        missing_counts = (
            run_sql(f"FROM {source}", tables).to_pandas().isna().sum().to_dict()
        )
        assert {
            column: entries[spec.name, column].missing_count
            for column in missing_counts
        } == missing_counts
