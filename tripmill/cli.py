"""Command-line interface for warehouse jobs. The Spark session is configured externally, e.g. by `spark-submit`."""

import json
import logging
import tomllib
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripmill.named_queries import named_queries
from tripmill.plans import maintenance, repairs
from tripmill.plans.backfill import backfill_column
from tripmill.plans.catch_up import catch_up
from tripmill.plans.promotion import compare_environments, promote
from tripmill.plans.run import STARTING_POINTS, RunRequest, Sources, run
from tripmill.plans.tables import RAW, STAGED
from tripmill.plans.user_tables import SqlTable, run_sql_table
from tripmill.sources.monthly import TAXI_TYPES
from tripmill.streaming.intake import file_intake
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.dictionary import describe_tables
from tripmill.warehouse.periods import GRAINS
from tripmill.windows import OPEN_ENDED_WINDOW, TimeWindow, as_datetime

# A command returns False to exit with a non-zero status.
Command = Callable[[Warehouse, Namespace], bool | None]

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if a check failed or a month is incomplete."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is not _query and options.warehouse is None:
        parser.error("this command needs --warehouse")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("tripmill").getOrCreate()
    if options.command is _query:
        _query(spark, options)
        return 0
    warehouse = Warehouse(spark, options.warehouse, options.environment, options.grain)
    return 1 if options.command(warehouse, options) is False else 0


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(named_queries()[options.name](spark, options.folder), options)


def _run(warehouse: Warehouse, options: Namespace) -> bool:
    """Run the load, staging, report and quality checks for one time window."""
    request = replace(
        _build_base_request(options),
        window=TimeWindow(
            options.start or OPEN_ENDED_WINDOW.start, options.end or datetime.now()
        ),
        start_from=options.start_from,
        downstream=not options.no_downstream,
        full_refresh=options.full_refresh,
        checks_only=options.checks_only,
    )
    result = run(warehouse, request, Sources(options.trips, options.lookup))
    for table, status in result.statuses.items():
        print(f"{status:8}{table}")
    print(
        f"{len(result.checks) - len(result.failed_checks)} of {len(result.checks)} checks passed"
    )
    return not result.failed_checks


def _catch_up(warehouse: Warehouse, options: Namespace) -> bool:
    """Run the pipeline once for each month that has not completed yet."""
    sources = Sources(options.trips, options.lookup)
    run_log = catch_up(
        warehouse,
        sources,
        options.first_month,
        options.last_month,
        _build_base_request(options),
    )
    _show(run_log.orderBy("window_start"))
    completed_months = {
        row.window_start for row in run_log.select("window_start").collect()
    }
    return completed_months.issuperset(
        TimeWindow(options.first_month, options.last_month).months()
    )


def _sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run a SQL query against the warehouse tables."""
    _write_or_show(
        warehouse.sql(options.text, dict(options.variables), _parse_window(options)),
        options,
    )


def _table(warehouse: Warehouse, options: Namespace) -> bool:
    """Refresh a user-defined table from its definition and run its checks."""
    table = SqlTable.from_settings(
        tomllib.loads(Path(options.definition).read_text("utf-8"))
    )
    results = run_sql_table(
        warehouse, table, _parse_window(options), dict(options.variables)
    )
    print(f"{sum(result.passed for result in results)} of {len(results)} checks passed")
    return all(result.passed for result in results)


def _describe(warehouse: Warehouse, options: Namespace) -> None:
    """List every column with its type, description, checks and missing values."""
    _write_or_show(describe_tables(warehouse), options)


def _counts(warehouse: Warehouse, options: Namespace) -> None:
    """Show the row count of every table."""
    _show(warehouse.row_counts())


def _refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the days affected by loads since the last refresh."""
    _show(
        repairs.refresh_stale_days(
            warehouse, _parse_window(options) or OPEN_ENDED_WINDOW
        ).orderBy("pickup_date")
    )


def _drain(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the days that have late-arriving rows in the rerun queue."""
    _show(
        repairs.drain_rerun_queue(
            warehouse, _parse_window(options) or OPEN_ENDED_WINDOW
        ).orderBy("pickup_date")
    )


def _retire(warehouse: Warehouse, options: Namespace) -> None:
    """Remove trips that are missing from the latest version of their source file."""
    _show(
        repairs.retire_withdrawn_trips(
            warehouse, _parse_window(options) or OPEN_ENDED_WINDOW
        ).filter("retired_trips > 0")
    )


def _promote(warehouse: Warehouse, options: Namespace) -> None:
    """Compare a source warehouse with this one and copy in the days that differ."""
    source = Warehouse(warehouse.spark, options.source, options.source_environment)
    daily_diff = (compare_environments if options.dry_run else promote)(
        source, warehouse, _parse_window(options) or OPEN_ENDED_WINDOW
    )
    _show(daily_diff.filter("target_only + source_only > 0").orderBy("pickup_date"))


def _backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Backfill a raw column across the full history of the staged table and the report."""
    backfill_column(warehouse, options.column)


def _roll_back(warehouse: Warehouse, options: Namespace) -> None:
    """Roll back one load in the raw table and the downstream layers."""
    _show(
        repairs.roll_back_load(
            warehouse, options.taxi_type, options.extracted_at
        ).orderBy("pickup_date")
    )


def _publish(warehouse: Warehouse, options: Namespace) -> bool:
    """Stage the days in a time window and publish those that pass their checks."""
    unpublished_days = repairs.publish_checked_days(
        warehouse, _parse_window(options) or OPEN_ENDED_WINDOW
    ).filter("NOT published")
    _show(unpublished_days.orderBy("pickup_date"))
    return unpublished_days.isEmpty()


def _adopt(warehouse: Warehouse, options: Namespace) -> None:
    """Initialize the raw table from existing Parquet files without copying them."""
    warehouse.table(RAW).adopt(*options.paths)


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    """Deduplicate raw rows that were reloaded by reruns."""
    maintenance.compact_raw(warehouse, _parse_window(options))


def _partition(warehouse: Warehouse, options: Namespace) -> None:
    """Repartition a stored table by day or by month."""
    maintenance.change_grain(warehouse, options.table, options.by)


def _export(warehouse: Warehouse, options: Namespace) -> None:
    """Export staged trips as compressed CSV with a manifest."""
    staged = warehouse.built(STAGED).read_window(
        _parse_window(options) or OPEN_ENDED_WINDOW
    )
    _show(maintenance.export_staged(staged, options.folder))


def _watch(warehouse: Warehouse, options: Namespace) -> None:
    """Append each monthly file in a landing folder to the raw table exactly once."""
    file_intake(warehouse, options.folder).start(options.every).awaitTermination()


def _build_base_request(options: Namespace) -> RunRequest:
    return RunRequest(
        taxi_types=options.taxi_types,
        stop_on_failed_checks=options.stop_on_failed_checks,
        check_window_only=options.check_window_only,
    )


def _parse_window(options: Namespace) -> TimeWindow | None:
    if options.start or options.end:
        return TimeWindow(
            options.start or OPEN_ENDED_WINDOW.start,
            options.end or OPEN_ENDED_WINDOW.end,
        )
    return None


def _parse_text_variable(pair: str) -> tuple[str, str]:
    name, text = pair.split("=", 1)
    return name, text


def _parse_json_variable(pair: str) -> tuple[str, object]:
    name, text = _parse_text_variable(pair)
    return name, json.loads(text)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tripmill", description="Build and maintain a warehouse of taxi trips."
    )
    parser.add_argument("--warehouse", help="the folder that holds the tables")
    parser.add_argument(
        "--environment",
        default="",
        help="a prefix for the catalog databases, such as dev",
    )
    parser.add_argument(
        "--grain",
        choices=GRAINS,
        default="month",
        help="how new tables are partitioned",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    window_args = ArgumentParser(add_help=False)
    window_args.add_argument("--start", type=as_datetime, help="the first pickup time")
    window_args.add_argument(
        "--end",
        type=as_datetime,
        help="the first pickup time left out; else none, or for a run now",
    )

    variable_args = ArgumentParser(add_help=False)
    variable_kwargs = {
        "dest": "variables",
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    variable_args.add_argument(
        "--parameter",
        type=_parse_text_variable,
        help="the text for a marker",
        **variable_kwargs,
    )
    variable_args.add_argument(
        "--var",
        type=_parse_json_variable,
        help="a JSON value for a marker, such as a list",
        **variable_kwargs,
    )

    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="a new folder for the whole result, as Parquet; else its start is shown",
    )

    load_args = ArgumentParser(add_help=False)
    load_args.add_argument("--trips", help="the folder of the monthly files")
    load_args.add_argument("--lookup", help="the CSV file of payment types")
    load_args.add_argument(
        "--taxi-types",
        nargs="+",
        default=TAXI_TYPES,
        help="the types whose files are loaded",
    )
    load_args.add_argument(
        "--stop-on-failed-checks",
        action="store_true",
        help="skip the tables after a failure",
    )
    load_args.add_argument(
        "--check-window-only",
        action="store_true",
        help="check the window, not whole tables",
    )

    run_parser = add_command("run", _run, window_args, load_args)
    run_parser.add_argument(
        "--start-from",
        choices=STARTING_POINTS,
        default="sources",
        help="the first layer to build",
    )
    run_parser.add_argument(
        "--no-downstream", action="store_true", help="build that layer alone"
    )
    run_parser.add_argument(
        "--full-refresh", action="store_true", help="rebuild the tables from scratch"
    )
    run_parser.add_argument(
        "--checks-only",
        action="store_true",
        help="check the stored tables and write nothing",
    )

    catch_up_parser = add_command("catch-up", _catch_up, load_args)
    catch_up_parser.add_argument(
        "first_month", type=as_datetime, help="any date in the first month"
    )
    catch_up_parser.add_argument(
        "last_month", type=as_datetime, help="any date in the last month"
    )

    add_command("sql", _sql, window_args, variable_args, output_args).add_argument(
        "text", help="SQL with :name markers"
    )
    add_command("table", _table, window_args, variable_args).add_argument(
        "definition", help="the table's TOML file"
    )

    promote_parser = add_command("promote", _promote, window_args)
    promote_parser.add_argument("source", help="the folder of the other warehouse")
    promote_parser.add_argument(
        "--source-environment",
        default="dev",
        help="the prefix of its catalog databases",
    )
    promote_parser.add_argument(
        "--dry-run",
        action="store_true",
        help="list the differing days and copy nothing",
    )

    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument("folder", help="the landing folder")
    watch_parser.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )

    roll_back_parser = add_command("roll-back", _roll_back)
    roll_back_parser.add_argument("taxi_type", help="the taxi type of the load")
    roll_back_parser.add_argument(
        "extracted_at", type=as_datetime, help="its load time, to the microsecond"
    )

    partition_parser = add_command("partition", _partition)
    partition_parser.add_argument("table", help="its name, such as staging.trips")
    partition_parser.add_argument(
        "--by", choices=GRAINS, required=True, help="the new grain"
    )

    queries = named_queries()
    query_parser = add_command("query", _query, output_args)
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:30}{query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in queries.items()
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument("folder", help="the folder of the input tables")

    add_command("adopt", _adopt).add_argument(
        "paths", nargs="+", help="Parquet files or folders with raw trips"
    )
    add_command("counts", _counts)
    add_command("describe", _describe, output_args)
    add_command("refresh", _refresh, window_args)
    add_command("drain", _drain, window_args)
    add_command("retire", _retire, window_args)
    add_command("backfill", _backfill).add_argument(
        "column", help="a column of the raw table that staging drops"
    )
    add_command("publish", _publish, window_args)
    add_command("compact", _compact, window_args)
    add_command("export", _export, window_args).add_argument(
        "folder", help="a new folder, or that of an earlier export"
    )
    return parser
