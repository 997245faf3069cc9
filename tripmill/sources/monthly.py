"""Read monthly Parquet files, one per taxi type, with schema drift in column names, order and types."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, lit
from pyspark.sql.types import IntegerType, StructType

from tripmill.folders import Folder
from tripmill.functions.keys import quoted
from tripmill.functions.times import timestamp_ntz_literal
from tripmill.operators.columns import (
    conform_schema,
    merge_schemas,
    rename_columns,
    union_by_name,
)
from tripmill.runtime import run_concurrently, create_small_dataframe, clone_session
from tripmill.schemas import (
    DECLARED_SCHEMA,
    OPTIONAL_SCHEMA,
    RAW_SCHEMA,
    STRING,
    schema_of,
)
from tripmill.sources.naming import raw_name
from tripmill.windows import TimeWindow

log = logging.getLogger(__name__)

TAXI_TYPES = ("yellow", "green")

# Year and month may be separated by a hyphen or an underscore. The "file" may be a directory of part files.
FILE_NAME_PATTERN = re.compile(
    r"(?P<type>[^/]+)_tripdata_(?P<year>\d{4})[-_](?P<month>0[1-9]|1[0-2])\.parquet"
)

LOADED = "loaded"
MISSING = "missing"
UNREADABLE = "unreadable"

# Spark error conditions that indicate a bad input file rather than a cluster failure.
FILE_READ_ERRORS = (
    "FAILED_READ_FILE",
    "UNABLE_TO_INFER_SCHEMA",
    "PARQUET_TYPE_",
    "PATH_NOT_FOUND",
)

CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}


class NoReadableFilesError(ValueError):
    """None of the requested files could be read."""


@dataclass(frozen=True)
class MonthlyFile:
    """A requested trip file, with its paths if it exists and its schema if it is readable."""

    taxi_type: str
    month: date
    paths: tuple[str, ...] = ()
    schema: StructType | None = None

    @classmethod
    def named_in(cls, path: str) -> MonthlyFile | None:
        """Parse the path of a trip file or one of its part files. Return None for any other path."""
        matches = filter(
            None, map(FILE_NAME_PATTERN.fullmatch, reversed(path.split("/")))
        )
        match = next(matches, None)
        return match and cls(
            match["type"], date(int(match["year"]), int(match["month"]), 1)
        )

    @property
    def name(self) -> str:
        """The file name without directory or extension."""
        return f"{self.taxi_type}_tripdata_{self.month:%Y_%m}"

    def load_order(self) -> tuple:
        """Return the sort key: month, then taxi type in `TAXI_TYPES` order, with other types last."""
        rank = (
            TAXI_TYPES.index(self.taxi_type)
            if self.taxi_type in TAXI_TYPES
            else len(TAXI_TYPES)
        )
        return self.month, rank, self.taxi_type

    @property
    def status(self) -> str:
        """The load status: loaded, missing or unreadable."""
        if not self.paths:
            return MISSING
        return UNREADABLE if self.schema is None else LOADED


def is_file_read_error(error: Exception) -> bool:
    """Return whether a Spark job failed because an input file could not be read."""
    return isinstance(error, PySparkException | Py4JJavaError) and any(
        code in str(error) for code in FILE_READ_ERRORS
    )


def list_published_files(spark: SparkSession, folder: str) -> list[MonthlyFile]:
    """List the trip files in `folder` by month and taxi type, using one directory listing and opening no files."""
    source = Folder(spark, folder)
    path_by_file = {
        MonthlyFile.named_in(name): f"{source.path}/{name}" for name in source.names()
    }
    files = [
        replace(file, paths=(path,)) for file, path in path_by_file.items() if file
    ]
    return sorted(files, key=MonthlyFile.load_order)


def list_requested_files(
    spark: SparkSession,
    folder: str,
    window: TimeWindow,
    taxi_types: Sequence[str] = TAXI_TYPES,
) -> list[MonthlyFile]:
    """List the files for every month from the window's start through its end, ordered by month and taxi type."""
    published = {file.name: file for file in list_published_files(spark, folder)}
    requested = [
        MonthlyFile(taxi_type, month)
        for month in window.months()
        for taxi_type in taxi_types
    ]
    return read_file_schemas(
        spark, [published.get(file.name, file) for file in requested]
    )


def read_file_schemas(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> list[MonthlyFile]:
    """Return `files` with their schemas, logging a warning for each missing file or unreadable footer."""
    for file in files:
        if file.status == MISSING:
            log.warning("Skipping %s: the file is missing", file.name)
    return _resolve_schemas(spark, files, _read_footer_schema)


def verify_files(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> list[MonthlyFile]:
    """Scan each file in full and mark it unreadable if its data is corrupt despite a valid footer."""
    return _resolve_schemas(spark, files, _verify_file)


def read_file(spark: SparkSession, file: MonthlyFile) -> DataFrame:
    """Read one file with its own schema and rename its columns to match the raw table."""
    return rename_columns(spark.read.schema(file.schema).parquet(*file.paths), raw_name)


def read_files(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> dict[int, DataFrame]:
    """Return the `read_file` result for each readable file, keyed by its index in `files`.

    If any file has columns that differ only by case, all files are read in a cloned, case-sensitive session.
    Results can be written directly from that session, so these files need no extra pass.
    """
    readable = {
        index: file for index, file in enumerate(files) if file.status == LOADED
    }
    if not readable:
        raise NoReadableFilesError(
            f"None of the {len(files)} requested trip files could be read"
        )
    session = _get_session_for_files(spark, list(readable.values()))
    return {index: read_file(session, file) for index, file in readable.items()}


def get_load_time(run_time: datetime, file_index: int) -> datetime:
    """Return a file's load time: `run_time` plus its index among the requested files, in microseconds."""
    return run_time + timedelta(microseconds=file_index)


def add_provenance(df: DataFrame, taxi_type: str, extracted_at: datetime) -> DataFrame:
    """Add the source file's taxi type and load time to each row."""
    return df.withColumns(
        {
            "taxi_type": lit(taxi_type),
            "extracted_at": timestamp_ntz_literal(extracted_at),
        }
    )


def scan_files(
    spark: SparkSession,
    files: Sequence[MonthlyFile],
    run_time: datetime,
    name_column: str | None = None,
    existing_schema: StructType | None = None,
) -> DataFrame:
    """Union the readable `files`, conformed to the raw table's schema. Undeclared columns pass through.

    A file's load time is `run_time` plus its index in microseconds, so later files take precedence during
    deduplication. `name_column`, if given, holds each row's source file name. Undeclared columns are widened
    to a common type across all files and `existing_schema`, so the result is the same whether the files are
    loaded in one run or several.
    """
    dfs = []
    for index, df in read_files(spark, files).items():
        file = files[index]
        df = add_provenance(
            _drop_null_type_columns(df), file.taxi_type, get_load_time(run_time, index)
        )
        dfs.append(df.withColumn(name_column, lit(file.name)) if name_column else df)

    source_schema = merge_schemas(file_df.schema for file_df in dfs)
    optional_fields = [
        field for field in OPTIONAL_SCHEMA if field.name in source_schema.names
    ]
    widened_schema = merge_schemas([source_schema, existing_schema or source_schema])
    undeclared_fields = [
        widened_schema[name]
        for name in source_schema.names
        if name not in RAW_SCHEMA.names
    ]
    target_schema = StructType(
        DECLARED_SCHEMA.fields + optional_fields + undeclared_fields
    )
    return union_by_name([conform_schema(file_df, target_schema) for file_df in dfs])


def scan_monthly(
    spark: SparkSession,
    folder: str,
    window: TimeWindow,
    run_time: datetime,
    taxi_types: Sequence[str] = TAXI_TYPES,
) -> DataFrame:
    """Read the monthly files for `window` from `folder`. Files are read in full, with no time filter on rows."""
    return scan_files(
        spark, list_requested_files(spark, folder, window, taxi_types), run_time
    )


def audit_files(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    """Return `file_name`, `status` and, for loaded files, `row_count`. Counting reads only the Parquet footers."""
    count_dfs = [
        df.agg(
            lit(files[index].name).alias("file_name"),
            lit(LOADED).alias("status"),
            count("*").alias("row_count"),
        )
        for index, df in read_files(spark, files).items()
    ]
    skipped = [(file.name, file.status) for file in files if file.status != LOADED]
    return union_by_name(
        [
            *count_dfs,
            create_small_dataframe(
                spark, skipped, schema_of(file_name=STRING, status=STRING)
            ),
        ]
    )


def _drop_null_type_columns(df: DataFrame) -> DataFrame:
    """Drop undeclared null-type Parquet columns, which Spark reads as int32, so they do not affect schema merging."""
    candidates = [
        field.name
        for field in df.schema
        if field.dataType == IntegerType() and field.name not in RAW_SCHEMA.names
    ]
    return df.drop(
        *(name for name in candidates if df.filter(isnotnull(quoted(name))).isEmpty())
    )


def _read_footer_schema(spark: SparkSession, file: MonthlyFile) -> StructType:
    try:
        return spark.read.parquet(*file.paths).schema
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
    return clone_session(spark, CASE_SENSITIVE_CONF).read.parquet(*file.paths).schema


def _get_session_for_files(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> SparkSession:
    has_case_collisions = any(
        len({name.lower() for name in file.schema.names}) < len(file.schema)
        for file in files
    )
    return clone_session(spark, CASE_SENSITIVE_CONF) if has_case_collisions else spark


def _verify_file(spark: SparkSession, file: MonthlyFile) -> StructType | None:
    if file.status == LOADED:
        read_file(_get_session_for_files(spark, [file]), file).write.format(
            "noop"
        ).mode("append").save()
    return file.schema


def _resolve_schemas(
    spark: SparkSession,
    files: Sequence[MonthlyFile],
    read_schema: Callable[[SparkSession, MonthlyFile], StructType | None],
) -> list[MonthlyFile]:
    """Set each existing file's schema to the result of `read_schema`, or to None on a file read error."""

    def try_read_schema(file: MonthlyFile) -> StructType | None:
        try:
            return read_schema(spark, file)
        except Exception as error:
            if not is_file_read_error(error):
                raise
            log.warning("Skipping %s: the file cannot be read as Parquet", file.name)
            return None

    schemas = iter(
        run_concurrently(
            spark, [partial(try_read_schema, file) for file in files if file.paths]
        )
    )
    return [
        replace(file, schema=next(schemas)) if file.paths else file for file in files
    ]
