"""Readers for the input tables used by the named queries in each package's `queries` module."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill import schemas
from tripmill.plans.report import daily_report
from tripmill.plans.staging import distinct_trip_keys, stage_trips
from tripmill.plans.tables import LOOKUP, RAW, REPORT, STAGED
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.spec import TableSpec
from tripmill.warehouse.writers import create_replace
from tripmill.windows import HISTORY_WINDOW, TimeWindow


@dataclass(frozen=True)
class Dataset:
    """Input tables stored at `<path>/<name>.parquet`, alongside the monthly trip files.

    The tables are `raw_trips`, `trip_corrections`, `trip_records`, `payment_lookup`, `payment_lookup_edits`,
    `raw_loads` and `taxi_zones`, as defined in `schemas`. Only the tables a query reads need to exist.
    """

    spark: SparkSession
    path: str

    def raw(self) -> DataFrame:
        """Read the raw table written by previous runs."""
        return self._read("raw_trips", schemas.RAW_SCHEMA)

    def loads(self) -> DataFrame:
        """Read the mapping from each raw table load to its source file."""
        return self._read("raw_loads", schemas.LOADS_SCHEMA)

    def corrections(self) -> DataFrame:
        """Read corrected and late-arriving trips."""
        return self._read("trip_corrections", schemas.DECLARED_SCHEMA)

    def raw_and_corrections(self) -> DataFrame:
        """Return the union of the raw table and the corrections."""
        return self.raw().unionByName(self.corrections(), allowMissingColumns=True)

    def records(self) -> DataFrame:
        """Read trips delivered as individual JSON records."""
        return self._read("trip_records", schemas.RECORDS_SCHEMA)

    def lookup(self) -> DataFrame:
        """Read the lookup table of payment type names."""
        return self._read("payment_lookup", schemas.PAYMENT_LOOKUP_SCHEMA)

    def lookup_edits(self) -> DataFrame:
        """Read manual edits not yet applied to the payment lookup."""
        return self._read("payment_lookup_edits", schemas.LOOKUP_EDITS_SCHEMA)

    def zones(self) -> DataFrame:
        """Read the lookup table of zone names and districts."""
        return self._read("taxi_zones", schemas.ZONES_SCHEMA)

    def staged(self) -> DataFrame:
        """Compute the staged trips from the raw table without persisting them."""
        return stage_trips(self.raw(), self.lookup())

    def trip_keys(self) -> DataFrame:
        """Return the staged trips' key columns (timestamps, zones and fare). Cheaper than `staged`."""
        return distinct_trip_keys(self.raw())

    def report(self) -> DataFrame:
        """Compute the daily report from the raw table without persisting it."""
        return daily_report(self.staged())

    def warehouse(
        self,
        *specs: TableSpec,
        with_corrections: bool = False,
        staged_from: DataFrame | None = None,
        window: TimeWindow = HISTORY_WINDOW,
    ) -> Warehouse:
        """Create a scratch warehouse and populate the given core tables. The report requires the staged table.

        The lookup and raw tables reference the dataset's files in place; `with_corrections` adds the corrections.
        `staged_from` overrides the raw input of the staged table and the report, for when they lag the raw table.
        `window` is the time range that those two tables cover.
        """
        warehouse = Warehouse.scratch(self.spark)
        if LOOKUP in specs:
            warehouse.table(LOOKUP).adopt(
                self._path("payment_lookup"), schema=schemas.PAYMENT_LOOKUP_SCHEMA
            )
        if RAW in specs:
            source_tables = (
                ["raw_trips", "trip_corrections"] if with_corrections else ["raw_trips"]
            )
            warehouse.table(RAW).adopt(
                *map(self._path, source_tables), schema=schemas.RAW_SCHEMA
            )
        if STAGED in specs:
            create_replace(
                stage_trips(staged_from or self.raw(), self.lookup(), window),
                warehouse.table(STAGED),
            )
        if REPORT in specs:
            create_replace(
                daily_report(warehouse.table(STAGED).read()), warehouse.table(REPORT)
            )
        return warehouse

    def _path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
