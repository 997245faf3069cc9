"""Monthly and daily periods used to partition tables."""

from calendar import monthrange
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import collect_set, expr, ifnull, lit, when

from tripmill.functions.times import date_list, date_of, month_of
from tripmill.windows import TimeWindow

# A partition's start date. None for rows with a null timestamp and for all rows of an unpartitioned table.
Period = date | None

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Smaller inputs have few enough tasks that one file per task in each monthly partition is acceptable.
LARGE_WRITE_BYTES = 2 * 2**30


@dataclass(frozen=True)
class Grain:
    """The partition granularity of a table.

    Attributes:
        column: The partition column, whose name identifies the grain of a stored table.
        period_of: Builds the partition expression for a time column.
        period_on: Returns the period that contains a date.
        days_of: Returns all dates in a period.
        gather_from_bytes: The minimum input size at which to shuffle by time before writing. Without the
            shuffle, every task writes a file to every partition.
    """

    column: str
    period_of: Callable[[str], Column]
    period_on: Callable[[date], date]
    days_of: Callable[[date], list[date]]
    gather_from_bytes: int

    def period_named(self, folder_name: str) -> Period:
        """Parse the period from a partition folder name."""
        return _parse_period(folder_name.removeprefix(f"{self.column}="))

    def periods_among(self, folder_names: Collection[str]) -> set[Period]:
        """Return the periods that have a partition folder in `folder_names`."""
        return {
            self.period_named(name)
            for name in folder_names
            if name.startswith(f"{self.column}=")
        }

    def overlapping(
        self, periods: Collection[Period], window: TimeWindow
    ) -> set[Period]:
        """Return the subset of `periods` that overlap `window`."""
        day_window = window.whole_days()
        first_period = self.period_on(day_window.start.date())
        end_date = day_window.end.date()
        return {
            period
            for period in periods
            if period
            and first_period <= period < end_date
            and day_window.start < day_window.end
        }

    def is_in(self, periods: Collection[Period]) -> Column:
        """Build a partition filter matching `periods`, so Spark prunes all other partitions."""
        dates = [period for period in periods if period]
        predicate = f"{self.column} IN ({date_list(dates)})" if dates else "false"
        return expr(
            f"{predicate} OR {self.column} IS NULL" if None in periods else predicate
        )

    def partition(self, period: Period) -> str:
        """Return the SQL `PARTITION` clause for a period."""
        return f"PARTITION ({self.column} = {repr(period.isoformat()) if period else 'NULL'})"


def _days_of_month(day: date) -> list[date]:
    return [
        day.replace(day=offset + 1)
        for offset in range(monthrange(day.year, day.month)[1])
    ]


GRAINS = {
    "month": Grain(
        "part_month",
        month_of,
        lambda day: day.replace(day=1),
        _days_of_month,
        LARGE_WRITE_BYTES,
    ),
    "day": Grain(
        "part_day", date_of, lambda day: day, lambda day: [day], gather_from_bytes=0
    ),
}


def detect_grain(columns: Collection[str]) -> Grain | None:
    """Return the grain whose partition column is in `columns`, or None if there is no match."""
    return next((grain for grain in GRAINS.values() if grain.column in columns), None)


class PeriodObserver:
    """Collects the periods of rows as they are written, avoiding a second scan."""

    def __init__(self, df: DataFrame, period: Column, **subsets: Column) -> None:
        """Observe `df` and each named condition in `subsets`. Callers must write `self.rows` instead of `df`."""
        period_str = ifnull(period.cast("string"), lit(NULL_PARTITION))
        observed_columns = {"all": period_str} | {
            name: when(condition, period_str) for name, condition in subsets.items()
        }
        self._observation = Observation()
        self.rows = df.observe(
            self._observation,
            *[collect_set(col).alias(name) for name, col in observed_columns.items()],
        )

    def periods(self, subset: str = "all") -> set[Period]:
        """Return the periods of all written rows, or of one subset. Call this only after the write."""
        return set(map(_parse_period, self._observation.get[subset]))


def _parse_period(text: str) -> Period:
    return None if text == NULL_PARTITION else date.fromisoformat(text)
