"""The pickup time window that a run processes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tripmill.functions.keys import quoted
from tripmill.functions.times import time_literal

TimeLike = str | date | datetime


def as_datetime(moment: TimeLike) -> datetime:
    """Convert an ISO string, date or datetime to a naive datetime. Dates map to midnight; time zones are rejected."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time.min)
    if moment.tzinfo is not None:
        raise ValueError(
            f"Trip times are wall-clock times without a zone, but got {moment}"
        )
    return moment


def next_month(day: date) -> date:
    """Return the first day of the month after `day`."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


@dataclass(frozen=True)
class TimeWindow:
    """A wall-clock time interval from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"The window {self} ends before it starts")

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"

    @classmethod
    def of(cls, start: TimeLike, end: TimeLike) -> TimeWindow:
        """Create a window from bounds given as ISO strings, dates or datetimes."""
        return cls(as_datetime(start), as_datetime(end))

    @classmethod
    def month(cls, moment: TimeLike) -> TimeWindow:
        """Return the window for the calendar month containing `moment`."""
        month_start = as_datetime(moment).date().replace(day=1)
        return cls.of(month_start, next_month(month_start))

    @classmethod
    def day(cls, moment: TimeLike) -> TimeWindow:
        """Return the window for the calendar day containing `moment`."""
        day = as_datetime(moment).date()
        return cls.of(day, day + timedelta(days=1))

    def months(self) -> list[date]:
        """Return the first day of each month from the start month through the end month, inclusive."""
        months = [self.start.date().replace(day=1)]
        while next_month(months[-1]) <= self.end.date():
            months.append(next_month(months[-1]))
        return months

    def whole_days(self) -> TimeWindow:
        """Return the smallest window of whole days that covers this one."""
        end = self.end if self.end.time() == time.min else TimeWindow.day(self.end).end
        return TimeWindow.of(self.start.date(), end)

    def days(self) -> list[date]:
        """Return every day that overlaps the window."""
        expanded = self.whole_days()
        return [
            expanded.start.date() + timedelta(days=n)
            for n in range((expanded.end - expanded.start).days)
        ]

    def covers(self, other: TimeWindow) -> bool:
        """Return whether this window fully contains `other`."""
        return self.start <= other.start and other.end <= self.end

    def contains(self, column: str) -> Column:
        """Return a predicate for whether a timestamp or date column falls in the window. Null input yields null."""
        quoted_column = quoted(column)
        return expr(
            f"{quoted_column} >= {time_literal(self.start)} AND {quoted_column} < {time_literal(self.end)}"
        )


# Time range for a full backfill of the published files.
HISTORY_WINDOW = TimeWindow.of("2019-01-01", "2025-11-30")

# Same start with no upper bound, so incremental jobs drop no new trips unless configured to.
OPEN_ENDED_WINDOW = TimeWindow.of(HISTORY_WINDOW.start, "9999-01-01")
