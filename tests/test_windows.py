from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmill import TimeWindow

moments = st.datetimes(datetime(2019, 1, 1), datetime(2021, 1, 1))


def test_months_include_end_month():
    assert TimeWindow.of("2022-12-15", "2023-02-01").months() == [
        date(2022, 12, 1),
        date(2023, 1, 1),
        date(2023, 2, 1),
    ]


def test_december_window_ends_in_next_year():
    assert TimeWindow.month("2022-12-31 23:59") == TimeWindow.of(
        "2022-12-01", "2023-01-01"
    )


@pytest.mark.parametrize(
    "bounds", [("2023-02-01", "2023-01-01"), ("2023-01-01T00:00+01:00", "2023-02-01")]
)
def test_rejects_reversed_or_timezone_aware_bounds(bounds):
    with pytest.raises(ValueError):
        TimeWindow.of(*bounds)


@settings(database=None, deadline=None)
@given(moments, moments)
def test_whole_days_returns_smallest_day_aligned_covering_window(first_ts, second_ts):
    window = TimeWindow(min(first_ts, second_ts), max(first_ts, second_ts))
    aligned = window.whole_days()
    assert aligned.covers(window) and aligned.whole_days() == aligned
    assert max(window.start - aligned.start, aligned.end - window.end) < timedelta(
        days=1
    )
    assert len(window.days()) == (aligned.end - aligned.start).days
