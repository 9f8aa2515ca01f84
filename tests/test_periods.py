"""Test date ranges and period comparisons."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.periods import Comparison, DateRange

DAYS = st.dates(date(1990, 1, 1), date(2100, 1, 1))
NO_DEADLINE = settings(deadline=None, database=None)


@NO_DEADLINE
@given(DAYS)
def test_month_comparison_covers_contiguous_full_months(day):
    months = Comparison.of_months(day)
    assert day in months.current.days()
    assert months.previous.end + timedelta(1) == months.current.start
    assert months.span.start.day == (months.span.end + timedelta(1)).day == 1


@NO_DEADLINE
@given(DAYS, st.integers(1, 60))
def test_trailing_periods_are_contiguous_and_equal_length(end, days):
    periods = Comparison.trailing(end, days)
    assert len(periods.previous.days()) == len(periods.current.days()) == days
    assert periods.previous.days() + periods.current.days() == periods.span.days()
    assert periods.current.end == end


def test_shard_names_include_leap_day():
    assert DateRange(date(2020, 2, 28), date(2020, 3, 1)).shard_names() == [
        "20200228",
        "20200229",
        "20200301",
    ]


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        DateRange(date(2021, 1, 2), date(2021, 1, 1))
