"""Date ranges and period comparisons used as job parameters."""

from __future__ import annotations

import calendar
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"date range ends on {self.end}, before its start {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    @classmethod
    def month_of(cls, day: date) -> DateRange:
        """Return the calendar month containing ``day``."""
        _, days_in_month = calendar.monthrange(day.year, day.month)
        return cls(day.replace(day=1), day.replace(day=days_in_month))

    @classmethod
    def ending(cls, end: date, num_days: int) -> DateRange:
        """Return the range of ``num_days`` days up to and including ``end``."""
        return cls(end - timedelta(num_days - 1), end)

    @classmethod
    def covering(cls, ranges: Collection[DateRange]) -> DateRange:
        """Return the shortest range that covers all of ``ranges``."""
        return cls(
            min(date_range.start for date_range in ranges),
            max(date_range.end for date_range in ranges),
        )

    def days(self) -> list[date]:
        """Return every date in the range in ascending order."""
        return [
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days + 1)
        ]

    def shard_names(self) -> list[str]:
        """Return every date in the range in the ``yyyyMMdd`` format used by events."""
        return [day.isoformat().replace("-", "") for day in self.days()]

    def contains(self, column: str) -> Column:
        """Return a predicate that is true when the date in ``column`` is within the range."""
        return F.col(column).between(self.start, self.end)


@dataclass(frozen=True)
class Comparison:
    """A current period and the baseline period it is compared with."""

    previous: DateRange
    current: DateRange

    @classmethod
    def of_months(cls, current: date, previous: date | None = None) -> Comparison:
        """Compare the month of ``current`` with that of ``previous``, which defaults to the preceding month."""
        current_month = DateRange.month_of(current)
        return cls(
            DateRange.month_of(previous or current_month.start - timedelta(1)),
            current_month,
        )

    @classmethod
    def trailing(cls, end: date, num_days: int) -> Comparison:
        """Compare the ``num_days`` days ending on ``end`` with the preceding period of the same length."""
        return cls(
            DateRange.ending(end - timedelta(num_days), num_days),
            DateRange.ending(end, num_days),
        )

    @property
    def span(self) -> DateRange:
        """The shortest range that covers both periods."""
        return DateRange.covering([self.previous, self.current])
