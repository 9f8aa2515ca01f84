"""Daily counts of new and returning users, corrected retroactively for late-arriving events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.rows import explode_records
from cartlens.operators.events import USER, flatten_events
from cartlens.periods import DateRange
from cartlens.sources.schemas import DATE, INTEGER, struct
from cartlens.sources.tables import SnapshotTable
from cartlens.streaming.increments import (
    upsert_increments,
    get_counter_changes,
    is_first_count,
    with_running_counters,
)
from cartlens.streaming.runner import start

USER_COUNTS = struct(date=DATE, new_users=INTEGER, returning_users=INTEGER)

_KEYS = (USER, "day")
_COUNTERS = ("event_count",)


def user_counts_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table that :func:`keep_user_counts` maintains."""
    return SnapshotTable(spark, path, USER_COUNTS)


class _DayBitmap:
    """A bitmap with one bit per day in a date range, split across as many integer columns as needed."""

    _WIDTH = 62

    def __init__(self, dates: DateRange) -> None:
        self._first_days = {
            f"days_{index}": day
            for index, day in enumerate(dates.days()[:: self._WIDTH])
        }
        self.columns = list(self._first_days)

    def bit(self, date_col: str, bitmap_col: str) -> Column:
        """Return the bitmask for ``date_col`` within ``bitmap_col``, or 0 if the date is outside its range."""
        offset = f"datediff({date_col}, DATE '{self._first_days[bitmap_col]}')"
        return F.expr(
            f"IF({offset} BETWEEN 0 AND {self._WIDTH - 1}, shiftleft(1L, {offset}), 0L)"
        )

    def earliest(self, bitmap_words: Sequence[Column]) -> Column:
        """Return the earliest date set in ``bitmap_words``, or null if no bit is set."""
        earliest_dates = [
            F.when(
                word != 0,
                F.date_add(F.lit(first_day), F.bit_count(word.bitwiseAND(-word) - 1)),
            )
            for word, first_day in zip(bitmap_words, self._first_days.values())
        ]
        return F.coalesce(*earliest_dates)


def _compute_user_increments(batch: DataFrame, bitmap: _DayBitmap) -> DataFrame:
    """Compute a micro-batch's increments to the daily new and returning user counts.

    A user counts as new on their first-seen date and as returning on every other active date.
    The previous first-seen date is their earliest date excluding those added by this batch.
    If the first-seen date is unchanged, the two corrections cancel out.
    """
    changes = get_counter_changes(
        batch,
        _KEYS,
        _COUNTERS,
        *[F.bit_or(name).alias(name) for name in bitmap.columns],
    )
    is_user_row = F.isnull("day")
    user_window = Window.partitionBy(USER)
    added_bits = [
        F.bit_or(bitmap.bit("day", name)).over(user_window) for name in bitmap.columns
    ]
    first_seen = changes.filter(is_user_row | is_first_count("event_count")).select(
        "day",
        bitmap.earliest([F.col(name) for name in bitmap.columns]).alias("first_date"),
        *[
            F.col(name).bitwiseAND(F.bitwise_not(bits)).alias(name)
            for name, bits in zip(bitmap.columns, added_bits)
        ],
    )
    previous_first_date = bitmap.earliest([F.col(name) for name in bitmap.columns])
    increments = explode_records(
        [
            {"date": F.col("day"), "new_users": 0, "returning_users": 1},
            {"date": F.col("first_date"), "new_users": 1, "returning_users": -1},
            {"date": previous_first_date, "new_users": -1, "returning_users": 1},
        ]
    )
    return first_seen.select(increments).filter(F.isnotnull("date"))


def keep_user_counts(
    log: DataFrame, dates: DateRange, table: SnapshotTable, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the daily counts of new and returning users.

    The state has a counter per (user, date), used to detect the dates a batch adds, plus one row
    per user with a null ``day`` that holds a bitmap of all their active dates. The bitmap layout
    depends on ``dates``, which is one reason a job cannot be resumed with a different range.
    """
    bitmap = _DayBitmap(dates)
    state_records = explode_records(
        [
            {"day": F.col("event_dt"), "member": None},
            {"day": None, "member": F.col("event_dt")},
        ]
    )
    events = (
        flatten_events(log, dates)
        .filter(F.isnotnull(USER))
        .select(USER, *_COUNTERS, state_records)
    )
    bitmap_aggs = [
        F.bit_or(bitmap.bit("member", name)).alias(name) for name in bitmap.columns
    ]

    def write_batch(batch: DataFrame, label: str) -> None:
        table.replace(
            upsert_increments(table, _compute_user_increments(batch, bitmap), "date"),
            label,
        )

    changes = with_running_counters(events, _KEYS, _COUNTERS, *bitmap_aggs)
    return start(f"user counts, {dates}", changes, table, write_batch, interval)
