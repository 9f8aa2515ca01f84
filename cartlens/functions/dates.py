"""Date expressions. They avoid timestamps, so results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_YEAR_PATTERN = r"\A(?!0000)[0-9]{4}"


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday of the week."""
    return F.trunc(date_col, "week")


def week_of_month(date_col: Column | str) -> Column:
    """Return the week of the month: 1 for days 1 to 7, 2 for days 8 to 14, and so on."""
    return F.ceil(F.dayofmonth(date_col) / 7).cast("int")


def month_label(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(F.col(date_col).cast("string"), 1, 7)


def parse_compact_date_unchecked(col_name: str) -> Column:
    """Parse a ``yyyyMMdd`` column known to contain valid dates; see :func:`parse_compact_date`.

    This runs on every event, and arithmetic is much cheaper than format-based parsing.
    Invalid input yields a meaningless date or null, but never raises an error.
    """
    date_int = f"try_cast({col_name} AS INT)"
    months_since_epoch = (
        f"int(({date_int} div 10000 - 1970) * 12 + {date_int} div 100 % 100 - 1)"
    )
    return F.expr(
        f"date_add(add_months(DATE '1970-01-01', {months_since_epoch}), {date_int} % 100 - 1)"
    )


def parse_compact_date(col: Column) -> Column:
    """Parse a strict ``yyyyMMdd`` date, returning null for invalid input."""
    iso_date = F.concat_ws("-", col.substr(1, 4), col.substr(5, 2), col.substr(7, 2))
    return F.when(col.rlike(_YEAR_PATTERN + r"[0-9]{4}\z"), iso_date.try_cast("date"))


def parse_iso_date(col: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    return F.when(
        col.rlike(_YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}\z"), col.try_cast("date")
    )


def parse_iso_month(col: Column) -> Column:
    """Parse ``yyyy-MM`` or ``yyyy-MM-01`` as the first day of the month, returning null for invalid input."""
    return F.when(col.rlike(_YEAR_PATTERN + r"-[0-9]{2}(-01)?\z"), col.try_cast("date"))
