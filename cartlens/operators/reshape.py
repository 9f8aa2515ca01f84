"""Rollups and period comparisons shared across reports. Each function scans its input once, without joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.measures import coalesce_zero, report_ratios
from cartlens.functions.rows import explode_records
from cartlens.periods import Comparison

SIDES = ("previous", "current")


def sum_measures(
    mart: DataFrame, by: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Roll up mart rows into ``day_count``, the sum of each measure and the ratios of those sums.

    Nulls count as 0. Summing distinct counts counts a user or session once per mart row. A count that
    overflows ``bigint`` becomes null, so one file with extreme values cannot fail the other files' rollups.
    """
    totals = [F.try_sum(coalesce_zero(name)).alias(name) for name in measures]
    return (
        mart.groupBy(*by)
        .agg(F.count("*").alias("day_count"), *totals)
        .withColumns(report_ratios(measures))
    )


def _pivot_periods(
    df: DataFrame,
    period_filters: Mapping[str, Column],
    measures: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    presence_flags = [
        (F.count_if(in_period) > 0).alias(f"has_{side}")
        for side, in_period in period_filters.items()
    ]
    sums = [
        F.sum(F.when(in_period, F.col(name))).alias(f"{side}_{name}")
        for name in measures
        for side, in_period in period_filters.items()
    ]
    return df.groupBy(*by).agg(*presence_flags, *sums)


def compare_periods(
    df: DataFrame,
    period_col: str,
    comparison: Comparison,
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum each measure over both periods of a comparison, one row per value of ``by``.

    Returns ``previous_<measure>`` and ``current_<measure>`` (null where a period has no value), plus
    the ``has_previous`` and ``has_current`` flags. Without ``by``, the result always has exactly one row.
    """
    period_filters = {
        "previous": comparison.previous.contains(period_col),
        "current": comparison.current.contains(period_col),
    }
    comparison_df = _pivot_periods(df, period_filters, measures, by)
    # Filter after aggregating: an input filter would be pushed down to the events and recompute their dates.
    return (
        comparison_df.filter(F.col("has_previous") | F.col("has_current"))
        if by
        else comparison_df
    )


def compare_consecutive(
    df: DataFrame,
    period_col: str,
    next_period: Column,
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare every period with the preceding calendar period, as in :func:`compare_periods`.

    ``next_period`` is the period after a row's own. Each row also contributes to that period's previous
    values, so an empty period directly after one with data appears with ``has_current`` set to false.
    """
    period_sides = explode_records(
        [
            {period_col: F.col(period_col), "side": "current"},
            {period_col: next_period, "side": "previous"},
        ]
    )
    period_filters = {side: F.col("side") == side for side in SIDES}
    return _pivot_periods(
        df.select(*by, *measures, period_sides),
        period_filters,
        measures,
        [period_col, *by],
    )


def fill_missing_with_zero(
    comparison_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Replace nulls with 0 in the previous and current columns of the given measures."""
    column_names = [f"{side}_{name}" for name in measures for side in SIDES]
    return comparison_df.withColumns(
        {name: coalesce_zero(name) for name in column_names}
    )


def comparison_columns(measure: str) -> tuple[Column, Column]:
    """Return the ``(current, previous)`` columns of a measure."""
    return F.col(f"current_{measure}"), F.col(f"previous_{measure}")


def difference(measure: str) -> Column:
    """Return the current value of a measure minus its previous value."""
    current, previous = comparison_columns(measure)
    return current - previous


def mean_of_periods(measure: str) -> Column:
    """Return the mean of a measure's current and previous values."""
    current, previous = comparison_columns(measure)
    return (current + previous) / 2
