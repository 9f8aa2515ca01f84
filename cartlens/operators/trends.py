"""Trend page metrics, computed for any number of views at once.

A *view* consists of a month (or ``All``), a grain, a metric and an optional selected period. The month
filter is applied first, so weeks are truncated and moving averages restart at the month boundary.
Metrics are computed once per month and grain, then equi-joined to the views.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.dates import (
    WEEKDAY_NAMES,
    month_label,
    month_start,
    week_of_month,
    week_start,
)
from cartlens.functions.measures import coalesce_zero, ratio_or_zero
from cartlens.functions.rows import explode_records
from cartlens.operators.reshape import sum_measures
from cartlens.operators.series import metric_series, moving_average, period_delta
from cartlens.periods import DateRange
from cartlens.sources.schemas import ALL

ROLLUP_SUMS = ("sessions", "orders", "purchase_sessions", "revenue")
ROLLUP_COLUMNS = ("day_count", *ROLLUP_SUMS, "session_cvr", "aov")

# Period-over-period comparison label for each grain.
BENCHMARKS = {"daily": "DoD", "weekly": "WoW", "monthly": "MoM"}

_SERIES_KEYS = ("report_month", "grain")


def create_trend_view(
    spark: SparkSession,
    month: date | None = None,
    grain: str = "daily",
    metric: str = "revenue",
    selected_date: date | None = None,
) -> DataFrame:
    """Create a single-row ``views`` DataFrame for ad hoc queries with this module's operators."""
    return spark.range(1).select(
        F.col("id").alias("view_id"),
        F.lit(month.isoformat()[:7] if month else ALL).alias("report_month"),
        F.lit(grain).alias("grain"),
        F.lit(metric).alias("metric"),
        F.lit(selected_date).cast("date").alias("selected_date"),
    )


def filter_month(daily: DataFrame, month: date | None = None) -> DataFrame:
    """Filter a daily mart to one month, or return all rows if ``month`` is None."""
    return daily.filter(DateRange.month_of(month).contains("date")) if month else daily


def weekly_rollup(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up daily KPI rows to weeks starting on Monday. Partial weeks are kept."""
    weekly_totals = sum_measures(
        daily, [*by, week_start("date").alias("week_start")], ROLLUP_SUMS
    )
    return weekly_totals.select(
        *by,
        "week_start",
        week_of_month("week_start").alias("week_of_month"),
        *ROLLUP_COLUMNS,
    )


def monthly_rollup(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up daily KPI rows to months. Sessions that span multiple days are overcounted."""
    monthly_totals = sum_measures(
        daily, [*by, month_start("date").alias("month")], ROLLUP_SUMS
    )
    return monthly_totals.select(*by, "month", *ROLLUP_COLUMNS)


def _explode_month_filters(daily: DataFrame) -> DataFrame:
    return daily.withColumn(
        "report_month", F.explode(F.array(F.lit(ALL), month_label("date")))
    )


def _all_series(daily: DataFrame) -> DataFrame:
    """Build a time series for every combination of metric, month filter and grain."""
    period_starts = {
        "daily": F.col("date"),
        "weekly": week_start("date"),
        "monthly": month_start("date"),
    }
    periods = _explode_month_filters(daily).select(
        "*",
        explode_records(
            {"grain": grain, "period_start": start}
            for grain, start in period_starts.items()
        ),
    )
    return metric_series(
        sum_measures(periods, [*_SERIES_KEYS, "period_start"], ROLLUP_SUMS),
        _SERIES_KEYS,
        "period_start",
    )


def period_totals(daily: DataFrame, views: DataFrame) -> DataFrame:
    """Return the daily mart's totals and their ratios for each view, or zeros if no rows match."""
    totals = sum_measures(_explode_month_filters(daily), ["report_month"], ROLLUP_SUMS)
    return views.join(totals, "report_month", "left").select(
        "view_id", *[coalesce_zero(name).alias(name) for name in ROLLUP_COLUMNS]
    )


def weekday_seasonality(daily: DataFrame, views: DataFrame) -> DataFrame:
    """Return mean daily revenue by weekday (seven rows per view), absolute and relative to the highest mean."""
    totals = sum_measures(
        _explode_month_filters(daily),
        ["report_month", F.weekday("date").alias("weekday_index")],
        ["revenue"],
    )
    weekdays = F.posexplode(F.lit(list(WEEKDAY_NAMES))).alias(
        "weekday_index", "weekday_name"
    )
    scale = F.greatest(
        F.max("revenue_mean").over(Window.partitionBy("view_id")), F.lit(1.0)
    )
    return (
        views.select("view_id", "report_month", weekdays)
        .join(totals, ["report_month", "weekday_index"], "left")
        .select(
            "view_id",
            "weekday_index",
            "weekday_name",
            coalesce_zero("day_count").alias("day_count"),
            coalesce_zero("revenue").alias("revenue_sum"),
            ratio_or_zero("revenue", "day_count").alias("revenue_mean"),
        )
        .withColumn("relative_mean", F.col("revenue_mean") / scale)
    )


def kpi_trend(daily: DataFrame, views: DataFrame) -> DataFrame:
    """Return each view's metric by day, week or month. Only daily series are smoothed in ``ma``."""
    smoothed = moving_average(_all_series(daily), _SERIES_KEYS, "period_start")
    ma = F.when(F.col("grain") == "daily", F.col("ma")).otherwise(F.col("value"))
    return smoothed.join(views, [*_SERIES_KEYS, "metric"]).select(
        "view_id", "period_start", "value", ma.alias("ma")
    )


def period_detail(daily: DataFrame, views: DataFrame) -> DataFrame:
    """Return the four trend metrics and their deltas for each view's selected period, falling back to the latest."""
    period = F.col("period_start")
    rank_window = Window.partitionBy("view_id", "metric").orderBy(
        period.eqNullSafe(F.col("selected_date")).desc(), period.desc()
    )
    benchmark = F.coalesce(
        *[F.when(F.col("grain") == grain, name) for grain, name in BENCHMARKS.items()]
    )
    return (
        period_delta(_all_series(daily), _SERIES_KEYS, "period_start")
        .join(views.drop("metric"), list(_SERIES_KEYS))
        .withColumn("choice", F.row_number().over(rank_window))
        .filter(F.col("choice") == 1)
        .withColumn("benchmark", benchmark)
        .select(
            "view_id",
            "metric",
            period,
            "value",
            "previous_value",
            "delta",
            "delta_kind",
            "benchmark",
        )
    )
