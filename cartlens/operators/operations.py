"""Metrics for the operations page, computed for any number of views at once.

A *view* is a month plus channel, device and user type filters, each set to a value or ``All``.
Instead of evaluating every view against every mart row, the mart is pre-aggregated by the filter
combinations that match each row (at most eight), and views are equi-joined to those aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.dates import month_label, month_start
from cartlens.functions.measures import (
    CARD_METRICS,
    KPI_MEASURES,
    KPI_SUMS,
    POINT_METRICS,
    round_rate,
    round_money,
    metric_change,
    coalesce_zero,
    ratio_or_zero,
)
from cartlens.functions.rows import explode_records, union_all
from cartlens.operators.events import SEGMENT_COLUMNS
from cartlens.operators.reshape import (
    compare_consecutive,
    difference,
    comparison_columns,
    sum_measures,
    fill_missing_with_zero,
)
from cartlens.periods import DateRange
from cartlens.sources.schemas import ALL

_SERIES_SUMS = ("sessions", "purchase_sessions", "orders", "revenue")
_SERIES_MEASURES = (*_SERIES_SUMS, "session_cvr", "aov", "revenue_per_session")


def create_operations_view(
    spark: SparkSession,
    month: date,
    channel: str = ALL,
    device: str = ALL,
    user_type: str = ALL,
) -> DataFrame:
    """Create a single-row views DataFrame for ad hoc queries with this module's operators."""
    filters = {
        "report_month": month.isoformat()[:7],
        **dict(zip(SEGMENT_COLUMNS, (channel, device, user_type))),
    }
    return (
        spark.range(1)
        .toDF("view_id")
        .withColumns({name: F.lit(value) for name, value in filters.items()})
    )


def filter_segments(
    segments: DataFrame,
    month: date,
    channel: str = ALL,
    device: str = ALL,
    user_type: str = ALL,
) -> DataFrame:
    """Filter the segment mart by month, channel, device and user type."""
    filtered = segments.filter(DateRange.month_of(month).contains("date"))
    for name, value in zip(SEGMENT_COLUMNS, (channel, device, user_type)):
        if value != ALL:
            filtered = filtered.filter(F.col(name) == value)
    return filtered


def _explode_filter_combinations(df: DataFrame) -> DataFrame:
    """Explode each row into one per matching filter combination, with the filter values in its segment columns.

    A null or literal ``All`` value only matches when that dimension is unfiltered.
    """
    for name in SEGMENT_COLUMNS:
        filters = F.when(F.col(name) != ALL, F.array(F.lit(ALL), name)).otherwise(
            F.array(F.lit(ALL))
        )
        df = df.withColumn(name, F.explode_outer(filters))
    return df


def _is_unfiltered() -> Column:
    all_channels, all_devices, all_user_types = (
        F.col(name) == ALL for name in SEGMENT_COLUMNS
    )
    return all_channels & all_devices & all_user_types


def _zero_filled(measures: Sequence[str]) -> list[Column]:
    return [coalesce_zero(name).alias(name) for name in measures]


def _monthly_totals(segments: DataFrame) -> DataFrame:
    segments_with_month = segments.withColumn("month", month_start("date"))
    return sum_measures(
        _explode_filter_combinations(segments_with_month),
        ["month", *SEGMENT_COLUMNS],
        KPI_SUMS,
    )


def segment_totals(segments: DataFrame, views: DataFrame) -> DataFrame:
    """Return segment mart totals and their derived ratios per view, or zeros if no rows match."""
    totals = _monthly_totals(segments).withColumn("report_month", month_label("month"))
    return views.join(totals, ["report_month", *SEGMENT_COLUMNS], "left").select(
        "view_id", *_zero_filled(KPI_MEASURES)
    )


def segment_daily_series(segments: DataFrame, views: DataFrame) -> DataFrame:
    """Return segment mart totals and their derived ratios for each view and date with matching rows."""
    return (
        sum_measures(
            _explode_filter_combinations(segments),
            ["date", *SEGMENT_COLUMNS],
            _SERIES_SUMS,
        )
        .withColumn("report_month", month_label("date"))
        .join(views, ["report_month", *SEGMENT_COLUMNS])
        .select("view_id", "date", *_SERIES_MEASURES)
    )


def daily_trend(daily: DataFrame, segments: DataFrame, views: DataFrame) -> DataFrame:
    """Return each view's daily series: exact daily mart values if unfiltered, otherwise segment totals."""
    exact_series = (
        daily.withColumn("report_month", month_label("date"))
        .join(views.filter(_is_unfiltered()), "report_month")
        .select(
            "view_id",
            "date",
            *_zero_filled(_SERIES_MEASURES),
            F.lit(True).alias("is_exact"),
        )
    )
    segment_series = segment_daily_series(segments, views.filter(~_is_unfiltered()))
    return exact_series.unionByName(segment_series.withColumn("is_exact", F.lit(False)))


def kpi_context(monthly: DataFrame, segments: DataFrame, views: DataFrame) -> DataFrame:
    """Return each view's KPIs for its month and, if present in the monthly mart, the previous month.

    Unfiltered views use the exact monthly mart (``is_exact``). Filtered views use segment totals,
    which count a session once per day and segment, so they indicate trends rather than exact values.
    """
    period_rows = explode_records(
        [
            {"period": "current", "anchor": F.col("month")},
            {"period": "previous", "anchor": F.add_months("month", 1)},
        ]
    )
    periods = (
        monthly.select("month", F.struct(*KPI_MEASURES).alias("exact"), period_rows)
        .withColumn(
            "has_current",
            F.bool_or(F.col("period") == "current").over(Window.partitionBy("anchor")),
        )
        .filter("has_current")
        .withColumn("report_month", month_label("anchor"))
    )
    measures = [
        F.when(F.col("is_exact"), F.col(f"exact.{name}"))
        .otherwise(coalesce_zero(name))
        .alias(name)
        for name in KPI_MEASURES
    ]
    return (
        views.withColumn("is_exact", _is_unfiltered())
        .join(periods, "report_month")
        .join(_monthly_totals(segments), ["month", *SEGMENT_COLUMNS], "left")
        .select("view_id", "period", "month", "is_exact", *measures)
    )


def _card_changes(context: DataFrame) -> DataFrame:
    """Return the previous value, current value and month-over-month change per view and card metric."""
    card_rows = explode_records(
        {
            "position": position,
            "metric": name,
            "value": coalesce_zero(name).cast("double"),
        }
        for position, name in enumerate(CARD_METRICS, start=1)
    )
    period_values = [
        F.max(F.when(F.col("period") == period, F.col("value"))).alias(
            f"{period}_value"
        )
        for period in ("previous", "current")
    ]
    return (
        context.select("view_id", "is_exact", "period", card_rows)
        .groupBy("view_id", "is_exact", "position", "metric")
        .agg(*period_values)
        .withColumn(
            "change", metric_change(F.col("metric"), *comparison_columns("value"))
        )
    )


def kpi_scorecard(context: DataFrame) -> DataFrame:
    """Build five KPI cards per view from :func:`kpi_context` output, with the month-over-month change."""
    return _card_changes(context).select(
        "view_id",
        "metric",
        F.col("current_value").alias("value"),
        "change",
        F.isnotnull("previous_value").alias("has_benchmark"),
        "is_exact",
    )


def kpi_decomposition(context: DataFrame) -> DataFrame:
    """Return the change in revenue and each of its drivers for views that have a previous month."""
    return (
        _card_changes(context)
        .filter(F.isnotnull("previous_value"))
        .select(
            "view_id",
            "position",
            "metric",
            F.when(F.col("metric").isin(*POINT_METRICS), "point")
            .otherwise("relative")
            .alias("unit"),
            "previous_value",
            "current_value",
            "change",
            (round_rate(coalesce_zero("change")) < 0).alias("is_negative"),
        )
    )


def segment_risk(segments: DataFrame, views: DataFrame, top_n: int = 6) -> DataFrame:
    """Return each view's ``top_n`` segments by worst month-over-month revenue change, among those with revenue."""
    segments_with_month = segments.withColumn("month", month_start("date"))
    comparison = compare_consecutive(
        segments_with_month,
        "month",
        F.add_months("month", 1),
        ["revenue"],
        SEGMENT_COLUMNS,
    )
    candidates = (
        fill_missing_with_zero(comparison, ["revenue"])
        .withColumn(
            "month_has_rows", F.bool_or("has_current").over(Window.partitionBy("month"))
        )
        .filter(
            F.col("month_has_rows") & (F.greatest(*comparison_columns("revenue")) > 0)
        )
        .withColumns(
            {
                "report_month": month_label("month"),
                "segment": F.struct(*SEGMENT_COLUMNS),
                "loss": difference("revenue"),
            }
        )
    )
    rank_window = Window.partitionBy("report_month", *SEGMENT_COLUMNS).orderBy(
        round_money("loss"), "segment"
    )
    return (
        _explode_filter_combinations(candidates)
        .withColumn("risk_rank", F.row_number().over(rank_window))
        .filter(F.col("risk_rank") <= top_n)
        .join(views, ["report_month", *SEGMENT_COLUMNS])
        .select(
            "view_id",
            "risk_rank",
            "segment.*",
            "previous_revenue",
            "current_revenue",
            "loss",
            ratio_or_zero("loss", "previous_revenue").alias("change"),
        )
    )


def date_range_report(
    daily: DataFrame,
    monthly: DataFrame,
    segments: DataFrame,
    views: DataFrame,
    ranges: Sequence[DateRange],
) -> DataFrame:
    """Return a ``total`` row per view and date range, plus a row for each ``month`` and ``day`` with data.

    The view's month is ignored, and stored user types are not recomputed. Unfiltered views get exact
    values for days and for months fully covered by the range (``is_exact``). All other values are
    summed from daily rows, which counts a session once for each day and segment it appears in.
    """
    measures = ("sessions", "orders", "revenue")
    bounds = explode_records(
        {"range_start": span.start, "range_end": span.end}
        for span in dict.fromkeys(ranges)
    )
    no_filters = dict.fromkeys(SEGMENT_COLUMNS, F.lit(ALL))
    grain = F.col("panel")
    period_start = F.col("period_start")
    is_full_month = (F.col("range_start") <= period_start) & (
        F.last_day(period_start) <= F.col("range_end")
    )
    is_exact_month = _is_unfiltered() & (grain == "month") & is_full_month

    starts = {
        "day": F.col("date"),
        "month": month_start("date"),
        "total": F.col("range_start"),
    }
    daily_rows = (
        union_all(
            [
                _explode_filter_combinations(segments).filter(~_is_unfiltered()),
                daily.withColumns(no_filters),
            ]
        )
        .select("date", *SEGMENT_COLUMNS, *measures, bounds)
        .filter(F.col("date").between(F.col("range_start"), F.col("range_end")))
        .select(
            "*",
            explode_records(
                {"panel": name, "period_start": start} for name, start in starts.items()
            ),
        )
    )
    monthly_rows = monthly.select(
        *measures,
        F.lit("month").alias("panel"),
        F.col("month").alias("period_start"),
        bounds,
    )
    totals = views.select(*SEGMENT_COLUMNS, bounds).withColumns(
        {"panel": F.lit("total"), "period_start": starts["total"]}
    )
    keys = ["range_start", "range_end", "panel", "period_start"]
    return (
        union_all(
            [
                daily_rows.filter(~is_exact_month),
                monthly_rows.withColumns(no_filters).filter(is_exact_month),
                totals,
            ]
        )
        .groupBy(*SEGMENT_COLUMNS, *keys)
        .agg(*[coalesce_zero(F.sum(name)).alias(name) for name in measures])
        .join(views, list(SEGMENT_COLUMNS))
        .select(
            "view_id",
            *keys,
            (is_exact_month | _is_unfiltered() & (grain == "day")).alias("is_exact"),
            *measures,
            ratio_or_zero("orders", "sessions").alias("session_cvr"),
            ratio_or_zero("revenue", "orders").alias("aov"),
            ratio_or_zero("revenue", "sessions").alias("revenue_per_session"),
        )
    )


def dimension_values(segments: DataFrame) -> DataFrame:
    """Return the distinct month, channel, device and user type filter options with their sort positions."""
    position_window = Window.partitionBy("dimension").orderBy("value")
    return (
        segments.withColumn("month", month_label("date"))
        .unpivot([], ["month", *SEGMENT_COLUMNS], "dimension", "value")
        .distinct()
        .select(
            "dimension", F.row_number().over(position_window).alias("position"), "value"
        )
    )
