"""Dashboard queries for the shop's saved views and for other shops' exports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import kpi, operations, shop_pages, trends
from cartlens.periods import Comparison, DateRange
from cartlens.plans import reports
from cartlens.queries import inputs
from cartlens.queries.inputs import LATEST_MONTHS, SEASON
from cartlens.sources.shop_exports import (
    EXPORTED_MARTS,
    parse_all_shop_marts,
    parse_shop_mart,
)

# The full season, the holiday period, and the last four weeks.
REPORTED_RANGES = (
    SEASON,
    DateRange(date(2020, 11, 18), date(2021, 1, 10)),
    DateRange.ending(SEASON.end, 28),
)


def _operations_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "operations_views")


def _trend_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "trend_views")


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "dashboard_exports")


def segment_totals(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return KPIs for each saved view, filtered by its month, channel, device and user type."""
    return operations.segment_totals(
        inputs.segment_kpis(spark, data_dir, dates), _operations_views(spark, data_dir)
    )


def segment_daily_series(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return daily KPIs for each saved view, summed across its segments."""
    segments_df = inputs.segment_kpis(spark, data_dir, dates)
    return operations.segment_daily_series(
        segments_df, _operations_views(spark, data_dir)
    )


def daily_trend(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return each saved view's daily trend: exact if unfiltered, otherwise summed across segments."""
    visits_df = inputs.visits(spark, data_dir, dates)
    views_df = _operations_views(spark, data_dir)
    return operations.daily_trend(
        kpi.daily_kpis(visits_df), kpi.segment_kpis(visits_df), views_df
    )


def kpi_context(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return each saved view's KPIs for the selected month and the previous month."""
    visits_df = inputs.visits(spark, data_dir, dates)
    views_df = _operations_views(spark, data_dir)
    return operations.kpi_context(
        kpi.monthly_kpis(visits_df), kpi.segment_kpis(visits_df), views_df
    )


def kpi_scorecard(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return five KPI cards with month-over-month changes for each saved view."""
    return operations.kpi_scorecard(kpi_context(spark, data_dir, dates))


def kpi_decomposition(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return the month-over-month change in revenue and its factors for each saved view."""
    return operations.kpi_decomposition(kpi_context(spark, data_dir, dates))


def segment_risk(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return the bottom six segments by revenue change for each saved view."""
    return operations.segment_risk(
        inputs.segment_revenue(spark, data_dir, dates),
        _operations_views(spark, data_dir),
    )


def dimension_values(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return the dimension values available in the dashboard filters."""
    return operations.dimension_values(inputs.segment_revenue(spark, data_dir, dates))


def period_totals(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return period totals for each saved trend view."""
    return trends.period_totals(
        inputs.daily_sums(spark, data_dir, dates), _trend_views(spark, data_dir)
    )


def weekday_seasonality(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return mean daily revenue by weekday for each saved trend view."""
    return trends.weekday_seasonality(
        inputs.daily_sums(spark, data_dir, dates), _trend_views(spark, data_dir)
    )


def kpi_trend(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return each saved trend view's daily, weekly or monthly time series with its moving average."""
    return trends.kpi_trend(
        inputs.daily_sums(spark, data_dir, dates), _trend_views(spark, data_dir)
    )


def period_detail(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return four metrics and their changes for the clicked period of each saved trend view."""
    return trends.period_detail(
        inputs.daily_sums(spark, data_dir, dates), _trend_views(spark, data_dir)
    )


def mart_report_run(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
) -> DataFrame:
    """Build the marts, then compute both pages for all saved views from the marts only, one row per cell."""
    marts = inputs.build_mart_store(spark, data_dir, dates, months)
    return reports.saved_reports(
        marts, _operations_views(spark, data_dir), _trend_views(spark, data_dir)
    )


def date_range_report(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
    ranges: Sequence[DateRange] = REPORTED_RANGES,
) -> DataFrame:
    """Build the marts and return total, monthly and daily KPIs for each saved view and date range."""
    marts = inputs.build_mart_store(spark, data_dir, dates, months)
    return reports.range_report(marts, _operations_views(spark, data_dir), ranges)


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each shop's exported daily KPIs by week."""
    return trends.weekly_rollup(
        parse_shop_mart(_exports(spark, data_dir), "daily_kpi"), ["shop_id"]
    )


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each shop's exported daily KPIs by month and compare with its exact monthly session counts."""
    exports_df = _exports(spark, data_dir)
    return shop_pages.monthly_rollup_with_drift(
        parse_shop_mart(exports_df, "daily_kpi"),
        parse_shop_mart(exports_df, "monthly_kpi"),
    )


def operations_dashboard(
    spark: SparkSession, data_dir: str, months: Comparison = LATEST_MONTHS
) -> DataFrame:
    """Build the operations page (cards, charts and risks) for each shop that has all three exports."""
    complete_exports_df = _exports(spark, data_dir).dropna()
    daily_df, monthly_df, segments_df = (
        parse_shop_mart(complete_exports_df, name) for name in EXPORTED_MARTS
    )
    return shop_pages.operations_page(daily_df, monthly_df, segments_df, months)


def trend_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each shop's trend page: totals, revenue series, min/max, latest day and weekday seasonality."""
    return shop_pages.trend_page(
        parse_shop_mart(_exports(spark, data_dir), "daily_kpi")
    )


def export_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue across each shop's three exports and flag missing or duplicate dates."""
    return shop_pages.check_export_consistency(
        parse_all_shop_marts(_exports(spark, data_dir))
    )
