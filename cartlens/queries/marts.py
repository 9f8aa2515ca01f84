"""Queries that build, store, update and export the marts. Each returns rows read back from storage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.rows import union_all
from cartlens.operators import funnel, kpi
from cartlens.operators.validation import (
    control_totals,
    reconcile_marts,
    period_control_totals,
)
from cartlens.periods import Comparison, DateRange
from cartlens.plans import marts as mart_jobs
from cartlens.plans.incremental import IncrementalMarts
from cartlens.plans.refresh import Refresh
from cartlens.queries import inputs
from cartlens.queries.inputs import LATEST_MONTHS, SEASON
from cartlens.sources.schemas import MARTS


def _write_and_read_back(name: str, df: DataFrame) -> DataFrame:
    return inputs.new_mart_store(name, df).read(name)


def daily_kpi_mart(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Build the daily KPI mart: sessions, users, orders, revenue, conversion rates and order value."""
    return _write_and_read_back(
        "daily_kpi_mart", inputs.daily_kpis(spark, data_dir, dates)
    )


def daily_funnel_mart(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Build the daily funnel mart: independent session counts per step, by device and traffic source."""
    return _write_and_read_back(
        "daily_funnel_mart", inputs.daily_funnel(spark, data_dir, dates)
    )


def daily_segment_mart(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Build the daily segment mart for drill-downs: KPIs by device, traffic source and new or returning user."""
    return _write_and_read_back(
        "daily_segment_mart", inputs.segment_kpis(spark, data_dir, dates)
    )


def monthly_kpi_mart(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Build the monthly KPI mart with exact distinct counts, which are not additive across days."""
    return _write_and_read_back(
        "monthly_kpi_mart", kpi.monthly_kpis(inputs.events(spark, data_dir, dates))
    )


def monthly_funnel_mart(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Build the monthly funnel mart: cumulative step counts and sessions that skipped a step."""
    return _write_and_read_back(
        "monthly_funnel_mart",
        funnel.monthly_funnel(inputs.events(spark, data_dir, dates)),
    )


def current_month_kpi_mart(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
) -> DataFrame:
    """Build the single-row scorecard for the current month versus the comparison month."""
    marts = inputs.new_mart_store(
        "monthly_kpi_mart", kpi.monthly_kpis(inputs.events(spark, data_dir, dates))
    )
    mart_jobs.build_scorecard(marts, months)
    return marts.read(mart_jobs.SCORECARD)


def build_marts(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
) -> DataFrame:
    """Build all six marts in one event log scan and return their row counts, date ranges and control totals."""
    marts = inputs.build_mart_store(spark, data_dir, dates, months)
    return union_all(
        control_totals(marts.read(name), mart.period).select(
            F.lit(name).alias("mart"), "*"
        )
        for name, mart in MARTS.items()
    )


def validate_marts_agree(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
) -> DataFrame:
    """Build the marts and reconcile revenue, sessions and orders across them."""
    marts = inputs.build_mart_store(spark, data_dir, dates, months)
    return reconcile_marts({name: marts.read(name) for name in MARTS})


def export_marts_csv(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
) -> DataFrame:
    """Export all marts as CSV for BI tools, and read the segment mart back from its files."""
    marts = inputs.build_mart_store(spark, data_dir, dates, months)
    return mart_jobs.export_marts(marts, inputs.new_output_dir(spark, "exports")).read(
        "daily_segment_mart"
    )


def full_refresh_run(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
) -> DataFrame:
    """Run a refresh through the build step, resume after a simulated restart, and return output row counts."""
    refresh_args = (
        inputs.load_event_log(spark, data_dir),
        dates,
        months,
        inputs.new_output_dir(spark, "refresh"),
        "refresh",
    )
    Refresh(*refresh_args).run(through="build")
    resumed_job = Refresh(*refresh_args)
    resumed_job.run()
    return resumed_job.inventory()


def merge_late_events(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
) -> DataFrame:
    """Build the marts, merge late-arriving events, and return the updated segment mart.

    Late events are split into two batches, delivered during and after the date range. The second
    is submitted twice to simulate a scheduler retry; the merge is idempotent.
    """
    job = IncrementalMarts(
        spark, inputs.build_mart_store(spark, data_dir, dates, months).root
    )
    late_events_df = inputs.table(spark, data_dir, "late_events")
    is_during_range = F.to_date("delivered_at") <= dates.end
    job.merge(late_events_df.filter(is_during_range), "late-during-range")
    for _attempt in range(2):
        job.merge(
            late_events_df.filter(~is_during_range.eqNullSafe(True)), "late-after-range"
        )
    return job.marts.read("daily_segment_mart")


def feed_to_marts_run(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
    days: int = 9,
) -> DataFrame:
    """Build the marts, incrementally load new days from the log and feed, and return control totals per period.

    New days are loaded in two runs. The second is repeated to simulate a scheduler retry; the load is idempotent.
    """
    job = IncrementalMarts(
        spark, inputs.build_mart_store(spark, data_dir, dates, months).root
    )
    event_log_df = inputs.load_event_log(spark, data_dir)
    feed_df = inputs.table(spark, data_dir, "event_feed")
    for day_offset in (days // 2, days, days):
        job.advance(dates.end + timedelta(day_offset), event_log_df, feed_df)
    return union_all(
        period_control_totals(job.marts.read(name), mart.period).select(
            F.lit(name).alias("mart"), "*"
        )
        for name, mart in MARTS.items()
    )
