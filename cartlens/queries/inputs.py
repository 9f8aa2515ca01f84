"""Input table loaders and default reporting periods for the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import funnel, kpi
from cartlens.operators.events import (
    TRAFFIC_COLUMNS,
    flatten_events,
    reusable_visits,
    summarize_visits,
    traffic_labels,
)
from cartlens.periods import Comparison, DateRange
from cartlens.plans.marts import build_marts
from cartlens.sources import schemas
from cartlens.sources.files import ScratchDir
from cartlens.sources.marts import MartStore

SEASON = DateRange(date(2020, 11, 1), date(2021, 1, 31))
LATEST_MONTHS = Comparison.of_months(SEASON.end)

TABLES = {
    "shop_events": schemas.EVENT_SCHEMA,
    "late_events": schemas.LATE_EVENT_SCHEMA,
    "event_feed": schemas.FEED_LINE_SCHEMA,
    "dashboard_exports": schemas.SHOP_EXPORT_SCHEMA,
    "operations_views": schemas.OPERATIONS_VIEW_SCHEMA,
    "trend_views": schemas.TREND_VIEW_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`TABLES` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def load_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested event log."""
    return table(spark, data_dir, "shop_events")


def events(
    spark: SparkSession, data_dir: str, dates: DateRange, keep: Sequence[str] = ()
) -> DataFrame:
    """Return flattened events for a date range."""
    return flatten_events(load_event_log(spark, data_dir), dates, keep)


def visits(spark: SparkSession, data_dir: str, dates: DateRange) -> DataFrame:
    """Return visits for a date range, without timestamps. All KPI marts in a plan share one event log scan."""
    return reusable_visits(events(spark, data_dir, dates))


def daily_kpis(spark: SparkSession, data_dir: str, dates: DateRange) -> DataFrame:
    """Compute the daily KPI mart from the event log."""
    return kpi.daily_kpis(events(spark, data_dir, dates))


def segment_kpis(spark: SparkSession, data_dir: str, dates: DateRange) -> DataFrame:
    """Compute the daily segment mart from the event log."""
    return kpi.segment_kpis(visits(spark, data_dir, dates))


def daily_funnel(spark: SparkSession, data_dir: str, dates: DateRange) -> DataFrame:
    """Compute the daily funnel mart from the event log."""
    return funnel.daily_funnel(summarize_visits(events(spark, data_dir, dates)))


def daily_sums(spark: SparkSession, data_dir: str, dates: DateRange) -> DataFrame:
    """Compute daily KPIs for reports that do not need user counts."""
    return kpi.daily_session_sums(events(spark, data_dir, dates))


def traffic_sums(spark: SparkSession, data_dir: str, dates: DateRange) -> DataFrame:
    """Compute daily segment KPIs for reports that do not need user counts or user types."""
    return kpi.daily_session_sums(
        events(spark, data_dir, dates), TRAFFIC_COLUMNS
    ).withColumns(traffic_labels())


def segment_revenue(spark: SparkSession, data_dir: str, dates: DateRange) -> DataFrame:
    """Compute daily segment revenue for reports that do not need any counts."""
    return kpi.segment_revenue(events(spark, data_dir, dates))


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path for query output."""
    return ScratchDir(spark, purpose).new_folder()


def new_mart_store(name: str, df: DataFrame) -> MartStore:
    """Create a mart store in a new directory and write ``df`` to it as mart ``name``."""
    marts = MartStore(df.sparkSession, new_output_dir(df.sparkSession, "marts"))
    marts.write(name, df)
    return marts


def build_mart_store(
    spark: SparkSession, data_dir: str, dates: DateRange, months: Comparison
) -> MartStore:
    """Build all six marts from the event log and write them to a new directory."""
    return build_marts(
        load_event_log(spark, data_dir), dates, months, new_output_dir(spark, "marts")
    )
