"""KPI monitoring queries: time series, period comparisons, anomaly detection and forecasting."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import kpi, monitoring, overlapping, series, sketches
from cartlens.operators.events import TRAFFIC_COLUMNS
from cartlens.periods import Comparison, DateRange
from cartlens.queries import inputs
from cartlens.queries.inputs import SEASON
from cartlens.sources.tables import SnapshotTable

_SEGMENT_SERIES_KEYS = (*TRAFFIC_COLUMNS, "user_type")


def _segment_series(spark: SparkSession, data_dir: str, dates: DateRange) -> DataFrame:
    return series.metric_series(
        inputs.segment_kpis(spark, data_dir, dates), _SEGMENT_SERIES_KEYS
    )


def moving_average(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return each segment's daily metrics with a trailing seven-point moving average."""
    return series.moving_average(
        _segment_series(spark, data_dir, dates), _SEGMENT_SERIES_KEYS
    )


def period_delta(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return each segment's daily metrics with the change from its previous recorded day."""
    return series.period_delta(
        _segment_series(spark, data_dir, dates), _SEGMENT_SERIES_KEYS
    )


def series_extremes(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return the latest, maximum and minimum points of each segment's daily metrics."""
    return series.series_extremes(
        _segment_series(spark, data_dir, dates), _SEGMENT_SERIES_KEYS
    )


def trailing_period_comparison(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON, days: int = 28
) -> DataFrame:
    """Compare exact KPIs for the trailing and prior periods. The four-week default keeps weekdays aligned."""
    periods = Comparison.trailing(dates.end, days)
    return kpi.compare_exact_kpis(inputs.events(spark, data_dir, periods.span), periods)


def weekly_kpi_change(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return exact weekly KPIs with week-over-week changes."""
    return kpi.weekly_kpi_change(inputs.events(spark, data_dir, dates))


def rolling_distinct_kpis(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return exact users, sessions and conversion rate over trailing 7- and 28-day windows for each date."""
    return overlapping.rolling_kpis(inputs.events(spark, data_dir, dates))


def exact_kpi_cube(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return exact monthly KPIs for every combination of dashboard filters."""
    return overlapping.kpi_cube(inputs.events(spark, data_dir, dates))


def approx_period_distincts(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Store compact sketches per date and channel, and use them to estimate distinct counts per period."""
    daily_sketches_df = sketches.daily_sketches(inputs.events(spark, data_dir, dates))
    sketch_table = SnapshotTable(
        spark, inputs.new_output_dir(spark, "sketches"), daily_sketches_df.schema
    )
    sketch_table.replace(daily_sketches_df)
    return sketches.estimate_distinct_counts(sketch_table.read(), dates)


def daily_kpi_anomalies(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Detect days when a channel's revenue, sessions or conversion rate fell outside its recent range."""
    return monitoring.detect_daily_anomalies(
        inputs.traffic_sums(spark, data_dir, dates)
    )


def daily_sessions_forecast(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast each channel's sessions for the last ``horizon_days`` days, training on the earlier dates."""
    training_range = DateRange(dates.start, dates.end - timedelta(horizon_days))
    return monitoring.forecast_sessions(
        inputs.traffic_sums(spark, data_dir, dates), training_range, horizon_days
    )
