"""Queries that profile the event log, check data quality and validate the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import kpi, profile, quality, validation
from cartlens.operators.events import flatten_events
from cartlens.periods import DateRange
from cartlens.plans import audits
from cartlens.queries import inputs
from cartlens.queries.inputs import SEASON
from cartlens.sources.schemas import MARTS


def source_profile_run(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return the four event log profiles as one long-format report."""
    return audits.combine_as_report(
        audits.profile_source(inputs.load_event_log(spark, data_dir), dates)
    )


def quality_audit_run(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Run the five data quality checks on one staged copy of the events and return a combined report."""
    results = audits.audit_quality(
        inputs.load_event_log(spark, data_dir),
        dates,
        inputs.new_output_dir(spark, "checks"),
    )
    return audits.combine_as_report(results).drop("date_value")


def mart_validation_run(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Write the daily mart and return its three validations as one report."""
    marts = inputs.new_mart_store(
        "daily_kpi_mart", inputs.daily_kpis(spark, data_dir, dates)
    )
    return audits.combine_as_report(
        audits.validate_daily_mart(inputs.load_event_log(spark, data_dir), dates, marts)
    )


def profile_coverage(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return the event log's date range and its day, event and user counts."""
    return profile.coverage(inputs.events(spark, data_dir, dates))


def profile_event_mix(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Count events and users per event name, most frequent first."""
    return profile.event_mix(inputs.events(spark, data_dir, dates))


def profile_monthly_kpi(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Compute monthly KPIs counting every purchase event as an order, to cross-check the marts."""
    return profile.monthly_kpis_by_event(inputs.events(spark, data_dir, dates))


def profile_daily_completeness(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Count events and users per date to reveal low-volume and missing days."""
    return profile.daily_completeness(inputs.events(spark, data_dir, dates))


def channel_mapping(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return the channel and traffic volume for each source and medium."""
    return profile.channel_mapping(inputs.events(spark, data_dir, dates))


def dq_event_dates(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Report events and revenue excluded from the marts because of invalid or out-of-range dates."""
    return quality.event_date_status(inputs.load_event_log(spark, data_dir), dates)


def dq_missing_identifiers(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Count events with a missing user or session id."""
    return quality.missing_identifiers(inputs.events(spark, data_dir, dates))


def dq_purchase_quality(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Check the transaction ids and revenue of purchase events."""
    return quality.purchase_quality(inputs.events(spark, data_dir, dates))


def dq_duplicate_transactions(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Find transaction ids that appear in more than one purchase event."""
    return quality.duplicate_transactions(inputs.events(spark, data_dir, dates))


def dq_revenue_reconciliation(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return the purchase event count, distinct transaction count and revenue per month."""
    return quality.revenue_reconciliation(inputs.events(spark, data_dir, dates))


def dq_session_grain(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Report events per session by month to validate the session key."""
    return quality.session_grain(inputs.events(spark, data_dir, dates))


def dq_session_parameter(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Report the causes of missing or ambiguous session ids per date, with the affected revenue."""
    return quality.session_parameter_status(
        inputs.events(spark, data_dir, dates, keep=["event_params"])
    )


def tracking_gaps(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Find consecutive days on which a device recorded no events for a funnel step, or no revenue."""
    return quality.tracking_gaps(inputs.events(spark, data_dir, dates), dates)


def duplicate_revenue_impact(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Measure how much of each day's reported revenue comes from duplicate transactions."""
    return quality.duplicate_revenue_impact(inputs.events(spark, data_dir, dates))


def split_sessions(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Find sessions that span multiple dates or segments and so inflate summed mart counts."""
    return quality.split_sessions(inputs.events(spark, data_dir, dates))


def late_event_impact(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Measure how late-arriving events change each day's originally reported sessions, orders and revenue."""
    late_events = flatten_events(inputs.table(spark, data_dir, "late_events"), dates)
    return quality.late_event_impact(inputs.events(spark, data_dir, dates), late_events)


def validate_mart_summary(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return the daily mart's row count, date range and totals."""
    return validation.mart_summary(inputs.daily_kpis(spark, data_dir, dates))


def validate_monthly_rollup(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Roll up the daily mart to monthly KPIs."""
    return validation.monthly_rollup(inputs.daily_kpis(spark, data_dir, dates))


def validate_raw_vs_mart(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Compare exact monthly counts from the events with the daily mart rollup."""
    visits = inputs.visits(spark, data_dir, dates)
    return validation.reconcile_raw_with_mart(visits, kpi.daily_kpis(visits))


def revenue_identity_check(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Check that revenue equals sessions x conversion rate x order value on every segment row."""
    return validation.check_revenue_identity(
        inputs.segment_kpis(spark, data_dir, dates), MARTS["daily_segment_mart"].grain
    )
