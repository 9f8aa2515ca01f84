"""Checks that run before and after a build: source profiling, data quality audits and mart validation.

Each job returns named result sets for manual review. Findings never fail a job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.events import session_key
from cartlens.functions.rows import explode_records, union_all
from cartlens.operators import profile, quality, validation
from cartlens.operators.events import SESSION, USER, flatten_events, activity_aggregates
from cartlens.periods import DateRange
from cartlens.plans.parallel import run_concurrently
from cartlens.sources.files import ScratchDir
from cartlens.sources.marts import MartStore
from cartlens.sources.schemas import DATE
from cartlens.sources.tables import DEFAULT_LABEL, SnapshotTable

_EVENT_MIX = "profile_event_mix"

PROFILES = {
    "profile_coverage": profile.coverage,
    _EVENT_MIX: profile.event_mix,
    "profile_monthly_kpi": profile.monthly_kpis_by_event,
    "profile_daily_completeness": profile.daily_completeness,
}
QUALITY_CHECKS = {
    "dq_missing_identifiers": quality.missing_identifiers,
    "dq_purchase_quality": quality.purchase_quality,
    "dq_duplicate_transactions": quality.duplicate_transactions,
    "dq_revenue_reconciliation": quality.revenue_reconciliation,
    "dq_session_grain": quality.session_grain,
}
VALIDATIONS = (
    "validate_mart_summary",
    "validate_monthly_rollup",
    "validate_raw_vs_mart",
)

_AUDITED_COLUMNS = (
    "event_dt",
    "event_name",
    USER,
    SESSION,
    "transaction_id",
    "event_count",
    "revenue",
)
# Every multi-row result set has one of these row keys as its first column.
_ROW_KEYS = ("event_name", "event_dt", "month", "transaction_id")


def store_results(
    spark: SparkSession,
    results: Mapping[str, DataFrame],
    output: str,
    label: str = DEFAULT_LABEL,
) -> dict[str, DataFrame]:
    """Write each result set as a table under ``output`` and return DataFrames that read from those tables."""

    def store_result(name: str) -> DataFrame:
        table = SnapshotTable(spark, f"{output}/{name}", results[name].schema)
        table.replace(results[name], label)
        return table.read()

    return dict(zip(results, run_concurrently(spark, store_result, results)))


def profile_source(
    event_log: DataFrame, dates: DateRange, itemized: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Compute the four :data:`PROFILES` in one scan of the event log. The results read from the shared directory.

    Pass materialized ``itemized`` visits for the same events to skip staging. Visits have no event
    names, so the event mix then reads the date, name and user columns from the log.
    """
    events = flatten_events(event_log, dates)
    if itemized is not None:
        return {
            name: compute(events if name == _EVENT_MIX else itemized)
            for name, compute in PROFILES.items()
        }
    grouped_events = events.groupBy(USER, "session_number", "event_dt", "event_name")
    activity = ScratchDir(event_log.sparkSession, "profile").stage(
        grouped_events.agg(*activity_aggregates())
    )
    return {
        name: compute(activity.withColumn(SESSION, session_key()))
        for name, compute in PROFILES.items()
    }


def audit_quality(
    event_log: DataFrame,
    dates: DateRange,
    output: str,
    label: str = DEFAULT_LABEL,
    itemized: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Run the five :data:`QUALITY_CHECKS` and write their results under ``output``.

    All checks read the same snapshot: a projection of the flattened events that is staged once and
    deleted afterwards, or the materialized ``itemized`` visits if provided.
    """
    with ScratchDir(event_log.sparkSession, "audit") as scratch:
        events = (
            scratch.stage(flatten_events(event_log, dates).select(*_AUDITED_COLUMNS))
            if itemized is None
            else itemized
        )
        results = {name: check(events) for name, check in QUALITY_CHECKS.items()}
        return store_results(event_log.sparkSession, results, output, label)


def validate_daily_mart(
    event_log: DataFrame, dates: DateRange, marts: MartStore
) -> dict[str, DataFrame]:
    """Run the three :data:`VALIDATIONS` on the stored daily mart. The last recomputes KPIs from the event log."""
    daily = marts.read("daily_kpi_mart")
    results = (
        validation.mart_summary(daily),
        validation.monthly_rollup(daily),
        validation.reconcile_raw_with_mart(flatten_events(event_log, dates), daily),
    )
    return dict(zip(VALIDATIONS, results))


def _cells(name: str, result: DataFrame) -> DataFrame:
    key_col = result.columns[0] if result.columns[0] in _ROW_KEYS else None
    cells = explode_records(
        {
            "measure": field.name,
            "value": (
                F.lit(None) if field.dataType == DATE else F.col(field.name)
            ).cast("double"),
            "date_value": (
                F.col(field.name) if field.dataType == DATE else F.lit(None)
            ).cast("date"),
        }
        for field in result.schema
        if field.name != key_col
    )
    row_key = (F.col(key_col) if key_col else F.lit(None)).cast("string")
    return result.select(F.lit(name).alias("result"), row_key.alias("row_key"), cells)


def combine_as_report(results: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot result sets with different schemas into one long-format table for logging or alerting."""
    return union_all(_cells(name, result) for name, result in results.items())
