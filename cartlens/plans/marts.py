"""Build the six marts from the event log and export them for BI tools."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from cartlens.operators import funnel, kpi, restate
from cartlens.operators.events import flatten_events, summarize_visits
from cartlens.periods import Comparison, DateRange
from cartlens.plans.parallel import run_concurrently
from cartlens.sources.files import ScratchDir
from cartlens.sources.history import BUILD, Batch
from cartlens.sources.marts import LEDGER, CsvMartStore, MartStore
from cartlens.sources.schemas import MARTS
from cartlens.sources.tables import DEFAULT_LABEL

# Marts computed from visits. The sixth mart, the scorecard, is derived from the monthly KPI mart.
VISIT_MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "daily_kpi_mart": kpi.daily_kpis,
    "daily_funnel_mart": funnel.daily_funnel,
    "daily_segment_mart": kpi.segment_kpis,
    "monthly_kpi_mart": kpi.monthly_kpis,
    "monthly_funnel_mart": funnel.monthly_funnel,
}
VISIT_TABLES = {**VISIT_MARTS, LEDGER: restate.revenue_ledger}
SCORECARD = "current_month_kpi_mart"


def build_scorecard(
    marts: MartStore, months: Comparison, label: str = DEFAULT_LABEL
) -> None:
    """Rebuild the current-month mart from the stored monthly KPI mart."""
    marts.write(
        SCORECARD, kpi.month_scorecard(marts.read("monthly_kpi_mart"), months), label
    )


def build_from_events(
    event_log: DataFrame, dates: DateRange, marts: MartStore, names: Collection[str]
) -> None:
    """Rebuild only the named :data:`VISIT_MARTS`, sharing a single scan of the event log."""
    with ScratchDir(marts.spark, "visits") as scratch:
        visits = scratch.stage(summarize_visits(flatten_events(event_log, dates)))
        run_concurrently(
            marts.spark,
            lambda name: marts.write(name, VISIT_MARTS[name](visits)),
            names,
        )


def write_missing(
    marts: MartStore,
    names: Collection[str],
    compute: Callable[[str], DataFrame],
    label: str,
) -> None:
    """Write the named tables concurrently, skipping any that an earlier attempt already wrote under ``label``."""
    pending_tables = [
        name for name in names if marts.table(name).current_label() != label
    ]
    run_concurrently(
        marts.spark,
        lambda name: marts.write(name, compute(name), label),
        pending_tables,
    )


def finish_build(marts: MartStore) -> None:
    """Compute the marts from the visits stored by the latest build."""
    build_version = marts.history.since_build()[0]
    batch = Batch.of(build_version)
    visits = marts.history.visits([build_version])
    write_missing(
        marts, VISIT_TABLES, lambda name: VISIT_TABLES[name](visits), batch.name
    )
    build_scorecard(marts, batch.months, batch.name)


def build_marts(
    event_log: DataFrame,
    dates: DateRange,
    months: Comparison,
    output: str,
    label: str | None = None,
    itemized: DataFrame | None = None,
) -> MartStore:
    """Rebuild all six marts under ``output`` from the nested events in ``dates``, in one scan of the event log.

    Visits are stored alongside the marts so that late events and new days can be added incrementally.
    Each mart is replaced atomically. To resume an interrupted build, rerun it with the same
    ``label``. Pass materialized ``itemized`` visits for the same events to skip the log scan.
    """
    marts = MartStore(event_log.sparkSession, output)
    batch = Batch(BUILD, label or uuid.uuid4().hex, dates, months)
    if marts.history.current_label() != batch.label:
        if any(
            marts.table(name).current_label() == batch.name for name in VISIT_TABLES
        ):
            raise ValueError(
                f"the marts under {output} hold another build named {batch.name!r}"
            )
        marts.history.add(
            summarize_visits(
                flatten_events(event_log, dates) if itemized is None else itemized
            ),
            batch,
        )
    finish_build(marts)
    return marts


def export_marts(
    marts: MartStore, output: str, label: str = DEFAULT_LABEL
) -> CsvMartStore:
    """Export each stored mart as CSV to its own directory under ``output``, replacing any previous export."""
    exports = CsvMartStore(marts.spark, output)
    run_concurrently(
        marts.spark, lambda name: exports.write(name, marts.read(name), label), MARTS
    )
    return exports
