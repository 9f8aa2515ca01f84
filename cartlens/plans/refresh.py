"""End-to-end refresh pipeline from raw events to CSV exports, resumable between and within stages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.events import session_key
from cartlens.functions.rows import union_all
from cartlens.operators.events import SESSION, flatten_events, itemize_visits
from cartlens.periods import Comparison, DateRange
from cartlens.plans import audits
from cartlens.plans.marts import build_marts, export_marts
from cartlens.plans.parallel import run_concurrently
from cartlens.sources.files import ScratchDir
from cartlens.sources.marts import CsvExport, CsvMartStore, MartStore
from cartlens.sources.schemas import MARTS
from cartlens.sources.tables import SnapshotTable

logger = logging.getLogger(__name__)

# Stages in execution order, mapped to their output tables.
STAGES = {
    "profile": tuple(audits.PROFILES),
    "audit": tuple(audits.QUALITY_CHECKS),
    "build": tuple(MARTS),
    "validate": audits.VALIDATIONS,
    "export": tuple(MARTS),
}


class Refresh:
    """A single refresh run that writes ``checks``, ``marts`` and ``exports`` under ``output``.

    Every table is written with a label derived from ``run_id`` and the run parameters, and a stage is
    complete when all its tables have that label. Restarting the same run therefore resumes
    at the first incomplete stage, while a new ``run_id`` triggers a full refresh.

    The profile, audit and build stages share one pre-aggregated copy of the event log, which is deleted
    when :meth:`run` exits. Validation recomputes from the raw log, so it also verifies that aggregation.
    """

    def __init__(
        self,
        event_log: DataFrame,
        dates: DateRange,
        months: Comparison,
        output: str,
        run_id: str,
    ) -> None:
        self._spark = event_log.sparkSession
        self._log = event_log
        self._dates = dates
        self._months = months
        self._label = f"{run_id}.{dates.start}.{dates.end}.{months.previous.start}.{months.current.start}"
        self._checks = f"{output}/checks"
        self.marts = MartStore(self._spark, f"{output}/marts")
        self.exports = CsvMartStore(self._spark, f"{output}/exports")

    def table(self, stage: str, name: str) -> SnapshotTable | CsvExport:
        """Return the table or CSV export for the named output of a stage."""
        store = {"build": self.marts, "export": self.exports}.get(stage)
        return (
            store.table(name)
            if store
            else SnapshotTable(self._spark, f"{self._checks}/{name}")
        )

    def run(self, through: str = "export") -> list[str]:
        """Run the pending stages up to and including ``through``, and return their names."""
        requested_stages = list(STAGES)[: list(STAGES).index(through) + 1]
        pending_stages = [
            stage for stage in requested_stages if not self._is_finished(stage)
        ]
        with ScratchDir(self._spark, "itemized") as scratch:
            # The build stage alone scans the log at most once, so it does not benefit from staging.
            itemized = (
                self._itemized_visits(scratch)
                if {"profile", "audit"} & set(pending_stages)
                else None
            )
            for stage in pending_stages:
                logger.info("refresh %s: starting stage %s", self._label, stage)
                self._run_stage(stage, itemized)
        return pending_stages

    def _itemized_visits(self, scratch: ScratchDir) -> DataFrame:
        itemized = itemize_visits(flatten_events(self._log, self._dates))
        return scratch.stage(itemized.drop(SESSION)).withColumn(SESSION, session_key())

    def _run_stage(self, stage: str, itemized: DataFrame | None) -> None:
        event_log = self._log
        dates = self._dates
        label = self._label

        def store_checks(results: dict[str, DataFrame]) -> None:
            audits.store_results(self._spark, results, self._checks, label)

        actions = {
            "profile": lambda: store_checks(
                audits.profile_source(event_log, dates, itemized)
            ),
            "audit": lambda: audits.audit_quality(
                event_log, dates, self._checks, label, itemized
            ),
            "build": lambda: build_marts(
                event_log, dates, self._months, self.marts.root, label, itemized
            ),
            "validate": lambda: store_checks(
                audits.validate_daily_mart(event_log, dates, self.marts)
            ),
            "export": lambda: export_marts(self.marts, self.exports.root, label),
        }
        actions[stage]()

    def _is_finished(self, stage: str) -> bool:
        return all(
            self.table(stage, name).current_label() == self._label
            for name in STAGES[stage]
        )

    def inventory(self) -> DataFrame:
        """Return one row per stage and output, with the row count read from storage."""

        def count_rows(stage_output: tuple[int, str, str]) -> DataFrame:
            stage_no, stage, name = stage_output
            key_cols = [
                F.lit(stage_no).alias("stage_no"),
                F.lit(stage).alias("stage"),
                F.lit(name).alias("output"),
            ]
            return (
                self.table(stage, name)
                .read()
                .select(*key_cols, F.count("*").alias("row_count"))
            )

        outputs = [
            (stage_no, stage, name)
            for stage_no, stage in enumerate(STAGES, start=1)
            for name in STAGES[stage]
        ]
        return union_all(run_concurrently(self._spark, count_rows, outputs))
