"""Incrementally update marts with late-arriving events and new days, matching a full rebuild."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.rows import union_all
from cartlens.operators import restate
from cartlens.operators.events import flatten_events, summarize_visits
from cartlens.periods import Comparison, DateRange
from cartlens.plans.marts import (
    SCORECARD,
    VISIT_TABLES,
    build_scorecard,
    finish_build,
    write_missing,
)
from cartlens.sources.feed import FeedStore
from cartlens.sources.files import ScratchDir
from cartlens.sources.history import MERGE, Batch
from cartlens.sources.marts import LEDGER, MartStore
from cartlens.sources.schemas import MARTS
from cartlens.sources.tables import Version

_SEGMENT_MART = "daily_segment_mart"
_RESTATE_FUNCTIONS = {
    LEDGER: restate.restate_ledger,
    "daily_kpi_mart": restate.restate_kpis,
    "daily_funnel_mart": restate.restate_daily_funnel,
    "monthly_kpi_mart": restate.restate_kpis,
    "monthly_funnel_mart": restate.restate_monthly_funnel,
}


def _recompute_before_and_after(
    table_name: str,
    history: DataFrame,
    new_visits: DataFrame,
    first_new_day: date | None,
) -> tuple[DataFrame, DataFrame]:
    """Compute a table over the affected visits, before and after applying the batch.

    Late events can change any period. A batch starting at ``first_new_day`` cannot change periods that
    ended before it, so they are excluded from both sides, where they would cancel out.
    """
    compute = VISIT_TABLES[table_name]
    if first_new_day is None:
        prior_visits = history
    elif table_name in (LEDGER, _SEGMENT_MART):
        # These tables have a daily grain, but earlier visits are still needed to identify new users.
        return compute(history.limit(0)), compute(
            union_all([history, new_visits])
        ).filter(F.col("date") >= first_new_day)
    elif MARTS[table_name].period == "month" and first_new_day.day > 1:
        prior_visits = history.filter(F.col("event_dt") >= first_new_day.replace(day=1))
    else:
        prior_visits = history.limit(0)
    return compute(prior_visits), compute(union_all([prior_visits, new_visits]))


class IncrementalMarts:
    """Incrementally updates the marts that a build or refresh wrote under ``output``.

    The date range and comparison months are stored with the marts. Each batch is aggregated to visits
    and persisted. The update looks up earlier visits for the batch's users and recomputes only the
    sessions it extends and the first-seen dates it changes. Appending new days does not recompute
    closed periods, and the event log is never rescanned. Every update first completes any interrupted work.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self.marts = MartStore(spark, output)
        self.feed = FeedStore(spark, f"{self.marts.root}/feed")

    def _batches(self) -> list[Batch]:
        if not (versions := self.marts.history.since_build()):
            raise FileNotFoundError(f"no marts have been built under {self.marts.root}")
        return list(map(Batch.of, versions))

    @property
    def dates(self) -> DateRange:
        """The date range covered by the marts."""
        return self._batches()[-1].dates

    def merge(self, events: DataFrame, batch_id: str) -> None:
        """Merge late-arriving nested events within the covered date range. Idempotent per ``batch_id``."""
        self._catch_up()
        batches = self._batches()
        if batch_id not in {batch.name for batch in batches}:
            self._add(
                events,
                batches[-1].dates,
                batches[-1]._replace(kind=MERGE, name=batch_id),
            )

    def advance(
        self,
        end: date,
        events: DataFrame | None = None,
        feed_lines: DataFrame | None = None,
    ) -> None:
        """Extend the marts through ``end`` and make its month the current month.

        Input comes from nested ``events``, the collector's ``feed_lines``, or both; events outside the
        new days are excluded. Lines are ingested through :attr:`feed`, which deduplicates them and
        quarantines invalid ones. Nothing is added if ``end`` is already covered.
        """
        self._catch_up()
        covered_dates = self.dates
        batch_id = f"through-{end}"
        if end <= covered_dates.end:
            return
        if feed_lines is not None:
            self.feed.ingest(feed_lines, batch_id)
        new_dates = DateRange(covered_dates.end + timedelta(1), end)
        new_events = (
            self.feed.scan(new_dates)
            if events is None
            else union_all([self.feed.scan(new_dates), events])
        )
        self._add(
            new_events,
            new_dates,
            Batch(
                MERGE,
                batch_id,
                DateRange(covered_dates.start, end),
                Comparison.of_months(end),
            ),
        )

    def _add(self, events: DataFrame, dates: DateRange, batch: Batch) -> None:
        self.marts.history.add(summarize_visits(flatten_events(events, dates)), batch)
        self._catch_up()

    def _catch_up(self) -> None:
        batch_ids = [batch.name for batch in self._batches()]
        versions = self.marts.history.since_build()
        labels = {
            name: self.marts.table(name).current_label()
            for name in (*VISIT_TABLES, SCORECARD)
        }
        if set(labels.values()) - {
            None,
            *(Batch.of(version).name for version in self.marts.history.versions()),
        }:
            raise ValueError(
                f"a mart under {self.marts.root} was replaced by another job; build them again"
            )
        # The scorecard is written last, so its label identifies the latest batch applied to all marts.
        if labels[SCORECARD] not in batch_ids:
            finish_build(self.marts)
            labels[SCORECARD] = batch_ids[0]
        for index in range(batch_ids.index(labels[SCORECARD]) + 1, len(versions)):
            self._restate(versions[:index], versions[index])

    def _restate(self, prior_versions: Sequence[Version], version: Version) -> None:
        marts = self.marts
        batch = Batch.of(version)
        new_visits = self.marts.history.visits([version])
        covered_dates = Batch.of(prior_versions[-1]).dates
        first_new_day = (
            covered_dates.end + timedelta(1)
            if batch.dates.end > covered_dates.end
            else None
        )
        with ScratchDir(self._spark, "merge") as scratch:
            candidates = marts.history.visits_near(prior_versions, new_visits, scratch)
            history = scratch.stage(
                restate.affected_history(
                    candidates, new_visits, only_new_days=first_new_day is not None
                )
            )

            def restate_table(name: str) -> DataFrame:
                prior_visits = (
                    history
                    if name == LEDGER
                    else history.withColumn("revenue", F.lit(None).cast("double"))
                )
                restate_args = marts.read(name), *_recompute_before_and_after(
                    name, prior_visits, new_visits, first_new_day
                )
                if name == _SEGMENT_MART:
                    return restate.restate_segments(*restate_args, marts.read(LEDGER))
                return _RESTATE_FUNCTIONS[name](*restate_args)

            write_missing(marts, _RESTATE_FUNCTIONS, restate_table, batch.name)
            write_missing(marts, [_SEGMENT_MART], restate_table, batch.name)
        build_scorecard(marts, batch.months, batch.name)
