"""Queries that replay stored tables through the streaming jobs and return the stored output."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartlens.periods import DateRange
from cartlens.queries import inputs
from cartlens.queries.inputs import SEASON
from cartlens.sources.feed import FeedStore, daily_ingestion_stats
from cartlens.sources.files import ScratchDir, make_folder
from cartlens.sources.marts import MartStore
from cartlens.sources.schemas import CORE_EVENT_SCHEMA, FEED_LINE_SCHEMA
from cartlens.streaming import alerts, ingest, marts, visitors
from cartlens.streaming.runner import read_folder_stream, replay_as_stream

NUM_BATCHES = 3

StreamingJob = Callable[[DataFrame], StreamingQuery]

_SESSION_EVENT_COLUMNS = ("event_date", "event_name", "user_pseudo_id", "event_params")


def _replay_log(
    spark: SparkSession, data_dir: str, needed: Sequence[str], job: StreamingJob
) -> None:
    """Replay the ``needed`` columns of the event log through a streaming job."""
    with ScratchDir(spark, "replay") as scratch:
        event_stream = replay_as_stream(
            spark,
            inputs.table_path(data_dir, "shop_events"),
            CORE_EVENT_SCHEMA,
            NUM_BATCHES,
            scratch,
            needed,
        )
        job(event_stream).awaitTermination()


def _replay_log_then_late_events(
    spark: SparkSession, data_dir: str, needed: Sequence[str], job: StreamingJob
) -> None:
    """Replay the event log through a job, append late-arriving events, and resume from the checkpoint."""
    with ScratchDir(spark, "replay") as scratch:
        landing_dir = make_folder(spark, scratch.new_folder())
        event_stream = replay_as_stream(
            spark,
            inputs.table_path(data_dir, "shop_events"),
            CORE_EVENT_SCHEMA,
            NUM_BATCHES - 1,
            scratch,
            needed,
        )
        combined_stream = event_stream.unionByName(
            read_folder_stream(spark, landing_dir, CORE_EVENT_SCHEMA)
        )
        job(combined_stream).awaitTermination()
        late_events_df = spark.read.schema(CORE_EVENT_SCHEMA).parquet(
            inputs.table_path(data_dir, "late_events")
        )
        late_events_df.select(*needed).write.parquet(landing_dir, mode="append")
        job(combined_stream).awaitTermination()


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON feed as a stream, and count the stored lines per status and day."""
    store = FeedStore(spark, inputs.new_output_dir(spark, "feed"))
    with ScratchDir(spark, "replay") as scratch:
        feed_stream = replay_as_stream(
            spark,
            inputs.table_path(data_dir, "event_feed"),
            FEED_LINE_SCHEMA,
            NUM_BATCHES,
            scratch,
        )
        ingest.ingest_feed(feed_stream, store).awaitTermination()
    return daily_ingestion_stats(store.lines())


def stream_daily_kpis(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Update the daily KPI mart with exact values in each micro-batch."""
    store = MartStore(spark, inputs.new_output_dir(spark, "marts"))
    required_columns = (*_SESSION_EVENT_COLUMNS, "ecommerce")
    _replay_log(
        spark,
        data_dir,
        required_columns,
        lambda stream: marts.keep_daily_kpis(stream, dates, store),
    )
    return store.read("daily_kpi_mart")


def stream_monthly_funnel(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Maintain an exact monthly funnel mart, even when a session's events arrive weeks apart."""
    store = MartStore(spark, inputs.new_output_dir(spark, "marts"))
    _replay_log_then_late_events(
        spark,
        data_dir,
        _SESSION_EVENT_COLUMNS,
        lambda stream: marts.keep_monthly_funnel(stream, dates, store),
    )
    return store.read("monthly_funnel_mart")


def stream_new_returning_users(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Count new and returning users per date, correcting earlier dates as late events arrive."""
    table = visitors.user_counts_table(spark, inputs.new_output_dir(spark, "users"))
    required_columns = ("event_date", "user_pseudo_id")
    _replay_log_then_late_events(
        spark,
        data_dir,
        required_columns,
        lambda stream: visitors.keep_user_counts(stream, dates, table),
    )
    return table.read()


def stream_duplicate_transactions(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return an alert for each transaction ID that appears on more than one purchase."""
    table = alerts.duplicate_alerts_table(spark, inputs.new_output_dir(spark, "alerts"))
    required_columns = ("event_date", "event_name", "ecommerce")
    _replay_log(
        spark,
        data_dir,
        required_columns,
        lambda stream: alerts.watch_duplicate_transactions(stream, dates, table),
    )
    return table.read()


def stream_abandoned_checkouts(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return checkouts that were not followed by a purchase within 30 minutes."""
    table = alerts.checkouts_table(spark, inputs.new_output_dir(spark, "checkouts"))
    required_columns = (*_SESSION_EVENT_COLUMNS, "event_timestamp")
    _replay_log(
        spark,
        data_dir,
        required_columns,
        lambda stream: alerts.watch_checkouts(stream, dates, table),
    )
    return alerts.abandoned_checkouts(table)
