"""Ingestion queries for event shards, the JSON feed, flattened events and shop CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import profile
from cartlens.operators.events import FLAT_EVENT_COLUMNS
from cartlens.periods import DateRange
from cartlens.queries import inputs
from cartlens.queries.inputs import SEASON
from cartlens.sources.event_log import EventShards
from cartlens.sources.feed import FeedStore, line_outcomes
from cartlens.sources.shop_exports import parse_all_shop_marts


def scan_event_shards(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Write the event log as daily shards, then read and profile the shards in the date range."""
    shards = EventShards(spark, inputs.new_output_dir(spark, "shards"))
    shards.store(inputs.load_event_log(spark, data_dir))
    return profile.profile_shards(shards.scan(dates))


def ingest_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON feed into daily shards and a quarantine, and return each line's ingestion status."""
    store = FeedStore(spark, inputs.new_output_dir(spark, "feed"))
    store.ingest(inputs.table(spark, data_dir, "event_feed"))
    return line_outcomes(store.lines())


def flat_events(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return one typed, flattened row per event, with its date, session key and channel."""
    return inputs.events(spark, data_dir, dates).select(*FLAT_EVENT_COLUMNS)


def load_mart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each shop's three CSV exports into typed rows."""
    return parse_all_shop_marts(inputs.table(spark, data_dir, "dashboard_exports"))
