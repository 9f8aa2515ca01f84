"""Event log profiling: date coverage, event and traffic distributions, and daily completeness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.dates import parse_compact_date_unchecked
from cartlens.functions.measures import coalesce_zero
from cartlens.operators.events import USER, traffic_labels, with_month
from cartlens.operators.kpi import exact_kpis


def _event_count() -> Column:
    """Sum ``event_count`` instead of counting rows, so profiling also works on pre-aggregated events."""
    return coalesce_zero(F.sum("event_count")).alias("event_count")


def _count_events_and_users(events: DataFrame, by: Sequence[str]) -> DataFrame:
    return events.groupBy(*by).agg(
        _event_count(), F.count_distinct(USER).alias("user_count")
    )


def coverage(events: DataFrame) -> DataFrame:
    """Return a single row with the first and last event dates and the day, event and user counts."""
    return events.agg(
        F.min("event_dt").alias("min_event_date"),
        F.max("event_dt").alias("max_event_date"),
        F.count_distinct("event_dt").alias("day_count"),
        _event_count(),
        F.count_distinct(USER).alias("user_count"),
    )


def event_mix(events: DataFrame) -> DataFrame:
    """Count events and users per event name, most frequent first. Misspelled names show up in the tail."""
    return _count_events_and_users(events, ["event_name"]).orderBy(
        F.desc("event_count"), "event_name"
    )


def daily_completeness(events: DataFrame) -> DataFrame:
    """Count events and users per date. Dates with no delivered data have no row."""
    return _count_events_and_users(events, ["event_dt"])


def channel_mapping(events: DataFrame) -> DataFrame:
    """List each source and medium with its channel and traffic counts, to show what maps to ``Other``."""
    return (
        _count_events_and_users(events, ["source", "medium"])
        .withColumns(traffic_labels())
        .select(
            "source",
            "medium",
            "source_medium",
            "channel_group",
            "event_count",
            "user_count",
        )
    )


def monthly_kpis_by_event(activity: DataFrame) -> DataFrame:
    """Compute monthly KPIs. Unlike in the marts, every purchase event counts as an order."""
    return exact_kpis(with_month(activity), ["month"]).select(
        "month",
        "sessions",
        "users",
        "purchasers",
        F.col("purchase_events").alias("orders"),
        "revenue",
        "session_cvr",
        F.try_divide("revenue", "purchase_events").alias("aov"),
    )


def profile_shards(raw_events: DataFrame) -> DataFrame:
    """Return event, parameter and item counts and the timestamp range for each daily shard of nested events."""
    return (
        raw_events.groupBy("event_date")
        .agg(
            F.count("*").alias("event_count"),
            F.sum(coalesce_zero(F.array_size("event_params.key"))).alias("param_count"),
            F.sum(coalesce_zero(F.array_size("items.quantity"))).alias("item_count"),
            F.min("event_timestamp").alias("first_timestamp"),
            F.max("event_timestamp").alias("last_timestamp"),
        )
        .select(parse_compact_date_unchecked("event_date").alias("event_dt"), "*")
        .drop("event_date")
    )
