"""Alerts on a stream of nested events: duplicate transactions and abandoned checkouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.events import (
    MICROS_PER_MINUTE,
    PURCHASE,
    is_purchase,
    time_bucket,
)
from cartlens.functions.rows import struct_array
from cartlens.operators.events import SESSION, flatten_events, filter_session_rows
from cartlens.operators.quality import transaction_totals
from cartlens.periods import DateRange
from cartlens.sources.schemas import DATE, FLAG, INTEGER, REAL, TEXT, struct
from cartlens.sources.tables import UpsertTable
from cartlens.streaming.runner import start

DUPLICATE_ALERT = struct(
    transaction_id=TEXT,
    purchase_event_count=INTEGER,
    revenue_sum=REAL,
    first_date=DATE,
    last_date=DATE,
)
CHECKOUT = struct(
    session_id=TEXT, checkout_timestamp=INTEGER, event_dt=DATE, is_abandoned=FLAG
)


def duplicate_alerts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the sink table for :func:`watch_duplicate_transactions`."""
    return UpsertTable(spark, path, DUPLICATE_ALERT, ["transaction_id"])


def watch_duplicate_transactions(
    log: DataFrame, dates: DateRange, alerts: UpsertTable, interval: str | None = None
) -> StreamingQuery:
    """Create an alert on the second purchase event for a transaction ID and update it on each subsequent one."""
    duplicates = transaction_totals(flatten_events(log, dates)).filter(
        F.col("purchase_event_count") > 1
    )
    return start(
        f"duplicate transactions, {dates}", duplicates, alerts, alerts.upsert, interval
    )


def checkouts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the sink table for :func:`watch_checkouts`."""
    return UpsertTable(spark, path, CHECKOUT, [SESSION, "checkout_timestamp"])


def abandoned_checkouts(checkouts: UpsertTable) -> DataFrame:
    """Return the checkouts flagged as abandoned based on the events received so far."""
    return checkouts.read().filter("is_abandoned").drop("is_abandoned")


def _build_time_bucket_records(events: DataFrame, minutes: int) -> DataFrame:
    """Emit one record per checkout and two per purchase: one for its time bucket and one for the previous bucket."""
    event_time = F.col("event_timestamp")
    bucket = time_bucket(minutes)
    defaults = {
        "slice": bucket,
        "checkout": None,
        "last_purchase": None,
        "next_purchase": None,
    }
    purchase_records = struct_array(
        [
            {**defaults, "last_purchase": event_time},
            {**defaults, "slice": bucket - 1, "next_purchase": event_time},
        ]
    )
    checkout_records = struct_array(
        [
            {
                **defaults,
                "checkout": F.struct(
                    event_time.alias("checkout_timestamp"), "event_dt"
                ),
            }
        ]
    )
    is_relevant = (
        F.col("event_name").isin("begin_checkout", PURCHASE) & event_time.isNotNull()
    )
    event_records = F.when(is_purchase(), purchase_records).otherwise(checkout_records)
    return filter_session_rows(events.filter(is_relevant)).select(
        SESSION, F.inline(event_records)
    )


def watch_checkouts(
    log: DataFrame,
    dates: DateRange,
    checkouts: UpsertTable,
    interval: str | None = None,
    minutes: int = 30,
) -> StreamingQuery:
    """Track checkouts that are not followed by a purchase in the same session within ``minutes``.

    A checkout is flagged as abandoned on arrival and cleared when its purchase arrives, however late.
    Events are grouped into time buckets of ``minutes`` each, so a checkout's status depends on only two
    purchases: the last in its own bucket and the first in the next. The state per session and bucket holds
    those two purchases and the bucket's checkouts. Each micro-batch upserts only checkouts in updated buckets.
    """
    bucket_state = (
        _build_time_bucket_records(flatten_events(log, dates), minutes)
        .groupBy(SESSION, "slice")
        .agg(
            F.collect_set("checkout").alias("checkouts"),
            F.max("last_purchase").alias("last_purchase"),
            F.min("next_purchase").alias("next_purchase"),
        )
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        checkout_time = F.col("checkout_timestamp")
        is_completed = (F.col("last_purchase") >= checkout_time) | (
            F.col("next_purchase") - checkout_time <= minutes * MICROS_PER_MINUTE
        )
        flagged_df = batch_df.select("*", F.inline("checkouts")).withColumn(
            "is_abandoned", ~is_completed.eqNullSafe(True)
        )
        checkouts.upsert(
            flagged_df.groupBy(SESSION, checkout_time, "is_abandoned").agg(
                F.min("event_dt").alias("event_dt")
            ),
            label,
        )

    return start(
        f"checkouts, {dates}, {minutes} minutes",
        bucket_state,
        checkouts,
        upsert_batch,
        interval,
    )
