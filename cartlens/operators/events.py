"""Transform the nested event log into the two analytics inputs: flat events and visits.

A *visit* aggregates the events that share a user, session, date, device, source and medium.
Flat events and visits share ``VISIT_GRAIN``, ``session_id``, ``event_timestamp``, ``steps`` and ``ADDITIVE_MEASURES``.
Operators with an ``activity`` parameter accept either and return the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.dates import parse_compact_date_unchecked, month_start
from cartlens.functions.events import (
    SESSION_PARAMETER,
    channel_group,
    event_param,
    is_purchase,
    or_not_set,
    session_key,
    source_medium,
    step_bit,
    user_type,
)
from cartlens.functions.rows import enable_shuffle_reuse
from cartlens.periods import DateRange

USER = "user_pseudo_id"
SESSION = "session_id"
TRAFFIC_COLUMNS = ("device_category", "source", "medium")
SEGMENT_COLUMNS = ("channel_group", "device_category", "user_type")
VISIT_GRAIN = (USER, "session_number", "event_dt", *TRAFFIC_COLUMNS)
ADDITIVE_MEASURES = ("event_count", "purchase_events", "revenue")

FLAT_EVENT_COLUMNS = (
    "event_dt",
    "event_timestamp",
    USER,
    "event_name",
    *TRAFFIC_COLUMNS,
    "source_medium",
    "channel_group",
    "transaction_id",
    "purchase_revenue",
    SESSION,
)


def filter_date_range(raw_events: DataFrame, dates: DateRange) -> DataFrame:
    """Filter nested events to those with a valid ``event_date`` within the range.

    The bounds are pushed down to the scan to prune partitions and row groups. The ``IN`` list then
    rejects invalid and malformed dates with a set lookup, without parsing them.
    """
    days = dates.shard_names()
    in_list = ", ".join(f"'{day}'" for day in days)
    return raw_events.filter(
        f"event_date BETWEEN '{days[0]}' AND '{days[-1]}' AND event_date IN ({in_list})"
    )


def flatten_events(
    raw_events: DataFrame, dates: DateRange, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten each event in the date range into a typed row, without deduplication or cleaning.

    In addition to ``FLAT_EVENT_COLUMNS`` and the nested columns listed in ``keep``, each row has:

    - ``session_number``: the second part of ``session_id``, or null if there is no session;
    - ``steps``: the event's bit in the bitmask of tracked events;
    - its contribution to ``ADDITIVE_MEASURES``. ``revenue`` is the purchase amount, or 0 for other
      events, so its sum is null only if every row is a purchase with a null amount.
    """
    # Every date that passes the filter is valid. The fallback only marks the column as non-nullable;
    # otherwise the optimizer would parse the string again for a null check before each join on the date.
    event_date = F.coalesce(
        parse_compact_date_unchecked("event_date"), F.lit(dates.start)
    )
    flat_events = filter_date_range(raw_events, dates).select(
        event_date.alias("event_dt"),
        "event_timestamp",
        "event_name",
        USER,
        F.when(F.col(USER).isNotNull(), event_param(SESSION_PARAMETER)).alias(
            "session_number"
        ),
        F.col("device.category").alias("device_category"),
        or_not_set("traffic_source.source").alias("source"),
        or_not_set("traffic_source.medium").alias("medium"),
        "ecommerce.transaction_id",
        "ecommerce.purchase_revenue",
        step_bit().alias("steps"),
        F.lit(1).cast("long").alias("event_count"),
        is_purchase().cast("long").alias("purchase_events"),
        F.when(is_purchase(), F.col("ecommerce.purchase_revenue"))
        .otherwise(0.0)
        .alias("revenue"),
        *keep,
    )
    return flat_events.withColumns({**traffic_labels(), SESSION: session_key()})


def traffic_labels() -> dict[str, Column]:
    """Return the two columns derived from ``source`` and ``medium``."""
    return {"source_medium": source_medium(), "channel_group": channel_group()}


def with_month(activity: DataFrame) -> DataFrame:
    """Add ``month``, the first day of the month of ``event_dt``."""
    return activity.withColumn("month", month_start("event_dt"))


def filter_session_rows(activity: DataFrame) -> DataFrame:
    """Keep only rows that belong to a session."""
    return activity.filter(F.col("session_number").isNotNull())


def activity_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up activity rows to a coarser grain."""
    return [
        F.bit_or("steps").alias("steps"),
        *[F.sum(name).alias(name) for name in ADDITIVE_MEASURES],
    ]


def summarize_visits(activity: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per visit, retaining what the marts need at a fraction of the log's size.

    ``event_timestamp`` is the earliest event's timestamp, with nulls ordered first.
    Partial aggregation runs before the shuffle, so at most one row per task and visit is shuffled,
    regardless of session length. ``apart`` lists additional grouping columns.
    """
    first_ts = F.when(
        F.bool_and(F.col("event_timestamp").isNotNull()), F.min("event_timestamp")
    )
    visits = activity.groupBy(*VISIT_GRAIN, *apart).agg(
        first_ts.alias("event_timestamp"), *activity_aggregates()
    )
    return visits.withColumn(SESSION, session_key())


def itemize_visits(events: DataFrame) -> DataFrame:
    """Aggregate each visit to one row per purchase ``transaction_id`` and one row for all other events.

    Only purchases keep their ``event_name`` and ``transaction_id``, which is enough for both the quality checks
    and the marts. Use :func:`summarize_visits` to roll the result up to one row per visit.
    """
    purchase_cols = {
        name: F.when(is_purchase(), F.col(name))
        for name in ("event_name", "transaction_id")
    }
    return summarize_visits(
        events.withColumns(purchase_cols), apart=list(purchase_cols)
    )


def reusable_visits(
    activity: DataFrame, measures: Sequence[str] = ("steps", *ADDITIVE_MEASURES)
) -> DataFrame:
    """Return visits with the given ``measures``, sharing one scan across all plan branches that read them."""
    visits = summarize_visits(activity).select(*VISIT_GRAIN, *measures)
    return enable_shuffle_reuse(visits).withColumn(SESSION, session_key())


def first_seen_dates(activity: DataFrame) -> DataFrame:
    """Return the earliest ``event_dt`` for each non-null user."""
    return (
        activity.filter(F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(F.min("event_dt").alias("event_dt"))
    )


def with_user_type(df: DataFrame, activity: DataFrame) -> DataFrame:
    """Add ``user_type``. A user counts as new throughout their first-seen date in ``activity``.

    Joining on both user *and* date spreads a high-volume user across partitions and leaves a plain
    shuffle on both sides, which adaptive query execution can split further. Rows with a null user
    are never new, so their join key is built from the traffic columns purely to reduce skew.
    """
    first_seen = first_seen_dates(activity).select(
        F.col(USER).alias("visitor"), "event_dt", F.lit(True).alias("is_first_date")
    )
    null_user_salt = F.concat_ws(
        "", *[name for name in TRAFFIC_COLUMNS if name in df.columns]
    )
    return (
        df.withColumn("visitor", F.coalesce(USER, null_user_salt))
        .join(first_seen, ["visitor", "event_dt"], "left")
        .withColumn("user_type", user_type(F.isnotnull(USER) & F.col("is_first_date")))
        .drop("visitor", "is_first_date")
    )


def with_segments(df: DataFrame) -> DataFrame:
    """Add ``source_medium``, ``channel_group`` and ``user_type``. Reads ``df`` twice; see :func:`reusable_visits`."""
    return with_user_type(df, df).withColumns(traffic_labels())
