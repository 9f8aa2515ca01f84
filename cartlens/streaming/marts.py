"""Marts updated incrementally from a stream of nested events, matching their batch builds after every micro-batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.events import EVENT_BITS, FUNNEL_STEPS, has_steps
from cartlens.functions.rows import explode_records
from cartlens.operators.events import (
    SESSION,
    USER,
    flatten_events,
    filter_session_rows,
    with_month,
)
from cartlens.operators.funnel import cumulative_conditions, with_cumulative_rates
from cartlens.operators.kpi import with_orders_and_ratios
from cartlens.periods import DateRange
from cartlens.sources.marts import MartStore
from cartlens.streaming.increments import (
    upsert_increments,
    get_counter_changes,
    is_first_count,
    with_running_counters,
)
from cartlens.streaming.runner import start


def keep_daily_kpis(
    log: DataFrame, dates: DateRange, marts: MartStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``daily_kpi_mart``. The state has one row per (date, session) and per (date, user)."""
    name = "daily_kpi_mart"
    keys = [SESSION, USER, "date"]
    counters = ["event_count", "purchase_events"]
    entity_records = explode_records(
        [
            {SESSION: F.col(SESSION), USER: None, "revenue": F.col("revenue")},
            {SESSION: None, USER: F.col(USER), "revenue": None},
        ]
    )
    events = flatten_events(log, dates).select(
        F.col("event_dt").alias("date"), *counters, entity_records
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        is_session = F.isnotnull(SESSION)
        is_user = F.isnotnull(USER)
        first_seen_flags = {
            "sessions": is_session & is_first_count("event_count"),
            "users": is_user & is_first_count("event_count"),
            "purchasers": is_user & is_first_count("purchase_events"),
            "purchase_sessions": is_session & is_first_count("purchase_events"),
        }
        increments = get_counter_changes(
            batch, keys, counters, F.sum("revenue").alias("revenue")
        ).select(
            "date",
            "revenue",
            *[
                is_new.cast("long").alias(metric)
                for metric, is_new in first_seen_flags.items()
            ],
        )
        counts = upsert_increments(marts.table(name), increments, "date")
        marts.write(name, with_orders_and_ratios(counts), label)

    return start(
        f"{name}, {dates}",
        with_running_counters(events, keys, counters),
        marts.table(name),
        write_batch,
        interval,
    )


def _build_steps_mask(suffix: str) -> Column:
    bits = [
        F.when(F.col(f"{step}_{suffix}") > 0, EVENT_BITS[step]).otherwise(0)
        for step in FUNNEL_STEPS
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def keep_monthly_funnel(
    log: DataFrame, dates: DateRange, marts: MartStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``monthly_funnel_mart``. The state has one row per (month, session).

    When a session changes, its previous steps are retracted from the counts and its new steps
    are added, so a late-arriving step can increase some counts and decrease others.
    """
    name = "monthly_funnel_mart"
    keys = [SESSION, "month"]
    counters = ["event_count", *FUNNEL_STEPS]
    events = with_month(filter_session_rows(flatten_events(log, dates))).select(
        *keys,
        "event_count",
        *[has_steps(step).cast("long").alias(step) for step in FUNNEL_STEPS],
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        corrections = explode_records(
            [
                {
                    "steps": _build_steps_mask("before"),
                    "weight": F.when(is_first_count("event_count"), 0).otherwise(-1),
                },
                {"steps": _build_steps_mask("after"), "weight": 1},
            ]
        )
        weights = [
            F.when(condition, F.col("weight")).otherwise(0).alias(metric)
            for metric, condition in cumulative_conditions().items()
        ]
        increments = (
            get_counter_changes(batch, keys, counters)
            .select("month", corrections)
            .select("month", *weights)
        )
        counts = upsert_increments(marts.table(name), increments, "month")
        marts.write(name, with_cumulative_rates(counts), label)

    return start(
        f"{name}, {dates}",
        with_running_counters(events, keys, counters),
        marts.table(name),
        write_batch,
        interval,
    )
