"""Exact KPIs for overlapping groups: every filter combination, and rolling windows.

An event belongs to many such groups. Exploding events per group would multiply the shuffle size,
so users and sessions that share the same groups are pre-aggregated and only the counts are exploded.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.events import PURCHASE, has_steps
from cartlens.functions.measures import (
    KPI_MEASURES,
    KPI_RATIOS,
    mart_ratios,
    coalesce_zero,
)
from cartlens.functions.rows import explode_records
from cartlens.operators.events import (
    SEGMENT_COLUMNS,
    SESSION,
    USER,
    reusable_visits,
    with_month,
    with_segments,
)
from cartlens.operators.kpi import with_orders_and_ratios


def kpi_cube(activity: DataFrame) -> DataFrame:
    """Compute exact monthly KPIs for every combination of channel, device and user type filters.

    Unfiltered dimensions are null. ``rollup_level`` is a bitmask with 4, 2 and 1 set for an unfiltered
    channel, device and user type, which distinguishes "all devices" from "unknown device".

    Each user or session is aggregated to its ``footprint``, the set of segments it appeared in that month,
    whose size is bounded by the cube's. Revenue is summed in the same pass as one extra member per segment.
    """
    has_purchase = has_steps(PURCHASE)
    distinct_keys = {
        "sessions": F.col(SESSION),
        "users": F.col(USER),
        "purchasers": F.when(has_purchase, F.col(USER)),
        "purchase_sessions": F.when(has_purchase, F.col(SESSION)),
    }
    member_rows = explode_records(
        [
            *[
                {"measure": name, "member": member, "amount": None}
                for name, member in distinct_keys.items()
            ],
            {
                "measure": "revenue",
                "member": F.concat_ws("|", *SEGMENT_COLUMNS),
                "amount": F.col("revenue"),
            },
        ]
    )
    segment_sets = (
        with_month(with_segments(reusable_visits(activity)))
        .select("month", F.struct(*SEGMENT_COLUMNS).alias("segment"), member_rows)
        .filter(F.isnotnull("member"))
        .groupBy("member", "measure", "month")
        .agg(
            F.sort_array(F.collect_set("segment")).alias("footprint"),
            F.sum("amount").alias("amount"),
        )
        .groupBy("footprint", "measure", "month")
        .agg(
            F.min("member").alias("example"),
            F.count("*").alias("members"),
            F.sum("amount").alias("amount"),
        )
    )

    base_keys = ["month", "measure", "example", "members", "amount"]
    subsets = [
        subset
        for size in range(len(SEGMENT_COLUMNS) + 1)
        for subset in combinations(SEGMENT_COLUMNS, size)
    ]
    cube_rows = (
        segment_sets.select(*base_keys, F.inline("footprint"))
        .groupingSets(
            [[*base_keys, *subset] for subset in subsets], *base_keys, *SEGMENT_COLUMNS
        )
        .agg(F.grouping_id().cast("int").alias("rollup_level"))
    )
    by = ["month", "rollup_level", *SEGMENT_COLUMNS]
    counts = [
        coalesce_zero(F.sum(F.when(F.col("measure") == name, F.col("members")))).alias(
            name
        )
        for name in distinct_keys
    ]
    totals = cube_rows.groupBy(*by).agg(*counts, F.sum("amount").alias("revenue"))
    return with_orders_and_ratios(totals).select(*by, *KPI_MEASURES)


def rolling_kpis(
    activity: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute exact distinct counts and conversion rates over trailing windows for every date with events.

    Within a window, a user or session is counted once, on its latest active day. A day remains the
    latest until the next active one, so each active day only needs the gap to the next.
    Active days are pre-aggregated by date and gap, and only that small table is exploded across
    the windows, which avoids duplicating events for each day of a window.
    """
    max_window_days = max(window_days)
    member_rows = explode_records(
        {"is_session": name == SESSION, "member": F.col(name)}
        for name in (SESSION, USER)
    )
    active_days = (
        activity.select("event_dt", "steps", member_rows)
        .groupBy("member", "is_session", "event_dt")
        .agg(F.bit_or("steps").alias("steps"))
    )

    lookahead_window = (
        Window.partitionBy("member", "is_session")
        .orderBy(F.desc("event_dt"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_id = F.isnotnull("member")

    def days_until_next(condition: Column) -> Column:
        next_day = F.min(F.when(condition, F.col("event_dt"))).over(lookahead_window)
        return F.when(
            condition, F.least(F.datediff(next_day, "event_dt"), F.lit(max_window_days))
        ).otherwise(0)

    gap_counts = (
        active_days.withColumns(
            {
                "seen_for": days_until_next(has_id),
                "bought_for": days_until_next(has_id & has_steps(PURCHASE)),
            }
        )
        .groupBy("event_dt", "is_session", "seen_for", "bought_for")
        .count()
    )
    window_rows = gap_counts.withColumn(
        "window_days", F.explode(F.lit(list(window_days)))
    ).withColumn("age", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)))

    def count_members(condition: Column, gap_column: str) -> Column:
        return F.sum(
            F.when(
                condition & (F.col("age") < F.col(gap_column)), F.col("count")
            ).otherwise(0)
        )

    is_session = F.col("is_session")
    return (
        window_rows.groupBy(F.date_add("event_dt", "age").alias("date"), "window_days")
        .agg(
            F.min("age").alias("days_since_events"),
            count_members(is_session, "seen_for").alias("sessions"),
            count_members(~is_session, "seen_for").alias("users"),
            count_members(~is_session, "bought_for").alias("purchasers"),
            count_members(is_session, "bought_for").alias("purchase_sessions"),
        )
        .filter(F.col("days_since_events") == 0)
        .drop("days_since_events")
        .withColumns(
            mart_ratios(
                {name: KPI_RATIOS[name] for name in ("session_cvr", "user_cvr")}
            )
        )
    )
