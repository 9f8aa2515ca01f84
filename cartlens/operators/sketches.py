"""Approximate distinct counts and quantiles, using sketches whose size is bounded regardless of traffic."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.dates import month_start, week_start
from cartlens.functions.events import CHANNELS, is_purchase
from cartlens.functions.measures import coalesce_zero
from cartlens.functions.rows import explode_records
from cartlens.operators.events import SESSION, USER, filter_session_rows, with_month
from cartlens.periods import DateRange
from cartlens.sources.schemas import ALL

SKETCHED_COUNTS = ("sessions", "users", "purchasers", "purchase_sessions")

# A HyperLogLog sketch of 2^p buckets has a standard error of 1.04 / sqrt(2^p): 0.8% and 0.4%.
COUNT_PRECISION = 14
OVERLAP_PRECISION = 16


def daily_sketches(events: DataFrame, precision: int = COUNT_PRECISION) -> DataFrame:
    """Compute the event count and a mergeable HLL sketch for each distinct count, per date and channel.

    Ids are hashed to 64 bits first, because the sketch ignores empty strings.
    """
    user_hash = F.when(F.isnotnull(USER), F.xxhash64(USER))
    session_hash = F.when(F.isnotnull(SESSION), F.xxhash64(SESSION))
    hashed_events = events.select(
        "event_dt",
        "channel_group",
        is_purchase().alias("bought"),
        user_hash.alias("user"),
        session_hash.alias("session"),
    )
    sketch_inputs = {
        "sessions": F.col("session"),
        "users": F.col("user"),
        "purchasers": F.when(F.col("bought"), F.col("user")),
        "purchase_sessions": F.when(F.col("bought"), F.col("session")),
    }
    return hashed_events.groupBy("event_dt", "channel_group").agg(
        F.count("*").alias("event_count"),
        *[
            F.hll_sketch_agg(id_hash, precision).alias(name)
            for name, id_hash in sketch_inputs.items()
        ],
    )


def estimate_distinct_counts(sketches: DataFrame, date_range: DateRange) -> DataFrame:
    """Estimate distinct counts by week, month and full date range, per channel and for ``All``."""
    period_starts = {
        "weekly": week_start("event_dt"),
        "monthly": month_start("event_dt"),
        "total": date_range.start,
    }
    return (
        sketches.select(
            "*",
            explode_records(
                {"grain": grain, "period_start": start}
                for grain, start in period_starts.items()
            ),
        )
        .withColumn("channel_group", F.explode(F.array("channel_group", F.lit(ALL))))
        .groupBy("grain", "period_start", "channel_group")
        .agg(
            F.sum("event_count").alias("event_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in SKETCHED_COUNTS
            ],
        )
    )


def estimate_channel_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the monthly union and intersection of users for each pair of channels that have users.

    The channel list is fixed, so pairs are built from pivoted columns instead of a self-join.
    """

    def estimate(sketch: Column | str) -> Column:
        return F.hll_sketch_estimate(sketch)

    monthly_sketches = (
        with_month(sketches)
        .filter(estimate("users") > 0)
        .groupBy("month", "channel_group")
        .agg(F.hll_union_agg("users").alias("users"))
        .groupBy("month")
        .pivot("channel_group", list(CHANNELS))
        .agg(F.first("users"))
    )
    channel_pairs = explode_records(
        {"channel_a": a, "channel_b": b, "a": F.col(a), "b": F.col(b)}
        for a, b in combinations(sorted(CHANNELS), 2)
    )
    intersection_size = F.greatest(
        estimate("a") + estimate("b") - F.col("either_users"), F.lit(0)
    )
    return (
        monthly_sketches.select("month", channel_pairs)
        .withColumn("either_users", estimate(F.hll_union("a", "b")))
        .filter(F.isnotnull("a") & F.isnotnull("b"))
        .withColumn("shared_users", F.least(intersection_size, "either_users"))
        .drop("a", "b")
    )


def order_value_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate order value percentiles per month, with a relative rank error of at most 1/``accuracy``."""
    orders = (
        with_month(filter_session_rows(events.filter(is_purchase())))
        .groupBy(SESSION, "month")
        .agg(coalesce_zero(F.sum("revenue")).alias("value"))
    )
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        orders.groupBy("month")
        .agg(
            F.lit(list(percentiles)).alias("percentile"),
            F.count("*").alias("orders"),
            quantiles.alias("order_value"),
        )
        .select("month", "orders", F.inline(F.arrays_zip("percentile", "order_value")))
        .select("month", "percentile", "orders", "order_value")
    )
