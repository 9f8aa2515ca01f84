"""Bootstrap confidence intervals for month-over-month changes, to distinguish real declines from noise."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions import kernels
from cartlens.functions.events import PURCHASE, has_steps
from cartlens.functions.measures import KPI_RATIOS, round_rate, coalesce_zero
from cartlens.functions.rows import explode_records
from cartlens.operators.events import (
    SESSION,
    filter_session_rows,
    activity_aggregates,
    with_month,
)
from cartlens.operators.reshape import SIDES, compare_periods, difference
from cartlens.periods import Comparison

_METRICS = ("session_cvr", "aov", "revenue_per_session")
_TOTALS = ("sessions", "purchase_sessions", "revenue")


def _outcome_counts(activity: DataFrame) -> DataFrame:
    """Count sessions per month and outcome. The outcome is the order value, or null if there was no purchase."""
    sessions = (
        with_month(filter_session_rows(activity))
        .groupBy(SESSION, "month")
        .agg(*activity_aggregates())
    )
    order_value = F.when(has_steps(PURCHASE), round_rate(coalesce_zero("revenue")))
    return (
        sessions.withColumn("order_value", order_value)
        .groupBy("month", "order_value")
        .agg(
            F.count("*").alias("sessions"),
            F.count("order_value").alias("purchase_sessions"),
            coalesce_zero(F.sum("revenue")).alias("revenue"),
        )
    )


def kpi_change_intervals(
    activity: DataFrame,
    months: Comparison,
    confidence: float = 0.95,
    draws: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Compute changes in conversion rate, order value and revenue per session, with percentile intervals.

    Uses the Poisson bootstrap, which gives each session a Poisson(1) weight in each draw.
    Sessions with the same outcome are interchangeable, so n of them need only one Poisson(n) sample,
    and resampling cost scales with the number of distinct order values rather than sessions.
    Each outcome has its own seed, so samples are unaffected by partitioning or task retries.
    Returns no rows unless both months have an order.
    """
    outcomes = _outcome_counts(activity).select(
        "month", F.xxhash64(F.lit(seed), "month", "order_value").alias("seed"), *_TOTALS
    )
    # Each outcome is only a few bytes but needs thousands of draws, so size-based partitioning would give too few tasks.
    resampled = outcomes.repartition(
        activity.sparkSession.sparkContext.defaultParallelism, "seed"
    ).mapInArrow(
        partial(
            kernels.poisson_totals,
            group="month",
            count="sessions",
            totals=_TOTALS,
            draws=draws,
        ),
        "month date, draw bigint, sessions double, purchase_sessions double, revenue double",
    )

    def compute_metric(side: str, metric: str) -> Column:
        return F.try_divide(*[f"{side}_{total}" for total in KPI_RATIOS[metric]])

    metrics = compare_periods(resampled, "month", months, _TOTALS, ["draw"]).select(
        (F.col("draw") == kernels.ORIGINAL_SAMPLE).alias("is_observed"),
        (
            F.col("previous_purchase_sessions") * F.col("current_purchase_sessions") > 0
        ).alias("has_orders"),
        explode_records(
            {
                "metric": name,
                **{f"{side}_value": compute_metric(side, name) for side in SIDES},
            }
            for name in _METRICS
        ),
    )
    observed = [
        F.max_by(name, "is_observed").alias(name)
        for name in ("has_orders", "previous_value", "current_value")
    ]
    tail_prob = (1 - confidence) / 2
    bounds = F.percentile(
        F.when(~F.col("is_observed"), difference("value")), [tail_prob, 1 - tail_prob]
    )
    return (
        metrics.groupBy("metric")
        .agg(bounds.alias("bounds"), *observed)
        .filter("has_orders")
        .select(
            "metric",
            "previous_value",
            "current_value",
            difference("value").alias("change"),
            round_rate(F.get("bounds", 0)).alias("lower_bound"),
            round_rate(F.get("bounds", 1)).alias("upper_bound"),
        )
    )
