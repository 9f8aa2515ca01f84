"""Exact KPIs at any grain, and the marts built from them.

Distinct counts use a two-stage aggregation: first by session and user, then by the target grain.
Both stages aggregate map-side before the shuffle, so a skewed date, segment, user or session
never sends all of its raw events to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.dates import week_start
from cartlens.functions.events import PURCHASE, has_steps
from cartlens.functions.measures import (
    CARD_METRICS,
    KPI_COUNTS,
    KPI_MEASURES,
    KPI_RATIOS,
    POINT_METRICS,
    mart_ratios,
    metric_change,
)
from cartlens.functions.rows import enable_shuffle_reuse, explode_records
from cartlens.operators.events import (
    SESSION,
    ADDITIVE_MEASURES,
    TRAFFIC_COLUMNS,
    USER,
    activity_aggregates,
    traffic_labels,
    with_month,
    with_segments,
)
from cartlens.operators.reshape import (
    compare_consecutive,
    compare_periods,
    comparison_columns,
)
from cartlens.periods import Comparison
from cartlens.sources.schemas import MARTS


def _distinct_counts(id_col: str, total_name: str, purchase_name: str) -> list[Column]:
    """Return total and purchasing counts. Expects one row per ID, with ``id_col`` null in all other rows."""
    return [
        F.count(id_col).alias(total_name),
        F.count(F.when(has_steps(PURCHASE), F.col(id_col))).alias(purchase_name),
    ]


def _session_counts() -> list[Column]:
    return _distinct_counts(SESSION, "sessions", "purchase_sessions")


def with_orders_and_ratios(counts: DataFrame) -> DataFrame:
    """Add orders and ratios to the four distinct counts and revenue, giving all ten KPI measures.

    An order is a session with a purchase, not a purchase event. This keeps duplicate purchase events
    from inflating the count and ensures that revenue equals sessions x conversion rate x order value.
    """
    return counts.withColumns(
        {"orders": F.col("purchase_sessions"), **mart_ratios(KPI_RATIOS)}
    )


def exact_kpis(
    activity: DataFrame, by: Sequence[str], masks: Sequence[str] = ()
) -> DataFrame:
    """Compute the ten KPI measures, ``ADDITIVE_MEASURES`` and the bitwise OR of each of ``masks`` per ``by`` group.

    Each row is exploded into a session record and a user record. Only the user record carries the additive measures.
    """
    entity_records = explode_records(
        [
            {SESSION: F.col(SESSION), USER: None, **dict.fromkeys(ADDITIVE_MEASURES)},
            {
                SESSION: None,
                USER: F.col(USER),
                **{name: F.col(name) for name in ADDITIVE_MEASURES},
            },
        ]
    )
    agg_exprs = [
        *activity_aggregates(),
        *[F.bit_or(name).alias(name) for name in masks],
    ]
    counts = (
        activity.select(*by, *masks, "steps", entity_records)
        .groupBy(SESSION, USER, *by)
        .agg(*agg_exprs)
        .groupBy(*by)
        .agg(
            *_session_counts(),
            *_distinct_counts(USER, "users", "purchasers"),
            *agg_exprs,
        )
    )
    return with_orders_and_ratios(counts.drop("steps"))


def daily_kpis(activity: DataFrame) -> DataFrame:
    """Build the daily KPI mart. A session that crosses midnight counts on both dates."""
    return exact_kpis(activity, ["event_dt"]).select(
        F.col("event_dt").alias("date"), *KPI_MEASURES
    )


def monthly_kpis(activity: DataFrame) -> DataFrame:
    """Build the monthly KPI mart, aggregating whole months because daily distinct counts are not additive."""
    return exact_kpis(with_month(activity), ["month"]).select("month", *KPI_MEASURES)


def segment_kpis(activity: DataFrame) -> DataFrame:
    """Build the daily segment mart: KPIs per date, device, source, medium and user type.

    Each event is attributed to its own device and source, so a session can appear in several rows.
    The input is read twice, so pass reusable or cached visits.
    """
    kpis = exact_kpis(
        with_segments(activity), ["event_dt", *TRAFFIC_COLUMNS, "user_type"]
    )
    return kpis.withColumns({"date": F.col("event_dt"), **traffic_labels()}).select(
        MARTS["daily_segment_mart"].columns
    )


def daily_session_sums(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate sessions, orders and revenue per date and ``by`` group, avoiding the cost of counting users."""
    keys = ["event_dt", *by]
    return (
        activity.groupBy(SESSION, *keys)
        .agg(*activity_aggregates())
        .groupBy(F.col("event_dt").alias("date"), *by)
        .agg(*_session_counts(), F.sum("revenue").alias("revenue"))
        .withColumn("orders", F.col("purchase_sessions"))
    )


def segment_revenue(activity: DataFrame) -> DataFrame:
    """Aggregate revenue at the grain of the daily segment mart, without reading session IDs."""
    keys = ["event_dt", *TRAFFIC_COLUMNS]
    revenue = F.sum("revenue").alias("revenue")
    user_revenue = with_segments(
        enable_shuffle_reuse(activity.groupBy(USER, *keys).agg(revenue))
    )
    totals = user_revenue.groupBy(*keys, "user_type").agg(revenue)
    return totals.withColumnRenamed("event_dt", "date").withColumns(traffic_labels())


def _change_column(metric: str, comparison_label: str) -> Column:
    unit = "point" if metric in POINT_METRICS else "pct"
    return metric_change(F.lit(metric), *comparison_columns(metric)).alias(
        f"{metric}_{comparison_label}_{unit}"
    )


def month_scorecard(monthly: DataFrame, months: Comparison) -> DataFrame:
    """Build the current-month mart: one row of values and changes, or no rows if either month is missing."""
    metrics = (*CARD_METRICS, "orders")
    return (
        compare_periods(monthly, "month", months, metrics)
        .filter(F.col("has_previous") & F.col("has_current"))
        .select(
            F.lit(months.current.start).alias("current_month"),
            F.lit(months.previous.start).alias("comparison_month"),
            *[F.col(f"current_{metric}").alias(metric) for metric in metrics],
            *[_change_column(metric, "mom") for metric in metrics],
        )
        .select(*MARTS["current_month_kpi_mart"].columns)
    )


def weekly_kpi_change(activity: DataFrame) -> DataFrame:
    """Compute exact KPIs and week-over-week changes for calendar weeks starting on Monday."""
    weekday_bit = F.expr("shiftleft(1, weekday(event_dt))")
    activity_with_week = activity.withColumns(
        {"week_start": week_start("event_dt"), "weekdays": weekday_bit}
    )
    weekly_kpis = exact_kpis(activity_with_week, ["week_start"], masks=["weekdays"])
    return (
        compare_consecutive(
            weekly_kpis,
            "week_start",
            F.date_add("week_start", 7),
            [*KPI_MEASURES, "weekdays"],
        )
        .filter("has_current")
        .select(
            "week_start",
            F.bit_count("current_weekdays").cast("long").alias("day_count"),
            *[F.col(f"current_{name}").alias(name) for name in KPI_MEASURES],
            *[
                _change_column(metric, "wow")
                for metric in ("revenue", "sessions", "aov", "session_cvr")
            ],
        )
    )


def compare_exact_kpis(activity: DataFrame, periods: Comparison) -> DataFrame:
    """Compare the ten KPI measures between two whole periods, returning one row per measure with its change.

    A period with no events has zero counts and null revenue and ratios.
    """
    if (
        periods.previous.start <= periods.current.end
        and periods.current.start <= periods.previous.end
    ):
        raise ValueError("the compared periods overlap")
    period_start = F.coalesce(
        *[
            F.when(period.contains("event_dt"), period.start)
            for period in (periods.previous, periods.current)
        ]
    )
    kpis = exact_kpis(activity.withColumn("period", period_start), ["period"])

    def get_value(side: str, metric: str) -> Column:
        default = 0.0 if metric in KPI_COUNTS else None
        return F.coalesce(F.col(f"{side}_{metric}").cast("double"), F.lit(default))

    metric_records = explode_records(
        {
            "metric": name,
            "previous_value": get_value("previous", name),
            "current_value": get_value("current", name),
        }
        for name in KPI_MEASURES
    )
    return (
        compare_periods(kpis, "period", periods, KPI_MEASURES)
        .select(metric_records)
        .withColumn(
            "change", metric_change(F.col("metric"), *comparison_columns("value"))
        )
    )
