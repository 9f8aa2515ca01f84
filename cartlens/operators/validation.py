"""Validate built marts against their metric definitions and the source events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.dates import month_start
from cartlens.functions.measures import KPI_SUMS, is_close, coalesce_zero
from cartlens.functions.rows import explode_records, union_all
from cartlens.operators.events import with_month
from cartlens.operators.kpi import exact_kpis

# Monthly totals computed independently by several marts: total name -> (column, marts that must agree).
SHARED_TOTALS = {
    "revenue": (
        "revenue",
        ("daily_kpi_mart", "daily_segment_mart", "monthly_kpi_mart"),
    ),
    "summed_daily_sessions": ("sessions", ("daily_kpi_mart", "daily_funnel_mart")),
    "summed_daily_orders": (
        "purchase_sessions",
        ("daily_kpi_mart", "daily_funnel_mart"),
    ),
    "monthly_sessions": ("sessions", ("monthly_kpi_mart", "monthly_funnel_mart")),
    "monthly_orders": (
        "purchase_sessions",
        ("monthly_kpi_mart", "monthly_funnel_mart"),
    ),
}


def _monthly_sums(daily: DataFrame) -> DataFrame:
    return daily.groupBy(month_start("date").alias("month")).agg(
        *[F.sum(name).alias(name) for name in KPI_SUMS]
    )


def control_totals(mart: DataFrame, period_col: str) -> DataFrame:
    """Return one row with a mart's row count, period range and control totals, for comparing builds."""
    orders_col = (
        "purchase_sessions" if "purchase_sessions" in mart.columns else "orders"
    )
    revenue = (
        F.sum("revenue") if "revenue" in mart.columns else F.lit(None).cast("double")
    )
    return mart.agg(
        F.count("*").alias("row_count"),
        F.min(period_col).alias("first_period"),
        F.max(period_col).alias("last_period"),
        F.sum("sessions").alias("sessions"),
        F.sum(orders_col).alias("purchase_sessions"),
        revenue.alias("revenue"),
    )


def period_control_totals(mart: DataFrame, period_col: str) -> DataFrame:
    """Return a mart's row count and totals per period and user type, with nulls for missing columns."""
    measure_types = {
        "sessions": "long",
        "users": "long",
        "purchase_sessions": "long",
        "revenue": "double",
    }
    dtypes = {"user_type": "string", **measure_types}
    return (
        mart.withColumns(
            {
                name: F.lit(None).cast(dtype)
                for name, dtype in dtypes.items()
                if name not in mart.columns
            }
        )
        .groupBy(F.col(period_col).alias("period"), "user_type")
        .agg(
            F.count("*").alias("row_count"),
            *[F.sum(name).alias(name) for name in measure_types],
        )
    )


def mart_summary(daily: DataFrame) -> DataFrame:
    """Return one row with the daily mart's row count, date range and totals.

    Summing daily users overcounts distinct users, hence the name ``sum_daily_users_warning``.
    """
    return daily.agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.sum("sessions").alias("sum_daily_sessions"),
        F.sum("users").alias("sum_daily_users_warning"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )


def monthly_rollup(daily: DataFrame) -> DataFrame:
    """Sum the daily mart by month, as a BI tool would. ``approx_`` columns may differ from the exact values."""
    return _monthly_sums(daily).select(
        "month",
        F.col("sessions").alias("sum_daily_sessions"),
        F.col("purchase_sessions").alias("sum_daily_purchase_sessions"),
        "orders",
        "revenue",
        F.try_divide("purchase_sessions", "sessions").alias("approx_session_cvr"),
        F.try_divide("revenue", "orders").alias("aov"),
        F.try_divide("revenue", "sessions").alias("approx_revenue_per_session"),
    )


def reconcile_raw_with_mart(activity: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare monthly KPIs recomputed from events with the daily mart rollup, for months present in both.

    Revenue must match. The mart's session count may be higher, as sessions that cross midnight count
    once per day, but never lower.
    """
    raw_kpis = exact_kpis(with_month(activity), ["month"]).alias("raw")
    return raw_kpis.join(_monthly_sums(daily).alias("mart"), "month").selectExpr(
        "month",
        "raw.sessions AS raw_distinct_sessions",
        "mart.sessions AS mart_sum_daily_sessions",
        "mart.sessions - raw.sessions AS session_diff",
        "raw.users AS raw_distinct_users",
        "mart.users AS mart_sum_daily_users",
        "raw.purchasers AS raw_purchasers",
        "mart.purchasers AS mart_sum_daily_purchasers",
        "raw.purchase_sessions AS raw_purchase_sessions",
        "mart.purchase_sessions AS mart_sum_daily_purchase_sessions",
        "mart.purchase_sessions - raw.purchase_sessions AS purchase_session_diff",
        "raw.purchase_events AS raw_orders",
        "mart.orders AS mart_orders",
        "raw.revenue AS raw_revenue",
        "mart.revenue AS mart_revenue",
    )


def check_revenue_identity(
    mart: DataFrame, grain: Sequence[str], tolerance: float = 1e-6
) -> DataFrame:
    """Check on each row of a KPI mart that revenue = sessions x conversion rate x order value.

    The identity does not account for purchases without a session; ``revenue_without_order`` flags
    rows whose revenue comes entirely from such purchases.
    """
    revenue = F.col("revenue")
    rebuilt_revenue = F.col("sessions") * F.col("session_cvr") * F.col("aov")
    return mart.select(
        *grain,
        "sessions",
        "purchase_sessions",
        revenue,
        rebuilt_revenue.alias("rebuilt_revenue"),
        is_close(rebuilt_revenue, revenue, tolerance).alias("identity_holds"),
        ((F.col("purchase_sessions") == 0) & (coalesce_zero(revenue) != 0)).alias(
            "revenue_without_order"
        ),
    )


def reconcile_marts(
    marts: Mapping[str, DataFrame], tolerance: float = 1e-12
) -> DataFrame:
    """Return the minimum and maximum value across marts for each month and :data:`SHARED_TOTALS` entry.

    ``agrees`` is false if they differ or a mart is missing the month, e.g. after an interrupted build.
    """

    def unpivot_totals(mart_name: str) -> DataFrame:
        mart = marts[mart_name]
        totals = explode_records(
            {
                "total": total_name,
                "expected_marts": len(mart_names),
                "figure": coalesce_zero(column).cast("double"),
            }
            for total_name, (column, mart_names) in SHARED_TOTALS.items()
            if mart_name in mart_names
        )
        return mart.select(
            month_start(mart.columns[0]).alias("month"),
            F.lit(mart_name).alias("mart"),
            totals,
        )

    group_cols = ["month", "total", "expected_marts"]
    totals_match = is_close(F.min("figure"), F.max("figure"), tolerance)
    return (
        union_all(
            map(
                unpivot_totals,
                sorted({name for _, names in SHARED_TOTALS.values() for name in names}),
            )
        )
        .groupBy(*group_cols, "mart")
        .agg(F.sum("figure").alias("figure"))
        .groupBy(*group_cols)
        .agg(
            F.min("figure").alias("lowest"),
            F.max("figure").alias("highest"),
            (totals_match & (F.count("*") == F.col("expected_marts"))).alias("agrees"),
        )
        .drop("expected_marts")
    )
