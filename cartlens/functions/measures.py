"""KPI definitions and column expressions for ratios and period-over-period changes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

KPI_COUNTS = ("sessions", "users", "purchasers", "purchase_sessions", "orders")
KPI_SUMS = (*KPI_COUNTS, "revenue")

# Numerator and denominator of each ratio. These imply revenue = sessions x session_cvr x aov.
KPI_RATIOS = {
    "session_cvr": ("purchase_sessions", "sessions"),
    "user_cvr": ("purchasers", "users"),
    "aov": ("revenue", "purchase_sessions"),
    "revenue_per_session": ("revenue", "sessions"),
}
KPI_MEASURES = (*KPI_SUMS, *KPI_RATIOS)

REVENUE_FACTORS = ("sessions", "session_cvr", "aov")
TREND_METRICS = ("revenue", *REVENUE_FACTORS)
CARD_METRICS = (*TREND_METRICS, "revenue_per_session")

# Rate changes are reported as point differences; all other measures use relative change.
POINT_METRICS = ("session_cvr", "user_cvr")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute a ratio for reporting, returning 0 where it is undefined."""
    return coalesce_zero(F.try_divide(numerator, denominator))


def mart_ratios(ratios: Mapping[str, tuple[str, str]]) -> dict[str, Column]:
    """Build ratio columns for marts, keyed by name. A zero denominator yields null."""
    return {name: F.try_divide(*operands) for name, operands in ratios.items()}


def report_ratios(sum_cols: Iterable[str]) -> dict[str, Column]:
    """Build report columns for every KPI ratio derivable from ``sum_cols``. A zero denominator yields 0."""
    available_cols = set(sum_cols)
    return {
        name: ratio_or_zero(*operands)
        for name, operands in KPI_RATIOS.items()
        if available_cols >= set(operands)
    }


def relative_change(current: Column, previous: Column) -> Column:
    """Return the change as a fraction of ``previous``, or null if ``previous`` is 0."""
    return F.try_divide(current - previous, previous)


def metric_change(metric: Column, current: Column, previous: Column) -> Column:
    """Return the point difference for rate metrics and the relative change for all others."""
    return F.when(metric.isin(*POINT_METRICS), current - previous).otherwise(
        relative_change(current, previous)
    )


def step_delta(metric: Column, current: Column, previous: Column) -> Column:
    """Return :func:`metric_change`, falling back to the plain difference when ``previous`` is 0."""
    return F.coalesce(metric_change(metric, current, previous), current - previous)


def is_close(actual: Column, expected: Column, tolerance: float) -> Column:
    """Check whether ``actual`` is within ``tolerance * max(abs(expected), 1)`` of ``expected``."""
    return F.abs(actual - expected) <= tolerance * F.greatest(
        F.abs(expected), F.lit(1.0)
    )


def round_money(amount: Column | str) -> Column:
    """Round an amount to six decimal places so floating-point summation order does not affect comparisons."""
    return F.round(amount, 6)


def round_rate(rate: Column | str) -> Column:
    """Round a rate or change to nine decimal places so floating-point summation order does not affect comparisons."""
    return F.round(rate, 9)
