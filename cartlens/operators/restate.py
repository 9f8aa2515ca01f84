"""Incrementally update marts with a batch of new visits, avoiding a full recompute.

Every count in a mart is a sum over users or sessions. Aggregating a subset of the history with and
without the batch and applying the delta is therefore exact, provided the subset covers everything the
batch can change. Revenue is never subtracted in floating point: it only accumulates, except when a user
is reclassified as no longer new, in which case it is derived from an integer ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.rows import union_all
from cartlens.operators import funnel, kpi
from cartlens.operators.events import (
    SESSION,
    TRAFFIC_COLUMNS,
    USER,
    first_seen_dates,
    summarize_visits,
    traffic_labels,
    with_user_type,
)
from cartlens.sources.schemas import DATE, INTEGER, TEXT

_LEDGER_KEYS = ("date", *TRAFFIC_COLUMNS, "user_type", "exponent")
_MIN_EXPONENT = -1074


def affected_history(
    history: DataFrame, new_visits: DataFrame, only_new_days: bool = False
) -> DataFrame:
    """Compact the visit history of the users in ``new_visits`` to the detail needed for restatement.

    A visit is kept as is if the batch continues its session, or if it falls on a first-seen date that
    the batch moves earlier. For other visits only user presence and purchase status matter, so even a
    high-volume user's sessions collapse to one row per date and segment.

    Set ``only_new_days`` when all batch dates are later than the history. First-seen dates cannot
    change in that case, which saves a scan of the history.
    """
    batch_first_seen = first_seen_dates(new_visits).withColumnRenamed(
        "event_dt", "fresh_date"
    )
    backdated_users = (
        first_seen_dates(history)
        .join(batch_first_seen, USER)
        .filter(F.col("fresh_date") < F.col("event_dt"))
    )
    if only_new_days:
        backdated_users = backdated_users.limit(0)
    batch_sessions = new_visits.select(
        SESSION, F.lit(True).alias("is_continued")
    ).distinct()
    is_affected = F.isnotnull("fresh_date") | F.col("is_continued")
    detail_cols = {
        name: F.when(is_affected, F.col(name))
        for name in ("session_number", "revenue", "batch")
    }
    flagged_history = history.join(backdated_users, [USER, "event_dt"], "left").join(
        batch_sessions, SESSION, "left"
    )
    return summarize_visits(flagged_history.withColumns(detail_cols), apart=["batch"])


def revenue_ledger(visits: DataFrame) -> DataFrame:
    """Encode the revenue of each segment mart row as sums of integer ``mantissas``, one per binary exponent.

    Integer sums have no rounding error, so a visit's revenue can later be subtracted exactly, whatever
    its magnitude relative to the rest. ``amounts`` counts the visits with non-null revenue.
    """
    revenue = F.col("revenue")
    exponent = F.greatest(F.floor(F.log2(F.abs(revenue))) - 54, F.lit(_MIN_EXPONENT))
    mantissa = (revenue / F.pow(2.0, "exponent")).cast("long").cast("decimal(28, 0)")
    return (
        with_user_type(visits.filter(revenue.isNotNull()), visits)
        .withColumns({"date": F.col("event_dt"), "exponent": exponent})
        .groupBy(*_LEDGER_KEYS)
        .agg(F.sum(mantissa).alias("mantissas"), F.count("*").alias("amounts"))
    )


def restate_ledger(stored: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Apply a batch delta to the stored :func:`revenue_ledger`.

    ``before`` and ``after`` are the ledgers of the affected visits without and with the batch.
    """
    measures = ("mantissas", "amounts")
    combined = union_all(
        [stored, before.withColumns({name: -F.col(name) for name in measures}), after]
    )
    return (
        combined.groupBy(*_LEDGER_KEYS)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .filter(F.col("amounts") > 0)
    )


def _apply_count_deltas(
    stored: DataFrame, before: DataFrame, *additions: DataFrame
) -> DataFrame:
    """Compute ``stored - before + additions`` for each count. Revenue is only added, and ratios are dropped."""
    key_cols = [field.name for field in stored.schema if field.dataType in (DATE, TEXT)]
    count_cols = [field.name for field in stored.schema if field.dataType == INTEGER]
    combined = union_all(
        [
            stored,
            before.selectExpr(
                *key_cols, *[f"-{name} AS {name}" for name in count_cols]
            ),
            *additions,
        ]
    )
    sums = [
        F.sum(name).alias(name)
        for name in [*count_cols, "revenue"]
        if name in combined.columns
    ]
    return combined.groupBy(*key_cols).agg(*sums)


def restate_kpis(stored: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Apply a batch delta to the daily or monthly KPI mart. Revenue in ``after`` must come from the batch only."""
    return kpi.with_orders_and_ratios(_apply_count_deltas(stored, before, after))


def restate_segments(
    stored: DataFrame, before: DataFrame, after: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Apply a batch delta to the segment mart, recomputing revenue from the restated ``ledger``.

    A user whose first-seen date changes is removed from the old date's ``New`` rows. Any ``New`` row
    left with no users is dropped.
    """
    amount = F.col("mantissas").cast("double") * F.pow(2.0, "exponent")
    revenue = ledger.withColumns({"revenue": amount, **traffic_labels()})
    counts = _apply_count_deltas(
        stored.drop("revenue"), before, after.drop("revenue"), revenue
    )
    return kpi.with_orders_and_ratios(
        counts.filter((F.col("user_type") != "New") | (F.col("users") > 0))
    )


def restate_daily_funnel(
    stored: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Apply a batch delta to the daily funnel. An earlier event can move a session to another segment."""
    return funnel.with_independent_rates(
        _apply_count_deltas(stored, before, after).filter(F.col("sessions") > 0)
    )


def restate_monthly_funnel(
    stored: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Apply a batch delta to the monthly funnel."""
    return funnel.with_cumulative_rates(_apply_count_deltas(stored, before, after))
