"""Event transitions within sessions, and the probability that each event type leads to a purchase."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import kernels
from cartlens.functions.events import PURCHASE, is_purchase, time_bucket
from cartlens.functions.rows import enable_shuffle_reuse, explode_records
from cartlens.operators.events import SESSION, filter_session_rows, with_month

_STATE_KEYS = ("month", "event_name")


def _summarize_time_slices(events: DataFrame) -> DataFrame:
    """Return ``first_name``, ``has_purchase`` and pre-purchase ``moves`` per session, month and time slice.

    In each ``moves`` entry, ``onward`` counts transitions to ``next_name`` (null at the end of the
    slice) and ``repeats`` counts self-transitions between duplicate events.
    """
    session_keys = [SESSION, "month"]
    slice_window = Window.partitionBy(*session_keys, "slice").orderBy(
        "event_timestamp", "event_name"
    )
    sequenced_events = (
        with_month(
            filter_session_rows(events).dropna(subset=["event_timestamp", "event_name"])
        )
        .groupBy(*session_keys, "event_timestamp", "event_name")
        .agg(F.count("*").alias("copies"))
        .withColumn("slice", time_bucket())
        .withColumns(
            {
                "place": F.row_number().over(slice_window),
                "next_name": F.lead("event_name").over(slice_window),
                "has_bought": F.bool_or(is_purchase()).over(
                    slice_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            }
        )
    )
    slice_transitions = sequenced_events.groupBy(
        *session_keys, "slice", "has_bought", "event_name", "next_name"
    ).agg(
        F.min("place").alias("place"),
        F.count("*").alias("onward"),
        F.sum(F.col("copies") - 1).alias("repeats"),
    )
    # The collected list is bounded: one entry per pair of event names, regardless of the slice's size.
    transition = F.struct("event_name", "next_name", "onward", "repeats")
    return slice_transitions.groupBy(*session_keys, "slice").agg(
        F.min_by("event_name", "place").alias("first_name"),
        F.bool_or("has_bought").alias("has_purchase"),
        F.collect_list(F.when(~F.col("has_bought"), transition)).alias("moves"),
    )


def event_moves(events: DataFrame) -> DataFrame:
    """Count monthly transitions (``moves``) from ``event_name`` to ``next_name``, which is null for an exit.

    Each session is truncated at its first purchase of the month, and timestamp ties are broken by
    event name. Duplicate events are counted before the shuffle, and each time slice is sorted
    separately. A second window, over one row per slice, then connects the slices, so no task has
    to sort an entire session.
    """
    session_window = Window.partitionBy(SESSION, "month").orderBy("slice")
    earlier_purchases = F.count_if("has_purchase").over(
        session_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    targets = explode_records(
        [
            {
                "target": F.coalesce("next_name", "next_slice_name"),
                "moves": F.col("onward"),
            },
            {"target": F.col("event_name"), "moves": F.col("repeats")},
        ]
    )
    return (
        _summarize_time_slices(events)
        .withColumns(
            {
                "next_slice_name": F.lead("first_name").over(session_window),
                "bought": earlier_purchases,
            }
        )
        .filter(F.col("bought") == 0)
        .select("month", "next_slice_name", F.inline("moves"))
        .select(*_STATE_KEYS, targets)
        .filter(F.col("moves") > 0)
        .groupBy(*_STATE_KEYS, F.col("target").alias("next_name"))
        .agg(F.sum("moves").alias("moves"))
    )


def purchase_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability of eventually reaching a purchase, per month and event name.

    The observed transitions form an absorbing Markov chain with one state per event name. Spark aggregates
    the events to one count per pair of names, then each month's sparse chain is solved by elimination.
    """

    def solve_markov_chain(month_transitions: pa.Table) -> pa.Table:
        return kernels.absorption_probabilities(month_transitions, PURCHASE)

    transitions = enable_shuffle_reuse(event_moves(events))
    state_counts = transitions.groupBy(*_STATE_KEYS).agg(
        F.sum("moves").alias("moves"),
        F.sum(F.when(F.isnull("next_name"), F.col("moves")).otherwise(0)).alias(
            "exits"
        ),
    )
    probabilities = transitions.groupBy("month").applyInArrow(
        solve_markov_chain, "month date, event_name string, purchase_chance double"
    )
    return state_counts.join(probabilities, list(_STATE_KEYS))
