"""The purchase funnel: view, cart, checkout, purchase.

Tracking can drop events, so there are three definitions of a session reaching a step:

- *independent*: it has the step's event. Rates between steps can exceed 1;
- *cumulative*: it has the events of this step and all earlier steps, in any order;
- *ordered*: it has those events in funnel order.

The daily mart is independent and the monthly mart is cumulative. Each period counts only its own
events, so a session that crosses a boundary appears in both periods with a subset of its steps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartlens.functions.dates import week_start
from cartlens.functions.events import (
    FUNNEL_STEPS,
    PURCHASE,
    TRACKED_EVENTS,
    has_steps,
    time_bucket,
)
from cartlens.functions.measures import round_rate, mart_ratios
from cartlens.functions.rows import explode_records, struct_array
from cartlens.operators.events import (
    SEGMENT_COLUMNS,
    SESSION,
    TRAFFIC_COLUMNS,
    filter_session_rows,
    activity_aggregates,
    reusable_visits,
    summarize_visits,
    traffic_labels,
    with_month,
    with_segments,
)
from cartlens.operators.reshape import (
    SIDES,
    compare_periods,
    difference,
    fill_missing_with_zero,
)
from cartlens.periods import Comparison
from cartlens.sources.schemas import MARTS

TRANSITIONS = (
    "session_to_view",
    "view_to_cart",
    "cart_to_checkout",
    "checkout_to_purchase",
)
TRANSITION_RATES = tuple(f"{transition}_rate" for transition in TRANSITIONS)

_COUNTS_THROUGH_CHECKOUT = (
    "sessions",
    "view_item_sessions",
    "add_to_cart_sessions",
    "checkout_sessions",
)
INDEPENDENT_STEP_COUNTS = (*_COUNTS_THROUGH_CHECKOUT, "purchase_sessions")
CUMULATIVE_STEP_COUNTS = (*_COUNTS_THROUGH_CHECKOUT, "funnel_purchase_sessions")
_RANKED_CHANGE_COLUMNS = ("previous_rate", "current_rate", "point_change", "fall_rank")


def _rates(count_cols: Sequence[str]) -> dict[str, Column]:
    ratios = {
        rate: (to_col, from_col)
        for rate, (from_col, to_col) in zip(TRANSITION_RATES, pairwise(count_cols))
    }
    return mart_ratios(
        {**ratios, "session_to_purchase_rate": ("purchase_sessions", "sessions")}
    )


def cumulative_conditions() -> dict[str, Column]:
    """Map each cumulative funnel count to its predicate on a session's ``steps``."""
    return {
        **{
            count_col: has_steps(*FUNNEL_STEPS[:depth])
            for depth, count_col in enumerate(CUMULATIVE_STEP_COUNTS)
        },
        "purchase_sessions": has_steps(PURCHASE),
        "checkout_without_cart_sessions": has_steps("begin_checkout")
        & ~has_steps("add_to_cart"),
        "purchase_without_checkout_sessions": has_steps(PURCHASE)
        & ~has_steps("begin_checkout"),
    }


def with_cumulative_rates(counts: DataFrame) -> DataFrame:
    """Add conversion rates to cumulative funnel counts."""
    completion_rate = F.try_divide("funnel_purchase_sessions", "sessions")
    return counts.withColumns(
        {**_rates(CUMULATIVE_STEP_COUNTS), "funnel_completion_rate": completion_rate}
    )


def with_independent_rates(counts: DataFrame) -> DataFrame:
    """Add conversion rates to independent funnel counts."""
    return counts.withColumns(_rates(INDEPENDENT_STEP_COUNTS))


def cumulative_funnel(sessions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute cumulative step counts and rates. Expects one row per session and ``by`` group."""
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in cumulative_conditions().items()
    ]
    return with_cumulative_rates(sessions.groupBy(*by).agg(*counts))


def independent_funnel(sessions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute independent step counts and rates. Expects one row per session and ``by`` group."""
    counts = [
        F.count_if(has_steps(step)).alias(name)
        for step, name in zip(FUNNEL_STEPS, INDEPENDENT_STEP_COUNTS[1:])
    ]
    return with_independent_rates(
        sessions.groupBy(*by).agg(F.count("*").alias("sessions"), *counts)
    )


def sessions_by_entry(
    visits: DataFrame, period_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Return one row per period and session, with the dimensions of its first event in that period.

    Timestamp ties are broken by the dimension values, so the result does not depend on input
    row order.
    """
    first_event = F.min(F.struct("event_timestamp", *dimensions))
    return (
        filter_session_rows(visits)
        .groupBy(SESSION, period_col)
        .agg(
            first_event.alias("entry"),
            F.bit_or("steps").alias("steps"),
            F.sum("event_count").alias("event_count"),
        )
        .select("*", "entry.*")
        .drop("entry")
    )


def session_step_flags(activity: DataFrame) -> DataFrame:
    """Return one row per date and session, with its entry segment and a flag per tracked event."""
    return sessions_by_entry(
        summarize_visits(activity), "event_dt", TRAFFIC_COLUMNS
    ).select(
        "event_dt",
        SESSION,
        *TRAFFIC_COLUMNS,
        "event_count",
        *[has_steps(name).alias(f"has_{name}") for name in TRACKED_EVENTS],
    )


def daily_funnel(visits: DataFrame) -> DataFrame:
    """Build the daily funnel mart. Each session counts once per date, under its entry segment."""
    sessions = sessions_by_entry(visits, "event_dt", TRAFFIC_COLUMNS)
    return (
        independent_funnel(sessions, ["event_dt", *TRAFFIC_COLUMNS])
        .withColumns({"date": F.col("event_dt"), **traffic_labels()})
        .select(*MARTS["daily_funnel_mart"].columns)
    )


def monthly_funnel(activity: DataFrame) -> DataFrame:
    """Build the monthly funnel mart, including counts of sessions that skipped a step."""
    sessions = (
        with_month(filter_session_rows(activity))
        .groupBy(SESSION, "month")
        .agg(*activity_aggregates())
    )
    return cumulative_funnel(sessions, ["month"]).select(
        *MARTS["monthly_funnel_mart"].columns
    )


def weekly_funnel(
    daily: DataFrame, by: Sequence[str] = ("channel_group", "device_category")
) -> DataFrame:
    """Roll up the daily funnel mart by week to show when and in which segment a step began to decline.

    ``has_lost_events`` flags rows where a step has more sessions than the previous one, indicating missing events.
    """
    sums = [F.sum(name).alias(name) for name in INDEPENDENT_STEP_COUNTS]
    exceeds_previous_step = [
        F.col(to_col) > F.col(from_col)
        for from_col, to_col in pairwise(INDEPENDENT_STEP_COUNTS)
    ]
    weekly_counts = daily.groupBy(week_start("date").alias("week_start"), *by).agg(
        *sums
    )
    return with_independent_rates(weekly_counts).withColumn(
        "has_lost_events", reduce(or_, exceeds_previous_step)
    )


def funnel_dropoff(funnel: DataFrame, by: Sequence[str] = ("month",)) -> DataFrame:
    """Unpivot a cumulative funnel to one row per transition, with entering, converting and lost sessions."""
    transitions = explode_records(
        {
            "step_no": step_no,
            "step": name,
            "entering": F.col(from_col),
            "converting": F.col(to_col),
        }
        for step_no, (name, (from_col, to_col)) in enumerate(
            zip(TRANSITIONS, pairwise(CUMULATIVE_STEP_COUNTS)), start=1
        )
    )
    rates = {
        "conversion_rate": ("converting", "entering"),
        "dropoff_rate": ("lost", "entering"),
    }
    return (
        funnel.select(*by, transitions)
        .withColumn("lost", F.col("entering") - F.col("converting"))
        .withColumns(mart_ratios(rates))
    )


def _rank_by_rate_drop(df: DataFrame) -> DataFrame:
    """Explode ``previous_rates`` and ``current_rates`` into one row per transition, ranked by rate drop."""
    changes = [
        F.col("current_rates")[i] - F.col("previous_rates")[i]
        for i in range(len(TRANSITIONS))
    ]
    transitions = struct_array(
        {
            "is_unknown": change.isNull(),
            "rank_key": round_rate(change),
            "step_no": step_no,
            "step": name,
        }
        for step_no, (name, change) in enumerate(zip(TRANSITIONS, changes), start=1)
    )
    return (
        df.select("*", F.posexplode(F.sort_array(transitions)).alias("place", "link"))
        .select("*", "link.*", (F.col("place") + 1).alias("fall_rank"))
        .withColumns(
            {
                f"{side}_rate": F.element_at(f"{side}_rates", F.col("step_no"))
                for side in SIDES
            }
        )
        .withColumn("point_change", difference("rate"))
    )


def funnel_step_change(funnel: DataFrame, months: Comparison) -> DataFrame:
    """Rank monthly funnel transitions by rate drop. Returns no rows if either month is missing."""
    compared = compare_periods(funnel, "month", months, TRANSITION_RATES).filter(
        F.col("has_previous") & F.col("has_current")
    )
    rates = {
        f"{side}_rates": F.array(*[f"{side}_{rate}" for rate in TRANSITION_RATES])
        for side in SIDES
    }
    return _rank_by_rate_drop(compared.withColumns(rates)).select(
        "step_no", "step", *_RANKED_CHANGE_COLUMNS
    )


def compare_period_funnels(
    activity: DataFrame, comparisons: Mapping[str, Comparison]
) -> DataFrame:
    """Compare cumulative funnel transitions for each named pair of periods, ranked by rate drop.

    A session counts once in every period in which it has events, with all its steps from that period.
    Periods may have any length and may overlap. Each session has one step bitmask per period, so
    a single shuffle of the events covers all periods.
    """
    periods = dict.fromkeys(
        getattr(comparison, side)
        for comparison in comparisons.values()
        for side in SIDES
    )
    aliases = {period: f"period_{i}" for i, period in enumerate(periods)}
    masks = [
        F.bit_or(F.when(period.contains("event_dt"), F.col("steps"))).alias(
            aliases[period]
        )
        for period in periods
    ]
    depths = range(len(CUMULATIVE_STEP_COUNTS))
    counts = [
        F.array(
            *[
                F.count_if(has_steps(*FUNNEL_STEPS[:depth], mask=name))
                for depth in depths
            ]
        ).alias(name)
        for name in aliases.values()
    ]
    comparison_records = explode_records(
        {
            "comparison": name,
            **{side: F.col(aliases[getattr(comparison, side)]) for side in SIDES},
        }
        for name, comparison in comparisons.items()
    )
    rates = {
        f"{side}_rates": F.array(
            *[
                F.try_divide(F.col(side)[depth], F.col(side)[depth - 1])
                for depth in depths[1:]
            ]
        )
        for side in SIDES
    }
    transition_counts = {}
    for side in SIDES:
        entering = F.get(side, F.col("step_no") - 1)
        converting = F.get(side, F.col("step_no"))
        transition_counts |= {
            f"{side}_entering": entering,
            f"{side}_converting": converting,
            f"{side}_lost": entering - converting,
        }

    compared = (
        filter_session_rows(activity)
        .groupBy(SESSION)
        .agg(*masks)
        .agg(*counts)
        .select(comparison_records)
    )
    transitions = _rank_by_rate_drop(compared.withColumns(rates)).withColumns(
        transition_counts
    )
    return transitions.select(
        "comparison", "step_no", "step", *transition_counts, *_RANKED_CHANGE_COLUMNS
    )


def segment_funnel(
    activity: DataFrame, dimensions: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute the cumulative funnel per month and entry segment. Segment counts sum to the monthly mart."""
    visits = with_segments(
        reusable_visits(activity, ["event_timestamp", "steps", "event_count"])
    )
    sessions = sessions_by_entry(with_month(visits), "month", dimensions)
    return cumulative_funnel(sessions, ["month", *dimensions])


def compare_funnel_transitions(
    funnel: DataFrame, months: Comparison, by: Sequence[str] = ()
) -> DataFrame:
    """Return each transition's counts, rates and point change across two months, per ``by`` group."""
    count_cols = ("entering", "converting")
    keys = [*by, "step_no"]
    compared = compare_periods(
        funnel_dropoff(funnel, ["month", *by]), "month", months, count_cols, keys
    )
    rates = {
        f"{side}_rate": (f"{side}_converting", f"{side}_entering") for side in SIDES
    }
    return (
        fill_missing_with_zero(compared, count_cols)
        .select(
            *keys,
            *[f"{side}_{count_col}" for side in SIDES for count_col in count_cols],
        )
        .withColumns(mart_ratios(rates))
        .withColumn("point_change", difference("rate"))
    )


def _with_earliest_completion_times(
    events: DataFrame, group: WindowSpec, start_steps: Sequence[int]
) -> DataFrame:
    """Add ``passed_<i>_<k>``, the earliest time at which a group completed steps i to k in order.

    Greedily taking the earliest matching event at each step never rules out a later step.
    """
    event_ts = F.col("event_timestamp")
    for step, name in enumerate(FUNNEL_STEPS):
        completion_times = {}
        for start in (start for start in start_steps if start <= step):
            in_order = (
                event_ts >= F.col(f"passed_{start}_{step - 1}")
                if start < step
                else F.lit(True)
            )
            completion_times[f"passed_{start}_{step}"] = F.min(
                F.when(has_steps(name) & in_order, event_ts)
            ).over(group)
        events = events.withColumns(completion_times)
    return events


def _distinct_step_events(events: DataFrame) -> DataFrame:
    """Deduplicate funnel events by session, month, step and timestamp. Other events only preserve their month."""
    is_step = F.col("event_name").isin(*FUNNEL_STEPS)
    step_cols = [
        F.when(is_step, F.col(name)).alias(name)
        for name in (SESSION, "steps", "event_timestamp")
    ]
    return (
        with_month(filter_session_rows(events)).select(*step_cols, "month").distinct()
    )


def _prune_step_events(step_events: DataFrame) -> DataFrame:
    """Within each time slice, drop events that are not needed for ordered funnel matching.

    Matching uses only the earliest qualifying events from each possible starting step, at most ten
    per slice. Events with a null timestamp are kept because they count towards the unordered funnels.
    """
    steps = range(len(FUNNEL_STEPS))
    event_ts = F.col("event_timestamp")
    match_conditions = [
        event_ts == F.col(f"passed_{start}_{step}")
        for step in steps
        for start in range(step + 1)
    ]
    slice_window = Window.partitionBy(SESSION, "month", "slice")
    annotated = _with_earliest_completion_times(
        step_events.withColumn("slice", time_bucket()), slice_window, steps
    )
    return annotated.filter(reduce(or_, match_conditions, event_ts.isNull())).select(
        *step_events.columns
    )


def compare_funnel_definitions(events: DataFrame) -> DataFrame:
    """Count the sessions that reach each step per month, under each of the three funnel definitions.

    A session may be too large for one task, so its events are pruned before the session-level window.
    """
    session_keys = [SESSION, "month"]
    completion_times = [
        F.min(f"passed_0_{step}").alias(f"passed_{step}")
        for step in range(len(FUNNEL_STEPS))
    ]
    sessions = (
        _with_earliest_completion_times(
            _prune_step_events(_distinct_step_events(events)),
            Window.partitionBy(*session_keys),
            [0],
        )
        .groupBy(*session_keys)
        .agg(F.bit_or("steps").alias("steps"), *completion_times)
    )
    counts = struct_array(
        {
            "step_no": step + 1,
            "event_name": name,
            "independent_sessions": F.count_if(has_steps(name)),
            "cumulative_sessions": F.count_if(has_steps(*FUNNEL_STEPS[: step + 1])),
            "ordered_sessions": F.count(f"passed_{step}"),
        }
        for step, name in enumerate(FUNNEL_STEPS)
    )
    return (
        sessions.groupBy("month")
        .agg(counts.alias("counts"))
        .select("month", F.inline("counts"))
    )
