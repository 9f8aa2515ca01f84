"""Turn the top findings into recommended actions as the final step of a diagnosis."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.events import or_not_set
from cartlens.functions.measures import round_rate, mart_ratios
from cartlens.functions.rows import explode_records
from cartlens.operators.events import SEGMENT_COLUMNS
from cartlens.operators.funnel import CUMULATIVE_STEP_COUNTS, TRANSITIONS
from cartlens.operators.reshape import (
    SIDES,
    compare_periods,
    difference,
    comparison_columns,
)
from cartlens.periods import Comparison

DIMENSIONS = (*SEGMENT_COLUMNS, "source_medium")

# Recommended checks for a conversion drop, keyed by funnel transition or segment dimension.
RECOMMENDED_CHECKS = {
    "session_to_view": "Check landing pages, navigation and site search: fewer visits reach a product.",
    "view_to_cart": "Check prices, stock, promotions and the add-to-cart button and its tracking.",
    "cart_to_checkout": "Check the cart page, shipping costs, coupons and any forced sign-in.",
    "checkout_to_purchase": "Check payment failures, form errors and the tracking of the purchase event.",
    "device_category": "Place a test order on this device and review its recent releases and load times.",
    "channel_group": "Review this channel's campaigns, targeting and landing pages for recent changes.",
    "source_medium": "Follow this source's links, and check its tagging and the quality of its traffic.",
    "user_type": "Review the offers, messages and sign-in flow shown to these users.",
}

# One-sided z-score threshold: a drop at least this large occurs by chance in about 2.5% of comparisons.
SIGNIFICANT_DROP_Z_SCORE = -1.96

_COUNTS = ("sessions", "converting", "buying")


def _candidate_rates() -> Column:
    """Explode a funnel row into one record per rate it contributes to, each with its :data:`_COUNTS`."""

    def build_candidate(
        area: str, segment: Column | str, subject: str, *count_columns: str
    ) -> dict[str, object]:
        counts = {name: F.col(column) for name, column in zip(_COUNTS, count_columns)}
        return {
            "area": area,
            "segment": segment,
            "subject": subject,
            "action": RECOMMENDED_CHECKS[subject],
            **counts,
        }

    segment_by_area = {
        "funnel_step": "All traffic",
        "segment_step": F.concat_ws(" | ", *map(or_not_set, SEGMENT_COLUMNS)),
    }
    transition_candidates = [
        build_candidate(
            area, segment, transition, from_step, to_step, CUMULATIVE_STEP_COUNTS[-1]
        )
        for area, segment in segment_by_area.items()
        for transition, (from_step, to_step) in zip(
            TRANSITIONS, pairwise(CUMULATIVE_STEP_COUNTS)
        )
    ]
    segment_candidates = [
        build_candidate(
            "segment",
            or_not_set(dimension),
            dimension,
            "sessions",
            "purchase_sessions",
            "purchase_sessions",
        )
        for dimension in DIMENSIONS
    ]
    return explode_records([*transition_candidates, *segment_candidates])


def _z_score() -> Column:
    """Return the z-score of a rate change using the pooled two-proportion test."""
    current, previous = comparison_columns("sessions")
    pooled = F.try_divide(
        F.col("current_converting") + F.col("previous_converting"), current + previous
    )
    variance = F.try_divide(pooled * (1 - pooled), current) + F.try_divide(
        pooled * (1 - pooled), previous
    )
    return F.try_divide(difference("rate"), F.sqrt(variance))


def build_action_list(
    funnel: DataFrame, months: Comparison, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` findings per area, ranked by lost orders, each with a recommended action.

    Expects the monthly funnel grouped by :data:`DIMENSIONS`. The areas are ``funnel_step`` (a step
    across all traffic), ``segment`` (overall segment conversion) and ``segment_step`` (a step within
    a segment). Sessions lost at a step are weighted by the previous month's purchase rate from that
    step. The areas overlap, so ``orders_lost`` is suitable for ranking but is not additive.
    ``evidence`` is ``weak`` when the drop is not statistically significant.
    """
    group_keys = ["area", "subject", "segment", "action"]
    rates = {
        f"{side}_rate": (f"{side}_converting", f"{side}_sessions") for side in SIDES
    }
    lost_sessions = -difference("rate") * F.col("current_sessions")
    rounded_orders_lost = round_rate("orders_lost")
    priority_window = Window.partitionBy("area").orderBy(
        rounded_orders_lost.desc(), "subject", "segment"
    )
    return (
        compare_periods(
            funnel.select("month", _candidate_rates()),
            "month",
            months,
            _COUNTS,
            group_keys,
        )
        .withColumns(mart_ratios(rates))
        .withColumn(
            "orders_lost",
            lost_sessions * F.try_divide("previous_buying", "previous_converting"),
        )
        .filter(rounded_orders_lost > 0)
        .withColumns(
            {"priority": F.row_number().over(priority_window), "z_score": _z_score()}
        )
        .filter(F.col("priority") <= top_n)
        .select(
            "area",
            "priority",
            "subject",
            "segment",
            "previous_rate",
            "current_rate",
            "current_sessions",
            "orders_lost",
            "z_score",
            F.when(F.col("z_score") <= SIGNIFICANT_DROP_Z_SCORE, "clear")
            .otherwise("weak")
            .alias("evidence"),
            "action",
        )
    )
