"""Revenue change analysis on the marts, by factor, funnel step and segment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.dates import month_start
from cartlens.functions.measures import (
    REVENUE_FACTORS,
    round_rate,
    round_money,
    mart_ratios,
    relative_change,
)
from cartlens.functions.rows import explode_records, struct_array, union_all
from cartlens.operators.events import SEGMENT_COLUMNS
from cartlens.operators.funnel import TRANSITION_RATES
from cartlens.operators.reshape import (
    SIDES,
    compare_consecutive,
    compare_periods,
    difference,
    mean_of_periods,
    comparison_columns,
    fill_missing_with_zero,
)
from cartlens.periods import Comparison

SEGMENT_DIMENSIONS = ("device_category", "channel_group", "source_medium", "user_type")
DRILLDOWN_DIMENSIONS = ("device_category", "medium", "source", "user_type")
CVR_BREAKDOWNS = {
    **{name: (name,) for name in SEGMENT_DIMENSIONS},
    "channel_by_device": ("channel_group", "device_category"),
}

_CONVERSION_COUNTS = ("sessions", "purchase_sessions")


def _measure_candidates(
    mart: DataFrame, months: Comparison, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one candidate finding per measure of a monthly mart."""
    measures = [name for names in levels.values() for name in names]
    candidates = explode_records(
        {
            "level": level,
            "finding": name,
            **{
                f"{side}_value": F.col(f"{side}_{name}").cast("double")
                for side in SIDES
            },
        }
        for level, names in levels.items()
        for name in names
    )
    return compare_periods(mart, "month", months, measures).select(candidates)


def _segment_candidates(segments: DataFrame, months: Comparison) -> DataFrame:
    """Return one candidate finding per value of each segment dimension, measured by revenue."""
    unpivoted = segments.withColumnRenamed("revenue", "value").unpivot(
        ["date", "value"], list(SEGMENT_DIMENSIONS), "level", "finding"
    )
    compared = compare_periods(
        unpivoted, "date", months, ["value"], ["level", "finding"]
    )
    return fill_missing_with_zero(compared, ["value"]).drop(
        "has_previous", "has_current"
    )


def revenue_drop_diagnosis(
    monthly: DataFrame, funnel: DataFrame, segments: DataFrame, months: Comparison
) -> DataFrame:
    """Return the largest drop at each level: revenue, revenue factors, funnel steps and each dimension."""
    relative_levels = {"kpi": ["revenue"], "factor": REVENUE_FACTORS}
    candidates = union_all(
        [
            _measure_candidates(monthly, months, relative_levels),
            _measure_candidates(funnel, months, {"funnel_step": TRANSITION_RATES}),
            _segment_candidates(segments, months),
        ]
    )
    is_relative = F.col("level").isin(*relative_levels)
    change = F.when(
        is_relative, relative_change(*comparison_columns("value"))
    ).otherwise(difference("value"))
    rank_key = round_rate("change").alias("rank_key")
    ranking_struct = F.struct(
        rank_key, "finding", "previous_value", "current_value", "change"
    )
    return (
        candidates.withColumn("change", change)
        .filter(F.isnotnull("change"))
        .groupBy("level")
        .agg(F.min(ranking_struct).alias("worst"))
        .select("level", "worst.*")
        .drop("rank_key")
    )


def segment_cvr_change(
    segments: DataFrame,
    months: Comparison,
    breakdowns: Mapping[str, Sequence[str]] = CVR_BREAKDOWNS,
) -> DataFrame:
    """Compare conversion rates between two months for each breakdown of one or two dimensions.

    ``order_impact`` is the rate change times current sessions, i.e. the orders gained or lost due to conversion.
    """
    null_subsegment = F.lit(None).cast("string")
    breakdown_records = explode_records(
        {
            "breakdown": name,
            "segment": F.col(first),
            "subsegment": F.col(*second) if second else null_subsegment,
        }
        for name, (first, *second) in breakdowns.items()
    )
    keys = ["breakdown", "segment", "subsegment"]
    compared = compare_periods(
        segments.select("date", *_CONVERSION_COUNTS, breakdown_records),
        "date",
        months,
        _CONVERSION_COUNTS,
        keys,
    )
    return (
        fill_missing_with_zero(compared, ["sessions"])
        .withColumns(_conversion_rates())
        .select(
            *keys,
            "previous_sessions",
            "current_sessions",
            "previous_cvr",
            "current_cvr",
        )
        .withColumn("point_change", difference("cvr"))
        .withColumn("order_impact", F.col("point_change") * F.col("current_sessions"))
    )


def _conversion_rates() -> dict[str, Column]:
    return mart_ratios(
        {
            f"{side}_cvr": (f"{side}_purchase_sessions", f"{side}_sessions")
            for side in SIDES
        }
    )


def _shapley_effect(factor: str, other_a: str, other_b: str) -> Column:
    """Return the Shapley value of ``factor``: its mean marginal contribution to a three-factor product.

    The other factors are both at their old values in two of the six permutations and both at their
    new values in another two. Each mixed combination occurs once.
    """
    (a_new, a_old), (b_new, b_old) = comparison_columns(other_a), comparison_columns(
        other_b
    )
    return (
        difference(factor)
        * (2 * a_old * b_old + 2 * a_new * b_new + a_old * b_new + a_new * b_old)
        / 6
    )


def revenue_factor_attribution(
    mart: DataFrame, by: Sequence[str] = ("channel_group",)
) -> DataFrame:
    """Attribute each month's revenue change to sessions, conversion rate and average order value.

    Accepts any daily KPI mart. The effects sum to the total change and are null unless both months
    have orders.
    """
    measures = (*_CONVERSION_COUNTS, "revenue")
    mart_with_month = mart.withColumn("month", month_start("date"))
    compared = compare_consecutive(
        mart_with_month, "month", F.add_months("month", 1), measures, by
    )
    aov_ratios = {
        f"{side}_aov": (f"{side}_revenue", f"{side}_purchase_sessions")
        for side in SIDES
    }
    return (
        fill_missing_with_zero(compared, measures)
        .filter(F.col("has_previous") & F.col("has_current"))
        .withColumns({**_conversion_rates(), **mart_ratios(aov_ratios)})
        .select(
            "month",
            *by,
            "previous_revenue",
            "current_revenue",
            _shapley_effect("sessions", "cvr", "aov").alias("sessions_effect"),
            _shapley_effect("cvr", "sessions", "aov").alias("cvr_effect"),
            _shapley_effect("aov", "sessions", "cvr").alias("aov_effect"),
        )
    )


def cvr_mix_rate_split(
    segments: DataFrame, months: Comparison, by: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Decompose the overall conversion rate change into traffic mix and within-segment rate effects.

    Each effect is weighted by the mean of both months, so there is no residual. A segment with no
    sessions in one month uses its rate from the other month and has only a mix effect.
    """
    side = F.when(months.current.contains("date"), "current").when(
        months.previous.contains("date"), "previous"
    )
    segment_rates = (
        segments.groupBy(side.alias("side"), *by)
        .agg(*[F.sum(name).alias(name) for name in _CONVERSION_COUNTS])
        .filter(F.isnotnull("side") & (F.col("sessions") > 0))
        .withColumn("cvr", F.col("purchase_sessions") / F.col("sessions"))
    )
    # Replicate each row into the other month with zero sessions. Its share there is 0, or null if
    # that month has no sessions at all, in which case there is nothing to decompose.
    segment_sessions = F.when(
        F.col("side") == F.col("share_side"), F.col("sessions")
    ).otherwise(0)
    month_sessions = F.sum(segment_sessions).over(Window.partitionBy("share_side"))
    shares_and_rates = (
        segment_rates.withColumn("share_side", F.explode(F.lit(list(SIDES))))
        .withColumn("share", F.try_divide(segment_sessions, month_sessions))
        .groupBy(*by)
        .agg(
            *[
                F.sum(F.when(F.col("share_side") == name, F.col("share"))).alias(
                    f"{name}_share"
                )
                for name in SIDES
            ],
            *[
                F.max_by("cvr", F.col("side") == name).alias(f"{name}_cvr")
                for name in SIDES
            ],
        )
    )
    return shares_and_rates.filter(difference("share").isNotNull()).withColumns(
        {
            "mix_effect": difference("share") * mean_of_periods("cvr"),
            "rate_effect": difference("cvr") * mean_of_periods("share"),
        }
    )


def segment_drilldown_path(
    segments: DataFrame,
    months: Comparison,
    dimensions: Sequence[str] = DRILLDOWN_DIMENSIONS,
) -> DataFrame:
    """Drill down into each channel by greedily adding the filter with the largest revenue loss.

    The path ends when no filter shows a loss or every dimension is used. Each step makes one pass
    over the per-segment revenue and broadcasts the partial paths, which have only one row for each
    of the seven channels.
    """
    revenue_cols = [f"{side}_revenue" for side in SIDES]
    compared = compare_periods(
        segments, "date", months, ["revenue"], ["channel_group", *dimensions]
    )
    filters = struct_array(
        {"dimension": name, "value": F.col(name)} for name in dimensions
    )
    segment_totals = fill_missing_with_zero(compared, ["revenue"]).select(
        "channel_group", *revenue_cols, filters.alias("filters")
    )

    def select_worst_filters(candidates: DataFrame, by: Sequence[str]) -> DataFrame:
        step = F.struct(
            round_money(difference("revenue")).alias("rank_key"),
            "filter",
            *revenue_cols,
        )
        totals = candidates.groupBy(*by, "filter").agg(
            *[F.sum(name).alias(name) for name in revenue_cols]
        )
        return totals.groupBy(*by).agg(F.min(step).alias("step"))

    first_steps = select_worst_filters(
        segment_totals.withColumn("filter", F.explode_outer("filters")),
        ["channel_group"],
    )
    paths = first_steps.select("channel_group", F.array("step").alias("path"))
    for depth in range(1, len(dimensions)):
        candidates = (
            segment_totals.join(F.broadcast(paths), "channel_group")
            .withColumn("open", F.array_except("filters", "path.filter"))
            .filter(F.size("open") == len(dimensions) - depth)
            .withColumn("filter", F.explode_outer("open"))
        )
        next_steps = select_worst_filters(candidates, ["channel_group", "path"])
        paths = next_steps.select(
            "channel_group", F.concat("path", F.array("step")).alias("path")
        )

    has_loss_at_every_step = (
        F.array_max(F.slice("path.rank_key", 1, F.col("depth"))) < 0
    )
    return (
        paths.select("*", F.posexplode("path").alias("place", "step"))
        .withColumn("depth", F.col("place") + 1)
        .filter(has_loss_at_every_step)
        .select(
            "channel_group",
            "depth",
            "step.filter.*",
            *[f"step.{name}" for name in revenue_cols],
        )
        .withColumn("loss", difference("revenue"))
    )
