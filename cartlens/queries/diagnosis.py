"""Queries that explain a revenue change by factor, funnel step, segment and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import (
    actions,
    conversion_models,
    diagnosis,
    funnel,
    intervals,
    products,
    sketches,
)
from cartlens.operators.events import SEGMENT_COLUMNS
from cartlens.periods import Comparison, DateRange
from cartlens.plans.diagnosis import DIAGNOSED_MARTS, diagnose
from cartlens.plans.marts import build_from_events
from cartlens.queries import inputs
from cartlens.queries.inputs import LATEST_MONTHS, SEASON
from cartlens.sources.files import ScratchDir
from cartlens.sources.marts import MartStore


def revenue_drop_diagnosis(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
) -> DataFrame:
    """Return the revenue change and the factor, funnel step and segments with the largest declines."""
    marts = MartStore(spark, inputs.new_output_dir(spark, "marts"))
    build_from_events(
        inputs.load_event_log(spark, data_dir), dates, marts, DIAGNOSED_MARTS
    )
    return diagnose(marts, months)


def diagnosis_action_list(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
) -> DataFrame:
    """Return the top funnel and segment findings to investigate, prioritized by lost orders."""
    segment_funnel_df = funnel.segment_funnel(
        inputs.events(spark, data_dir, dates), actions.DIMENSIONS
    )
    return actions.build_action_list(segment_funnel_df, months)


def revenue_factor_attribution(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Attribute each channel's monthly revenue change to sessions, conversion rate and order value."""
    return diagnosis.revenue_factor_attribution(
        inputs.traffic_sums(spark, data_dir, dates)
    )


def kpi_change_intervals(
    spark: SparkSession, data_dir: str, months: Comparison = LATEST_MONTHS
) -> DataFrame:
    """Return 95% confidence intervals for changes in conversion rate, order value and revenue per session."""
    return intervals.kpi_change_intervals(
        inputs.events(spark, data_dir, months.span), months
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Estimate monthly order value percentiles to show whether a decline affects all orders or only the largest."""
    return sketches.order_value_quantiles(inputs.events(spark, data_dir, dates))


def session_step_flags(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return one row per date and session, with its segment and funnel step flags."""
    return funnel.session_step_flags(inputs.events(spark, data_dir, dates))


def funnel_dropoff(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Count the sessions that enter, convert and drop off at each funnel step per month."""
    return funnel.funnel_dropoff(
        funnel.monthly_funnel(inputs.events(spark, data_dir, dates))
    )


def weekly_funnel_trend(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return step conversion rates by week, channel and device to show when a decline began."""
    return funnel.weekly_funnel(inputs.daily_funnel(spark, data_dir, dates))


def funnel_step_change(
    spark: SparkSession, data_dir: str, months: Comparison = LATEST_MONTHS
) -> DataFrame:
    """Rank funnel steps by their decline in conversion rate."""
    return funnel.funnel_step_change(
        funnel.monthly_funnel(inputs.events(spark, data_dir, months.span)), months
    )


def period_funnel_comparison(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Compare the trailing 28- and 7-day funnels with their prior periods, and the 28-day funnel with the full range."""
    four_week_comparison = Comparison.trailing(dates.end, 28)
    comparisons = {
        "four_weeks": four_week_comparison,
        "week": Comparison.trailing(dates.end, 7),
        "whole_range": Comparison(dates, four_week_comparison.current),
    }
    return funnel.compare_period_funnels(
        inputs.events(spark, data_dir, dates), comparisons
    )


def segment_funnel_change(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
) -> DataFrame:
    """Return the change at each funnel step by channel, device and user type."""
    return funnel.compare_funnel_transitions(
        funnel.segment_funnel(inputs.events(spark, data_dir, dates)),
        months,
        SEGMENT_COLUMNS,
    )


def funnel_definition_comparison(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Compare step counts under the independent, cumulative and ordered funnel definitions."""
    return funnel.compare_funnel_definitions(inputs.events(spark, data_dir, dates))


def segment_cvr_change(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
) -> DataFrame:
    """Return the conversion rate change and its impact on orders for each segment and channel-device pair."""
    return diagnosis.segment_cvr_change(
        inputs.segment_kpis(spark, data_dir, dates), months
    )


def cvr_mix_rate_split(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
) -> DataFrame:
    """Decompose the conversion rate change into traffic mix and within-segment rate effects."""
    return diagnosis.cvr_mix_rate_split(
        inputs.segment_kpis(spark, data_dir, dates), months
    )


def segment_drilldown_path(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
) -> DataFrame:
    """Return the drill-down path to each channel's largest revenue loss."""
    segments_df = ScratchDir(spark, "drilldown").stage(
        inputs.segment_revenue(spark, data_dir, dates)
    )
    return diagnosis.segment_drilldown_path(segments_df, months)


def conversion_driver_model(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Estimate purchase odds ratios for month, channel, device and user type."""
    return conversion_models.conversion_odds_ratios(
        inputs.segment_kpis(spark, data_dir, dates), ScratchDir(spark, "odds")
    )


def item_category_drilldown(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Count viewing and purchasing sessions per item category and month."""
    return products.category_conversion(
        inputs.events(spark, data_dir, dates, keep=["items"])
    )


def category_cvr_change(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
) -> DataFrame:
    """Return each category's conversion rate change, overall and per segment, and rank the largest losses."""
    return products.category_cvr_change(
        inputs.events(spark, data_dir, dates, keep=["items"]), months
    )


def order_value_drivers(
    spark: SparkSession, data_dir: str, months: Comparison = LATEST_MONTHS
) -> DataFrame:
    """Decompose the change in order value into basket size, unit value, missing amounts and adjustments."""
    return products.order_value_drivers(
        inputs.events(spark, data_dir, months.span, keep=["items"]), months
    )


def product_revenue_losses(
    spark: SparkSession, data_dir: str, months: Comparison = LATEST_MONTHS
) -> DataFrame:
    """Return the top five products by revenue loss in each category."""
    return products.product_revenue_losses(
        inputs.events(spark, data_dir, months.span, keep=["items"]), months
    )
