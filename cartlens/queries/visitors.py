"""Visitor and session queries: first visits, cohorts, identity resolution and purchase propensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import conversion_models, journeys, sketches, visitors
from cartlens.periods import Comparison, DateRange
from cartlens.queries import inputs
from cartlens.queries.inputs import LATEST_MONTHS, SEASON
from cartlens.sources.files import ScratchDir


def user_first_seen(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return each user's first and last seen dates, with event counts as a new and as a returning user."""
    return visitors.user_first_seen(inputs.events(spark, data_dir, dates))


def new_user_cohorts(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Count the users in each weekly acquisition cohort who return and purchase in subsequent weeks."""
    return visitors.weekly_cohorts(inputs.events(spark, data_dir, dates))


def linked_visitors(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Group browser IDs by shared accounts to show how much the marts overcount unique users."""
    return visitors.linked_visitors(
        inputs.events(spark, data_dir, dates, keep=["user_id"]),
        ScratchDir(spark, "links"),
    )


def approx_channel_overlap(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Estimate the user overlap for each channel pair. This overlap makes user counts non-additive."""
    events_df = inputs.events(spark, data_dir, dates)
    return sketches.estimate_channel_overlap(
        sketches.daily_sketches(events_df, sketches.OVERLAP_PRECISION)
    )


def purchase_chance_by_event(
    spark: SparkSession, data_dir: str, dates: DateRange = SEASON
) -> DataFrame:
    """Return the probability that a session reaches a purchase from each event type, per month."""
    return journeys.purchase_probabilities(inputs.events(spark, data_dir, dates))


def session_purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = SEASON,
    months: Comparison = LATEST_MONTHS,
) -> DataFrame:
    """Score purchase propensity for the current month's sessions with a model trained on earlier months."""
    events_df = inputs.events(spark, data_dir, dates)
    return conversion_models.score_purchase_propensity(
        events_df, months.current, ScratchDir(spark, "propensity")
    )
