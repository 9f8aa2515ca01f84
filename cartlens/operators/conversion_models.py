"""Logistic regression models for conversion drivers and purchase propensity at session start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.dates import month_label
from cartlens.functions.events import PURCHASE, channel_group, has_steps
from cartlens.operators.events import (
    SEGMENT_COLUMNS,
    SESSION,
    TRAFFIC_COLUMNS,
    USER,
    filter_session_rows,
    summarize_visits,
)
from cartlens.operators.logit import fit_logit, with_score
from cartlens.periods import DateRange
from cartlens.sources.files import ScratchDir

PROPENSITY_FACTORS = (
    "device_bucket",
    "channel_group",
    "source_bucket",
    "visit_days",
    "cart_days",
    "purchase_days",
    "days_away",
)
# Devices and sources are free text; hashing each into this many buckets bounds the size of the model.
TEXT_BUCKETS = 512
# Regularization strength, equivalent to a prior that one feature value rarely changes the odds by more than 2x.
PROPENSITY_PENALTY = 10.0


def conversion_odds_ratios(segments: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Estimate the odds ratio of each month, channel, device and user type, controlling for the others."""
    trials = segments.withColumns(
        {
            "month": month_label("date"),
            "trials": F.col("sessions"),
            "successes": F.col("purchase_sessions"),
        }
    )
    return fit_logit(trials, ["month", *SEGMENT_COLUMNS], scratch).select(
        "dimension",
        "value",
        F.col("trials").alias("sessions"),
        F.col("successes").alias("purchase_sessions"),
        F.exp("coefficient").alias("odds_ratio"),
    )


def _log2_bucket(count: Column) -> Column:
    """Bucket a count on a log2 scale: 0 for 1, 1 for 2-3, 2 for 4-7, 3 for 8-15, 4 for 16+; null for 0 or null."""
    return F.when(count > 0, F.least(F.floor(F.log2(count + 0.5)), F.lit(4)))


def _text_bucket(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(TEXT_BUCKETS))


def _user_history_features(activity: DataFrame) -> DataFrame:
    """Build point-in-time features for each user and active date, using only earlier dates."""
    history_window = (
        Window.partitionBy(USER)
        .orderBy("event_dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        activity.filter(F.isnotnull(USER))
        .groupBy(USER, "event_dt")
        .agg(F.bit_or("steps").alias("steps"))
        .select(
            USER,
            F.col("event_dt").alias("start_date"),
            _log2_bucket(F.count("*").over(history_window)).alias("visit_days"),
            _log2_bucket(
                F.count_if(has_steps("add_to_cart")).over(history_window)
            ).alias("cart_days"),
            _log2_bucket(F.count_if(has_steps(PURCHASE)).over(history_window)).alias(
                "purchase_days"
            ),
            _log2_bucket(
                F.datediff("event_dt", F.max("event_dt").over(history_window))
            ).alias("days_away"),
        )
    )


def _session_starts(events: DataFrame) -> DataFrame:
    """Return each session's start date, first purchase date, and the traffic attributes of its earliest event."""
    return (
        summarize_visits(filter_session_rows(events))
        .groupBy(SESSION)
        .agg(
            F.min(
                F.struct("event_dt", "event_timestamp", *TRAFFIC_COLUMNS, USER)
            ).alias("entry"),
            F.min(F.when(has_steps(PURCHASE), F.col("event_dt"))).alias(
                "purchase_date"
            ),
        )
        .select(
            SESSION,
            f"entry.{USER}",
            F.col("entry.event_dt").alias("start_date"),
            "purchase_date",
            _text_bucket("entry.device_category").alias("device_bucket"),
            channel_group("entry.source", "entry.medium").alias("channel_group"),
            _text_bucket("entry.source", "entry.medium").alias("source_bucket"),
        )
    )


def score_purchase_propensity(
    events: DataFrame, scoring_period: DateRange, scratch: ScratchDir
) -> DataFrame:
    """Score the sessions that start in ``scoring_period`` with a model trained on earlier dates.

    Features are limited to what is known at session start: traffic attributes and the user's
    activity on earlier dates. Falling scores indicate lower traffic quality; a purchase rate below
    the scores indicates worse on-site conversion. To prevent label leakage, purchases in
    ``scoring_period`` are excluded from training, even for sessions that started before it.
    """
    sessions = scratch.stage(
        _session_starts(events).join(
            _user_history_features(events), [USER, "start_date"]
        )
    )

    purchased_before_cutoff = F.when(
        F.col("purchase_date") < scoring_period.start, 1
    ).otherwise(0)
    training_sessions = sessions.filter(
        F.col("start_date") < scoring_period.start
    ).withColumns({"trials": F.lit(1), "successes": purchased_before_cutoff})
    model = scratch.stage(
        fit_logit(training_sessions, PROPENSITY_FACTORS, scratch, PROPENSITY_PENALTY)
    )
    return with_score(
        sessions.filter(scoring_period.contains("start_date")),
        model,
        PROPENSITY_FACTORS,
    ).select(
        SESSION, "start_date", F.isnotnull("purchase_date").alias("purchased"), "score"
    )
