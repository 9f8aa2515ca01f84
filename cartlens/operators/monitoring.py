"""Daily anomaly detection against a trailing baseline, and short-term session forecasting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.measures import coalesce_zero
from cartlens.operators.reshape import sum_measures
from cartlens.operators.series import metric_series
from cartlens.periods import DateRange

MIN_BASELINE_DAYS = 7
MIN_STDDEV = 1e-6

# Assumed daily drift of a series' true level and daily observation noise, as fractions of the level.
LEVEL_DRIFT, DAY_NOISE = 0.02, 0.06
# Outliers (outages, campaigns) are clipped to this many Poisson standard deviations plus this fraction of the median.
CLIP_DEVIATIONS, CLIP_SHARE = 3.0, 0.2
# Prior weight, in sessions, that shrinks weekday factors towards 1 so low-volume series do not overfit noise.
WEEKDAY_PRIOR_SESSIONS = 70.0


def detect_daily_anomalies(
    mart: DataFrame,
    by: Sequence[str] = ("channel_group",),
    baseline_days: int = 28,
    threshold: float = 3.0,
) -> DataFrame:
    """Flag anomalies in daily revenue, sessions and conversion against a trailing calendar-day baseline.

    ``signal`` is ``spike`` or ``drop`` beyond ``threshold`` standard deviations, otherwise ``normal``.
    It is ``unknown`` when the baseline has too few days or near-zero variance.
    """
    daily = sum_measures(
        mart, [*by, "date"], ("sessions", "purchase_sessions", "revenue")
    )
    series = metric_series(daily, by, metrics=("revenue", "sessions", "session_cvr"))

    baseline_window = (
        Window.partitionBy(*by, "metric")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    day_count = F.count("*").over(baseline_window).cast("int")
    z_score = F.round(
        F.try_divide(F.col("value") - F.col("baseline_mean"), "baseline_stddev"), 6
    )
    signal = (
        F.when(coalesce_zero("baseline_stddev") < MIN_STDDEV, "unknown")
        .when(z_score > threshold, "spike")
        .when(z_score < -threshold, "drop")
        .otherwise("normal")
    )
    return series.select(
        *by,
        "metric",
        "date",
        "value",
        day_count.alias("baseline_days"),
        F.when(
            day_count >= MIN_BASELINE_DAYS, F.avg("value").over(baseline_window)
        ).alias("baseline_mean"),
        F.when(
            day_count >= MIN_BASELINE_DAYS, F.stddev_samp("value").over(baseline_window)
        ).alias("baseline_stddev"),
    ).withColumn("signal", signal)


def _fill_missing_days(
    mart: DataFrame, by: Sequence[str], history: DateRange, span: DateRange
) -> DataFrame:
    """Return zero-filled daily sessions over ``span`` for each series present in ``history``."""
    daily = (
        mart.filter(span.contains("date"))
        .groupBy(*by, "date")
        .agg(F.sum("sessions").alias("sessions"))
    )
    return (
        daily.groupBy(*by)
        .agg(
            F.min("date").alias("first_date"),
            F.map_from_entries(F.collect_list(F.struct("date", "sessions"))).alias(
                "sessions_on"
            ),
        )
        .filter(history.contains("first_date"))
        .withColumn("date", F.explode(F.sequence(F.lit(span.start), F.lit(span.end))))
        .select(
            *by,
            "date",
            coalesce_zero(F.try_element_at("sessions_on", "date")).alias("sessions"),
        )
    )


def _with_weekday_factor(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``clipped`` sessions and a weekday seasonality ``factor``, derived from the ``known`` sessions.

    Daily values are clipped to a band around their 14-day rolling median, so that an outage or a
    campaign is not mistaken for seasonality.
    """
    rolling_window = Window.partitionBy(*by).orderBy("date").rowsBetween(-7, 6)
    weekday_window = Window.partitionBy(*by, F.weekday("date"))
    is_history = F.isnotnull("known")
    median = F.col("typical")
    margin = CLIP_DEVIATIONS * F.sqrt(median + 1) + CLIP_SHARE * median
    observed, expected = (
        coalesce_zero(F.sum(c).over(weekday_window)) + WEEKDAY_PRIOR_SESSIONS
        for c in ("clipped", "expected")
    )
    return (
        daily.withColumn("typical", F.percentile("known", 0.5).over(rolling_window))
        .withColumn(
            "clipped",
            F.when(
                is_history,
                F.least(F.greatest("known", median - margin), median + margin),
            ),
        )
        .withColumn(
            "expected", F.when(is_history, F.avg("clipped").over(rolling_window))
        )
        .withColumn("factor", observed / expected)
    )


def _with_level(daily: DataFrame, by: Sequence[str], history_end: date) -> DataFrame:
    """Add ``level``, the exponentially weighted mean of clipped sessions adjusted for weekday seasonality.

    As in a steady-state Kalman filter, the decay rate is the ratio of drift to noise: high-volume
    series track their most recent days, while noisier low-volume series average over a longer history.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    noise = F.sqrt(1 / (F.avg("clipped").over(window) + 1) + DAY_NOISE**2)
    age = F.when(F.isnotnull("known"), F.datediff(F.lit(history_end), "date"))
    session_sum, factor_sum = (
        F.sum(F.col("weight") * F.col(name)).over(window)
        for name in ("clipped", "factor")
    )
    return daily.withColumn("weight", F.exp(-age * LEVEL_DRIFT / noise)).withColumn(
        "level", session_sum / factor_sum
    )


def forecast_sessions(
    mart: DataFrame,
    history: DateRange,
    horizon_days: int = 14,
    by: Sequence[str] = ("channel_group",),
) -> DataFrame:
    """Forecast daily sessions after ``history`` as a recent level times a weekday factor.

    The model is fitted on ``history`` only. The output also includes the actual sessions and a
    seasonal naive forecast, which repeats the last week of ``history``.
    """
    span = DateRange(history.start, history.end + timedelta(horizon_days))
    is_history = history.contains("date")
    weekday_window = Window.partitionBy(*by, F.weekday("date"))
    daily = _fill_missing_days(mart, by, history, span).withColumn(
        "known", F.when(is_history, F.col("sessions"))
    )
    return (
        _with_level(_with_weekday_factor(daily, by), by, history.end)
        .select(
            *by,
            "date",
            F.col("sessions").alias("actual_sessions"),
            coalesce_zero(
                F.max_by("known", F.when(is_history, F.col("date"))).over(
                    weekday_window
                )
            ).alias("naive_sessions"),
            F.round(F.col("level") * F.col("factor"), 6).alias("forecast_sessions"),
        )
        .filter(~is_history)
    )
