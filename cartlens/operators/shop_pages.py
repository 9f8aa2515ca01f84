"""Dashboard pages and rollups for multiple shops, built from the parsed rows of their CSV exports.

Inputs are keyed by ``shop_id`` and ``line_no``. To match the dashboard, rows are processed in line
order, duplicates are kept and missing numbers count as 0. A shop's rows come from a single file,
which bounds the window partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.dates import WEEKDAY_NAMES, month_start
from cartlens.functions.measures import (
    CARD_METRICS,
    TREND_METRICS,
    round_money,
    is_close,
    metric_change,
    coalesce_zero,
    ratio_or_zero,
    step_delta,
)
from cartlens.functions.rows import explode_records, struct_array, union_all
from cartlens.operators.events import SEGMENT_COLUMNS
from cartlens.operators.reshape import (
    compare_periods,
    difference,
    comparison_columns,
    fill_missing_with_zero,
)
from cartlens.operators.series import MOVING_AVERAGE_POINTS, extreme_point_aggregates
from cartlens.operators.trends import ROLLUP_SUMS, monthly_rollup
from cartlens.periods import Comparison


def first_line_per_month(monthly: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Deduplicate by shop and month, keeping the measures from the row with the lowest ``line_no``."""
    return monthly.groupBy("shop_id", "month").agg(
        *[F.min_by(name, "line_no").alias(name) for name in measures]
    )


def monthly_rollup_with_drift(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return each shop's :func:`monthly_rollup` with the difference from its exact session count."""
    exact_sessions = first_line_per_month(monthly, ["sessions"]).withColumnRenamed(
        "sessions", "exact_sessions"
    )
    return (
        monthly_rollup(daily, ["shop_id"])
        .join(exact_sessions, ["shop_id", "month"], "left")
        .withColumn("session_diff", F.col("sessions") - F.col("exact_sessions"))
    )


def check_export_consistency(
    export_rows: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Reconcile revenue across the three exports and count missing and duplicate days, per shop and month.

    ``export_rows`` holds the rows of all three files. The dashboard combines them on one page, so its
    cards, charts and segment list are inconsistent wherever ``revenue_agrees`` is false.
    """

    def when_mart(mart: str, value: Column) -> Column:
        return F.when(F.col("mart") == mart, value)

    revenue = coalesce_zero("revenue")
    day_bit = F.expr("shiftleft(1L, day(period))")
    distinct_days = coalesce_zero(
        F.bit_count(F.bit_or(when_mart("daily_kpi", day_bit)))
    )
    monthly_totals = export_rows.groupBy(
        "shop_id", month_start("period").alias("month")
    ).agg(
        (F.dayofmonth(F.last_day(F.min("period"))) - distinct_days).alias(
            "missing_days"
        ),
        (F.count_if(F.col("mart") == "daily_kpi") - distinct_days).alias(
            "repeated_days"
        ),
        F.min_by(revenue, when_mart("monthly_kpi", F.col("line_no"))).alias(
            "monthly_revenue"
        ),
        F.sum(when_mart("daily_kpi", revenue)).alias("daily_revenue"),
        F.sum(when_mart("daily_segment", revenue)).alias("segment_revenue"),
    )
    daily_matches, segment_matches = (
        is_close(F.col(name), F.col("monthly_revenue"), tolerance)
        for name in ("daily_revenue", "segment_revenue")
    )
    return monthly_totals.withColumn(
        "revenue_agrees", (daily_matches & segment_matches).eqNullSafe(True)
    )


def _zero_fill_as_double(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: coalesce_zero(name).cast("double") for name in measures}
    )


def _panel_entry(
    panel: str,
    position: Column | int,
    label: Column | str,
    value: Column,
    **extra_values: Column | None,
) -> dict:
    """Build one page row. ``extra_values`` supplies its secondary value, keyed by column name."""
    extra_cols = {
        name: F.lit(extra_value).cast("double")
        for name, extra_value in extra_values.items()
    }
    return {
        "panel": panel,
        "position": position,
        "label": F.lit(label).cast("string"),
        "value": value,
        **extra_cols,
    }


def _kpi_cards(monthly: DataFrame, comparison: Comparison) -> DataFrame:
    monthly_kpis = _zero_fill_as_double(
        first_line_per_month(monthly, CARD_METRICS), CARD_METRICS
    )
    cards = explode_records(
        _panel_entry(
            "card",
            position,
            name,
            F.col(f"current_{name}"),
            change=metric_change(F.lit(name), *comparison_columns(name)),
        )
        for position, name in enumerate(CARD_METRICS, start=1)
    )
    comparison_df = compare_periods(
        monthly_kpis, "month", comparison, CARD_METRICS, ["shop_id"]
    )
    return comparison_df.filter("has_current").select("shop_id", cards)


def _daily_charts(daily: DataFrame, comparison: Comparison) -> DataFrame:
    points = explode_records(
        _panel_entry(
            name, F.col("place"), F.col("date"), coalesce_zero(name), change=None
        )
        for name in ("revenue", "session_cvr")
    )
    return (
        daily.filter(comparison.current.contains("date"))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("shop_id").orderBy("line_no")),
        )
        .select("shop_id", points)
    )


def _segments_at_risk(
    segments: DataFrame, comparison: Comparison, top_n: int
) -> DataFrame:
    label = F.array_join(F.array(*SEGMENT_COLUMNS), "|", null_replacement="")
    labelled = segments.filter(comparison.span.contains("date")).withColumn(
        "segment", label
    )
    comparison_df = compare_periods(
        labelled, "date", comparison, ["revenue"], ["shop_id", "segment"]
    )
    revenue_delta = difference("revenue")
    rank_window = Window.partitionBy("shop_id").orderBy(
        round_money(revenue_delta), "segment"
    )
    change = ratio_or_zero(revenue_delta, "previous_revenue")
    entry = _panel_entry(
        "risk",
        F.col("place"),
        F.col("segment"),
        F.col("current_revenue"),
        change=change,
    )
    return (
        fill_missing_with_zero(comparison_df, ["revenue"])
        .filter(F.greatest(*comparison_columns("revenue")) > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("shop_id", explode_records([entry]))
    )


def operations_page(
    daily: DataFrame,
    monthly: DataFrame,
    segments: DataFrame,
    comparison: Comparison,
    top_n: int = 6,
) -> DataFrame:
    """Build each shop's KPI cards, daily revenue and conversion charts, and ``top_n`` at-risk segments."""
    return union_all(
        [
            _kpi_cards(monthly, comparison),
            _daily_charts(daily, comparison),
            _segments_at_risk(segments, comparison, top_n),
        ]
    )


def _with_trend_stats(daily: DataFrame) -> DataFrame:
    """Add the row number, moving average, lagged metrics and shop-level aggregates to each daily row."""
    shop_window = Window.partitionBy("shop_id").orderBy("line_no")
    trailing_window = shop_window.rowsBetween(
        1 - MOVING_AVERAGE_POINTS, Window.currentRow
    )
    unbounded_window = shop_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weekday_means = {
        f"mean_{name}": coalesce_zero(
            F.avg(F.when(F.col("weekday") == index, F.col("revenue"))).over(
                unbounded_window
            )
        )
        for index, name in enumerate(WEEKDAY_NAMES)
    }
    extreme_points = extreme_point_aggregates(
        "line_no", F.col("revenue"), "revenue", "date"
    )
    daily_kpis = _zero_fill_as_double(
        daily, [*ROLLUP_SUMS, "session_cvr", "aov"]
    ).withColumn("weekday", F.weekday("date"))
    return daily_kpis.withColumns(
        {
            "place": F.row_number().over(shop_window),
            "ma": F.avg("revenue").over(trailing_window),
            **{
                f"previous_{name}": F.lag(name).over(shop_window)
                for name in TREND_METRICS
            },
            **{
                f"total_{name}": F.sum(name).over(unbounded_window)
                for name in ROLLUP_SUMS
            },
            **{
                name: point.over(unbounded_window)
                for name, point in extreme_points.items()
            },
            **weekday_means,
        }
    )


def _trend_summary() -> Column:
    """Build the entries for every panel except the trend line. Must be evaluated on a shop's last row."""
    cards = {
        **{name: F.col(f"total_{name}") for name in ("revenue", "sessions", "orders")},
        "session_cvr": ratio_or_zero("total_purchase_sessions", "total_sessions"),
        "aov": ratio_or_zero("total_revenue", "total_purchase_sessions"),
    }
    weekday_means = {name: F.col(f"mean_{name}") for name in WEEKDAY_NAMES}
    scale = F.greatest(*weekday_means.values(), F.lit(1.0))
    panels = {
        "card": [(name, value, None) for name, value in cards.items()],
        "mark": [
            (F.col(f"{name}.date"), F.col(f"{name}.revenue"), None)
            for name in ("latest", "high", "low")
        ],
        "detail": [
            (
                name,
                F.col(name),
                step_delta(F.lit(name), F.col(name), F.col(f"previous_{name}")),
            )
            for name in TREND_METRICS
        ],
        "weekday": [(name, mean, mean / scale) for name, mean in weekday_means.items()],
    }
    return struct_array(
        _panel_entry(panel, position, label, value, extra=extra)
        for panel, entries in panels.items()
        for position, (label, value, extra) in enumerate(entries, start=1)
    )


def trend_page(daily: DataFrame) -> DataFrame:
    """Build each shop's totals, smoothed revenue line, chart markers, latest-day detail and weekday seasonality.

    All five panels share a single shuffle: every row emits its trend line point, and each shop's
    last row also emits the other panels.
    """
    trend_point = struct_array(
        [
            _panel_entry(
                "trend",
                F.col("place"),
                F.col("date"),
                F.col("revenue"),
                extra=F.col("ma"),
            )
        ]
    )
    is_last = F.col("line_no") == F.col("latest.line_no")
    entries = F.when(is_last, F.concat(trend_point, _trend_summary())).otherwise(
        trend_point
    )
    return _with_trend_stats(daily).select("shop_id", F.inline_outer(entries))
