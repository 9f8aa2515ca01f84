"""Test time series, filtering and diagnosis operators on hand-written mart rows."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from cartlens.operators import (
    actions,
    diagnosis,
    monitoring,
    operations,
    series,
    trends,
)
from cartlens.operators.funnel import CUMULATIVE_STEP_COUNTS
from cartlens.queries.inputs import LATEST_MONTHS
from tests.compare import assert_same_rows
from tests.shop import create_df

DECEMBER = date(2020, 12, 1)
JANUARY = date(2021, 1, 1)
DAILY_SCHEMA = (
    "date date, sessions long, purchase_sessions long, orders long, revenue double"
)
SEGMENT_SCHEMA = (
    "date date, channel_group string, device_category string, user_type string, "
    "sessions long, purchase_sessions long, revenue double"
)


def create_revenue_series(spark, values, days_apart=1):
    rows = [
        (DECEMBER + timedelta(n * days_apart), value) for n, value in enumerate(values)
    ]
    return series.metric_series(
        create_df(spark, rows, "date date, revenue double"), metrics=["revenue"]
    )


def create_segment_df(spark, rows):
    return create_df(spark, rows, SEGMENT_SCHEMA).selectExpr(
        "*",
        "sessions AS users",
        "purchase_sessions AS purchasers",
        "purchase_sessions AS orders",
    )


def test_moving_average_uses_row_based_window(spark):
    smoothed_df = series.moving_average(
        create_revenue_series(spark, [10.0, None, 20.0, 40.0], days_apart=30), points=3
    )
    assert [(row.ma, row.points) for row in smoothed_df.orderBy("date").collect()] == [
        (10, 1),
        (5, 2),
        (10, 3),
        (20, 3),
    ]


def test_delta_from_zero_is_absolute_change(spark):
    deltas_df = series.period_delta(
        create_revenue_series(spark, [0.0, 50.0, 25.0])
    ).orderBy("date")
    assert deltas_df.select("delta", "delta_kind").collect() == [
        (None, "none"),
        (50.0, "n/a"),
        (-0.5, "relative"),
    ]


def test_extremes_break_ties_by_earliest_date_within_float_tolerance(spark):
    extremes = series.series_extremes(
        create_revenue_series(spark, [5.0, 9.0, 9.0 + 1e-12, 5.0])
    ).first()
    assert (
        extremes.low_date.day,
        extremes.high_date.day,
        extremes.latest_date.day,
    ) == (1, 2, 4)


def test_weeks_start_on_monday_even_before_first_row(spark):
    daily_df = create_df(
        spark,
        [(date(2020, 11, 1), 4, 1, 1, 8.0), (date(2020, 11, 2), 0, 0, 0, None)],
        DAILY_SCHEMA,
    )
    assert_same_rows(
        trends.weekly_rollup(daily_df).collect(),
        [
            (date(2020, 10, 26), 4, 1, 4, 1, 1, 8.0, 0.25, 8.0),
            (date(2020, 11, 2), 1, 1, 0, 0, 0, 0.0, 0.0, 0.0),
        ],
    )


def test_rollup_returns_null_count_on_overflow(spark):
    daily_df = create_df(spark, [(DECEMBER, 10**18 - 1, 1, 1, 2.0)] * 10, DAILY_SCHEMA)
    assert trends.monthly_rollup(daily_df).select("sessions", "revenue").first() == (
        None,
        20.0,
    )


def test_ad_hoc_trend_clips_weeks_at_month_boundary(spark):
    daily_df = create_df(
        spark,
        [(date(2020, 12, 31), 1, 0, 0, 5.0), (JANUARY, 1, 0, 0, 7.0)],
        DAILY_SCHEMA,
    )
    for month, expected_revenue, expected_days in ((JANUARY, 7.0, 1), (None, 12.0, 2)):
        trend_df = trends.kpi_trend(
            daily_df, trends.create_trend_view(spark, month, "weekly")
        )
        assert trend_df.select("period_start", "value").collect() == [
            (date(2020, 12, 28), expected_revenue)
        ]
        assert trends.filter_month(daily_df, month).count() == expected_days


def test_device_named_all_is_not_double_counted(spark):
    segments_df = create_segment_df(
        spark,
        [
            (JANUARY, "Email", device, "New", 1, 0, 0.0)
            for device in ("All", None, "mobile")
        ],
    )
    for device, expected_sessions in (("All", 3), ("mobile", 1), ("console", 0)):
        view = operations.create_operations_view(spark, JANUARY, device=device)
        assert (
            operations.segment_totals(segments_df, view).first().sessions
            == expected_sessions
        )
        assert (
            operations.filter_segments(segments_df, JANUARY, device=device).count()
            == expected_sessions
        )


def test_risk_ranking_includes_gains_and_lost_segments_but_excludes_zero_revenue(spark):
    revenues_by_device = {
        "a": (100.0, 40.0),
        "b": (0.0, 10.0),
        "c": (0.0, 0.0),
        "d": (5.0,),
    }
    rows = [
        (month, "Email", device, "New", 1, 1, revenue)
        for device, monthly_revenues in revenues_by_device.items()
        for month, revenue in zip((DECEMBER, JANUARY), monthly_revenues)
    ]
    ranked_df = operations.segment_risk(
        create_segment_df(spark, rows),
        operations.create_operations_view(spark, JANUARY),
    )
    assert_same_rows(
        ranked_df.select("risk_rank", "device_category", "loss", "change").collect(),
        [(1, "a", -60.0, -0.6), (2, "d", -5.0, -1.0), (3, "b", 10.0, 0.0)],
    )


def test_pure_traffic_shift_is_attributed_only_to_mix_and_cvr_effects(spark):
    segments_df = create_segment_df(
        spark,
        [
            (DECEMBER, "Email", "desktop", "New", 80, 40, 400.0),
            (DECEMBER, "Email", "mobile", "New", 20, 2, 20.0),
            (JANUARY, "Email", "desktop", "New", 20, 10, 100.0),
            (JANUARY, "Email", "mobile", "New", 80, 8, 80.0),
        ],
    )
    decomposition = diagnosis.cvr_mix_rate_split(segments_df, LATEST_MONTHS).collect()
    assert sum(row.mix_effect for row in decomposition) == pytest.approx(0.18 - 0.42)
    assert [row.rate_effect for row in decomposition] == [0.0, 0.0]

    effects = diagnosis.revenue_factor_attribution(segments_df).first()
    assert (
        effects.sessions_effect,
        effects.cvr_effect,
        effects.aov_effect,
    ) == pytest.approx((0, -240, 0))


def test_attribution_is_null_when_month_has_no_orders(spark):
    rows = [
        (DECEMBER, "Email", "mobile", "New", 3, 0, 0.0),
        (JANUARY, "Email", "mobile", "New", 4, 1, 99.0),
    ]
    effects_df = diagnosis.revenue_factor_attribution(create_segment_df(spark, rows))
    assert effects_df.collect() == [(JANUARY, "Email", 0.0, 99.0, None, None, None)]


def test_anomaly_detection_requires_sufficient_history_and_nonzero_variance(spark):
    revenues = [10.0, 12.0] * 4 + [11.0, 0.0, 90.0]
    rows = [
        (DECEMBER + timedelta(n), "Email", "mobile", "New", 5, 1, revenue)
        for n, revenue in enumerate(revenues)
    ]
    results = (
        monitoring.detect_daily_anomalies(create_segment_df(spark, rows))
        .orderBy("date")
        .collect()
    )
    signals = {
        metric: [row.signal for row in results if row.metric == metric]
        for metric in ("revenue", "sessions")
    }
    assert signals == {
        "revenue": ["unknown"] * 7 + ["normal", "normal", "drop", "spike"],
        "sessions": ["unknown"] * 11,
    }


def test_action_list_detects_mobile_checkout_conversion_drop(spark):
    step_counts = {
        (DECEMBER, "desktop"): (2000, 1000, 400, 200, 100),
        (JANUARY, "desktop"): (2000, 1000, 392, 196, 98),
        (DECEMBER, "mobile"): (2000, 1000, 400, 200, 100),
        (JANUARY, "mobile"): (2000, 1000, 400, 200, 40),
        (JANUARY, None): (3, 0, 0, 0, 0),
    }
    columns = [f"{name} string" for name in actions.DIMENSIONS] + [
        f"{name} long" for name in CUMULATIVE_STEP_COUNTS
    ]
    rows = [
        (month, "Email", device, "New", "a / b", *counts, counts[-1])
        for (month, device), counts in step_counts.items()
    ]
    funnel_df = create_df(
        spark, rows, f"month date, {', '.join(columns)}, purchase_sessions long"
    )
    action_items = {
        (row.area, row.priority): row
        for row in actions.build_action_list(funnel_df, LATEST_MONTHS).collect()
    }

    first = action_items["segment_step", 1]
    second = action_items["segment_step", 2]
    assert (first.segment, first.subject, first.evidence) == (
        "Email | mobile | New",
        "checkout_to_purchase",
        "clear",
    )
    assert (second.segment, second.subject, second.evidence) == (
        "Email | desktop | New",
        "view_to_cart",
        "weak",
    )
    assert (first.orders_lost, second.orders_lost) == pytest.approx((60, 2))
    assert ("segment_step", 3) not in action_items
    assert (
        action_items["funnel_step", 1].action
        == actions.RECOMMENDED_CHECKS["checkout_to_purchase"]
    )
