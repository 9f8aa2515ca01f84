"""Test mart definitions against a small event dataset with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from cartlens.functions.events import channel_group
from cartlens.operators import funnel, kpi, overlapping, profile, quality, validation
from cartlens.operators.events import summarize_visits
from cartlens.periods import Comparison
from cartlens.plans.marts import VISIT_MARTS, build_marts
from cartlens.queries import inputs
from cartlens.queries.inputs import LATEST_MONTHS, SEASON
from cartlens.sources.schemas import MARTS
from tests.compare import assert_same_rows
from tests.shop import (
    make_event,
    create_flat_events_df,
    create_df,
    create_events_df,
    make_session_param,
)

DIRECT = ("(direct)", "(none)")
UNKNOWN = (None, None)
DECEMBER = date(2020, 12, 1)

EVENTS = [
    # A session spanning a month boundary, and an earlier session outside the date range.
    make_event("20201031", "purchase", "A", 3, order="X9", amount=999.0),
    make_event("20201130", "view_item", "A", 1, "23:50"),
    make_event("20201130", "add_to_cart", "A", 1, "23:55"),
    make_event("20201201", "begin_checkout", "A", 1, "00:05"),
    make_event("20201201", "purchase", "A", 1, "00:10", order="X1", amount=100.0),
    # Out-of-order funnel steps, an amount on a cart event, and a duplicate purchase from another device.
    make_event("20201201", "purchase", "B", 1, "09:00", "mobile", DIRECT, "X2", 30.0),
    make_event("20201201", "view_item", "B", 1, "09:01", "mobile", DIRECT),
    make_event(
        "20201201", "add_to_cart", "B", 1, "09:02", "mobile", DIRECT, amount=5.0
    ),
    make_event("20201201", "begin_checkout", "B", 1, "09:03", "mobile", DIRECT),
    make_event("20201201", "purchase", "B", 1, "09:01", "tablet", DIRECT, "X2", 30.0),
    # One order logged on two days, the second time with a null amount.
    make_event(
        "20201201", "purchase", "C", 7, "23:58", "mobile", UNKNOWN, "(not set)", 10.0
    ),
    make_event("20201202", "purchase", "C", 7, "00:02", "mobile", UNKNOWN, "(not set)"),
    # A session with no funnel steps, a purchase with no session ID, and an event with no user ID.
    make_event("20210104", "session_start", "A", 2, "10:00"),
    make_event(
        "20210104",
        "purchase",
        "D",
        None,
        "11:00",
        None,
        ("(direct)", "cpc"),
        amount=20.0,
    ),
    make_event("20210104", "view_item", None, 9, via=("newsletter", "email")),
]


@pytest.fixture(scope="module")
def events(spark):
    return create_flat_events_df(spark, EVENTS)


def test_daily_kpis(events):
    daily_df = kpi.daily_kpis(events).select(
        "date", "sessions", "users", "purchasers", "orders", "revenue", "aov"
    )
    assert_same_rows(
        daily_df.collect(),
        [
            (date(2020, 11, 30), 1, 1, 0, 0, 0.0, None),
            (date(2020, 12, 1), 3, 3, 3, 3, 170.0, 170 / 3),
            (date(2020, 12, 2), 1, 1, 1, 1, None, None),
            (date(2021, 1, 4), 1, 2, 1, 0, 20.0, None),
        ],
    )


def test_session_counts_in_each_segment_and_becomes_returning_at_midnight(events):
    segments_df = kpi.segment_kpis(events).filter(
        F.col("date").isin(DECEMBER, date(2021, 1, 4))
    )
    assert_same_rows(
        segments_df.select(
            F.day("date"), "device_category", "channel_group", "user_type", "sessions"
        ).collect(),
        [
            (1, "desktop", "Organic Search", "Returning", 1),
            (1, "mobile", "Direct", "New", 1),
            (1, "tablet", "Direct", "New", 1),
            (1, "mobile", "Other", "New", 1),
            (4, "desktop", "Organic Search", "Returning", 1),
            (4, None, "Paid Search", "New", 0),
            (4, "desktop", "Email", "Returning", 0),
        ],
    )


def test_orders_are_counted_by_session_in_marts_and_by_event_in_profile(events):
    in_december = F.col("month") == DECEMBER
    assert kpi.monthly_kpis(events).filter(in_december).select(
        "orders", "revenue"
    ).first() == (3, 170.0)
    assert profile.monthly_kpis_by_event(events).filter(in_december).select(
        "orders", "aov"
    ).first() == (5, 34.0)
    reconciled = (
        validation.reconcile_raw_with_mart(events, kpi.daily_kpis(events))
        .filter(in_december)
        .first()
    )
    assert (
        reconciled.session_diff,
        reconciled.purchase_session_diff,
        reconciled.mart_orders,
    ) == (1, 1, 4)


def test_funnel_definitions_produce_different_counts(events):
    counts_df = (
        funnel.compare_funnel_definitions(events)
        .filter(F.col("month") == DECEMBER)
        .drop("month", "event_name")
    )
    assert_same_rows(
        counts_df.collect(), [(1, 1, 1, 1), (2, 1, 1, 1), (3, 2, 1, 1), (4, 3, 1, 0)]
    )


def test_ordered_funnel_matches_later_step_occurrences(spark):
    steps = [
        "add_to_cart",
        "begin_checkout",
        "view_item",
        "purchase",
        "add_to_cart",
        "begin_checkout",
        "purchase",
    ]
    times = {
        "quick": [f"09:0{n}" for n in range(7)],
        "slow": [f"{n + 10}:00" for n in range(7)],
    }
    rows = [
        make_event("20201201", step, user, 1, time)
        for user in times
        for step, time in zip(steps, times[user])
    ]
    assert [
        row.ordered_sessions
        for row in funnel.compare_funnel_definitions(
            create_flat_events_df(spark, rows)
        ).collect()
    ] == [2] * 4


def test_funnel_counts_are_zero_for_month_with_sessions_but_no_steps(spark):
    rows = [make_event("20201201"), make_event("20210101", "view_item", session=None)]
    counts_df = funnel.compare_funnel_definitions(
        create_flat_events_df(spark, rows)
    ).drop("step_no", "event_name")
    assert counts_df.collect() == [(DECEMBER, 0, 0, 0)] * 4


def test_scorecard_compares_any_two_months_and_requires_both(events):
    monthly_df = kpi.monthly_kpis(events)
    scorecard = kpi.month_scorecard(monthly_df, LATEST_MONTHS).first()
    assert (scorecard.revenue_mom_pct, scorecard.sessions_mom_pct) == pytest.approx(
        (-150 / 170, -2 / 3)
    )
    assert (
        scorecard.session_cvr_mom_point,
        scorecard.orders_mom_pct,
        scorecard.aov_mom_pct,
    ) == (-1.0, -1.0, None)

    jan_vs_nov = kpi.month_scorecard(
        monthly_df, Comparison.of_months(SEASON.end, SEASON.start)
    ).first()
    assert (jan_vs_nov.comparison_month, jan_vs_nov.revenue_mom_pct) == (
        SEASON.start,
        None,
    )
    assert kpi.month_scorecard(monthly_df, Comparison.of_months(SEASON.start)).isEmpty()


def test_quality_checks(events):
    assert quality.missing_identifiers(events).first() == (14, 1, 2)
    assert quality.purchase_quality(events).first() == (6, 1, 3, 190.0)
    assert quality.duplicate_transactions(events).collect() == [
        ("X2", 2, 60.0),
        ("(not set)", 2, 10.0),
    ]


def test_session_id_uses_only_first_session_parameter(spark):
    params_by_user = {
        "none": None,
        "text": [make_session_param(None, "5")],
        "blank first": [make_session_param(None), make_session_param(5)],
        "twice": [make_session_param(5), make_session_param(6)],
        "": [None, make_session_param(-5)],
    }
    rows = [
        make_event("20201201", user=user, event_params=params)
        for user, params in params_by_user.items()
    ]
    session_ids = dict(
        create_flat_events_df(spark, rows)
        .select("user_pseudo_id", "session_id")
        .collect()
    )
    assert session_ids == {
        "none": None,
        "text": None,
        "blank first": None,
        "twice": "twice-5",
        "": "--5",
    }


def test_channel_group_mapping(spark):
    cases = [
        ("(direct)", "cpc", "Paid Search"),
        ("(direct)", "CPC", "Direct"),
        ("blog", "(none)", "Direct"),
        ("blog", " email", "Other"),
        ("blog", "affiliate", "Affiliate"),
    ]
    cases_df = create_df(spark, cases, "source string, medium string, expected string")
    assert cases_df.select("source", "medium", channel_group()).collect() == cases


def test_top_cube_rollup_matches_monthly_mart(events):
    totals_df = (
        overlapping.kpi_cube(events)
        .filter("rollup_level = 7")
        .select(*MARTS["monthly_kpi_mart"].columns)
    )
    assert_same_rows(totals_df.collect(), kpi.monthly_kpis(events).collect())


def test_rejects_overlapping_periods(events):
    with pytest.raises(ValueError, match="overlap"):
        kpi.compare_exact_kpis(events, Comparison(SEASON, LATEST_MONTHS.current))


@pytest.mark.parametrize("name", VISIT_MARTS)
def test_computed_marts_match_declared_schemas(spark, sample_dir, name):
    mart_df = VISIT_MARTS[name](
        summarize_visits(inputs.events(spark, sample_dir, SEASON))
    )
    assert mart_df.schema.simpleString() == MARTS[name].schema.simpleString()


def test_rebuild_replaces_all_marts_and_reconciliation_detects_stale_mart(
    spark, tmp_path
):
    stale_df = build_marts(
        create_events_df(spark, EVENTS), SEASON, LATEST_MONTHS, str(tmp_path)
    ).read("monthly_kpi_mart")
    marts = build_marts(
        create_events_df(spark, EVENTS[:5]), SEASON, LATEST_MONTHS, str(tmp_path)
    )
    assert [marts.read(name).count() for name in MARTS] == [2, 2, 2, 2, 0, 2]

    current_marts = {name: marts.read(name) for name in MARTS}
    assert all(
        row.agrees for row in validation.reconcile_marts(current_marts).collect()
    )
    mismatches_df = validation.reconcile_marts(
        {**current_marts, "monthly_kpi_mart": stale_df}
    ).filter("NOT agrees")
    assert {row.month.month for row in mismatches_df.collect()} == {12, 1}


def test_session_id_collision_across_users_counts_as_one_session(spark):
    events_df = create_flat_events_df(
        spark,
        [
            make_event("20210105", user="a-", session=1),
            make_event("20210105", user="a", session=-1, device="tv"),
        ],
    )
    (monthly,) = kpi.monthly_kpis(events_df).collect()
    assert (monthly.sessions, monthly.users) == (1, 2)
    assert overlapping.kpi_cube(events_df).filter("rollup_level = 7").select(
        *monthly.asDict()
    ).collect() == [monthly]
    assert funnel.session_step_flags(events_df).select(
        "session_id", "event_count"
    ).collect() == [("a--1", 2)]
    assert quality.split_sessions(events_df).select(
        "session_id", "segment_count"
    ).collect() == [("a--1", 2)]
