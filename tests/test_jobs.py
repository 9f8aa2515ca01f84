"""Tests for batch job interruption, recovery and idempotency."""

from __future__ import annotations

import json
from datetime import date

import pytest

from cartlens.operators.events import itemize_visits, summarize_visits
from cartlens.periods import Comparison, DateRange
from cartlens.plans import reports
from cartlens.plans.audits import QUALITY_CHECKS
from cartlens.plans.incremental import IncrementalMarts
from cartlens.plans.marts import build_marts, build_scorecard
from cartlens.plans.refresh import STAGES
from cartlens.queries import inputs
from cartlens.queries.inputs import LATEST_MONTHS, SEASON
from cartlens.sources.schemas import MARTS
from tests.compare import assert_same_rows
from tests.shop import make_event, create_flat_events_df, create_df, create_events_df
from tests.stops import stopped_after_write


def test_itemized_visits_count_duplicate_events_and_events_missing_identifiers(spark):
    unique_events = [
        make_event("20201201", "purchase", order="T1", amount=2.0),
        make_event("20201201", "view_item", order="T2", amount=9.0),
        make_event("20201201", None, event_timestamp=None),
        make_event("20201201", "purchase", user=None, amount=0.5),
        make_event("20210101", "purchase", session=None, order=""),
    ]
    events_df = create_flat_events_df(spark, unique_events * 2)
    december = date(2020, 12, 1)
    january = date(2021, 1, 1)
    expected = {
        "dq_missing_identifiers": [(10, 2, 4)],
        "dq_purchase_quality": [(6, 2, 2, 5.0)],
        "dq_duplicate_transactions": [("T1", 2, 4.0), ("", 2, None)],
        "dq_revenue_reconciliation": [(december, 4, 1, 5.0), (january, 2, 1, None)],
        "dq_session_grain": [(december, 1, 8, 8.0), (january, 0, 2, None)],
    }
    expected_when_empty = {
        "dq_missing_identifiers": [(0, 0, 0)],
        "dq_purchase_quality": [(0, 0, 0, None)],
    }
    for name, check in QUALITY_CHECKS.items():
        assert_same_rows(check(itemize_visits(events_df)).collect(), expected[name])
        assert check(
            itemize_visits(events_df.limit(0))
        ).collect() == expected_when_empty.get(name, [])
    assert_same_rows(
        summarize_visits(itemize_visits(events_df)).collect(),
        summarize_visits(events_df).collect(),
    )


def build_incremental_marts(spark, events, output_dir) -> IncrementalMarts:
    return IncrementalMarts(
        spark,
        build_marts(
            create_events_df(spark, events), SEASON, LATEST_MONTHS, str(output_dir)
        ).root,
    )


def test_earlier_event_retracts_user_from_new_segment_without_rounding_error(
    spark, tmp_path
):
    events = [
        make_event("20201205", "purchase", "A", device="emptied", amount=1.0),
        make_event("20201205", "purchase", "A", device="unpaid", amount=0.1),
        make_event("20201205", "purchase", "B", device="unpaid", amount=0.2),
        make_event("20201205", "page_view", "C", device="unpaid"),
        make_event("20201205", "purchase", "A", device="unpriced", amount=4.0),
        make_event("20201205", "purchase", "C", device="unpriced"),
        make_event("20201205", "purchase", "A", device="huge", amount=1e17),
        make_event("20201205", "purchase", "A", device="large", amount=1e12),
        *[
            make_event("20201205", "purchase", "C", device=device, amount=19.99)
            for device in ("huge", "large")
        ],
        make_event("20201205", "purchase", "A", device="free", amount=0.1),
        make_event("20201205", "purchase", "B", device="free", amount=0.2),
        make_event("20201205", "purchase", "C", device="free", amount=0.0),
        make_event("20201205", "purchase", "A", device="ends", amount=1e308),
        make_event("20201205", "purchase", "C", device="ends", amount=-5e-324),
    ]
    job = build_incremental_marts(spark, events, tmp_path)
    for user in "AB":
        job.merge(create_events_df(spark, [make_event("20201201", user=user)]), user)

    rows = job.marts.read("daily_segment_mart").collect()
    new_user_revenue = {
        row.device_category: row.revenue
        for row in rows
        if (row.date, row.user_type) == (date(2020, 12, 5), "New")
    }
    assert new_user_revenue == {
        "unpaid": 0.0,
        "unpriced": None,
        "huge": 19.99,
        "large": 19.99,
        "free": 0.0,
        "ends": -5e-324,
    }

    build_scorecard(job.marts, LATEST_MONTHS, "other")
    with pytest.raises(ValueError, match="another job"):
        job.merge(create_events_df(spark, events), "more")


def test_advanced_marts_match_full_rebuild_after_interruption_and_late_events(
    spark, tmp_path
):
    initial_events = [
        make_event("20210131", "view_item", "A"),
        make_event("20210131", "purchase", "B", amount=8.0),
    ]
    logged_event = make_event("20210201", "add_to_cart", "A")
    late_event = make_event("20210202", "view_item", "C")
    feed_events = [
        make_event("20210203", "purchase", "A", amount=5.0),
        make_event("20210207", "purchase", "C", amount=7.0),
    ]
    payloads = [
        *map(json.dumps, [*feed_events, initial_events[1], make_event("20210210")]),
        "{broken",
    ]
    lines_df = create_df(
        spark, list(enumerate(payloads)) * 2, "line_id long, payload string"
    )
    job = build_incremental_marts(spark, initial_events, tmp_path / "carried")
    end_date = date(2021, 2, 9)

    with stopped_after_write("daily_kpi_mart", "through"):
        job.advance(
            date(2021, 2, 4),
            create_events_df(spark, [*initial_events, logged_event]),
            lines_df,
        )
    for _attempt in range(2):
        job.advance(end_date, feed_lines=lines_df)
    job.merge(create_events_df(spark, [late_event]), "late")

    all_events_df = create_events_df(
        spark, [*initial_events, logged_event, *feed_events, late_event]
    )
    date_range = DateRange(SEASON.start, end_date)
    rebuilt_marts = build_marts(
        all_events_df,
        date_range,
        Comparison.of_months(end_date),
        str(tmp_path / "rebuilt"),
    )
    for name in MARTS:
        assert_same_rows(
            job.marts.read(name).collect(), rebuilt_marts.read(name).collect()
        )
    assert job.feed.quarantined().collect() == [(4, "malformed", "{broken")]


def test_reports_read_only_marts_and_views(spark, messy_dir):
    marts = inputs.build_mart_store(spark, messy_dir, SEASON, LATEST_MONTHS)
    view_dfs = [
        inputs.table(spark, messy_dir, name)
        for name in ("operations_views", "trend_views")
    ]
    for report_df in (
        reports.saved_reports(marts, *view_dfs),
        reports.range_report(marts, view_dfs[0], [SEASON]),
    ):
        assert all(
            "_mart/" in file or file.endswith("_views.parquet")
            for file in report_df.inputFiles()
        )
