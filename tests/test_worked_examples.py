"""Test the built-in queries against hand-calculated results for nine sessions and one shop's exports."""

from __future__ import annotations

from datetime import date

import pytest

from cartlens.functions.events import TRACKED_EVENTS
from cartlens.functions.measures import CARD_METRICS
from cartlens.operators.products import order_value_drivers
from cartlens.periods import DateRange
from cartlens.queries.catalog import all_queries
from cartlens.queries.inputs import LATEST_MONTHS
from cartlens.sources.schemas import OPERATIONS_VIEW_SCHEMA, TREND_VIEW_SCHEMA
from tests.compare import assert_same_rows
from tests.shop import make_event, create_flat_events_df, write_tables

SEARCH = ("search", "organic")
LETTER = ("letter", "email")
WEEKDAYS = "Mon Tue Wed Thu Fri Sat Sun".split()
DECEMBER = date(2020, 12, 1)
JANUARY = date(2021, 1, 1)

# (day, user, device, source/medium, funnel steps after session start, amount). All days are Mondays or Tuesdays.
SESSIONS = [
    ("20201207", "A", "desktop", SEARCH, 4, 100.0),
    ("20201207", "B", "mobile", SEARCH, 4, 60.0),
    ("20201208", "C", "mobile", LETTER, 2, None),
    ("20201208", "D", "desktop", LETTER, 4, 20.0),
    ("20210104", "A", "desktop", SEARCH, 4, 90.0),
    ("20210104", "E", "mobile", SEARCH, 3, None),
    ("20210112", "F", "mobile", LETTER, 1, None),
    ("20210112", "G", "desktop", LETTER, 4, 45.0),
    ("20210112", "H", "mobile", SEARCH, 0, None),
]
OPERATIONS_VIEWS = [
    (1, "2021-01", "All", "All", "All"),
    (2, "2021-01", "All", "mobile", "All"),
    (3, "2020-12", "All", "All", "All"),
    (4, "2021-02", "Direct", "All", "All"),
]
TREND_VIEWS = [
    (1, "All", "weekly", "aov", None),
    (2, "2020-12", "daily", "revenue", date(2020, 12, 7)),
]
EXPORTS = {
    "shop_id": 7,
    "daily_kpi_csv": "date,sessions,purchase_sessions,orders,revenue,session_cvr,aov\n"
    "2020-12-31,10,0,0,0,0,\n2021-01-01,20,2,2,90,0.1,45\n2021-01-08,10,3,3,30,0.3,10\n",
    "monthly_kpi_csv": "month,sessions,revenue,session_cvr,aov,revenue_per_session\n"
    "2020-12,10,0,0,,0\n2021-01-01,25,120,0.2,24,4.8\n",
    "daily_segment_csv": "date,channel_group,device_category,user_type,revenue\n2020-12-31,Email,mobile,New,50\n"
    "2021-01-01,Email,mobile,New,20\n2021-01-01,Direct,,New,100\n2021-01-01,Other,tv,New,0\n",
}


def make_item(
    category: str = "Mugs", price: float | None = 10.0, quantity: int | None = 1
) -> dict:
    return {
        "item_id": "x",
        "item_category": category,
        "price": price,
        "quantity": quantity,
    }


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    events = [
        make_event(
            day,
            event_name,
            user,
            int(day),
            device=device,
            via=source_medium,
            amount=amount,
            items=[make_item(category)],
        )
        for day, user, device, source_medium, funnel_depth, amount in SESSIONS
        for category in ["Mugs" if source_medium == SEARCH else "Caps"]
        for event_name in TRACKED_EVENTS[: funnel_depth + 1]
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        shop_events=events,
        operations_views=[
            dict(zip(OPERATIONS_VIEW_SCHEMA.names, view)) for view in OPERATIONS_VIEWS
        ],
        trend_views=[dict(zip(TREND_VIEW_SCHEMA.names, view)) for view in TREND_VIEWS],
        dashboard_exports=[EXPORTS],
    )
    return lambda name, where="true", **options: all_queries()[name](
        spark, data_dir, **options
    ).filter(where)


def test_daily_funnel_mart(query):
    traffic_dimensions = (*LETTER, "letter / email", "Email")
    assert_same_rows(
        query("daily_funnel_mart", "date = '2020-12-08'").drop("date").collect(),
        [
            ("desktop", *traffic_dimensions, 1, 1, 1, 1, 1, 1.0, 1.0, 1.0, 1.0, 1.0),
            ("mobile", *traffic_dimensions, 1, 1, 1, 0, 0, 1.0, 1.0, 0.0, None, 0.0),
        ],
    )


def test_monthly_funnel_mart(query):
    assert_same_rows(
        query("monthly_funnel_mart").collect(),
        [
            (DECEMBER, 4, 4, 4, 3, 3, 3, 1.0, 1.0, 0.75, 1.0, 0.75, 0.75, 0, 0),
            (JANUARY, 5, 4, 3, 3, 2, 2, 0.8, 0.75, 1.0, 2 / 3, 0.4, 0.4, 0, 0),
        ],
    )


def test_funnel_step_change(query):
    assert_same_rows(
        query("funnel_step_change").collect(),
        [
            (1, "session_to_view", 1.0, 0.8, -0.2, 3),
            (2, "view_to_cart", 1.0, 0.75, -0.25, 2),
            (3, "cart_to_checkout", 0.75, 1.0, 0.25, 4),
            (4, "checkout_to_purchase", 1.0, 2 / 3, -1 / 3, 1),
        ],
    )


def test_period_funnel_comparison(query):
    assert_same_rows(
        query("period_funnel_comparison", "step_no = 4")
        .drop("step_no", "step")
        .collect(),
        [
            ("four_weeks", 3, 3, 0, 3, 2, 1, 1.0, 2 / 3, -1 / 3, 1),
            ("week", 0, 0, 0, 0, 0, 0, None, None, None, 4),
            ("whole_range", 6, 5, 1, 3, 2, 1, 5 / 6, 2 / 3, -1 / 6, 1),
        ],
    )


def test_kpi_context(query):
    december_kpis = (DECEMBER, True, 4, 4, 3, 3, 3, 180.0, 0.75, 0.75, 60.0, 45.0)
    assert_same_rows(
        query("kpi_context").collect(),
        [
            (1, "current", JANUARY, True, 5, 5, 2, 2, 2, 135.0, 0.4, 0.4, 67.5, 27.0),
            (1, "previous", *december_kpis),
            (2, "current", JANUARY, False, 3, 3, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
            (2, "previous", DECEMBER, False, 2, 2, 1, 1, 1, 60.0, 0.5, 0.5, 60.0, 30.0),
            (3, "current", *december_kpis),
        ],
    )


def test_kpi_scorecard(query):
    cards_by_view = {
        (1, True, True): [
            (135.0, -0.25),
            (5.0, 0.25),
            (0.4, -0.35),
            (67.5, 0.125),
            (27.0, -0.4),
        ],
        (2, True, False): [
            (0.0, -1.0),
            (3.0, 0.5),
            (0.0, -0.5),
            (0.0, -1.0),
            (0.0, -1.0),
        ],
        (3, False, True): [
            (180.0, None),
            (4.0, None),
            (0.75, None),
            (60.0, None),
            (45.0, None),
        ],
    }
    assert_same_rows(
        query("kpi_scorecard").collect(),
        [
            (view_id, metric, *card, *flags)
            for (view_id, *flags), cards in cards_by_view.items()
            for metric, card in zip(CARD_METRICS, cards)
        ],
    )


def test_kpi_decomposition(query):
    assert_same_rows(
        query("kpi_decomposition", "view_id != 2").collect(),
        [
            (1, 1, "revenue", "relative", 180.0, 135.0, -0.25, True),
            (1, 2, "sessions", "relative", 4.0, 5.0, 0.25, False),
            (1, 3, "session_cvr", "point", 0.75, 0.4, -0.35, True),
            (1, 4, "aov", "relative", 60.0, 67.5, 0.125, False),
            (1, 5, "revenue_per_session", "relative", 45.0, 27.0, -0.4, True),
        ],
    )


def test_period_detail(query):
    last_week = date(2021, 1, 11)
    first_day = date(2020, 12, 7)
    first_day_kpis = {
        "revenue": 160.0,
        "sessions": 2.0,
        "session_cvr": 1.0,
        "aov": 80.0,
    }
    assert_same_rows(
        query("period_detail").collect(),
        [
            (1, "revenue", last_week, 45.0, 90.0, -0.5, "relative", "WoW"),
            (1, "sessions", last_week, 3.0, 2.0, 0.5, "relative", "WoW"),
            (1, "session_cvr", last_week, 1 / 3, 0.5, -1 / 6, "point", "WoW"),
            (1, "aov", last_week, 45.0, 90.0, -0.5, "relative", "WoW"),
            *[
                (2, metric, first_day, value, None, None, "none", "DoD")
                for metric, value in first_day_kpis.items()
            ],
        ],
    )


def test_weekday_seasonality(query):
    no_traffic_rows = [
        (1, index, name, 0, 0.0, 0.0, 0.0)
        for index, name in enumerate(WEEKDAYS[2:], start=2)
    ]
    assert_same_rows(
        query("weekday_seasonality", "view_id = 1").collect(),
        [
            (1, 0, "Mon", 2, 250.0, 125.0, 1.0),
            (1, 1, "Tue", 2, 65.0, 32.5, 0.26),
            *no_traffic_rows,
        ],
    )


def test_date_range_report(query):
    start = date(2020, 12, 8)
    report_df = query(
        "date_range_report",
        "view_id IN (1, 4)",
        ranges=[DateRange(start, date(2021, 1, 31))],
    )
    assert_same_rows(
        report_df.select(
            "view_id",
            "panel",
            "period_start",
            "is_exact",
            "sessions",
            "orders",
            "revenue",
            "aov",
        ).collect(),
        [
            (1, "total", start, False, 7, 3, 155.0, 155 / 3),
            (1, "month", DECEMBER, False, 2, 1, 20.0, 20.0),
            (1, "month", JANUARY, True, 5, 2, 135.0, 67.5),
            (1, "day", start, True, 2, 1, 20.0, 20.0),
            (1, "day", date(2021, 1, 4), True, 2, 1, 90.0, 90.0),
            (1, "day", date(2021, 1, 12), True, 3, 1, 45.0, 45.0),
            (4, "total", start, False, 0, 0, 0.0, 0.0),
        ],
    )


def test_segment_cvr_change(query):
    search_metrics = (2, 3, 1.0, 1 / 3, -2 / 3, -2.0)
    email_metrics = (2, 2, 0.5, 0.5, 0.0, 0.0)
    assert_same_rows(
        query("segment_cvr_change").collect(),
        [
            ("device_category", "desktop", None, 2, 2, 1.0, 1.0, 0.0, 0.0),
            ("device_category", "mobile", None, 2, 3, 0.5, 0.0, -0.5, -1.5),
            ("channel_group", "Organic Search", None, *search_metrics),
            ("channel_group", "Email", None, *email_metrics),
            ("source_medium", "search / organic", None, *search_metrics),
            ("source_medium", "letter / email", None, *email_metrics),
            ("user_type", "New", None, 4, 4, 0.75, 0.25, -0.5, -2.0),
            ("user_type", "Returning", None, 0, 1, None, 1.0, None, None),
            (
                "channel_by_device",
                "Organic Search",
                "desktop",
                1,
                1,
                1.0,
                1.0,
                0.0,
                0.0,
            ),
            (
                "channel_by_device",
                "Organic Search",
                "mobile",
                1,
                2,
                1.0,
                0.0,
                -1.0,
                -2.0,
            ),
            ("channel_by_device", "Email", "desktop", 1, 1, 1.0, 1.0, 0.0, 0.0),
            ("channel_by_device", "Email", "mobile", 1, 1, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_category_cvr_change(query):
    assert_same_rows(
        query("category_cvr_change", "breakdown IN ('all', 'user_type')").collect(),
        [
            ("Mugs", "all", None, 2, 2, 2, 1, 1.0, 0.5, -0.5, -1.0, 1),
            ("Mugs", "user_type", "New", 2, 2, 1, 0, 1.0, 0.0, -1.0, -1.0, 1),
            ("Mugs", "user_type", "Returning", 0, 0, 1, 1, None, 1.0, None, None, None),
            ("Caps", "all", None, 2, 1, 2, 1, 0.5, 0.5, 0.0, 0.0, None),
            ("Caps", "user_type", "New", 2, 1, 2, 1, 0.5, 0.5, 0.0, 0.0, None),
        ],
    )


def test_order_value_drivers(spark):
    purchases = [
        make_event(
            "20201207",
            "purchase",
            "A",
            amount=40.0,
            items=[make_item(quantity=4), make_item(price=None)],
        ),
        make_event(
            "20210104",
            "purchase",
            "A",
            amount=55.0,
            items=[make_item(price=20.0, quantity=3)],
        ),
        make_event(
            "20210104", "purchase", "B", via=LETTER, items=[make_item(price=20.0)]
        ),
    ]
    assert_same_rows(
        order_value_drivers(
            create_flat_events_df(spark, purchases, keep=["items"]), LATEST_MONTHS
        ).collect(),
        [
            ("All", 40.0, 27.5, -30.0, 30.0, -10.0, -2.5),
            ("Organic Search", 40.0, 55.0, -15.0, 35.0, 0.0, -5.0),
        ],
    )


def test_segment_drilldown_path(query):
    assert_same_rows(
        query("segment_drilldown_path").collect(),
        [
            ("Organic Search", 1, "user_type", "New", 160.0, 0.0, -160.0),
            ("Organic Search", 2, "medium", "organic", 160.0, 0.0, -160.0),
            ("Organic Search", 3, "source", "search", 160.0, 0.0, -160.0),
            ("Organic Search", 4, "device_category", "desktop", 100.0, 0.0, -100.0),
        ],
    )


def test_diagnosis_action_list(query):
    assert_same_rows(
        query("diagnosis_action_list")
        .select("area", "priority", "subject", "segment", "orders_lost")
        .collect(),
        [
            ("funnel_step", 1, "checkout_to_purchase", "All traffic", 1.0),
            ("funnel_step", 2, "session_to_view", "All traffic", 0.75),
            ("funnel_step", 3, "view_to_cart", "All traffic", 0.75),
            ("segment", 1, "channel_group", "Organic Search", 2.0),
            ("segment", 2, "source_medium", "search / organic", 2.0),
            ("segment", 3, "user_type", "New", 2.0),
            ("segment", 4, "device_category", "mobile", 1.5),
            (
                "segment_step",
                1,
                "checkout_to_purchase",
                "Organic Search | mobile | New",
                1.0,
            ),
            (
                "segment_step",
                2,
                "session_to_view",
                "Organic Search | mobile | New",
                1.0,
            ),
        ],
    )


def test_tracking_gaps(query):
    initial_gap = (date(2020, 11, 1), date(2020, 12, 6), 36, 0)
    assert_same_rows(
        query(
            "tracking_gaps",
            "device_category = 'mobile' AND signal IN ('revenue', 'add_to_cart')",
        ).collect(),
        [
            ("mobile", "revenue", *initial_gap),
            ("mobile", "revenue", date(2020, 12, 8), date(2021, 1, 31), 55, 10),
            ("mobile", "add_to_cart", *initial_gap),
            ("mobile", "add_to_cart", date(2020, 12, 9), date(2021, 1, 3), 26, 0),
            ("mobile", "add_to_cart", date(2021, 1, 5), date(2021, 1, 31), 27, 3),
        ],
    )


def make_dashboard_rows(panels: dict[str, list[tuple]]) -> list[tuple]:
    return [
        (7, panel, position, *row)
        for panel, rows in panels.items()
        for position, row in enumerate(rows, start=1)
    ]


def test_operations_dashboard(query):
    panels = {
        "card": list(
            zip(
                CARD_METRICS,
                [120.0, 25.0, 0.2, 24.0, 4.8],
                [None, 1.5, 0.2, None, None],
            )
        ),
        "revenue": [("2021-01-01", 90.0, None), ("2021-01-08", 30.0, None)],
        "session_cvr": [("2021-01-01", 0.1, None), ("2021-01-08", 0.3, None)],
        "risk": [("Email|mobile|New", 20.0, -0.6), ("Direct||New", 100.0, 0.0)],
    }
    assert_same_rows(
        query("operations_dashboard").collect(), make_dashboard_rows(panels)
    )


def test_trend_dashboard(query):
    totals = {
        "revenue": 120.0,
        "sessions": 40.0,
        "orders": 5.0,
        "session_cvr": 0.125,
        "aov": 24.0,
    }
    panels = {
        "card": [(*total, None) for total in totals.items()],
        "trend": [
            ("2020-12-31", 0.0, 0.0),
            ("2021-01-01", 90.0, 45.0),
            ("2021-01-08", 30.0, 40.0),
        ],
        "mark": [
            ("2021-01-08", 30.0, None),
            ("2021-01-01", 90.0, None),
            ("2020-12-31", 0.0, None),
        ],
        "detail": list(
            zip(CARD_METRICS, [30.0, 10.0, 0.3, 10.0], [-2 / 3, -0.5, 0.2, -7 / 9])
        ),
        "weekday": [
            (name, 60.0 * (name == "Fri"), float(name == "Fri")) for name in WEEKDAYS
        ],
    }
    assert_same_rows(query("trend_dashboard").collect(), make_dashboard_rows(panels))
