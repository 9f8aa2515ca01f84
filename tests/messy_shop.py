"""Seeded generator of dirty test data. All content, including the corrupted text, is synthetic.

Values are sampled from short lists so that ties, duplicate rows and duplicate keys are frequent.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timezone
from itertools import product
from random import Random

from cartlens.functions.measures import TREND_METRICS
from cartlens.sources.schemas import MARTS, OPERATIONS_VIEW_SCHEMA, TREND_VIEW_SCHEMA
from tests.shop import make_event, to_timestamp_micros, make_session_param

DAYS = [
    "20201031",
    "20201101",
    "20201102",
    "20201130",
    "20201231",
    "20210131",
    "20210201",
    "20210209",
] + [f"{month}{day:02d}" for month in ("202012", "202101") for day in range(1, 12)]
INVALID_DAYS = [
    None,
    "",
    "20201131",
    "2020-12-01",
    "202012011",
    "2020121",
    " 20201201",
    "20201201\n",
    "00001201",
]
EVENT_NAMES = [
    "session_start",
    "page_view",
    *["view_item", "add_to_cart", "begin_checkout", "purchase"] * 3,
]
INVALID_EVENT_NAMES = [None, "", "Purchase", "purchase "]
TIMES_OF_DAY = [
    "00:00",
    "09:29",
    "09:30",
    "09:31",
    "09:59",
    "10:00",
    "10:01",
    "10:30",
    "23:59",
]
DEVICES = [
    "desktop",
    "desktop",
    "mobile",
    "mobile",
    None,
    "",
    "All",
    "\uff5e",
    "\U0001f4f1",
]
TRAFFIC_SOURCES = [
    ("search", "organic"),
    ("search", "organic"),
    ("ads", "cpc"),
    ("(direct)", "ppc"),
    ("ads", "paidsearch"),
    ("ads", "CPC"),
    ("letter", "email"),
    ('a,"b"\\\r\nc ', "referral"),
    ("partner", "affiliate"),
    ("(direct)", None),
    (None, "(none)"),
    ("", ""),
    ("a / b", "c"),
    ("a", "b / c"),
]
# Two users with different first-seen dates whose session IDs collide as "twin--1".
COLLIDING_SESSIONS = [
    *[("twin", -1, day) for day in DAYS[3:7]],
    *[("twin-", 1, day) for day in DAYS[4:7]],
]
AMOUNTS = [None, None, 0.0, -12.5, 12.5, 12.5, 40.25, 99.0]


def _maybe_inject_edge_case(
    rng: Random, default: object, *edge_cases: object, rate: float = 0.08
) -> object:
    return rng.choice(edge_cases) if rng.random() < rate else default


def _generate_item(rng: Random) -> dict | None:
    item = {
        "item_id": rng.choice([None, "", *"abcdefghijklmnop"]),
        "item_category": rng.choice([None, "", "(not set)", "Mugs", "Mugs", "Mugs"]),
        "price": rng.choice([None, 2.5, 10.0]),
        "quantity": rng.choice([None, 1, 2]),
    }
    return _maybe_inject_edge_case(rng, item, None)


def _generate_session_events(rng: Random) -> list[dict]:
    user = _maybe_inject_edge_case(
        rng, f"u{rng.randrange(90)}", None, "", "terminal", "terminal", rate=0.25
    )
    session_id = rng.randrange(4)
    day = rng.choice(DAYS)
    device = rng.choice(DEVICES)
    traffic_source = rng.choice(TRAFFIC_SOURCES)
    user, session_id, day = _maybe_inject_edge_case(
        rng, (user, session_id, day), *COLLIDING_SESSIONS
    )
    page_param = {
        "key": "page_location",
        "value": {"string_value": "/", "int_value": 5},
    }
    edge_case_params = [
        None,
        [],
        [None, {"key": None}, make_session_param(session_id)],
        [make_session_param(None, "7")],
        [{"key": "ga_session_id"}],
        [make_session_param(None), make_session_param(session_id)],
        [make_session_param(session_id), make_session_param(9)],
    ]
    rows = []
    for _ in range(rng.choice([1, 1, 2, 4, 8, 14])):
        event_day = _maybe_inject_edge_case(rng, day, *DAYS)
        row = make_event(
            event_day,
            _maybe_inject_edge_case(rng, rng.choice(EVENT_NAMES), *INVALID_EVENT_NAMES),
            user,
            device=_maybe_inject_edge_case(rng, device, *DEVICES),
            via=_maybe_inject_edge_case(rng, traffic_source, *TRAFFIC_SOURCES),
            order=_maybe_inject_edge_case(
                rng, f"T{rng.randrange(150)}", None, "", "(not set)", rate=0.3
            ),
            amount=rng.choice(AMOUNTS),
            event_date=_maybe_inject_edge_case(
                rng, event_day, *INVALID_DAYS, rate=0.04
            ),
            event_timestamp=_maybe_inject_edge_case(
                rng,
                to_timestamp_micros(event_day, rng.choice(TIMES_OF_DAY))
                + rng.choice([0, 0, 1]),
                None,
                -5,
            ),
            user_id=_maybe_inject_edge_case(
                rng, None, "", *[f"account{n}" for n in range(50)], rate=0.06
            ),
            event_params=_maybe_inject_edge_case(
                rng, [page_param, make_session_param(session_id)], *edge_case_params
            ),
            items=_maybe_inject_edge_case(
                rng, [_generate_item(rng) for _ in range(rng.randrange(4))], None
            ),
        )
        row[
            _maybe_inject_edge_case(
                rng, "unused", "device", "traffic_source", "ecommerce"
            )
        ] = None
        rows += [row] * _maybe_inject_edge_case(rng, 1, 2, 3)
    return rows


def generate_messy_events(rng: Random, num_sessions: int) -> list[dict]:
    """Generate nested events in random order."""
    rows = [row for _ in range(num_sessions) for row in _generate_session_events(rng)]
    rng.shuffle(rows)
    return rows


def _with_quoted_integers(value: object) -> object:
    if isinstance(value, dict):
        return {key: _with_quoted_integers(child) for key, child in value.items()}
    if isinstance(value, list):
        return [_with_quoted_integers(child) for child in value]
    return str(value) if isinstance(value, int) else value


def _generate_feed_lines(rng: Random) -> list[dict]:
    lines = []
    for line_id, row in enumerate(generate_messy_events(rng, 60)):
        message = {
            "sender": {"event_name": "flush"},
            **rng.choice([row, _with_quoted_integers(row)]),
        }
        text = json.dumps(message, ensure_ascii=rng.random() < 0.5)
        malformed_payloads = [
            None,
            "",
            "null",
            "42",
            "oops",
            text[:-1],
            text[:40],
            f"[{text}]",
            text + text,
            text + "]",
        ]
        payload = _maybe_inject_edge_case(
            rng, text, f" {text}\n", "{}", *malformed_payloads, rate=0.25
        )
        line = {
            "line_id": line_id,
            "received_at": datetime(2021, 2, 3, tzinfo=timezone.utc),
            "payload": payload,
        }
        lines += [line] * _maybe_inject_edge_case(rng, 1, 2, 3, rate=0.2)
    rng.shuffle(lines)
    return lines


def _generate_csv_cell(rng: Random, column_name: str, data_type: str) -> str:
    if column_name == "date":
        day = datetime.strptime(rng.choice(DAYS), "%Y%m%d").date().isoformat()
        return _maybe_inject_edge_case(
            rng,
            day,
            "",
            "2021/01/02",
            "2021-1-2",
            "2020-11-31",
            " 2021-01-02",
            "2021-01",
        )
    if column_name == "month":
        return rng.choice(
            [
                "2020-11",
                "2020-12",
                "2020-12-01",
                "2021-01",
                "2021-01-01",
                "2021-01-02",
                "2021-13",
            ]
        )
    if data_type == "string":
        return rng.choice(["x", "x", "y", "", ' "q" '])
    if data_type == "bigint":
        return _maybe_inject_edge_case(
            rng,
            str(rng.randrange(4)),
            "",
            "n/a",
            " 7 ",
            "-1",
            "+1",
            "1.0",
            "1" * 19,
            "\t1",
            rate=0.2,
        )
    edge_cases = [
        "",
        "n/a",
        " 2.5 ",
        "1e2",
        "-25E-1",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "+1",
    ]
    return _maybe_inject_edge_case(
        rng, rng.choice(["0", "0.5", "8", "-4.25"]), *edge_cases, rate=0.2
    )


def _generate_csv_file(rng: Random, mart_name: str) -> str | None:
    fields = [
        (field.name, field.dataType.simpleString()) for field in MARTS[mart_name].schema
    ]
    fields += rng.choice(
        [[], [("remark", "string")], [("revenue", "double")], [("Sessions", "bigint")]]
    )
    fields = rng.choice(
        [fields, rng.sample(fields, len(fields)), rng.sample(fields, len(fields) - 1)]
    )
    header = ",".join(name for name, _ in fields)
    lines = [header]
    for _ in range(rng.choice([0, 1, 8, 30, 30])):
        cells = [_generate_csv_cell(rng, *field) for field in fields]
        lines.append(
            _maybe_inject_edge_case(
                rng,
                ",".join(cells),
                "",
                header,
                lines[-1],
                ",".join(cells[:4]),
                rate=0.15,
            )
        )
    text = (
        rng.choice(["", " \n"])
        + rng.choice(["\n", "\r\n"]).join(lines)
        + rng.choice(["", "\r\n\n"])
    )
    return _maybe_inject_edge_case(rng, text, None, "")


def generate_messy_tables(seed: int, num_sessions: int = 400) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    delivery_times = [
        datetime(2021, month, 20, tzinfo=timezone.utc) for month in (1, 2)
    ]
    months = ["2020-11", "2020-12", "2021-01", "2021-02", "2021-1", "All"]
    operations_views = product(
        months, ["All", "Other", "other"], ["All", "mobile", ""], ["All", "New"]
    )
    trend_views = product(
        months, ["daily", "weekly", "monthly", "Daily"], [*TREND_METRICS, "orders"]
    )
    clicked_dates = [
        None,
        date(2020, 11, 30),
        date(2020, 12, 1),
        date(2021, 1, 4),
        date(2021, 1, 20),
    ]
    export_names = ("daily_kpi", "monthly_kpi", "daily_segment")
    return {
        "shop_events": generate_messy_events(rng, num_sessions),
        "late_events": [
            {**row, "delivered_at": rng.choice(delivery_times)}
            for row in generate_messy_events(rng, num_sessions // 3)
        ],
        "event_feed": _generate_feed_lines(rng),
        "dashboard_exports": [
            {
                "shop_id": shop_id,
                **{
                    f"{name}_csv": _generate_csv_file(rng, f"{name}_mart")
                    for name in export_names
                },
            }
            for shop_id in range(40)
        ],
        "operations_views": [
            dict(zip(OPERATIONS_VIEW_SCHEMA.names, (n, *view)))
            for n, view in enumerate(operations_views)
        ],
        "trend_views": [
            dict(zip(TREND_VIEW_SCHEMA.names, (n, *view, rng.choice(clicked_dates))))
            for n, view in enumerate(trend_views)
        ],
    }
