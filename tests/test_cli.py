"""End-to-end CLI tests, from raw events to diagnosis."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from cartlens.cli import main
from cartlens.sources.marts import CsvMartStore, MartStore
from cartlens.sources.schemas import FEED_LINE_SCHEMA
from tests.shop import create_arrow_table, make_event, write_tables

EVENTS = [
    make_event("20230228", "purchase", "A", amount=80.0),
    make_event("20230228", "purchase", "B", device="mobile", amount=20.0),
    make_event("20230301", "purchase", "C", device="mobile", amount=25.0),
]
SPRING_DATE_ARGS = ["--start", "2023-02-01", "--end", "2023-03-31"]


def test_shard_build_export_and_diagnose(spark, tmp_path, capsys):
    events_path = f"{write_tables(tmp_path, shop_events=EVENTS)}/shop_events.parquet"
    shards_dir, marts_dir, exports_dir = (
        str(tmp_path / name) for name in ("shards", "marts", "exports")
    )

    main(["shard", "--events", events_path, "--output", shards_dir])
    main(
        [
            "build",
            "--events",
            shards_dir,
            "--layout",
            "shards",
            *SPRING_DATE_ARGS,
            "--output",
            marts_dir,
        ]
    )
    main(["export", "--marts", marts_dir, "--output", exports_dir])
    main(["diagnose", "--marts", marts_dir, "--month", "2023-03"])

    assert (
        CsvMartStore(spark, exports_dir)
        .read("current_month_kpi_mart")
        .first()
        .revenue_mom_pct
        == -0.75
    )
    assert (
        "|device_category|desktop|80.0|0.0|-80.0|"
        in capsys.readouterr().out.replace(" ", "")
    )

    expected_output = {
        (
            "operations",
            "--month",
            "2023-03",
            "--device",
            "mobile",
        ): "|revenue|25.0|0.25|true|false|",
        (
            "trends",
            "--grain",
            "monthly",
        ): "|revenue|2023-03-01|25.0|100.0|-0.75|relative|MoM|",
        (
            "range",
            "--start",
            "2023-02-28",
            "--end",
            "2023-03-01",
        ): "|2023-02-28|false|3|3|125.0|",
    }
    for command, line in expected_output.items():
        main([*command, "--marts", marts_dir])
        assert line in capsys.readouterr().out.replace(" ", "")


def test_ingest_feed_and_merge_into_marts(spark, tmp_path):
    inbox_dir, feed_dir, marts_dir = (
        tmp_path / name for name in ("inbox", "feed", "marts")
    )
    inbox_dir.mkdir()
    lines = [
        {"line_id": line_id, "payload": json.dumps(row)}
        for line_id, row in enumerate(EVENTS)
    ]
    pq.write_table(
        create_arrow_table(lines + lines, FEED_LINE_SCHEMA), inbox_dir / "lines.parquet"
    )

    main(["ingest", "--inbox", str(inbox_dir), "--output", str(feed_dir)])
    empty_events_path = f"{write_tables(tmp_path)}/shop_events.parquet"
    main(
        [
            "build",
            "--events",
            empty_events_path,
            "--start",
            "2023-02-01",
            "--end",
            "2023-02-28",
            "--output",
            str(marts_dir),
        ]
    )
    main(
        [
            "merge",
            "--events",
            str(feed_dir),
            "--layout",
            "feed",
            "--marts",
            str(marts_dir),
            "--batch-id",
            "late",
        ]
    )
    main(
        [
            "advance",
            "--lines",
            str(inbox_dir),
            "--end",
            "2023-03-31",
            "--marts",
            str(marts_dir),
        ]
    )
    assert sorted(
        row.revenue
        for row in MartStore(spark, str(marts_dir)).read("monthly_kpi_mart").collect()
    ) == [25, 100]


def test_query_accepts_custom_date_range(spark, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "query",
            "profile_coverage",
            "--data",
            write_tables(tmp_path, shop_events=EVENTS),
            *SPRING_DATE_ARGS,
            "--save",
            result_path,
        ]
    )
    assert spark.read.parquet(result_path).first().event_count == 3


def test_lists_queries_with_descriptions_and_rejects_unknown_query(capsys):
    main(["list"])
    assert "profile_coverage: The span of the log" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])
