"""Tests for table storage, event shards, the feed store and CSV files."""

from __future__ import annotations

import csv
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from cartlens.periods import DateRange
from cartlens.sources import files as hadoop_files
from cartlens.sources.event_log import EventShards, read_event_log
from cartlens.sources.feed import FeedStore, parse_feed
from cartlens.sources.files import ScratchDir, shared_folder
from cartlens.sources.marts import CsvMartStore, MartStore
from cartlens.sources.schemas import MARTS
from cartlens.sources.shop_exports import read_mart_csv
from cartlens.sources.tables import ShardedTable, SnapshotTable, UpsertTable
from tests.compare import assert_same_rows
from tests.shop import make_event, create_df, create_events_df

LINE_SCHEMA = "line_id long, payload string"
ALL_YEARS = DateRange(date(2020, 1, 1), date(2021, 12, 31))


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_readers_see_previous_snapshot_until_write_commits(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1), "first")
    first_snapshot_df = table.read()

    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).selectExpr("IF(id < 3, id, raise_error('lost')) AS id"),
            "failed",
        )
    table.replace(spark.range(2), "killed")
    (to_local_path(table.current_folder()) / "_SUCCESS").unlink()
    assert (table.read().count(), table.holds("killed"), table.holds("first")) == (
        1,
        False,
        True,
    )

    table.replace(spark.range(3), "killed")
    assert (table.read().count(), first_snapshot_df.count()) == (3, 1)
    assert {"first", "killed"} <= {
        folder.rsplit("_", 1)[1] for folder in table.superseded_folders()
    }
    assert table.current_folder() not in table.superseded_folders()


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        SnapshotTable(spark, str(tmp_path)).replace(spark.range(1), "../elsewhere")


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    initial_df = create_df(spark, [("a", 9), (None, 1), ("b", 1)], "k string, v long")
    updates_df = create_df(spark, [("a", None)], initial_df.schema)
    table = UpsertTable(spark, str(tmp_path), initial_df.schema, ["k"])
    assert table.read().isEmpty()
    table.upsert(initial_df)
    table.upsert(updates_df)
    assert dict(table.read().collect()) == {"a": None, "b": 1, None: 1}


def test_superseded_folders_lists_only_replaced_shards(spark, tmp_path):
    table = ShardedTable(spark, str(tmp_path))
    table.replace_shards(
        create_df(spark, [(1, "a"), (2, "b")], "v long, shard string"), "old"
    )
    table.replace_shards(create_df(spark, [(3, "a")], "v long, shard string"), "new")
    assert [folder.rsplit("_", 1)[1] for folder in table.superseded_folders()] == [
        "old/shard=a"
    ]


def test_scratch_dir_uses_shared_folder_and_deletes_only_its_own_files(spark):
    other_staged_df = ScratchDir(spark, "test").stage(spark.range(1))
    with ScratchDir(spark, "test") as scratch:
        staged_path = to_local_path(scratch.stage(spark.range(1)).inputFiles()[0])
        assert staged_path.is_relative_to(to_local_path(shared_folder(spark)))
    assert not staged_path.exists()
    assert other_staged_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"


def test_storing_event_log_is_lossless_and_idempotent(spark, messy_dir, tmp_path):
    events_df = read_event_log(spark, f"{messy_dir}/shop_events.parquet")
    shards = EventShards(spark, str(tmp_path))
    shards.store(events_df)
    shards.store(events_df)
    assert_same_rows(
        shards.scan(ALL_YEARS).union(shards.quarantined()).collect(),
        events_df.collect(),
    )


def test_reloading_a_day_overwrites_only_its_shard(spark, tmp_path):
    def bad_date_event(user):
        return make_event("20201201", user=user, event_date="20201232")

    shards = EventShards(spark, str(tmp_path))
    shards.store(
        create_events_df(
            spark,
            [
                make_event("20201201", user="kept"),
                make_event("20201202", user="old"),
                bad_date_event("first"),
            ],
        )
    )
    shards.store(
        create_events_df(
            spark, [make_event("20201202", user="new"), bad_date_event("second")]
        )
    )

    assert sorted(row.user_pseudo_id for row in shards.scan(ALL_YEARS).collect()) == [
        "kept",
        "new",
    ]
    assert sorted(row.user_pseudo_id for row in shards.quarantined().collect()) == [
        "first",
        "second",
    ]
    files = shards.scan(DateRange.ending(date(2020, 12, 1), 5)).inputFiles()
    assert {to_local_path(file).parent.name for file in files} == {"shard=20201201"}


def test_interleaved_days_keep_duplicate_and_bad_date_rows_and_empty_log_is_noop(
    spark, tmp_path
):
    valid_events = [
        make_event("20201201", user=None),
        make_event("20201202", None, event_params=None),
    ]
    bad_date_events = [
        make_event("20201201", event_date=text)
        for text in (None, "", "20201232", "2020-12-01")
    ]
    shards = EventShards(spark, str(tmp_path))
    shards.store(
        create_events_df(spark, [*valid_events, *bad_date_events] * 2).coalesce(1)
    )
    shards.store(create_events_df(spark, []))

    assert_same_rows(
        shards.scan(ALL_YEARS).collect(),
        create_events_df(spark, valid_events * 2).collect(),
    )
    assert_same_rows(
        shards.quarantined().collect(),
        create_events_df(spark, bad_date_events * 2).collect(),
    )


def test_parse_feed_accepts_only_a_single_well_formed_json_object(spark):
    valid = '{"event_date": "20210203"}'
    # The malformed payloads are synthetic test data.
    malformed = [
        None,
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid.replace('"', "'"),
        '{"a": NaN}',
    ]
    malformed += [
        valid + suffix
        for suffix in (" x", valid, "," + valid, "]", "}", ",", ',{"event_name":"0"}]')
    ]
    bad_date_payloads = [
        "{}",
        '{"Event_Date": "20210203"}',
        f'{{"inner": {valid}}}',
        valid.replace("03", "30"),
    ]
    expected = {
        **dict.fromkeys([*malformed, '{"a": 1,}', '{"a": "line\nbreak"}'], "malformed"),
        **dict.fromkeys(bad_date_payloads, "bad_date"),
        **dict.fromkeys(
            [
                valid,
                f"\r\n {valid}\t",
                '{"event_d\\u0061te": "20210203", "items": [null]}',
            ],
            "accepted",
        ),
    }
    statuses = (
        parse_feed(create_df(spark, list(enumerate(expected)), LINE_SCHEMA))
        .orderBy("line_id")
        .select("status")
        .collect()
    )
    assert dict(zip(expected, (row.status for row in statuses))) == expected


def test_feed_events_round_trip_through_json(spark, messy_dir, tmp_path):
    events = (
        read_event_log(spark, f"{messy_dir}/shop_events.parquet")
        .filter("event_date = '20201201'")
        .collect()
    )
    lines_df = create_df(
        spark,
        [(n, json.dumps(row.asDict(recursive=True))) for n, row in enumerate(events)],
        LINE_SCHEMA,
    )
    store = FeedStore(spark, str(tmp_path))
    store.ingest(lines_df)
    assert_same_rows(store.scan(ALL_YEARS).collect(), events)


def test_feed_deduplicates_by_line_id_not_payload(spark, tmp_path):
    payload = '{"event_date": "20210203"}'
    store = FeedStore(spark, str(tmp_path))
    store.ingest(
        create_df(spark, [(1, payload), (1, payload), (2, "oops")], LINE_SCHEMA)
    )
    store.ingest(
        create_df(
            spark, [(1, payload), (2, "oops"), (3, payload), (4, "{}")], LINE_SCHEMA
        )
    )
    assert sorted(row.line_id for row in store.lines().collect()) == [1, 2, 3, 4]
    assert sorted(store.quarantined().collect()) == [
        (2, "malformed", "oops"),
        (4, "bad_date", "{}"),
    ]


def test_csv_export_is_lossless_and_readable_by_standard_parser(spark, tmp_path):
    name = "daily_segment_mart"
    # Synthetic edge-case strings.
    texts = [None, "", " ", '""', '"', '" a "', "a,b", "\\", '\\"', " x\t", "#", "null"]
    texts += [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\n",
        "\x00",
        "﻿",
        "\x85 ",
        "한글\U0001f4f1",
    ]
    numbers = (
        2**63 - 1,
        0,
        0,
        0,
        None,
        0.1 + 0.2,
        1e-300,
        None,
        -1.7976931348623157e308,
        1 / 3,
    )
    rows = [
        (date(2021, 1, 31 - n), *[text] * 6, *numbers) for n, text in enumerate(texts)
    ]
    csv_store = CsvMartStore(spark, str(tmp_path))
    csv_store.write(name, create_df(spark, rows[:2], MARTS[name].schema))
    csv_store.write(name, create_df(spark, rows, MARTS[name].schema))
    assert sorted(csv_store.read(name).collect()) == sorted(rows)

    cells = []
    for file in sorted((tmp_path / name).rglob("*.csv")):
        with file.open(encoding="utf-8", newline="") as handle:
            header, *lines = csv.reader(handle)
        assert header == MARTS[name].columns
        cells += [line[:2] for line in lines]
    assert cells == [[row[0].isoformat(), row[1] or ""] for row in sorted(rows)]


def test_smaller_export_overwrites_in_place_and_preserves_unrelated_files(
    spark, tmp_path
):
    name = "monthly_kpi_mart"
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    monthly_rows = [(date(2020, month, 1), month) for month in range(1, 13)]
    for session, rows in ((no_aqe_session, monthly_rows), (spark, monthly_rows[:2])):
        CsvMartStore(session, str(tmp_path)).write(
            name, create_df(session, rows, MARTS[name].schema)
        )

    files = sorted((tmp_path / name).rglob("*.csv"))
    assert len(files) > 2
    assert [
        line["sessions"]
        for file in files
        for line in csv.DictReader(file.read_text().splitlines())
    ] == ["1", "2"]

    (tmp_path / "daily_kpi_mart").mkdir()
    (tmp_path / "daily_kpi_mart" / "part-00000.csv").write_text("someone else's")
    with pytest.raises(FileExistsError):
        CsvMartStore(spark, str(tmp_path)).write(
            "daily_kpi_mart",
            create_df(spark, monthly_rows, MARTS["daily_kpi_mart"].schema),
        )


def test_files_are_copied_on_executors_as_export_shrinks_and_grows(
    spark, tmp_path, monkeypatch
):
    name = "monthly_kpi_mart"
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(
        hadoop_files,
        "copy_content",
        lambda *_paths: pytest.fail("copied outside a task"),
    )
    csv_store = CsvMartStore(no_aqe_session, str(tmp_path))
    for count in (11, 2, 12):
        monthly_rows = [(date(2020, month, 1), month) for month in range(1, count + 1)]
        csv_store.write(
            name, create_df(no_aqe_session, monthly_rows, MARTS[name].schema)
        )
        assert (
            sorted(csv_store.read(name).select("month", "sessions").collect())
            == monthly_rows
        )
        # Hadoop adds a .crc file for each file it writes. The first export has no stale part files for it to overwrite.
        assert count != 11 or not list((tmp_path / name).glob(".part-*.crc"))


def test_export_supports_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shop.link./exports", tmp_path.as_uri()
    )
    name = "monthly_kpi_mart"
    csv_store = CsvMartStore(spark, "viewfs://shop/exports")
    with pytest.warns(UserWarning, match="through Hadoop"):
        csv_store.write(
            name, create_df(spark, [(date(2020, 1, 1), 5)], MARTS[name].schema)
        )
    assert csv_store.read(name).first().sessions == 5


@pytest.mark.parametrize("store", [MartStore, CsvMartStore])
def test_store_path_may_contain_glob_characters(spark, tmp_path, store):
    name = "monthly_kpi_mart"
    mart_store = store(spark, str(tmp_path / "shop[eu] {a,b}*?"))
    mart_store.write(
        name, create_df(spark, [(date(2020, 1, 1), 5)], MARTS[name].schema)
    )
    assert mart_store.read(name).first().sessions == 5


def test_upserts_are_compacted_even_after_a_failed_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "_FAN_IN", 2)
    table = UpsertTable(
        spark, str(tmp_path), create_df(spark, [], "k long, v long").schema, ["k"]
    )
    expected = {}
    for version in range(1, 10):
        if version == 4:
            (tmp_path / "000000004_killed").mkdir()
        else:
            expected[version % 6] = version
            table.upsert(create_df(spark, [(version % 6, version)], "k long, v long"))
        assert dict(table.read().collect()) == expected
    assert len(table.superseded_folders()) == 7


def test_snapshot_contains_all_keys_and_supersedes_earlier_versions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), spark.range(0).schema, ["id"])
    for key in range(16):
        table.upsert(spark.range(key, key + 1, numPartitions=1))
    assert {to_local_path(file).parent.name for file in table.read().inputFiles()} == {
        "000000016_write"
    }
    assert sorted(row.id for row in table.read().collect()) == list(range(16))


def test_dashboard_files_may_differ_in_column_order_and_month_format(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"month,sessions,revenue\r\n2020-11,3,1.5\r\n")
    (tmp_path / "b.csv").write_bytes(b"revenue,note,month\n\nn/a,x,2020-11-01\n")
    mart_df = read_mart_csv(spark, str(tmp_path), "monthly_kpi_mart").orderBy("file")
    rows = mart_df.select("line_no", "month", "sessions", "revenue").collect()
    assert rows == [(1, date(2020, 11, 1), 3, 1.5), (2, date(2020, 11, 1), None, None)]
