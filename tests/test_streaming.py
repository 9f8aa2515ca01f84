"""Tests for streaming jobs: out-of-order events, failures between write and commit, and intermediate results."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartlens.periods import DateRange
from cartlens.queries.inputs import SEASON
from cartlens.sources.feed import FeedStore, daily_ingestion_stats
from cartlens.sources.files import ScratchDir
from cartlens.sources.marts import MartStore
from cartlens.sources.schemas import CORE_EVENT_SCHEMA, EVENT_SCHEMA, FEED_LINE_SCHEMA
from cartlens.sources.tables import Table
from cartlens.streaming import alerts, ingest, marts, visitors
from cartlens.streaming.runner import BATCH_LABEL, read_folder_stream, replay_as_stream
from tests.compare import assert_same_rows
from tests.messy_shop import generate_messy_tables
from tests.shop import (
    create_arrow_table,
    make_event,
    create_df,
    to_timestamp_micros,
    get_sql_rows,
    write_tables,
)
from tests.stops import stopped_after_write

# Query name -> (streaming job, sink table factory, result reader).
JOBS = {
    "stream_daily_kpis": (
        marts.keep_daily_kpis,
        MartStore,
        lambda store: store.read("daily_kpi_mart"),
    ),
    "stream_monthly_funnel": (
        marts.keep_monthly_funnel,
        MartStore,
        lambda store: store.read("monthly_funnel_mart"),
    ),
    "stream_new_returning_users": (
        visitors.keep_user_counts,
        visitors.user_counts_table,
        lambda table: table.read(),
    ),
    "stream_duplicate_transactions": (
        alerts.watch_duplicate_transactions,
        alerts.duplicate_alerts_table,
        lambda table: table.read(),
    ),
    "stream_abandoned_checkouts": (
        alerts.watch_checkouts,
        alerts.checkouts_table,
        alerts.abandoned_checkouts,
    ),
}


def deliver(source_dir: Path, *batches, schema=EVENT_SCHEMA) -> str:
    """Write one Parquet file per batch, with strictly increasing modification times."""
    source_dir.mkdir(exist_ok=True)
    for rows in batches:
        file_index = len(list(source_dir.iterdir()))
        file = source_dir / f"{file_index}.parquet"
        pq.write_table(create_arrow_table(rows, schema), file)
        os.utime(file, (1_600_000_000 + file_index,) * 2)
    return str(source_dir)


@pytest.mark.parametrize("name", JOBS)
def test_written_but_uncommitted_batch_is_counted_exactly_once(spark, tmp_path, name):
    job, open_table, read_result = JOBS[name]
    events = generate_messy_tables(seed=3)["shop_events"]
    source_dir = deliver(tmp_path / "inbox", *[events[start::3] for start in range(3)])
    table = open_table(spark, str(tmp_path / "table"))

    def run_stream() -> None:
        job(
            read_folder_stream(spark, source_dir, CORE_EVENT_SCHEMA, files_per_batch=1),
            SEASON,
            table,
        ).awaitTermination()

    with stopped_after_write("", f"{BATCH_LABEL}1"):
        run_stream()
    run_stream()
    assert_same_rows(
        read_result(table).collect(),
        get_sql_rows(write_tables(tmp_path, shop_events=events), name),
    )


def test_feed_is_ingested_exactly_once_across_batches_and_restart(spark, tmp_path):
    lines = generate_messy_tables(seed=3)["event_feed"][:60]
    source_dir = deliver(
        tmp_path / "inbox", lines[:30], lines[20:], lines[:10], schema=FEED_LINE_SCHEMA
    )
    store = FeedStore(spark, str(tmp_path / "store"))

    def run_stream() -> None:
        ingest.ingest_feed(
            read_folder_stream(spark, source_dir, FEED_LINE_SCHEMA, files_per_batch=1),
            store,
        ).awaitTermination()

    with stopped_after_write("store", f"{BATCH_LABEL}1"):
        run_stream()
    run_stream()
    expected = get_sql_rows(
        write_tables(tmp_path, event_feed=lines), "stream_event_ingest"
    )
    assert_same_rows(daily_ingestion_stats(store.lines()).collect(), expected)


def test_late_event_corrects_first_seen_date_in_running_query(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    stream_df = read_folder_stream(
        spark, deliver(source_dir, [make_event("20210120")]), CORE_EVENT_SCHEMA
    )
    table = visitors.user_counts_table(spark, str(tmp_path / "table"))
    query = visitors.keep_user_counts(
        stream_df, SEASON, table, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert table.read().collect() == [(date(2021, 1, 20), 1, 0)]

        pq.write_table(
            create_arrow_table([make_event("20201101")], EVENT_SCHEMA),
            tmp_path / "late.parquet",
        )
        os.link(tmp_path / "late.parquet", source_dir / "late.parquet")
        query.processAllAvailable()
        assert sorted(table.read().collect()) == [
            (date(2020, 11, 1), 1, 0),
            (date(2021, 1, 20), 0, 1),
        ]
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_rejects_counts_table_written_by_another_job(spark, tmp_path):
    table = visitors.user_counts_table(spark, str(tmp_path / "table"))
    table.replace(create_df(spark, [(date(2021, 1, 20), 1, 0)], table.schema))
    stream_df = read_folder_stream(
        spark, deliver(tmp_path / "inbox", [make_event("20210120")]), CORE_EVENT_SCHEMA
    )
    with pytest.raises(ValueError, match="another job"):
        visitors.keep_user_counts(stream_df, SEASON, table).awaitTermination()


def test_late_purchase_retracts_abandoned_checkouts_in_preceding_30_minutes(
    spark, tmp_path
):
    purchase_ts = to_timestamp_micros("20201203", "00:10")
    window_micros = 30 * 60_000_000
    offsets = [-window_micros - 1, -window_micros, -1, 0, 1]
    table = alerts.checkouts_table(spark, str(tmp_path / "table"))

    def run_and_get_abandoned_offsets(events: list[dict]) -> list[int]:
        stream_df = read_folder_stream(
            spark, deliver(tmp_path / "inbox", events), CORE_EVENT_SCHEMA
        )
        alerts.watch_checkouts(stream_df, SEASON, table).awaitTermination()
        return sorted(
            row.checkout_timestamp - purchase_ts
            for row in alerts.abandoned_checkouts(table).collect()
        )

    checkouts = [
        make_event("20201202", "begin_checkout", event_timestamp=purchase_ts + offset)
        for offset in offsets
    ]
    assert run_and_get_abandoned_offsets(checkouts) == offsets
    other_session_purchase = make_event(
        "20201203", "purchase", session=2, clock="00:11"
    )
    assert run_and_get_abandoned_offsets(
        [
            make_event("20201203", "purchase", event_timestamp=purchase_ts),
            other_session_purchase,
        ]
    ) == [-window_micros - 1, 1]


def test_job_cannot_resume_with_different_date_range(spark, tmp_path):
    table = visitors.user_counts_table(spark, str(tmp_path / "table"))
    stream_df = read_folder_stream(
        spark, deliver(tmp_path / "inbox", [make_event("20210120")]), CORE_EVENT_SCHEMA
    )
    visitors.keep_user_counts(stream_df, SEASON, table).awaitTermination()
    with pytest.raises(ValueError, match="cannot be resumed"):
        visitors.keep_user_counts(
            stream_df, DateRange(date(2020, 11, 2), SEASON.end), table
        )


@pytest.mark.parametrize(
    "name", ["stream_abandoned_checkouts", "stream_duplicate_transactions"]
)
def test_batches_write_deltas_and_compaction_limits_folders_read(spark, tmp_path, name):
    def make_alert_events(index: int) -> list[dict]:
        purchase = make_event("20201202", "purchase", session=None, order=f"T{index}")
        return [
            make_event("20201202", "begin_checkout", session=index),
            purchase,
            purchase,
        ]

    job, open_table, read_result = JOBS[name]
    source_dir = deliver(
        tmp_path / "inbox",
        sum(map(make_alert_events, range(100, 1_100)), []),
        *map(make_alert_events, range(9)),
    )
    table = open_table(spark, str(tmp_path / "table"))
    job(
        read_folder_stream(spark, source_dir, CORE_EVENT_SCHEMA, files_per_batch=1),
        SEASON,
        table,
    ).awaitTermination()

    rows_per_version = [
        pq.read_table(version.folder.removeprefix("file:")).num_rows
        for version in table.versions()
    ]
    assert rows_per_version == [1_000, *[1] * 6, 1_007, 1, 1]
    assert read_result(table).count() == 1_009
    assert len({Path(file).parent for file in read_result(table).inputFiles()}) == 3


def test_feed_batch_does_not_read_existing_data(spark, tmp_path, monkeypatch):
    batches = [
        [{"line_id": line_id, "payload": "{}"} for line_id in (0, batch_id)]
        for batch_id in range(4)
    ]
    stream_df = read_folder_stream(
        spark,
        deliver(tmp_path / "inbox", *batches, schema=FEED_LINE_SCHEMA),
        FEED_LINE_SCHEMA,
        1,
    )
    store = FeedStore(spark, str(tmp_path / "store"))
    with monkeypatch.context() as patch:
        patch.delattr(Table, "_load")
        ingest.ingest_feed(stream_df, store).awaitTermination()
    assert store.lines().count() == 4


@pytest.mark.parametrize(
    ("files", "expected"), [(1, [4, 4, 4]), (4, [3, 3, 3, 3]), (6, [4, 4, 4])]
)
def test_replay_produces_multiple_batches_regardless_of_file_count(
    spark, tmp_path, files, expected
):
    events = [make_event("20201201", session=session_id) for session_id in range(12)]
    path = deliver(
        tmp_path / "table", *[events[start::files] for start in range(files)]
    )
    batch_sizes = []
    with ScratchDir(spark, "test") as scratch:
        writer = replay_as_stream(
            spark, path, CORE_EVENT_SCHEMA, 3, scratch
        ).writeStream.trigger(availableNow=True)
        writer = writer.foreachBatch(
            lambda batch_df, _batch_id: batch_sizes.append(batch_df.count())
        )
        writer.start(checkpointLocation=scratch.new_folder()).awaitTermination()
    assert batch_sizes == expected
