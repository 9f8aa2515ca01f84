"""Test query plan properties that determine scalability on a cluster."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from contextlib import closing
from datetime import date

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators import (
    funnel,
    journeys,
    kpi,
    overlapping,
    quality,
    restate,
    visitors,
)
from cartlens.operators.events import flatten_events, summarize_visits
from cartlens.plans.incremental import IncrementalMarts
from cartlens.plans.marts import build_marts
from cartlens.plans.refresh import Refresh
from cartlens.queries import audits, dashboards, diagnosis, inputs, monitoring
from cartlens.queries.inputs import LATEST_MONTHS, SEASON
from cartlens.sources.event_log import EventShards, read_event_log
from cartlens.sources.files import ScratchDir
from cartlens.sources.schemas import EVENT_SCHEMA
from cartlens.sources.tables import SHARD, ShardedTable
from tests.shop import make_event, create_events_df, to_timestamp_micros

HOT_KEY_ROWS = 60_000


def get_plan_scans(df: DataFrame, search_text: str = "event_date") -> list[str]:
    """Return the formatted plan's scan nodes that contain ``search_text`` (event log scans by default)."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        node
        for node in plan.split("\n\n")
        if "ReadSchema" in node and search_text in node
    ]


def test_scan_pushes_down_date_filter_and_prunes_large_columns(spark, sample_dir):
    scan = get_plan_scans(inputs.segment_kpis(spark, sample_dir, SEASON))[0]
    assert (
        "GreaterThanOrEqual(event_date,20201101), LessThanOrEqual(event_date,20210131)"
        in scan
    )
    assert not re.search("string_value|items|transaction_id|event_timestamp", scan)


def test_reports_without_sessions_do_not_read_event_params(spark, sample_dir):
    for query in (audits.profile_event_mix, dashboards.segment_risk):
        assert {
            "event_params" in scan for scan in get_plan_scans(query(spark, sample_dir))
        } == {False}


def test_date_partitioned_log_uses_partition_pruning(spark, tmp_path):
    path = str(tmp_path / "log")
    create_events_df(
        spark, [make_event("20201031"), make_event("20201101")]
    ).write.partitionBy("event_date").parquet(path)
    daily_df = kpi.daily_kpis(flatten_events(read_event_log(spark, path), SEASON))
    (scan,) = get_plan_scans(daily_df)
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 20201101", scan)
    assert daily_df.count() == 1


@pytest.mark.parametrize(
    "query",
    [
        audits.split_sessions,
        audits.validate_raw_vs_mart,
        dashboards.daily_trend,
        dashboards.kpi_context,
        dashboards.segment_risk,
        diagnosis.category_cvr_change,
        diagnosis.diagnosis_action_list,
        diagnosis.period_funnel_comparison,
        diagnosis.segment_funnel_change,
        monitoring.exact_kpi_cube,
        monitoring.weekly_kpi_change,
    ],
)
def test_report_branches_share_one_scan(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan parquet [event_date") == 1


def test_profiles_do_not_rescan_raw_event_log(spark, sample_dir):
    assert not get_plan_scans(audits.source_profile_run(spark, sample_dir))


def test_diagnosis_reads_only_comparison_months_from_marts(spark, sample_dir):
    mart_scans = get_plan_scans(
        diagnosis.revenue_drop_diagnosis(spark, sample_dir), "_mart"
    )
    assert [
        bool(re.search(r"GreaterThanOrEqual\(\w+,2020-12-01\)", scan))
        for scan in mart_scans
    ] == [True] * 3


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a Spark session with AQE and automatic broadcast joins disabled to simulate very large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def create_skewed_events_df(spark, shape: str) -> DataFrame:
    """Create skewed events that share one session, user or account, or are exact duplicates.

    The ``sources`` and ``nobody`` shapes give each event a distinct source, with a single or null user ID respectively.
    """
    event_index = F.lit(0) if shape == "copies" else F.col("id")
    hot_key = F.lit(1).cast("long")
    session_param = F.struct(
        F.lit("ga_session_id").alias("key"),
        F.struct(
            (event_index if shape == "user" else hot_key).alias("int_value")
        ).alias("value"),
    )
    source = (
        event_index.cast("string")
        if shape in ("sources", "nobody")
        else F.lit("search")
    )
    event_names = F.lit(["purchase", "view_item", "add_to_cart", "begin_checkout"])
    return spark.range(HOT_KEY_ROWS, numPartitions=4).select(
        F.lit("20201201").alias("event_date"),
        (to_timestamp_micros("20201201", "00:00") + event_index * 1_000_000).alias(
            "event_timestamp"
        ),
        F.get(event_names, (event_index % 4).cast("int")).alias("event_name"),
        {"account": event_index, "nobody": F.lit(None)}
        .get(shape, hot_key)
        .cast("string")
        .alias("user_pseudo_id"),
        F.lit("shared").alias("user_id"),
        F.array(session_param).alias("event_params"),
        F.expr("struct('desktop' AS category) AS device"),
        F.struct(source.alias("source"), F.lit("organic").alias("medium")).alias(
            "traffic_source"
        ),
        F.expr("struct('T1' AS transaction_id, 1D AS purchase_revenue) AS ecommerce"),
    )


def collect_stage_ids(spark, action: Callable[[], object]) -> list[int]:
    """Run an action and return its stage IDs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    return [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]


def collect_stage_metrics(spark, action: Callable[[], object]) -> list:
    """Run an action and return summed task metrics for each executed stage. Spark may not retain skipped stages."""
    store = spark.sparkContext._jsc.sc().statusStore()
    tracker = spark.sparkContext.statusTracker()
    retained_stages = filter(
        None, map(tracker.getStageInfo, set(collect_stage_ids(spark, action)))
    )
    return [
        store.lastStageAttempt(stage.stageId)
        for stage in retained_stages
        if stage.numCompletedTasks
    ]


def collect_max_task_metrics(spark, action: Callable[[], object]) -> list:
    """Run an action and return the maximum of each task metric per stage."""
    sc = spark.sparkContext
    stage_ids = collect_stage_ids(spark, action)
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    summaries = [
        sc._jsc.sc().statusStore().taskSummary(stage_id, 0, quantiles)
        for stage_id in stage_ids
    ]
    return [summary.get() for summary in summaries if summary.isDefined()]


def measure_max_task_shuffle_records(spark, action: Callable[[], object]) -> float:
    return max(
        stage.shuffleReadMetrics().readRecords().head()
        for stage in collect_max_task_metrics(spark, action)
    )


@pytest.mark.parametrize(
    ("operator", "shape"),
    [
        (kpi.segment_kpis, "user"),
        (overlapping.rolling_kpis, "user"),
        (overlapping.kpi_cube, "user"),
        (funnel.segment_funnel, "user"),
        (funnel.session_step_flags, "session"),
        (funnel.compare_funnel_definitions, "session"),
        (funnel.compare_funnel_definitions, "copies"),
        (journeys.event_moves, "session"),
        (journeys.event_moves, "copies"),
        (quality.duplicate_revenue_impact, "copies"),
        (quality.split_sessions, "session"),
    ],
)
def test_hot_key_does_not_cause_shuffle_skew(unaided, operator, shape):
    result_df = operator(
        flatten_events(create_skewed_events_df(unaided, shape), SEASON)
    )
    assert (
        measure_max_task_shuffle_records(unaided, result_df.collect) < HOT_KEY_ROWS / 3
    )


def test_shuffle_metric_detects_hot_key(unaided):
    skewed_df = (
        create_skewed_events_df(unaided, "session")
        .repartition("user_pseudo_id")
        .select("event_timestamp")
    )
    assert measure_max_task_shuffle_records(unaided, skewed_df.collect) == HOT_KEY_ROWS


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a Spark session with automatic broadcast joins disabled and a 4 KB skewed partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # A graph iteration shuffles three rows per event; evenly sized partitions must stay below the tests' threshold.
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # AQE splits skewed partitions by map task, and the map task count would otherwise depend on the core count.
    session.conf.set("spark.sql.files.minPartitionNum", "16")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    return session


@pytest.mark.parametrize("operator", [overlapping.kpi_cube, funnel.segment_funnel])
def test_first_date_join_splits_skewed_user_partition(splitting, operator):
    result_df = operator(
        flatten_events(create_skewed_events_df(splitting, "user"), SEASON)
    )
    assert (
        measure_max_task_shuffle_records(splitting, result_df.collect)
        < HOT_KEY_ROWS / 3
    )


@pytest.mark.parametrize("operator", [kpi.segment_kpis, kpi.segment_revenue])
@pytest.mark.parametrize("shape", ["sources", "nobody"])
def test_segment_aggregation_avoids_skew_for_hot_or_null_user(
    splitting, operator, shape
):
    with ScratchDir(splitting, "test") as scratch:
        result_df = operator(
            flatten_events(
                scratch.stage(create_skewed_events_df(splitting, shape)), SEASON
            )
        )
        assert (
            measure_max_task_shuffle_records(splitting, result_df.toArrow)
            < HOT_KEY_ROWS / 3
        )


def test_split_sessions_avoids_skew_for_session_with_many_segments(splitting):
    with ScratchDir(splitting, "test") as scratch:
        result_df = quality.split_sessions(
            flatten_events(
                scratch.stage(create_skewed_events_df(splitting, "sources")), SEASON
            )
        )
        assert (
            measure_max_task_shuffle_records(splitting, result_df.collect)
            < HOT_KEY_ROWS / 3
        )


def test_identity_resolution_avoids_pairwise_join_and_skew_for_shared_account(
    splitting,
):
    events_df = flatten_events(
        create_skewed_events_df(splitting, "account"), SEASON, keep=["user_id"]
    )

    def resolve_identities() -> None:
        with ScratchDir(splitting, "test") as scratch:
            resolved_df = visitors.linked_visitors(
                events_df, scratch, max_task_edges=100
            )
            assert resolved_df.groupBy("group_id", "group_size").count().collect() == [
                ("0", HOT_KEY_ROWS, HOT_KEY_ROWS)
            ]

    assert (
        measure_max_task_shuffle_records(splitting, resolve_identities)
        < HOT_KEY_ROWS / 3
    )


def test_refresh_through_build_scans_events_only_twice(spark, tmp_path):
    with ScratchDir(spark, "test") as scratch:
        refresh = Refresh(
            scratch.stage(create_skewed_events_df(spark, "session")),
            SEASON,
            LATEST_MONTHS,
            str(tmp_path),
            "run",
        )
        stages = collect_stage_metrics(spark, lambda: refresh.run(through="build"))
    assert sum(stage.inputRecords() for stage in stages) // HOT_KEY_ROWS == 2


def test_late_event_merge_avoids_skew_for_hot_user(splitting, tmp_path):
    build_marts(
        create_skewed_events_df(splitting, "user"), SEASON, LATEST_MONTHS, str(tmp_path)
    )
    job = IncrementalMarts(splitting, str(tmp_path))
    late_events_df = create_events_df(splitting, [make_event("20201101", user="1")])
    assert (
        measure_max_task_shuffle_records(
            splitting, lambda: job.merge(late_events_df, "late")
        )
        < HOT_KEY_ROWS / 3
    )


def test_late_event_recomputes_only_affected_session_of_hot_user(spark):
    history_df = summarize_visits(
        flatten_events(create_skewed_events_df(spark, "user"), SEASON)
    ).withColumn("batch", F.lit("log"))
    new_visits_df = summarize_visits(
        flatten_events(
            create_events_df(spark, [make_event("20201202", user="1", session=7)]),
            SEASON,
        )
    )
    assert {
        row.session_id
        for row in restate.affected_history(history_df, new_visits_df).collect()
    } == {"1-7", None}


def test_small_batch_merge_reads_small_fraction_of_visits(spark, tmp_path):
    marts = build_marts(
        create_skewed_events_df(spark, "account"), SEASON, LATEST_MONTHS, str(tmp_path)
    )
    visits_df = marts.history.visits(marts.history.since_build())
    late_events_df = create_events_df(spark, [make_event("20201101", user="77")])
    stages = collect_max_task_metrics(
        spark, lambda: IncrementalMarts(spark, marts.root).merge(late_events_df, "late")
    )
    assert (
        max(stage.inputMetrics().recordsRead().head() for stage in stages)
        < HOT_KEY_ROWS / len(visits_df.inputFiles()) / 3
    )
    assert (
        marts.read("daily_segment_mart").filter("user_type = 'Returning'").first().users
        == 1
    )


def test_advance_reads_user_visit_history_once(spark, tmp_path):
    marts = build_marts(
        create_skewed_events_df(spark, "user"), SEASON, LATEST_MONTHS, str(tmp_path)
    )
    new_events_df = create_events_df(spark, [make_event("20210201", user="1")])
    stages = collect_stage_metrics(
        spark,
        lambda: IncrementalMarts(spark, marts.root).advance(
            date(2021, 2, 1), new_events_df
        ),
    )
    assert sum(stage.inputRecords() for stage in stages) // HOT_KEY_ROWS == 1
    assert (
        marts.read("daily_segment_mart").filter("user_type = 'Returning'").first().users
        == 1
    )


def test_skewed_date_shard_is_written_by_multiple_tasks(splitting, tmp_path):
    events_df = create_skewed_events_df(splitting, "session").withColumn(
        SHARD, F.col("event_date")
    )
    table = ShardedTable(splitting, str(tmp_path))
    assert (
        measure_max_task_shuffle_records(
            splitting, lambda: table.replace_shards(events_df)
        )
        < HOT_KEY_ROWS / 3
    )


def create_season_events_df(spark, day_index: Column) -> DataFrame:
    """Create events with the full event schema, using ``day_index`` to map each ``id`` to a date in ``SEASON``."""
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in EVENT_SCHEMA
    }
    event_date = F.get(F.lit(SEASON.shard_names()), day_index.cast("int"))
    return spark.range(HOT_KEY_ROWS, numPartitions=4).withColumns(
        {**null_columns, "event_date": event_date}
    )


@pytest.mark.parametrize("days", [1, 92])
def test_date_ordered_log_is_sharded_in_parallel_without_shuffle_or_sort(
    spark, tmp_path, days
):
    shards = EventShards(spark, str(tmp_path))
    events_df = create_season_events_df(spark, F.col("id") * days / HOT_KEY_ROWS)
    (write_stage,) = [
        stage
        for stage in collect_stage_metrics(spark, lambda: shards.store(events_df))
        if stage.outputRecords()
    ]
    assert (
        write_stage.numTasks(),
        write_stage.shuffleReadRecords(),
        write_stage.peakExecutionMemory(),
    ) == (4, 0, 0)
    assert shards.scan(SEASON).count() == HOT_KEY_ROWS
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_log_with_interleaved_dates_does_not_produce_small_files(spark, tmp_path):
    shards = EventShards(spark, str(tmp_path))
    shards.store(create_season_events_df(spark, F.col("id") % 92))
    assert len(shards.scan(SEASON).inputFiles()) == 92
    assert shards.scan(SEASON).count() == HOT_KEY_ROWS


def get_avg_rows_per_page(spark, path: str) -> float:
    """Return the average rows buffered per page for the first column of a Parquet file's first row group."""
    apache = spark._jvm.org.apache
    file_reader = apache.parquet.hadoop.ParquetFileReader.open(
        spark._jsc.hadoopConfiguration(), apache.hadoop.fs.Path(path)
    )
    with closing(file_reader) as reader:
        row_group = reader.getRowGroups().get(0)
        return (
            row_group.getRowCount()
            / reader.readOffsetIndex(row_group.getColumns().get(0)).getPageCount()
        )


def test_concurrent_writers_in_task_buffer_no_more_rows_than_single_writer(
    spark, tmp_path
):
    buffered_rows = {}
    for days in (1, 10):
        shards = EventShards(spark, str(tmp_path / str(days)))
        shards.store(create_season_events_df(spark, F.col("id") % days).coalesce(1))
        assert shards.scan(SEASON).count() == HOT_KEY_ROWS
        buffered_rows[days] = sum(
            get_avg_rows_per_page(spark, path)
            for path in shards.scan(SEASON).inputFiles()
        )
    assert buffered_rows[10] <= buffered_rows[1]
    assert spark.conf.get("parquet.page.size", None) is None
