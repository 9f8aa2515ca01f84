"""Storage for the nested event log, as a single Parquet table or as daily shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.dates import parse_compact_date
from cartlens.periods import DateRange
from cartlens.sources.schemas import EVENT_SCHEMA
from cartlens.sources.tables import SHARD, ShardedTable

QUARANTINE = "quarantine"


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read nested events from a Parquet file or directory with the declared schema."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def daily_shard() -> Column:
    """Return an event's shard key: ``event_date`` if it is a valid date, otherwise ``QUARANTINE``."""
    event_date = F.col("event_date")
    return F.when(parse_compact_date(event_date).isNotNull(), event_date).otherwise(
        QUARANTINE
    )


def _max_shards_per_task(event_log_df: DataFrame) -> int | None:
    """Return the maximum distinct shard count per task, or None for empty input. Reads only ``event_date``."""
    task_dates_df = event_log_df.select(
        F.spark_partition_id().alias("task"), "event_date"
    ).distinct()
    shard_counts_df = task_dates_df.groupBy("task").agg(
        F.count_distinct(daily_shard()).alias("shards")
    )
    return shard_counts_df.agg(F.max("shards")).first()[0]


class EventShards:
    """Event log sharded by ``event_date`` so that scans read only the requested dates."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = ShardedTable(spark, path, EVENT_SCHEMA)

    def store(self, event_log_df: DataFrame) -> None:
        """Overwrite the shard for each date present in ``event_log_df``.

        Rows with an invalid date are merged into the quarantine shard. They cannot be overwritten
        by date, so they are matched by value against the rows already quarantined. This keeps
        the write idempotent.

        If the log is in arrival order, each task covers only a few dates and events are written without a shuffle.
        """
        output_df = event_log_df.select(*EVENT_SCHEMA.fieldNames())
        if self._table.current_folders([QUARANTINE]):
            invalid_date_df = output_df.filter(daily_shard() == QUARANTINE)
            output_df = output_df.unionByName(
                self.quarantined().exceptAll(invalid_date_df)
            )
        self._table.replace_shards(
            output_df.withColumn(SHARD, daily_shard()),
            shards_per_task=_max_shards_per_task(event_log_df),
        )

    def scan(self, dates: DateRange) -> DataFrame:
        """Read the nested events in the given date range."""
        return self._table.read(set(dates.shard_names()))

    def quarantined(self) -> DataFrame:
        """Read the nested events quarantined for an invalid ``event_date``."""
        return self._table.read([QUARANTINE])
