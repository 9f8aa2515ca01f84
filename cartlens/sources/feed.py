"""Parse the collector's JSON Lines feed and ingest each line exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from cartlens.functions.dates import parse_compact_date
from cartlens.functions.events import (
    SESSION_PARAMETER,
    event_param,
    is_purchase,
    session_key,
)
from cartlens.functions.measures import coalesce_zero
from cartlens.periods import DateRange
from cartlens.session import cached
from cartlens.sources.event_log import QUARANTINE, daily_shard
from cartlens.sources.schemas import EVENT_SCHEMA, INTEGER, TEXT, struct
from cartlens.sources.tables import SHARD, DEFAULT_LABEL, AppendTable

ACCEPTED = "accepted"
BAD_DATE = "bad_date"
MALFORMED = "malformed"

PARSED_LINE_SCHEMA = StructType(
    [*struct(line_id=INTEGER, status=TEXT, payload=TEXT), *EVENT_SCHEMA]
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _integers_as_strings(data_type: DataType) -> DataType:
    """Recursively replace integer types with strings, since producers may or may not quote integers."""
    if isinstance(data_type, StructType):
        return struct(
            **{field.name: _integers_as_strings(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_integers_as_strings(data_type.elementType))
    return TEXT if data_type == INTEGER else data_type


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse each payload into the nested event columns and assign a validation ``status``.

    A line is ``malformed`` unless its payload is exactly one JSON object, ``bad_date`` if that object
    has no valid ``event_date``, and otherwise ``accepted``. Rejected lines retain their raw payload.

    Spark's JSON parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in a two-element array that ends with a sentinel derived from the payload's hash. The
    sentinel is parsed as the second element only if the payload is a single complete value.
    """
    sentinel = F.xxhash64("payload").cast("string")
    wrapped_json = F.concat(
        F.lit("["), "payload", F.lit(',{"event_name":"'), sentinel, F.lit('"}]')
    )
    parsed_df = lines.withColumn(
        "pair",
        F.from_json(
            wrapped_json,
            ArrayType(_integers_as_strings(EVENT_SCHEMA)),
            _STRICT_JSON_OPTIONS,
        ),
    )

    is_single_value = (F.array_size("pair") == 2) & (
        F.get("pair", 1)["event_name"] == sentinel
    )
    typed_df = parsed_df.withColumn(
        "event", F.when(is_single_value, F.get("pair", 0).try_cast(EVENT_SCHEMA))
    )

    status = (
        F.when(F.col("event").isNull(), MALFORMED)
        .when(parse_compact_date(F.col("event.event_date")).isNull(), BAD_DATE)
        .otherwise(ACCEPTED)
    )
    rejected_payload = F.when(F.col("status") != ACCEPTED, F.col("payload"))
    return typed_df.withColumn("status", status).select(
        "line_id", "status", rejected_payload.alias("payload"), "event.*"
    )


def line_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Return one row per parsed line with its status and, if accepted, its main event fields."""
    fields = {
        "event_dt": parse_compact_date(F.col("event_date")),
        "event_timestamp": F.col("event_timestamp"),
        "event_name": F.col("event_name"),
        "session_id": session_key(event_param(SESSION_PARAMETER)),
        "source": F.col("traffic_source.source"),
        "purchase_revenue": F.col("ecommerce.purchase_revenue"),
        "item_count": coalesce_zero(F.array_size("items.quantity")),
    }
    accepted_columns = [
        F.when(F.col("status") == ACCEPTED, value).alias(name)
        for name, value in fields.items()
    ]
    return parsed_df.select("line_id", "status", *accepted_columns)


def daily_ingestion_stats(parsed_df: DataFrame) -> DataFrame:
    """Count lines by status and date, with session, purchase and revenue totals for accepted lines."""
    return (
        line_outcomes(parsed_df)
        .groupBy("status", "event_dt")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_if(is_purchase()).alias("purchase_events"),
            coalesce_zero(
                F.sum(F.when(is_purchase(), F.col("purchase_revenue")))
            ).alias("revenue"),
        )
    )


def _parse_with_shard(lines: DataFrame) -> DataFrame:
    return parse_feed(lines).withColumn(SHARD, daily_shard())


class FeedStore:
    """Storage for ingested feed lines. Accepted events go to daily shards and rejected lines to quarantine."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = AppendTable(spark, path, PARSED_LINE_SCHEMA)

    def ingest(self, lines: DataFrame, label: str = DEFAULT_LABEL) -> None:
        """Deduplicate lines and append the new ones, updating the shards and quarantine in a single write.

        A redelivered line is identical to the original, so it maps to the same shard. Line IDs are
        therefore checked only in the shards affected by this load, regardless of history size.
        """
        deduplicated_df = lines.select("line_id", "payload").distinct()
        existing_shards = self.table.shards()
        if not existing_shards:
            self.append_unseen(deduplicated_df, label)
            return
        with cached(_parse_with_shard(deduplicated_df)) as parsed_df:
            affected_shards = {
                row[SHARD]
                for row in parsed_df.select(SHARD)
                .filter(F.col(SHARD).isin(existing_shards))
                .distinct()
                .collect()
            }
            self._append(
                parsed_df.join(
                    self.table.read_shards(affected_shards), "line_id", "left_anti"
                ),
                label,
            )

    def append_unseen(self, lines: DataFrame, label: str = DEFAULT_LABEL) -> None:
        """Append lines without deduplication. They must be distinct and not already stored."""
        self._append(_parse_with_shard(lines), label)

    def _append(self, parsed_df: DataFrame, label: str) -> None:
        self.table.append(parsed_df.hint("rebalance", SHARD), label)

    def lines(self) -> DataFrame:
        """Read all stored lines with their status and nested event columns."""
        return self.table.read_shards()

    def scan(self, dates: DateRange) -> DataFrame:
        """Read the accepted events in the date range, using the event log schema."""
        return self.table.read_shards(set(dates.shard_names())).select(
            *EVENT_SCHEMA.fieldNames()
        )

    def quarantined(self) -> DataFrame:
        """Read the rejected lines with their rejection reason and raw payload."""
        return self.table.read_shards([QUARANTINE]).select(
            "line_id", F.col("status").alias("reason"), "payload"
        )
