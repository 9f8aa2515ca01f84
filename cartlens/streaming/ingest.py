"""Streaming ingestion of the collector's JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlens.sources.feed import FeedStore
from cartlens.streaming.runner import start


def ingest_feed(
    lines: DataFrame, store: FeedStore, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate a stream of feed lines by ``line_id`` and append them to the daily shards and the quarantine.

    Seen ids are kept in the state store without a watermark, so redelivered lines are dropped
    however late they arrive, and a batch never has to read the output of earlier batches.
    """
    deduplicated = lines.select("line_id", "payload").dropDuplicates(["line_id"])
    return start("feed", deduplicated, store.table, store.append_unseen, interval)
