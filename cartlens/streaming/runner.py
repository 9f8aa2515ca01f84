"""Helpers for reading folders as streams and starting streaming queries with exactly-once writes."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartlens.session import is_local, unless_configured
from cartlens.sources.files import ScratchDir
from cartlens.sources.tables import Table

BATCH_LABEL = "stream-batch-"

# Events may arrive arbitrarily late, so state is never evicted. RocksDB keeps it on disk rather than
# on the heap, and changelog checkpointing uploads only the changes made by each batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Small row groups let Spark split the few files of a replayed batch across many tasks.
_REPLAY_ROW_GROUP_BYTES = 8 * 2**20


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, oldest first."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    min_batches: int,
    scratch: ScratchDir,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Replay a Parquet table as a stream of at least ``min_batches`` micro-batches to backfill a job.

    A batch consists of whole files. A table with enough files is streamed in place. Otherwise,
    ``columns`` are first rewritten as smaller files in ``scratch``, preserving the stored row order.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < max(min_batches, 2):
        path = scratch.new_folder()
        options = {
            "maxRecordsPerFile": math.ceil(df.count() / min_batches),
            "parquet.block.size": _REPLAY_ROW_GROUP_BYTES,
        }
        df.select(*columns).write.options(**options).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return read_folder_stream(
        spark, path, schema, max(len(df.inputFiles()) // min_batches, 1)
    )


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return streaming settings. State partitions are never coalesced at runtime, so local mode uses one per core."""
    if not is_local(spark):
        return _STATE_SETTINGS
    return {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }


def _claim_table(table: Table, job: str) -> None:
    """Claim ``table`` for ``job``.

    Fails if the table was written by another job or with different parameters, since it would
    not match the job's state.
    """
    if not (table.current_label() or BATCH_LABEL).startswith(BATCH_LABEL):
        raise ValueError(
            f"{table.path} was written by another job; a stream needs a table of its own"
        )
    table.claim(job)


def start(
    job: str,
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch, label)``, which must make one labelled write to ``table``.

    With a trigger ``interval`` such as ``"5 minutes"`` the query runs indefinitely; otherwise it stops
    after processing the available data. The checkpoint is stored in the table's folder. On restart,
    Spark replays the last batch with the same batch id, and its label shows whether the write
    was already committed.

    ``job`` identifies the job and its parameters. It is stored alongside the checkpoint and must not change.
    """
    _claim_table(table, job)

    def write_batch_idempotently(batch: DataFrame, batch_id: int) -> None:
        label = f"{BATCH_LABEL}{batch_id}"
        if table.holds(label):
            # Spark commits the state of a batch only when its rows are consumed.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, label)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(write_batch_idempotently)
    )
    with unless_configured(
        stream.sparkSession, _get_stream_settings(stream.sparkSession)
    ):
        return writer.start(checkpointLocation=f"{table.path}/_checkpoint")
