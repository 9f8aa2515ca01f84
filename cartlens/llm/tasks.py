"""Helpers for running this package's NumPy and Arrow code in Spark tasks."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.arrays import run_bounds
from cartlens.session import unless_configured
from cartlens.sources.files import ScratchDir, qualify_path, write_bytes

Batches = Iterator[pa.RecordBatch]

MAX_TASKS = 100_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_sessions: weakref.WeakSet = weakref.WeakSet()
_prepare_lock = threading.Lock()


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    with _prepare_lock:
        # If the package was imported from an archive, it has already been shipped with the application.
        if spark.sparkContext not in _prepared_sessions and _PACKAGE_DIR.is_dir():
            path = qualify_path(
                spark,
                f"{ScratchDir(spark, 'code').new_folder()}/{_PACKAGE_DIR.name}-tasks.zip",
            )
            write_bytes(spark, path, _build_package_archive())
            spark.sparkContext.addPyFile(path)
            _prepared_sessions.add(spark.sparkContext)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes shuffle files when a job ends instead of waiting for GC."""
    return unless_configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _release_memory_after(batches: Batches) -> Batches:
    """Yield all batches, then release unused Arrow memory.

    Workers outlive their tasks, so the pool would otherwise retain memory that later tasks' workers need.
    """
    yield from batches
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str, *args: object
) -> DataFrame:
    """Apply ``func(batches, *args)`` to each partition."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _release_memory_after(func(batches, *args)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[..., Batches], schema: str, *args: object
) -> DataFrame:
    """Group by ``key`` and apply ``func(key_value, batches, *args)`` to each group's stream of batches."""
    prepare_session(df.sparkSession)

    def apply(
        key_values: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _release_memory_after(func(key_values[0].as_py(), batches, *args))

    return df.groupBy(key).applyInArrow(apply, schema)


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF that is evaluated once, however often its result is referenced."""
    prepare_session(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    # Mark the UDF as nondeterministic so the optimizer does not inline it into every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def repartition_evenly(df: DataFrame, key: str, n_groups: int) -> DataFrame:
    """Repartition by ``key``, whose values range from 0 to ``n_groups`` - 1.

    Each value gets its own partition up to ``MAX_TASKS``, beyond which values share partitions evenly.
    """
    return df.withColumn(key, F.col(key).cast("int")).repartitionById(
        min(max(n_groups, 1), MAX_TASKS), key
    )


def slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Return row ranges containing about ``max_bytes`` of text each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    bounds = run_bounds((np.cumsum(sizes) - sizes) // max_bytes).tolist()
    return zip(bounds, bounds[1:])


def split_text_batches(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """Split batches into slices of about ``max_bytes`` of ``text`` to bound a task's working memory."""
    for batch in batches:
        for start, stop in slice_bounds(batch["text"], max_bytes):
            yield batch.slice(start, stop - start)


def column_values(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """Yield a tuple of the named columns' values for each row."""
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in names))
