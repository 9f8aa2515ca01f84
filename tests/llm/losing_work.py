"""Simulate executor loss by running queries while killing their workers and discarding their shuffle output.

This needs a separate session with task retries enabled, so it is a script that takes a data directory and query names.
"""

from __future__ import annotations

import os
import sys
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame

from cartlens.llm import queries, tasks
from cartlens.session import build_session
from tests.compare import assert_same_rows


def fail_first_attempt(marker_dir: str) -> Callable:
    """Return a wrapper that kills the worker after a task's first attempt finishes its work, including file writes."""

    def run(batches: tasks.Batches) -> tasks.Batches:
        yield from batches
        context = TaskContext.get()
        if context.attemptNumber() == 0:
            Path(marker_dir, str(context.taskAttemptId())).touch()
            os._exit(1)

    return run


def recompute_after_shuffle_loss(df: DataFrame) -> list:
    """Collect a DataFrame, drop all map output, and collect it again."""
    df.collect()
    df.sparkSession.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )
    return df.collect()


def main(data_dir: str, *query_names: str) -> None:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
    }
    spark = build_session(
        "local[2,4]", {**settings, "spark.ui.showConsoleProgress": "false"}
    )
    spark.sparkContext.setLogLevel("OFF")
    expected = {
        name: getattr(queries, name)(spark, data_dir).collect() for name in query_names
    }
    for name in query_names:
        with tempfile.TemporaryDirectory() as marker_dir:
            tasks._release_memory_after = fail_first_attempt(marker_dir)
            assert_same_rows(
                recompute_after_shuffle_loss(getattr(queries, name)(spark, data_dir)),
                expected[name],
            )
            assert os.listdir(marker_dir), f"no task of {name} was killed"


if __name__ == "__main__":
    main(*sys.argv[1:])
