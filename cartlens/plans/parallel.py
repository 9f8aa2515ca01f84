"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run ``action`` on all items concurrently so that the jobs' small final stages overlap.

    Threads inherit the caller's job group and scheduler pool. All threads finish before the first
    error, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
