"""Exact incremental counts over a stream, with a per-batch cost that does not grow with history.

A distinct count needs two chained aggregations, and Spark keeps state for only one. The state
therefore holds running counters per entity (a session or user), and each micro-batch determines
which entities *started* or *stopped* qualifying for a count. These increments are added to the
stored table.

Spark emits the post-batch counters of each updated entity. Subtracting the batch's contribution
recovers the previous values without relying on timestamps or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.sources.tables import SnapshotTable


def with_running_counters(
    stream: DataFrame, keys: Sequence[str], counters: Sequence[str], *aggs: Column
) -> DataFrame:
    """Union the input rows with the running totals of the keys they update.

    ``aggs`` are additional running aggregates; they are null on the input rows.
    """
    totals = stream.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in counters], *aggs
    )
    input_rows = stream.withColumn("is_total", F.lit(False))
    return totals.withColumn("is_total", F.lit(True)).unionByName(
        input_rows, allowMissingColumns=True
    )


def get_counter_changes(
    batch: DataFrame, keys: Sequence[str], counters: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return one row per updated key from a micro-batch of :func:`with_running_counters`.

    Each counter is returned as ``<name>_before`` and ``<name>_after``, along with any additional ``aggs``.
    """
    is_total = F.col("is_total")
    before = [
        F.sum(F.when(is_total, F.col(name)).otherwise(-F.col(name))).alias(
            f"{name}_before"
        )
        for name in counters
    ]
    after = [
        F.sum(F.when(is_total, F.col(name))).alias(f"{name}_after") for name in counters
    ]
    return batch.groupBy(*keys).agg(*before, *after, *aggs)


def is_first_count(counter: str) -> Column:
    """Return whether a key's counter went from zero to positive in this batch."""
    return (F.col(f"{counter}_before") == 0) & (F.col(f"{counter}_after") > 0)


def upsert_increments(
    table: SnapshotTable, increments: DataFrame, period_col: str
) -> DataFrame:
    """Return the result of an additive upsert: insert new periods, increment changed ones and keep the rest."""
    sums = [
        F.sum(name).alias(name) for name in increments.columns if name != period_col
    ]
    return (
        table.read_or_empty()
        .select(*increments.columns)
        .unionByName(increments)
        .groupBy(period_col)
        .agg(*sums)
    )
