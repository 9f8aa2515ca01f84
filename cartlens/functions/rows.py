"""DataFrame helpers for exploding rows, unioning tables and reusing shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def struct_array(records: Iterable[Mapping[str, object]]) -> Column:
    """Build an array of structs from records that map field names to columns or literals."""
    return F.array(
        *[
            F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
            for record in records
        ]
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one output row per record. Use within ``select``."""
    return F.inline(struct_array(records))


def enable_shuffle_reuse(aggregated_df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so all plan branches that read this DataFrame reuse its shuffle.

    Spark only reuses a shuffle when the child plans are identical, which per-branch predicate
    pushdown and column pruning would prevent. This filter is always true, but blocks both
    optimizations because it references every column and is treated as nondeterministic.
    """
    return aggregated_df.filter(
        F.spark_partition_id() >= F.least(F.hash(*aggregated_df.columns), F.lit(0))
    )
