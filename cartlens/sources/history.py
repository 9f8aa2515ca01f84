"""Visit history for a set of marts, stored per batch to avoid rescanning the event log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.functions.events import session_key
from cartlens.periods import Comparison, DateRange
from cartlens.sources.files import ScratchDir
from cartlens.sources.schemas import INTEGER, TEXT, VISIT_SCHEMA, struct
from cartlens.sources.tables import AppendTable, Version

BUILD, MERGE = "build", "merge"

_NUM_BUCKETS = 4_096
_PAGE_ROWS = 2_048


class Batch(NamedTuple):
    """A build or merge batch, with the dates and months that the marts cover after it is applied."""

    kind: str
    name: str
    dates: DateRange
    months: Comparison

    @property
    def label(self) -> str:
        """The write label, which encodes the batch parameters so that they are stored with its visits."""
        boundary_dates = (
            self.dates.start,
            self.dates.end,
            self.months.current.start,
            self.months.previous.start,
        )
        return ".".join([self.kind, *map(str, boundary_dates), self.name])

    @classmethod
    def of(cls, version: Version) -> Batch:
        """Parse a batch from a table version's label."""
        kind, *boundary_dates, name = version.label.split(".", 5)
        start, end, current, previous = map(date.fromisoformat, boundary_dates)
        return cls(
            kind, name, DateRange(start, end), Comparison.of_months(current, previous)
        )


def _user_group_key() -> Column:
    """Return a key that groups all users whose session IDs can collide."""
    return F.rtrim("user_pseudo_id", F.lit("-")).alias("household")


class VisitHistory(AppendTable):
    """An append-only visit table, sorted by user hash bucket and written in small Parquet pages for data skipping."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            StructType([*VISIT_SCHEMA, *struct(batch=TEXT, bucket=INTEGER)]),
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df).option("parquet.page.row.count.limit", _PAGE_ROWS)

    def add(self, visits: DataFrame, batch: Batch) -> None:
        """Append the visits of a batch."""
        bucket = F.pmod(F.xxhash64(_user_group_key()), F.lit(_NUM_BUCKETS))
        bucketed_df = visits.select(
            *VISIT_SCHEMA.fieldNames(),
            F.lit(batch.name).alias("batch"),
            bucket.alias("bucket"),
        )
        self.append(
            bucketed_df.sortWithinPartitions("bucket", "user_pseudo_id"), batch.label
        )

    def since_build(self) -> list[Version]:
        """Return the latest build and all later versions. Earlier versions are never read again."""
        versions = self.versions()
        build_indices = [
            index
            for index, version in enumerate(versions)
            if Batch.of(version).kind == BUILD
        ]
        return versions[build_indices[-1] :] if build_indices else []

    def visits(self, versions: Sequence[Version]) -> DataFrame:
        """Read the visits in the given versions. A visit has one row per ``batch`` that contained its events."""
        return self.read_writes(versions).withColumn("session_id", session_key())

    def visits_near(
        self, versions: Sequence[Version], new_visits: DataFrame, scratch: ScratchDir
    ) -> DataFrame:
        """Read the visits in ``versions`` that share a user group key with the already stored ``new_visits``."""
        # Stage the keys so that Spark knows their size and can broadcast a small set instead of shuffling the history.
        lookup_keys = scratch.stage(
            new_visits.select(_user_group_key(), "bucket").dropna().distinct()
        )
        buckets = ", ".join(
            str(row.bucket) for row in lookup_keys.select("bucket").distinct().collect()
        )
        candidates = self.visits(versions).filter(f"bucket IN ({buckets or 'NULL'})")
        return candidates.join(
            lookup_keys.select("household"),
            _user_group_key() == F.col("household"),
            "left_semi",
        )
