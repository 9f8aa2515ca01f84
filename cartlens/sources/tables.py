"""Versioned tables that support reads during a write and safe retries after an interrupted write.

Every write is a regular Spark write to a new directory, ``<table>/<number>_<label>``. It is committed
once Spark's ``_SUCCESS`` marker appears, so readers never see partial writes. Nothing is
overwritten or deleted: newer versions supersede older ones. The label identifies the run or batch
that produced a version, which lets a restarted job skip completed work.

Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.session import unless_configured
from cartlens.sources.files import exists, glob, literal, read_bytes, write_bytes

SHARD = "shard"
DEFAULT_LABEL = "write"

_VERSION_DIGITS = 9
_VERSION_GLOB = "[0-9]" * _VERSION_DIGITS

# Once a task has this many open files, it falls back to sorting its remaining rows.
_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_WRITERS = "64"
# Parquet's default per-file buffer limits. These buffers are outside Spark-managed memory and cannot spill.
_PARQUET_BUFFER_SIZES = {
    "parquet.block.size": 128 * 2**20,
    "parquet.page.size": 2**20,
    "parquet.dictionary.page.size": 2**20,
    "parquet.page.row.count.limit": 20_000,
}


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
        raise ValueError(
            f"label {label!r} may hold only letters, digits, '_', '.' and '-'"
        )
    return label


class Version(NamedTuple):
    """A table version, created by a single write."""

    number: int
    label: str
    folder: str

    @classmethod
    def at(cls, path: str) -> Version:
        """Parse a version from its directory path."""
        number, label = path.rsplit("/", 1)[1].split("_", 1)
        return cls(int(number), label, path)


class Table:
    """Base class that lists, writes and loads versions. Subclasses define which versions make up the table."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = glob(self.spark, self.path, f"{_VERSION_GLOB}_*/_SUCCESS")
        return [Version.at(marker.rsplit("/", 1)[0]) for marker in markers]

    def holds(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return bool(
            glob(
                self.spark,
                self.path,
                f"{_VERSION_GLOB}_{_validate_label(label)}/_SUCCESS",
            )
        )

    def current_label(self) -> str | None:
        """Return the label of the latest committed version, if any."""
        return next((version.label for version in self._newest_first()), None)

    def claim(self, job: str) -> None:
        """Register a job, including its parameters, as the table's owner and reject later claims by other jobs."""
        owner_path = f"{self.path}/_job"
        if not (owner := read_bytes(self.spark, owner_path).decode()):
            write_bytes(self.spark, owner_path, job.encode(), rewrite=True)
        elif owner != job:
            raise ValueError(
                f"{self.path} belongs to '{owner}' and cannot be resumed as '{job}'"
            )

    def _started(self) -> list[Version]:
        return list(map(Version.at, glob(self.spark, self.path, f"{_VERSION_GLOB}_*")))

    def _is_finished(self, version: Version) -> bool:
        return exists(self.spark, f"{version.folder}/_SUCCESS")

    def _newest_first(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first, checking each ``_SUCCESS`` marker lazily."""
        return filter(self._is_finished, reversed(self._started()))

    def _next_number(self) -> int:
        return max((version.number for version in self._started()), default=0) + 1

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format("parquet")
        return writer.partitionBy(SHARD) if SHARD in df.columns else writer

    def _write(self, df: DataFrame, label: str) -> None:
        version_dir = f"{self.path}/{self._next_number():0{_VERSION_DIGITS}d}_{_validate_label(label)}"
        self._writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).save(version_dir)

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if paths:
            return self.spark.read.load(
                list(map(literal, paths)), "parquet", self.schema
            )
        return self.spark.range(0).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema]
        )

    def _shard_folders(
        self, shards: Collection[str] | None = None
    ) -> list[tuple[str, str]]:
        """Return (name, directory) pairs for the requested shards in all committed versions, oldest version first."""
        committed_dirs = {version.folder for version in self.versions()}
        matches = []
        for shard_dir in glob(self.spark, self.path, f"{_VERSION_GLOB}_*/{SHARD}=*"):
            version_dir, shard = shard_dir.rsplit(f"/{SHARD}=", 1)
            if version_dir in committed_dirs and (shards is None or shard in shards):
                matches.append((shard, shard_dir))
        return matches


class SnapshotTable(Table):
    """A table that is fully replaced by each write."""

    def replace(self, df: DataFrame, label: str = DEFAULT_LABEL) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, label)

    def current_folder(self) -> str:
        """Return the directory of the latest committed version, for tools that read the files directly."""
        for version in self._newest_first():
            return version.folder
        raise FileNotFoundError(f"no finished write under {self.path}")

    def superseded_folders(self) -> list[str]:
        """List version directories, committed or not, that new readers will not open, for a retention job to expire."""
        current_dir = self.current_folder()
        return [
            version.folder
            for version in self._started()
            if version.folder < current_dir
        ]

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._load([self.current_folder()])

    def read_or_empty(self) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if no version has been committed."""
        return self._load(
            [version.folder for version in islice(self._newest_first(), 1)]
        )


class ShardedTable(Table):
    """A table with dynamic partition overwrite semantics: a write replaces only the shards present in its data."""

    def replace_shards(
        self,
        df: DataFrame,
        label: str = DEFAULT_LABEL,
        shards_per_task: int | None = None,
    ) -> None:
        """Write ``df`` partitioned by its ``shard`` column.

        If ``shards_per_task`` (the maximum number of shards in any task) is known and small, each task writes to
        one open file per shard, avoiding both a shuffle and a sort. The buffer budget of a single file is split
        across those files. With more shards per task this would produce many small files, so the data is
        otherwise rebalanced by shard first, which also splits large shards across multiple tasks.
        """
        if shards_per_task and shards_per_task < int(
            self.spark.conf.get(_MAX_WRITERS_KEY, _MAX_WRITERS)
        ):
            buffer_conf = {
                key: str(limit // shards_per_task)
                for key, limit in _PARQUET_BUFFER_SIZES.items()
            }
            with unless_configured(
                self.spark, {_MAX_WRITERS_KEY: _MAX_WRITERS, **buffer_conf}
            ):
                self._write(df, label)
        else:
            self._write(df.hint("rebalance", SHARD), label)

    def current_folders(self, shards: Collection[str] | None = None) -> list[str]:
        """Return the latest directory of each requested shard that exists (all shards by default)."""
        return list(dict(self._shard_folders(shards)).values())

    def superseded_folders(self) -> list[str]:
        """List shard directories that new readers will not open, for a retention job to expire."""
        shard_dirs = self._shard_folders()
        latest_by_shard = dict(shard_dirs)
        return [
            shard_dir
            for shard, shard_dir in shard_dirs
            if shard_dir != latest_by_shard[shard]
        ]

    def read(self, shards: Collection[str] | None = None) -> DataFrame:
        """Read the requested shards without listing or opening files in other shards."""
        return self._load(self.current_folders(shards))


class AppendTable(Table):
    """An append-only table, partitioned by ``shard`` if that column is present."""

    def append(self, df: DataFrame, label: str = DEFAULT_LABEL) -> None:
        """Append ``df`` to the table."""
        self._write(df, label)

    def read_writes(self, versions: Sequence[Version]) -> DataFrame:
        """Read the rows appended by the given versions of an unsharded table."""
        return self._load([version.folder for version in versions])

    def shards(self) -> set[str]:
        """Return the names of all non-empty shards."""
        return {shard for shard, _shard_dir in self._shard_folders()}

    def read_shards(self, shards: Collection[str] | None = None) -> DataFrame:
        """Read the requested shards (all shards by default)."""
        return self._load(
            [shard_dir for _shard, shard_dir in self._shard_folders(shards)]
        )


class UpsertTable(Table):
    """A keyed merge-on-read table. Writes store only changed rows, and reads return the latest row per key.

    A read loads the latest full snapshot and all later deltas. Every 8th write compacts the table into a snapshot;
    if it fails, the next write does. A snapshot is marked after it commits and is treated as a delta until then.
    """

    _FAN_IN = 8

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        super().__init__(
            spark, path, StructType(list(schema)).add("write_number", "long")
        )
        self._keys = list(keys)
        self._columns = schema.fieldNames()

    def _live(self) -> list[Version]:
        """Return the committed versions back to and including the latest snapshot, newest first."""
        active_versions: list[Version] = []
        for version in self._newest_first():
            active_versions.append(version)
            if exists(self.spark, f"{version.folder}/_SNAPSHOT"):
                break
        return active_versions

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self._keys)
            .agg(F.max_by(F.struct("*"), "write_number").alias("row"))
            .select("row.*")
        )

    def upsert(self, changes: DataFrame, label: str = DEFAULT_LABEL) -> None:
        """Insert or update the rows in ``changes``, which must have at most one row per key."""
        version_number = self._next_number()
        versioned_df = changes.select(
            *self._columns, F.lit(version_number).cast("long").alias("write_number")
        )
        active_dirs = [version.folder for version in self._live()]
        if version_number % self._FAN_IN and len(active_dirs) < self._FAN_IN:
            self._write(versioned_df, label)
        else:
            self._write(
                self._newest(versioned_df.union(self._load(active_dirs))), label
            )
            write_bytes(
                self.spark, f"{next(self._newest_first()).folder}/_SNAPSHOT", b""
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(
            self._load([version.folder for version in self._live()])
        ).drop("write_number")

    def superseded_folders(self) -> list[str]:
        """List version directories that new readers will not open, for a retention job to expire."""
        active_versions = self._live()
        return [
            version.folder
            for version in self._started()
            if active_versions
            and version < active_versions[0]
            and version not in active_versions
        ]
