"""Mart storage: Parquet for jobs and reports, CSV for BI tools."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from cartlens.periods import DateRange
from cartlens.sources.files import (
    ScratchDir,
    copy_in_tasks,
    exists,
    glob,
    literal,
    read_bytes,
    write_bytes,
)
from cartlens.sources.history import VisitHistory
from cartlens.sources.schemas import MARTS, REVENUE_ACCUMULATOR, MartSchema
from cartlens.sources.tables import DEFAULT_LABEL, SnapshotTable

LEDGER = "revenue_ledger"

_TABLES = {**MARTS, LEDGER: REVENUE_ACCUMULATOR}
# Escape quotes by doubling rather than with backslashes, and disable trimming, so that any string round-trips.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PART_FILE_GLOB = "part-[0-9][0-9][0-9][0-9][0-9].csv"


class MartStore:
    """Storage for marts under one root directory. Each is a Parquet table that is fully replaced on write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def history(self) -> VisitHistory:
        """The visit history that the marts were computed from."""
        return VisitHistory(self.spark, f"{self.root}/visits")

    def table(self, name: str) -> SnapshotTable:
        """Return the snapshot table for a mart."""
        return SnapshotTable(self.spark, f"{self.root}/{name}", _TABLES[name].schema)

    def write(self, name: str, df: DataFrame, label: str = DEFAULT_LABEL) -> None:
        """Create or fully replace a mart."""
        self.table(name).replace(df.select(*_TABLES[name].columns), label)

    def read(self, name: str, periods: DateRange | None = None) -> DataFrame:
        """Read a mart's current rows with its declared schema, optionally filtered by period start date."""
        df = self.table(name).read()
        return df.filter(periods.contains(MARTS[name].period)) if periods else df


class CsvExport:
    """One mart as the files ``part-00000.csv``, ``part-00001.csv``, ... of a folder that never moves.

    Any tool that reads all the CSV files of the folder gets the latest export, in period order. A
    new export is prepared elsewhere and then written into the same files; those that it does not
    need keep only their header. No file is removed. ``_export.json`` marks the folder as an export,
    and its ``label`` is null while the files are changing. Null is an empty cell, and the empty
    string is ``""``.
    """

    def __init__(self, spark: SparkSession, path: str, mart: MartSchema) -> None:
        self._spark = spark
        self._mart = mart
        self._marker = f"{path}/_export.json"
        self.path = path

    def current_label(self) -> str | None:
        """Return the export's label, or None if there is no complete export."""
        return json.loads(read_bytes(self._spark, self._marker) or "{}").get("label")

    def _mark(self, label: str | None) -> None:
        write_bytes(
            self._spark,
            self._marker,
            json.dumps({"label": label}).encode(),
            rewrite=True,
        )

    def replace(self, df: DataFrame, label: str = DEFAULT_LABEL) -> None:
        """Overwrite the export with ``df``. Sorting by the full grain lets a large period span multiple files."""
        existing_files = glob(self._spark, self.path, _PART_FILE_GLOB)
        if glob(self._spark, self.path, "*") and not exists(self._spark, self._marker):
            raise FileExistsError(f"{self.path} holds files that are not an export")
        with ScratchDir(self._spark, "export") as scratch:
            staging_dir = scratch.new_folder()
            df.orderBy(*self._mart.grain).write.csv(
                staging_dir, **_CSV_OPTIONS, nullValue="", emptyValue='""'
            )
            self._mark(None)
            staged_files = glob(self._spark, staging_dir, "*.csv")
            targets = [
                f"{self.path}/part-{index:05d}.csv"
                for index in range(max(len(staged_files), len(existing_files)))
            ]
            copy_in_tasks(self._spark, list(zip(staged_files, targets)))
            for target in targets[len(staged_files) :]:
                write_bytes(
                    self._spark,
                    target,
                    f"{','.join(self._mart.columns)}\n".encode(),
                    rewrite=True,
                )
        self._mark(label)

    def read(self) -> DataFrame:
        """Read the export using the mart's schema."""
        if self.current_label() is None:
            raise FileNotFoundError(f"no finished export under {self.path}")
        # Spark reads both empty fields and fields equal to nullValue as null. Set nullValue to a
        # sentinel that is absent from the data so that quoted empty strings are preserved.
        read_options = {
            "nullValue": uuid.uuid4().hex,
            "multiLine": True,
            "enforceSchema": False,
            "mode": "FAILFAST",
        }
        return self._spark.read.csv(
            f"{literal(self.path)}/{_PART_FILE_GLOB}",
            self._mart.schema,
            **_CSV_OPTIONS,
            **read_options,
        )


class CsvMartStore(MartStore):
    """Storage for marts as CSV files with headers, one directory per mart. Round trips are lossless."""

    def table(self, name: str) -> CsvExport:
        """Return the CSV export for a mart."""
        return CsvExport(self.spark, f"{self.root}/{name}", MARTS[name])
