"""File system access through Hadoop, so that every path may be local, HDFS or an object store."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
import warnings
from collections.abc import Sequence
from contextlib import closing
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from cartlens.session import is_local
from cartlens.sources.copying import copy_pairs

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_COPY_PAIR_SCHEMA = "source string, target string"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark readers and Hadoop globs match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a Hadoop glob pattern."""
    fs, path = _resolve(spark, f"{literal(folder)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, rewrite: bool = False
) -> None:
    """Write a small file. Fail if it already exists, unless ``rewrite`` is true."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, rewrite)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, returning empty bytes if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return b""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def copy_content(spark: SparkSession, source: str, target: str) -> None:
    """Copy the contents of ``source`` to ``target``, creating or overwriting it."""
    (source_fs, source_path), (target_fs, target_path) = _resolve(
        spark, source
    ), _resolve(spark, target)
    with closing(source_fs.open(source_path)) as input_stream, closing(
        target_fs.create(target_path)
    ) as output_stream:
        input_stream.transferTo(output_stream)


def copy_in_tasks(spark: SparkSession, pairs: Sequence[tuple[str, str]]) -> None:
    """Copy each source to its target using one Spark task per file. Target directories must exist.

    Some stores or credentials are available only through Hadoop, so failed copies fall back to
    :func:`copy_content` with a warning. With speculative execution enabled, all copies use the
    fallback, because a second task attempt could truncate a file that the first has completed.
    """
    if not pairs:
        return
    if spark.conf.get("spark.speculation", "false").lower() == "true":
        fallback_copies = [(*pair, "spark.speculation is on") for pair in pairs]
    else:
        paths = [[qualify_path(spark, path) for path in pair] for pair in pairs]
        paths_df = spark.createDataFrame(
            spark.sparkContext.parallelize(paths, len(paths)), _COPY_PAIR_SCHEMA
        )
        fallback_copies = paths_df.mapInArrow(
            copy_pairs, f"{_COPY_PAIR_SCHEMA}, error string"
        ).collect()
    for source, target, error in fallback_copies:
        warnings.warn(
            f"no task could write {target}, so it is copied through Hadoop: {error}",
            stacklevel=2,
        )
        copy_content(spark, source, target)


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist and return its path."""
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)
    return folder


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="cartlens-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


class ScratchDir:
    """A uniquely named scratch directory inside the shared directory.

    When used as a context manager, it is deleted on exit. Otherwise it is retained so that lazily
    evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._path = f"{shared_folder(spark)}/cartlens-{purpose}-{uuid.uuid4().hex}"
        self._numbers = count()

    def new_folder(self) -> str:
        """Return an unused path in the scratch directory."""
        return f"{self._path}/{next(self._numbers)}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and read it back. The result has no lineage and survives executor loss."""
        staging_dir = self.new_folder()
        df.write.parquet(staging_dir)
        return self._spark.read.schema(df.schema).parquet(literal(staging_dir))

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        fs, path = _resolve(self._spark, self._path)
        fs.delete(path, True)
