"""Copy files inside Spark tasks using PyArrow filesystems.

This module is pickled by value and sent to the executors, so it must not import the rest of the package.
"""

from __future__ import annotations

import re
import shutil
import sys
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHECKSUM_BYTES = 512


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    # Hadoop does not percent-encode paths, so only the scheme and authority can be parsed as a URI.
    root_uri, subpath = re.fullmatch(
        r"([^:]+:(?://[^/]*)?)(.*)", path, re.DOTALL
    ).groups()
    filesystem, base_path = fs.FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", root_uri) + "/"
    )
    return filesystem, base_path.rstrip("/") + subpath


def _refresh_checksums(path: Path) -> None:
    """Regenerate a local file's ``.crc`` sidecar, if present, since Hadoop fails reads on a checksum mismatch."""
    crc_path = path.with_name(f".{path.name}.crc")
    if crc_path.exists():
        with path.open("rb") as data_file, crc_path.open("wb") as crc_file:
            crc_file.write(b"crc\0" + _CHECKSUM_BYTES.to_bytes(4, "big"))
            while chunk := data_file.read(_CHECKSUM_BYTES):
                crc_file.write(zlib.crc32(chunk).to_bytes(4, "big"))


def _copy(source: str, target: str) -> None:
    (source_fs, source_path), (target_fs, target_path) = _resolve_filesystem(
        source
    ), _resolve_filesystem(target)
    with source_fs.open_input_stream(source_path, compression=None) as input_stream:
        with target_fs.open_output_stream(
            target_path, compression=None
        ) as output_stream:
            shutil.copyfileobj(input_stream, output_stream, 1 << 20)
    if isinstance(target_fs, fs.LocalFileSystem):
        _refresh_checksums(Path(target_path))


def copy_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each fully qualified ``source`` to its ``target``, yielding failed pairs with their ``error``."""
    for batch in batches:
        for pair in batch.to_pylist():
            try:
                _copy(**pair)
            except (OSError, pa.ArrowException) as error:
                yield pa.RecordBatch.from_pylist([{**pair, "error": str(error)}])
