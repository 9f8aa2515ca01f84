"""Memory-mappable files of named arrays, written by tasks to shared storage.

A file consists of the 8 magic bytes ``CLARRAY1``, the header length as a little-endian 64-bit integer,
a JSON header, and the array data. The header maps each name to a NumPy dtype, an element count and an
offset from the end of the header. All sections and arrays are 8-byte aligned.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs

Arrays = Mapping[str, np.ndarray]

_MAGIC = b"CLARRAY1"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and a path within it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def write_arrays(
    folder: str, file_prefix: str, arrays: Mapping[str, np.ndarray | bytes]
) -> str:
    """Write the arrays to a new file in ``folder`` and return the file name.

    Each call generates a unique name, so task attempts never collide. Callers record the names
    in a manifest table that Spark commits; orphan files are never read.
    """
    arrays = {
        name: np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        for name, data in arrays.items()
    }
    index, offset = {}, 0
    for name, array in arrays.items():
        index[name] = (array.dtype.str, array.size, offset)
        offset += array.nbytes + -array.nbytes % 8
    header = json.dumps(index).encode()
    header += b" " * (-len(header) % 8)

    file_system, path = _resolve_filesystem(folder)
    file_name = f"{file_prefix}-{uuid.uuid4().hex}.bin"
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{file_name}") as stream:
        stream.write(_MAGIC + len(header).to_bytes(8, "little") + header)
        for array in arrays.values():
            stream.write(pa.py_buffer(np.ascontiguousarray(array)))
            stream.write(bytes(-array.nbytes % 8))
    return file_name


def load_arrays(path: str) -> dict[str, np.ndarray]:
    """Load the arrays in a file. Locally mounted files are memory-mapped; remote files are read in full."""
    file_system, fs_path = _resolve_filesystem(path)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(fs_path) if is_local else file_system.open_input_file(fs_path)
    ) as stream:
        buffer = stream.read_buffer()
    if buffer[:8].to_pybytes() != _MAGIC:
        raise ValueError(f"{path} is not an array file")
    data_start = 16 + int.from_bytes(buffer[8:16].to_pybytes(), "little")
    index = json.loads(buffer[16:data_start].to_pybytes())
    return {
        name: np.frombuffer(buffer, dtype, count, data_start + offset)
        for name, (dtype, count, offset) in index.items()
    }


def add_prefix(prefix: str, arrays: Arrays) -> dict[str, np.ndarray]:
    """Prefix array names so multiple data structures can share a file."""
    return {f"{prefix}.{name}": array for name, array in arrays.items()}


def extract_by_prefix(prefix: str, arrays: Arrays) -> dict[str, np.ndarray]:
    """Select the arrays under ``prefix`` and strip it from their names. Inverse of :func:`add_prefix`."""
    return {
        name[len(prefix) + 1 :]: array
        for name, array in arrays.items()
        if name.startswith(f"{prefix}.")
    }
