"""NumPy helpers for ragged arrays: runs of equal values, ranges and Arrow string buffers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_CODEC = pa.Codec("zstd")
_MIN_ROWS_TO_COMPRESS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with its indices in ascending order. Labels must be non-negative."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(labels[order]).tolist()
    for start, stop in zip(bounds, bounds[1:]):
        yield int(labels[order[start]]), order[start:stop]


def find_sorted_positions(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == targets, indices, -1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an Arrow string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _validity, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def translate_bytes(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(lookup_table), np.uint8)


def sliding_uint64_view(padded_bytes: np.ndarray) -> np.ndarray:
    """Return a sliding view of little-endian 64-bit words, one starting at each byte except the last seven."""
    return np.ndarray(len(padded_bytes) - 7, "<u8", padded_bytes, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every input bit affects every output bit."""
    hashes = values.view(np.uint64) * _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    return hashes


def hash_to_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign each 64-bit hash to one of ``num_partitions`` equal-width, ascending hash ranges."""
    return (
        (hashes >> np.uint64(32)) * np.uint64(num_partitions) >> np.uint64(32)
    ).view(np.int64)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    words = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    hashes = mix64(words[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) >> 3
        span_ids = np.repeat(long_spans, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_words = (
            words[starts[span_ids] + byte_offsets]
            & _BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(tail_words) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(tail_counts)[:-1],
        )
    return mix64(hashes)


def pack_columns(*columns: np.ndarray) -> bytes:
    """Serialize equal-length integer columns into one binary payload for a shuffle or a file.

    Each column is split into byte planes, omitting high-order planes that are all zero. Entropy
    varies widely between planes, so each is compressed separately. The first column is
    delta-encoded if it is sorted in ascending order.
    """
    columns = [np.ascontiguousarray(column).astype("<u8") for column in columns]
    is_sorted = bool(np.all(columns[0][1:] >= columns[0][:-1]))
    if is_sorted:
        columns[0] = np.diff(columns[0], prepend=np.uint64(0))
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    planes = [
        column.view(np.uint8)[byte::8].copy()
        for column, width in zip(columns, widths)
        for byte in range(width)
    ]
    if len(columns[0]) >= _MIN_ROWS_TO_COMPRESS:
        planes = [min(plane, _CODEC.compress(plane), key=len) for plane in planes]
    header = np.array(
        [len(columns[0]), len(columns), is_sorted, *widths, *map(len, planes)], "<u4"
    )
    return b"".join([header, *planes])


def unpack_columns(
    payloads: Sequence[bytes | np.ndarray], default_num_columns: int = 0
) -> np.ndarray:
    """Deserialize and concatenate :func:`pack_columns` payloads into an int64 matrix with one row per column."""
    headers = [np.frombuffer(payload, "<u4", 3).tolist() for payload in payloads]
    row_offsets = lengths_to_offsets([header[0] for header in headers])
    matrix = np.zeros(
        (headers[0][1] if headers else default_num_columns, row_offsets[-1]), "<i8"
    )
    for payload, (num_rows, num_columns, is_sorted), row_offset in zip(
        payloads, headers, row_offsets
    ):
        columns, widths = (
            matrix[:, row_offset : row_offset + num_rows],
            np.frombuffer(payload, "<u4", num_columns, 12).tolist(),
        )
        planes = [
            column.view(np.uint8)[byte::8]
            for column, width in zip(columns, widths)
            for byte in range(width)
        ]
        byte_offset = 4 * (3 + num_columns + len(planes))
        for plane, size in zip(
            planes,
            np.frombuffer(payload, "<u4", len(planes), 12 + 4 * num_columns).tolist(),
        ):
            encoded = memoryview(payload)[byte_offset : byte_offset + size]
            byte_offset = byte_offset + size
            plane[:] = np.frombuffer(
                encoded if size == num_rows else _CODEC.decompress(encoded, num_rows),
                np.uint8,
            )
        if is_sorted:
            np.cumsum(columns[0], out=columns[0])
    return matrix
