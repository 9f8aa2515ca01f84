"""Elias-Fano encoded sequences with vectorized lookups.

``n`` sorted values below ``u`` take about ``log2(u / n) + 2`` bits each: the low bits are bit-packed,
and value ``i`` sets bit ``i + high part`` of a bit vector. Cumulative popcounts per word of that
vector support select queries (finding the i-th one or zero) without decoding anything else.
"""

from __future__ import annotations

import numpy as np

from cartlens.llm.array_files import Arrays
from cartlens.llm.arrays import lengths_to_offsets, sliding_uint64_view

# Fields up to this width always fit in a single byte-aligned 64-bit word.
MAX_WIDTH = 56

# Select lookup table: entry 8 * byte + rank is the position of the set bit with that rank in the byte.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = (
    np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").astype(np.uint8).ravel()
)


def pack_fields(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits of each value contiguously into a byte array."""
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    return np.concatenate(
        [np.packbits(bits.ravel(), bitorder="little"), np.zeros(8, np.uint8)]
    )


def read_fields(packed: np.ndarray, width: int, positions: np.ndarray) -> np.ndarray:
    """Read the fields at ``positions`` from an array produced by :func:`pack_fields`."""
    bit_offsets = positions * width
    return (
        sliding_uint64_view(packed)[bit_offsets >> 3]
        >> (bit_offsets & 7).view(np.uint64)
    ) & np.uint64((1 << width) - 1)


def encode(
    sorted_values: np.ndarray, searchable: bool = False
) -> dict[str, np.ndarray]:
    """Encode fewer than a billion ascending, non-negative values as :class:`EliasFano` arrays; duplicates are allowed."""
    values = sorted_values.astype(np.uint64)
    count = len(values)
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), MAX_WIDTH)
    bits = np.zeros(((max_value >> width) + count + 64) // 64 * 64, bool)
    bits[(values >> np.uint64(width)).view(np.int64) + np.arange(count)] = True
    high = np.packbits(bits, bitorder="little").view("<u8")
    arrays = {
        "shape": np.array([count, width, max_value], "<u8"),
        "low": pack_fields(values, width),
        "high": high,
        "ones": lengths_to_offsets(np.bitwise_count(high)).astype("<u4"),
    }
    if searchable:
        arrays["zeros"] = lengths_to_offsets(np.bitwise_count(~high)).astype("<u4")
    return arrays


class EliasFano:
    """A read-only view of an encoded sequence. Each query reads only the bytes it needs."""

    def __init__(self, arrays: Arrays) -> None:
        self._arrays = arrays
        self._count, self._width, self._largest = arrays["shape"].tolist()

    def __len__(self) -> int:
        return self._count

    def _select(self, kind: str, ranks: np.ndarray) -> np.ndarray:
        """Return the bit vector positions of the ``ones`` or ``zeros`` with the given ranks."""
        cumulative_counts = self._arrays[kind]
        word_idx = (
            np.searchsorted(
                cumulative_counts, ranks.astype(cumulative_counts.dtype), side="right"
            )
            - 1
        )
        word = (
            self._arrays["high"][word_idx]
            if kind == "ones"
            else ~self._arrays["high"][word_idx]
        )
        local_rank = (ranks - cumulative_counts[word_idx]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count(word.astype(half_dtype))
            is_upper = (local_rank >= lower_popcount).view(np.uint8)
            shift = is_upper * np.uint8(np.iinfo(half_dtype).bits)
            word = (word >> shift).astype(half_dtype)
            local_rank -= lower_popcount * is_upper
            bit_offset += shift
        return (word_idx << 6) + (
            bit_offset
            + _SELECT_IN_BYTE.take((word.astype(np.uint16) << 3) + local_rank)
        )

    def _low(self, positions: np.ndarray) -> np.ndarray:
        return read_fields(self._arrays["low"], self._width, positions).view(np.int64)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``. Values of 2**63 or more wrap around to negative numbers."""
        return (self._select("ones", positions) - positions) << self._width | self._low(
            positions
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and whether it is an exact match."""
        clamped = np.minimum(targets, self._largest)
        high = clamped >> self._width
        low = clamped & ((1 << self._width) - 1)
        start = np.where(
            high > 0, self._select("zeros", np.maximum(high - 1, 0)) - high + 1, 0
        )
        stop = self._select("zeros", high) - high
        is_match = np.zeros(len(targets), bool)
        # All remaining values share the target's high bits, so the binary search compares only low bits.
        active = np.flatnonzero(start < stop)
        while len(active):
            left = start[active]
            right = stop[active]
            target_low = low[active]
            mid = (left + right) >> 1
            mid_low = self._low(mid)
            is_below = mid_low < target_low
            start[active] = left = np.where(is_below, mid + 1, left)
            stop[active] = right = np.where(is_below, right, mid)
            is_match[active[mid_low == target_low]] = True
            active = active[left < right]
        in_range = targets <= self._largest
        return np.where(in_range, start, self._count), is_match & in_range
