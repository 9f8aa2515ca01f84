"""Front coding, loser-tree merging and duplicate detection for sorted suffix runs.

Only suffixes that start at an *anchor* are sorted. A window's anchor is its minimizer: the position
whose next eight bytes have the smallest hash. Equal windows therefore have their anchors at the same
relative offset, and dozens of neighbouring windows share one anchor. Two windows are equal if and
only if their suffixes match up to the window end and their left contexts match back to its start.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from cartlens.llm.arrays import (
    pack_columns,
    concat_ranges,
    mix64,
    is_run_start,
    unpack_columns,
    sliding_uint64_view,
)

MIN_WINDOW = 8

# Row indices of the anchor metadata array: position in the block, minimum and maximum distance back to
# the start of a window using the anchor, block id, and the three sort keys that define corpus order.
PLACE, NEAREST, FARTHEST, BLOCK, DOC_ID, TEXT_HASH, OFFSET = range(7)

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
_EXHAUSTED = (-1, b"")


def core_length(window: int) -> int:
    """Return the minimum number of bytes from a window's anchor to its end."""
    return max(window // 3, MIN_WINDOW)


def find_anchors(data: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Return ``PLACE``, ``NEAREST`` and ``FARTHEST`` for each anchor in the texts delimited by ``offsets``."""
    n_candidates = window - core_length(window) + 1
    n_windows = len(data) - window + 1
    is_valid_start = np.ones(len(data), bool)
    tail_lengths = np.minimum(np.diff(offsets), window - 1)
    is_valid_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False

    changes = [np.zeros((2, 0), np.int64)]
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        count = min(_WINDOWS_PER_BATCH, n_windows - start)
        minima = (
            mix64(sliding_uint64_view(data)[start : start + count + n_candidates - 1])
            & ~_POSITION_MASK
        )
        minima |= np.arange(len(minima), dtype=np.uint64)
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        anchors = np.where(
            is_valid_start[start : start + count],
            (minima & _POSITION_MASK).view(np.int64) + start,
            -1,
        )
        change_idx = np.flatnonzero(is_run_start(anchors))
        changes.append(np.array([change_idx + start, anchors[change_idx]]))

    first_window, anchors = np.hstack(changes)
    first_window = first_window[is_run_start(anchors)]
    anchors = anchors[is_run_start(anchors)]
    last_window = np.append(first_window, n_windows)[1:] - 1
    return np.array([anchors, anchors - last_window, anchors - first_window])[
        :, anchors >= 0
    ]


def _argsort_byte_rows(rows: np.ndarray) -> np.ndarray:
    return np.argsort(
        np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable"
    )


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length between each row and the previous one."""
    is_mismatch = np.ones((len(rows), rows.shape[1] + 1), bool)
    is_mismatch[1:, :-1] = rows[1:] != rows[:-1]
    return is_mismatch.argmax(axis=1)


def _before(limits: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=np.int16) < limits.astype(np.int16)[:, None]


class Suffixes(NamedTuple):
    """Anchor suffixes (``after``), reversed left contexts (``before``) and metadata (``facts``).

    Bytes outside an anchor's windows are zeroed.
    """

    after: np.ndarray
    before: np.ndarray
    facts: np.ndarray

    @classmethod
    def gather(cls, padded: np.ndarray, metadata: np.ndarray, window: int) -> Suffixes:
        """Extract and sort a block's anchor suffixes. ``padded`` needs ``window`` bytes of padding at both ends."""
        positions, nearest, farthest = metadata[[PLACE, NEAREST, FARTHEST]]
        width = window - core_length(window) + 1
        after = sliding_window_view(padded, window)[positions + window] * _before(
            window - nearest, window
        )
        before = sliding_window_view(padded, width)[
            positions + window - width, ::-1
        ] * _before(farthest, width)
        return cls(after, before, metadata).take(_argsort_byte_rows(after))

    def take(self, indices: np.ndarray) -> Suffixes:
        """Return the suffixes at ``indices``."""
        return Suffixes(
            self.after[indices], self.before[indices], self.facts[:, indices]
        )

    def front_coded(self) -> tuple[bytes, bytes, bytes]:
        """Serialize a sorted run for shuffling, omitting the prefix each suffix shares with the previous one."""
        window = self.after.shape[1]
        lcps = common_prefix_lengths(self.after)
        tails = self.after[
            _before(window - self.facts[NEAREST], window) & ~_before(lcps, window)
        ]
        contexts = self.before[_before(self.facts[FARTHEST], self.before.shape[1])]
        return pack_columns(lcps, *self.facts), tails.tobytes(), contexts.tobytes()


def read_run(
    header: bytes, tails: bytes, contexts: bytes, window: int
) -> tuple[Iterator[tuple[int, bytes]], np.ndarray, np.ndarray]:
    """Decode a front-coded run into an iterator of (LCP length, suffix) pairs, left contexts and anchor metadata."""
    (lcps,), metadata = np.vsplit(unpack_columns([header]), [1])
    context_mask = _before(metadata[FARTHEST], window - core_length(window) + 1)
    before = np.zeros(context_mask.shape, np.uint8)
    before[context_mask] = np.frombuffer(contexts, np.uint8)

    def decode_suffixes() -> Iterator[tuple[int, bytes]]:
        suffix, start = b"", 0
        for lcp, stop in zip(
            lcps.tolist(),
            np.cumsum((window - metadata[NEAREST] - lcps).clip(0)).tolist(),
        ):
            suffix = (suffix[:lcp] + tails[start:stop]).ljust(window, b"\0")
            start = stop
            yield lcp, suffix

    return decode_suffixes(), before, metadata


def _compare_from(first: bytes, second: bytes, known: int) -> tuple[bool, int]:
    """Return whether ``first <= second`` and their LCP length, skipping a common prefix of ``known`` bytes."""
    a = int.from_bytes(first[known:], "big")
    b = int.from_bytes(second[known:], "big")
    return a <= b, len(first) - ((a ^ b).bit_length() + 7) // 8


def merge_runs(
    runs: Sequence[Iterator[tuple[int, bytes]]],
) -> Iterator[tuple[int, int]]:
    """Merge sorted runs of equal-length strings, yielding each string's run index and LCP with the previous string.

    Uses an LCP-aware loser tree (Bingmann, Eberle and Sanders, 2017), where each node stores the loser
    of its match and the loser's LCP with the winner. Along a new string's path to the root, all LCPs
    are relative to the last emitted string. The string with the longer LCP is the smaller one, so
    bytes are compared only on a tie, and only past the common prefix.
    """
    n_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(run, _EXHAUSTED) for run in runs] + [_EXHAUSTED] * (
        n_leaves - len(runs)
    )
    strings = [string for _lcp, string in heads]
    losers = [-1] * n_leaves
    loser_lcps = [0] * n_leaves

    def sift_up(run: int, lcp: int) -> tuple[int, int]:
        node = (n_leaves + run) >> 1
        while node:
            stored_run = losers[node]
            stored_lcp = loser_lcps[node]
            if stored_run < 0:
                # During initialization, store the first run to reach an empty node and stop.
                losers[node], loser_lcps[node] = run, lcp
                break
            if lcp < stored_lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    stored_run,
                    stored_lcp,
                )
            elif lcp == stored_lcp >= 0:
                is_winner, loser_lcps[node] = _compare_from(
                    strings[run], strings[stored_run], lcp
                )
                if not is_winner:
                    losers[node], run = run, stored_run
            node >>= 1
        return run, lcp

    winner, lcp = [sift_up(run, head[0]) for run, head in enumerate(heads)][-1]
    while lcp >= 0:
        yield winner, lcp
        lcp, strings[winner] = next(runs[winner], _EXHAUSTED)
        winner, lcp = sift_up(winner, lcp)


def find_duplicate_windows(
    suffix_lcps: np.ndarray, before: np.ndarray, metadata: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows that also occur earlier in the corpus.

    The mask is indexed by the distance from window start to anchor, then by sorted suffix.
    """
    n_suffixes = len(before)
    context_order = _argsort_byte_rows(before)
    corpus_order = np.lexsort(metadata[[OFFSET, TEXT_HASH, DOC_ID]])
    context_lcps = common_prefix_lengths(before[context_order])
    context_rank = np.argsort(context_order)
    corpus_rank = np.empty(n_suffixes, np.int64)
    corpus_rank[corpus_order] = np.cumsum(
        is_run_start(*metadata[DOC_ID:, corpus_order])
    )

    is_duplicate = np.zeros((before.shape[1], n_suffixes), bool)
    for distance, row in enumerate(is_duplicate):
        active_idx = np.flatnonzero(
            (metadata[NEAREST] <= distance) & (distance <= metadata[FARTHEST])
        )
        suffix_groups = np.cumsum(suffix_lcps < window - distance)[active_idx]
        context_groups = np.cumsum(context_lcps < distance)[context_rank[active_idx]]
        group_ids, group_keys = pd.factorize(
            suffix_groups * (n_suffixes + 1) + context_groups
        )
        min_rank = np.full(len(group_keys), n_suffixes)
        np.minimum.at(min_rank, group_ids, corpus_rank[active_idx])
        row[active_idx] = corpus_rank[active_idx] > min_rank[group_ids]
    return is_duplicate


def covered_spans(
    is_duplicate: np.ndarray, metadata: np.ndarray, window: int
) -> np.ndarray:
    """Return the block, start and end of the span covered by each anchor's duplicate windows.

    The windows all contain the anchor, so their union is contiguous.
    """
    has_duplicate = is_duplicate.any(axis=0)
    nearest = is_duplicate.argmax(axis=0)
    farthest = len(is_duplicate) - 1 - is_duplicate[::-1].argmax(axis=0)
    return np.array(
        [
            metadata[BLOCK],
            metadata[PLACE] - farthest,
            metadata[PLACE] - nearest + window,
        ]
    )[:, has_duplicate]
