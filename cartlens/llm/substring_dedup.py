"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Texts and their anchors (:mod:`cartlens.llm.suffix_runs`) are written to shared storage in blocks.
2. A global count of anchor prefixes tells each block which of its suffixes may have duplicates.
3. Each block sorts those suffixes, resolves local duplicates, and emits the rest as front-coded
   runs. Even a passage found in a third of all documents is therefore shuffled once per block.
4. Each merge task owns a partition of the prefixes. It merges its runs with a loser tree, producing
   its part of the suffix array and the longest common prefix (LCP) lengths, which identify duplicates.
5. Each block removes the reported spans from its texts.

Full texts are never shuffled. Hashes only select and partition suffixes; equality is checked on bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm import suffix_runs
from cartlens.llm.array_files import Arrays, write_arrays
from cartlens.llm.arrays import (
    binary_array,
    group_indices,
    hash_spans,
    lengths_to_offsets,
    segment_ids,
    pack_columns,
    find_sorted_positions,
    hash_to_partition,
    text_bytes,
    unpack_columns,
)
from cartlens.llm.blocks import (
    BLOCK_MANIFEST_SCHEMA,
    MESSAGE_SCHEMA,
    BlockStore,
    choose_block_bytes,
    build_manifest_row,
    encode_doc_ids,
    enumerate_blocks,
    build_message_batch,
    decode_doc_ids,
)
from cartlens.llm.corpus import doc_id, text_hash, total_bytes, text_or_empty
from cartlens.llm.suffix_runs import FARTHEST, NEAREST, OFFSET, PLACE, Suffixes
from cartlens.llm.tasks import (
    Batches,
    column_values,
    map_batches,
    map_groups,
    repartition_evenly,
)
from cartlens.sources.files import ScratchDir, qualify_path

MAX_WINDOW = 1_000

_CODEC = "zstd"
_SUFFIXES_PER_BATCH = 50_000
_RUN_SCHEMA = "owner long, header binary, tails binary, contexts binary"


def _store_blocks(
    batches: Batches, folder: str, window: int, block_bytes: int, mergers: int
) -> Batches:
    """Write each block to ``folder`` and yield a manifest row with its counts per prefix key.

    A prefix key combines the merge partition id with 32 bits of the prefix hash.
    """
    for block, batch in enumerate_blocks(batches, block_bytes):
        rows = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([([], "count_all")])
        )
        data, offsets = text_bytes(rows["text"].combine_chunks())
        anchors = suffix_runs.find_anchors(data, offsets, window)
        hashes = hash_spans(
            data, anchors[0], np.full(anchors.shape[1], suffix_runs.core_length(window))
        )
        prefix_keys = hash_to_partition(hashes, mergers) << 32 | hashes.astype(
            np.uint32
        )
        arrays = {
            **encode_doc_ids(rows["doc_id"]),
            "text_hashes": rows["text_hash"].to_numpy(),
            "repeats": rows["count_all"].to_numpy(),
            "offsets": offsets,
            "text": pa.compress(data, _CODEC, asbytes=True),
            "anchors": pack_columns(*anchors, prefix_keys),
        }
        keys, counts = np.unique(prefix_keys, return_counts=True)
        messages = [
            (owner, block, pack_columns(keys[idx], counts[idx]))
            for owner, idx in group_indices(keys >> 32)
        ]
        yield build_manifest_row(
            messages, block=block, file=write_arrays(folder, "block", arrays)
        )


def _decompress_block_text(arrays: Arrays) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(arrays["text"], int(arrays["offsets"][-1]), _CODEC), np.uint8
    )


def _route_to_blocks(
    owner: int, block_ids: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    groups = group_indices(block_ids)
    return build_message_batch(
        (owner, block, pack_columns(*(column[idx] for column in columns)))
        for block, idx in groups
    )


def _classify_prefixes(owner: int, batches: Batches, hot_suffixes: int) -> Batches:
    """Send each block its prefix keys that occur more than once, flagging hot keys too frequent for one task."""
    block_ids, payloads = zip(*column_values(batches, "block", "parcel"))
    histograms = [unpack_columns([payload]) for payload in payloads]
    prefix_keys, counts = np.hstack(histograms)
    group_ids = np.unique(prefix_keys, return_inverse=True)[1]
    totals = np.bincount(group_ids, counts)[group_ids]
    source_blocks = np.repeat(
        block_ids, [histogram.shape[1] for histogram in histograms]
    )
    yield _route_to_blocks(
        owner,
        source_blocks[totals > 1],
        prefix_keys[totals > 1],
        totals[totals > 1] > hot_suffixes,
    )


def _merge_spans(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans without crossing the document boundaries in ``offsets``."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_new_span = np.append(
        True,
        (starts[1:] > max_stops[:-1])
        | (starts[1:] == max_stops[:-1]) & np.isin(starts[1:], offsets),
    )
    return (
        starts[is_new_span[: len(starts)]],
        max_stops[np.roll(is_new_span, -1)[: len(starts)]],
    )


def _unresolved_suffixes(
    suffixes: Suffixes, is_duplicate: np.ndarray, is_hot: bool, padded: np.ndarray
) -> Iterator[tuple[Suffixes, int]]:
    """Yield suffixes with windows not yet marked as duplicates, along with the prefix length to partition by.

    For hot prefixes, each such window becomes its own suffix and is partitioned by all of its bytes.
    """
    metadata = suffixes.facts
    window = suffixes.after.shape[1]
    distances = np.arange(len(is_duplicate))[:, None]
    is_unresolved = (
        (metadata[NEAREST] <= distances)
        & (distances <= metadata[FARTHEST])
        & ~is_duplicate
    )
    if not is_hot:
        yield suffixes.take(
            np.flatnonzero(is_unresolved.any(axis=0))
        ), suffix_runs.core_length(window)
        return
    unresolved = np.argwhere(is_unresolved)
    for start in range(0, len(unresolved), _SUFFIXES_PER_BATCH):
        shifts, rows = unresolved[start : start + _SUFFIXES_PER_BATCH].T
        shifted_metadata = metadata[:, rows]
        shifted_metadata[[PLACE, OFFSET]] -= shifts
        shifted_metadata[[NEAREST, FARTHEST]] = 0
        yield Suffixes.gather(padded, shifted_metadata, window), window


def _build_run_batch(rows: list[tuple]) -> pa.RecordBatch:
    row_type = pa.struct(
        {
            "owner": pa.int64(),
            **dict.fromkeys(("header", "tails", "contexts"), pa.binary()),
        }
    )
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _emit_runs(
    block: int, arrays: Arrays, census: list[bytes], window: int, mergers: int
) -> Batches:
    """Emit a block's sorted suffix runs. Rows with null ``tails`` carry duplicate spans resolved within the block."""
    data, (repeated_keys, is_hot) = _decompress_block_text(arrays), unpack_columns(
        census, 2
    )
    *anchors, prefix_keys = unpack_columns([arrays["anchors"]])
    offsets = arrays["offsets"]
    order = np.argsort(repeated_keys)
    key_idx = find_sorted_positions(repeated_keys[order], prefix_keys)
    anchors = np.array(anchors)[:, key_idx >= 0]
    is_hot = is_hot[order][key_idx[key_idx >= 0]]
    doc_idx = np.searchsorted(offsets, anchors[PLACE], side="right") - 1
    sort_keys = (
        arrays["doc_ids"][doc_idx],
        arrays["text_hashes"][doc_idx],
        anchors[PLACE] - offsets[doc_idx],
    )
    metadata = np.array([*anchors, np.full(len(doc_idx), block), *sort_keys])
    padded = np.pad(data, window)

    for hot in (False, True):
        selected = metadata[:, is_hot == hot]
        for batch_start in range(0, selected.shape[1], _SUFFIXES_PER_BATCH):
            suffixes = Suffixes.gather(
                padded,
                selected[:, batch_start : batch_start + _SUFFIXES_PER_BATCH],
                window,
            )
            lcps = suffix_runs.common_prefix_lengths(suffixes.after)
            is_duplicate = suffix_runs.find_duplicate_windows(
                lcps, suffixes.before, suffixes.facts, window
            )
            starts, stops = _merge_spans(
                *suffix_runs.covered_spans(is_duplicate, suffixes.facts, window)[1:],
                offsets,
            )
            yield _build_run_batch(
                [
                    (
                        block % mergers,
                        pack_columns(np.full(len(starts), block), starts, stops),
                        None,
                        None,
                    )
                ]
            )
            for unresolved, prefix_length in _unresolved_suffixes(
                suffixes, is_duplicate, hot, padded
            ):
                hashes = hash_spans(
                    data,
                    unresolved.facts[PLACE],
                    np.full(len(unresolved.after), prefix_length),
                )
                partitions = group_indices(hash_to_partition(hashes, mergers))
                yield _build_run_batch(
                    [
                        (owner, *unresolved.take(idx).front_coded())
                        for owner, idx in partitions
                    ]
                )


def _merge_runs(owner: int, batches: Batches, window: int) -> Batches:
    runs = []
    for header, tails, contexts in column_values(
        batches, "header", "tails", "contexts"
    ):
        if tails is None:
            yield _route_to_blocks(owner, *unpack_columns([header]))
        else:
            runs.append(suffix_runs.read_run(header, tails, contexts, window))
    if not runs:
        return
    streams, left_contexts, metadata = zip(*runs)
    next_rows = lengths_to_offsets(list(map(len, left_contexts))).tolist()
    runs, left_contexts, metadata = None, np.vstack(left_contexts), np.hstack(metadata)

    def build_span_batch(rows: list[int], lcps: list[int]) -> pa.RecordBatch:
        batch_metadata = metadata[:, rows]
        is_duplicate = suffix_runs.find_duplicate_windows(
            np.array(lcps), left_contexts[rows], batch_metadata, window
        )
        return _route_to_blocks(
            owner, *suffix_runs.covered_spans(is_duplicate, batch_metadata, window)
        )

    rows, lcps, prefix_length = [], [], suffix_runs.core_length(window)
    for run, lcp in suffix_runs.merge_runs(streams):
        if lcp < prefix_length and len(rows) >= _SUFFIXES_PER_BATCH:
            yield build_span_batch(rows, lcps)
            rows, lcps = [], []
        rows.append(next_rows[run])
        lcps.append(lcp)
        next_rows[run] += 1
    yield build_span_batch(rows, lcps)


def _remove_block_spans(_block: int, arrays: Arrays, reported: list[bytes]) -> Batches:
    data = _decompress_block_text(arrays)
    offsets = arrays["offsets"]
    starts, stops = _merge_spans(*unpack_columns(reported, 2), offsets)
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = offsets[segment_ids(np.diff(span_offsets))]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )

    bounds = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    texts = pa.record_batch(
        {
            "doc_id": decode_doc_ids(arrays),
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": binary_array(
                data[keep_mask],
                offsets - lengths_to_offsets(stops - starts)[span_offsets],
            ),
        }
    )
    yield texts.take(segment_ids(arrays["repeats"]))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 100,
    block_bytes: int | None = None,
    hot_suffixes: int = 100_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also occurs earlier in the corpus.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, ``stop``),
    the ``kept`` bytes, and those bytes decoded as ``text``. Characters split by a removal become
    replacement characters.

    Earlier means a smaller id, or a smaller offset in the same document. Substrings may overlap but
    never cross document boundaries. Null ids sort last, and texts with the same id are ordered by hash.
    Duplicate rows count as one document: they are not deduplicated against each other and get the same
    result. Null text is treated as empty, and text shorter than ``window`` is left unchanged.

    Each task holds about ``block_bytes`` of text, or a single longer text. Prefixes shared by more than
    ``hot_suffixes`` suffixes are spread across all merge tasks. Neither setting affects the result.
    """
    if not suffix_runs.MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(
            f"the window must have {suffix_runs.MIN_WINDOW} to {MAX_WINDOW} bytes"
        )
    texts = docs.select(
        doc_id(), text_hash(), text_or_empty().cast("binary").alias("text")
    )
    scratch = ScratchDir(docs.sparkSession, "substrings")
    corpus_bytes = total_bytes(docs)
    block_bytes = block_bytes or choose_block_bytes(corpus_bytes)
    folder = qualify_path(docs.sparkSession, scratch.new_folder())
    mergers = max(math.ceil(corpus_bytes / block_bytes), 1)
    manifest = map_batches(
        texts,
        _store_blocks,
        BLOCK_MANIFEST_SCHEMA,
        folder,
        window,
        block_bytes,
        mergers,
    )
    blocks = BlockStore(scratch.stage(manifest), folder)

    repeated_prefixes = map_groups(
        repartition_evenly(blocks.parcels(), "owner", mergers),
        "owner",
        _classify_prefixes,
        MESSAGE_SCHEMA,
        hot_suffixes,
    )
    runs = blocks.deliver(repeated_prefixes, _emit_runs, _RUN_SCHEMA, window, mergers)
    spans = map_groups(
        repartition_evenly(runs, "owner", mergers),
        "owner",
        _merge_runs,
        MESSAGE_SCHEMA,
        window,
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    return blocks.deliver(spans, _remove_block_spans, schema).withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )
