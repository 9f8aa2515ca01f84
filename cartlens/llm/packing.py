"""Pack documents into fixed-length training sequences, with a lower bound that certifies packing quality.

Pieces are distributed across partitions of bounded size, and each partition is bin-packed with best-fit
decreasing. Dual feasible functions give a lower bound on the number of sequences a partition needs.
Partitions that meet the bound are final. The others are first repacked locally, prioritising exactly
full sequences. Partitions that still have an optimality gap keep their full sequences, and the rest
are shuffled into new partitions and packed again.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.arrays import binary_array, group_indices, segment_ids, concat_ranges
from cartlens.llm.corpus import doc_id, unicode_text
from cartlens.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    repartition_evenly,
    split_text_batches,
)
from cartlens.llm.tokenizing import SLICE_BYTES, broadcast_vocabulary, worker_encoder
from cartlens.sources.files import ScratchDir

_PLACEMENT_SCHEMA = "row long, length long, part long, sequence_id long, offset long, fill long, gap long"
_THRESHOLDS = 256
_STAIRCASES = 20


class PackingResult(NamedTuple):
    """The result of :func:`pack_pieces`."""

    pieces: DataFrame
    """The input rows with their ``sequence_id`` and their ``offset`` in that sequence."""
    certificates: DataFrame
    """Counts of ``pieces``, ``tokens`` and ``sequences`` per ``part``, with the ``lower_bound`` on ``sequences``."""


def _tokenize_and_split(
    batches: Batches, vocabulary: Broadcast, capacity: int, end_id: int
) -> Batches:
    for batch in split_text_batches(batches, SLICE_BYTES):
        token_ids, offsets = worker_encoder(vocabulary.value).encode(
            batch["text"], end_id
        )
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_indices = segment_ids(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        bounds = np.append(
            0,
            offsets[doc_indices + 1]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": bounds[:-1] - offsets[doc_indices],
                "length": np.diff(bounds),
                "ids": binary_array(token_ids, bounds),
            }
        )


def tokenize_into_pieces(
    docs: DataFrame, capacity: int, end_id: int, vocabulary_path: str | None = None
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers). Only a document's first piece can be shorter than ``capacity``. A null or empty text
    encodes to just ``end_id``; duplicate rows and rows with a null id each get their own pieces.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    return map_batches(
        docs.select(doc_id(), unicode_text()),
        _tokenize_and_split,
        schema,
        vocabulary,
        capacity,
        end_id,
    )


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each piece in order to the fullest sequence it fits in, and return the sequence ids."""
    sequences_by_space: dict[int, list[int]] = defaultdict(list)
    space_mask, num_sequences, assignments = (
        0,
        0,
        [],
    )  # Mask bit r is set if a sequence has exactly r tokens free.
    for length in lengths.tolist():
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            sequence_id = sequences_by_space[free_space].pop()
            if not sequences_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequences_by_space[free_space - length].append(sequence_id)
        space_mask |= 1 << free_space - length
        assignments.append(sequence_id)
    return np.array(assignments, np.int64)


class _PiecePool:
    """Pool of unassigned pieces. Available lengths are tracked in a bitset and a reversed copy of it."""

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        self._capacity = capacity
        self._pieces = {
            length: indices[::-1].tolist() for length, indices in group_indices(lengths)
        }
        self._lengths = sum(1 << length for length in self._pieces)
        self._mirrored = sum(1 << capacity - length for length in self._pieces)

    def longest(self, free_space: int) -> int:
        """Return the largest available length that fits in ``free_space``, or 0 if none does."""
        fit_mask = self._lengths & (2 << max(free_space, 0)) - 1
        return max(fit_mask.bit_length() - 1, 0)

    def next_lengths(self, free_space: int) -> list[int]:
        """Return one or two lengths that fill ``free_space`` exactly, else one that ideally leaves space for two more.

        Prefers the most balanced pair, which saves short pieces for the smallest gaps.
        """
        if self._lengths >> free_space & 1:
            return [free_space]
        half = (
            free_space // 2
            if len(self._pieces.get(free_space // 2, ())) > 1
            else (free_space - 1) // 2
        )
        if (
            pair_mask := self._lengths
            & (self._mirrored >> self._capacity - free_space)
            & (2 << half) - 1
        ):
            shorter = pair_mask.bit_length() - 1
            return [free_space - shorter, shorter]
        min_length = (self._lengths & -self._lengths).bit_length() - 1
        length = self.longest(free_space - 2 * min_length) or self.longest(free_space)
        return [length] if length else []

    def take(self, length: int) -> int:
        """Remove the first piece of this length and return its index."""
        piece_index = self._pieces[length].pop()
        if not self._pieces[length]:
            self._lengths ^= 1 << length
            self._mirrored ^= 1 << self._capacity - length
        return piece_index


def pack_exact_fits_first(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Build exactly full sequences first, pack the rest with :func:`best_fit`, and return each piece's sequence id.

    Best fit considers one piece at a time, so it leaves unfillable gaps when short pieces are scarce.
    """
    pool = _PiecePool(lengths, capacity)
    assignments = np.full(len(lengths), -1)
    num_full = 0
    while first_length := pool.longest(capacity):
        piece_indices = [pool.take(first_length)]
        free_space = capacity - first_length
        while free_space and (next_lengths := pool.next_lengths(free_space)):
            piece_indices += map(pool.take, next_lengths)
            free_space -= sum(next_lengths)
        if not free_space:
            assignments[piece_indices], num_full = num_full, num_full + 1
    assignments[assignments < 0] = num_full + best_fit(
        lengths[assignments < 0], capacity
    )
    return assignments


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack ``lengths``.

    A dual feasible function maps lengths that fit in one sequence to values that also fit, so the mapped
    total gives a valid bound. Uses the function families of Martello and Toth, of Fekete and Schepers
    (composed with the former), and of Carlier, Clautiaux and Moukrim.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.union1d(
        [1], np.minimum(sizes, capacity + 1 - sizes).clip(1, max(capacity // 2, 1))
    )
    steps = np.arange(1, _STAIRCASES + 1)[:, None]

    def compute_bound(values: np.ndarray, bin_capacity: np.ndarray | int) -> int:
        return int(np.max(-(-(values @ counts) // bin_capacity)))

    best_bound = 0
    for threshold in thresholds[:: math.ceil(len(thresholds) / _THRESHOLDS)].tolist():
        rounded = np.where(
            sizes > capacity - threshold,
            capacity,
            np.where(sizes < threshold, 0, sizes),
        )
        quotient, remainder = np.divmod(rounded * (steps + 1), capacity)
        step_values = np.where(remainder == 0, rounded * steps, quotient * capacity)
        units = capacity // threshold
        unit_values = np.select(
            [2 * sizes > capacity, 2 * sizes == capacity],
            [2 * (units - (capacity - sizes) // threshold), units],
            2 * (sizes // threshold),
        )
        bounds = (
            compute_bound(rounded, capacity),
            compute_bound(step_values, steps[:, 0] * capacity),
            compute_bound(unit_values, 2 * units),
        )
        best_bound = max(best_bound, *bounds)
    return best_bound


def _pack_partition(part: int, batches: Batches, capacity: int) -> Batches:
    """Pack with best-fit decreasing, then try exact fits if above the bound. Never increases the sequence count."""
    pieces = pa.Table.from_batches(batches).sort_by(
        [("length", "descending"), ("row", "ascending")]
    )
    lengths = pieces["length"].to_numpy()
    previous_assignments = np.unique(
        pieces["sequence_id"].to_numpy(), return_inverse=True
    )[1]
    assignments = min(best_fit(lengths, capacity), previous_assignments, key=np.max)
    bound = lower_bound(lengths, capacity)
    if assignments.max() + 1 > bound:
        assignments = min(
            assignments, pack_exact_fits_first(lengths, capacity), key=np.max
        )
    sequence_lengths = np.bincount(assignments, lengths).astype(np.int64)
    gap = len(sequence_lengths) - bound

    sort_order = np.argsort(assignments, kind="stable")
    assignments = assignments[sort_order]
    lengths = lengths[sort_order]
    yield pa.record_batch(
        {
            "row": pieces["row"].to_numpy()[sort_order],
            "length": lengths,
            "part": np.full(len(sort_order), part),
            "sequence_id": assignments,
            "offset": np.cumsum(lengths)
            - lengths
            - (np.cumsum(sequence_lengths) - sequence_lengths)[assignments],
            "fill": sequence_lengths[assignments],
            "gap": np.full(len(sort_order), gap),
        }
    )


def _repartition_and_pack(
    pieces_df: DataFrame, first_part: int, num_partitions: int, capacity: int
) -> DataFrame:
    """Repartition by ``sequence_id`` and pack each new partition, numbering them from ``first_part``."""
    part = F.pmod(F.xxhash64("sequence_id"), F.lit(num_partitions)).alias("part")
    partitioned_df = repartition_evenly(
        pieces_df.select("row", "length", "sequence_id", part), "part", num_partitions
    )
    partition_id = F.col("part") + first_part
    return map_groups(
        partitioned_df, "part", _pack_partition, _PLACEMENT_SCHEMA, capacity
    ).withColumns(
        {
            "part": partition_id,
            "sequence_id": F.shiftleft(partition_id, 32) + F.col("sequence_id"),
        }
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    partition_pieces: int = 100_000,
    exchanges: int = 3,
) -> PackingResult:
    """Bin-pack the rows of ``pieces_df`` by ``length`` into as few sequences of ``capacity`` as can be found.

    Each task packs about ``partition_pieces`` rows using only their lengths. Exchange rounds never increase
    the sequence count; they stop when every partition meets its lower bound, when a round brings no
    improvement, or after ``exchanges`` rounds. Length ties are broken by input order, duplicate rows are
    each packed, and existing ``sequence_id`` or ``offset`` columns are replaced. Raises ``ValueError`` if
    a length is null or outside 1 to ``capacity``.
    """
    scratch = ScratchDir(pieces_df.sparkSession, "packing")
    indexed_df = pieces_df.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("row"),
        F.col("length").cast("long"),
        F.struct("*").alias("given"),
    )
    staged_df = scratch.stage(indexed_df)
    num_pieces, num_valid = staged_df.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length between 1 and {capacity}"
        )

    needs_repack = (F.col("gap") > 0) & (F.col("fill") < capacity)
    is_sequence_start = F.col("offset") == 0
    pending_df = staged_df.withColumn("sequence_id", F.col("row"))
    num_sequences = num_pieces
    first_part = 0
    final_dfs = []
    for remaining_rounds in range(exchanges, -1, -1):
        num_partitions = max(math.ceil(num_pieces / partition_pieces), 1)
        packed_df = scratch.stage(
            _repartition_and_pack(pending_df, first_part, num_partitions, capacity)
        )
        counts = packed_df.agg(
            *map(
                F.count_if,
                (is_sequence_start, needs_repack, needs_repack & is_sequence_start),
            )
        ).first()
        sequences_saved = num_sequences - counts[0]
        num_pieces = counts[1]
        num_sequences = counts[2]
        if not (remaining_rounds and num_pieces and sequences_saved):
            final_dfs.append(packed_df)
            break
        # Partitions with a gap retain only full sequences, which meet the lower bound, so reset the gap.
        final_dfs.append(packed_df.filter(~needs_repack).withColumn("gap", F.lit(0)))
        pending_df = packed_df.filter(needs_repack)
        first_part = first_part + num_partitions

    placements_df = reduce(DataFrame.unionByName, final_dfs)
    certificates_df = placements_df.groupBy("part").agg(
        F.count("*").alias("pieces"),
        F.sum("length").alias("tokens"),
        F.count_if(is_sequence_start).alias("sequences"),
        (F.count_if(is_sequence_start) - F.max("gap")).alias("lower_bound"),
    )
    return PackingResult(
        staged_df.join(placements_df, "row").select("given.*", "sequence_id", "offset"),
        certificates_df,
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and its pieces' ordered ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
