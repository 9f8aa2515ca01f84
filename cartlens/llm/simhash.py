"""SimHash near-duplicate detection using a grid join on per-segment bit counts.

Each fingerprint is split into 32 segments, whose popcounts form the coordinates of a point.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. Points within distance ``r`` differ
in at most ``r`` coordinates. With the coordinates split into ``g`` groups, they therefore share a
unit cell in one of the grids that omit ``r`` groups. Only points in the same cell are compared:
first by the lower bound, then by exact Hamming distance.

Near duplicates of one text concentrate in a few hot cells, where an all-pairs comparison would be
quadratic. A hot cell is first split into blocks that are processed independently, which connects
most of its points. Only points outside its largest component are then compared with all the others.
This preserves the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartlens.llm.corpus import doc_id, select_documents, text_hash, text_or_empty
from cartlens.llm.tasks import Batches, map_batches
from cartlens.operators.components import connected_components
from cartlens.sources.files import ScratchDir

HASH_SEED = 42

_SEGMENTS = 32
_LOW_BIT_OF_EACH_SEGMENT = 0x5555555555555555
# Probability that two random 2-bit segments have the same popcount.
_EQUAL_COUNT_PROBABILITY = 3 / 8
_TARGET_POINTS_PER_CELL = 32
_MAX_KEPT_GROUPS = 6
_SHINGLES_PER_BATCH = 1 << 15
_POINTS_PER_BATCH = 100_000
_LINKS_PER_BATCH = 500_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash, the bitwise majority of its word-shingle hashes. Return 0 if it has no words."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big")


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        fingerprints = np.array(
            [fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
            np.uint64,
        )
        yield batch.drop_columns("text").append_column(
            "bits", pa.array(fingerprints.view(np.int64))
        )


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit fingerprint (``bits``) for each row."""
    texts = docs.select(
        doc_id(), text_hash(), text_or_empty().cast("binary").alias("text")
    )
    return map_batches(
        texts,
        _fingerprint_batches,
        "doc_id long, text_hash long, bits long",
        shingle_words,
    )


def segment_counts(bits: Column) -> Column:
    """Encode each segment's popcount in unary, so that Manhattan distance is the popcount of an XOR."""
    low, high = (
        part.bitwiseAND(_LOW_BIT_OF_EACH_SEGMENT)
        for part in (bits, F.shiftrightunsigned(bits, 1))
    )
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return a bitmask selecting the coordinates of each grid.

    Larger inputs use more and finer grids, without affecting which fingerprints match.
    """
    n_selected = 1
    while n_selected < _MAX_KEPT_GROUPS:
        if (
            n_points
            * _EQUAL_COUNT_PROBABILITY
            ** (_SEGMENTS * n_selected / (n_selected + max_distance))
            <= _TARGET_POINTS_PER_CELL
        ):
            break
        n_selected += 1
    groups = np.array_split(
        3 << 2 * np.arange(_SEGMENTS, dtype=np.int64), n_selected + max_distance
    )
    return [
        int(np.bitwise_or.reduce(np.concatenate(selected)))
        for selected in combinations(groups, n_selected)
    ]


def _remaining_tiles(
    members: DataFrame, tile_points: int, scratch: ScratchDir
) -> DataFrame:
    """Build tiles covering all pairs of points in a cell, except pairs within its largest ``component``.

    Outliers (points outside that component) are assigned to the cell's first blocks. Each tile pairs
    an outlier block with any block of the same cell.
    """
    component_sizes = members.groupBy("cell", "component").count()
    cell_stats = component_sizes.groupBy("cell").agg(
        F.max_by("component", "count").alias("largest"),
        F.ceil(2 * (F.sum("count") - F.max("count")) / tile_points).alias(
            "stray_blocks"
        ),
        F.ceil(2 * F.max("count") / tile_points).alias("main_blocks"),
    )
    n_outlier_blocks = F.col("stray_blocks")
    is_outlier = F.col("component") != F.col("largest")
    salt = F.xxhash64("bits")
    block = F.when(is_outlier, F.pmod(salt, n_outlier_blocks)).otherwise(
        n_outlier_blocks + F.pmod(salt, "main_blocks")
    )
    n_replicas = F.when(is_outlier, n_outlier_blocks + F.col("main_blocks")).otherwise(
        n_outlier_blocks
    )
    return (
        members.join(scratch.stage(cell_stats.filter(n_outlier_blocks > 0)), "cell")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .select(
            F.xxhash64(
                "cell", F.least(block, "other"), F.greatest(block, "other")
            ).alias("tile"),
            "bits",
        )
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by tile (the first column) so that no tile is split across batches."""
    buffer = np.zeros((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= _POINTS_PER_BATCH:
            complete_tiles, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
            )
            yield complete_tiles
    yield buffer


def _union_components(roots: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Union the components joined by ``edges`` and return the smallest node in each node's component."""
    endpoints = roots[np.hstack(edges)] if edges else np.zeros((2, 0), np.int64)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        endpoints = roots[endpoints]
    return roots


def _link_tiles(batches: Batches, max_distance: int) -> Batches:
    """Emit a spanning forest of the matches within each batch of tiles, with at most one edge per fingerprint."""
    for rows in _rebatch_by_tile(batches):
        tiles, points, bits = rows.astype(np.uint64)
        nodes, node_ids = np.unique(rows[2], return_inverse=True)
        roots = np.arange(len(nodes))
        edges = []
        n_pending = 0
        remaining_in_tile = (
            np.searchsorted(rows[0], rows[0], side="right") - np.arange(len(tiles)) - 1
        )
        left = np.flatnonzero(remaining_in_tile)
        offset = 1
        while len(left):
            matches = left[
                np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
            ]
            matches = matches[
                np.bitwise_count(bits[matches] ^ bits[matches + offset]) <= max_distance
            ]
            edges.append(np.stack([node_ids[matches], node_ids[matches + offset]]))
            if (n_pending := n_pending + len(matches)) > _LINKS_PER_BATCH:
                roots = _union_components(roots, edges)
                edges = []
                n_pending = 0
            left = left[remaining_in_tile[left] > offset]
            offset = offset + 1
        root_nodes = nodes[_union_components(roots, edges)]
        yield pa.record_batch(
            {"a": root_nodes[root_nodes != nodes], "b": nodes[root_nodes != nodes]}
        )


def _to_hex(column_name: str) -> Column:
    return F.lower(F.lpad(F.hex(column_name), 16, "0"))


def _find_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    point = segment_counts(F.col("bits")).alias("point")
    points = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .select("tile", point, "bits")
    )
    edges = map_batches(points, _link_tiles, "a long, b long", max_distance)
    return edges.distinct().select(_to_hex("a").alias("a"), _to_hex("b").alias("b"))


def _with_component(fingerprints: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``component`` column, treating unlabelled fingerprints as singleton components."""
    labelled = fingerprints.withColumn("node", _to_hex("bits")).join(
        labels, "node", "left"
    )
    return labelled.select(
        *fingerprints.columns, F.coalesce("component", "node").alias("component")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchDir,
    tile_points: int = 1_024,
) -> DataFrame:
    """Return the ``component`` of each fingerprint that has a match, keyed by its hex string ``node``.

    The ``bits`` values in ``fingerprints`` must be distinct.
    """
    masks = F.array(
        *[
            F.lit(mask).cast("long")
            for mask in grid_masks(fingerprints.count(), max_distance)
        ]
    )
    cell = F.xxhash64("mask", segment_counts(F.col("bits")).bitwiseAND(F.col("mask")))

    def assign_cells(points: DataFrame) -> DataFrame:
        return points.withColumn("mask", F.explode(masks)).withColumn("cell", cell)

    hot_counts = (
        assign_cells(fingerprints)
        .groupBy("cell")
        .count()
        .filter(F.col("count") > tile_points)
    )
    hot_cells = scratch.stage(
        hot_counts.select("cell", F.ceil(F.col("count") / tile_points).alias("blocks"))
    )
    tile = F.xxhash64("cell", F.pmod(F.xxhash64("cell", "bits"), "blocks")).alias(
        "tile"
    )
    edges = _find_edges(
        assign_cells(fingerprints).join(hot_cells, "cell", "left").select(tile, "bits"),
        max_distance,
    )
    labels = scratch.stage(connected_components(edges, scratch))
    if hot_cells.isEmpty():
        return labels

    members = (
        assign_cells(_with_component(fingerprints, labels))
        .join(hot_cells, "cell")
        .select("cell", "bits", "component")
    )
    extra_edges = _find_edges(
        _remaining_tiles(scratch.stage(members), tile_points, scratch), max_distance
    )
    known_edges = labels.filter(F.col("node") != F.col("component"))
    return scratch.stage(connected_components(extra_edges.union(known_edges), scratch))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_hash`` for each row.

    Text is lowercased (A to Z only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and null or blank text has fingerprint zero.
    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest id in the connected component, and that document is marked ``kept``; ``text_hash``
    breaks ties between texts with the same id. Null ids sort last, and duplicate rows get the same
    result. Fingerprints are deduplicated before the grid join.
    """
    scratch = ScratchDir(docs.sparkSession, "simhash")
    doc_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
    fingerprints = scratch.stage(compute_fingerprints(docs, shingle_words))
    distinct = scratch.stage(
        fingerprints.groupBy("bits").agg(F.min(doc_key).alias("first"))
    )
    labelled = scratch.stage(
        _with_component(distinct, link_fingerprints(distinct, max_distance, scratch))
    )
    # Stage this so that both sides of the joins are plain shuffles and skewed partitions can be split.
    representatives = scratch.stage(
        labelled.groupBy("component").agg(F.min("first").alias("leader"))
    )
    return fingerprints.join(
        labelled.join(representatives, "component"), "bits"
    ).select(
        "doc_id",
        _to_hex("bits").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
        (doc_key == F.col("leader")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate group."""
    return select_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance).filter("kept")
    )
