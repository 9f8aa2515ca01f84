"""Tests for SimHash fingerprints against a reference, and for the grid join against an all-pairs comparison."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from cartlens.llm import simhash
from cartlens.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    grid_masks,
    link_fingerprints,
)
from cartlens.sources.files import ScratchDir
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    words,
)


def compute_reference_fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_brute_force(fingerprints: set[int], max_distance: int) -> list[set[int]]:
    clusters, unvisited = [], set(fingerprints)
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbours = {
                candidate
                for candidate in unvisited
                if (member ^ candidate).bit_count() <= max_distance
            }
            cluster += neighbours
            unvisited -= neighbours
        clusters.append(set(cluster))
    return clusters


def create_fingerprint_df(spark, fingerprints):
    return spark.createDataFrame(
        pa.table({"bits": np.array(list(fingerprints), np.uint64).view(np.int64)})
    )


def test_deduplicates_edge_case_rows_and_near_duplicates(spark):
    base_words = words(random.Random(2), 900)
    edited_rows = [
        (100 + i, " ".join([*base_words[:i], "changed", *base_words[i + 1 :]]))
        for i in range(0, 900, 150)
    ]
    rows = [
        *make_edge_case_rows(40_000),
        *edited_rows,
        (30, "One Two"),
        (31, "one\n two"),
        (32, "a b c d e"),
    ]
    fingerprints = [compute_reference_fingerprint(text) for _doc_id, text in rows]
    representatives = {}
    for cluster in cluster_brute_force(set(fingerprints), 4):
        doc_ids = [
            doc_id
            for (doc_id, _text), fingerprint in zip(rows, fingerprints)
            if fingerprint in cluster and doc_id is not None
        ]
        representatives |= dict.fromkeys(
            cluster, (min(doc_ids, default=None), min(cluster))
        )

    docs_df = create_documents_df(spark, rows)
    actual_df = find_near_duplicates(docs_df).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, f"{fingerprint:016x}", representatives[fingerprint][0])
        for (doc_id, _text), fingerprint in zip(rows, fingerprints)
    )
    assert len(set(representatives.values())) < len(representatives)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        representative[:1] for representative in set(representatives.values())
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("max_distance", "tile_points"), [(4, 1_024), (4, 20), (3, 2), (7, 1_024)]
)
def test_connected_components_match_brute_force(spark, max_distance, tile_points):
    rng = random.Random(max_distance)

    def flip_random_bits(fingerprint: int, distance: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), distance))

    centre = rng.getrandbits(64)
    fingerprints = {
        0,
        2**64 - 1,
        *(flip_random_bits(centre, rng.randint(1, 6)) for _ in range(500)),
    }
    for _ in range(300):
        fingerprints.add(fingerprint := rng.getrandbits(64))
        fingerprints.update(
            fingerprint := flip_random_bits(
                fingerprint, max_distance + rng.randint(0, 1)
            )
            for _ in range(3)
        )

    clusters = defaultdict(set)
    with ScratchDir(spark, "test") as scratch:
        for row in link_fingerprints(
            create_fingerprint_df(spark, fingerprints),
            max_distance,
            scratch,
            tile_points,
        ).collect():
            clusters[row.component].add(int(row.node, 16))
    expected = [
        cluster
        for cluster in cluster_brute_force(fingerprints, max_distance)
        if len(cluster) > 1
    ]
    assert sorted(map(sorted, clusters.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("points", [10, 10**5, 10**7, 10**11])
def test_any_four_segments_are_excluded_by_at_least_one_grid_mask(points):
    changed_bits = np.array(
        [
            sum(3 << 2 * segment for segment in segments)
            for segments in combinations(range(32), 4)
        ],
        np.uint64,
    )
    masks = np.array(grid_masks(points, 4)).view(np.uint64)
    assert (changed_bits[:, None] & masks == 0).any(axis=1).all()


def test_points_encode_segment_bit_counts(spark):
    fingerprints = [random.Random(seed).getrandbits(64) for seed in range(50)]
    for fingerprint, point in (
        create_fingerprint_df(spark, fingerprints)
        .select("bits", simhash.segment_counts(F.col("bits")))
        .collect()
    ):
        assert all(
            point >> shift & 3 == (1 << (fingerprint >> shift & 3).bit_count()) - 1
            for shift in range(0, 64, 2)
        )


@pytest.mark.parametrize(
    ("strays", "most_rows"), [(0, 0), (10, 3_200), (3_000, 50_000)]
)
def test_skewed_cell_produces_bounded_tiles_and_fewer_rows_when_mostly_connected(
    spark, strays, most_rows
):
    members_df = spark.range(3_000).selectExpr(
        "7 AS cell", "id AS bits", f"least(id, {strays}) AS component"
    )
    with ScratchDir(spark, "test") as scratch:
        tile_sizes = to_multiset(
            simhash._remaining_tiles(members_df, 400, scratch).select("tile")
        ).values()
    assert max(tile_sizes, default=0) < 500
    assert sum(tile_sizes) <= most_rows
