"""Tests for substring deduplication against a brute-force reference that stores every window."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from cartlens.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def deduplicate_brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def sort_key(document: tuple) -> tuple:
        doc_id, data = document
        return (
            doc_id is None,
            doc_id or 0,
            (xxhash.xxh64_intdigest(data, 42) + 2**63) % 2**64,
        )

    documents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen, results = set(), {}
    for doc_id, data in sorted(set(documents), key=sort_key):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results[doc_id, data] = (
            doc_id,
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return [results[document] for document in documents]


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **settings: int
) -> None:
    actual = remove_repeated_passages(
        create_documents_df(spark, rows), window, **settings
    ).collect()
    expected = deduplicate_brute_force(rows, window)
    assert to_multiset(
        (*row[:2], tuple(map(tuple, row.spans)), row.kept) for row in actual
    ) == to_multiset(expected)


def generate_overlapping_texts(window: int) -> list[tuple]:
    """Generate texts from roughly window-sized substrings of a few sources, including periodic ones."""
    rng = random.Random(window)
    sources = [
        generate_text(rng, 150),
        generate_text(rng, 150, "ze"),
        "".join(rng.choices("a\0", k=900)),
        "ab" * 450,
        "\0" * 900,
    ]

    def sample_substring() -> str:
        start = rng.randrange(500)
        return rng.choice(sources)[
            start : start + rng.choice([window - 1, window, window + 1, 3 * window])
        ]

    doc_ids = rng.sample(range(-500, 500), 150)
    return [
        (
            doc_id,
            "".join(
                sample_substring() + generate_text(rng, rng.randint(0, 4))
                for _ in range(doc_id % 5)
            ),
        )
        for doc_id in doc_ids
    ]


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    assert_matches_brute_force(
        spark, [*rows, (10, rows[-1][1][100_000:100_300] + rows[7][1])], 100
    )


@pytest.mark.parametrize(
    ("window", "settings"),
    [
        (100, {}),
        (100, {"block_bytes": 9_000}),
        (100, {"block_bytes": 9_000, "hot_suffixes": 8}),
        (8, {"block_bytes": 2_000}),
        (21, {"block_bytes": 3_000, "hot_suffixes": 3}),
    ],
)
def test_overlapping_and_periodic_passages(spark, window, settings):
    assert_matches_brute_force(
        spark, generate_overlapping_texts(window), window, **settings
    )


def test_long_runs_of_one_character(spark):
    assert_matches_brute_force(
        spark, [(2, "a" * 130_000), (1, "a" * 99), (3, "a" * 100)], 100
    )


def test_matches_do_not_span_documents_and_remaining_bytes_are_decoded(spark):
    rows = [
        (1, "abcdef"),
        (2, "ghijkl"),
        (3, "abcdefghijkl"),
        (4, "01234567é"),
        (5, "-01234567è"),
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows, partitions=1), window=8
    ).select("doc_id", "text")
    assert to_multiset(result_df) == to_multiset([*rows[:4], (5, "-\ufffd")])


def test_accepts_empty_input_and_rejects_too_short_window(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="window"):
        remove_repeated_passages(create_documents_df(spark, []), window=3)
