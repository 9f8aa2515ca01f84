"""Tests that sequence packing is valid and complete, and that its lower bounds hold."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlens.llm.packing import (
    assemble_sequences,
    best_fit,
    lower_bound,
    pack_pieces,
    tokenize_into_pieces,
    pack_exact_fits_first,
)
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
)


def compute_min_sequences(
    lengths: list[int], capacity: int, bin_loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = {
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
        for i, load in enumerate((*bin_loads, 0))
    }
    return min(
        compute_min_sequences(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def validate_sequences(pieces: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


@settings(deadline=None, max_examples=400)
@given(st.integers(1, 40), st.data())
def test_optimum_is_between_lower_bound_and_best_fit(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=7))
    sorted_lengths = np.sort(lengths)[::-1]
    sequence_ids = best_fit(sorted_lengths, capacity)
    assert np.bincount(sequence_ids, sorted_lengths).max() <= capacity
    assert (
        sum(lengths) / capacity
        <= lower_bound(sorted_lengths, capacity)
        <= compute_min_sequences(lengths, capacity)
    )
    assert compute_min_sequences(lengths, capacity) <= sequence_ids.max() + 1


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(100, 35), 100) == 50
    assert lower_bound(np.array([70] * 10 + [40] * 10), 100) == 15


def test_best_fit_selects_fullest_sequence():
    assert best_fit(np.array([7, 5, 4, 1]), 10).tolist() == [0, 1, 1, 1]


@settings(deadline=None, max_examples=400)
@given(st.integers(1, 60), st.data())
def test_exact_fit_packing_assigns_all_pieces_within_capacity(capacity, data):
    lengths = np.sort(
        data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=40))
    )[::-1]
    bin_loads = np.bincount(pack_exact_fits_first(lengths, capacity), lengths)
    assert 0 < bin_loads.min() <= bin_loads.max() <= capacity


def test_exact_fit_packing_finds_pairs_missed_by_best_fit():
    lengths = np.array([5, 4, 4, 3, 2, 2])
    assert best_fit(lengths, 10).max() + 1 == 3
    assert pack_exact_fits_first(lengths, 10).tolist() == [0, 1, 1, 0, 0, 1]


def test_corpus_with_few_short_pieces_reaches_lower_bound(spark):
    lengths = np.sort(
        np.random.default_rng(6).lognormal(6, 0.5, 5_000).clip(1, 2_048).astype(int)
    )[::-1]
    packing = pack_pieces(
        spark.createDataFrame(lengths[:, None].tolist(), "length long"), 2_048
    )
    sequences = validate_sequences(packing.pieces.collect(), 2_048)
    assert (
        len(sequences)
        == lower_bound(lengths, 2_048)
        < best_fit(lengths, 2_048).max() + 1
    )


def test_splits_packs_and_assembles_edge_case_rows(spark):
    rows, capacity = make_edge_case_rows(), 256
    expected = []
    for doc_id, text in rows:
        token_ids = [*encode_with_reference_tokenizer(text), 0]
        for piece_index, stop in enumerate(
            range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        ):
            start = max(stop - capacity, 0)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    np.array(token_ids[start:stop], "<u4").tobytes(),
                )
            )

    packed_df = pack_pieces(
        tokenize_into_pieces(create_documents_df(spark, rows), capacity, end_id=0),
        capacity,
    ).pieces
    pieces = packed_df.collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)
    expected_sequences = {
        sequence_id: b"".join(piece.ids for piece in sequence_pieces)
        for sequence_id, sequence_pieces in validate_sequences(pieces, capacity).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_exchanges_reduce_sequence_count_and_certificates_cover_all_sequences(spark):
    rng = random.Random(5)
    lengths = [rng.randint(15, 75) for _ in range(600)]
    pieces_df = spark.createDataFrame(
        [(length, "a", "b") for length in lengths],
        "length long, row string, offset string",
    )
    without_exchanges, with_exchanges = (
        pack_pieces(pieces_df, 100, partition_pieces=100, exchanges=rounds)
        for rounds in (0, 3)
    )

    packed_pieces = with_exchanges.pieces.collect()
    sequences = validate_sequences(packed_pieces, 100)
    assert to_multiset(
        (piece.length, piece.row) for piece in packed_pieces
    ) == to_multiset((length, "a") for length in lengths)
    assert len(sequences) < len(
        validate_sequences(without_exchanges.pieces.collect(), 100)
    )

    certificates = with_exchanges.certificates.collect()
    assert sum(certificate.sequences for certificate in certificates) == len(sequences)
    for certificate in certificates:
        partition_lengths = np.array(
            [
                piece.length
                for piece in packed_pieces
                if piece.sequence_id >> 32 == certificate.part
            ]
        )
        assert (
            certificate.lower_bound
            == lower_bound(partition_lengths, 100)
            <= certificate.sequences
        )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(create_documents_df(spark, []), 64, 0), 64
        ).pieces.collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.range(1).select(F.explode(F.lit([None, 0, 5, 65])).alias("length")),
            64,
        )
