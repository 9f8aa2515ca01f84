"""Tests for the array data structures used by the operators."""

from __future__ import annotations

from bisect import bisect_left
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm import elias_fano, suffix_runs
from cartlens.llm.array_files import load_arrays, write_arrays
from cartlens.llm.arrays import pack_columns, unpack_columns
from cartlens.llm.elias_fano import EliasFano
from cartlens.llm.words import whitespace_words, normalized_words

sorted_int_lists = st.sampled_from([3, 300, 2**40, 2**62]).flatmap(
    lambda max_value: st.lists(st.integers(0, max_value)).map(sorted)
)


@settings(deadline=None)
@given(sorted_int_lists, st.lists(st.integers(0, 400)))
def test_elias_fano_access_and_search_match_sorted_list(values, extra_targets):
    sequence = EliasFano(elias_fano.encode(np.array(values, np.int64), searchable=True))
    assert sequence.at(np.arange(len(values))).tolist() == values

    targets = [*extra_targets, *values, *(value + 1 for value in values)]
    positions, is_equal = sequence.successor(np.array(targets, np.int64))
    assert positions.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]


def test_elias_fano_size_is_near_theoretical_minimum():
    values = np.random.default_rng(0).integers(1, 2_000, 50_000).cumsum()
    bits_per_value = (
        8
        * sum(array.nbytes for array in elias_fano.encode(values).values())
        / len(values)
    )
    assert bits_per_value < np.log2(values[-1] / len(values)) + 3.5


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300))),
        min_size=1,
    )
)
def test_unpack_columns_concatenates_packed_batches(batches):
    packed = [
        pack_columns(*np.array(rows, np.int64).reshape(-1, 2).T) for rows in batches
    ]
    assert list(zip(*unpack_columns(packed).tolist())) == [
        row for rows in batches for row in rows
    ]


def test_array_files_round_trip_with_unique_file_names(tmp_path):
    arrays = {
        "odd": np.arange(3, dtype=np.uint8),
        "none": np.zeros(0),
        "wide": np.array([-1, 2**62]),
    }
    output_dir = f"file:{tmp_path}/a folder"
    first_name, second_name = (
        write_arrays(output_dir, "part", arrays) for _ in range(2)
    )
    assert first_name != second_name
    np.testing.assert_equal(load_arrays(f"{output_dir}/{first_name}"), arrays)

    (tmp_path / "other").write_bytes(b"not an array file")
    with pytest.raises(ValueError, match="not an array file"):
        load_arrays(str(tmp_path / "other"))


@settings(deadline=None)
@given(
    st.lists(
        st.text("abAÉé\x00\x1c\u00a0 \t\n\v\f\r", max_size=60)
        | st.text("ab", min_size=15, max_size=26)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [text.encode().lower().split() for text in texts]
    hashes, offsets = whitespace_words(pa.array(texts, pa.string()))
    all_words = [word for words in expected for word in words]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_words, hashes.tolist())))
        == len(set(all_words))
        == len(set(hashes.tolist()))
    )


def test_normalized_words_ignore_case_and_punctuation():
    hashes, offsets = normalized_words(
        pa.array(["«Él» said: “it’s—fine”!", "él said it s fine"])
    )
    assert offsets.tolist() == [0, 5, 10]
    assert hashes[:5].tolist() == hashes[5:].tolist()


def _with_common_prefix_lengths(strings: list[bytes]) -> list[tuple[int, bytes]]:
    return [
        (len(commonprefix(pair)), pair[1]) for pair in zip([b"", *strings], strings)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab", min_size=6, max_size=6).map(str.encode)).map(sorted),
        min_size=1,
        max_size=9,
    )
)
def test_loser_tree_merges_runs_and_returns_common_prefix_lengths(runs):
    run_iterators = list(map(iter, runs))
    merged = suffix_runs.merge_runs(
        [iter(_with_common_prefix_lengths(run)) for run in runs]
    )
    assert [
        (lcp, next(run_iterators[run])) for run, lcp in merged
    ] == _with_common_prefix_lengths(sorted(sum(runs, [])))


def test_loser_tree_compares_each_common_prefix_byte_once(monkeypatch):
    original_compare = suffix_runs._compare_from
    matched_byte_counts = []

    def counting_compare(first, second, known_lcp):
        wins, lcp = original_compare(first, second, known_lcp)
        matched_byte_counts.append(lcp - known_lcp)
        return wins, lcp

    monkeypatch.setattr(suffix_runs, "_compare_from", counting_compare)
    runs = [
        _with_common_prefix_lengths(
            [b"x" * 90 + b"%05d" % number for number in range(start, 4_000, 8)]
        )
        for start in range(8)
    ]
    merged = list(suffix_runs.merge_runs(list(map(iter, runs))))
    input_lcp_total = sum(lcp for run in runs for lcp, _string in run)
    assert (
        sum(matched_byte_counts) == sum(lcp for _run, lcp in merged) - input_lcp_total
    )
