"""Tests for encoding, prefix tables and token files, using the tokenizer library as the reference."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm.token_counts import (
    PrefixCounter,
    count_prefix_tokens,
    longest_prefix,
    tokens_in_prefix,
    truncate_texts,
)
from cartlens.llm.token_files import (
    TokenShard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from cartlens.llm.tokenizing import Encoder
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    get_vocabulary_path,
)

# Fragments that exercise boundary cases in the tokenizer's split pattern.
TEXT_FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\v",
        "\x1c",
        "\x00",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u200b",
    ],
    *[
        "'",
        "'re",
        "re",
        "ll",
        "ve",
        "s",
        "a",
        "A",
        "the",
        "é",
        "à",
        "中文",
        "😀",
        "1",
        "23",
        ".",
        ",",
        "!!",
        "-",
    ],
    *["<|endoftext|>", "<|", "|>"],
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=10).map("".join)
    | st.text(max_size=10),
    min_size=1,
)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Path(get_vocabulary_path()).read_bytes())


@pytest.fixture(scope="module")
def counter() -> PrefixCounter:
    return PrefixCounter(Path(get_vocabulary_path()).read_bytes())


def prefix_counts(text: str) -> list[int]:
    return [
        len(encode_with_reference_tokenizer(text[:length]))
        for length in range(len(text) + 1)
    ]


@settings(deadline=None, max_examples=300)
@given(edge_case_texts)
def test_chunked_encoding_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        [*encode_with_reference_tokenizer(text), 7] for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(edge_case_texts)
def test_prefix_token_counts_match_reference_tokenizer(counter, texts):
    assert [table.tolist() for table in counter.tables(pa.array(texts))] == list(
        map(prefix_counts, texts)
    )


def test_long_runs_of_one_character(counter):
    texts = ["a" * 300, "-" * 300, " " * 200 + "x", "\n" * 201 + "x"]
    assert [table.tolist() for table in counter.tables(pa.array(texts))] == list(
        map(prefix_counts, texts)
    )


def test_non_byte_level_tokenizer_supports_encoding_but_not_prefix_tables():
    file_name = "word_bpe_49k.json"
    text = "Hello,  World!\nAgain"
    vocabulary = Path(get_vocabulary_path(file_name)).read_bytes()
    assert Encoder(vocabulary).encode(pa.array([text]), 1)[0].tolist() == [
        *encode_with_reference_tokenizer(text, file_name),
        1,
    ]
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(vocabulary)


def test_counts_tokens_in_edge_case_rows(spark):
    rows = make_edge_case_rows()
    counts_df = count_prefix_tokens(
        create_documents_df(spark, rows), with_table=False
    ).drop("chars_within")
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len((text or "").encode()), len(encode_with_reference_tokenizer(text)))
        for doc_id, text in rows
    )
    assert count_prefix_tokens(create_documents_df(spark, [])).collect() == []


def test_stored_prefix_table_supports_truncation_and_budget_queries(spark, tmp_path):
    text = "Unbelievably, the internationalization wasn't finished."
    budgets = [0, 1, 3, 6, 99]
    expected_counts = prefix_counts(text)
    expected_lengths = [
        max(length for length, count in enumerate(expected_counts) if count <= budget)
        for budget in budgets
    ]
    assert expected_counts != sorted(expected_counts)

    count_prefix_tokens(create_documents_df(spark, [(1, text)]), budgets).write.parquet(
        str(tmp_path / "tables")
    )
    stored_df = spark.read.parquet(str(tmp_path / "tables"))
    assert (
        stored_df.first().chars_within
        == list(stored_df.select(*map(longest_prefix, budgets)).first())
        == expected_lengths
    )
    assert list(stored_df.select(*map(tokens_in_prefix, (0, 25, 999))).first()) == [
        0,
        expected_counts[25],
        expected_counts[-1],
    ]


@pytest.mark.parametrize("budget", [0, 9])
def test_truncates_edge_case_rows_to_longest_prefix_within_budget(spark, budget):
    def truncate_to_budget(text: str) -> str:
        return text[
            : max(
                length
                for length, count in enumerate(prefix_counts(text))
                if count <= budget
            )
        ]

    rows = make_edge_case_rows(long_words=100)
    docs_df = create_documents_df(spark, rows)
    truncated_df = truncate_texts(docs_df, budget)
    assert truncated_df.columns == docs_df.columns
    assert to_multiset(truncated_df.select("doc_id", "text")) == to_multiset(
        (doc_id, truncate_to_budget(text or "")) for doc_id, text in rows
    )
    assert truncate_texts(create_documents_df(spark, []), budget).collect() == []


def _read_stored_documents(spark, corpus_dir: str) -> list[tuple]:
    """Return the documents in storage order, asserting that their token ranges are contiguous."""
    stored_rows = sorted(
        read_token_files(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows)]
    )[:-1].tolist()
    return [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in stored_rows
    ]


@pytest.mark.parametrize(("end_id", "shard_tokens"), [(2, 16 << 20), (70_000, 200)])
def test_token_files_round_trip_all_rows_in_id_order(
    spark, tmp_path, end_id, shard_tokens
):
    rows = make_edge_case_rows()
    write_token_files(
        create_documents_df(spark, rows),
        str(tmp_path),
        end_id,
        shard_tokens=shard_tokens,
    )
    stored_rows = _read_stored_documents(spark, str(tmp_path))
    assert to_multiset(stored_rows) == to_multiset(
        (doc_id, (*encode_with_reference_tokenizer(text), end_id))
        for doc_id, text in rows
    )
    assert stored_rows == sorted(
        stored_rows, key=lambda row: (row[0] is not None, row[0] or 0)
    )
    assert (read_manifest(spark, str(tmp_path)).count() > 3) == (shard_tokens == 200)


def test_shard_supports_random_access_with_compact_index(spark, tmp_path):
    rng = random.Random(3)
    rows = [(doc_id, generate_text(rng, rng.randint(0, 40))) for doc_id in range(3_000)]
    write_token_files(create_documents_df(spark, rows), str(tmp_path), end_id=2)
    (manifest_entry,) = read_manifest(spark, str(tmp_path)).collect()
    shard = TokenShard(str(tmp_path / manifest_entry.file))

    assert shard[1_234].tolist() == [
        *encode_with_reference_tokenizer(rows[1_234][1]),
        2,
    ]
    start, stop = shard.offsets(np.array([77, 78]))
    assert shard.documents_at(
        np.array([start - 1, start, stop - 1, stop])
    ).tolist() == [76, 77, 77, 78]
    assert (
        tmp_path / manifest_entry.file
    ).stat().st_size - 2 * manifest_entry.n_tokens < 2.5 * len(rows)


def test_writes_empty_corpus_and_refuses_to_overwrite_completed_corpus(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path), end_id=2)
    assert _read_stored_documents(spark, str(tmp_path)) == []
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, [(1, "a")]), str(tmp_path), end_id=2
        )


def test_interrupted_write_is_not_readable_and_can_be_retried(spark, tmp_path):
    corpus_dir = tmp_path / "corpus[eu]"
    (corpus_dir / "manifest" / "000000001_write" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(corpus_dir))
    write_token_files(create_documents_df(spark, [(1, "a")]), str(corpus_dir), end_id=2)
    assert _read_stored_documents(spark, str(corpus_dir)) == [
        (1, (*encode_with_reference_tokenizer("a"), 2))
    ]
