"""Tests for exact deduplication and the hash index against a dictionary-based reference."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartlens.llm import exact_dedup
from cartlens.llm.corpus import select_documents
from cartlens.llm.exact_dedup import (
    MAX_DEPTH,
    BucketDirectory,
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def compute_expected_outcomes(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    outcomes = []
    for text, doc_ids in ids_by_text.items():
        doc_ids.sort(key=lambda doc_id: (doc_id is None, -(doc_id or 0)))
        digest = hashlib.sha256(text.encode()).hexdigest()
        outcomes += [
            (doc_id, doc_ids[0], len(doc_ids), rank == 0, digest)
            for rank, doc_id in enumerate(doc_ids)
        ]
    return outcomes


def make_duplicate_rows(doc_ids: range) -> list[tuple]:
    return [
        (doc_id, generate_text(random.Random(doc_id % 170 if doc_id % 3 else 0), 20))
        for doc_id in doc_ids
    ]


def test_deduplicates_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "Same"),
        (21, "same"),
        (22, "same "),
        (23, "é"),
        (24, "e\u0301"),
    ]
    docs_df = create_documents_df(spark, rows)
    expected = compute_expected_outcomes(rows)
    assert to_multiset(find_exact_duplicates(docs_df).drop("text_hash")) == to_multiset(
        expected
    )

    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        outcome[:1] for outcome in expected if outcome[3]
    )


def test_tie_breaking_is_deterministic_when_other_columns_differ(spark):
    rows = [(1, "same", language) for language in ("ul", "ka", "ze")]
    assert [
        drop_exact_duplicates(create_documents_df(spark, input_rows)).first().lang
        for input_rows in (rows, rows[::-1])
    ] == ["ka"] * 2


def test_select_documents_shuffles_text_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    keys_df = session.createDataFrame([(1, 2)], "doc_id long, text_hash long")
    selected_df = select_documents(
        session.read.parquet(f"{sample_dir}/documents.parquet"), keys_df
    )
    assert (
        selected_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    rows = make_duplicate_rows(range(500))
    index = HashIndex(spark, str(tmp_path), bucket_bytes=4_000, key_bits=2)
    assert to_multiset(
        index.add(create_documents_df(spark, rows), "all").drop("text_hash")
    ) == to_multiset(compute_expected_outcomes(rows))
    assert index.entries().select("key").distinct().count() == 4
    with pytest.raises(ValueError, match="keys of 2 bits"):
        HashIndex(spark, str(tmp_path)).add(create_documents_df(spark, rows), "more")


def test_directory_doubles_and_splits_only_overflowing_buckets():
    directory = BucketDirectory()
    prefixes = np.arange(8) << MAX_DEPTH - 3
    directory.make_room(
        prefixes, np.array([9, 9, 1, 1, 1, 1, 1, 1]), capacity=10, max_depth=3
    )
    assert directory.slots().tolist() == [
        0b1000,
        0b1001,
        0b101,
        0b101,
        0b11,
        0b11,
        0b11,
        0b11,
    ]
    assert (
        BucketDirectory.reaching([0b1, 0b11, 0b1001]).slots().tolist()
        == directory.slots().tolist()
    )


def test_index_grows_incrementally(spark, tmp_path):
    first_batch = make_duplicate_rows(range(60))
    second_batch = make_duplicate_rows(range(60, 500))
    index = HashIndex(spark, str(tmp_path), bucket_bytes=8_000)
    index.add(create_documents_df(spark, first_batch), "first")
    initial_depth = index.directory().depth

    expected = [
        outcome
        for outcome in compute_expected_outcomes(first_batch + second_batch)
        if outcome[0] >= 60
    ]
    for _attempt in range(2):
        assert to_multiset(
            index.add(create_documents_df(spark, second_batch), "second").drop(
                "text_hash"
            )
        ) == to_multiset(expected)
    assert index.directory().depth > initial_depth
    bytes_per_file_df = (
        index.entries()
        .groupBy("_metadata.file_path")
        .agg(F.sum("n_bytes").alias("load"))
    )
    assert bytes_per_file_df.agg(F.max("load")).first()[0] <= 8_000

    index.add(create_documents_df(spark, make_duplicate_rows(range(500, 501))), "third")
    assert len(list(tmp_path.glob("*_third/shard=*"))) == 1


def test_map_side_combine_emits_hot_key_once_per_batch(spark):
    base_row = {"prefix": 0, "key": 0, "text": b"hot", "group_size": 1}
    batch = pa.RecordBatch.from_pylist(
        [{**base_row, "keep_id": doc_id} for doc_id in range(5_000)]
    )
    (combined_batch,) = exact_dedup._combine_and_route(
        [batch], spark.sparkContext.broadcast((BucketDirectory(), np.array([1])))
    )
    assert combined_batch.to_pylist() == [
        {"owner": 0, "key": 0, "text": b"hot", "keep_id": 4_999, "group_size": 5_000}
    ]
