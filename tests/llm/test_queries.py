"""Tests for the built-in queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import html
import re
import subprocess
import sys
import zlib
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartlens.llm import duckdb_sql, language_id, queries
from cartlens.llm.latent_index import LatentIndex
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
)
from tests.llm.test_ngram_model import ReferenceNgramModel, assert_scores_match
from tests.llm.test_packing import validate_sequences
from tests.llm.test_simhash import cluster_brute_force, compute_reference_fingerprint
from tests.llm.test_substring_dedup import deduplicate_brute_force


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def compute_checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def find_connected_components(texts: dict[int, str]) -> dict[int, int]:
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = [
        [doc_id for doc_id in fingerprints if fingerprints[doc_id] in cluster]
        for cluster in cluster_brute_force(set(fingerprints.values()), 4)
    ]
    return {doc_id: min(doc_ids) for doc_ids in components for doc_id in doc_ids}


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return column(sample_dir, "documents", "text")


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    return {
        doc_id: encode_with_reference_tokenizer(text) for doc_id, text in texts.items()
    }


@pytest.fixture(scope="module")
def leaked(sample_dir, texts) -> set[int]:
    """Return the IDs of documents that contain a complete benchmark item after text normalization."""

    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark_items = [
        normalize_text(text)
        for text in column(sample_dir, "benchmark", "text").values()
    ]
    return {
        doc_id
        for doc_id, text in zip(texts, map(normalize_text, texts.values()))
        if any(item in text for item in benchmark_items)
    }


def test_benchmark_contamination(spark, sample_dir, texts, leaked):
    report_df = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert leaked
    assert to_multiset(report_df) == to_multiset(
        (doc_id, doc_id in leaked) for doc_id in texts
    )


def test_ngram_scores(spark, sample_dir, texts):
    reference_model = ReferenceNgramModel(
        [text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2], order=3
    )
    rows = queries.ngram_scores(spark, sample_dir).collect()
    assert_scores_match(rows, texts, reference_model, bits=10)
    assert all(
        (row.held_out, row.train_tokens)
        == (assign_fold(row.doc_id, 7) == 2, reference_model.totals[()])
        for row in rows
    )


def test_packed_sequences(spark, sample_dir, token_ids):
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    total_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len(validate_sequences(pieces, 2048)) < 1.01 * total_tokens / 2048
    for piece in pieces:
        assert piece.ids_crc32 == compute_checksum(
            [*token_ids[piece.doc_id], 0][piece.start : piece.start + piece.length]
        )


def test_exact_duplicates(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(duckdb_sql.EXACT_DUPLICATES).fetchall()
    assert to_multiset(queries.exact_duplicates(spark, sample_dir)) == to_multiset(
        expected
    )


def test_repeated_passages(spark, sample_dir, texts):
    expected = deduplicate_brute_force(list(texts.items()), 100)
    actual_df = queries.repeated_passages(spark, sample_dir)
    assert to_multiset(actual_df) == to_multiset(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected
    )


def test_language_predictions(spark, sample_dir):
    languages = column(sample_dir, "documents", "lang")
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id in languages
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_token_shards(spark, sample_dir, token_ids):
    stored_tokens = {doc_id: [*token_ids[doc_id], 2] for doc_id in sorted(token_ids)}
    offsets = np.cumsum([0, *map(len, stored_tokens.values())]).tolist()
    expected = [
        (doc_id, offset, len(ids), compute_checksum(ids))
        for (doc_id, ids), offset in zip(stored_tokens.items(), offsets)
    ]
    assert to_multiset(queries.token_shards(spark, sample_dir)) == to_multiset(expected)


def test_near_duplicates(spark, sample_dir, texts):
    actual_df = queries.near_duplicates(spark, sample_dir)
    assert to_multiset(actual_df.select("doc_id", "component_id")) == to_multiset(
        find_connected_components(texts).items()
    )


def test_page_texts(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in column(sample_dir, "pages", "html").items()
    ]
    assert to_multiset(
        queries.page_texts(spark, sample_dir).select("page_id", "text")
    ) == to_multiset(expected)


def test_token_counts(spark, sample_dir, texts, token_ids):
    rows = queries.token_counts(spark, sample_dir).collect()
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 512)
        for doc_id, ids in token_ids.items()
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert all(
        len(
            encode_with_reference_tokenizer(texts[row.doc_id][: row.chars_within_limit])
        )
        <= 512
        for row in rows
    )


def test_pipeline_packs_exactly_the_clean_documents(spark, sample_dir, texts, leaked):
    max_id_by_text = {text: doc_id for doc_id, text in sorted(texts.items())}
    expected_ids = (
        set(
            find_connected_components(
                {doc_id: text for text, doc_id in max_id_by_text.items()}
            ).values()
        )
        - leaked
    )
    pieces = corpus_pipeline.run(spark, sample_dir).collect()
    validate_sequences(pieces, 2048)
    assert sorted(piece.doc_id for piece in pieces if piece.piece == 0) == sorted(
        expected_ids
    )


def test_language_stage_uses_all_labelled_documents_for_training_or_calibration(
    spark, tmp_path
):
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{lang} {doc_id}", lang)
            for doc_id, lang in enumerate(["ka", "ka", "ul"] * 5_000)
        ],
    )
    original_fit = language_id._fit
    original_calibrate = language_id._calibrated
    training_rows = []
    calibration_rows = []

    def spy_on_fit(examples_df, *args):
        training_rows.extend(examples_df.select("text").collect())
        return original_fit(examples_df, *args)

    def spy_on_calibrate(model, examples_df):
        calibration_rows.extend(examples_df.select("text").collect())
        return original_calibrate(model, examples_df)

    with patch.multiple(language_id, _fit=spy_on_fit, _calibrated=spy_on_calibrate):
        assert (
            corpus_pipeline.language_id(spark, docs_df, str(tmp_path)).count() == 15_000
        )
    assert len(training_rows) + len(calibration_rows) == 15_000
    assert to_multiset(training_rows + calibration_rows) == to_multiset(
        docs_df.select("text")
    )


def test_decontamination_stage_trains_on_all_documents(spark, tmp_path):
    # Synthetic benchmark item and corpus: each answer word occurs in one document, the only source of its embedding.
    question = " ".join(f"word{i}" for i in range(12))
    answer_words = [f"own{i}" for i in range(800)]
    benchmark_df = spark.createDataFrame(
        [(1, question, " ".join(answer_words))],
        "item_id long, text string, answer string",
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs_df = create_documents_df(
        spark, list(enumerate([*(f"word0 {word}" for word in answer_words), question]))
    )
    with patch(
        "cartlens.llm.decontamination.LatentIndex", wraps=LatentIndex
    ) as index_spy:
        clean_rows = corpus_pipeline.decontamination(
            spark, docs_df, str(tmp_path)
        ).collect()
    block, _idf, basis = index_spy.call_args.args
    assert np.count_nonzero(
        np.linalg.norm(basis[block.answer_terms], axis=1) > 1e-6
    ) == len(answer_words)
    assert sorted(row.doc_id for row in clean_rows) == list(range(len(answer_words)))


@pytest.mark.parametrize(
    ("rows", "left"),
    [(make_edge_case_rows(), [12, 8, 8, 7]), ([], [0, 0, 0, 0])],
    ids=["odd", "empty"],
)
def test_all_stages_handle_edge_case_and_empty_input(spark, tmp_path, rows, left):
    benchmark_df = spark.createDataFrame(
        [(1, make_edge_case_rows()[4][1]), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs_df = input_df = create_documents_df(
        spark, [(doc_id, text, "ka" if doc_id else None) for doc_id, text in rows]
    )
    *filter_stages, (_name, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), expected_count in zip(filter_stages, left, strict=True):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert (docs_df.dtypes, docs_df.count()) == (input_df.dtypes, expected_count)
    assert (
        packing_stage(spark, docs_df, str(tmp_path)).filter("piece = 0").count()
        == left[-1]
    )


def test_operators_writing_files_from_tasks_are_fault_tolerant(data_root):
    query_names = [
        "ngram_scores",
        "repeated_passages",
        "token_shards",
        "exact_duplicates",
    ]
    command = [
        sys.executable,
        "-m",
        "tests.llm.losing_work",
        f"{data_root}/sf0.001",
        *query_names,
    ]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=900)
