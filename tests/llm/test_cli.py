"""End-to-end CLI tests in which each command reads an earlier command's output. All pages and texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartlens.llm.cli import main
from cartlens.llm.token_files import read_token_files
from tests.llm.corpora import (
    SYLLABLES,
    to_multiset,
    encode_with_reference_tokenizer,
    generate_text,
)


class Workspace:
    """A directory of named tables used as CLI inputs and outputs."""

    def __init__(self, folder) -> None:
        self._folder = folder

    def path(self, name: str) -> str:
        return str(self._folder / name)

    def write(self, name: str, **columns) -> None:
        pq.write_table(pa.table(columns), self.path(name))

    def run(self, command: str, source: str, target: str, *options: str) -> None:
        main([command, self.path(source), self.path(target), *options])

    def column(self, name: str, column: str) -> list:
        table = pq.read_table(self.path(name))
        return table.sort_by(table.column_names[0])[column].to_pylist()


@pytest.fixture
def work(spark, tmp_path) -> Workspace:
    return Workspace(tmp_path)


def test_pipeline_converts_html_pages_to_packed_sequences(work):
    rng = random.Random(1)
    clean = generate_text(rng, 80)
    leaked = generate_text(rng, 40)
    articles = [
        f"<article><p>{text}</p></article>"
        for text in (clean, clean, clean.upper(), leaked)
    ]
    work.write(
        "pages",
        page_id=range(4),
        url=[f"https://{page_id}.example/" for page_id in range(4)],
        html=articles,
    )
    work.write("benchmark", item_id=[0], text=[leaked])

    work.run("extract", "pages", "docs")
    work.run("drop-copies", "docs", "distinct")
    work.run("drop-near-copies", "distinct", "unlike")
    work.run("decontaminate", "unlike", "clean", "--benchmark", work.path("benchmark"))
    work.run("pack", "clean", "sequences", "--end-id", "0")
    assert [
        work.column(name, "doc_id") for name in ("distinct", "unlike", "clean")
    ] == [[1, 2, 3], [1, 3], [1]]
    assert work.column("sequences", "ids") == [
        np.array([*encode_with_reference_tokenizer(clean), 0], "<u4").tobytes()
    ]


def test_inference_commands_load_trained_models(work):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 20
    work.write(
        "docs",
        doc_id=range(60),
        text=[generate_text(rng, 40, language) for language in languages],
        lang=languages,
    )
    work.write(
        "fresh",
        doc_id=[0, 1],
        text=[work.column("docs", "text")[0], generate_text(rng, 40, "ze")],
    )

    work.run("train-languages", "docs", "languages.npz")
    work.run(
        "identify-languages",
        "fresh",
        "identified",
        "--model",
        work.path("languages.npz"),
    )
    assert work.column("identified", "lang_pred") == ["ka", "ze"]

    work.run("train-ngrams", "docs", "ngrams")
    work.run("score", "fresh", "scores", "--model", work.path("ngrams"))
    seen_perplexity, unseen_perplexity = work.column("scores", "perplexity")
    assert seen_perplexity < unseen_perplexity


def test_removes_repeats_then_truncates_counts_and_writes_tokens(spark, work):
    text = generate_text(random.Random(3), 50)
    work.write("docs", doc_id=[0, 1], text=[text, text])
    work.run("cut-repeats", "docs", "cut")
    assert work.column("cut", "text") == [text, ""]

    work.run("truncate", "cut", "short", "--budget", "10")
    work.run("count-tokens", "short", "counts")
    work.run("write-tokens", "short", "shards", "--end-id", "2")
    assert work.column("counts", "n_tokens") == [10, 0]
    assert to_multiset(
        read_token_files(spark, work.path("shards")).select("doc_id", "n_tokens")
    ) == to_multiset([(0, 11), (1, 1)])
