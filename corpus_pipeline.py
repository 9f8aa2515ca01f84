"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
first four filter rows and preserve all columns. ``sf_dir`` is the directory containing
``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.llm.decontamination import drop_contaminated
from cartlens.llm.exact_dedup import drop_exact_duplicates
from cartlens.llm.language_id import filter_by_language_score, train_language_model
from cartlens.llm.queries import packing_plan, table
from cartlens.llm.simhash import drop_near_duplicates
from cartlens.sources.files import ScratchDir


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a top language probability below 0.5.

    The model is trained on rows with a ``lang`` label; labelled and unlabelled rows are scored alike.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id (nulls last)."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy or paraphrase of a benchmark item. An empty benchmark drops nothing."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of 2,048 tokens."""
    return packing_plan(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result in the shared scratch directory."""
    scratch = ScratchDir(spark, "corpus-pipeline")
    docs = table(spark, sf_dir, "documents")
    for _name, stage in STAGES:
        docs = scratch.stage(stage(spark, docs, sf_dir))
    return docs
