"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.corpus import in_fold
from cartlens.llm.decontamination import contamination_report, find_leaks
from cartlens.llm.exact_dedup import find_exact_duplicates
from cartlens.llm.html_extraction import extract_main_text
from cartlens.llm.language_id import identify_languages, train_language_model
from cartlens.llm.ngram_model import score_texts, train_ngram_model
from cartlens.llm.packing import pack_pieces, tokenize_into_pieces
from cartlens.llm.simhash import find_near_duplicates
from cartlens.llm.substring_dedup import remove_repeated_passages
from cartlens.llm.token_counts import count_prefix_tokens
from cartlens.llm.token_files import read_token_files, write_token_files
from cartlens.sources.files import ScratchDir

SEQUENCE_TOKENS = 2048
SEQUENCE_END_ID = 0
FILE_END_ID = 2
TOKEN_LIMIT = 512


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a copy or paraphrase of a benchmark item, and which item."""
    docs = table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_leaks(docs, table(spark, data_dir, "benchmark"))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is retained."""
    return find_exact_duplicates(table(spark, data_dir, "documents")).drop("text_hash")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most 4.
    """
    return find_near_duplicates(table(spark, data_dir, "documents")).drop("text_hash")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of four folds (``held_out``) from training."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram log10 probability, excluding one of seven folds (``held_out``) from training."""
    docs = table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = train_ngram_model(
        docs.filter(~held_out), ScratchDir(spark, "ngram-model").new_folder()
    )
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and a digest of the remaining bytes."""
    return remove_repeated_passages(
        table(spark, data_dir, "documents"), window=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(table(spark, data_dir, "pages"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(docs, SEQUENCE_TOKENS, SEQUENCE_END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    return packing_plan(table(spark, data_dir, "documents"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token shards, then read them back and return one row per document."""
    shard_dir = ScratchDir(spark, "token-shards").new_folder()
    write_token_files(table(spark, data_dir, "documents"), shard_dir, FILE_END_ID)
    return read_token_files(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, whether it exceeds 512 tokens, and how many characters fit within that limit."""
    counts = count_prefix_tokens(
        table(spark, data_dir, "documents"), [TOKEN_LIMIT], with_table=False
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        F.col("chars_within")[0].alias("chars_within_limit"),
    )
