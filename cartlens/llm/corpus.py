"""Column expressions and helpers shared by all operators that read a document table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def unicode_text(column: str = "text") -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 with the Unicode replacement character."""
    return F.make_valid_utf8(text_or_empty(column)).alias(column)


def text_hash() -> Column:
    """Return the ``text_hash`` column, which distinguishes documents with duplicate or null ids."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def document_key(hash_col: Column | str) -> Column:
    """Build ``document``, a null-safe composite join key of the id and the text hash.

    The struct type is fixed because a cast on one side of a join would force an extra shuffle of that side.
    """
    return (
        F.struct(doc_id(), hash_col)
        .cast("struct<doc_id: long, text_hash: long>")
        .alias("document")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``; false for null ids."""
    return (F.crc32(doc_id().cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def total_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose their number of tasks."""
    return docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0


def select_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each (``doc_id``, ``text_hash``) pair in ``keys``.

    Among duplicates, keep the row whose non-text columns sort first as JSON. Duplicates are
    combined map-side, and the join reuses the aggregation's shuffle, so texts are shuffled only once.
    """
    keyed_docs = docs.select(document_key(text_hash()), F.struct("*").alias("row"))
    deduped_docs = keyed_docs.groupBy("document").agg(
        F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row")
    )
    distinct_keys = keys.select(document_key("text_hash")).distinct()
    # Use an inner join: a semi join would be pushed below the aggregation, shuffling the texts twice.
    return deduped_docs.join(distinct_keys, "document").select("row.*")
