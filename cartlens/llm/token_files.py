"""Store a tokenized corpus as binary shards with Elias-Fano encoded document boundaries.

A shard is an array file (see :mod:`cartlens.llm.array_files`) holding the concatenated token ``ids``
of its documents, as 16-bit integers if the vocabulary allows. Document ``bounds`` and sorted
``doc_ids`` are Elias-Fano encoded, so the index takes about two bytes per document, compared with
sixteen for two 64-bit arrays. The ``manifest`` table lists the shards in order. It is written last,
and the corpus is only considered committed once that write completes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm import elias_fano
from cartlens.llm.array_files import (
    load_arrays,
    add_prefix,
    extract_by_prefix,
    write_arrays,
)
from cartlens.llm.arrays import binary_array, lengths_to_offsets, run_bounds
from cartlens.llm.corpus import doc_id, unicode_text
from cartlens.llm.elias_fano import EliasFano
from cartlens.llm.tasks import (
    Batches,
    column_values,
    map_batches,
    repartition_evenly,
    split_text_batches,
)
from cartlens.llm.tokenizing import SLICE_BYTES, broadcast_vocabulary, worker_encoder
from cartlens.sources.files import ScratchDir, qualify_path
from cartlens.sources.tables import SnapshotTable

_SHARD_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_READ_BATCH_TOKENS = 2 << 20


class TokenShard:
    """Provides random access to the documents in a shard file by position."""

    def __init__(self, path: str) -> None:
        arrays = load_arrays(path)
        self.ids = arrays["ids"]
        self._bounds, self._doc_ids = (
            EliasFano(extract_by_prefix(name, arrays)) for name in ("bounds", "doc_ids")
        )
        self._without_id, self._least_id = arrays["id_origin"].tolist()

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def __getitem__(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position``."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        start, stop = self.offsets(np.array([position, position + 1]))
        return self.ids[start:stop]

    def offsets(self, positions: np.ndarray) -> np.ndarray:
        """Return the given documents' start offsets in :attr:`ids`. Position ``len(self)`` gives the end offset."""
        return self._bounds.at(positions)

    def documents_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the positions of the documents containing the given offsets into :attr:`ids`."""
        return self._bounds.successor(offsets + 1)[0] - 1

    def doc_ids(self, positions: np.ndarray) -> pa.Array:
        """Return the ids of the documents at the given positions."""
        return pa.array(
            self._doc_ids.at(positions) + self._least_id,
            mask=positions < self._without_id,
        )


def _write_shard(parts: list[tuple], folder: str, shard_index: int) -> pa.RecordBatch:
    id_parts, length_parts, token_parts = zip(*parts)
    doc_ids = pa.concat_arrays(id_parts)
    bounds = lengths_to_offsets(np.concatenate(length_parts))
    non_null_ids = doc_ids.drop_null()
    first_id, last_id = (
        (non_null_ids[0].as_py(), non_null_ids[-1].as_py())
        if len(non_null_ids)
        else (None, None)
    )
    base_id = first_id or 0
    arrays = {
        "ids": np.concatenate(token_parts),
        "id_origin": np.array([doc_ids.null_count, base_id], "<i8"),
        **add_prefix("bounds", elias_fano.encode(bounds, searchable=True)),
        **add_prefix(
            "doc_ids",
            elias_fano.encode(doc_ids.fill_null(base_id).to_numpy() - base_id),
        ),
    }
    partition_id = TaskContext.get().partitionId()
    stats = {
        "first_doc_id": first_id,
        "last_doc_id": last_id,
        "n_docs": len(doc_ids),
        "n_tokens": bounds[-1],
    }
    return pa.record_batch(
        {
            "place": [partition_id << 32 | shard_index],
            "file": [
                write_arrays(
                    folder, f"tokens-{partition_id:06d}-{shard_index:04d}", arrays
                )
            ],
            **{name: pa.array([value], pa.int64()) for name, value in stats.items()},
        }
    )


def _write_shards(
    batches: Batches, folder: str, vocabulary: Broadcast, end_id: int, shard_tokens: int
) -> Batches:
    parts, buffered_tokens, shard_index = [], 0, 0
    for batch in split_text_batches(batches, min(SLICE_BYTES, shard_tokens)):
        encoder = worker_encoder(vocabulary.value)
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        dtype = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
        # Copy the document ids, because a slice would keep the whole batch of texts in memory.
        parts.append(
            (
                pa.concat_arrays([batch["doc_id"]]),
                np.diff(offsets),
                token_ids.astype(dtype),
            )
        )
        buffered_tokens += len(token_ids)
        if buffered_tokens >= shard_tokens:
            yield _write_shard(parts, folder, shard_index)
            parts = []
            buffered_tokens = 0
            shard_index = shard_index + 1
    if parts:
        yield _write_shard(parts, folder, shard_index)


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    vocabulary_path: str | None = None,
    shard_tokens: int = 16 << 20,
) -> None:
    """Tokenize each row of ``docs``, append ``end_id``, and write the token ids to ``folder`` sorted by ``doc_id``.

    A shard is flushed once it reaches ``shard_tokens`` tokens; documents never span shards. A null
    or empty text encodes to just ``end_id``. Null ids sort first, rows that share an id are ordered
    by a hash of their text, and duplicates are kept. Raises ``FileExistsError`` if ``folder``
    already holds a committed corpus. An interrupted write is safe to retry.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    manifest = SnapshotTable(spark, f"{folder}/manifest")
    if manifest.versions():
        raise FileExistsError(f"{folder} already holds token files")
    # The last sort key lets range partitioning spread duplicates of a document across partitions.
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    sorted_docs = (
        docs.select(doc_id(), unicode_text(), F.spark_partition_id().alias("origin"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    writer_args = (
        folder,
        broadcast_vocabulary(spark, vocabulary_path),
        end_id,
        shard_tokens,
    )
    with ScratchDir(spark, "token-files") as scratch:
        shards = scratch.stage(
            map_batches(
                sorted_docs, _write_shards, f"place long, {_SHARD_SCHEMA}", *writer_args
            )
        )
        # There is only one row per shard, so an unpartitioned window is safe.
        shard_window = Window.orderBy("place")
        position_columns = {
            "number": F.row_number().over(shard_window) - 1,
            "start": F.sum("n_tokens").over(shard_window) - F.col("n_tokens"),
        }
        manifest.replace(shards.withColumns(position_columns).drop("place"))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its ``number``, ``file``, document id range, sizes and ``start`` token offset."""
    return SnapshotTable(spark, f"{folder}/manifest").read()


def _read_shards(batches: Batches, folder: str) -> Batches:
    for file, shard_start in column_values(batches, "file", "start"):
        shard = TokenShard(f"{folder}/{file}")
        offsets = shard.offsets(np.arange(len(shard) + 1))
        bounds = run_bounds(offsets[:-1] // _READ_BATCH_TOKENS)
        for start, stop in zip(bounds, bounds[1:]):
            doc_offsets = offsets[start : stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids(np.arange(start, stop)),
                    "start": shard_start + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": binary_array(
                        shard.ids[doc_offsets[0] : doc_offsets[-1]].astype("<u4"),
                        doc_offsets - doc_offsets[0],
                    ),
                }
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, the corpus-wide ``start`` offset, ``n_tokens`` and ``ids`` for each stored document.

    ``ids`` holds little-endian unsigned 32-bit integers. Each shard is read by a separate task.
    """
    manifest = read_manifest(spark, folder)
    shards = repartition_evenly(manifest, "number", manifest.count())
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(shards, _read_shards, schema, qualify_path(spark, folder))
