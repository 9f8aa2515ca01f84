"""Split corpora into blocks on shared storage so that only small packed messages are shuffled.

Some operators send lookups to hash-range partitions ("owners") and use the responses to continue processing
their text. Shuffling the text would cost more than the lookups. Instead, tasks write each block to an array
file, Spark commits a manifest of those files, and responses are grouped by block and processed with its file.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.array_files import Arrays, load_arrays
from cartlens.llm.tasks import MAX_TASKS, Batches, map_groups, split_text_batches

MESSAGE_SCHEMA = "owner long, block long, parcel binary"
MESSAGE_LIST_FIELD = f"parcels array<struct<{MESSAGE_SCHEMA}>>"
BLOCK_MANIFEST_SCHEMA = f"block long, file string, {MESSAGE_LIST_FIELD}"

_MESSAGE_TYPE = pa.struct(
    {"owner": pa.int64(), "block": pa.int64(), "parcel": pa.binary()}
)
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_LEAST_BYTES, _MOST_BYTES = 8 << 20, 256 << 20
_TEXT_BYTES_PER_MESSAGE = 1_024


def choose_block_bytes(corpus_bytes: int) -> int:
    """Choose a block size for a corpus. This affects memory use and speed, but never results.

    Every block sends a message to every hash partition, and there are as many partitions as blocks. Above
    64 GB, the block size therefore grows with the square root of the corpus size to avoid tiny messages.
    """
    return min(
        max(math.isqrt(corpus_bytes * _TEXT_BYTES_PER_MESSAGE), _LEAST_BYTES),
        _MOST_BYTES,
    )


def enumerate_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield a task's rows in blocks of about ``block_bytes`` of ``text``, each with an ID unique across tasks."""
    block_id = TaskContext.get().partitionId()
    buffer = []
    buffered_bytes = 0
    for batch in split_text_batches(batches, max(block_bytes // 8, 1)):
        if buffered_bytes >= block_bytes:
            yield block_id, pa.concat_batches(buffer)
            block_id = block_id + (1 << 24)
            buffer = []
            buffered_bytes = 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield block_id, pa.concat_batches(buffer)


def encode_doc_ids(doc_ids: pa.Array | pa.ChunkedArray) -> dict[str, np.ndarray]:
    """Encode document IDs for a block file. Nulls are stored as the maximum int64 and flagged in a null mask."""
    return {
        "doc_ids": np.asarray(doc_ids.fill_null(_NULL_ID_SENTINEL)),
        "has_no_id": np.asarray(doc_ids.is_null()),
    }


def decode_doc_ids(arrays: Arrays) -> pa.Array:
    """Restore the nullable document IDs encoded by :func:`encode_doc_ids`."""
    return pa.array(arrays["doc_ids"], mask=arrays["has_no_id"])


def _process_block(
    block: int, batches: Batches, folder: str, function: Callable, arguments: tuple
) -> Batches:
    messages = pa.Table.from_batches(batches).sort_by("owner")
    arrays = load_arrays(f"{folder}/{messages['file'].drop_null()[0]}")
    return function(
        block, arrays, messages["parcel"].drop_null().to_pylist(), *arguments
    )


class BlockStore:
    """Block files in ``folder``, tracked by a persisted manifest with schema :data:`BLOCK_MANIFEST_SCHEMA`."""

    def __init__(self, manifest_df: DataFrame, folder: str) -> None:
        self._listing = manifest_df
        self._folder = folder
        self.count = manifest_df.count()

    def parcels(self) -> DataFrame:
        """Return the messages emitted when the blocks were written."""
        return self._listing.select(F.inline("parcels"))

    def deliver(
        self,
        messages_df: DataFrame | None,
        function: Callable,
        schema: str,
        *arguments: object,
    ) -> DataFrame:
        """Run ``function(block, arrays, payloads, *arguments)`` for every block, including those without messages.

        ``payloads`` holds the block's message payloads, sorted by ``owner``.
        """
        input_df = self._listing.selectExpr(
            "bigint(NULL) AS owner", "block", "binary(NULL) AS parcel", "file"
        )
        if messages_df is not None:
            input_df = input_df.unionByName(messages_df, allowMissingColumns=True)
        partitioned_df = input_df.repartition(
            min(max(self.count, 1), MAX_TASKS), "block"
        )
        return map_groups(
            partitioned_df,
            "block",
            _process_block,
            schema,
            self._folder,
            function,
            arguments,
        )


def build_message_batch(messages: Iterable[tuple[int, int, bytes]]) -> pa.RecordBatch:
    """Build a :data:`MESSAGE_SCHEMA` batch of messages between hash partitions and blocks, in either direction."""
    return pa.RecordBatch.from_struct_array(pa.array(list(messages), _MESSAGE_TYPE))


def build_manifest_row(
    messages: Iterable[tuple[int, int, bytes]] = (), **columns: object
) -> pa.RecordBatch:
    """Build the manifest row for a file, with its task's outgoing messages in :data:`MESSAGE_LIST_FIELD`."""
    message_array = pa.array([list(messages)], pa.list_(_MESSAGE_TYPE))
    return pa.record_batch(
        {**{name: [value] for name, value in columns.items()}, "parcels": message_array}
    )
