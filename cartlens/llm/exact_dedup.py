"""Exact deduplication using an extendible hash index on shared storage.

The index stores each distinct text once, with the id to keep and its occurrence count. The leading
bits of a text's hash select a directory slot, which points to a bucket: a folder of Parquet files.
Before a batch is inserted, buckets that would overflow are split, doubling the directory when a
bucket's local depth equals the global depth. Each affected bucket is then owned by a single task,
which resolves hash collisions by chaining and byte comparison. Other buckets are not read or written.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.corpus import doc_id, select_documents, text_hash, text_or_empty
from cartlens.llm.tasks import (
    Batches,
    column_values,
    map_batches,
    map_groups,
    repartition_evenly,
)
from cartlens.sources.files import ScratchDir
from cartlens.sources.schemas import INTEGER, TEXT, struct
from cartlens.sources.tables import SHARD, ShardedTable

# Caps the broadcast directory at 4 MB. Beyond four million buckets, buckets grow instead of splitting.
MAX_DEPTH = 22

_ENTRY_SCHEMA = struct(
    key=INTEGER, keep_id=INTEGER, group_size=INTEGER, n_bytes=INTEGER, chain_digest=TEXT
).add("text", "binary")
_SHUFFLE_COLUMNS = ("key", "text", "keep_id", "group_size")
_SHUFFLE_SCHEMA = "key long, text binary, keep_id long, group_size long"
_ENTRY_OVERHEAD_BYTES = 64
_SPARE_DEPTH = 3
_CHAINS_PER_BATCH = 1_024


class BucketDirectory:
    """Extendible hashing directory that maps each ``depth``-bit key prefix to its bucket's local depth.

    A bucket id is a 1 bit followed by the prefix its keys share, so bucket ``n`` splits into ``2n`` and ``2n + 1``.
    """

    def __init__(self) -> None:
        self.depth = 0
        self._local_depths = np.zeros(1, np.uint8)

    @classmethod
    def reaching(cls, buckets: Iterable[int]) -> BucketDirectory:
        """Build a directory by splitting every ancestor of the given buckets."""
        directory = cls()
        bucket_ids = np.array(list(buckets), np.int64)
        depths = np.frexp(bucket_ids)[1] - 1
        for depth in range(depths.max(initial=0)):
            directory.split(
                bucket_ids[depths > depth] >> depths[depths > depth] - depth
            )
        return directory

    def buckets_of(self, prefixes: np.ndarray) -> np.ndarray:
        """Return the bucket id for each ``MAX_DEPTH``-bit key prefix."""
        depths = self._local_depths[prefixes >> MAX_DEPTH - self.depth].astype(np.int64)
        return (prefixes | 1 << MAX_DEPTH) >> MAX_DEPTH - depths

    def slots(self) -> np.ndarray:
        """Return the bucket id that each slot points to."""
        return self.buckets_of(np.arange(1 << self.depth) << MAX_DEPTH - self.depth)

    def split(self, buckets: np.ndarray) -> None:
        """Split the given buckets, doubling the directory first if any is already at the global depth."""
        if buckets.max() >> self.depth:
            self._local_depths, self.depth = (
                np.repeat(self._local_depths, 2),
                self.depth + 1,
            )
        self._local_depths[np.isin(self.slots(), buckets)] += 1

    def make_room(
        self, prefixes: np.ndarray, sizes: np.ndarray, capacity: int, max_depth: int
    ) -> None:
        """Split buckets until each one's total size fits within ``capacity`` or it reaches ``max_depth``."""
        while True:
            buckets, bucket_indices = np.unique(
                self.buckets_of(prefixes), return_inverse=True
            )
            overflowing = buckets[
                (np.bincount(bucket_indices, sizes) > capacity)
                & (buckets < 1 << max_depth)
            ]
            if not len(overflowing):
                return
            self.split(overflowing)


class _BucketTable(ShardedTable):
    def replace_buckets(self, entries: DataFrame, batch_id: str) -> None:
        """Overwrite buckets without another shuffle, since the entries are already partitioned by bucket."""
        self._write(entries, batch_id)


def _key_prefix(depth: int = MAX_DEPTH) -> Column:
    return F.shiftleft(
        F.shiftrightunsigned("key", 64 - depth), MAX_DEPTH - depth
    ).alias("prefix")


def _combine_and_route(batches: Batches, plan: Broadcast) -> Batches:
    """Combine duplicates map-side, so a hot text is shuffled once per batch, and assign each row its target partition."""
    directory, buckets = plan.value
    for batch in batches:
        grouped = pa.table(batch).group_by(["prefix", "key", "text"], use_threads=False)
        aggregated = grouped.aggregate([("keep_id", "max"), ("group_size", "sum")])
        owner = np.searchsorted(
            buckets, directory.buckets_of(aggregated["prefix"].to_numpy())
        )
        columns = [
            aggregated[name]
            for name in ("key", "text", "keep_id_max", "group_size_sum")
        ]
        yield from pa.table(
            [owner, *columns], ["owner", *_SHUFFLE_COLUMNS]
        ).to_batches()


def _fill_bucket(owner: int, batches: Batches, plan: Broadcast) -> Batches:
    chains: dict[int, list[list]] = defaultdict(list)
    for key, text, keep_id, group_size in column_values(batches, *_SHUFFLE_COLUMNS):
        for entry in chains[key]:
            if entry[0] == text:
                entry[1:] = (
                    max({entry[1], keep_id} - {None}, default=None),
                    entry[2] + group_size,
                )
                break
        else:
            chains[key].append([text, keep_id, group_size])

    bucket = str(plan.value[1][owner])
    keys = sorted(chains)
    types = (pa.string(), pa.bool_(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
    for start in range(0, len(keys), _CHAINS_PER_BATCH):
        batch_keys = keys[start : start + _CHAINS_PER_BATCH]
        rows = [
            (bucket, len(chains[key]) > 1, key, *entry)
            for key in batch_keys
            for entry in chains[key]
        ]
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), types)),
            [SHARD, "is_chained", *_SHUFFLE_COLUMNS],
        )


class HashIndex:
    """A persistent index of the distinct texts in all batches added so far, stored under ``path``.

    ``bucket_bytes`` limits the data held by one task, although a single text is never split. ``key_bits`` is the
    hash length; fewer bits only lengthen the collision chains. An index rejects batches with a different length.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = 32 << 20,
        key_bits: int = 64,
    ) -> None:
        self._spark = spark
        self._bucket_bytes = bucket_bytes
        self._key_bits = key_bits
        self._table = _BucketTable(spark, path, _ENTRY_SCHEMA)

    def directory(self) -> BucketDirectory:
        """Derive the directory from the stored bucket names, so it is always consistent with them."""
        return BucketDirectory.reaching(
            int(folder.rpartition("=")[2]) for folder in self._table.current_folders()
        )

    def entries(self, buckets: np.ndarray | None = None) -> DataFrame:
        """Read ``key``, ``text`` (as bytes), ``keep_id`` and ``group_size`` from the given buckets (default: all)."""
        return self._table.read(
            set(map(str, self.directory().slots() if buckets is None else buckets))
        )

    def add(self, docs: DataFrame, batch_id: str) -> DataFrame:
        """Upsert ``docs``, unless ``batch_id`` is already indexed, and flag the rows to keep.

        Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash``
        for each row. Texts are compared byte for byte over their full length, with null treated as
        empty. Each duplicate group keeps its largest id, which is null only if all its ids are null.
        Rows with the same id and text each count towards ``group_size``, but only one is ``kept``.
        """
        self._table.claim(f"hash index with keys of {self._key_bits} bits")
        key = text_hash().bitwiseAND(-1 << 64 - self._key_bits).alias("key")
        doc_metadata = ScratchDir(self._spark, "exact-dedup").stage(
            docs.select(
                F.monotonically_increasing_id().alias("row"),
                doc_id(),
                key,
                text_hash(),
                F.sha2(text_or_empty(), 256).alias("text_sha256"),
                F.octet_length(text_or_empty()).alias("n_bytes"),
            )
        )
        if not self._table.holds(batch_id):
            text = text_or_empty().cast("binary")
            initial_count = F.lit(1).cast("long")
            self._insert(
                docs.select(key, text, doc_id(), initial_count).toDF(*_SHUFFLE_COLUMNS),
                doc_metadata,
                batch_id,
            )
        return self._outcomes(doc_metadata)

    @staticmethod
    def _loads(text_sizes: DataFrame, depth: int) -> np.ndarray:
        """Return the observed ``depth``-bit key prefixes and the size in bytes of the distinct texts under each."""
        key_sizes = text_sizes.groupBy("key").agg(
            (F.max("n_bytes") + _ENTRY_OVERHEAD_BYTES).alias("load")
        )
        prefix_sizes = (
            key_sizes.groupBy(_key_prefix(depth)).agg(F.sum("load")).toArrow()
        )
        return np.array(
            [column.to_numpy() for column in prefix_sizes.columns], np.int64
        )

    def _insert(
        self, new_entries: DataFrame, text_sizes: DataFrame, batch_id: str
    ) -> None:
        directory = self.directory()
        incoming_bytes = (
            text_sizes.agg(F.sum(F.col("n_bytes") + _ENTRY_OVERHEAD_BYTES)).first()[0]
            or 0
        )
        depth = min(
            max(directory.depth, (incoming_bytes // self._bucket_bytes).bit_length())
            + _SPARE_DEPTH,
            MAX_DEPTH,
        )
        incoming_loads = self._loads(text_sizes, depth)
        existing_entries = self.entries(
            np.unique(directory.buckets_of(incoming_loads[0]))
        )
        prefixes, sizes = np.hstack(
            [incoming_loads, self._loads(existing_entries, depth)]
        )
        directory.make_room(prefixes, sizes, self._bucket_bytes, depth)

        buckets = np.unique(directory.buckets_of(prefixes))
        plan = self._spark.sparkContext.broadcast((directory, buckets))
        all_entries = new_entries.union(
            existing_entries.select(*_SHUFFLE_COLUMNS)
        ).select(_key_prefix(), *_SHUFFLE_COLUMNS)
        partitioned_entries = repartition_evenly(
            map_batches(
                all_entries, _combine_and_route, f"owner long, {_SHUFFLE_SCHEMA}", plan
            ),
            "owner",
            len(buckets),
        )
        schema = f"{SHARD} string, is_chained boolean, {_SHUFFLE_SCHEMA}"
        merged_entries = map_groups(
            partitioned_entries, "owner", _fill_bucket, schema, plan
        )
        metadata_columns = {
            "n_bytes": F.octet_length("text").cast("long"),
            "chain_digest": F.when(F.col("is_chained"), F.sha2("text", 256)),
        }
        self._table.replace_buckets(
            merged_entries.withColumns(metadata_columns).drop("is_chained"), batch_id
        )

    def _outcomes(self, doc_metadata: DataFrame) -> DataFrame:
        """Join documents to their index entries without shuffling the texts again.

        Texts were already compared byte for byte on insert, so a key with a single entry needs no
        further check. Only colliding entries store a digest, which matches them to their documents.
        """
        doc_metadata = doc_metadata.withColumn(
            "document", F.struct("doc_id", "text_sha256")
        )
        doc_counts = doc_metadata.groupBy("document").agg(
            F.min("row").alias("first_row"), F.count("*").alias("rows")
        )
        is_first = F.coalesce(F.col("row") == F.col("first_row"), F.lit(True))
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & is_first
        return (
            doc_metadata.join(doc_counts.filter(F.col("rows") > 1), "document", "left")
            .join(
                self.entries().select("key", "keep_id", "group_size", "chain_digest"),
                "key",
            )
            .filter(
                F.isnull("chain_digest")
                | (F.col("chain_digest") == F.col("text_sha256"))
            )
            .select(
                "doc_id",
                "keep_id",
                "group_size",
                is_kept.alias("kept"),
                "text_sha256",
                "text_hash",
            )
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Flag exact duplicates by running :meth:`HashIndex.add` on a new index in the shared scratch directory."""
    spark = docs.sparkSession
    return HashIndex(spark, ScratchDir(spark, "hash-index").new_folder()).add(
        docs, "all"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row with the largest id."""
    return select_documents(docs, find_exact_duplicates(docs).filter("kept"))
