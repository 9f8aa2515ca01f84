"""Train an n-gram language model on a full corpus and score texts with it.

The model is a folder of memory-mapped shards: a vocabulary partitioned by word hash, and the trie from
:mod:`cartlens.llm.ngram_trie` partitioned by a hash of each n-gram's first two words, which avoids skew
from frequent words. N-grams are never pruned, so the model grows with the corpus, and each task opens
only its own shard. Text blocks (:mod:`cartlens.llm.blocks`) send their *distinct* words and n-grams to
the shards as messages (``parcels``), to be counted during training and looked up during scoring.

A token is a byte sequence delimited by ASCII whitespace, with A to Z lowercased, and is identified by a
64-bit hash. An end token follows each text and also serves as the context of a text's first word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.array_files import Arrays, load_arrays, write_arrays
from cartlens.llm.arrays import (
    group_indices,
    lengths_to_offsets,
    pack_columns,
    find_sorted_positions,
    run_bounds,
    mix64,
    hash_to_partition,
    is_run_start,
    unpack_columns,
)
from cartlens.llm.blocks import (
    BLOCK_MANIFEST_SCHEMA,
    MESSAGE_LIST_FIELD,
    MESSAGE_SCHEMA,
    BlockStore,
    choose_block_bytes,
    build_manifest_row,
    encode_doc_ids,
    enumerate_blocks,
    build_message_batch,
    decode_doc_ids,
)
from cartlens.llm.corpus import doc_id, total_bytes, text_or_empty
from cartlens.llm.ngram_trie import (
    NULL_WORD_ID,
    TrieShard,
    build_trie,
    code_book,
    lexical_order,
)
from cartlens.llm.tasks import (
    Batches,
    column_values,
    eager_shuffle_cleanup,
    map_batches,
    map_groups,
    repartition_evenly,
)
from cartlens.llm.words import whitespace_words
from cartlens.sources.files import ScratchDir, qualify_path
from cartlens.sources.tables import SnapshotTable

_END_TOKEN = np.uint64(0)
# Shard sizing: a trie shard holds about one block's tokens, and a vocabulary shard several blocks' distinct words.
_BYTES_PER_TOKEN = 6
_BLOCKS_PER_VOCABULARY_SHARD = 6
_NGRAMS_PER_BATCH = 1_500_000
_SHARD_FILE_SCHEMA = (
    f"shard long, file string, words long, tokens long, {MESSAGE_LIST_FIELD}"
)
_MANIFEST_SCHEMA = (
    "order int, discount double, bits int, words long, tokens long, "
    "vocabulary_files array<string>, follower_files array<string>, trie_files array<string>"
)


class NgramModel(NamedTuple):
    """Metadata for a saved model: hyperparameters, vocabulary size, training token count and shard files."""

    folder: str
    order: int
    discount: float
    bits: int
    words: int
    tokens: int
    vocabulary_files: list[str]
    follower_files: list[str]
    trie_files: list[str]


def _write_token_blocks(
    batches: Batches, folder: str, block_bytes: int, shards: int
) -> Batches:
    """Write dictionary-encoded token blocks (end token = code 0) and send their distinct words to vocabulary shards."""
    for block, batch in enumerate_blocks(batches, block_bytes):
        words, offsets = whitespace_words(batch["text"])
        codes, hashes = pd.factorize(np.insert(words, offsets, _END_TOKEN))
        counts, shard_groups = np.bincount(codes[1:]), list(
            group_indices(hash_to_partition(hashes, shards))
        )
        arrays = {
            **encode_doc_ids(batch["doc_id"]),
            "offsets": offsets + np.arange(len(offsets)),
            "codes": pack_columns(codes),
            "sent": np.concatenate(
                [indices for _shard, indices in shard_groups]
            ).astype(np.uint32),
        }
        messages = [
            (shard, block, pack_columns(hashes[indices], counts[indices]))
            for shard, indices in shard_groups
        ]
        yield build_manifest_row(
            messages, block=block, file=write_arrays(folder, "block", arrays)
        )


def _unpack_messages(batches: Batches, num_columns: int) -> np.ndarray:
    return unpack_columns(
        [payload for (payload,) in column_values(batches, "parcel") if payload],
        num_columns,
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _write_vocabulary(shard: int, batches: Batches, folder: str) -> Batches:
    """Write a vocabulary shard, ranking words by frequency so common words get small ids that take fewer bits."""
    hashes, counts = _unpack_messages(batches, 2)
    hashes, positions = np.unique(hashes, return_inverse=True)
    totals = np.bincount(positions, counts).astype(np.int64)
    by_rank = np.argsort(-totals, kind="stable")
    arrays = {
        "hashes": hashes,
        "ranks": _downcast_counts(np.argsort(by_rank)),
        "counts": _downcast_counts(totals[by_rank]),
    }
    file = write_arrays(folder, f"vocabulary-{shard:06d}", arrays)
    yield build_manifest_row(
        shard=shard, file=file, words=len(hashes), tokens=int(totals.sum())
    )


def _look_up_words(shard: int, batches: Batches, model: NgramModel) -> Batches:
    """Yield each requested word's id, count and distinct follower count; all are 0 for out-of-vocabulary words."""
    vocabulary = load_arrays(f"{model.folder}/{model.vocabulary_files[shard]}")
    if model.follower_files:
        vocabulary |= load_arrays(f"{model.folder}/{model.follower_files[shard]}")
    for block, payload in column_values(batches, "block", "parcel"):
        positions = find_sorted_positions(
            vocabulary["hashes"], unpack_columns([payload])[0]
        )
        ranks = vocabulary["ranks"][positions[positions >= 0]].astype(np.int64)
        response = np.zeros((3, len(positions)), np.int64)
        response[:2, positions >= 0] = (
            1 + shard + ranks * len(model.vocabulary_files),
            vocabulary["counts"][ranks],
        )
        if model.follower_files:
            response[2, positions >= 0] = vocabulary["followers"][ranks]
        yield build_message_batch([(shard, block, pack_columns(*response))])


def _store_words(
    block: int, arrays: dict[str, np.ndarray], parcels: list[bytes], folder: str
) -> Batches:
    arrays["words"] = pack_columns(
        *unpack_columns(parcels)[:, np.argsort(arrays.pop("sent"))]
    )
    yield build_manifest_row(block=block, file=write_arrays(folder, "block", arrays))


def _distinct_ngrams(arrays: Arrays, order: int, shards: int) -> Iterator[tuple]:
    """Yield a block's sorted distinct n-grams, their counts and all their start positions, grouped by trie shard.

    An n-gram starts at every token except the last, and is truncated at the end of its text.
    """
    (codes,), word_ids = (
        unpack_columns([arrays["codes"]]),
        unpack_columns([arrays["words"]])[0],
    )
    ngrams = np.full((order, len(codes) - 1), NULL_WORD_ID)
    ngrams[0], ngrams[1] = word_ids[codes[:-1]], word_ids[codes[1:]]
    for row in range(2, order):
        ngrams[row, :-1] = np.where(codes[1:-1] == 0, NULL_WORD_ID, ngrams[row - 1, 1:])

    sort_order = lexical_order(ngrams)
    for shard, indices in group_indices(
        hash_to_partition(mix64(mix64(ngrams[0]) + ngrams[1].view(np.uint64)), shards)[
            sort_order
        ]
    ):
        shard_ngrams = ngrams.take(sort_order[indices], axis=1)
        bounds = run_bounds(*shard_ngrams)
        yield shard, shard_ngrams.take(bounds[:-1], axis=1), np.diff(
            bounds
        ), sort_order[indices]


def _emit_ngrams(
    block: int, arrays: Arrays, _parcels: list[bytes], order: int, shards: int
) -> Batches:
    shard_groups = _distinct_ngrams(arrays, order, shards)
    yield build_message_batch(
        (shard, block, pack_columns(*ngrams, counts))
        for shard, ngrams, counts, _starts in shard_groups
    )


def _write_trie(shard: int, batches: Batches, shared: Broadcast) -> Batches:
    """Write a trie shard and send its per-word distinct follower counts to the vocabulary shards."""
    model = shared.value
    rows = _unpack_messages(batches, model.order + 1)
    rows = rows.take(lexical_order(rows[:-1]), axis=1)
    arrays, follower_counts = build_trie(
        rows[:-1], rows[-1], model.tokens, model.discount, model.bits
    )
    ranks, owners = np.divmod(
        rows[0][is_run_start(rows[0])] - 1, len(model.vocabulary_files)
    )
    messages = [
        (owner, shard, pack_columns(ranks[indices], follower_counts[indices]))
        for owner, indices in group_indices(owners)
    ]
    file = write_arrays(model.folder, f"trie-{shard:06d}", arrays)
    yield build_manifest_row(
        messages, shard=shard, file=file, words=len(ranks), tokens=int(rows[-1].sum())
    )


def _write_followers(shard: int, batches: Batches, folder: str) -> Batches:
    follower_counts = _downcast_counts(np.bincount(*_unpack_messages(batches, 2)))
    file = write_arrays(
        folder, f"followers-{shard:06d}", {"followers": follower_counts}
    )
    yield build_manifest_row(
        shard=shard, file=file, words=len(follower_counts), tokens=0
    )


def _look_up_ngrams(shard: int, batches: Batches, model: NgramModel) -> Batches:
    """Yield each n-gram's quantised codes. Requests from many blocks are batched and sorted to share searches."""
    trie = TrieShard(
        load_arrays(f"{model.folder}/{model.trie_files[shard]}"),
        model.order,
        model.bits,
    )

    def look_up_batch(requests: dict[int, np.ndarray]) -> pa.RecordBatch:
        ngrams = np.hstack(list(requests.values()))
        sort_order = lexical_order(ngrams)
        codes = np.empty((2 * model.order - 3, ngrams.shape[1]), np.uint16)
        codes[:, sort_order] = trie.look_up(ngrams.take(sort_order, axis=1))
        responses = np.hsplit(
            codes,
            lengths_to_offsets([request.shape[1] for request in requests.values()])[
                1:-1
            ],
        )
        return build_message_batch(
            (shard, block, pack_columns(*response))
            for block, response in zip(requests, responses)
        )

    pending, num_pending_ngrams = {}, 0
    for block, payload in column_values(batches, "block", "parcel"):
        if num_pending_ngrams >= _NGRAMS_PER_BATCH:
            yield look_up_batch(pending)
            pending, num_pending_ngrams = {}, 0
        pending[block] = unpack_columns([payload])[:-1]
        num_pending_ngrams += pending[block].shape[1]
    yield look_up_batch(pending)


def _score_block(
    _block: int, arrays: Arrays, parcels: list[bytes], shared: Broadcast
) -> Batches:
    model, offsets = shared.value, arrays["offsets"]
    ngram_codes = np.empty((2 * model.order - 3, offsets[-1]), np.uint16)
    code_probs = code_book(model.bits)
    for (*_request, counts, starts), payload in zip(
        _distinct_ngrams(arrays, model.order, len(model.trie_files)), parcels
    ):
        ngram_codes[:, starts] = unpack_columns([payload]).repeat(counts, axis=1)

    (codes,), (_ids, counts, follower_counts) = unpack_columns(
        [arrays["codes"]]
    ), unpack_columns([arrays["words"]])
    contexts, tokens = codes[:-1], codes[1:]
    unigram_probs = (counts + 1) / (model.tokens + model.words + 1)
    backoff_weights = np.where(
        counts, model.discount * follower_counts / counts.clip(1), 1
    )
    probs = (
        code_probs[ngram_codes[0]] * (model.tokens / counts.clip(1))[contexts]
        + backoff_weights[contexts] * unigram_probs[tokens]
    )
    for shift, (backoff_codes, prob_codes) in enumerate(
        zip(ngram_codes[1::2], ngram_codes[2::2]), start=1
    ):
        probs[shift:] = (
            code_probs[prob_codes[:-shift]]
            + code_probs[backoff_codes[:-shift]] * probs[shift:]
        )
    yield pa.record_batch(
        {
            "doc_id": decode_doc_ids(arrays),
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(
                (counts > 0)[tokens], offsets[:-1], dtype=np.int64
            ),
            "base_score": np.add.reduceat(
                np.log10(unigram_probs)[tokens], offsets[:-1]
            ),
            "score": np.add.reduceat(np.log10(probs.clip(max=1)), offsets[:-1]),
        }
    )


def _serve_lookups(
    copy: int, batches: Batches, look_up: Callable, shared: Broadcast, shards: int
) -> Batches:
    return look_up(copy % shards, batches, shared.value)


def _query_shards(
    requests_df: DataFrame,
    look_up: Callable,
    shared: Broadcast,
    shards: int,
    tasks: int,
) -> DataFrame:
    """Look up each request in its shard. If the input is much larger than the model, several tasks serve each shard."""
    num_replicas = max(tasks // shards, 1)
    owner = F.col("owner") + shards * F.pmod(F.xxhash64("block"), F.lit(num_replicas))
    partitioned_df = repartition_evenly(
        requests_df.withColumn("owner", owner), "owner", shards * num_replicas
    )
    return map_groups(
        partitioned_df, "owner", _serve_lookups, MESSAGE_SCHEMA, look_up, shared, shards
    )


def _write_shards(
    parcels: DataFrame, shards: int, write_fn: Callable, *args: object
) -> DataFrame:
    """Shuffle messages to their shard's writer. A placeholder row per shard ensures empty shards are written too."""
    placeholders_df = parcels.sparkSession.range(shards).toDF("owner")
    partitioned_df = repartition_evenly(
        parcels.unionByName(placeholders_df, allowMissingColumns=True), "owner", shards
    )
    return map_groups(partitioned_df, "owner", write_fn, _SHARD_FILE_SCHEMA, *args)


def _collect_shard_manifest(manifest_df: DataFrame) -> dict[str, list]:
    return manifest_df.drop("parcels").toArrow().sort_by("shard").to_pydict()


@contextmanager
def _word_blocks(
    texts: DataFrame, block_bytes: int, vocabulary_shards: int
) -> Iterator[BlockStore]:
    with ScratchDir(texts.sparkSession, "words") as scratch:
        folder = qualify_path(texts.sparkSession, scratch.new_folder())
        manifest_df = map_batches(
            texts,
            _write_token_blocks,
            BLOCK_MANIFEST_SCHEMA,
            folder,
            block_bytes,
            vocabulary_shards,
        )
        yield BlockStore(scratch.stage(manifest_df), folder)


def _with_word_ids(
    blocks: BlockStore, shared: Broadcast, scratch: ScratchDir
) -> BlockStore:
    """Return the blocks enriched with each word's id, count and follower count from the vocabulary."""
    shard_and_task_counts = (
        len(shared.value.vocabulary_files),
        blocks.count // _BLOCKS_PER_VOCABULARY_SHARD,
    )
    responses_df = _query_shards(
        blocks.parcels(), _look_up_words, shared, *shard_and_task_counts
    )
    folder = qualify_path(responses_df.sparkSession, scratch.new_folder())
    return BlockStore(
        scratch.stage(
            blocks.deliver(responses_df, _store_words, BLOCK_MANIFEST_SCHEMA, folder)
        ),
        folder,
    )


def train_ngram_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    discount: float = 0.75,
    bits: int = 10,
    block_bytes: int | None = None,
) -> NgramModel:
    """Train a model on all n-grams in ``docs`` and save it to ``folder``, which must not already contain one.

    Probabilities are quantised to ``bits`` bits. Each task holds the tokens of about ``block_bytes`` of
    text, or of one longer text. A null or empty text counts as one end token, duplicates are all counted,
    and document ids are ignored. Empty input produces a model for which every token is out of vocabulary.
    """
    if order < 2 or not 0 < discount < 1 or not 2 <= bits <= 16:
        raise ValueError(
            "the order must be at least 2, the discount between 0 and 1, and bits from 2 to 16"
        )
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    texts = docs.select(F.lit(0).cast("long").alias("doc_id"), text_or_empty())
    manifest = SnapshotTable(spark, f"{folder}/manifest")
    if manifest.versions():
        raise FileExistsError(f"{folder} already holds a model")
    corpus_bytes = total_bytes(texts)
    block_bytes = block_bytes or choose_block_bytes(corpus_bytes)
    vocabulary_shards = max(
        math.ceil(corpus_bytes / block_bytes / _BLOCKS_PER_VOCABULARY_SHARD), 1
    )

    with eager_shuffle_cleanup(spark), ScratchDir(spark, "ngrams") as scratch:
        with _word_blocks(texts, block_bytes, vocabulary_shards) as blocks:
            vocabulary_manifest = _collect_shard_manifest(
                _write_shards(
                    blocks.parcels(), vocabulary_shards, _write_vocabulary, folder
                )
            )
            totals = sum(vocabulary_manifest["words"]), sum(
                vocabulary_manifest["tokens"]
            )
            model = NgramModel(
                folder,
                order,
                discount,
                bits,
                *totals,
                vocabulary_manifest["file"],
                [],
                [],
            )
            broadcast_model = spark.sparkContext.broadcast(model)
            blocks = _with_word_ids(blocks, broadcast_model, scratch)

        trie_shards = max(math.ceil(model.tokens * _BYTES_PER_TOKEN / block_bytes), 1)
        ngrams_df = blocks.deliver(
            None, _emit_ngrams, MESSAGE_SCHEMA, order, trie_shards
        )
        tries_df = scratch.stage(
            _write_shards(ngrams_df, trie_shards, _write_trie, broadcast_model)
        )
        followers_df = _write_shards(
            tries_df.select(F.inline("parcels")),
            vocabulary_shards,
            _write_followers,
            folder,
        )
        model = model._replace(
            follower_files=_collect_shard_manifest(followers_df)["file"],
            trie_files=_collect_shard_manifest(tries_df)["file"],
        )
    manifest.replace(spark.createDataFrame([model[1:]], _MANIFEST_SCHEMA).coalesce(1))
    return model


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load the model that :func:`train_ngram_model` saved to ``folder``."""
    return NgramModel(
        qualify_path(spark, folder),
        *SnapshotTable(spark, f"{folder}/manifest").read().first(),
    )


def score_texts(
    docs: DataFrame, model: NgramModel, block_bytes: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the whole text. ``base_score`` is the same under the unigram
    model with add-one smoothing and a single entry for all out-of-vocabulary words. A null or empty text
    counts as one end token. Document ids are passed through, so duplicate and null ids are allowed.
    """
    spark = docs.sparkSession
    texts = docs.select(doc_id(), text_or_empty())
    broadcast_model = spark.sparkContext.broadcast(model)
    trie_shards = len(model.trie_files)
    block_bytes = block_bytes or choose_block_bytes(total_bytes(texts))
    with eager_shuffle_cleanup(spark), _word_blocks(
        texts, block_bytes, len(model.vocabulary_files)
    ) as blocks:
        blocks = _with_word_ids(blocks, broadcast_model, ScratchDir(spark, "scoring"))

    requests_df = blocks.deliver(
        None, _emit_ngrams, MESSAGE_SCHEMA, model.order, trie_shards
    )
    responses_df = _query_shards(
        requests_df, _look_up_ngrams, broadcast_model, trie_shards, blocks.count
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scores_df = blocks.deliver(responses_df, _score_block, schema, broadcast_model)
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
