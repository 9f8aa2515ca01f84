"""Retrieve benchmark passages using latent semantic indexing.

A benchmark is split into blocks of items, and each block gets a latent space over its own vocabulary:
the top right singular vectors of the TF-IDF matrix of its passages and all corpus passages, computed
with randomized SVD (Halko, Martinsson and Tropp, 2011). The matrix stays on the executors, which
multiply it by tall-and-skinny matrices; only the products are collected to the driver. Splitting into
blocks keeps each space expressive enough to distinguish its passages, regardless of benchmark size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.arrays import (
    group_indices,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from cartlens.llm.corpus import total_bytes
from cartlens.llm.tasks import (
    Batches,
    column_values,
    map_batches,
    map_groups,
    split_text_batches,
)
from cartlens.llm.words import normalized_words

# Corpus passages are sliding windows of two strides. They overlap so text at a passage boundary is not missed.
STRIDE_WORDS = 16
PASSAGE_WORDS = 2 * STRIDE_WORDS
SLICE_BYTES = 1 << 18

_OVERSAMPLING = 10
# A task emits its full product regardless of input size, so give it this many bytes of text per matrix element.
_TEXT_BYTES_PER_CELL = 128
# Weight of the corpus in the SVD, relative to the weight of the block's own passages.
_CORPUS_WEIGHT = 0.25


class BenchmarkBlock:
    """A block of benchmark items encoded as sequences of term IDs. ID 0 represents out-of-vocabulary words."""

    def __init__(self, items: pa.RecordBatch) -> None:
        self.item_ids = items["item_id"].to_pylist()
        self.words, self.item_offsets = normalized_words(items["text"])
        answer_words, self.answer_offsets = normalized_words(items["answer"])
        self._vocabulary = np.union1d(self.words, answer_words)
        self.terms, self.answer_terms = self.terms_of(self.words), self.terms_of(
            answer_words
        )
        self.passage_bounds = even_passage_bounds(self.item_offsets)
        self.size = len(self._vocabulary) + 1

    @cached_property
    def _lookup(self) -> pd.Index:
        return pd.Index(self._vocabulary)

    def terms_of(self, words: np.ndarray) -> np.ndarray:
        """Return the term ID for each word hash."""
        return self._lookup.get_indexer(words) + 1


def even_passage_bounds(offsets: np.ndarray) -> np.ndarray:
    """Return the offsets that split each text into the minimum number of evenly sized passages."""
    lengths = np.diff(offsets)
    counts = -(-lengths // PASSAGE_WORDS)
    text_ids = segment_ids(counts)
    return np.append(
        offsets[text_ids]
        + concat_ranges(0, counts) * lengths[text_ids] // counts[text_ids],
        offsets[-1],
    )


class Strides:
    """A matrix layout for tokenized texts, with one stride per row and a padding row after each text."""

    def __init__(self, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        row_counts = -(-lengths // STRIDE_WORDS) + 1
        self.text = segment_ids(row_counts)
        self.first_word = STRIDE_WORDS * concat_ranges(0, row_counts)
        self._cells = concat_ranges(
            STRIDE_WORDS * lengths_to_offsets(row_counts)[:-1], lengths
        )

    def arrange(self, terms: np.ndarray) -> np.ndarray:
        """Return the term IDs as a zero-padded matrix with one stride per row."""
        padded = np.zeros(len(self.text) * STRIDE_WORDS, np.int32)
        padded[self._cells] = terms
        return padded.reshape(-1, STRIDE_WORDS)


class LatentIndex:
    """An index of a block's passages, projected into its latent space."""

    def __init__(
        self, block: BenchmarkBlock, idf: np.ndarray, basis: np.ndarray
    ) -> None:
        self.block, self.idf = block, idf
        self._term_vectors = np.ascontiguousarray(idf[:, None] * basis, np.float32)
        passage_vectors = np.add.reduceat(
            self._term_vectors[block.terms], block.passage_bounds[:-1]
        )
        self._lengths = np.linalg.norm(passage_vectors, axis=1).clip(1e-12)
        self._directions = np.ascontiguousarray(passage_vectors.T / self._lengths)

    def candidates(
        self, strides: np.ndarray, min_cosine: float, min_projection_ratio: float
    ) -> tuple[np.ndarray, ...]:
        """Return the corpus start stride, benchmark passage index and cosine similarity of each similar pair.

        Cosine similarity ignores magnitude, so a single shared word can produce a high score. The corpus
        passage's projection onto the benchmark passage must therefore also be at least
        ``min_projection_ratio`` times the benchmark passage's norm.
        """
        stride_vectors = self._term_vectors.take(strides[:, 0], axis=0)
        for column in strides.T[1:]:
            stride_vectors += self._term_vectors.take(column, axis=0)
        passage_vectors = stride_vectors[:-1] + stride_vectors[1:]
        projections = passage_vectors @ self._directions
        stride_ids, passage_ids = np.divmod(
            np.flatnonzero(projections >= min_projection_ratio * self._lengths),
            len(self._lengths),
        )
        cosine = projections[stride_ids, passage_ids] / np.linalg.norm(
            passage_vectors[stride_ids], axis=1
        ).clip(1e-12)
        is_similar = cosine >= min_cosine
        return stride_ids[is_similar], passage_ids[is_similar], cosine[is_similar]

    def cosine(self, terms: np.ndarray, position: int) -> float:
        """Return the cosine similarity between a corpus passage and the benchmark passage at term ``position``."""
        vector = self._term_vectors[terms].sum(axis=0)
        passage_id = (
            np.searchsorted(self.block.passage_bounds, position, side="right") - 1
        )
        return float(
            vector
            @ self._directions[:, passage_id]
            / max(np.linalg.norm(vector), 1e-12)
        )


def _count_strides(batches: Batches, blocks: Broadcast) -> Batches:
    """Count the strides containing each term of each block. Index 0 holds the total stride count."""
    stride_counts = {
        block_id: np.zeros(block.size, np.int64)
        for block_id, block in blocks.value.items()
    }
    total_strides = 0
    for batch in split_text_batches(batches, SLICE_BYTES):
        words, offsets = normalized_words(batch["text"])
        layout = Strides(offsets)
        total_strides += len(layout.text) - batch.num_rows
        for block_id, block in blocks.value.items():
            stride_terms = np.sort(layout.arrange(block.terms_of(words)))
            stride_terms[:, 1:] *= stride_terms[:, 1:] != stride_terms[:, :-1]
            stride_counts[block_id] += np.bincount(
                stride_terms.ravel(), minlength=block.size
            )
    for block_id, counts in stride_counts.items():
        counts[0] = total_strides
        yield _block_row(block_id, counts)


def _block_row(number: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"block": [number], "values": [values.astype(np.float64).tobytes()]}
    )


def _sum_arrays(number: int, batches: Batches) -> Batches:
    yield _block_row(
        number,
        sum(np.frombuffer(values) for (values,) in column_values(batches, "values")),
    )


def _sums_by_block(partial_sums: DataFrame, fan_in: int = 64) -> dict[int, np.ndarray]:
    """Sum the per-task arrays with a two-stage salted aggregation and collect one array per block."""
    schema = "block long, values binary"
    salted = partial_sums.withColumn(
        "block", F.col("block") * fan_in + F.spark_partition_id() % fan_in
    )
    subtotals = map_groups(salted, "block", _sum_arrays, schema).withColumn(
        "block", F.expr(f"block div {fan_in}")
    )
    totals = map_groups(subtotals, "block", _sum_arrays, schema)
    return {block_id: np.frombuffer(values) for block_id, values in totals.collect()}


def compute_idf(
    texts: DataFrame, blocks: Mapping[int, BenchmarkBlock]
) -> dict[int, np.ndarray]:
    """Compute IDF weights for each block's terms, treating every stride in ``texts`` as a document."""
    blocks_bc = texts.sparkSession.sparkContext.broadcast(blocks)
    stride_counts = _sums_by_block(
        map_batches(
            texts.select("text"), _count_strides, "block long, values binary", blocks_bc
        )
    )
    idf = {}
    for block_id, block in blocks.items():
        counts = stride_counts.get(block_id, np.zeros(block.size))
        idf[block_id] = np.append(0, 1 + np.log((1 + counts[0]) / (1 + counts[1:])))
    return idf


def _sparse_product(
    row_lengths: np.ndarray, columns: np.ndarray, values: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply a sparse matrix by ``dense``. Entries are in row-major order, with ``row_lengths`` entries per row."""
    product = np.zeros((len(row_lengths), dense.shape[1]), np.float32)
    row_offsets = lengths_to_offsets(row_lengths)
    for length, rows in group_indices(row_lengths):
        if length:
            entries = row_offsets[rows, None] + np.arange(length)
            product[rows] = (
                values[entries][:, None] @ dense.take(columns[entries], axis=0)
            )[:, 0]
    return product


class _NormalizedTfidfMatrix:
    """A sparse matrix ``A`` with one L2-normalized TF-IDF row per passage."""

    def __init__(self, terms: np.ndarray, bounds: np.ndarray, idf: np.ndarray) -> None:
        self.count = len(bounds) - 1
        indices, term_freqs = np.unique(
            (segment_ids(np.diff(bounds)) * len(idf) + terms)[terms > 0],
            return_counts=True,
        )
        self._rows, self._terms = np.divmod(indices, len(idf))
        weights = term_freqs * idf[self._terms]
        norms = np.sqrt(np.bincount(self._rows, weights**2)).clip(1e-12)
        self._values = (weights / norms[self._rows]).astype(np.float32)

    def _times(self, dense: np.ndarray) -> np.ndarray:
        return _sparse_product(
            np.bincount(self._rows, minlength=self.count),
            self._terms,
            self._values,
            dense,
        )

    def gram_product(self, dense: np.ndarray) -> np.ndarray:
        """Return ``A.T @ A @ dense``."""
        column_lengths = np.bincount(self._terms, minlength=len(dense))
        term_order = np.argsort(self._terms)
        return _sparse_product(
            column_lengths,
            self._rows[term_order],
            self._values[term_order],
            self._times(dense),
        )

    def projected_gram(self, dense: np.ndarray) -> np.ndarray:
        """Return ``dense.T @ A.T @ A @ dense``."""
        projected = self._times(dense)
        return projected.T @ projected


def _sum_partial_products(
    batches: Batches, factors: Broadcast, product_of: Callable
) -> Batches:
    """Yield one array per key: this task's passage count followed by the flattened sum of its products.

    Rows with a null block belong to the corpus. Block ``n`` uses key ``2 * n`` for its own passages
    and ``2 * n + 1`` for corpus passages.
    """
    sums = {}
    for batch in split_text_batches(batches, SLICE_BYTES):
        row_block_ids = batch["block"].fill_null(-1).to_numpy()
        for source_block_id in np.unique(row_block_ids).tolist():
            words, offsets = normalized_words(
                batch["text"].filter(row_block_ids == source_block_id)
            )
            bounds = even_passage_bounds(offsets)
            is_corpus = source_block_id < 0
            for block_id in (
                factors.value if is_corpus else factors.value.keys() & {source_block_id}
            ):
                block, idf, subspace = factors.value[block_id]
                tfidf = _NormalizedTfidfMatrix(block.terms_of(words), bounds, idf)
                key, product = 2 * block_id + is_corpus, product_of(tfidf, subspace)
                if key not in sums:
                    sums[key] = np.zeros(1 + product.size)
                sums[key][0] += tfidf.count
                sums[key][1:] += product.ravel()
    yield from (_block_row(key, values) for key, values in sums.items())


def latent_bases(
    texts: DataFrame,
    blocks: Mapping[int, BenchmarkBlock],
    idf: Mapping[int, np.ndarray],
    rank: int,
    passes: int = 1,
) -> dict[int, np.ndarray]:
    """Compute up to ``rank`` top right singular vectors per block, returned as the columns of a matrix.

    ``texts`` contains the ``text`` and ``block`` of the benchmark items, plus the full corpus with a null
    block. ``passes`` power iterations refine a random subspace, and a final pass rotates its basis to
    align with the singular vectors.
    """
    sc = texts.sparkSession.sparkContext
    subspaces = {
        block_id: np.random.default_rng(block_id).standard_normal(
            (block.size, min(rank + _OVERSAMPLING, block.size))
        )
        for block_id, block in blocks.items()
    }
    bytes_per_task = _TEXT_BYTES_PER_CELL * max(
        sum(subspace.size for subspace in subspaces.values()), 1
    )
    texts = texts.coalesce(
        max(total_bytes(texts) // bytes_per_task, sc.defaultParallelism)
    )

    def multiply(
        product_of: Callable, matrices: Mapping[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        factors_bc = sc.broadcast(
            {
                n: (blocks[n], idf[n], matrices[n].astype(np.float32, "C"))
                for n in blocks
            }
        )
        sums = _sums_by_block(
            map_batches(
                texts,
                _sum_partial_products,
                "block long, values binary",
                factors_bc,
                product_of,
            )
        )
        factors_bc.unpersist()
        totals = {}
        for key, values in sorted(sums.items()):
            block_id, is_corpus = divmod(key, 2)
            weight = (
                _CORPUS_WEIGHT
                / max(values[0] / len(blocks[block_id].passage_bounds), 1)
                if is_corpus
                else 1.0
            )
            totals[block_id] = totals.get(block_id, 0.0) + weight * values[1:].reshape(
                -1, matrices[block_id].shape[1]
            )
        return totals

    for _ in range(passes):
        subspaces = {
            n: np.linalg.qr(product).Q
            for n, product in multiply(
                _NormalizedTfidfMatrix.gram_product, subspaces
            ).items()
        }
    bases = {}
    for block_id, gram in multiply(
        _NormalizedTfidfMatrix.projected_gram, subspaces
    ).items():
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
        bases[block_id] = (
            subspaces[block_id] @ eigenvectors[:, is_significant][:, ::-1][:, :rank]
        )
    return bases
