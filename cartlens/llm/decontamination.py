"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

Every document passage is projected into the latent spaces of :mod:`cartlens.llm.latent_index` and
compared with the benchmark passages by cosine similarity. Each candidate is then verified against
its surrounding words. Its *overlap* is the weighted longest common subsequence (LCS) with the item,
as a fraction of the item's weight. Words are IDF-weighted, so stop words contribute little.

High overlap indicates a copy. Moderate overlap indicates a paraphrase if the item's answer is also
present. A long contiguous run of the item's words is a quotation, regardless of overlap. Cosine
retrieval can miss quotations, so every n-gram of that length is also matched exactly, as is every
shorter item.

Items too short for overlap to be meaningful use exact matching only.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.arrays import group_indices
from cartlens.llm.corpus import doc_id, document_key, text_hash, unicode_text
from cartlens.llm.latent_index import (
    PASSAGE_WORDS,
    SLICE_BYTES,
    BenchmarkBlock,
    LatentIndex,
    Strides,
    compute_idf,
    latent_bases,
)
from cartlens.llm.phrases import PhraseIndex, build_ngram_index
from cartlens.llm.tasks import Batches, map_batches, split_text_batches
from cartlens.llm.words import HAN_RANGE, UNSPACED_SCRIPT_RANGES, normalized_words
from cartlens.sources.files import ScratchDir

_LEAK_SCHEMA = "doc_id long, text_hash long, item_id long, first_word long, cosine double, overlap double, has_answer boolean"
_LEAK_TYPES = (pa.int64(),) * 4 + (pa.float64(),) * 2 + (pa.bool_(),)
# Long items are verified on an excerpt of this many words on either side of the retrieved passage's start.
_EXCERPT_RADIUS = 64
# Maximum number of words (e.g. "the answer is") allowed between a short item and its answer.
_ANSWER_GAP = 8
_CHARS_PER_WORD = 8
_SENTENCE_BOUNDARY = re.compile(r'[\r\n\t.?!:;"“”«»。？！：「」]')


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for :func:`find_leaks`.

    The IDF computation, the decomposition and the search each cover all documents. Each pass over
    the corpus handles ``blocks_per_pass`` blocks of about ``block_words`` benchmark words, which
    bounds the amount of data collected and broadcast.
    """

    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.45
    answer_share: float = 0.7
    quotation_words: int = 20
    min_item_words: int = 8
    min_cosine: float = 0.4
    min_presence: float = 0.4
    rank: int = 128
    block_words: int = 10_000
    blocks_per_pass: int = 16


def weighted_lcs(
    item_terms: np.ndarray, window: np.ndarray, weights: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of the two term arrays."""
    scores = np.zeros(len(window) + 1)
    for match_weights in (item_terms[:, None] == window) * weights[item_terms, None]:
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + match_weights)
        )
    return float(scores[-1])


def longest_common_substring(item_terms: np.ndarray, window: np.ndarray) -> int:
    """Return the length of the longest contiguous run of terms common to both arrays."""
    run_lengths = np.zeros(len(window) + 1, np.int64)
    max_length = 0
    for is_equal in item_terms[:, None] == window:
        run_lengths[1:] = (run_lengths[:-1] + 1) * is_equal
        max_length = max(max_length, int(run_lengths.max()))
    return max_length


def _term_presence_mask(
    query_terms: np.ndarray, window: np.ndarray, vocab_size: int
) -> np.ndarray:
    is_present = np.zeros(vocab_size, bool)
    is_present[window] = True
    return is_present[query_terms]


def _weighted_fraction(weights: np.ndarray, mask: np.ndarray) -> float:
    return float(weights @ mask / weights.sum())


def _verify_match(
    index: LatentIndex,
    item_idx: int,
    block_pos: int,
    doc_terms: np.ndarray,
    doc_pos: int,
    search: LeakSearchConfig,
) -> tuple | None:
    """Verify a candidate that aligns ``block_pos`` near ``doc_pos``; return ``(overlap, has_answer)`` or None."""
    block = index.block
    radius = max(_EXCERPT_RADIUS, search.quotation_words)
    excerpt_start = max(block.item_offsets[item_idx], block_pos - radius)
    excerpt = block.terms[
        excerpt_start : min(block.item_offsets[item_idx + 1], block_pos + radius)
    ]
    expected_start = doc_pos - (block_pos - excerpt_start)
    margin = PASSAGE_WORDS + len(excerpt) // 2
    window_start = max(expected_start - margin, 0)
    window_stop = expected_start + len(excerpt) + margin
    window = doc_terms[window_start:window_stop]
    weights = index.idf[excerpt]
    # Prefilter on term presence, which rejects most candidates before any sequence alignment.
    is_present = _term_presence_mask(excerpt, window, block.size)
    may_be_quoted = b"\x01" * search.quotation_words in is_present.tobytes()
    is_quoted = (
        may_be_quoted
        and longest_common_substring(excerpt, window) >= search.quotation_words
    )
    if (
        not is_quoted
        and _weighted_fraction(weights, is_present) < search.paraphrase_overlap
    ):
        return None

    overlap = weighted_lcs(excerpt, window, index.idf) / weights.sum()
    answer = block.answer_terms[
        block.answer_offsets[item_idx] : block.answer_offsets[item_idx + 1]
    ]
    if not len(answer):
        answer = excerpt[-max(len(excerpt) // 4, 3) :]
    answer_mask = _term_presence_mask(
        answer, doc_terms[window_start : window_stop + len(answer)], block.size
    )
    has_answer = (
        _weighted_fraction(index.idf[answer], answer_mask) >= search.answer_share
    )
    if (
        not has_answer
        and block.item_offsets[item_idx + 1] - block.item_offsets[item_idx]
        < search.min_item_words
    ):
        return None
    min_overlap = search.paraphrase_overlap if has_answer else search.copy_overlap
    return (
        (round(overlap, 9), has_answer) if is_quoted or overlap >= min_overlap else None
    )


def _find_best_matches(
    index: LatentIndex,
    ngram_index: PhraseIndex,
    words: np.ndarray,
    offsets: np.ndarray,
    layout: Strides,
    search: LeakSearchConfig,
) -> Iterator:
    """Return the best verified match for each (document, item) pair."""
    block = index.block
    terms = index.block.terms_of(words)
    strides, passages, cosines = index.candidates(
        layout.arrange(terms), search.min_cosine, search.min_presence
    )
    block_positions = block.passage_bounds[passages]
    item_indices = (
        np.searchsorted(block.item_offsets, block_positions, side="right") - 1
    )
    candidates = (
        cosines,
        layout.text[strides],
        layout.first_word[strides],
        item_indices,
        block_positions,
    )
    best_matches: dict[tuple[int, int], tuple] = {}
    seen_alignments = set()
    for cosine, row, doc_pos, item_idx, block_pos in sorted(
        zip(*(column.tolist() for column in candidates)), reverse=True
    ):
        alignment = (
            row,
            item_idx,
            (doc_pos - block_pos) // PASSAGE_WORDS,
            (block_pos - block.item_offsets[item_idx]) // _EXCERPT_RADIUS,
        )
        best_overlap = best_matches.get((row, item_idx), (0, 0.0, 0.0))[2]
        if best_overlap < 1 and alignment not in seen_alignments:
            seen_alignments.add(alignment)
            result = _verify_match(
                index,
                item_idx,
                block_pos,
                terms[offsets[row] : offsets[row + 1]],
                doc_pos,
                search,
            )
            if result and result[0] > best_overlap:
                best_matches[row, item_idx] = (doc_pos, min(cosine, 1.0), *result)

    phrase_to_item = (
        np.searchsorted(block.item_offsets, ngram_index.starts, side="right") - 1
    ).tolist()
    for row, doc_pos, phrase_idx in ngram_index.candidates(words, offsets):
        item_idx = phrase_to_item[phrase_idx]
        if (row, item_idx) not in best_matches and ngram_index.is_at(
            phrase_idx, words[offsets[row] : offsets[row + 1]], doc_pos
        ):
            block_pos = ngram_index.starts[phrase_idx]
            doc_terms = terms[offsets[row] : offsets[row + 1]]
            if result := _verify_match(
                index, item_idx, block_pos, doc_terms, doc_pos, search
            ):
                best_matches[row, item_idx] = (
                    doc_pos,
                    min(
                        index.cosine(
                            doc_terms[doc_pos : doc_pos + PASSAGE_WORDS], block_pos
                        ),
                        1.0,
                    ),
                    *result,
                )
    return (
        (row, block.item_ids[item_idx], *match)
        for (row, item_idx), match in best_matches.items()
    )


def _build_leak_rows(batch: pa.RecordBatch, matches: Iterator[tuple]) -> Batches:
    if leak_rows := [
        (batch["doc_id"][row].as_py(), batch["text_hash"][row].as_py(), *match)
        for row, *match in matches
    ]:
        column_names = [column.split()[0] for column in _LEAK_SCHEMA.split(",")]
        yield pa.record_batch(
            list(map(pa.array, zip(*leak_rows), _LEAK_TYPES)), column_names
        )


def _search_batches(
    batches: Batches, indexes: Broadcast, search: LeakSearchConfig
) -> Batches:
    for batch in split_text_batches(batches, SLICE_BYTES):
        words, offsets = normalized_words(batch["text"])
        layout = Strides(offsets)
        matches = (
            match
            for index_pair in indexes.value
            for match in _find_best_matches(*index_pair, words, offsets, layout, search)
        )
        yield from _build_leak_rows(batch, matches)


class _ExactMatcher:
    """Exact matcher for benchmark items. In scripts without spaces, each character counts as a word."""

    def __init__(self, items: pa.RecordBatch) -> None:
        words, offsets = normalized_words(items["text"], UNSPACED_SCRIPT_RANGES)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        self._phrases = PhraseIndex(
            words, offsets[nonempty_rows], np.diff(offsets)[nonempty_rows]
        )
        self._item_ids = items["item_id"].take(nonempty_rows).to_pylist()
        answer_words, answer_offsets = normalized_words(
            items["answer"].take(nonempty_rows), UNSPACED_SCRIPT_RANGES
        )
        self._answers = np.split(answer_words, answer_offsets[1:-1])

    def leaks(self, texts: pa.Array, search: LeakSearchConfig) -> Iterator[tuple]:
        """Yield the first match for each (document, item) pair."""
        words, offsets = normalized_words(texts, UNSPACED_SCRIPT_RANGES)

        @cache
        def get_sentence_boundaries(row: int) -> set[int]:
            return set(
                normalized_words(
                    pa.array(_SENTENCE_BOUNDARY.split(texts[row].as_py())),
                    UNSPACED_SCRIPT_RANGES,
                )[1].tolist()
            )

        matched_pairs = set()
        for row, doc_pos, item_idx in self._phrases.candidates(words, offsets):
            doc_words = words[offsets[row] : offsets[row + 1]]
            if (row, item_idx) in matched_pairs or not self._phrases.is_at(
                item_idx, doc_words, doc_pos
            ):
                continue
            answer, match_end = self._answers[item_idx], doc_pos + int(
                self._phrases.lengths[item_idx]
            )
            if len(answer):
                answer_starts = range(match_end, match_end + _ANSWER_GAP + 1)
                is_leak = any(
                    np.array_equal(doc_words[start : start + len(answer)], answer)
                    for start in answer_starts
                )
            else:
                is_leak = match_end - doc_pos >= search.min_item_words or {
                    doc_pos,
                    match_end,
                } <= get_sentence_boundaries(row)
            if is_leak:
                matched_pairs.add((row, item_idx))
                yield row, self._item_ids[item_idx], doc_pos, 1.0, 1.0, True


def _search_batches_exact(
    batches: Batches, items: Broadcast, search: LeakSearchConfig
) -> Batches:
    for batch in split_text_batches(batches, SLICE_BYTES):
        yield from _build_leak_rows(batch, items.value.leaks(batch["text"], search))


def _word_count(column: str) -> Column:
    han = "-".join(HAN_RANGE)
    return F.regexp_count(
        column, F.lit(rf"[{han}]|[\p{{L}}\p{{M}}\p{{N}}&&[^\x80-\xBF{han}]]+")
    )


def _search_pass(
    texts: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    items_table = items.toArrow().sort_by(
        [("item_id", "ascending"), ("text", "ascending")]
    )
    blocks = {
        block_id: BenchmarkBlock(
            items_table.take(row_indices).combine_chunks().to_batches()[0]
        )
        for block_id, row_indices in group_indices(items_table["block"].to_numpy())
    }
    idf = compute_idf(texts, blocks)
    combined_texts = items.select("text", "block").unionByName(
        texts.select("text"), allowMissingColumns=True
    )
    bases = latent_bases(combined_texts, blocks, idf, search.rank)
    latent_indexes = [
        LatentIndex(blocks[block_id], idf[block_id], basis)
        for block_id, basis in bases.items()
    ]
    indexes = [
        (
            index,
            build_ngram_index(
                index.block.words, index.block.item_offsets, search.quotation_words
            ),
        )
        for index in latent_indexes
    ]
    return map_batches(
        texts,
        _search_batches,
        _LEAK_SCHEMA,
        texts.sparkSession.sparkContext.broadcast(indexes),
        search,
    )


def _exact_search_pass(
    texts: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    spark = texts.sparkSession
    items_table = items.toArrow()
    if not items_table.num_rows:
        return spark.createDataFrame([], _LEAK_SCHEMA)
    broadcast_matcher = spark.sparkContext.broadcast(
        _ExactMatcher(items_table.combine_chunks().to_batches()[0])
    )
    return map_batches(
        texts, _search_batches_exact, _LEAK_SCHEMA, broadcast_matcher, search
    )


def _has_enough_words(min_words: int) -> Column:
    """Return whether an item is long enough for overlap scoring. Answer words count if the item can be split into words."""
    word_count = _word_count("text")
    unspaced_ranges = "".join(
        "-".join(char_range)
        for char_range in UNSPACED_SCRIPT_RANGES
        if char_range != HAN_RANGE
    )
    is_segmentable = (word_count > 0) & ~F.col("text").rlike(f"[{unspaced_ranges}]")
    return (word_count >= min_words) | is_segmentable & (
        word_count + _word_count("answer") >= min_words
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per row of ``docs`` and benchmark item it contains, without shuffling any text.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``; if the answer is missing, the
    last quarter of the item is used instead. The result has ``doc_id``, ``text_hash``, ``item_id``, the
    ``first_word`` of the retrieved passage, its ``cosine``, ``overlap`` and ``has_answer``. If there are
    several matches, the one with the highest overlap is returned, with ties broken by highest cosine.

    Matching ignores case and punctuation, counts each Han character as a word, and never truncates
    documents. Null or empty texts and items never match. Duplicates in either input each produce
    their own rows, and null ids are preserved.

    Short phrases can match by chance, so an item with fewer than ``min_item_words`` words must appear
    with its answer or, if it has none, as a standalone sentence or line. If the item and answer
    combined are still too short, or the item is in a non-Han script without spaces, both must match
    exactly and ``cosine`` is 1. Each character of such a script then counts as a word.
    """
    spark = docs.sparkSession
    scratch = ScratchDir(spark, "decontamination")
    answer = (
        unicode_text("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    items = benchmark.select(F.col("item_id").cast("long"), unicode_text(), answer)
    is_long = _has_enough_words(search.min_item_words)
    long_word_count, short_char_count = items.agg(
        F.sum(F.when(is_long, _word_count("text") + _word_count("answer"))),
        F.sum(F.when(~is_long, F.char_length("text") + F.char_length("answer"))),
    ).first()
    num_blocks = math.ceil((long_word_count or 0) / search.block_words)
    num_exact_passes = math.ceil(
        (short_char_count or 0)
        / (_CHARS_PER_WORD * search.block_words * search.blocks_per_pass)
    )
    if not num_blocks and not num_exact_passes:
        return spark.createDataFrame([], _LEAK_SCHEMA)

    texts = docs.select(doc_id(), text_hash(), unicode_text())
    item_hash = F.xxhash64("item_id", "text")
    pass_results = []
    if num_blocks:
        long_items = items.filter(is_long).withColumn(
            "block", F.pmod(item_hash, F.lit(num_blocks))
        )
        for first_block in range(0, num_blocks, search.blocks_per_pass):
            pass_items = long_items.filter(
                F.col("block").between(
                    first_block, first_block + search.blocks_per_pass - 1
                )
            )
            pass_results.append(scratch.stage(_search_pass(texts, pass_items, search)))
    for pass_idx in range(num_exact_passes):
        pass_items = items.filter(
            ~is_long & (F.pmod(item_hash, F.lit(num_exact_passes)) == pass_idx)
        )
        pass_results.append(
            scratch.stage(_exact_search_pass(texts, pass_items, search))
        )
    return reduce(DataFrame.union, pass_results)


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, matched ``item_ids`` and maximum ``overlap`` for each row of ``docs``."""
    leaks_by_doc = leaks.groupBy(document_key("text_hash")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    return (
        docs.select(document_key(text_hash()))
        .join(leaks_by_doc, "document", "left")
        .select(
            "document.doc_id",
            F.isnotnull("overlap").alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks` detects a benchmark item."""
    contaminated_keys = find_leaks(docs, benchmark, search).select(
        document_key("text_hash")
    )
    keyed_docs = docs.select(document_key(text_hash()), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "document", "left_anti").select("row.*")
