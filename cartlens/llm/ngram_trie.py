"""Build and query one shard of an Elias-Fano encoded n-gram trie (Pibiri and Venturini, 2017).

Level ``k`` stores the last word of each ``k``-gram, grouped by context. Each word id is offset by the
last value before its group, which makes the whole level one ascending sequence. Monotone pointers
map each context to its group, so finding a word in a group takes one successor search.

Each node also stores two quantised values for interpolated absolute discounting: its discounted
probability given its context (``shares``), and its backoff weight as a context itself (``leftovers``).
Bigrams with the same first word span many shards, so their counts are normalised by corpus size instead.
"""

from __future__ import annotations

import numpy as np

from cartlens.llm import elias_fano
from cartlens.llm.array_files import Arrays, add_prefix, extract_by_prefix
from cartlens.llm.arrays import lengths_to_offsets, is_run_start
from cartlens.llm.elias_fano import EliasFano, pack_fields, read_fields

# Word id used for out-of-vocabulary words and for padding past the end of a text.
NULL_WORD_ID = 0
# Quantisation levels are log-spaced over this many orders of magnitude below 1.
LOG10_RANGE = 15


def code_book(bits: int) -> np.ndarray:
    """Return the lookup table from code to probability. The first entry is 1 and the last is 0."""
    return np.append(np.logspace(0, -LOG10_RANGE, (1 << bits) - 1), 0)


def quantise(probabilities: np.ndarray, bits: int) -> dict[str, np.ndarray]:
    """Quantise positive probabilities to codes of ``bits`` bits.

    Most n-grams occur once and share a default code, so only the exceptions are stored, marked by a bitmap.
    """
    max_code = (1 << bits) - 2
    codes = (
        np.rint(-np.log10(probabilities) * max_code / LOG10_RANGE)
        .clip(0, max_code)
        .astype(np.int64)
    )
    default_code = np.bincount(codes, minlength=1).argmax(keepdims=True)
    bitmap = np.packbits(
        np.pad(codes != default_code, (0, -len(codes) % 64)), bitorder="little"
    ).view("<u8")
    rank_index = lengths_to_offsets(np.bitwise_count(bitmap)).astype("<u4")
    return {
        "usual": default_code,
        "unusual": bitmap,
        "before": rank_index,
        "codes": pack_fields(codes[codes != default_code], bits),
    }


def read_codes(arrays: Arrays, bits: int, positions: np.ndarray) -> np.ndarray:
    """Read the codes at ``positions`` from the output of :func:`quantise`."""
    prefix_bits = arrays["unusual"][positions >> 6] << (63 - (positions & 63)).view(
        np.uint64
    )
    ranks = arrays["before"][positions >> 6].astype(np.int64) + np.bitwise_count(
        prefix_bits << np.uint64(1)
    )
    codes = read_fields(arrays["codes"], bits, ranks).view(np.int64)
    return np.where(prefix_bits >> np.uint64(63), codes, arrays["usual"])


def lexical_order(ngrams: np.ndarray) -> np.ndarray:
    """Return the indices that sort the columns lexicographically. Each pass packs ranks and the next row into a key."""
    base = int(ngrams.max(initial=0)) + 1
    if base >= 1 << 31:
        return np.lexsort(ngrams[::-1])
    sort_key = ngrams[0] * base + ngrams[1]
    sort_order = pass_order = np.argsort(sort_key)
    for row in ngrams[2:]:
        sort_key = (
            np.cumsum(is_run_start(sort_key[pass_order])) * base + row[sort_order]
        )
        pass_order = np.argsort(sort_key, kind="stable")
        sort_order = sort_order[pass_order]
    return sort_order


def build_trie(
    ngrams: np.ndarray,
    counts: np.ndarray,
    total_tokens: int,
    discount: float,
    bits: int,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Build a trie shard and return its arrays and each first word's distinct follower count within the shard.

    The columns of ``ngrams`` must be sorted and may contain duplicates. ``total_tokens`` covers the whole corpus.
    """
    is_new = is_run_start(ngrams[0])
    arrays = add_prefix("words1", elias_fano.encode(ngrams[0][is_new], searchable=True))
    context_counts = np.full(is_new.sum(), total_tokens)
    follower_counts = None
    for level in range(2, len(ngrams) + 1):
        has_word = ngrams[level - 1] != NULL_WORD_ID
        parents = np.cumsum(is_new)[has_word] - 1
        ngrams = ngrams[:, has_word]
        counts = counts[has_word]
        is_new = is_run_start(parents, ngrams[level - 1])
        parents = parents[is_new]
        words = ngrams[level - 1][is_new] + 1
        node_counts = np.add.reduceat(counts, np.flatnonzero(is_new))

        num_children = np.bincount(parents, minlength=len(context_counts))
        pointers = lengths_to_offsets(num_children)
        bases = lengths_to_offsets(
            np.append(0, words)[pointers[1:]] * (num_children > 0)
        )
        arrays |= add_prefix(f"pointers{level}", elias_fano.encode(pointers))
        arrays |= add_prefix(
            f"words{level}",
            elias_fano.encode(np.append(0, bases[parents] + words), searchable=True),
        )
        arrays |= add_prefix(
            f"shares{level}",
            quantise((node_counts - discount) / context_counts[parents], bits),
        )
        if level == 2:
            follower_counts = num_children
        else:
            backoff_weights = np.where(
                num_children, discount * num_children / context_counts, 1
            )
            arrays |= add_prefix(
                f"leftovers{level - 1}", quantise(backoff_weights, bits)
            )
        context_counts = node_counts
    return arrays, follower_counts


class TrieShard:
    """Looks up n-grams in the arrays produced by :func:`build_trie`."""

    def __init__(self, arrays: Arrays, order: int, bits: int) -> None:
        self._arrays, self._bits = arrays, bits
        self._words = {
            level: EliasFano(extract_by_prefix(f"words{level}", arrays))
            for level in range(1, order + 1)
        }
        self._pointers = {
            level: EliasFano(extract_by_prefix(f"pointers{level}", arrays))
            for level in range(2, order + 1)
        }

    def _children(
        self, level: int, parents: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the child node index for each (parent, word) pair, or -1 if not found."""
        if level == 1:
            position, is_equal = self._words[1].successor(words)
            return np.where(is_equal, position, -1)
        is_new = is_run_start(parents)
        contexts = parents[is_new]
        context_indices = np.cumsum(is_new) - 1
        begin = self._pointers[level].at(contexts)
        end = self._pointers[level].at(contexts + 1)
        position, is_equal = self._words[level].successor(
            self._words[level].at(begin)[context_indices] + words + 1
        )
        return np.where(is_equal & (position <= end[context_indices]), position - 1, -1)

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return codes for each column's prefixes of two or more words: probability, backoff, ..., probability.

        Unseen n-grams get the codes for probability 0 and backoff weight 1. Adjacent columns with a
        common prefix share searches, so sorted input is fastest.
        """
        matched = np.arange(ngrams.shape[1])
        parents = np.zeros(ngrams.shape[1], np.int64)
        rows = []
        for level, row in enumerate(ngrams, start=1):
            words = row[matched]
            is_new = is_run_start(parents, words)
            nodes = self._children(level, parents[is_new], words[is_new])[
                np.cumsum(is_new) - 1
            ]
            matched = matched[nodes >= 0]
            parents = nodes[nodes >= 0]
            for name, unseen_code in (
                (f"shares{level}", (1 << self._bits) - 1),
                (f"leftovers{level}", 0),
            ):
                if codes := extract_by_prefix(name, self._arrays):
                    rows.append(np.full(ngrams.shape[1], unseen_code, np.uint16))
                    rows[-1][matched] = read_codes(codes, self._bits, parents)
        return np.array(rows)
