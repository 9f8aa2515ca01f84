"""Exact multi-phrase search using rolling hashes over word sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from cartlens.llm.arrays import group_indices, concat_ranges, run_bounds

# Maximum number of leading words in a phrase's lookup key. This bounds the lookups per word of text.
_KEY_WORDS = 8
_HASH_BASE = 0x9E3779B97F4A7C15


class _RollingHash:
    """Position-independent polynomial hash of word n-grams."""

    def __init__(self, words: np.ndarray) -> None:
        powers, self._inverse_powers = (
            np.full(len(words), base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        self._sums = np.append(np.uint64(0), np.cumsum(words * powers))

    def of_length(self, length: int) -> np.ndarray:
        """Return the hash of every n-gram of ``length`` words, indexed by start position."""
        window_sums = self._sums[length:] - self._sums[:-length]
        return window_sums * self._inverse_powers[: len(window_sums)]


class PhraseIndex:
    """Hash index of phrases, defined by ``starts`` and positive ``lengths`` in an array of word hashes."""

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._words = words
        self.starts = starts
        self.lengths = lengths
        self._tables, hasher = {}, _RollingHash(words)
        for key_length, phrase_ids in group_indices(lengths.clip(max=_KEY_WORDS)):
            keys = hasher.of_length(key_length)[starts[phrase_ids]]
            order = np.argsort(keys, kind="stable")
            bounds = run_bounds(keys[order])
            self._tables[key_length] = (
                pd.Index(keys[order[bounds[:-1]]]),
                bounds,
                phrase_ids[order],
            )

    def candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, word offset, phrase id) for each candidate match.

        There are no false negatives. Use :meth:`is_at` to filter out false positives.
        """
        hasher = _RollingHash(words)
        for key_length, (keys, bounds, phrase_ids) in self._tables.items():
            buckets = keys.get_indexer(hasher.of_length(key_length))
            hits = np.flatnonzero(buckets >= 0)
            rows = np.searchsorted(offsets, hits, side="right") - 1
            for row, start, bucket in zip(
                rows.tolist(), (hits - offsets[rows]).tolist(), buckets[hits].tolist()
            ):
                for phrase_id in phrase_ids[
                    bounds[bucket] : bounds[bucket + 1]
                ].tolist():
                    yield row, start, phrase_id

    def is_at(self, phrase_id: int, text: np.ndarray, start: int) -> bool:
        """Return whether the full phrase matches ``text`` at word offset ``start``."""
        length = self.lengths[phrase_id]
        return np.array_equal(
            text[start:][:length], self._words[self.starts[phrase_id] :][:length]
        )


def build_ngram_index(words: np.ndarray, offsets: np.ndarray, n: int) -> PhraseIndex:
    """Index all word n-grams, deduplicated per text. Non-empty texts shorter than ``n`` words are indexed whole."""
    text_lengths = np.diff(offsets)
    starts = concat_ranges(offsets[:-1], (text_lengths - n + 1).clip(0))
    text_ids = np.searchsorted(offsets, starts, side="right")
    ngrams = pd.DataFrame(
        {"text": text_ids, "hash": _RollingHash(words).of_length(n)[starts]}
    )
    starts = starts[~ngrams.duplicated().to_numpy()]
    short_rows = np.flatnonzero((text_lengths > 0) & (text_lengths < n))
    phrase_lengths = np.append(np.full_like(starts, n), text_lengths[short_rows])
    return PhraseIndex(words, np.append(starts, offsets[short_rows]), phrase_lengths)
