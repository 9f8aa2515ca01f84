"""Compute exact token counts for every prefix of a text using dynamic programming.

Truncating a text changes its trailing tokens, so prefix counts cannot be derived from token
offsets. However, a token sequence is a valid byte-pair encoding if and only if every adjacent pair
is the encoding of its own bytes. Each prefix therefore has a unique last token, and its count is
one more than that of the prefix preceding that token. The resulting table supports truncation and
token budget queries without rerunning the tokenizer.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import models

from cartlens.llm.corpus import doc_id, unicode_text
from cartlens.llm.tasks import (
    Batches,
    map_batches,
    map_column,
    slice_bounds,
    split_text_batches,
)
from cartlens.llm.tokenizing import (
    SLICE_BYTES,
    ChunkCache,
    load_tokenizer,
    supports_chunked_encoding,
    broadcast_vocabulary,
)

_PAIR_CACHE_SIZE = 1_000_000
# Contractions that the byte-level pre-tokenizer splits in two when their last letter is truncated.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
_NO_TOKEN = -1


class PrefixCounter:
    """Builds prefix token count tables for a byte-level BPE vocabulary."""

    def __init__(self, vocabulary: bytes) -> None:
        tokenizer = load_tokenizer(vocabulary)
        self._model = tokenizer.model
        self._split = tokenizer.pre_tokenizer
        if (
            not (
                supports_chunked_encoding(tokenizer)
                and isinstance(self._model, models.BPE)
            )
            or self._model.ignore_merges
        ):
            raise ValueError("prefix tables need a plain byte-level BPE vocabulary")
        token_to_id = tokenizer.get_vocab(with_added_tokens=False)
        self._spellings = {
            _NO_TOKEN: "",
            **{token_id: token for token, token_id in token_to_id.items()},
        }
        self._tokens = ahocorasick.Automaton()
        for token, token_id in token_to_id.items():
            self._tokens.add_word(token, (token_id, len(token) - 1, {}))
        self._tokens.make_automaton()
        self._remembered = 0
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._memo = ChunkCache(
            lambda chunks: pa.array(map(self._steps, chunks.to_pylist()), pa.binary())
        )

    def _may_follow(
        self, previous_id: int, token_id: int, pair_cache: dict[int, bool]
    ) -> bool:
        """Return whether the BPE merge rules leave this token pair unchanged."""
        merged = self._model.tokenize(
            self._spellings[previous_id] + self._spellings[token_id]
        )
        is_valid = [token.id for token in merged] == (
            [token_id] if previous_id == _NO_TOKEN else [previous_id, token_id]
        )
        if self._remembered < _PAIR_CACHE_SIZE:
            pair_cache[previous_id] = is_valid
            self._remembered += 1
        return is_valid

    def _piece_counts(
        self, piece: str, encoded_piece: str, base_count: int
    ) -> list[int]:
        """Return the token count after each character of a single pre-tokenized piece."""
        last_token_ids = [_NO_TOKEN]
        counts = [base_count]
        bytes_processed = 0
        for end, (token_id, lookback, pair_cache) in self._tokens.iter(encoded_piece):
            if end == bytes_processed:
                previous_id = last_token_ids[end - lookback]
                is_valid = pair_cache.get(previous_id)
                if (
                    is_valid
                    or is_valid is None
                    and self._may_follow(previous_id, token_id, pair_cache)
                ):
                    last_token_ids.append(token_id)
                    counts.append(counts[end - lookback] + 1)
                    bytes_processed += 1
        if len(piece) == len(encoded_piece):
            return counts[1:]
        return [counts[end] for end in accumulate(map(len, map(str.encode, piece)))]

    def _ordinary_counts(self, text: str, base_count: int) -> list[int]:
        """Return ``base_count``, then the token count after each character of a text without special tokens."""
        counts, previous_whitespace = [base_count], None
        for encoded_piece, (start, stop) in self._split.pre_tokenize_str(text):
            piece = text[start:stop]
            counts += self._piece_counts(piece, encoded_piece, base_count)
            end_count = counts[-1]
            if piece in _LONG_CONTRACTIONS:
                counts[-2] = base_count + 2
            if previous_whitespace:
                # The last character of a whitespace run is only split off when more text follows it.
                run = text[previous_whitespace[0] : start + 1]
                run_pieces = self._split.pre_tokenize_str(run)
                if len(run_pieces) == 1:
                    counts[start + 1] = self._piece_counts(
                        run, run_pieces[0][0], previous_whitespace[1]
                    )[-1]
            previous_whitespace = (start, base_count) if piece.isspace() else None
            base_count = end_count
        return counts

    def _steps(self, chunk: str) -> bytes:
        """Return the token count delta for each character of a chunk, packed as 16-bit integers."""
        counts, start = [0], 0
        for match in self._special.finditer(chunk):
            # An incomplete special token is tokenized as ordinary text.
            counts[start:] = self._ordinary_counts(
                chunk[start : match.end() - 1], counts[start]
            )
            counts.append(counts[match.start()] + 1)
            start = match.end()
        counts[start:] = self._ordinary_counts(chunk[start:], counts[start])
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def tables(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token counts of the first 0, 1, 2, ... characters of each text."""
        data, offsets = self._memo(texts)
        starts = offsets // 2
        deltas = np.insert(data.view(np.int16), starts[:-1], 0)
        bounds = (starts + np.arange(len(starts))).tolist()
        return [
            deltas[start:stop].cumsum(dtype=np.int32)
            for start, stop in zip(bounds, bounds[1:])
        ]


@lru_cache(maxsize=1)
def _get_prefix_counter(vocabulary: bytes) -> PrefixCounter:
    return PrefixCounter(vocabulary)


def _max_prefix_length(table: np.ndarray, budget: int) -> int:
    return int(np.flatnonzero(table <= budget)[-1])


def _check_budgets(*budgets: int) -> None:
    if any(budget < 0 for budget in budgets):
        raise ValueError("a budget cannot be negative")


def _count(
    batches: Batches, vocabulary: Broadcast, budgets: Sequence[int], with_table: bool
) -> Batches:
    for batch in split_text_batches(batches, SLICE_BYTES):
        tables = _get_prefix_counter(vocabulary.value).tables(batch["text"])
        prefix_lengths = [
            [_max_prefix_length(table, budget) for budget in budgets]
            for table in tables
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "n_tokens": np.array([table[-1] for table in tables], np.int64),
            "chars_within": pa.array(prefix_lengths, pa.list_(pa.int64())),
        }
        if with_table:
            columns["prefix_tokens"] = pa.array(tables, pa.list_(pa.int32()))
        yield pa.record_batch(columns)


def count_prefix_tokens(
    docs: DataFrame,
    budgets: Sequence[int] = (),
    with_table: bool = True,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``chars_within`` and ``prefix_tokens`` for each row of ``docs``.

    ``prefix_tokens[k]`` is the token count of the first ``k`` characters when encoded on their
    own; pass ``with_table=False`` to omit the column. ``chars_within`` holds the length of the
    longest prefix that fits each of the ``budgets``. No shuffle is required.

    A null or empty text has zero tokens and the table ``[0]``. Ids are passed through, so duplicates
    and rows with a null id are counted like any other row. There is no limit on text length.
    """
    _check_budgets(*budgets)
    schema = "doc_id long, n_bytes long, n_tokens long, chars_within array<long>"
    schema += ", prefix_tokens array<int>" if with_table else ""
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    return map_batches(
        docs.select(doc_id(), unicode_text()),
        _count,
        schema,
        vocabulary,
        tuple(budgets),
        with_table,
    )


def truncate_texts(
    docs: DataFrame, budget: int, vocabulary_path: str | None = None
) -> DataFrame:
    """Truncate each ``text`` in ``docs`` to the longest prefix that encodes to at most ``budget`` tokens.

    Unlike decoding truncated token ids, this never splits a character. A null text becomes an
    empty string and other columns are unchanged. No shuffle is required.
    """
    _check_budgets(budget)
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def compute_prefix_lengths(texts: pa.Array) -> pa.Array:
        counter = _get_prefix_counter(vocabulary.value)
        table_batches = (
            counter.tables(texts[start:stop])
            for start, stop in slice_bounds(texts, SLICE_BYTES)
        )
        return pa.array(
            [
                _max_prefix_length(table, budget)
                for tables in table_batches
                for table in tables
            ],
            pa.int32(),
        )

    n_chars = map_column(
        docs.sparkSession, unicode_text(), compute_prefix_lengths, "int"
    )
    return docs.withColumn("text", F.substring(unicode_text(), 1, n_chars))


def tokens_in_prefix(n_chars: Column | int, table: str = "prefix_tokens") -> Column:
    """Look up the token count of the first ``n_chars`` characters in a prefix table, capped at the text length."""
    return F.get(table, F.least(F.lit(n_chars), F.size(table) - 1).cast("int"))


def longest_prefix(budget: Column | int, table: str = "prefix_tokens") -> Column:
    """Find the maximum prefix length within ``budget`` in a prefix table. Token counts are not monotonic."""
    return F.array_max(
        F.transform(
            table, lambda n_tokens, n_chars: F.when(n_tokens <= budget, n_chars)
        )
    )
