"""Tokenize batches of texts, producing the same token ids as the ``tokenizers`` library.

A byte-level tokenizer never merges the end of a word with the whitespace or punctuation after it.
Texts are therefore split at those boundaries, and each distinct chunk is encoded once per worker.
Other tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from cartlens.llm.arrays import (
    binary_array,
    hash_spans,
    lengths_to_offsets,
    hash_to_partition,
    text_bytes,
    translate_bytes,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
SLICE_BYTES = 1 << 20

_CACHE_SLOTS = 1 << 22
_CACHE_BYTES = 48 << 20
_MAX_CACHED_CHUNK_LENGTH = 48
_TOKENIZER_BATCH_SIZE = 512


def _byte_table(get_flags: Callable[[int], int]) -> bytes:
    return bytes(map(get_flags, range(256)))


# Split where the surrounding bytes share a flag: 1 for "visible, then whitespace", 2 for "letter, then punctuation".
_PUNCTUATION = set(string.punctuation) - set("<|>")
_BEFORE_SPLIT_FLAGS = _byte_table(
    lambda byte: (byte > 0x20) + 2 * (chr(byte) in string.ascii_letters)
)
_AFTER_SPLIT_FLAGS = _byte_table(
    lambda byte: (chr(byte) in " \t\r\n") + 2 * (chr(byte) in _PUNCTUATION)
)
# These are the second-to-last bytes in the UTF-8 encodings of non-ASCII whitespace characters.
_TWO_BEFORE_SPLIT_FLAGS = _byte_table(
    lambda byte: 0 if byte in (0x80, 0x81, 0x9A, 0xA0, 0xC2) else 3
)


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file to the executors, defaulting to the one in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), "rb"
    ) as file:
        return spark.sparkContext.broadcast(file.read())


def load_tokenizer(vocabulary: bytes) -> Tokenizer:
    """Load a tokenizer from JSON bytes, single-threaded by default and with truncation and padding disabled."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of chunks and return it with each text's offset into that array."""
    data, offsets = text_bytes(texts)
    split_flags = np.zeros(len(data) + 1, np.uint8)
    split_flags[1:-1] = (
        translate_bytes(data, _BEFORE_SPLIT_FLAGS)[:-1]
        & translate_bytes(data, _AFTER_SPLIT_FLAGS)[1:]
    )
    split_flags[2:-1] &= translate_bytes(data, _TWO_BEFORE_SPLIT_FLAGS)[:-2]
    split_flags[offsets] = 1
    chunk_offsets = np.flatnonzero(split_flags > 0)
    return binary_array(data, chunk_offsets), np.searchsorted(chunk_offsets, offsets)


def supports_chunked_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether encoding chunk by chunk always gives the same tokens as encoding the whole text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(
            len(split_into_chunks(pa.array([token.content]))[0]) == 1
            for token in added_tokens
        )
    )


class ChunkCache:
    """Applies a chunk-to-bytes function to whole texts and caches its results in bounded memory.

    Each chunk hashes to one slot. Entries are never evicted, as frequent chunks tend to appear first.
    Cached chunks and their results share one buffer, and hits are verified by comparing bytes.
    """

    def __init__(self, function: Callable[[pa.Array], pa.Array]) -> None:
        self._function = function
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        # Value 2i is a chunk and value 2i + 1 its result. Free slots point to the empty chunk, which never occurs.
        self._data = np.empty(_CACHE_BYTES, np.uint8)
        self._offsets = np.zeros(_CACHE_SLOTS, np.int32)
        self._values = 2

    def _remember(self, slots: np.ndarray, chunks: pa.Array, results: pa.Array) -> None:
        rows = np.flatnonzero(
            (self._slots[slots] == 0)
            & (pc.binary_length(chunks).to_numpy() <= _MAX_CACHED_CHUNK_LENGTH)
        )
        data, offsets = text_bytes(
            pa.concat_arrays([chunks, results]).take(
                np.ravel([rows, rows + len(chunks)], "F")
            )
        )
        start = self._values
        used_bytes = int(self._offsets[self._values])
        if used_bytes + len(data) <= len(self._data) and start + len(offsets) <= len(
            self._offsets
        ):
            (
                self._data[used_bytes : used_bytes + len(data)],
                self._offsets[start : start + len(offsets)],
            ) = (data, used_bytes + offsets)
            self._slots[slots[rows]] = start + 2 * np.arange(len(rows))
            self._values += 2 * len(rows)

    def _answers(self, chunks: pa.Array) -> pa.Array:
        data, offsets = text_bytes(chunks)
        slots = hash_to_partition(
            hash_spans(data, offsets[:-1], np.diff(offsets)), _CACHE_SLOTS
        )
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        cached_values = pa.Array.from_buffers(pa.binary(), self._values, buffers)
        is_miss = pc.not_equal(cached_values.take(self._slots[slots]), chunks)
        new_chunks = chunks.filter(is_miss)
        new_results = self._function(new_chunks.view(pa.string()))
        results = pc.replace_with_mask(
            cached_values.take(self._slots[slots] + 1), is_miss, new_results
        )
        self._remember(slots[np.asarray(is_miss)], new_chunks, new_results)
        return results

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results for all chunks and each text's byte offset into them."""
        chunks, first_chunk_indices = split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        data, offsets = text_bytes(
            self._answers(dict_encoded.dictionary)
            .cast(pa.large_binary())
            .take(dict_encoded.indices)
        )
        return data, offsets[first_chunk_indices]


class Encoder:
    """Encodes batches of texts into a flat array of token ids."""

    def __init__(self, vocabulary: bytes) -> None:
        self._tokenizer = load_tokenizer(vocabulary)
        self._memo = (
            ChunkCache(self._chunk_ids)
            if supports_chunked_encoding(self._tokenizer)
            else None
        )
        token_to_id = self._tokenizer.get_vocab()
        self.vocabulary_size = max(token_to_id.values()) + 1
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())

    def _library_ids(self, inputs: list, is_pretokenized: bool) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return [np.array(encoding.ids, "<u4") for encoding in encodings]

    def _chunk_ids(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks in batches, then recover the chunk boundaries from the token byte lengths."""
        chunk_list = chunks.to_numpy(zero_copy_only=False).tolist()
        batches = [
            chunk_list[start : start + _TOKENIZER_BATCH_SIZE]
            for start in range(0, len(chunk_list), _TOKENIZER_BATCH_SIZE)
        ]
        ids = np.concatenate(
            [np.zeros(0, "<u4"), *self._library_ids(batches, is_pretokenized=True)]
        )
        return binary_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), text_bytes(chunks)[1]
            ),
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit token ids, with ``end_id`` after each text, and each text's offset."""
        if self._memo:
            data, offsets = self._memo(texts)
        else:
            ids = self._library_ids(texts.to_pylist(), is_pretokenized=False)
            data, offsets = text_bytes(
                pa.array([token_ids.tobytes() for token_ids in ids], pa.large_binary())
            )
        offsets = offsets // 4
        return np.insert(data.view("<u4"), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: bytes) -> Encoder:
    """Return the cached encoder shared by all tasks in a Python worker."""
    return Encoder(vocabulary)
