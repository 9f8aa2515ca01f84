"""Convert batches of texts to arrays of 64-bit word hashes."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlens.llm.arrays import hash_spans, text_bytes, translate_bytes

# Inclusive range of the common Han characters, which are written without spaces between words.
HAN_RANGE = ("\u3400", "\u9fff")
# Han and other scripts without spaces: Thai, Lao, Tibetan and Burmese; Khmer; full-width and half-width kana.
UNSPACED_SCRIPT_RANGES = (
    HAN_RANGE,
    ("\u0e00", "\u109f"),
    ("\u1780", "\u17ff"),
    ("\u3040", "\u30ff"),
    ("\uff66", "\uff9f"),
)
# Typographic spaces, dashes and quotes, East Asian punctuation, and the full-width forms of ASCII punctuation.
_UNICODE_PUNCTUATION_RANGES = [
    ("\u2000", "\u203f"),
    ("\u3000", "\u303f"),
    ("\uff01", "\uff0f"),
    ("\uff1a", "\uff20"),
]

_SPACE = 0x20
_BYTES = [bytes([byte]) for byte in range(256)]
_WHITESPACE_TO_SPACES = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
_PUNCTUATION_TO_SPACES = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)


def _translate_and_pad(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the translated bytes and text offsets."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    data, offsets = text_bytes(
        pc.binary_join_element_wise(empty, texts.cast(pa.large_binary()), empty, space)
    )
    return translate_bytes(data, table), offsets


def _find_runs(in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each run of true values in the mask."""
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = np.ascontiguousarray(boundaries[::2])
    return starts, boundaries[1::2] - starts


def _find_chars_in_ranges(
    data: np.ndarray, lead_offsets: np.ndarray, ranges: Iterable[tuple[str, str]]
) -> np.ndarray:
    """Return the ``lead_offsets`` that start a three-byte UTF-8 character in one of the inclusive ``ranges``."""
    codes = sum(data[lead_offsets + i].astype(np.int32) << 16 - 8 * i for i in range(3))
    bounds = [
        [int.from_bytes(character.encode(), "big") for character in char_range]
        for char_range in ranges
    ]
    return lead_offsets[
        np.any([(lower <= codes) & (codes <= upper) for lower, upper in bounds], axis=0)
    ]


def whitespace_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the word hashes and each text's offset into them."""
    data, offsets = _translate_and_pad(texts, _WHITESPACE_TO_SPACES)
    starts, lengths = _find_runs(data != _SPACE)
    return hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)


def normalized_words(
    texts: pa.Array, unspaced_ranges: Iterable[tuple[str, str]] = (HAN_RANGE,)
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`whitespace_words`, but ignore all case and punctuation. Each character in ``unspaced_ranges`` is a word."""
    data, offsets = _translate_and_pad(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACES)
    in_word = data != _SPACE
    # The UTF-8 lead byte is 0xC2 for Latin-1 symbols, and 0xE0 or above for other punctuation and unspaced scripts.
    symbol_offsets = np.flatnonzero(data == 0xC2)
    lead_offsets = np.flatnonzero(data >= 0xE0)
    punct_offsets, unspaced_offsets = (
        _find_chars_in_ranges(data, lead_offsets, ranges)
        for ranges in (_UNICODE_PUNCTUATION_RANGES, unspaced_ranges)
    )
    in_word[symbol_offsets[:, None] + np.arange(2)] = in_word[
        np.append(punct_offsets, unspaced_offsets)[:, None] + np.arange(3)
    ] = False
    starts, lengths = _find_runs(in_word)
    if len(unspaced_offsets):
        insert_indices = np.searchsorted(starts, unspaced_offsets)
        starts = np.insert(starts, insert_indices, unspaced_offsets)
        lengths = np.insert(lengths, insert_indices, 3)
    return hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)
