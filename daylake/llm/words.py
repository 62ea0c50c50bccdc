"""Vectorized word tokenization and hashing on UTF-8 bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from daylake.llm.arrays import from_binary, mix64, concat_ranges, to_binary

SPACE = ord(" ")
# Longer words are hashed individually, since vectorized eight-byte steps would take too many passes.
_SHORT_WORD_BYTES = 40


class Words(NamedTuple):
    """A batch of tokenized texts. The words of text i are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.BinaryArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first-word index of every n-gram of `width` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )


def to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return a writable copy of the bytes with the text offsets."""
    data, bounds = from_binary(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    return data.copy(), bounds


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == SPACE) | in_ascii_range(data, "\t", "\r")


def in_ascii_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes between the ASCII characters `low` and `high`, inclusive."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def shift_mask(mask: np.ndarray, offset: int = 1) -> np.ndarray:
    """Shift the mask right by `offset` positions, wrapping around at the ends."""
    return np.roll(mask, offset)


def split_by_mask(
    data: np.ndarray,
    text_bounds: np.ndarray,
    keep_mask: np.ndarray,
    start_mask: np.ndarray,
) -> Words:
    """Split the bytes selected by `keep_mask` into words, starting a new word wherever `start_mask` is set."""
    content = data[keep_mask]
    values = to_binary(
        content, np.append(np.flatnonzero(start_mask[keep_mask]), len(content))
    )
    return Words(values, np.searchsorted(np.flatnonzero(start_mask), text_bounds))


def split_with_trailing_space(texts: pa.Array) -> Words:
    """Split on whitespace, keeping one trailing space per word so adjacent words concatenate into a phrase."""
    data, bounds = to_padded_bytes(texts)
    in_word = ~is_whitespace(data)
    data[in_ascii_range(data, "\t", "\r")] = SPACE
    prev_in_word = shift_mask(in_word)
    return split_by_mask(data, bounds, in_word | prev_in_word, in_word & ~prev_in_word)


def terms(texts: pa.Array) -> Words:
    """Tokenize into letter runs and numbers, dropping punctuation and symbols: `3.5km!` gives `3.5` and `km`."""
    data, bounds = to_padded_bytes(texts)
    is_digit = in_ascii_range(data, "0", "9")
    is_number = is_digit | (
        ((data == ord(".")) | (data == ord(",")))
        & shift_mask(is_digit)
        & shift_mask(is_digit, -1)
    )
    is_letter = in_ascii_range(data | np.uint8(0x20), "a", "z") | (data >= 0x80)
    # Match punctuation and symbol blocks by lead bytes: U+0080 to U+00BF, U+2000 to U+2FFF and U+3000 to U+303F.
    three_byte_leads = (data == 0xE2) | ((data == 0xE3) & shift_mask(data == 0x80, -1))
    for lead_mask, width in ((data == 0xC2, 2), (three_byte_leads, 3)):
        is_letter[np.flatnonzero(lead_mask)[:, None] + np.arange(width)] = False
    return split_by_mask(
        data,
        bounds,
        is_letter | is_number,
        (is_letter & ~shift_mask(is_letter)) | (is_number & ~shift_mask(is_number)),
    )


def hash_words(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    data, bounds = from_binary(values)
    starts, lengths = bounds[:-1], np.diff(bounds)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def load_uint64(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] << (64 - 8 * np.minimum(remaining_bytes, 8)).view(
            np.uint64
        )

    hashes = mix64(load_uint64(starts, lengths))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[pending] = mix64(
            hashes[pending]
            ^ load_uint64(starts[pending] + offset, lengths[pending] - offset)
        )
        pending = pending[lengths[pending] > offset + 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[bounds[index] : bounds[index + 1]])
        for index in pending
    ]
    return hashes + lengths.view(np.uint64)
