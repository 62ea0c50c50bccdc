"""Encode and decode the payloads that a task sends to each shuffle bucket.

The bucket count grows with the corpus, so a payload can be as small as a single item. All payloads in
a batch are therefore encoded and decoded together, at a cost proportional to their total size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from daylake.llm.arrays import lengths_to_offsets, from_binary, to_binary

# Texts shorter than this aren't worth the compression overhead.
MIN_COMPRESS_BYTES = 512

# Varints store seven bits per byte, least significant group first. The high bit is the continuation flag.
_MORE, _BITS = np.uint8(0x80), np.uint8(0x7F)
_VARINT_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def pack_numbers(columns: Sequence[np.ndarray], offsets: np.ndarray) -> pa.BinaryArray:
    """Encode integer columns as zigzag varint payloads, split at `offsets`. The first column is delta-encoded."""
    values = np.array(columns, np.int64)
    starts = offsets[:-1][np.diff(offsets) > 0]
    values[0] = np.diff(values[0], prepend=0)
    values[0, starts] = columns[0][starts]
    zigzag = (values << 1 ^ values >> 63).T.ravel().view(np.uint64)
    lengths = np.searchsorted(_VARINT_LIMITS, zigzag, "right") + 1
    varint_offsets = lengths_to_offsets(lengths)
    data = (np.repeat(zigzag, lengths) >> _varint_shifts(varint_offsets)).astype(
        np.uint8
    ) | _MORE
    data[varint_offsets[1:] - 1] &= _BITS
    return to_binary(data, varint_offsets[offsets * len(values)])


def unpack_numbers(payloads: pa.BinaryArray, n_columns: int) -> np.ndarray:
    """Decode and concatenate any payloads from `pack_numbers` into an array with one row per input column."""
    data, byte_offsets = from_binary(payloads)
    varint_offsets = np.append(0, np.flatnonzero(data < _MORE) + 1)
    zigzag = np.add.reduceat(
        (data & _BITS).astype(np.uint64) << _varint_shifts(varint_offsets),
        varint_offsets[:-1],
    )
    signed = (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag.view(np.int64) & 1)
    values = signed.reshape(-1, n_columns).T.copy()
    offsets = np.searchsorted(varint_offsets, byte_offsets) // n_columns
    prefix_sums = lengths_to_offsets(values[0])
    values[0] = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    return values


def pack_texts(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, pa.BooleanArray]:
    """Compress texts of at least `MIN_COMPRESS_BYTES`. Return all payloads and a mask of the compressed ones."""
    is_compressed = pc.greater_equal(pc.binary_length(texts), MIN_COMPRESS_BYTES)
    return (
        _transform_masked(texts, is_compressed, zstandard.ZstdCompressor(1).compress),
        is_compressed,
    )


def unpack_texts(
    payloads: pa.BinaryArray, is_compressed: pa.BooleanArray
) -> pa.BinaryArray:
    """Restore the original texts from the output of `pack_texts`."""
    return _transform_masked(
        payloads, is_compressed, zstandard.ZstdDecompressor().decompress
    )


def _varint_shifts(offsets: np.ndarray) -> np.ndarray:
    """Return the bit shift of each byte within its varint."""
    return (
        7 * (np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets)))
    ).view(np.uint64)


def _transform_masked(
    values: pa.BinaryArray, mask: pa.BooleanArray, func: Callable[[bytes], bytes]
) -> pa.BinaryArray:
    transformed = pa.array(map(func, values.filter(mask).to_pylist()), pa.binary())
    return pc.replace_with_mask(values, mask, transformed)
