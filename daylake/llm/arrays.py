"""Small vectorized building blocks for the code that runs inside tasks."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where parts of these lengths begin when laid end to end, and where the last one stops."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    bounds[1:] = np.cumsum(lengths, dtype=np.int64)
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - bounds[:-1], lengths)
    numbers += np.arange(bounds[-1])
    return numbers


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs of neighbours that are equal in all keys."""
    changes = np.zeros(len(keys[0]) + 1, bool)
    changes[[0, -1]] = True
    for key in keys:
        changes[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def split_by_size(sizes: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Cut a row of items into (start, stop) ranges that exceed `size` by less than their last item."""
    return list(
        pairwise(find_run_offsets(lengths_to_offsets(sizes)[:-1] // size).tolist())
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    mixed = values.astype(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive hashes, by the position of the first."""
    return _rolling_reduce(hashes, width, _combine_hashes)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values, by the position of the first."""
    return _rolling_reduce(values, width, np.minimum)


def _combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    chained = earlier * _FIRST
    chained ^= chained >> np.uint64(29)
    chained += later
    chained *= _SECOND
    return chained


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def to_binary(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The parts of an array as Arrow values, without a copy."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def from_binary(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """The content of string or binary values as one array, and the bounds of each value in it."""
    _, offsets, data = values.buffers()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    bounds = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return content, (bounds - bounds[0]) // content.itemsize


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The parts of an array as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
