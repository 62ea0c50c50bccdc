"""Length-limited canonical Huffman codes with vectorized encoding and decoding."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from daylake.errors import SettingsError
from daylake.llm.arrays import lengths_to_offsets, find_run_offsets

# A code plus its offset within the first byte (up to 7 bits) must fit in one 32-bit load.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal code lengths of at most `max_bits`, with 0 for ids that never occur.

    Uses the package-merge algorithm: Larmore and Hirschberg, "A fast algorithm for optimal length-limited
    Huffman codes" (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise SettingsError(
            f"{len(used_ids)} ids can't be coded in {max_bits} bits; at most {MAX_CODE_BITS} are allowed"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)
    num_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(levels):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given lengths. Codes are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._bits = int(lengths.max(initial=1))
        self._ordered = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        self._widths = 1 << (self._bits - lengths[self._ordered].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._ordered] = lengths_to_offsets(self._widths)[:-1].view(
            np.uint64
        ) << np.uint64(64 - self._bits)

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from a stream's next bits to the decoded id, with its code length in the low byte."""
        return np.repeat(
            self._ordered << 8 | self.lengths[self._ordered], self._widths
        ).astype(np.uint32)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the ids as an MSB-first bitstream padded to a whole byte, and each code's bit offset."""
        bounds = lengths_to_offsets(self.lengths[ids])
        offsets = bounds[:-1]
        run_starts = find_run_offsets(offsets >> 5)[:-1]
        # Pack codes that start in the same 32-bit word into 64 bits; the low half spills into the next word.
        packed = np.bitwise_or.reduceat(
            self._left_aligned[ids] >> (offsets & 31).view(np.uint64), run_starts
        )
        words = np.append(packed >> np.uint64(32), np.uint64(0)).astype(np.uint32)
        words[1:] |= packed.astype(np.uint32)
        return words.astype(">u4").tobytes()[: (bounds[-1] + 7) // 8], offsets

    def decode(
        self, stream: bytes, offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks starting at bit `offsets`. Each vectorized step decodes one id from every block."""
        num_steps = int(counts.max(initial=0))
        padded = np.frombuffer(stream + bytes(3 * num_steps + 4), np.uint8)
        lookahead = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        entries = np.empty((num_steps, len(offsets)), np.uint32)
        bit_positions = offsets.astype(np.int64)
        for entry in entries:
            bits = lookahead[bit_positions >> 3] << (bit_positions & 7).astype(
                np.uint32
            )
            self._table.take(bits >> np.uint32(32 - self._bits), out=entry, mode="clip")
            bit_positions += entry & np.uint32(0xFF)
        return entries.T[np.arange(num_steps) < counts[:, None]] >> np.uint32(8)
