"""A counting quotient filter that is built, merged and read in bulk.

A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored.
Remainders with the same quotient form a sorted run that starts at the home slot or right after the
previous run. Two bit vectors mark the occupied quotients and the run ends: the n-th run belongs to the
n-th occupied quotient. Fingerprints can therefore be recovered in sorted order, and merging is lossless.

See Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count" (2017).
"""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from daylake.llm.arrays import find_run_offsets

FINGERPRINT_BITS = 32
# Header fields: quotient bits, bytes per count and number of slots.
_HEADER = struct.Struct("<BBq")


@dataclass(frozen=True)
class QuotientFilter:
    """Counts of 32-bit fingerprints. A slot with count 0 is empty."""

    quotient_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray | None = None
    ) -> QuotientFilter:
        """Build the smallest filter with more home slots than distinct fingerprints."""
        order = np.argsort(fingerprints, kind="stable")
        run_offsets = find_run_offsets(fingerprints[order])
        distinct = fingerprints[order[run_offsets[:-1]]].astype(np.int64)
        totals = (
            np.diff(run_offsets)
            if counts is None
            else np.add.reduceat(counts[order], run_offsets[:-1])
        )

        quotient_bits = len(distinct).bit_length()
        quotients, remainders = np.divmod(
            distinct, 1 << (FINGERPRINT_BITS - quotient_bits)
        )
        rank = np.arange(len(distinct))
        slots = np.maximum.accumulate(quotients - rank) + rank
        n_slots = slots.max(initial=-1) + 1
        result = cls(
            quotient_bits,
            np.zeros(1 << quotient_bits, bool),
            np.zeros(n_slots, bool),
            np.zeros(n_slots, _remainder_type(quotient_bits)),
            np.zeros(n_slots, np.min_scalar_type(totals.max(initial=0))),
        )
        result.occupied[quotients] = True
        result.run_ends[slots[find_run_offsets(quotients)[1:] - 1]] = True
        result.remainders[slots], result.counts[slots] = remainders, totals
        return result

    @classmethod
    def merged(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        """Merge filters by summing their counts. Their entries are already sorted, so the sort only merges them."""
        fingerprints, counts = zip(
            *(quotient_filter.entries() for quotient_filter in filters), strict=True
        )
        return cls.of(np.concatenate(fingerprints), np.concatenate(counts))

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        slots = np.flatnonzero(self.counts)
        run_indices = np.cumsum(self.run_ends[slots]) - self.run_ends[slots]
        quotients = np.flatnonzero(self.occupied)[run_indices]
        fingerprints = (
            quotients << (FINGERPRINT_BITS - self.quotient_bits)
            | self.remainders[slots]
        )
        return fingerprints, self.counts[slots].astype(np.int64)

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(
            self.quotient_bits, self.counts.itemsize, len(self.counts)
        )
        flags = np.packbits(np.concatenate([self.run_ends, self.occupied]))
        return b"".join(
            [header, self.remainders.tobytes(), self.counts.tobytes(), flags.tobytes()]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        quotient_bits, count_bytes, n_slots = _HEADER.unpack_from(data)
        remainders = np.frombuffer(
            data, _remainder_type(quotient_bits), n_slots, _HEADER.size
        )
        counts = np.frombuffer(
            data, f"u{count_bytes}", n_slots, _HEADER.size + remainders.nbytes
        )
        flags = np.frombuffer(
            data, np.uint8, offset=_HEADER.size + remainders.nbytes + counts.nbytes
        )
        flags = np.unpackbits(flags, count=n_slots + (1 << quotient_bits)).view(bool)
        return cls(quotient_bits, flags[n_slots:], flags[:n_slots], remainders, counts)


def _remainder_type(quotient_bits: int) -> np.dtype:
    return np.min_scalar_type((1 << (FINGERPRINT_BITS - quotient_bits)) - 1)
