"""A size-bounded bitmap filter for hashes (a single-hash Bloom filter), small enough to broadcast."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftrightunsigned

from daylake.llm.tasks import map_texts

# Allocate 2^10 bits per hash, with the total clamped to between 2^20 and 2^27 bits (128 KB to 16 MB).
_LEAST_BITS, _MOST_BITS, _SPARE_BITS = 20, 27, 10
# The sample is sized so that each frequent hash is expected to appear this many times.
_EXPECTED_SAMPLE_HITS = 12


@dataclass(frozen=True)
class HashFilter:
    """An approximate membership filter with no false negatives and a few deterministic false positives."""

    bitmap: np.ndarray
    address_bits: int

    @classmethod
    def of(cls, df: DataFrame, column: str, expected_items: int) -> HashFilter:
        """Build a filter from about `expected_items` 64-bit hashes. Only non-zero bitmap words are collected."""
        address_bits = min(
            max(expected_items.bit_length() + _SPARE_BITS, _LEAST_BITS), _MOST_BITS
        )
        bits_df = df.select(
            shiftrightunsigned(column, 64 - address_bits).cast("int").alias("bit")
        )
        bitmap_words = (
            bits_df.groupBy(expr("bit >> 6"))
            .agg(expr("bit_or(shiftleft(1L, bit & 63))"))
            .toArrow()
        )
        bitmap = np.zeros(1 << (address_bits - 6), "<i8")
        bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
        return cls(bitmap.view(np.uint8), address_bits)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes >> np.uint64(64 - self.address_bits)).view(np.int64)
        return (
            self.bitmap[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7) & 1
        ).view(bool)


def find_frequent_hashes(
    corpus_df: DataFrame,
    hash_func: Callable[[pa.Array], np.ndarray],
    min_count: float,
    expected_items: int,
) -> Broadcast[HashFilter]:
    """Broadcast a filter of the hashes estimated, from a sample, to occur at least `min_count` times.

    Use this only to mitigate skew from hot keys. Results must not depend on which hashes it finds.
    """
    sample_df = corpus_df.select("text").sample(
        fraction=min(_EXPECTED_SAMPLE_HITS / min_count, 1.0), seed=0
    )
    counts_df = map_texts(
        sample_df,
        lambda batch: np.unique(
            hash_func(batch["text"]).view(np.int64), return_counts=True
        ),
        "key long, n long",
    )
    frequent_df = (
        counts_df.groupBy("key")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= _EXPECTED_SAMPLE_HITS)
    )
    return corpus_df.sparkSession.sparkContext.broadcast(
        HashFilter.of(frequent_df, "key", expected_items)
    )
