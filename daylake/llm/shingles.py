"""Build each document's set of word shingles and find the shingles it shares with other documents.

Shingles are represented by 64-bit hashes. For thousand-word documents, about one pair in 10^13 has a
hash collision, which would change its overlap by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from daylake.llm import arrays
from daylake.llm.parcels import pack_numbers, unpack_numbers
from daylake.llm.sieve import HashFilter, find_frequent_hashes
from daylake.llm.tasks import Batches, Columns, map_batches, map_groups, map_texts
from daylake.llm.words import split_with_trailing_space, hash_words

SHINGLES_PER_BUCKET = 1_000_000
MIN_BUCKETS = 64
# Shingles above this document frequency are treated as shared without an exact count, to avoid bucket skew.
COMMON_HOLDERS = 20_000
_SHINGLE_COUNT_DTYPE = np.dtype([("shingle", "<i8"), ("holders", "<u4")])


def compute_set_digests(corpus_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return the `size` and 128-bit `digest` of each document's shingle set."""

    def digest_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = _build_shingle_sets(batch["text"], shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        return batch["doc_id"], np.diff(offsets), digests

    return map_texts(corpus_df, digest_batch, "doc_id long, size long, digest binary")


def find_shared_shingles(
    corpus_df: DataFrame, shingle_words: int, total_shingles: int
) -> DataFrame:
    """Return each document's potentially shared shingles as packed `parts`, with their count in `shared`.

    Documents with none are omitted. Shingles are shuffled to their hash buckets and back as arrays rather
    than one row per shingle.
    """
    buckets = max(total_shingles // SHINGLES_PER_BUCKET, MIN_BUCKETS)
    frequent = find_frequent_hashes(
        corpus_df,
        lambda texts: _build_shingle_sets(texts, shingle_words)[0],
        COMMON_HOLDERS,
        buckets,
    )
    payloads_df = map_texts(
        corpus_df,
        lambda batch: _partition_shingles(
            batch, shingle_words, frequent.value, buckets
        ),
        "bucket int, shingles binary, owners binary",
    )
    shared_df = map_groups(
        payloads_df,
        "bucket",
        lambda _, batches: _count_shared_shingles(batches, frequent.value),
        "doc_id long, part binary",
    )
    shared_count = F.sum(
        expr(f"length(part) div {_SHINGLE_COUNT_DTYPE.itemsize}")
    ).alias("shared")
    return shared_df.groupBy("doc_id").agg(
        shared_count, collect_list("part").alias("parts")
    )


def sort_by_document_frequency(sets_df: DataFrame) -> DataFrame:
    """Convert (doc_id, size, parts) to (doc_id, size, shingles), sorting shingles by document frequency, then hash."""

    def sort_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_counts, part_offsets = arrays.from_binary(
            batch["parts"].flatten(), _SHINGLE_COUNT_DTYPE
        )
        offsets = part_offsets[
            arrays.lengths_to_offsets(batch["parts"].value_lengths().to_numpy())
        ]
        shingles = shingle_counts["shingle"].copy()
        for start, stop in pairwise(offsets.tolist()):
            doc_shingles = shingles[start:stop]
            doc_shingles[:] = doc_shingles[
                np.lexsort((doc_shingles, shingle_counts["holders"][start:stop]))
            ]
        return batch["doc_id"], batch["size"], arrays.to_lists(shingles, offsets)

    schema = "doc_id long, size long, shingles array<long>"
    return map_batches(
        sets_df.select("doc_id", "size", "parts"),
        lambda batches: map(sort_shingles, batches),
        schema,
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles in one flat array, along with the per-text offsets."""
    words = split_with_trailing_space(pc.ascii_lower(texts))
    word_hashes = hash_words(words.values)
    window_hashes = arrays.rolling_hash(word_hashes, shingle_words)
    shingles_by_doc = [
        (
            np.sort(window_hashes[start : stop - shingle_words + 1])
            if stop - start >= shingle_words
            else arrays.rolling_hash(word_hashes[start:stop], stop - start)
        )
        for start, stop in pairwise(words.bounds.tolist())
    ]
    shingles = np.concatenate(shingles_by_doc)
    counts = np.array([len(doc_shingles) for doc_shingles in shingles_by_doc])
    run_offsets = arrays.find_run_offsets(
        shingles, np.repeat(np.arange(len(shingles_by_doc)), counts)
    )
    return shingles[run_offsets[:-1]], np.searchsorted(
        run_offsets, arrays.lengths_to_offsets(counts)
    )


def _partition_shingles(
    batch: pa.RecordBatch, shingle_words: int, frequent: HashFilter, buckets: int
) -> Columns:
    shingles, offsets = _build_shingle_sets(batch["text"], shingle_words)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
    bucket_ids = arrays.mix64(
        np.where(frequent.passes(shingles), doc_ids.view(np.uint64), shingles)
    ) % np.uint64(buckets)
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    bucket_ids = bucket_ids[order]
    shingles = shingles[order]
    doc_ids = doc_ids[order]
    bucket_offsets = arrays.find_run_offsets(bucket_ids)
    run_offsets = arrays.find_run_offsets(bucket_ids, doc_ids)
    encoded_ids = pack_numbers(
        [doc_ids[run_offsets[:-1]], np.diff(run_offsets)],
        np.searchsorted(run_offsets, bucket_offsets),
    )
    return (
        bucket_ids[bucket_offsets[:-1]],
        arrays.to_binary(shingles, bucket_offsets),
        encoded_ids,
    )


def _count_shared_shingles(batches: Batches, frequent: HashFilter) -> Iterator[Columns]:
    bucket = pa.concat_batches(list(batches))
    shingles, _ = arrays.from_binary(bucket["shingles"], np.uint64)
    doc_ids = np.repeat(*unpack_numbers(bucket["owners"], 2))
    _, inverse, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    doc_freqs = np.where(
        frequent.passes(shingles), np.iinfo(np.uint32).max, doc_freqs[inverse]
    )
    shared_idx = np.flatnonzero(doc_freqs > 1)
    shared_idx = shared_idx[np.argsort(doc_ids[shared_idx], kind="stable")]
    shingle_counts = np.empty(len(shared_idx), _SHINGLE_COUNT_DTYPE)
    shingle_counts["shingle"], shingle_counts["holders"] = (
        shingles[shared_idx].view(np.int64),
        doc_freqs[shared_idx],
    )
    run_offsets = arrays.find_run_offsets(doc_ids[shared_idx])
    yield doc_ids[shared_idx[run_offsets[:-1]]], arrays.to_binary(
        shingle_counts, run_offsets
    )
