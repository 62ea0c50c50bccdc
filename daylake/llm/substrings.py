"""Exact substring deduplication by counting word windows in super-k-mer buckets.

A window's minimiser is the smallest hash among its n-grams. Identical windows have the same minimiser,
and adjacent windows usually do too, so each run of them is shuffled to the minimiser's bucket as one
string, a super-k-mer. Each word is therefore shuffled about three times instead of once per window.
Each bucket sorts its windows and compares them word by word; hashes are only used to group candidates.

See Deorowicz et al., "KMC 2: Fast and resource-frugal k-mer counting" (2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, octet_length

from daylake.errors import SettingsError
from daylake.llm import arrays
from daylake.llm.documents import documents
from daylake.llm.parcels import pack_numbers, pack_texts, unpack_numbers, unpack_texts
from daylake.llm.sieve import HashFilter, find_frequent_hashes
from daylake.llm.tasks import (
    Batches,
    Columns,
    Checkpointer,
    map_groups,
    map_texts,
    rebatch_by_bytes,
)
from daylake.llm.words import SPACE, split_with_trailing_space, hash_words

MINIMISER_WORDS = 3
MIN_BUCKETS = 64
# An n-gram is too frequent to be a minimiser if the windows containing it would fill this fraction of a bucket.
COMMON_SHARE = 0.25
_BYTES_PER_WORD = 6

_PAYLOAD_SCHEMA = (
    "bucket int, repeats binary, places binary, strings binary, compressed boolean"
)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, stop: int>>, text string"


def remove_duplicate_substrings(
    docs_df: DataFrame, window: int = 20, bucket_bytes: int = 3 << 20
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that duplicates one starting earlier.

    Occurrences are ordered by document id, then by position. Words are split on ASCII whitespace and
    compared without normalization; all windows are evaluated against the original input. Returns, per
    document, `n_words`, `n_removed`, the `removed` word ranges (zero-based, `stop` exclusive) and `text`,
    the remaining words joined by single spaces. No words are removed from a text that is null, empty
    or shorter than a window.

    `bucket_bytes` is the amount of corpus text per bucket. It affects task size but never the result.
    """
    if window < 1 or bucket_bytes < 1:
        raise SettingsError("window and bucket size must be positive")
    corpus_df = documents(docs_df)
    ngram_size = min(MINIMISER_WORDS, window)
    corpus_bytes = corpus_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(corpus_bytes // bucket_bytes, MIN_BUCKETS)
    hot_threshold = COMMON_SHARE * bucket_bytes / _BYTES_PER_WORD / window
    hot_ngrams = find_frequent_hashes(
        corpus_df,
        lambda texts: _hash_phrases(texts, ngram_size),
        hot_threshold,
        buckets,
    )

    payloads_df = map_texts(
        corpus_df,
        lambda batch: _partition_super_kmers(
            batch, window, ngram_size, hot_ngrams.value, buckets
        ),
        _PAYLOAD_SCHEMA,
    )
    spans_df = map_groups(
        payloads_df,
        "bucket",
        lambda _, batches: _find_duplicate_spans(batches, window, 5 * bucket_bytes),
        "doc_id long, start int, stop int",
    )
    doc_spans_df = spans_df.groupBy("doc_id").agg(
        collect_list("start").alias("starts"), collect_list("stop").alias("stops")
    )
    return map_texts(
        corpus_df.join(
            Checkpointer(docs_df.sparkSession).save(doc_spans_df), "doc_id", "left"
        ),
        _remove_spans,
        _RESULT_SCHEMA,
    )


class _SuperKmers(NamedTuple):
    """Strings of space-terminated words. `places` has one (doc_id, start word, word count) column per string."""

    strings: pa.BinaryArray
    places: np.ndarray

    def in_reading_order(self) -> _SuperKmers:
        order = np.lexsort((self.places[1], self.places[0]))
        return _SuperKmers(self.strings.take(order), self.places[:, order])

    def firsts(self) -> tuple[_SuperKmers, np.ndarray]:
        """Return each string's first occurrence and a mask selecting them. All windows in the rest are duplicates."""
        encoded = self.strings.dictionary_encode()
        is_first = (
            np.diff(np.maximum.accumulate(encoded.indices.to_numpy()), prepend=-1) > 0
        )
        return _SuperKmers(encoded.dictionary, self.places[:, is_first]), is_first


def _hash_phrases(texts: pa.Array, ngram_size: int) -> np.ndarray:
    words = split_with_trailing_space(texts)
    return arrays.rolling_hash(hash_words(words.values), ngram_size)[
        words.windows(ngram_size)[1]
    ]


def _partition_super_kmers(
    batch: pa.RecordBatch,
    window: int,
    ngram_size: int,
    hot_ngrams: HashFilter,
    buckets: int,
) -> Columns:
    """Build one shuffle payload per bucket. Text is included only for the first occurrence of each super-k-mer."""
    words = split_with_trailing_space(batch["text"])
    doc_indices, starts = words.windows(window)
    minimisers = _compute_minimisers(
        hash_words(words.values), window, ngram_size, hot_ngrams
    )[starts]
    runs = arrays.find_run_offsets(doc_indices, minimisers)
    doc_indices = doc_indices[runs[:-1]]
    starts = starts[runs[:-1]]
    lengths = np.diff(runs) + window - 1
    bucket_ids = (arrays.mix64(minimisers[runs[:-1]]) % np.uint64(buckets)).view(
        np.int64
    )
    spans = np.stack(
        [
            batch["doc_id"].to_numpy()[doc_indices],
            starts - words.bounds[doc_indices],
            lengths,
        ]
    )

    order = np.lexsort((spans[0], bucket_ids))
    bucket_ids = bucket_ids[order]
    spans = spans[:, order]
    data, word_offsets = arrays.from_binary(
        words.values.take(arrays.concat_ranges(starts[order], spans[2]))
    )
    unique_kmers, is_first = _SuperKmers(
        arrays.to_binary(data, word_offsets[arrays.lengths_to_offsets(spans[2])]), spans
    ).firsts()

    # Known duplicates need no comparison, so partition them by document to keep a hot passage from skewing a bucket.
    duplicates = _merge_spans(spans[:, ~is_first])
    duplicate_bucket_ids = (arrays.mix64(duplicates[0]) % np.uint64(buckets)).view(
        np.int64
    )
    order = np.argsort(duplicate_bucket_ids)
    bucket_ids = bucket_ids[is_first]
    duplicate_bucket_ids = duplicate_bucket_ids[order]
    duplicates = duplicates[:, order]
    target_buckets = np.union1d(bucket_ids, duplicate_bucket_ids)
    bucket_bounds = np.append(target_buckets, buckets)
    bucket_offsets = np.searchsorted(bucket_ids, bucket_bounds)
    data, kmer_offsets = arrays.from_binary(unique_kmers.strings)
    return (
        target_buckets,
        pack_numbers(duplicates, np.searchsorted(duplicate_bucket_ids, bucket_bounds)),
        pack_numbers(unique_kmers.places, bucket_offsets),
        *pack_texts(arrays.to_binary(data, kmer_offsets[bucket_offsets])),
    )


def _compute_minimisers(
    word_hashes: np.ndarray, window: int, ngram_size: int, hot_ngrams: HashFilter
) -> np.ndarray:
    """Return each window's smallest n-gram hash, excluding hot n-grams. If all are hot, use the window's own hash."""
    sentinel = np.iinfo(np.uint64).max
    ngram_hashes = arrays.rolling_hash(word_hashes, ngram_size)
    min_hashes = arrays.rolling_min(
        np.where(hot_ngrams.passes(ngram_hashes), sentinel, ngram_hashes),
        window - ngram_size + 1,
    )
    return (
        np.where(
            min_hashes == sentinel, arrays.rolling_hash(word_hashes, window), min_hashes
        )
        if sentinel in min_hashes
        else min_hashes
    )


def _find_duplicate_spans(
    payloads: Batches, window: int, max_buffer_bytes: int
) -> Iterator[Columns]:
    """Yield a bucket's duplicate word ranges. The buffer is deduplicated as it fills, so copies don't accumulate."""
    buffer: list[_SuperKmers] = []
    buffer_bytes = 0
    for batch in rebatch_by_bytes(payloads, "strings", max_buffer_bytes // 4):
        yield _to_span_columns(unpack_numbers(batch["repeats"], 3))
        buffer.append(_unpack_super_kmers(batch))
        buffer_bytes += buffer[-1].strings.nbytes
        if buffer_bytes > max_buffer_bytes:
            kmers = _concat_super_kmers(buffer)
            unique_kmers, is_first = kmers.firsts()
            yield _to_span_columns(kmers.places[:, ~is_first])
            buffer = [unique_kmers]
            buffer_bytes = unique_kmers.strings.nbytes
            max_buffer_bytes = max(max_buffer_bytes, 2 * buffer_bytes)
    yield _to_span_columns(
        _merge_spans(_find_duplicate_windows(_concat_super_kmers(buffer), window))
    )


def _unpack_super_kmers(payloads: pa.RecordBatch) -> _SuperKmers:
    data, _ = arrays.from_binary(
        unpack_texts(payloads["strings"], payloads["compressed"])
    )
    spans = unpack_numbers(payloads["places"], 3)
    return _SuperKmers(
        arrays.to_binary(
            data, _word_offsets(data)[arrays.lengths_to_offsets(spans[2])]
        ),
        spans,
    )


def _word_offsets(data: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(data == SPACE) + 1)


def _concat_super_kmers(chunks: list[_SuperKmers]) -> _SuperKmers:
    strings, spans = zip(*chunks, strict=True)
    return _SuperKmers(pa.concat_arrays(strings), np.hstack(spans)).in_reading_order()


def _find_duplicate_windows(kmers: _SuperKmers, window: int) -> np.ndarray:
    """Return the (doc_id, start, length) spans of the windows that duplicate an earlier window."""
    data, _ = arrays.from_binary(kmers.strings)
    word_ids = (
        arrays.to_binary(data, _word_offsets(data))
        .dictionary_encode()
        .indices.to_numpy()
    )
    doc_ids, starts, lengths = kmers.places
    offsets = arrays.lengths_to_offsets(lengths)
    duplicate_starts = find_duplicate_starts(
        word_ids, arrays.concat_ranges(offsets[:-1], lengths - window + 1), window
    )
    kmer_indices = np.searchsorted(offsets, duplicate_starts, "right") - 1
    return np.stack(
        [
            doc_ids[kmer_indices],
            starts[kmer_indices] + duplicate_starts - offsets[kmer_indices],
            np.full(len(kmer_indices), window),
        ]
    )


def find_duplicate_starts(
    word_ids: np.ndarray, starts: np.ndarray, window: int, hash_bits: int = 32
) -> np.ndarray:
    """Return the `starts` whose sequence of `window` word ids also occurs at an earlier start.

    Sorting by hash, then start, puts the earliest window first in each run of equal hashes. The others
    are compared with it; any hash collisions are then compared with each other in the next pass.
    """
    shift = np.uint64(64 - hash_bits)
    keys = np.sort(
        arrays.rolling_hash(arrays.mix64(word_ids), window)[starts] >> shift << shift
        | starts.view(np.uint64)
    )
    duplicate_starts = [np.empty(0, np.int64)]
    while len(keys):
        runs = arrays.find_run_offsets(keys >> shift)
        candidate_starts = (keys & ((np.uint64(1) << shift) - np.uint64(1))).view(
            np.int64
        )
        first_starts = np.repeat(candidate_starts[runs[:-1]], np.diff(runs))
        is_later = candidate_starts != first_starts
        keys = keys[is_later]
        candidate_starts = candidate_starts[is_later]
        first_starts = first_starts[is_later]
        is_match = np.ones(len(keys), bool)
        for offset in range(window):
            is_match &= (
                word_ids[offset:][candidate_starts] == word_ids[offset:][first_starts]
            )
        duplicate_starts.append(candidate_starts[is_match])
        keys = keys[~is_match]
    return np.sort(np.concatenate(duplicate_starts))


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document. Spans must not be nested."""
    doc_ids, starts, lengths = spans[:, np.lexsort((spans[1], spans[0]))]
    stops = starts + lengths
    runs = arrays.find_run_offsets(doc_ids, np.cumsum(starts > np.roll(stops, 1)))
    return np.stack(
        [doc_ids[runs[:-1]], starts[runs[:-1]], stops[runs[1:] - 1] - starts[runs[:-1]]]
    )


def _to_span_columns(spans: np.ndarray) -> Columns:
    doc_ids, starts, lengths = spans
    return doc_ids, starts, starts + lengths


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = split_with_trailing_space(batch["text"])

    def count_boundaries(column: str) -> np.ndarray:
        doc_indices = pc.list_parent_indices(batch[column]).to_numpy()
        return np.bincount(
            words.bounds[doc_indices] + batch[column].flatten().to_numpy(),
            minlength=len(words.values) + 1,
        )

    keep_mask = (
        np.cumsum(count_boundaries("starts") - count_boundaries("stops"))[:-1] == 0
    )
    output_offsets = arrays.lengths_to_offsets(keep_mask)[words.bounds]
    data, word_offsets = arrays.from_binary(words.values.filter(keep_mask))
    texts = pc.ascii_rtrim(
        arrays.to_binary(data, word_offsets[output_offsets]).view(pa.string()), " "
    )

    doc_indices = np.repeat(np.arange(len(batch)), words.counts)
    runs = arrays.find_run_offsets(doc_indices, keep_mask)
    is_removed = ~keep_mask[runs[:-1]]
    starts = runs[:-1][is_removed]
    stops = runs[1:][is_removed]
    doc_starts = words.bounds[doc_indices[starts]]
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    removed_spans = arrays.to_lists(
        removed_spans, np.searchsorted(starts, words.bounds)
    )
    return (
        batch["doc_id"],
        words.counts,
        words.counts - np.diff(output_offsets),
        removed_spans,
        texts,
    )
