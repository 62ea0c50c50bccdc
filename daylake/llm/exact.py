"""Exact deduplication: counting quotient filters rule out unique texts, and the rest are compared byte by byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from daylake.errors import SettingsError
from daylake.llm import arrays
from daylake.llm.documents import broadcast_if_small, documents
from daylake.llm.quotient_filter import FINGERPRINT_BITS, QuotientFilter
from daylake.llm.tasks import (
    Batches,
    Columns,
    Checkpointer,
    map_batches,
    map_groups,
    map_texts,
)
from daylake.operators.lookup import skew_safe_join

# Each filter covers one fingerprint shard. At this size the false positive rate is about 1 in 16,000.
DOCUMENTS_PER_SHARD = 1 << 18
MIN_SHARDS = 64
# Larger duplicate groups are salted across multiple tasks, each of which streams its share of the rows.
COPIES_PER_TASK, MOST_TASKS = 200, 50_000


def group_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns one row per document with `keep_id` (the group's maximum id), `group_size`, `kept` and `digest`
    (the SHA-256 of the lowercased text). Null and empty texts form one group. Lowering `fingerprint_bits`
    increases the number of texts compared but never changes the result.
    """
    if not 0 <= fingerprint_bits <= FINGERPRINT_BITS:
        raise SettingsError(f"a fingerprint has at most {FINGERPRINT_BITS} bits")
    corpus = documents(docs)
    result_checkpoints = Checkpointer(docs.sparkSession)
    temp_checkpoints = Checkpointer(docs.sparkSession)
    num_shards = max(corpus.count() // DOCUMENTS_PER_SHARD, MIN_SHARDS)
    schema = "doc_id long, digest binary, fingerprint long"
    fingerprints = result_checkpoints.save(
        map_texts(
            corpus,
            lambda batch: _compute_fingerprints(batch, num_shards, fingerprint_bits),
            schema,
        )
    )

    filters = map_batches(
        fingerprints.select("fingerprint"), _build_filters, "shard long, filter binary"
    )
    duplicate_fingerprints = map_groups(
        filters, "shard", _merge_filters, "fingerprint long, copies long"
    )
    num_salts = least(ceil(col("copies") / COPIES_PER_TASK), lit(MOST_TASKS)).alias(
        "salts"
    )
    candidates = temp_checkpoints.save(
        skew_safe_join(
            fingerprints, duplicate_fingerprints, "fingerprint", "inner"
        ).select("doc_id", "fingerprint", num_salts)
    )

    schema = "doc_id long, text string, fingerprint long, salts long"
    texts = temp_checkpoints.save(
        map_texts(
            corpus.join(broadcast_if_small(candidates), "doc_id"),
            _lowercase_batch,
            schema,
        )
    )
    verified = result_checkpoints.save(_group_by_text(texts))
    temp_checkpoints.release()
    keep_id = coalesce("keep_id", "doc_id")
    return fingerprints.join(verified, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "digest",
    )


def _compute_fingerprints(
    batch: pa.RecordBatch, num_shards: int, fingerprint_bits: int
) -> Columns:
    """Compute each text's digest and a fingerprint with the shard number in its high bits."""
    data, offsets = arrays.from_binary(pc.ascii_lower(batch["text"]))
    digests = [
        hashlib.sha256(data[start:stop]).digest()
        for start, stop in pairwise(offsets.tolist())
    ]
    digest_words = (
        np.frombuffer(b"".join(digests), "<u4").reshape(-1, 8).astype(np.int64)
    )
    return (
        batch["doc_id"],
        digests,
        digest_words[:, 0] % num_shards << FINGERPRINT_BITS
        | digest_words[:, 1] % (1 << fingerprint_bits),
    )


def _build_filters(batches: Batches) -> Iterator[Columns]:
    """Build one quotient filter per shard from a partition's fingerprints."""
    sorted_fingerprints = np.sort(
        np.concatenate(
            [np.empty(0, np.int64), *(batch["fingerprint"] for batch in batches)]
        )
    )
    shard, fingerprints = np.divmod(sorted_fingerprints, 1 << FINGERPRINT_BITS)
    run_offsets = arrays.find_run_offsets(shard)
    yield shard[run_offsets[:-1]], [
        QuotientFilter.of(fingerprints[start:stop]).to_bytes()
        for start, stop in pairwise(run_offsets)
    ]


def _merge_filters(shard: int, batches: Batches) -> Iterator[Columns]:
    """Merge a shard's filters across partitions and yield its duplicate fingerprints with their counts."""
    merged = QuotientFilter.of(np.empty(0, np.int64))
    for batch in batches:
        merged = QuotientFilter.merged(
            [merged, *map(QuotientFilter.from_bytes, batch["filter"].to_pylist())]
        )
    fingerprints, counts = merged.entries()
    yield shard << FINGERPRINT_BITS | fingerprints[counts > 1], counts[counts > 1]


def _lowercase_batch(batch: pa.RecordBatch) -> Columns:
    return (
        batch["doc_id"],
        pc.ascii_lower(batch["text"]),
        batch["fingerprint"],
        batch["salts"],
    )


def _group_by_text(texts: DataFrame) -> DataFrame:
    """Group documents by full text, salting the join according to the quotient filter counts."""
    groups = texts.groupBy("fingerprint", "salts", "text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    replicated_groups = groups.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    salted_texts = texts.withColumn("salt", pmod(xxhash64("doc_id"), col("salts")))
    return salted_texts.join(replicated_groups, ["fingerprint", "salt", "text"]).select(
        "doc_id", "keep_id", "group_size"
    )
