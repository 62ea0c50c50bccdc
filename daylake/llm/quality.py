"""Grade documents with ordinal regression on hashed text features and select them by tail probability."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    octet_length,
    xxhash64,
)

from daylake.errors import SettingsError
from daylake.llm import arrays, ordinal, words
from daylake.llm.documents import documents
from daylake.llm.ordinal import OrdinalModel, SparseRows
from daylake.llm.tasks import Columns, Checkpointer, map_batches, map_texts
from daylake.operators.lookup import BROADCAST_KEYS

FEATURE_BITS = 22
STEM_BYTES = 5
REPEAT_TERMS = 3
# The lowest feature indices are reserved: one per ASCII code, one for all-caps words and one for repeated n-grams.
_CAPITALS, _REPEATS, _FIRST_HASHED = 128, 129, 130
_EXAMPLES_SCHEMA = "doc_id long, grade int, columns array<int>, values array<float>"


def grades_from_labels(labels_df: DataFrame) -> DataFrame:
    """Convert the flags (doc_id, quality, toxic) to a `grade`: 0 toxic, 1 non-toxic but low quality, 2 clean.

    Toxic text gets the lowest grade because only that grade has no lower bound on its score. A single
    slur can then have a large weight without pushing heavily toxic text out of the grade's score range.
    The grade is null if a null flag leaves it undetermined.
    """
    grade_sql = "CASE WHEN toxic = 1 THEN 0 WHEN toxic = 0 AND quality IN (0, 1) THEN 1 + quality END"
    return labels_df.select("doc_id", expr(grade_sql).alias("grade"))


def train(
    docs_df: DataFrame,
    ratings_df: DataFrame,
    n_grades: int = 3,
    max_examples: int = 20_000,
    max_example_bytes: int = 24 << 20,
    penalty: float = 2e-5,
    iterations: int = 200,
    max_weights: int = 3000,
) -> OrdinalModel:
    """Fit a model to `ratings_df` (doc_id, grade), with grades from 0 (worst) to `n_grades - 1`.

    Fitting runs on the driver with a bounded sample: rated documents are taken in ID hash order until
    there are `max_examples` or their texts reach `max_example_bytes`. Null, out-of-range and unmatched
    ratings are ignored, and a document with several ratings gets the lowest. If no examples remain, the
    model always predicts the top grade. Only the `max_weights` features most correlated with the grades
    get a weight. Feature selection runs in Spark, so no other features are collected to the driver.
    """
    if n_grades < 2 or not 0 < max_examples <= BROADCAST_KEYS:
        raise SettingsError(
            f"training needs two grades or more and 1 to {BROADCAST_KEYS} examples"
        )
    corpus_df = documents(docs_df)
    valid_df = ratings_df.filter(col("grade").between(0, n_grades - 1))
    min_grades_df = valid_df.groupBy("doc_id").agg(
        F.min("grade").cast("int").alias("grade")
    )
    order = [xxhash64("doc_id"), col("doc_id")]
    rated_df = corpus_df.select("doc_id", octet_length("text").alias("bytes")).join(
        min_grades_df, "doc_id"
    )
    rated_df = (
        rated_df.orderBy(*order)
        .limit(max_examples)
        .withColumn("so_far", F.sum("bytes").over(Window.orderBy(*order)))
    )
    selected_df = rated_df.filter(
        col("so_far") - col("bytes") < max_example_bytes
    ).select("doc_id", "grade")

    checkpointer = Checkpointer(docs_df.sparkSession)
    texts_df = corpus_df.join(broadcast(selected_df), "doc_id")
    sample_df = checkpointer.save(
        map_texts(
            texts_df,
            lambda batch: _to_example_columns(batch, features(batch["text"])),
            _EXAMPLES_SCHEMA,
        )
    )
    projected_df = _project_features(
        sample_df, _select_top_features(sample_df, n_grades, max_weights)
    )
    model = ordinal.fit(
        *_collect_sample(projected_df), n_grades, penalty, iterations, max_weights
    )
    checkpointer.release()
    # Otherwise Arrow's memory pool retains the sample's memory during subsequent jobs.
    pa.default_memory_pool().release_unused()
    return model


def grade(
    docs_df: DataFrame,
    model: OrdinalModel,
    min_grade: int | None = None,
    confidence: float = 0.5,
) -> DataFrame:
    """Return each document's `expected_grade`, `tail_probability` P(grade >= `min_grade`) and `kept` flag.

    A document is kept if that probability is at least `confidence`. `min_grade` defaults to the top grade.
    Null and empty texts have no features, so their results depend only on the thresholds.
    """
    min_grade = len(model.thresholds) if min_grade is None else min_grade
    if not 1 <= min_grade <= len(model.thresholds):
        raise SettingsError(
            f"the least grade must be from 1 to {len(model.thresholds)}"
        )
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        probs = broadcast_model.value.tails(features(batch["text"]))
        return (
            batch["doc_id"],
            probs.sum(axis=1),
            probs[:, min_grade - 1],
            probs[:, min_grade - 1] >= confidence,
        )

    schema = "doc_id long, expected_grade double, tail_probability double, kept boolean"
    return map_texts(documents(docs_df), score_batch, schema)


def features(texts: pa.Array) -> SparseRows:
    """Extract frequencies of hashed terms and stems, ASCII symbols and digits, all-caps words and repeated n-grams.

    Each value is sqrt(count / number of terms), which normalizes for length and gives rare words more weight.
    """
    terms = words.terms(texts)
    term_rows = np.repeat(np.arange(len(texts)), terms.counts)
    raw_terms = terms.values.view(pa.string())
    lowercase_terms = pc.ascii_lower(raw_terms).view(pa.binary())
    term_hashes = words.hash_words(lowercase_terms)
    has_stem = pc.binary_length(lowercase_terms).to_numpy() > STEM_BYTES
    stem_hashes = words.hash_words(
        pc.binary_slice(lowercase_terms.filter(has_stem), 0, STEM_BYTES)
    )

    data, offsets = arrays.from_binary(texts)
    is_plain_text = (
        words.in_ascii_range(data | np.uint8(0x20), "a", "z")
        | words.is_whitespace(data)
        | (data >= 0x80)
    )
    symbol_positions = np.flatnonzero(~is_plain_text)

    ngram_rows, ngram_starts = terms.windows(REPEAT_TERMS)
    ngram_bits = 63 - len(texts).bit_length()
    ngrams = arrays.rolling_hash(term_hashes, REPEAT_TERMS)[ngram_starts] >> np.uint64(
        64 - ngram_bits
    )
    ngrams = np.sort(ngram_rows << ngram_bits | ngrams.view(np.int64))

    occurrences = [
        (term_rows, _hash_to_feature_index(term_hashes)),
        (term_rows[has_stem], _hash_to_feature_index(stem_hashes)),
        (
            np.searchsorted(offsets, symbol_positions, "right") - 1,
            data[symbol_positions],
        ),
        (term_rows[np.asarray(pc.ascii_is_upper(raw_terms))], _CAPITALS),
        (ngrams[1:][ngrams[1:] == ngrams[:-1]] >> ngram_bits, _REPEATS),
    ]
    keys = np.sort(
        np.concatenate([row << FEATURE_BITS | column for row, column in occurrences])
    )
    run_offsets = arrays.find_run_offsets(keys)
    row = keys[run_offsets[:-1]] >> FEATURE_BITS
    column = keys[run_offsets[:-1]] & ((1 << FEATURE_BITS) - 1)
    values = np.sqrt(np.diff(run_offsets) / np.maximum(terms.counts, 1)[row]).astype(
        np.float32
    )
    return SparseRows(
        np.searchsorted(row, np.arange(len(texts) + 1)),
        column,
        values,
        1 << FEATURE_BITS,
    )


def _select_top_features(sample_df: DataFrame, n_grades: int, top_k: int) -> np.ndarray:
    """Return the indices of the `top_k` highest-scoring features. Ties go to the lower index, as in `ordinal.fit`."""
    count_exprs = [
        count_if(col("grade") == label).alias(f"grade_{label}")
        for label in range(n_grades)
    ]
    grade_counts = np.array(sample_df.agg(*count_exprs).first())

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return batch["column"], ordinal.score_features(
            np.stack(batch.columns[1:]), grade_counts
        )

    counts_df = (
        sample_df.select("grade", explode("columns").alias("column"))
        .groupBy("column")
        .agg(*count_exprs)
    )
    scores_df = map_batches(
        counts_df,
        lambda batches: map(score_batch, batches),
        "column int, evidence double",
    )
    return (
        scores_df.orderBy(desc("evidence"), "column")
        .limit(top_k)
        .toArrow()["column"]
        .to_numpy()
    )


def _project_features(sample_df: DataFrame, columns: np.ndarray) -> DataFrame:
    """Restrict each example to the given feature columns, preserving their original indices."""

    def project_batch(batch: pa.RecordBatch) -> Columns:
        rows = _to_sparse_rows(batch).only(columns)
        return _to_example_columns(
            batch,
            SparseRows(
                rows.bounds, columns[rows.columns], rows.values, 1 << FEATURE_BITS
            ),
        )

    return map_batches(
        sample_df, lambda batches: map(project_batch, batches), _EXAMPLES_SCHEMA
    )


def _collect_sample(sample_df: DataFrame) -> tuple[SparseRows, np.ndarray]:
    examples = sample_df.toArrow().sort_by("doc_id")
    return _to_sparse_rows(examples), examples["grade"].to_numpy()


def _to_example_columns(batch: pa.RecordBatch, rows: SparseRows) -> Columns:
    list_arrays = (
        arrays.to_lists(flat_array, rows.bounds)
        for flat_array in (rows.columns, rows.values)
    )
    return batch["doc_id"], batch["grade"], *list_arrays


def _to_sparse_rows(examples: pa.RecordBatch | pa.Table) -> SparseRows:
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    offsets = arrays.lengths_to_offsets(
        pc.list_value_length(examples["columns"]).to_numpy()
    )
    return SparseRows(offsets, columns, values, 1 << FEATURE_BITS)


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return _FIRST_HASHED + (
        (hashes >> np.uint64(32)).view(np.int64) * ((1 << FEATURE_BITS) - _FIRST_HASHED)
        >> 32
    )
