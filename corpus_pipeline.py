"""Pipeline that turns a raw corpus into packed training sequences.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory with `labels` and `benchmark`.
Filter stages preserve all columns, deduplicate by id and drop rows with a null id. Null text is treated
as empty, and every stage accepts an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daylake.llm.decontamination import find_leaks
from daylake.llm.documents import deduplicate_by_id, exclude_ids
from daylake.llm.exact import group_exact_duplicates
from daylake.llm.jaccard import group_near_duplicates
from daylake.llm.queries import train_and_grade, build_packing_plan
from daylake.llm.tasks import Checkpointer
from daylake.sources.tables import read_table


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic."""
    return _exclude_rejected(
        docs,
        train_and_grade(docs, read_table(spark, sf_dir, "labels")).filter("NOT kept"),
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the document with the highest id."""
    return _exclude_rejected(docs, group_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the lowest id in each cluster."""
    return _exclude_rejected(
        docs,
        group_near_duplicates(docs, shingle_words=5, threshold=0.8).filter(
            "doc_id != component_id"
        ),
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _exclude_rejected(
        docs,
        find_leaks(docs, read_table(spark, sf_dir, "benchmark")).filter("contaminated"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return build_packing_plan(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_clean),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = Checkpointer(spark)
    for _, stage in PIPELINE_STAGES:
        docs = checkpointer.save(stage(spark, docs, sf_dir))
        checkpointer.release(keep_last=1)
    return docs


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return exclude_ids(
        deduplicate_by_id(docs),
        Checkpointer(docs.sparkSession).save(rejected_df.select("doc_id")),
    )
