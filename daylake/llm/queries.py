"""Queries that run each operator on the full tables in a data directory and return counts and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from daylake.files import get_shared_work_dir, unique_name
from daylake.llm import chat, quality
from daylake.llm.decontamination import find_leaks
from daylake.llm.documents import documents
from daylake.llm.exact import group_exact_duplicates
from daylake.llm.jaccard import group_near_duplicates
from daylake.llm.packing import split_into_pieces, pack
from daylake.llm.sharding import assign_shards
from daylake.llm.substrings import remove_duplicate_substrings
from daylake.llm.tasks import Checkpointer
from daylake.llm.token_files import read_token_files, write_token_files
from daylake.llm.tokens import Vocabulary, tokenize
from daylake.llm.warc import read_warc, resolve_revisits, write_warc
from daylake.sources.tables import read_table

TOKENIZER, END_ID = "word_bpe_49k.json", 1
SEQUENCE_TOKENS = 4096
SHARDS = 8


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages and return each document's word counts and remaining text digest."""
    deduped_df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=20
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files to the shared work directory and read back each document's position and checksum."""
    output_dir = f"{get_shared_work_dir(spark)}/{unique_name('tokens')}"
    write_token_files(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(TOKENIZER, END_ID),
        output_dir,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on four-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(docs_df: DataFrame) -> DataFrame:
    """Return each document piece's token ID checksum and its position in a 4096-token sequence."""
    pieces_df = split_into_pieces(
        tokenize(docs_df, Vocabulary.load(TOKENIZER, END_ID)), SEQUENCE_TOKENS
    )
    return pack(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on `labels` and return each document's expected grade and whether it is predicted to be clean."""
    return train_and_grade(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def train_and_grade(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Train on the labelled documents, then grade all documents."""
    return quality.grade(
        docs_df, quality.train(docs_df, quality.grades_from_labels(labels_df))
    )


def compute_chat_digests(
    turns_df: DataFrame, budget: chat.WindowBudget = chat.WindowBudget()
) -> DataFrame:
    """Compute per-conversation digests of the turns and loss targets parsed from the formatted windows.

    A single-block conversation is hashed in the partition that formatted it. SHA-256 digests can't be merged,
    so longer conversations are shuffled again and this audit, unlike formatting, collects each into one row.
    """

    def merge_parts(
        parts_df: DataFrame, group_keys: list[str], order_col: str, is_complete: Column
    ) -> DataFrame:
        sorted_parts = sort_array(
            collect_list(struct(order_col, "turns", "loss"))
        ).alias("parts")
        grouped_df = parts_df.groupBy(*group_keys, "sole_block").agg(
            sorted_parts, *(F.sum(name).alias(name) for name in counts)
        )
        texts = {name: array_join(col("parts")[name], "") for name in ("turns", "loss")}
        output_cols = {
            name: when(is_complete, sha2(text, 256)).otherwise(text)
            for name, text in texts.items()
        }
        return grouped_df.withColumns(output_cols)

    turn_texts = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    counts = {
        "n_turns": size("turns"),
        "loss_chars": length(array_join("targets", "")),
        "formatted_chars": length("text"),
        "n_windows": lit(1),
    }
    windows_df = chat.parse_windows(chat.format_windows(turns_df, budget))
    windows_df = windows_df.withColumns(
        counts
        | {"turns": array_join(turn_texts, ""), "loss": array_join("targets", "")}
    )
    blocks_df = merge_parts(windows_df, ["conv_id", "block"], "part", col("sole_block"))
    return merge_parts(blocks_df, ["conv_id"], "block", ~col("sole_block")).selectExpr(
        "conv_id",
        "n_turns",
        "turns AS turns_sha256",
        "loss_chars",
        "loss AS loss_sha256",
        "formatted_chars",
        "n_windows",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring ASCII case."""
    groups_df = group_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `benchmark` items found in each document."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write WARC archives to the shared work directory and read back each page's record."""
    output_dir = f"{get_shared_work_dir(spark)}/{unique_name('warc')}"
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    metrics = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records_df = Checkpointer(spark).save(
        read_warc(spark, output_dir).withColumns(metrics).drop("payload", "file", "url")
    )
    return resolve_revisits(records_df, list(metrics)).select(
        "page_id", *metrics, "record_type", "refers_to"
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards whose row counts differ by at most one."""
    doc_stats_df = documents(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
    )
    return assign_shards(doc_stats_df, SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )
