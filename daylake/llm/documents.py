"""Normalize documents, and filter a corpus by id while avoiding a shuffle of its texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
)

from daylake.operators.lookup import BROADCAST_KEYS
from daylake.quoting import identifier


def deduplicate_by_id(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the maximum `content_col` for each key.

    The duplicate check reads only the key column, so full rows are shuffled only if duplicates exist.
    """
    keyed_df = df.filter(col(key_col).isNotNull())
    if not keyed_df.groupBy(key_col).count().filter("count > 1").count():
        return keyed_df
    row_struct = struct(*map(identifier, df.columns))
    return (
        keyed_df.groupBy(key_col)
        .agg(max_by(row_struct, struct(content_col)).alias("chosen"))
        .select("chosen.*")
    )


def documents(docs: DataFrame) -> DataFrame:
    """Normalize a corpus to (doc_id, text).

    Null texts become empty strings and rows with a null id are dropped. Duplicate ids keep the text
    that sorts last. Other columns are dropped to avoid name collisions.
    """
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"))
    )


def sanitize_utf8_documents(docs: DataFrame) -> DataFrame:
    """Normalize a corpus with `documents` and replace invalid UTF-8 bytes with U+FFFD."""
    return documents(docs).withColumn("text", make_valid_utf8("text"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a checkpointed, narrow numeric table if its row count allows; otherwise joins shuffle it."""
    return broadcast(df) if df.count() <= BROADCAST_KEYS else df


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose doc_id is not in the checkpointed `ids` table."""
    return docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "anti").select(
        *map(identifier, docs.columns)
    )
