"""Erase the records of deleted subscribers from the store."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from daylake.concurrency import run_concurrently
from daylake.config import Feed
from daylake.days import DAY_COLUMN
from daylake.errors import StoreError
from daylake.feeds import SUBSCRIBER_KEY
from daylake.functions.measures import coalesce_zero
from daylake.operators.checkpoint import Checkpoints
from daylake.operators.daily import get_distinct_days
from daylake.operators.inline import inline_table
from daylake.operators.lookup import BROADCAST_KEYS
from daylake.operators.projection import project
from daylake.operators.union import union_all
from daylake.store import Copies, Store, StoredTable
from daylake.store.table import PartitionKey

log = logging.getLogger(__name__)

# Maps each partition of a table to (rows before erasure, rows erased).
ErasureCounts = dict[PartitionKey, tuple[int, int]]


def find_deleted_subscribers(adjustments_df: DataFrame) -> DataFrame:
    """Return the keys of subscribers with a deletion event from the account system."""
    return adjustments_df.filter(col("subscribercreateddeleted") == "DELETED").select(
        SUBSCRIBER_KEY
    )


def erase_subscribers(
    store: Store, feeds: Sequence[Feed], subscribers_df: DataFrame
) -> DataFrame:
    """Delete the given subscribers' rows from every table and materialized copy with a subscriber key.

    A scan of the key column finds the affected partitions and copies, and only those are rewritten.
    The rewrite avoids a shuffle if the keys are few enough to broadcast. Old files are deleted
    immediately, without waiting for readers; files from earlier runs are logged for removal. Sources
    aren't modified, so reloading a day restores the rows unless they are also erased upstream.

    Returns `rows_before`, `rows_erased` and `rows_after` for each day table of `feeds`.
    """
    spark = store.spark
    tables = store.all_tables()
    all_copies = store.all_copies()
    checkpoints = Checkpoints(spark)
    keys_df = checkpoints.save(
        subscribers_df.select(SUBSCRIBER_KEY).dropna().distinct()
    )
    use_broadcast = keys_df.count() <= BROADCAST_KEYS
    if use_broadcast:
        keys_df = broadcast(keys_df)
    erasure_counts = run_concurrently(
        spark, lambda table: _erase_from_table(table, keys_df, use_broadcast), tables
    )
    counts_by_table = dict(zip(tables, erasure_counts, strict=True))
    run_concurrently(
        spark, lambda copies: _erase_from_materializations(copies, keys_df), all_copies
    )
    checkpoints.release()

    for dataset in (*tables, *all_copies):
        dataset.discard_unused(wait_for_readers=False)
    if orphaned_dirs := store.leftovers():
        log.warning(
            "the erasure is complete once these folders of earlier runs are removed: %s",
            orphaned_dirs,
        )
    day_tables = {feed.name: store.feed_tables(feed) for feed in feeds}
    return _build_erasure_report(
        store,
        {
            name: table
            for name, table in day_tables.items()
            if counts_by_table.get(table)
        },
        counts_by_table,
    )


def require_erased(store: Store, subscribers_df: DataFrame) -> None:
    """Raise `StoreError` if the subscribers' rows remain in orphaned directories that the store may not delete."""
    keys_df = subscribers_df.select(SUBSCRIBER_KEY)
    orphaned_dirs = store.leftovers()
    if not orphaned_dirs:
        return
    orphaned_df = store.spark.read.schema(keys_df.schema).parquet(
        *orphaned_dirs, recursiveFileLookup=True
    )
    if remaining := orphaned_df.join(keys_df, SUBSCRIBER_KEY, "left_semi").count():
        raise StoreError(
            f"{remaining} erased rows stay on disk until the store's leftover folders are removed"
        )


def _build_erasure_report(
    store: Store,
    day_tables: Mapping[str, StoredTable],
    counts_by_table: Mapping[StoredTable, ErasureCounts],
) -> DataFrame:
    """Report the original and erased row counts per feed and day, with a recount of the remaining rows."""
    before_df = inline_table(
        store.spark,
        [
            (name, day, *counts)
            for name, table in day_tables.items()
            for day, counts in counts_by_table[table].items()
        ],
        f"feed string, {DAY_COLUMN} int, rows_before bigint, rows_erased bigint",
    )
    remaining_dfs = [
        table.read().select(lit(name).alias("feed"), DAY_COLUMN)
        for name, table in day_tables.items()
    ]
    after_df = (
        union_all([before_df.select("feed", DAY_COLUMN).limit(0), *remaining_dfs])
        .groupBy("feed", DAY_COLUMN)
        .count()
    )
    return before_df.join(after_df, ["feed", DAY_COLUMN], "left").select(
        *before_df.columns, coalesce_zero("count").alias("rows_after")
    )


def _exclude_subscribers(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return project(df.join(keys_df, SUBSCRIBER_KEY, "left_anti"), df.columns)


def _erase_from_table(
    table: StoredTable, keys_df: DataFrame, clustered: bool
) -> ErasureCounts:
    if SUBSCRIBER_KEY not in table.columns:
        return {}
    flagged_df = table.read().join(
        keys_df.withColumn("_erased", lit(True)), SUBSCRIBER_KEY, "left"
    )
    partition_counts = (
        flagged_df.groupBy(table.key).agg(count("*"), count("_erased")).collect()
    )
    if affected_partitions := [key for key, _, erased in partition_counts if erased]:
        table.replace(
            _exclude_subscribers(table.read(affected_partitions), keys_df),
            affected_partitions,
            clustered=clustered,
        )
    return dict.fromkeys(table.partitions(), (0, 0)) | {
        key: (total, erased) for key, total, erased in partition_counts
    }


def _erase_from_materializations(copies: Copies, keys_df: DataFrame) -> None:
    for views in copies.written_together():
        if SUBSCRIBER_KEY not in copies.columns(views[0]):
            continue
        matched_df = copies.read(views).join(keys_df, SUBSCRIBER_KEY, "left_semi")
        affected_views = (
            list(map(copies.day_view, get_distinct_days(matched_df)))
            if len(views) > 1
            else [] if matched_df.isEmpty() else views
        )
        if affected_views:
            copies.rebuild(
                affected_views,
                _exclude_subscribers(copies.read(affected_views), keys_df),
            )
