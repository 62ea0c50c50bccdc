"""Apply retention policies to materialized copies, day views and day tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame

from daylake.concurrency import run_concurrently
from daylake.config import Feed
from daylake.days import DAY_COLUMN, age
from daylake.functions.measures import coalesce_zero
from daylake.operators.daily import count_rows_per_day
from daylake.operators.inline import inline_table
from daylake.operators.union import union_labelled
from daylake.plans.publish import publish
from daylake.store import Layer, Store, StoredTable


def get_copied_days(store: Store, feed: Feed) -> set[int]:
    """Return the days that have a day view or a copy, including failed copies."""
    copies = store.copies(feed.view_prefix)
    return copies.days_among(
        [
            *store.catalog.views(Layer.SLICES),
            *(entry.view for entry in copies.entries()),
        ]
    )


def drop_days(
    store: Store, feed: Feed, copy_days: Collection[int], table_days: Collection[int]
) -> None:
    """Drop copies, then their views, then day tables. Missing objects are ignored."""
    copies = store.copies(feed.view_prefix)
    views = [copies.day_view(day) for day in copy_days]
    copies.drop(views)
    run_concurrently(
        store.spark, lambda view: store.catalog.drop_view(Layer.SLICES, view), views
    )
    store.feed_tables(feed).drop(table_days)


def sweep(store: Store, feed: Feed, as_of: int) -> set[int]:
    """Apply retention as of a day, republish the feed and return the days whose tables were dropped.

    This is a metadata-only operation: no rows are read or written. The latest version of a month copy is kept
    regardless of age because the feed's views depend on it. A feed with nothing stored is left unchanged.
    """
    tables = store.feed_tables(feed)
    copy_days = get_copied_days(store, feed)
    if feed.month_copy and (versions := store.copies(feed.view_prefix).ready_days()):
        store.publish(feed, copy=store.copies(feed.view_prefix).day_view(max(versions)))
        copy_days.discard(max(versions))
    expired_days = feed.retention.expired_tables(tables.partitions(), as_of)
    drop_days(
        store, feed, feed.retention.expired_copies(copy_days, as_of), expired_days
    )
    if tables.columns and not feed.month_copy:
        publish(store, feed)
    return expired_days


def expire_all_old_days(store: Store, feed: Feed, as_of: int) -> DataFrame:
    """Apply retention without a lookback limit, so days left over from missed runs also expire.

    Returns each previously stored day with its age and its row counts before and after cleanup.
    """
    tables = store.feed_tables(feed)
    counts_before = _count_day_table_rows(tables).collect()
    dropped_days = sweep(
        store, replace(feed, retention=replace(feed.retention, lookback=None)), as_of
    )
    report_df = inline_table(
        store.spark,
        [
            (day, age(day, as_of), day in dropped_days, count)
            for day, count in counts_before
        ],
        f"{DAY_COLUMN} int, age_days int, dropped boolean, rows_before bigint",
    )
    counts_after_df = _count_day_table_rows(tables).withColumnRenamed(
        "row_count", "rows_after"
    )
    return report_df.join(counts_after_df, DAY_COLUMN, "left").withColumn(
        "rows_after", coalesce_zero("rows_after")
    )


def list_stored_days(store: Store, feed: Feed) -> DataFrame:
    """Return row counts for a feed's day copies (tier 'copy') and day tables (tier 'table')."""
    tables = store.feed_tables(feed)
    copies = store.copies(feed.view_prefix)
    counts_by_tier = {"table": _count_day_table_rows(tables)}
    if days := copies.ready_days():
        counts_by_tier["copy"] = count_rows_per_day(copies.read_days(days), days)
    return union_labelled(counts_by_tier, label="tier")


def _count_day_table_rows(tables: StoredTable) -> DataFrame:
    df = (
        tables.read()
        if tables.columns
        else inline_table(tables.spark, [], f"{DAY_COLUMN} int")
    )
    return count_rows_per_day(df, tables.partitions())
