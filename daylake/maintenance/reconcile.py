"""Reconcile day tables against their source and reload stale days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every

from daylake.concurrency import run_concurrently
from daylake.config import Feed
from daylake.days import DAY_COLUMN
from daylake.functions.measures import clamp_non_negative
from daylake.operators.daily import count_rows_per_day
from daylake.operators.inline import inline_table
from daylake.operators.projection import project
from daylake.plans.day_load import DayLoad
from daylake.plans.publish import publish
from daylake.quoting import identifier
from daylake.sources.feeds import Source
from daylake.store import Store


def reconcile(source_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count the missing and surplus rows in `stored_df` per day, comparing all its columns to the source.

    Duplicates are counted and the comparison is null-safe. A single aggregation on the whole row covers
    both sides and spreads each day across all tasks; two multiset differences would shuffle everything twice.
    """
    columns = [identifier(name) for name in stored_df.columns]
    combined_df = source_df.selectExpr(
        *columns, "1 AS _in_source", "0 AS _in_store"
    ).unionByName(stored_df.selectExpr(*columns, "0 AS _in_source", "1 AS _in_store"))
    row_counts_df = combined_df.groupBy(*columns).agg(
        F.sum("_in_source").alias("_in_source"), F.sum("_in_store").alias("_in_store")
    )
    count_diff = col("_in_source") - col("_in_store")
    return row_counts_df.groupBy(DAY_COLUMN).agg(
        F.sum("_in_source").alias("source_rows"),
        F.sum("_in_store").alias("stored_rows"),
        F.sum(clamp_non_negative(count_diff)).alias("missing_rows"),
        F.sum(clamp_non_negative(-count_diff)).alias("surplus_rows"),
        every(count_diff == 0).alias("matches"),
    )


def reconcile_feed(store: Store, feed: Feed, source: Source) -> DataFrame:
    """Reconcile a feed from its oldest stored day onward. Earlier days have expired and don't count as missing."""
    tables = store.feed_tables(feed)
    stored_df = project(tables.read(), feed.stored(source.columns))
    return reconcile(
        source.read().filter(col(DAY_COLUMN) >= min(tables.partitions(), default=0)),
        stored_df,
    )


def repair_stale_days(
    store: Store,
    feed: Feed,
    source: Source,
    since: int = 0,
    control_totals: Sequence[Column] = (),
) -> DataFrame:
    """Reload source days on or after `since` that have a row count mismatch, then publish the feed.

    Counting reads only the day column, so detecting stale days is cheap compared to a reload.
    Materialized copies of those days are also rebuilt. Returns each day's `action` ('kept', 'rebuilt'
    or 'created') and `rows_before`, plus `rows_after` and any `control_totals` from the repaired store.
    """
    load = DayLoad(store, feed, source)
    load.declare_tables()

    def count_by_day(df: DataFrame) -> dict[int, int]:
        return dict(
            df.filter(col(DAY_COLUMN) >= since).groupBy(DAY_COLUMN).count().collect()
        )

    source_counts, stored_counts = run_concurrently(
        store.spark, count_by_day, [source.read(), load.tables.read()]
    )
    stale_days = {
        day
        for day, count in source_counts.items()
        if stored_counts.get(day) != min(count, feed.limit or count)
    }

    stale_copy_days = stale_days & load.copies.ready_days()
    load.build_copies(stale_copy_days)
    load.write_tables(stale_days, from_copies=stale_copy_days, try_in_place=True)
    publish(store, feed)

    def get_action(day: int) -> str:
        return (
            "kept"
            if day not in stale_days
            else "rebuilt" if day in stored_counts else "created"
        )

    actions = [
        (day, get_action(day), stored_counts.get(day, 0))
        for day in sorted(source_counts)
    ]
    actions_df = inline_table(
        store.spark, actions, f"{DAY_COLUMN} int, action string, rows_before bigint"
    )
    after_df = count_rows_per_day(
        load.tables.read(source_counts), source_counts, *control_totals
    )
    return actions_df.join(
        after_df.withColumnRenamed("row_count", "rows_after"), DAY_COLUMN
    )
