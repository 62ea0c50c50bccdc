"""Deduplicate redelivered collector files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from daylake.config import Feed
from daylake.days import DAY_COLUMN
from daylake.feeds import CHARGING, build_default_feed
from daylake.operators.checkpoint import Checkpoints
from daylake.operators.daily import get_distinct_days
from daylake.operators.lookup import skew_safe_join
from daylake.plans.day_load import store_rows
from daylake.sources.tables import read_table
from daylake.store import Layer, Store

DELIVERY_KEY = ["base_file_name", "file_id"]


def find_superseded_deliveries(df: DataFrame) -> DataFrame:
    """Return all but the latest delivery of each file, with row counts and the latest delivery's file ID."""
    deliveries_df = (
        df.dropna(subset=DELIVERY_KEY)
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.max("processed_timestamp").alias("arrival"),
            count("*").alias("row_count"),
            F.min(DAY_COLUMN).alias(DAY_COLUMN),
        )
    )
    latest_df = deliveries_df.groupBy("base_file_name").agg(
        F.max(struct("arrival", "file_id"))["file_id"].alias("kept_file_id")
    )
    return skew_safe_join(deliveries_df, latest_df, "base_file_name", "inner").filter(
        col("file_id") != col("kept_file_id")
    )


def load_latest_deliveries(
    store: Store, feed: Feed, df: DataFrame, days: Collection[int] | None = None
) -> None:
    """Load a feed's `days` (default: all), excluding superseded deliveries and listing them in quarantine.

    A file may be redelivered under any day, so deduplication scans all of `df`, but reads only four
    columns. The full rows are anti-joined with the checkpointed list, which needs no shuffle if that
    list is small. Other stored days that contain a newly superseded delivery are also reloaded,
    so incremental loads give the same result as a full load.
    """
    checkpoints = Checkpoints(store.spark)
    superseded_df = checkpoints.save(find_superseded_deliveries(df))
    deduplicated_df = df.join(
        superseded_df.select(*DELIVERY_KEY), DELIVERY_KEY, "left_anti"
    ).select(*df.columns)
    days = set(get_distinct_days(df) if days is None else days)
    tables = store.feed_tables(feed)
    if other_days := set(tables.partitions()) - days:
        # Fall back to the source if the day tables lack the delivery key columns.
        stored_df = (
            tables.read(other_days)
            if set(DELIVERY_KEY) <= set(tables.columns)
            else df.filter(col(DAY_COLUMN).isin(other_days))
        )
        days.update(
            get_distinct_days(
                stored_df.join(
                    superseded_df.select(*DELIVERY_KEY), DELIVERY_KEY, "left_semi"
                )
            )
        )
    store_rows(store, feed, deduplicated_df, days)
    store.table(Layer.QUARANTINE, f"{feed.table_prefix}_deliveries").replace(
        superseded_df
    )
    checkpoints.release()


def redelivered_file_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the charging feed into a new store, keeping each file's latest delivery, and return the result."""
    store = Store.scratch(spark)
    charges_df = read_table(spark, data_dir, CHARGING)
    feed = build_default_feed(CHARGING, charges_df.columns)
    load_latest_deliveries(store, feed, charges_df)
    return store.presentation(feed.name)
