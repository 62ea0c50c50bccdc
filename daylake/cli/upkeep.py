"""Maintenance commands that publish, expire and repair stored data."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from daylake.cli.options import (
    load_configured_feeds,
    resolve_sources,
    get_selected_feed,
    open_store,
)
from daylake.days import parse_day
from daylake.maintenance.compaction import compact
from daylake.maintenance.drift import republish
from daylake.maintenance.erasure import (
    find_deleted_subscribers,
    erase_subscribers,
    require_erased,
)
from daylake.maintenance.reconcile import repair_stale_days
from daylake.maintenance.upsert import merge_corrections
from daylake.plans.publish import publish_history
from daylake.plans.retention import expire_all_old_days, sweep


def publish(spark: SparkSession, options: Namespace) -> None:
    """Replace a feed's views and report the days whose schema has drifted from its column list."""
    republish(open_store(spark, options), get_selected_feed(spark, options))


def history(spark: SparkSession, options: Namespace) -> None:
    """Publish FEED_history, the union of the stored days and all older days read directly from the source."""
    store = open_store(spark, options)
    feed = get_selected_feed(spark, options)
    publish_history(store, feed, resolve_sources(store, options)(feed))


def expire(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Apply a feed's retention policy as of a given day."""
    store = open_store(spark, options)
    feed = get_selected_feed(spark, options)
    as_of = parse_day(options.as_of)
    if options.all_older:
        return expire_all_old_days(store, feed, as_of)
    store.feed_tables(feed).beside_others(lambda: sweep(store, feed, as_of))
    return None


def repair(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reload a feed's stale days from the source."""
    store = open_store(spark, options)
    feed = get_selected_feed(spark, options)
    return repair_stale_days(
        store, feed, resolve_sources(store, options)(feed), parse_day(options.since)
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert a batch of late-arriving and corrected messages into a feed's day tables."""
    merge_corrections(
        open_store(spark, options),
        get_selected_feed(spark, options),
        spark.read.parquet(options.batch),
    )


def compact_files(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact a feed's fragmented day tables into fewer, evenly sized files."""
    tables = open_store(spark, options).feed_tables(get_selected_feed(spark, options))
    return tables.beside_others(lambda: compact(tables, options.rows_per_file))


def erase(spark: SparkSession, options: Namespace) -> DataFrame:
    """Erase subscribers marked as deleted in the adjustment feed; fail if any file still contains one."""
    store = open_store(spark, options)
    adjustments_df = resolve_sources(store, options)(
        get_selected_feed(spark, options)
    ).read()
    report_df = erase_subscribers(
        store,
        load_configured_feeds(spark, options),
        find_deleted_subscribers(adjustments_df),
    )
    require_erased(store, find_deleted_subscribers(adjustments_df))
    return report_df
