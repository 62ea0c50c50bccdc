"""Commands that load data into the store."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from daylake.cli.options import (
    get_selected_days,
    load_configured_feeds,
    resolve_sources,
    get_selected_feed,
    open_store,
)
from daylake.config import blocks_from_file, blocks_from_table
from daylake.days import DAY_COLUMN, month_days
from daylake.feeds import CHARGING, FEED_TABLES
from daylake.maintenance.redelivery import load_latest_deliveries
from daylake.maintenance.validation import load_validated
from daylake.plans.append_load import appended_days, run_date_blocks
from daylake.plans.daily_run import preview_daily, run_daily
from daylake.plans.materialize import materialize_days, materialize_history
from daylake.plans.month_split import require_complete, split_month, build_split_report
from daylake.reports.bonus import store_bonus_ledger
from daylake.reports.revenue import store_shortcode_summary
from daylake.reports.subscribers import (
    estimate_active_subscribers,
    store_daily_activity,
    store_daily_sketches,
)
from daylake.sources.folders import publish_folder, register_folder
from daylake.sources.tables import read_tables
from daylake.sources.text import TextFormat


def daily(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Load the days that are due, expire old ones and publish the feeds."""
    store = open_store(spark, options)
    feeds = load_configured_feeds(spark, options)
    run_args = options.at, options.days, options.feeds, options.force
    if options.plan:
        return preview_daily(store, feeds, *run_args)
    run_daily(
        store, feeds, resolve_sources(store, options), *run_args, options.days_per_pass
    )
    return None


def append(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append the days and date ranges listed in the date blocks to a single table per feed."""
    store = open_store(spark, options)
    path = options.blocks
    blocks = (
        blocks_from_file(path)
        if path.endswith(".json")
        else blocks_from_table(spark.read.parquet(path))
    )
    requests = run_date_blocks(
        store,
        blocks,
        load_configured_feeds(spark, options),
        resolve_sources(store, options),
    )
    return appended_days(store, requests)


def materialize(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the missing materializations for a month's day views in the catalog."""
    store = open_store(spark, options)
    feeds = load_configured_feeds(spark, options)
    days = month_days(options.month)
    metadata = read_tables(
        spark, options.metadata, ["catalog_objects", "reflection_registry"]
    )
    return materialize_days(
        store, feeds, resolve_sources(store, options), days, *metadata.values()
    )


def copy(spark: SparkSession, options: Namespace) -> None:
    """Materialize a feed's full history using the layout defined by its column list."""
    store = open_store(spark, options)
    feed = get_selected_feed(spark, options)
    materialize_history(store, feed, resolve_sources(store, options)(feed))


def validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the selected days of subscription events with typed fields, and count rejected rows by reason."""
    store = open_store(spark, options)
    feed = get_selected_feed(spark, options)
    days = get_selected_days(options)
    source = resolve_sources(store, options)(feed)
    events = source.read_days(days, source.columns)
    _, rejected = load_validated(
        store, events, f"{feed.table_prefix}_validated", source.filed_by_day
    )
    return rejected.read(days).groupBy(DAY_COLUMN, "reject_reason").count()


def deliveries(spark: SparkSession, options: Namespace) -> None:
    """Load the selected days of a feed, keeping only the latest delivery of each collector file."""
    store = open_store(spark, options)
    feed = get_selected_feed(spark, options)
    load_latest_deliveries(
        store,
        feed,
        resolve_sources(store, options)(feed).read(),
        get_selected_days(options),
    )


def split(spark: SparkSession, options: Namespace) -> DataFrame:
    """Split a month of trips into day tables, or resume an interrupted split."""
    store = open_store(spark, options)
    results = split_month(
        store, spark.read.parquet(options.trips), options.month, options.prefix
    )
    require_complete(results)
    return build_split_report(store, results, options.prefix)


def folder(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Register or refresh a folder of Parquet or text files and create a view over it."""
    store = open_store(spark, options)
    text_format = TextFormat(options.delimiter, header=not options.no_header)
    if options.register_only:
        register_folder(
            store, options.path, options.format, text_format, confirm=options.confirm
        )
        return None
    return store.presentation(
        publish_folder(store, options.path, options.format, text_format)
    )


def summarize(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh the short-code, bonus and subscriber summaries, and show active subscriber estimates."""
    store = open_store(spark, options)
    days = get_selected_days(options)
    tables = read_tables(spark, options.data, FEED_TABLES)
    feeds = {name: df.filter(df[DAY_COLUMN].isin(days)) for name, df in tables.items()}
    store_shortcode_summary(store, feeds[CHARGING])
    store_bonus_ledger(store, feeds[CHARGING])
    store_daily_activity(store, feeds)
    return estimate_active_subscribers(store_daily_sketches(store, feeds)).orderBy(
        DAY_COLUMN, ascending=False
    )
