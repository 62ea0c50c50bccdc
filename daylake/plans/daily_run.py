"""Daily ELT job that loads feeds for the scheduled lookback window or an explicit list of days."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, count_distinct, lit

from daylake.concurrency import run_concurrently
from daylake.config import Feed, feeds_from_table, find_feed
from daylake.days import DAY_COLUMN
from daylake.feeds import SUBSCRIBER_KEY
from daylake.functions.measures import filled_cells
from daylake.operators.daily import count_rows_per_day
from daylake.operators.inline import inline_table
from daylake.operators.union import union_all
from daylake.plans.day_load import DayLoad, validate_feed, plan_feed
from daylake.plans.month_copy import rotate_month_copy
from daylake.plans.schedule import base_day, lookback_days, parse_days, split_list
from daylake.sources.feeds import Source, SourceResolver, folder_sources
from daylake.sources.tables import read_table
from daylake.store import Layer, Store

log = logging.getLogger(__name__)


def select_feeds(configured_feeds: Sequence[Feed], names: str | None) -> list[Feed]:
    """Return the active feeds among comma-separated `names`, defaulting to the scheduled feeds.

    Feeds without a column list are always skipped. Month copies are rotated based on the run time
    rather than a list of days, so they are included only when `names` is None.
    """
    if names is None:
        requested_feeds = [feed for feed in configured_feeds if feed.scheduled]
    else:
        requested_feeds = list(
            dict.fromkeys(
                find_feed(configured_feeds, name) for name in split_list(names)
            )
        )
    selected_feeds = []
    for feed in requested_feeds:
        if not feed.active:
            log.info("%s is skipped: it isn't active", feed.name)
        elif feed.display is None:
            log.warning("%s is skipped: it has no column list", feed.name)
        elif feed.month_copy and names is not None:
            log.info(
                "%s is skipped: it has a month copy instead of day tables", feed.name
            )
        else:
            selected_feeds.append(feed)
    return selected_feeds


def select_days(run_time: datetime, days: str | None) -> list[int]:
    return lookback_days(run_time) if days is None else parse_days(days)


def run_daily(
    store: Store,
    configured_feeds: Sequence[Feed],
    resolve_source: SourceResolver,
    run_time: datetime | None = None,
    days: str | None = None,
    feeds: str | None = None,
    force: bool = False,
    days_per_pass: int | None = None,
) -> list[Feed]:
    """Load feeds, apply retention, publish their views and return the feeds that ran.

    `days` and `feeds` are comma-separated; they default to the lookback days of `run_time` and the
    scheduled feeds. All settings and sources are validated before the first write. Month copies are
    rotated first; the remaining feeds are independent and load concurrently.
    """
    run_time = run_time or datetime.now()
    day_keys = select_days(run_time, days)
    selected_feeds = select_feeds(configured_feeds, feeds)

    def resolve_and_validate(feed: Feed) -> tuple[Feed, Source]:
        source = resolve_source(feed)
        validate_feed(feed, source)
        return feed, source

    loads = []
    for feed, source in run_concurrently(
        store.spark, resolve_and_validate, selected_feeds
    ):
        if feed.month_copy:
            rotate_month_copy(store, feed, source, base_day(run_time), force)
        else:
            loads.append(DayLoad(store, feed, source))
    run_concurrently(
        store.spark, lambda load: load.run(day_keys, force, days_per_pass), loads
    )
    return selected_feeds


def preview_daily(
    store: Store,
    configured_feeds: Sequence[Feed],
    run_time: datetime | None = None,
    days: str | None = None,
    feeds: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Return a dry-run plan for `run_daily`, with one row per feed, step and day. No source is read."""
    run_time = run_time or datetime.now()
    day_keys, steps = select_days(run_time, days), []
    for feed in select_feeds(configured_feeds, feeds):
        if not feed.month_copy:
            plan = plan_feed(store, feed, day_keys, force)
            steps += [
                (feed.name, step, day)
                for step, step_days in vars(plan).items()
                for day in sorted(step_days)
            ]
        elif (
            force
            or base_day(run_time) not in store.copies(feed.view_prefix).ready_days()
        ):
            steps.append((feed.name, "rotate_month_copy", base_day(run_time)))
    return inline_table(
        store.spark, steps, f"feed string, step string, {DAY_COLUMN} int"
    )


def summarize_published_days(store: Store, feeds: Sequence[Feed]) -> DataFrame:
    """Return row, column and non-null value counts for each feed and day with published rows."""
    schema = f"feed string, {DAY_COLUMN} int, row_count bigint, column_count int, filled_cells bigint"

    def summarize_feed(feed: Feed) -> DataFrame:
        df = store.catalog.read(Layer.SEMANTIC, feed.name)
        columns = feed.published(df.columns)
        return df.groupBy(lit(feed.name).alias("feed"), DAY_COLUMN).agg(
            count("*").alias("row_count"),
            lit(len(columns)).alias("column_count"),
            F.sum(filled_cells(columns)).alias("filled_cells"),
        )

    published = [
        feed for feed in feeds if store.catalog.exists(Layer.SEMANTIC, feed.name)
    ]
    return union_all(
        [
            inline_table(store.spark, [], schema),
            *run_concurrently(store.spark, summarize_feed, published),
        ]
    )


def summarize_view_days(store: Store, feeds: Sequence[Feed]) -> DataFrame:
    """Return daily counts and storage locations for each feed's presentation view, read by its configured name."""

    def summarize_feed(feed: Feed) -> DataFrame:
        view_df = store.spark.table(store.catalog.configured(feed.presentation_view))
        tables = store.feed_tables(feed)
        targets = {
            day: store.target_of(tables.location(day)) for day in tables.partitions()
        }
        locations_df = inline_table(
            store.spark,
            [
                (feed.name, day, feed.presentation_view, target)
                for day, target in targets.items()
            ],
            f"feed string, {DAY_COLUMN} int, presentation_view string, target_folder string",
        )
        stats_df = view_df.groupBy(DAY_COLUMN).agg(
            count("*").alias("row_count"),
            count_distinct(SUBSCRIBER_KEY).alias("subscribers"),
            lit(len(view_df.columns)).alias("column_count"),
            F.sum(filled_cells(view_df.columns)).alias("filled_cells"),
        )
        return locations_df.join(stats_df, DAY_COLUMN).select(
            *locations_df.columns, *stats_df.columns[1:]
        )

    return union_all(map(summarize_feed, feeds))


def list_day_tables(store: Store, feeds: Sequence[Feed]) -> DataFrame:
    """Return the name and row count of each feed's day tables, including empty ones."""
    dfs = [
        inline_table(
            store.spark,
            [],
            f"feed string, {DAY_COLUMN} int, day_table string, row_count bigint",
        )
    ]
    for feed in feeds:
        tables = store.feed_tables(feed)
        if days := tables.partitions():
            table_name = concat_ws("_", lit(feed.table_prefix), DAY_COLUMN)
            counts_df = count_rows_per_day(tables.read(), days)
            dfs.append(
                counts_df.withColumns({"feed": lit(feed.name), "day_table": table_name})
            )
    return union_all(dfs)


def daily_elt_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2025, 12, 1, 7, 30),
) -> DataFrame:
    """Run the scheduled job in a new store and summarize the published data."""
    store = Store.scratch(spark)
    configured_feeds = feeds_from_table(read_table(spark, data_dir, "feed_config"))
    return summarize_published_days(
        store,
        run_daily(store, configured_feeds, folder_sources(store, data_dir), run_time),
    )


def backfill_named_days(
    spark: SparkSession,
    data_dir: str,
    days: str = "20251103, 20251105,20251115,,20251124 ,20251105,20251115",
    feeds: str = "DPI_CDR, cs6_ccn_cdr,msc_cdrs,cis_cdr,cs18_vas_shortcode,dpi_cdr_lite",
) -> DataFrame:
    """Backfill the given days and feeds in a new store and list the resulting day tables."""
    store = Store.scratch(spark)
    configured_feeds = feeds_from_table(read_table(spark, data_dir, "feed_config"))
    loaded_feeds = run_daily(
        store, configured_feeds, folder_sources(store, data_dir), days=days, feeds=feeds
    )
    return list_day_tables(store, loaded_feeds)
