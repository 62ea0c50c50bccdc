"""Materialization outside the daily load: backfill missing day copies, or copy a full history with a layout."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, upper, when

from daylake.concurrency import JOB_FAILURES, run_concurrently, run_with_bisect_retry
from daylake.config import Feed, Layout, feeds_from_table
from daylake.days import DAY_COLUMN, month_days
from daylake.feeds import DATA_USAGE, SUBSCRIBER_KEY, build_default_feed
from daylake.functions.measures import coalesce_zero
from daylake.operators.inline import inline_table
from daylake.operators.layout import with_file_position
from daylake.operators.union import union_all
from daylake.plans.day_load import validate_feed
from daylake.quoting import column_list
from daylake.sources.feeds import Source, SourceResolver, folder_source, folder_sources
from daylake.sources.tables import read_tables
from daylake.store import Layer, Store
from daylake.store.copies import COPY_PREFIX, copy_name

log = logging.getLogger(__name__)

# Keeps each subscriber's rows for a day contiguous within a single file.
SUBSCRIBER_LOOKUP = Layout(
    partition_by=(DAY_COLUMN,),
    distribute_by=(SUBSCRIBER_KEY,),
    local_sort=(SUBSCRIBER_KEY, "hr"),
)


def materialize_history(store: Store, feed: Feed, source: Source) -> DataFrame:
    """Materialize the display columns of a feed's full history using its layout and return the stored rows."""
    validate_feed(feed, source)
    source.reveal()
    view = f"{feed.view_prefix}_all"
    copies = store.copies(feed.view_prefix)
    store.catalog.put_view(
        Layer.SLICES, view, f"SELECT {column_list(feed.display)} FROM {source.table}"
    )
    copies.build(view, store.catalog.read(Layer.SLICES, view), feed.layout)
    return copies.read([view])


def materialize_days(
    store: Store,
    feeds: Sequence[Feed],
    resolve_source: SourceResolver,
    days: Sequence[int],
    catalog_df: DataFrame,
    registry_df: DataFrame,
) -> DataFrame:
    """Materialize each FEED_yyyyMMdd day view in `catalog_df` that has no copy yet.

    A copy exists if it is listed in `registry_df`, regardless of status, or the store has built it. Returns
    the outcome per feed and day, with the row count of each new copy. Each feed's days are built in one
    pass, and a failed feed or day doesn't stop the others.
    """
    view_keys, registry_keys = _find_cataloged_days(
        feeds, days, catalog_df, registry_df
    )

    def get_skip_reason(feed: Feed, day: int, ready_days: set[int]) -> str | None:
        if not feed.active:
            return "inactive"
        if not feed.display:
            return "no_columns"
        if (feed.name, day) not in view_keys:
            return "no_view"
        return (
            "exists" if (feed.name, day) in registry_keys or day in ready_days else None
        )

    def materialize_feed(feed: Feed) -> dict[int, str]:
        ready_days = store.copies(feed.name).ready_days()
        skip_reasons = {
            day: reason
            for day in days
            if (reason := get_skip_reason(feed, day, ready_days))
        }
        pending_days = [day for day in days if day not in skip_reasons]
        failed_days = (
            _build_day_copies(store, feed, resolve_source, pending_days)
            if pending_days
            else []
        )
        return (
            skip_reasons
            | dict.fromkeys(pending_days, "created")
            | dict.fromkeys(failed_days, "failed")
        )

    outcomes_by_feed = dict(
        zip(feeds, run_concurrently(store.spark, materialize_feed, feeds), strict=True)
    )
    return _build_report(store, outcomes_by_feed)


def _find_cataloged_days(
    feeds: Sequence[Feed],
    days: Sequence[int],
    catalog_df: DataFrame,
    registry_df: DataFrame,
) -> list[set[tuple[str, int]]]:
    """Return two sets of requested (feed, day) keys: those with a view and those with a registry entry."""
    requested_df = inline_table(
        catalog_df.sparkSession,
        [
            (feed.name, day, feed.view_schema, f"{feed.name}_{day}")
            for feed in feeds
            for day in days
        ],
        f"feed string, {DAY_COLUMN} int, view_schema string, view_name string",
    )
    views_df = catalog_df.filter(col("table_type") == "VIEW").join(
        requested_df,
        (upper("table_schema") == upper("view_schema"))
        & (upper("table_name") == upper("view_name")),
    )
    entries_df = registry_df.join(
        requested_df, col("reflection_name") == concat(lit(COPY_PREFIX), "view_name")
    )

    def collect_keys(matches_df: DataFrame) -> set[tuple[str, int]]:
        return set(
            map(tuple, matches_df.select("feed", DAY_COLUMN).distinct().collect())
        )

    return run_concurrently(
        catalog_df.sparkSession, collect_keys, [views_df, entries_df]
    )


def _build_day_copies(
    store: Store, feed: Feed, resolve_source: SourceResolver, days: Sequence[int]
) -> list[int]:
    """Build a feed's day copies and return the days that failed."""
    copies = store.copies(feed.name)
    try:
        source = resolve_source(feed)
        validate_feed(feed, source)
    except JOB_FAILURES as error:
        log.error("no copy of %s can be built: %s", feed.name, error)
        copies.record_failure(map(copies.day_view, days))
        return list(days)

    def build_batch(batch: Sequence[int]) -> None:
        copies.build_days(
            batch,
            source.read_days(batch, feed.display),
            feed.layout,
            source.filed_by_day,
        )

    return run_with_bisect_retry(build_batch, days)


def _build_report(
    store: Store, outcomes_by_feed: dict[Feed, dict[int, str]]
) -> DataFrame:
    outcomes_df = inline_table(
        store.spark,
        [
            (feed.name, day, copy_name(f"{feed.name}_{day}"), outcome)
            for feed, outcomes in outcomes_by_feed.items()
            for day, outcome in outcomes.items()
        ],
        f"feed string, {DAY_COLUMN} int, copy_name string, outcome string",
    )
    created_dfs = [inline_table(store.spark, [], f"feed string, {DAY_COLUMN} int")]
    for feed, outcomes in outcomes_by_feed.items():
        if created_days := [
            day for day, outcome in outcomes.items() if outcome == "created"
        ]:
            df = store.copies(feed.name).read_days(created_days)
            created_dfs.append(df.select(lit(feed.name).alias("feed"), DAY_COLUMN))
    counts_df = union_all(created_dfs).groupBy("feed", DAY_COLUMN).count()
    row_count = when(col("outcome") == "created", coalesce_zero("count")).alias(
        "row_count"
    )
    return outcomes_df.join(counts_df, ["feed", DAY_COLUMN], "left").select(
        *outcomes_df.columns, row_count
    )


def batch_materialize_days(
    spark: SparkSession, data_dir: str, month: int = 202511
) -> DataFrame:
    """Build a month's missing copies for all feeds in a new store and report outcomes, including skip reasons."""
    store = Store.scratch(spark)
    table_names = ["feed_config", "catalog_objects", "reflection_registry"]
    config_df, catalog_df, registry_df = read_tables(
        spark, data_dir, table_names
    ).values()
    resolve_source = folder_sources(store, data_dir)
    return materialize_days(
        store,
        feeds_from_table(config_df),
        resolve_source,
        month_days(month),
        catalog_df,
        registry_df,
    )


def materialize_with_layout(
    spark: SparkSession, data_dir: str, layout: Layout = SUBSCRIBER_LOOKUP
) -> DataFrame:
    """Materialize data usage in a layout for subscriber lookups; return each row with its file and position."""
    store = Store.scratch(spark)
    source = folder_source(store, data_dir, DATA_USAGE)
    feed = build_default_feed(DATA_USAGE, source.columns, layout=layout)
    return with_file_position(materialize_history(store, feed, source))
