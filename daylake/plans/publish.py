"""Publish the views that analysts query."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from daylake.catalog.registry import get_materialization_states
from daylake.config import Feed
from daylake.days import DAY_COLUMN, to_day_key
from daylake.errors import StoreError
from daylake.functions.days import extract_date_suffix
from daylake.quoting import column_list, identifier
from daylake.sources.feeds import Source
from daylake.store import Layer, Store
from daylake.store.copies import copy_name
from daylake.store.views import sync_day_views

log = logging.getLogger(__name__)


def publish(store: Store, feed: Feed) -> None:
    """Sync all of a feed's views with its day tables.

    The day tables are partitions of one table, so the union view is a single scan regardless of the
    number of days, and filters on the day column get partition pruning.
    """
    if not store.feed_tables(feed).columns:
        raise StoreError(f"{feed.name} has no day table to publish")
    store.publish(feed)
    if store.catalog.exists(Layer.SEMANTIC, _boundary_view_name(feed)):
        _publish_boundary(store, feed)


def publish_history(store: Store, feed: Feed, source: Source) -> str:
    """Publish FEED_history as the union of the day tables (tier 'hot') and all older source rows (tier 'cold').

    The tier boundary is the oldest stored day. It is held in a separate view that every `publish`
    refreshes, so expired days move to the cold tier. Returns the history view's name.
    """
    tables = store.feed_tables(feed)
    if not tables.partitions():
        raise StoreError(f"{feed.name} has no day table to take the boundary from")
    source.reveal()
    _publish_boundary(store, feed)
    boundary_sql = f"(SELECT {DAY_COLUMN} FROM {store.catalog.name(Layer.SEMANTIC, _boundary_view_name(feed))})"
    view = f"{feed.name}_history"
    select_list = column_list(feed.published(source.columns))
    store.catalog.put_view(
        Layer.PRESENT,
        view,
        f"SELECT {select_list}, 'hot' AS tier FROM {tables.name} WHERE {DAY_COLUMN} >= {boundary_sql} UNION ALL "
        f"SELECT {select_list}, 'cold' AS tier FROM {source.table} WHERE {DAY_COLUMN} < {boundary_sql}",
    )
    return view


def _boundary_view_name(feed: Feed) -> str:
    return f"{feed.name}_oldest_day"


def _publish_boundary(store: Store, feed: Feed) -> None:
    oldest_day = min(store.feed_tables(feed).partitions(), default=to_day_key(date.max))
    store.catalog.put_view(
        Layer.SEMANTIC,
        _boundary_view_name(feed),
        f"SELECT {oldest_day} AS {DAY_COLUMN}",
    )


def name_day_tables(store: Store, prefix: str, columns: Sequence[str]) -> None:
    """Register a PREFIX_yyyyMMdd view for each stored day and remove the views of dropped days."""
    sync_day_views(store.catalog, prefix, store.day_tables(prefix), columns)


def get_day_copy_states(registry_df: DataFrame, view_prefix: str) -> dict[int, str]:
    """Return the state of a feed's materialized copy for each day: 'ready', 'failed' or 'waiting'."""
    name = col("reflection_name")
    prefix = copy_name(f"{view_prefix}_")
    entries_df = registry_df.filter(
        name.startswith(prefix)
        & (name == concat(lit(prefix), extract_date_suffix(name)))
    )
    return dict(
        get_materialization_states(entries_df)
        .select(extract_date_suffix(name).cast("int"), "state")
        .collect()
    )


def read_with_source_fallback(
    store: Store, feed: Feed, source: Source, registry_df: DataFrame | None = None
) -> DataFrame:
    """Read a feed's display columns for all days, using ready copies and falling back to the source.

    The rows are the same either way; `served_from` records where they were read from. If `registry_df`
    is given, a stored copy is used only when its current registry entry is also ready.
    """
    copies = store.copies(feed.view_prefix)
    ready_days = copies.days_with(feed.display)
    expected_days = copies.days_among(entry.view for entry in copies.entries())
    if registry_df is not None:
        states = get_day_copy_states(registry_df, feed.view_prefix)
        ready_days &= {day for day, state in states.items() if state == "ready"}
        expected_days |= states.keys()
    if fallback_days := sorted(expected_days - ready_days):
        log.warning(
            "copies of %s aren't ready for %s; reading the source",
            feed.name,
            fallback_days,
        )

    columns = [identifier(name) for name in feed.display]
    df = (
        source.read()
        .filter(~col(DAY_COLUMN).isin(sorted(ready_days)))
        .selectExpr(*columns, "'source' AS served_from")
    )
    if ready_days:
        df = df.unionByName(
            copies.read_days(ready_days).selectExpr(*columns, "'copy' AS served_from")
        )
    return df
