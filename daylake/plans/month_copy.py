"""Version rotation for feeds stored as a materialized month-to-date copy instead of day tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daylake.concurrency import JOB_FAILURES
from daylake.config import Feed
from daylake.days import DAY_COLUMN, month_days, shift
from daylake.feeds import SUBSCRIPTIONS, digest, build_default_feed
from daylake.operators.union import union_labelled
from daylake.plans.day_load import validate_feed
from daylake.plans.slices import Slice
from daylake.sources.feeds import Source, folder_source
from daylake.store import Layer, Store
from daylake.store.copies import copy_name

log = logging.getLogger(__name__)

# Number of preceding days whose versions are superseded by a new version.
REPLACED_VERSIONS = 4


def rotate_month_copy(
    store: Store, feed: Feed, source: Source, day: int, force: bool = False
) -> None:
    """Write the month-to-date version as of `day`, then drop the versions it supersedes.

    The presentation view switches to the latest version after it is complete and before any version is
    dropped. An existing version is overwritten only if `force` is set. Versions are partitioned by day.
    """
    validate_feed(feed, source)
    copies = store.copies(feed.view_prefix)
    catalog = store.catalog
    month_slice = Slice.month(day // 100)
    columns = feed.stored(source.columns)
    month_view = month_slice.view(feed.view_prefix)
    source.reveal(month_days(day // 100))
    catalog.put_view(Layer.SLICES, month_view, month_slice.query(source, feed, columns))

    if force or day not in copies.ready_days():
        month_to_date_df = catalog.read(Layer.SLICES, month_view).filter(
            col(DAY_COLUMN) <= day
        )
        layout = replace(
            feed.layout,
            partition_by=tuple(dict.fromkeys([DAY_COLUMN, *feed.layout.partition_by])),
        )
        clustered = source.filed_by_day and layout.partition_by == (DAY_COLUMN,)
        copies.build(
            copies.day_view(day), month_to_date_df, layout, month_view, clustered
        )
    store.publish(feed, copy=copies.day_view(max(copies.ready_days())))

    superseded_views = [
        copies.day_view(shift(day, -offset))
        for offset in range(1, REPLACED_VERSIONS + 1)
    ]
    try:
        copies.drop(superseded_views)
    except JOB_FAILURES as error:
        log.warning("older versions of %s stay for now: %s", feed.name, error)


def monthly_copy_rotation(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[int] = (20251031, 20251102, 20251122, 20251126, 20251201),
) -> DataFrame:
    """Rotate the subscription feed's copy for each of `days` and return the rows of the remaining versions."""
    store = Store.scratch(spark)
    source = folder_source(store, data_dir, SUBSCRIPTIONS)
    feed = build_default_feed(SUBSCRIPTIONS, source.columns)
    for day in days:
        rotate_month_copy(store, feed, source, day)
    copies = store.copies(feed.view_prefix)
    versions = {copy_name(view): copies.read([view]) for view in copies.ready()}
    return union_labelled(
        versions, lambda df: digest(SUBSCRIPTIONS, df), label="copy_name"
    )
