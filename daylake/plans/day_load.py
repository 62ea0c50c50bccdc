"""Incremental load of one feed: day views, materialized copies, day tables, retention and publishing."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from daylake.concurrency import JOB_FAILURES, run_concurrently
from daylake.config import Feed
from daylake.days import DAY_COLUMN
from daylake.errors import SettingsError
from daylake.feeds import DATA_USAGE, build_default_feed
from daylake.operators.daily import get_distinct_days, limit_per_day
from daylake.operators.in_place import prepare_shuffle_free_write
from daylake.operators.inline import inline_table
from daylake.operators.projection import project
from daylake.operators.union import union_all
from daylake.plans.publish import publish
from daylake.plans.retention import get_copied_days, drop_days
from daylake.plans.schedule import LoadPlan, plan_load
from daylake.plans.slices import Slice
from daylake.sources.feeds import Source, folder_source
from daylake.store import Layer, Store, StoredTable
from daylake.store.catalog import day_table_path
from daylake.store.job_log import LOAD_JOB

log = logging.getLogger(__name__)


def validate_feed(feed: Feed, source: Source) -> None:
    """Fail before anything is written if the feed can't be loaded from this source."""
    if not feed.display:
        raise SettingsError(f"{feed.name} has no display columns")
    if source.folders != feed.source_folders:
        raise SettingsError(
            f"{source.table} wasn't opened with the source folders of {feed.name}"
        )
    source.require([*feed.display, DAY_COLUMN])


def plan_feed(
    store: Store, feed: Feed, days: Sequence[int], force: bool = False
) -> LoadPlan:
    """Plan the writes and drops for loading `days` from the store's current state, without modifying it."""
    stored_days = store.feed_tables(feed).partitions()
    return plan_load(
        days, stored_days, get_copied_days(store, feed), feed.retention, force
    )


class DayLoad:
    """Load steps for one feed. `run` executes them all; each is safe to retry after a crash."""

    def __init__(self, store: Store, feed: Feed, source: Source) -> None:
        validate_feed(feed, source)
        if not isinstance(source.schema[DAY_COLUMN].dataType, IntegralType):
            raise SettingsError(
                f"day tables need an integer {DAY_COLUMN}; {source.table} can only be appended"
            )
        self.store = store
        self.feed = feed
        self.source = source
        self.tables = store.feed_tables(feed)
        self.copies = store.copies(feed.view_prefix)
        self._published = feed.published(source.columns)

    def run(
        self, days: Sequence[int], force: bool = False, days_per_pass: int | None = None
    ) -> LoadPlan:
        """Load `days` in the given order, apply retention and publish the feed.

        Stored days are skipped unless `force` is set. During a forced reload, the old data stays readable
        until its replacement is complete. Each batch of days is committed atomically, so
        `days_per_pass` limits the work lost to a crash during a long backfill.
        """
        plan = plan_feed(self.store, self.feed, days, force)
        self.declare_tables()
        self.tables.discard_unused()
        self.copies.discard_unused()
        pending_days = [
            day
            for day in dict.fromkeys(days)
            if day in plan.write_tables | plan.write_copies
        ]
        for batch in batched(pending_days, days_per_pass or len(pending_days) or 1):
            self._load(frozenset(batch), plan, force)
        drop_days(self.store, self.feed, plan.drop_copies, plan.drop_tables)
        publish(self.store, self.feed)
        log.info(
            "%s: stored %s, expired %s",
            self.feed.name,
            sorted(plan.write_tables),
            sorted(plan.drop_tables),
        )
        return plan

    def _load(self, days: frozenset[int], plan: LoadPlan, force: bool) -> None:
        copy_days = days & (plan.write_copies | plan.reuse_copies)
        ready_days = plan.reuse_copies & self.copies.ready_days()
        self.create_views(copy_days - plan.drop_copies, replace=force)
        self.build_copies(copy_days - plan.drop_copies - ready_days)
        self.write_tables(days & plan.write_tables, from_copies=copy_days)

    def declare_tables(self) -> None:
        """Ensure the feed's table exists with the current schema, even if there are no days to load."""
        self.tables.declare(self.source.read_days([], self._published).schema)

    def create_views(self, days: Collection[int], replace: bool = False) -> None:
        """Create a view over the source for each day. Existing views are kept unless `replace` is set."""
        self.source.reveal(days)
        catalog = self.store.catalog
        register_view = catalog.put_view if replace else catalog.add_view

        def create_view(day_slice: Slice) -> None:
            query = day_slice.query(self.source, self.feed, self._published)
            register_view(Layer.SLICES, day_slice.view(self.feed.view_prefix), query)

        run_concurrently(self.store.spark, create_view, map(Slice.day, days))

    def build_copies(self, days: Collection[int]) -> None:
        """Build or rebuild materialized copies. They only speed up reads, so a failure doesn't stop the load.

        On failure, existing copies for `days` are stale and are dropped.
        """
        if not days:
            return
        try:
            source_df = self._source_rows(days, self.feed.display)
            self.copies.build_days(
                days, source_df, self.feed.layout, clustered=self.source.filed_by_day
            )
        except JOB_FAILURES as error:
            log.warning(
                "no copies of %s for %s: %s", self.feed.name, sorted(days), error
            )
            self.copies.drop(
                map(self.copies.day_view, self.copies.ready_days().intersection(days))
            )

    def write_tables(
        self,
        days: Collection[int],
        from_copies: Collection[int] = (),
        try_in_place: bool = False,
    ) -> None:
        """Write day tables in one pass, reading from materialized copies where that avoids a source scan.

        A source that isn't partitioned by day is shuffled. `try_in_place` first checks whether the rows are
        already clustered by day, except for views and row-limited feeds, which would be computed twice.
        """
        if not days:
            return
        copy_days = self.copies.days_with(self._published).intersection(
            days, from_copies
        )
        source_days = set(days) - copy_days
        dfs = []
        if source_days:
            dfs.append(self._source_rows(source_days, self._published))
        if copy_days:
            dfs.append(
                project(
                    self.copies.read_days(copy_days),
                    self.feed.stored(self.source.columns),
                )
            )
        df = union_all(dfs)
        clustered = self.source.filed_by_day or not source_days
        is_plain_scan = self.source.location is not None and not self.feed.limit
        with self.store.job_log.job(
            LOAD_JOB, [day_table_path(self.feed.table_prefix, day) for day in days]
        ):
            if (
                try_in_place
                and is_plain_scan
                and not clustered
                and (clustered_df := prepare_shuffle_free_write(df, days)) is not None
            ):
                df, clustered = clustered_df, True
            self.tables.replace(df, days, clustered=clustered)

    def _source_rows(self, days: Collection[int], columns: Sequence[str]) -> DataFrame:
        return limit_per_day(self.source.read_days(days, columns), self.feed)


def store_rows(
    store: Store, feed: Feed, df: DataFrame, days: Collection[int] | None = None
) -> None:
    """Write `df` to a feed's day tables and publish them, skipping day views, copies and retention.

    Overwrites the partitions for `days`, which defaults to all days present in `df`.
    """
    limited_df = limit_per_day(project(df, feed.stored(df.columns)), feed)
    store.feed_tables(feed).replace(limited_df, days)
    publish(store, feed)


def rank_load_runs(tables: StoredTable) -> DataFrame:
    """Return the dense rank of the run that wrote each day, where 1 is the earliest run with a day still stored."""
    run_by_day = {day: tables.stored_by(day) for day in tables.partitions()}
    rank_by_run = {
        run: rank for rank, run in enumerate(sorted(set(run_by_day.values())), 1)
    }
    day_ranks = [(day, rank_by_run[run]) for day, run in run_by_day.items()]
    return inline_table(tables.spark, day_ranks, f"{DAY_COLUMN} int, loaded_by_run int")


def limited_day_sample(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Load at most `limit` rows per day of data usage as a smoke test of the full load."""
    store = Store.scratch(spark)
    source = folder_source(store, data_dir, DATA_USAGE)
    load = DayLoad(
        store, build_default_feed(DATA_USAGE, source.columns, limit=limit), source
    )
    load.declare_tables()
    load.write_tables(get_distinct_days(source.read()))
    publish(store, load.feed)
    return store.presentation(load.feed.name)
