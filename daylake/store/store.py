"""A data store backed by a root directory and a set of catalog databases."""

from __future__ import annotations

import logging
import re
import threading
import uuid
from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from daylake.concurrency import run_concurrently
from daylake.config import Feed
from daylake.days import DAY_COLUMN
from daylake.errors import SettingsError, StoreError
from daylake.files import RunFileSystem, get_shared_work_dir, unique_name
from daylake.operators.inline import inline_table
from daylake.store.catalog import Catalog, Layer, checked_name
from daylake.store.copies import READY, Copies, copy_name
from daylake.store.folder import IndexedFolder
from daylake.store.job_log import JobLog
from daylake.store.table import StoredTable
from daylake.store.views import Publication, define_views, sync_day_views

log = logging.getLogger(__name__)

REGISTRY_SCHEMA = (
    "reflection_id string, reflection_name string, status string, "
    "dataset_name string, created_ts timestamp_ntz, size_bytes bigint"
)

# Store subdirectories for feed target folders and published view metadata.
_TARGETS = "targets"
_PUBLICATIONS = "publications"


class Store:
    """Persistent storage for all jobs. The files are the source of truth; catalog entries are derived from them.

    Files that become unreferenced are retained for `reader_grace` so running queries can finish.
    The store only deletes directories written by the current run. Obsolete directories from earlier runs
    are still removed from tables and views, and `leftovers` lists them for the storage owner to clean up.

    Opening a store restores missing catalog views for published feeds. `database_prefix` is prepended
    to the database names of views configured in feed settings, to isolate test runs from production.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "daylake",
        reader_grace: timedelta = timedelta(hours=1),
        database_prefix: str = "",
    ) -> None:
        self.spark = spark
        self.name = checked_name(name)
        self.files = RunFileSystem(spark)
        self.root = self.files.qualify(root)
        self.run = unique_name("run")
        self.catalog = Catalog(spark, self.files, name, self.root, database_prefix)
        self.job_log = JobLog(spark, self.files, f"{self.root}/jobs")
        self._reader_grace = reader_grace
        self._tables: dict[tuple[Layer, str], StoredTable] = {}
        self._copies: dict[str, Copies] = {}
        self._opening = threading.Lock()
        run_concurrently(
            spark, self._restore_views, self.files.names(f"{self.root}/{_PUBLICATIONS}")
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, reader_grace: timedelta = timedelta()
    ) -> Store:
        """Create an empty store in the cluster's shared working directory for test or ad hoc runs."""
        name = f"daylake_{uuid.uuid4().hex[:12]}"
        return cls(
            spark,
            f"{get_shared_work_dir(spark)}/{name}",
            name,
            reader_grace,
            f"{name}_",
        )

    def table(
        self, layer: Layer, name: str, key: str = DAY_COLUMN, target: str | None = None
    ) -> StoredTable:
        """Open a table. If it doesn't exist, it is created on first write.

        New tables are partitioned by `key` and stored under the `target` folder, if provided.
        """
        with self._opening:
            if (layer, name) not in self._tables:
                folder = IndexedFolder(
                    self.files,
                    self._table_folder(layer, name, target),
                    self._reader_grace,
                )
                table = StoredTable(
                    self.spark,
                    self.files,
                    folder,
                    self.catalog,
                    layer,
                    name,
                    key,
                    self.run,
                )
                self._tables[layer, name] = table
            return self._tables[layer, name]

    def day_tables(self, prefix: str) -> StoredTable:
        """Open table PREFIX, where each partition yyyyMMdd represents the daily table PREFIX_yyyyMMdd."""
        return self.table(Layer.DAYS, prefix)

    def feed_tables(self, feed: Feed) -> StoredTable:
        """Open a feed's daily tables. They keep their original location even if its target folder changes."""
        return self.table(Layer.DAYS, feed.table_prefix, target=feed.target_folder)

    def copies(self, view_prefix: str) -> Copies:
        """Return the materialized copies of a feed's views."""
        with self._opening:
            if view_prefix not in self._copies:
                folder = self._folder(Layer.COPIES, view_prefix)
                self._copies[view_prefix] = Copies(
                    self.spark,
                    self.files,
                    folder,
                    self.catalog,
                    self.job_log,
                    view_prefix,
                )
            return self._copies[view_prefix]

    def all_tables(self) -> list[StoredTable]:
        layers = Layer.DAYS, Layer.APPENDED, Layer.QUARANTINE, Layer.SUMMARIES
        return [
            self.table(layer, name) for layer in layers for name in self.names(layer)
        ]

    def all_copies(self) -> list[Copies]:
        return [self.copies(prefix) for prefix in self.names(Layer.COPIES)]

    def publish(self, feed: Feed, copy: str | None = None) -> None:
        """Define a feed's views over its daily tables or a materialized copy, and save the publication metadata."""
        prefix = feed.view_prefix if copy else feed.table_prefix
        display_cols = list(feed.display or ())
        publication = Publication(
            feed.name,
            prefix,
            copy,
            None if feed.all_columns else display_cols,
            feed.union_view,
            feed.presentation_view,
        )
        self._define_views(publication)
        metadata_folder = self._folder(_PUBLICATIONS, feed.name)
        if metadata_folder.index != asdict(publication):
            metadata_folder.commit(asdict(publication), given_up=())

    def presentation(self, feed_name: str) -> DataFrame:
        """Read a feed's analyst-facing presentation view."""
        return self.catalog.read(Layer.PRESENT, feed_name)

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{checked_name(name)}"

    def target_of(self, location: str) -> str | None:
        """Return the name of the target folder containing `location`, if any."""
        top_level_dir, target, *_ = location.removeprefix(f"{self.root}/").split("/")
        return target if top_level_dir == _TARGETS else None

    def names(self, layer: Layer) -> list[str]:
        """List the table names or view prefixes that have a directory in `layer`."""
        return sorted(
            name for parent in self._parents(layer) for name in self.files.names(parent)
        )

    def registry(self) -> DataFrame:
        """Return all copies and their statuses with the schema expected by `daylake.catalog.registry`."""
        rows = [
            (
                entry.id,
                copy_name(entry.view),
                entry.status,
                entry.dataset,
                datetime.fromisoformat(entry.created),
                (
                    self.files.size(copies.location(entry.view))
                    if entry.status == READY
                    else None
                ),
            )
            for copies in self.all_copies()
            for entry in copies.entries()
        ]
        return inline_table(self.spark, rows, REGISTRY_SCHEMA)

    def leftovers(self, removable_only: bool = False) -> list[str]:
        """List orphaned directories. If `removable_only`, exclude those a running query or job may still use."""
        datasets = *self.all_tables(), *self.all_copies()
        return sorted(
            path for dataset in datasets for path in dataset.leftovers(removable_only)
        )

    def _restore_views(self, feed: str) -> None:
        if not self.catalog.exists(Layer.PRESENT, feed) and (
            metadata := self._folder(_PUBLICATIONS, feed).index
        ):
            try:
                self._define_views(Publication(**metadata))
            except StoreError as error:
                log.warning(
                    "%s has no views until it is published again: %s", feed, error
                )

    def _define_views(self, publication: Publication) -> None:
        if publication.copy:
            columns = self.copies(publication.prefix).columns(publication.copy)
            copy_view = self.catalog.name(Layer.COPIES, copy_name(publication.copy))
            define_views(self.catalog, publication, copy_view, columns)
        else:
            tables = self.day_tables(publication.prefix)
            define_views(self.catalog, publication, tables.name, tables.columns)
            sync_day_views(self.catalog, publication.prefix, tables, tables.columns)

    def _parents(self, layer: Layer) -> list[str]:
        targets = (
            self.files.names(f"{self.root}/{_TARGETS}") if layer == Layer.DAYS else []
        )
        return [
            f"{self.root}/{layer}",
            *(f"{self.root}/{_TARGETS}/{target}" for target in targets),
        ]

    def _table_folder(self, layer: Layer, name: str, target: str | None) -> str:
        if target and not re.fullmatch(r"\w[\w.-]*", target):
            raise SettingsError(f"{target!r} isn't a usable target folder")
        existing_dirs = filter(
            self.files.exists,
            (f"{parent}/{checked_name(name)}" for parent in self._parents(layer)),
        )
        return next(
            existing_dirs,
            self.location(f"{_TARGETS}/{target}" if target else layer, name),
        )

    def _folder(self, layer: str, name: str) -> IndexedFolder:
        return IndexedFolder(self.files, self.location(layer, name), self._reader_grace)
