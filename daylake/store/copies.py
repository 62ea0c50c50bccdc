"""Materialized copies of a feed's views, each with a column projection, storage layout and build status.

A ready copy is exposed in SQL as rfl_VIEW. This is a view over the external table for the write
directory containing the copy, so it can switch to a new build atomically.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daylake.concurrency import run_concurrently
from daylake.config import Layout
from daylake.days import DAY_COLUMN, parse_days_from_names
from daylake.errors import StoreError
from daylake.files import RunFileSystem
from daylake.operators.layout import write_with_layout
from daylake.operators.projection import project
from daylake.operators.union import union_all
from daylake.quoting import column_list
from daylake.store.catalog import Catalog, Layer, create_parquet_table, listed_path
from daylake.store.folder import IndexedFolder, write_of
from daylake.store.job_log import BUILD_JOB, DROP_JOB, JobLog, now

COPY_PREFIX = "rfl_"

# Registry statuses for successful and failed builds.
READY = "CAN_ACCELERATE"
FAILED = "FAILED"

# Suffix patterns that follow the feed prefix in the names of copy views and their backing tables.
_VIEW_SUFFIX = r"_([0-9]{8}|[0-9]{8}_[0-9]{8}|all)"
_TABLE_SUFFIX = r"_write_[0-9]+_[0-9]+_[0-9a-f]+"


def copy_name(view: str) -> str:
    return COPY_PREFIX + view


@dataclass(frozen=True)
class Copy:
    """Registry entry for a materialized copy. It is named after its source view, `taken_from`, unless it is
    one of several versions of that view. `part` is its path relative to the feed's copies directory.
    """

    id: str
    view: str
    taken_from: str
    status: str
    created: str
    part: str

    @classmethod
    def begin(cls, view: str, part: str, source_view: str | None = None) -> Copy:
        """Create an entry for a new build. Its status is FAILED until the build succeeds."""
        return cls(str(uuid.uuid4()), view, source_view or view, FAILED, now(), part)

    @property
    def dataset(self) -> str:
        return listed_path(Layer.SLICES, self.taken_from)


@dataclass(frozen=True)
class _WriteSpec:
    """Schema and storage layout of a single write."""

    schema: StructType
    layout: Layout

    @classmethod
    def from_index(cls, index: dict[str, Any]) -> _WriteSpec:
        return cls(StructType.fromJson(index["schema"]), Layout.from_settings(index))

    def to_index(self) -> dict[str, Any]:
        return asdict(self.layout) | {"schema": self.schema.jsonValue()}


class Copies:
    """Manages materialized copies of views that share a prefix, keyed by view name."""

    def __init__(
        self,
        spark: SparkSession,
        fs: RunFileSystem,
        folder: IndexedFolder,
        catalog: Catalog,
        job_log: JobLog,
        prefix: str,
    ) -> None:
        self._spark = spark
        self._files = fs
        self._folder = folder
        self._catalog = catalog
        self._job_log = job_log
        self._prefix = prefix
        self._entries = {
            entry["view"]: Copy(**entry) for entry in folder.index.get("copies", ())
        }
        self._shapes = {
            write_dir: _WriteSpec.from_index(spec)
            for write_dir, spec in folder.index.get("writes", {}).items()
        }
        if folder.index:
            self._update_catalog(self.entries())

    def day_view(self, day: int) -> str:
        return f"{self._prefix}_{day}"

    def days_among(self, views: Iterable[str]) -> set[int]:
        """Parse the days from this feed's daily view names, ignoring other names."""
        return parse_days_from_names(self._prefix, views)

    def entries(self) -> list[Copy]:
        return [self._entries[view] for view in sorted(self._entries)]

    def ready(self) -> list[str]:
        """Return the names of views with a successfully built copy."""
        return [entry.view for entry in self.entries() if entry.status == READY]

    def ready_days(self) -> set[int]:
        return self.days_among(self.ready())

    def can_replace(self, view: str, columns: Iterable[str]) -> bool:
        """Return whether the copy named `view` is ready, was built from that view and covers `columns`."""
        entry = self._entries.get(view)
        if entry is None or entry.status != READY or entry.taken_from != view:
            return False
        return set(columns) <= set(self.columns(view))

    def days_with(self, columns: Collection[str]) -> set[int]:
        """Return the days for which `columns` can be read from the copy instead of the view."""
        return self.days_among(
            view for view in self._entries if self.can_replace(view, columns)
        )

    def written_together(self) -> list[list[str]]:
        """Group views with a ready copy by write directory. Only daily views can share a directory."""
        views_by_write = defaultdict(list)
        for view in self.ready():
            views_by_write[write_of(self._entries[view].part)].append(view)
        return list(views_by_write.values())

    def location(self, view: str) -> str:
        return f"{self._folder.path}/{self._ready_entry(view).part}"

    def columns(self, view: str) -> list[str]:
        return self._shape(view).schema.names

    def read(self, views: Iterable[str]) -> DataFrame:
        """Read and union the copies of `views`, using one scan per write directory."""
        paths_by_write = defaultdict(list)
        for view in views:
            paths_by_write[write_of(self._ready_entry(view).part)].append(
                self.location(view)
            )
        return union_all(
            (self._scan(*item) for item in paths_by_write.items()), fill_missing=True
        )

    def read_days(self, days: Iterable[int]) -> DataFrame:
        return self.read(map(self.day_view, days))

    def build(
        self,
        view: str,
        df: DataFrame,
        layout: Layout,
        source_view: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Materialize `df` as the copy of `view`. An existing copy is replaced only if the write succeeds."""
        write_dir = self._folder.new_write()
        self._build(
            write_dir, [Copy.begin(view, write_dir, source_view)], df, layout, clustered
        )

    def rebuild(self, views: Sequence[str], df: DataFrame) -> None:
        """Rebuild one `written_together` group of copies from `df`, preserving their layout."""
        entry = self._ready_entry(views[0])
        layout = self._shape(views[0]).layout
        if entry.part == write_of(entry.part):
            self.build(entry.view, df, layout, entry.taken_from)
        else:
            self.build_days(self.days_among(views), df, layout)

    def build_days(
        self,
        days: Collection[int],
        df: DataFrame,
        layout: Layout,
        clustered: bool = False,
    ) -> None:
        """Materialize several daily views in a single write. `df` must contain only rows for `days`."""
        write_dir = self._folder.new_write()
        entries = [
            Copy.begin(self.day_view(day), f"{write_dir}/{DAY_COLUMN}={day}")
            for day in days
        ]
        other_cols = tuple(
            column for column in layout.partition_by if column != DAY_COLUMN
        )
        self._build(
            write_dir,
            entries,
            df,
            replace(layout, partition_by=(DAY_COLUMN, *other_cols)),
            clustered and not other_cols,
        )

    def record_failure(self, views: Iterable[str]) -> None:
        """Record builds that failed before the write started."""
        entries = [Copy.begin(view, part="") for view in views]
        self._job_log.record(
            BUILD_JOB, [entry.dataset for entry in entries], now(), "FAILED"
        )
        self._enter_failed(entries)

    def drop(self, views: Iterable[str]) -> None:
        """Drop copies and their registry entries. Views without a copy are ignored."""
        if to_drop := self._entries.keys() & set(views):
            with self._job_log.job(
                DROP_JOB, [self._entries[view].dataset for view in to_drop]
            ):
                self._commit(
                    {
                        view: entry
                        for view, entry in self._entries.items()
                        if view not in to_drop
                    }
                )

    def discard_unused(self, wait_for_readers: bool = True) -> None:
        self._folder.remove_unused(self._parts(), wait_for_readers)

    def leftovers(self, removable_only: bool = False) -> list[str]:
        return self._folder.leftovers(self._parts(), removable_only)

    def _build(
        self,
        write_dir: str,
        entries: list[Copy],
        df: DataFrame,
        layout: Layout,
        clustered: bool,
    ) -> None:
        try:
            with self._job_log.job(BUILD_JOB, [entry.dataset for entry in entries]):
                write_with_layout(
                    df, f"{self._folder.path}/{write_dir}", layout, clustered
                )
                for entry in entries:
                    self._files.ensure_folder(f"{self._folder.path}/{entry.part}")
        except Exception:
            self._folder.abandon(write_dir)
            self._enter_failed(entries)
            raise
        self._shapes[write_dir] = _WriteSpec(df.schema.toNullable(), layout)
        self._commit(
            self._entries
            | {entry.view: replace(entry, status=READY) for entry in entries}
        )

    def _enter_failed(self, entries: Iterable[Copy]) -> None:
        ready_views = self.ready()
        self._commit(
            self._entries
            | {entry.view: entry for entry in entries if entry.view not in ready_views}
        )

    def _commit(self, entries: dict[str, Copy]) -> None:
        active_parts = {
            entry.part for entry in entries.values() if entry.status == READY
        }
        write_specs = {
            write_dir: self._shapes[write_dir]
            for write_dir in map(write_of, active_parts)
        }
        index = {
            "copies": [asdict(entry) for entry in entries.values()],
            "writes": {
                write_dir: spec.to_index() for write_dir, spec in write_specs.items()
            },
        }
        self._folder.commit(index, given_up=self._parts() - active_parts)
        changed_entries = set(entries.values()).difference(self.entries())
        self._entries, self._shapes = entries, write_specs
        self._update_catalog(changed_entries)
        self._folder.remove_retired(active_parts)

    def _update_catalog(self, changed_entries: Collection[Copy]) -> None:
        """Register tables and views for the ready copies in `changed_entries`, and drop stale catalog objects."""
        catalog = self._catalog
        prefix = copy_name(self._prefix).lower()
        existing_views = {
            name
            for name in catalog.views(Layer.COPIES)
            if re.fullmatch(prefix + _VIEW_SUFFIX, name)
        }
        existing_tables = {
            name
            for name in catalog.tables(Layer.COPIES)
            if re.fullmatch(prefix + _TABLE_SUFFIX, name)
        }
        tables = {write_dir: f"{prefix}_{write_dir}" for write_dir in self._shapes}
        ready_entries = [entry for entry in changed_entries if entry.status == READY]

        def register_view(entry: Copy) -> None:
            write_dir, _, partition_filter = entry.part.partition("/")
            columns = column_list(self.columns(entry.view))
            table = catalog.name(Layer.COPIES, tables[write_dir])
            query = f"SELECT {columns} FROM {table} WHERE {partition_filter or 'true'}"
            catalog.put_view(Layer.COPIES, copy_name(entry.view), query)

        for write_dir in {write_of(entry.part) for entry in ready_entries}:
            self._create_table(write_dir, tables[write_dir])
        run_concurrently(self._spark, register_view, ready_entries)
        stale_views = existing_views.difference(
            copy_name(view).lower() for view in self.ready()
        )
        run_concurrently(
            self._spark, partial(catalog.drop_view, Layer.COPIES), stale_views
        )
        for table in existing_tables.difference(tables.values()):
            self._spark.sql(f"DROP TABLE IF EXISTS {catalog.name(Layer.COPIES, table)}")

    def _create_table(self, write_dir: str, table: str) -> None:
        name = self._catalog.name(Layer.COPIES, table)
        spec = self._shapes[write_dir]
        create_parquet_table(
            self._spark,
            name,
            spec.schema,
            spec.layout.partition_by,
            f"{self._folder.path}/{write_dir}",
        )
        if spec.layout.partition_by:
            self._spark.catalog.recoverPartitions(name)

    def _parts(self) -> set[str]:
        return {entry.part for entry in self._entries.values() if entry.status == READY}

    def _ready_entry(self, view: str) -> Copy:
        entry = self._entries.get(view)
        if entry is None or entry.status != READY:
            raise StoreError(f"{view} has no complete copy")
        return entry

    def _shape(self, view: str) -> _WriteSpec:
        return self._shapes[write_of(self._ready_entry(view).part)]

    def _scan(self, write_dir: str, paths: list[str]) -> DataFrame:
        schema = self._shapes[write_dir].schema
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self._folder.path}/{write_dir}"
        )
        return project(reader.parquet(*paths), schema.names)
