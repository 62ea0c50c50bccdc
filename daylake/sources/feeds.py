"""Feed sources, exposed as catalog tables so that views can reference them."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Container, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from daylake.concurrency import run_concurrently
from daylake.config import Feed
from daylake.days import DAY_COLUMN
from daylake.errors import MissingSourceError, SettingsError
from daylake.files import RunFileSystem
from daylake.operators.projection import project
from daylake.quoting import identifier, string
from daylake.sources.folders import DAY_FOLDER, register_folder
from daylake.sources.tables import table_path
from daylake.store import Layer, Store
from daylake.store.catalog import describe_table


@dataclass(frozen=True)
class Source:
    """A catalog table or view that a feed is read from. `table` is its quoted name.

    If `on_demand` is set, partitions are registered lazily for the days that each read requests.
    A non-empty `folders` restricts registration to those second-level partition values.
    """

    spark: SparkSession
    table: str
    schema: StructType
    partitioned_by: tuple[str, ...]
    location: str | None
    folders: tuple[str, ...]
    on_demand: bool

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        table: str,
        folders: tuple[str, ...] = (),
        on_demand: bool = False,
    ) -> Source:
        """Create a Source from the catalog metadata of a table or view."""
        if not spark.catalog.tableExists(table):
            raise MissingSourceError(f"the source table {table} doesn't exist")
        metadata = describe_table(spark, table)
        partition_cols = tuple(metadata.get("partition_columns", ()))
        if folders and (len(partition_cols) != 2 or partition_cols[0] != DAY_COLUMN):
            raise SettingsError(
                f"{table} isn't partitioned by {DAY_COLUMN} and one more column"
            )
        return cls(
            spark,
            table,
            schema=spark.table(table).schema,
            partitioned_by=partition_cols,
            location=metadata.get("location"),
            folders=folders,
            on_demand=bool(folders) or (on_demand and partition_cols == (DAY_COLUMN,)),
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def filed_by_day(self) -> bool:
        """Whether the source is partitioned by day, so that day tables can be written without a shuffle."""
        return DAY_COLUMN in self.partitioned_by

    def require(self, columns: Iterable[str]) -> None:
        """Raise MissingSourceError if any of `columns` is missing. Matching is case-insensitive."""
        available_cols = {name.lower() for name in self.columns}
        if missing_cols := [
            name for name in columns if name.lower() not in available_cols
        ]:
            raise MissingSourceError(
                f"{self.table} has no column {', '.join(missing_cols)}"
            )

    def read(self) -> DataFrame:
        """Read all days from the source."""
        self.reveal()
        return self.spark.table(self.table)

    def read_days(self, days: Iterable[int], columns: Iterable[str]) -> DataFrame:
        """Read `columns` and the day column for `days`, pruning all other days and columns."""
        self.reveal(days := sorted(days))
        return project(
            self.spark.table(self.table).filter(col(DAY_COLUMN).isin(days)),
            dict.fromkeys([*columns, DAY_COLUMN]),
        )

    def reveal(self, days: Container[int] | None = None) -> None:
        """Register an on-demand table's partitions for `days` (default: all). Call before reading through a view.

        Only files for these days are listed, whereas MSCK REPAIR TABLE would list the full history.
        Missing partition folders are skipped, so nothing is created in the source location.
        """
        if not self.on_demand:
            return
        fs = RunFileSystem(self.spark)

        def build_partition_specs(day: str) -> list[str]:
            if not self.folders:
                return [f"PARTITION ({DAY_COLUMN} = '{day}')"]
            partition_col = self.partitioned_by[1]
            dir_names = map(unquote, fs.names(f"{self.location}/{DAY_COLUMN}={day}"))
            value_by_dir = {f"{partition_col}={value}": value for value in self.folders}
            return [
                f"PARTITION ({DAY_COLUMN} = '{day}', {identifier(partition_col)} = {string(value_by_dir[name])})"
                for name in dir_names
                if name in value_by_dir
            ]

        available_days = (
            match[1]
            for name in fs.names(self.location)
            if (match := re.fullmatch(DAY_FOLDER, name))
        )
        selected_days = [
            day
            for day in available_days
            if days is None or int(day.replace("-", "")) in days
        ]
        if specs := [
            spec
            for specs in run_concurrently(
                self.spark, build_partition_specs, selected_days
            )
            for spec in specs
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.table} ADD IF NOT EXISTS {' '.join(specs)}"
            )
            self.spark.catalog.refreshTable(self.table)


# Resolves a feed to its source, or raises MissingSourceError.
SourceResolver = Callable[[Feed], Source]


def database_sources(
    spark: SparkSession, default_database: str | None = None
) -> SourceResolver:
    """Return a resolver that looks up each feed in its source database, or in `default_database` if it has none."""

    def resolve_source(feed: Feed) -> Source:
        if not (source_database := feed.source_database or default_database):
            raise SettingsError(
                f"{feed.name} has no source database, and the run names none"
            )
        return Source.of(
            spark,
            identifier(*source_database.split("."), feed.source),
            feed.source_folders,
        )

    return resolve_source


def folder_sources(store: Store, data_dir: str) -> SourceResolver:
    """Return a resolver that registers each table in `data_dir` on first use."""
    locks: dict[str, threading.Lock] = {}

    def resolve_source(feed: Feed) -> Source:
        with locks.setdefault(feed.source, threading.Lock()):
            return folder_source(store, data_dir, feed.source, feed.source_folders)

    return resolve_source


def folder_source(
    store: Store, data_dir: str, name: str, folders: tuple[str, ...] = ()
) -> Source:
    """Register one table in `data_dir` as an external table and return its Source."""
    register_folder(store, table_path(data_dir, name), name=name, find_partitions=False)
    source = Source.of(
        store.spark, store.catalog.name(Layer.SOURCE, name), folders, on_demand=True
    )
    if source.partitioned_by and not source.on_demand:
        store.spark.catalog.recoverPartitions(source.table)
    return source
