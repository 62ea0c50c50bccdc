"""A partitioned Parquet table with atomic commits that never move data files.

A feed's day tables are the partitions of one such table. A single Spark job writes any number of days
to a new folder, which is registered in place in an external table that uses the write label as its
second partition column. SQL queries go through a view that filters that table to the active writes.
Altering the view publishes a commit, so readers see either all days of an overwrite or append, or none.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from daylake.concurrency import run_concurrently
from daylake.errors import ConcurrentModificationError, StoreError
from daylake.files import RunFileSystem
from daylake.operators.projection import project
from daylake.quoting import column_list, identifier, string
from daylake.store.catalog import (
    Catalog,
    Layer,
    add_missing_columns,
    create_parquet_table,
)
from daylake.store.folder import IndexedFolder

PartitionKey = int | date
Result = TypeVar("Result")

# The second partition column: the index version that added a write, followed by the write's name.
WRITE_LABEL = "_write"
MAX_ATTEMPTS = 5


def _parse_key(text: str) -> PartitionKey:
    """Parse a partition key from a bare value or from `column=value`."""
    value = text.rpartition("=")[2]
    return date.fromisoformat(value) if value.count("-") == 2 else int(value)


class PartitionWrite(NamedTuple):
    """A write to a partition, with the index version that committed it and the run that produced it."""

    write: str
    version: int
    run: str

    @property
    def label(self) -> str:
        return f"{self.version:010d}_{self.write}"


@dataclass(frozen=True)
class StagedWrite:
    """A completed write that is not yet visible to readers."""

    write: str
    schema: StructType
    keys: frozenset[PartitionKey]


@dataclass(frozen=True)
class Batch:
    """Identifies a streaming micro-batch. A table commits each batch only once."""

    stream: str
    number: int


@dataclass(frozen=True)
class _TableState:
    key: str
    schema: StructType = field(default_factory=StructType)
    partitions: dict[PartitionKey, list[PartitionWrite]] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_index(cls, index: dict[str, Any]) -> _TableState:
        partitions = {
            _parse_key(key): list(map(PartitionWrite._make, writes))
            for key, writes in index["partitions"].items()
        }
        return cls(
            **index
            | {"schema": StructType.fromJson(index["schema"]), "partitions": partitions}
        )

    def to_index(self) -> dict[str, Any]:
        partitions = {str(key): writes for key, writes in self.partitions.items()}
        return vars(self) | {
            "schema": self.schema.jsonValue(),
            "partitions": partitions,
        }

    def part(self, key: PartitionKey, label: str) -> str:
        return f"{label.partition('_')[2]}/{self.key}={key}"

    def labels(self) -> set[tuple[PartitionKey, str]]:
        return {
            (key, write.label)
            for key, writes in self.partitions.items()
            for write in writes
        }

    def parts(self) -> set[str]:
        return {self.part(*partition) for partition in self.labels()}

    def in_use(self) -> str:
        """Return a SQL predicate that selects each partition's writes from its last overwrite onward."""
        if not self.partitions:
            return f"{WRITE_LABEL} IS NULL"
        max_version = max(writes[-1].version for writes in self.partitions.values())
        min_versions = ", ".join(
            f"'{key}', '{writes[0].version:010d}'"
            for key, writes in self.partitions.items()
        )
        return f"{WRITE_LABEL} >= map({min_versions})[string({identifier(self.key)})] AND {WRITE_LABEL} < '{max_version + 1:010d}'"


class StoredTable:
    """A table partitioned by one integer or date column, `key`. If two writers conflict, the later commit fails."""

    def __init__(
        self,
        spark: SparkSession,
        fs: RunFileSystem,
        folder: IndexedFolder,
        catalog: Catalog,
        layer: Layer,
        name: str,
        key: str,
        run_id: str,
    ) -> None:
        self._state = (
            _TableState.from_index(folder.index) if folder.index else _TableState(key)
        )
        self.name = catalog.name(layer, name)
        self.key = self._state.key
        self.spark = spark
        self._files = fs
        self._folder = folder
        self._catalog = catalog
        self._all_writes = catalog.name(layer, f"{name}_writes")
        self._registered: set[tuple[PartitionKey, str]] = set()
        self._run = run_id
        if self.columns:
            self._resume()

    @property
    def columns(self) -> list[str]:
        """All columns ever written, in order of first appearance."""
        return self._state.schema.names

    def partitions(self) -> list[PartitionKey]:
        """Return the sorted keys of all stored partitions, including empty ones."""
        return sorted(self._state.partitions)

    def locations(self, key: PartitionKey) -> list[str]:
        """Return the partition's plain Parquet folders, one per write. The files omit the partition column."""
        return [
            self._location(key, write.label) for write in self._state.partitions[key]
        ]

    def location(self, key: PartitionKey) -> str:
        """Return the folder of the write that created or last overwrote the partition."""
        return self.locations(key)[0]

    def stored_by(self, key: PartitionKey) -> str:
        """Return the ID of the run that created or last overwrote the partition. Run IDs sort by start time."""
        return self._state.partitions[key][0].run

    def has_taken(self, batch: Batch) -> bool:
        return self._state.last_batches.get(batch.stream, -1) >= batch.number

    def read(self, keys: Iterable[PartitionKey] | None = None) -> DataFrame:
        """Read the current snapshot of the given partitions (default: all), with columns in write order."""
        if not self.columns:
            raise StoreError(f"nothing is stored in {self.name} yet")
        df = project(
            self.spark.table(self._all_writes).filter(self._state.in_use()),
            self.columns,
        )
        return df if keys is None else df.filter(col(self.key).isin(list(keys)))

    def written_columns(self) -> dict[PartitionKey, list[str]]:
        """Return the columns listed in the Parquet footers of each partition that has files."""

        def read_footer_columns(key: PartitionKey) -> list[str]:
            non_empty_paths = list(filter(self._files.names, self.locations(key)))
            return (
                self.spark.read.parquet(*non_empty_paths, mergeSchema=True).columns
                if non_empty_paths
                else []
            )

        keys = self.partitions()
        results = zip(
            keys, run_concurrently(self.spark, read_footer_columns, keys), strict=True
        )
        return {key: columns for key, columns in results if columns}

    def beside_others(self, operation: Callable[[], Result]) -> Result:
        """Run `operation` against the latest table state, retrying on concurrent modification."""
        for _ in range(MAX_ATTEMPTS - 1):
            self._catch_up()
            try:
                return operation()
            except ConcurrentModificationError:
                continue
        self._catch_up()
        return operation()

    def declare(self, schema: StructType) -> None:
        """Create the table or add missing columns, so it can be read before any rows are written."""
        merged_schema = self._widened(schema)
        if merged_schema != self._state.schema:
            self._commit(replace(self._state, schema=merged_schema))

    def stage(self, rows: DataFrame, clustered: bool = False) -> StagedWrite:
        """Write rows without committing them.

        Unless each task already holds only a few partitions (`clustered`), the rows are rebalanced by
        partition key: small partitions get one file each, and large ones are split across tasks.
        """
        self._widened(rows.schema)
        write_id = self._folder.new_write()
        clustered_df = rows if clustered else rows.hint("rebalance", self.key)
        try:
            clustered_df.write.partitionBy(self.key).parquet(
                f"{self._folder.path}/{write_id}"
            )
            return StagedWrite(
                write_id, rows.schema, frozenset(self._keys_in(write_id))
            )
        except Exception:
            self._folder.abandon(write_id)
            raise

    def replace(
        self,
        rows: DataFrame,
        keys: Collection[PartitionKey] | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions in `keys` with `rows`. Defaults to the partitions present in `rows`.

        A partition in `keys` that receives no rows is stored as empty. Other partitions are unchanged.
        """
        if keys is not None:
            rows = rows.filter(col(self.key).isin(list(keys)))
        staged = self.stage(rows, clustered)
        keys = staged.keys if keys is None else set(keys)
        for key in keys - staged.keys:
            self._files.ensure_folder(
                f"{self._folder.path}/{staged.write}/{self.key}={key}"
            )
        self._add(staged, {key: [] for key in keys}, self._state.last_batches)

    def append(
        self, rows: DataFrame, batch: Batch | None = None, clustered: bool = False
    ) -> None:
        """Append rows to their partitions. A batch that is already committed is skipped."""
        if batch and self.has_taken(batch):
            return
        staged = self.stage(rows, clustered)
        batch_progress = {batch.stream: batch.number} if batch else {}
        retained_writes = {
            key: self._state.partitions.get(key, []) for key in staged.keys
        }
        self._add(staged, retained_writes, self._state.last_batches | batch_progress)

    def drop(self, keys: Collection[PartitionKey]) -> None:
        """Drop the given partitions, ignoring any that don't exist."""
        remaining = {
            key: writes
            for key, writes in self._state.partitions.items()
            if key not in keys
        }
        if remaining != self._state.partitions:
            self._commit(replace(self._state, partitions=remaining))

    def discard_unused(self, wait_for_readers: bool = True) -> None:
        """Delete files written by this run that the table doesn't reference, such as a partially written day."""
        self._folder.remove_unused(self._state.parts(), wait_for_readers)

    def leftovers(self, removable_only: bool = False) -> list[str]:
        return self._folder.leftovers(self._state.parts(), removable_only)

    def _location(self, key: PartitionKey, label: str) -> str:
        return f"{self._folder.path}/{self._state.part(key, label)}"

    def _keys_in(self, write_id: str) -> list[PartitionKey]:
        names = self._files.names(f"{self._folder.path}/{write_id}")
        try:
            return [_parse_key(name) for name in names if "=" in name]
        except ValueError:
            raise StoreError(
                f"every row of {self.name} needs an integer or a date in {self.key}"
            ) from None

    def _widened(self, incoming_schema: StructType) -> StructType:
        """Return the table schema with new columns from `incoming_schema` appended. Raise if a type changed."""
        fields = {column.name.lower(): column for column in self._state.schema}
        for column in incoming_schema.toNullable():
            existing = fields.setdefault(column.name.lower(), column)
            if existing.dataType != column.dataType:
                raise StoreError(
                    f"{column.name} is {existing.dataType.simpleString()} in {self.name}, "
                    f"not {column.dataType.simpleString()}"
                )
        return StructType(list(fields.values()))

    def _add(
        self,
        staged: StagedWrite,
        retained_writes: dict[PartitionKey, list[PartitionWrite]],
        last_batches: dict[str, int],
    ) -> None:
        """Commit each partition in `retained_writes` as its retained writes plus the staged write."""
        new_write = PartitionWrite(staged.write, self._folder.version + 1, self._run)
        partitions = self._state.partitions | {
            key: [*writes, new_write] for key, writes in retained_writes.items()
        }
        try:
            self._commit(
                _TableState(
                    self.key, self._widened(staged.schema), partitions, last_batches
                )
            )
        except ConcurrentModificationError:
            self._folder.abandon(staged.write)
            raise
        if not retained_writes:
            self._folder.abandon(staged.write)

    def _commit(self, state: _TableState) -> None:
        previous_state = self._state
        self._folder.commit(
            state.to_index(), given_up=previous_state.parts() - state.parts()
        )
        self._state = state
        if state.schema != previous_state.schema:
            self._register_columns()
        self._register_partitions()
        self._folder.remove_retired(state.parts())

    def _catch_up(self) -> None:
        if self._folder.reload():
            self._state = _TableState.from_index(self._folder.index)
            self._resume()

    def _resume(self) -> None:
        """Sync the catalog with the index. The catalog may be new or any number of commits behind.

        Writes added concurrently by another run are left untouched and picked up by a final index reload.
        """
        self._register_columns()
        catalog_partitions = (
            row.partition.split("/")
            for row in self.spark.sql(f"SHOW PARTITIONS {self._all_writes}").collect()
        )
        labels = (
            (_parse_key(key), label.partition("=")[2])
            for key, label in catalog_partitions
        )
        self._registered = {
            (key, label)
            for key, label in labels
            if int(label.split("_")[0]) <= self._folder.version
        }
        self._register_partitions()
        self._catch_up()

    def _register_columns(self) -> None:
        schema_with_label = StructType(list(self._state.schema)).add(
            WRITE_LABEL, "string"
        )
        create_parquet_table(
            self.spark,
            self._all_writes,
            schema_with_label,
            [self.key, WRITE_LABEL],
            self._folder.path,
        )
        add_missing_columns(self.spark, self._all_writes, self._state.schema)

    def _register_partitions(self) -> None:
        """Register new writes, update the view, then unregister writes that no query can still be reading."""

        def format_partition_spec(key: PartitionKey, label: str) -> str:
            return f"PARTITION ({identifier(self.key)} = '{key}', {WRITE_LABEL} = '{label}')"

        labels = self._state.labels()
        being_read = self._folder.being_read()
        if to_add := labels - self._registered:
            specs = " ".join(
                f"{format_partition_spec(*partition)} LOCATION {string(self._location(*partition))}"
                for partition in to_add
            )
            self.spark.sql(f"ALTER TABLE {self._all_writes} ADD IF NOT EXISTS {specs}")
        query = f"SELECT {column_list(self.columns)} FROM {self._all_writes} WHERE {self._state.in_use()}"
        self._catalog.define(self.name, query)
        if to_drop := {
            partition
            for partition in self._registered - labels
            if self._state.part(*partition) not in being_read
        }:
            specs = ", ".join(
                format_partition_spec(*partition) for partition in to_drop
            )
            self.spark.sql(f"ALTER TABLE {self._all_writes} DROP IF EXISTS {specs}")
        self._registered = (self._registered | to_add) - to_drop
