"""Manage a store's databases and views in the Spark catalog."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from enum import StrEnum
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daylake.errors import SettingsError
from daylake.files import RunFileSystem
from daylake.quoting import column_list, identifier, string


def checked_name(name: str) -> str:
    """Validate and return `name`, rejecting invalid catalog identifiers and path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise SettingsError(
            f"{name!r} isn't a usable name: use letters, digits and underscores"
        )
    return name


class Layer(StrEnum):
    """A storage layer, mapped to a store directory and a database named STORE_LAYER."""

    SOURCE = "source"
    SLICES = "slices"
    COPIES = "copies"
    DAYS = "days"
    APPENDED = "appended"
    QUARANTINE = "quarantine"
    SUMMARIES = "summaries"
    SEMANTIC = "semantic"
    PRESENT = "present"


# Schema name used for each layer in the metadata tables, independent of the store name.
LISTED_SCHEMAS = {
    Layer.SOURCE: "hive.core",
    Layer.SLICES: "refs.core",
    Layer.DAYS: "store.core",
    Layer.SEMANTIC: "semantic.core",
    Layer.PRESENT: "present.core",
}


def listed_schema(layer: Layer) -> str:
    return LISTED_SCHEMAS.get(layer, f"store.{layer}")


def listed_path(layer: Layer, name: str) -> str:
    """Return an object's qualified path as used in the registry, job log and object listing."""
    return f"{listed_schema(layer)}.{name}"


def day_table_schema(prefix: str) -> str:
    return listed_path(Layer.DAYS, f"{prefix}_days")


def day_table_path(prefix: str, day: int) -> str:
    return f"{day_table_schema(prefix)}.{prefix}_{day}"


def describe_table(spark: SparkSession, table_name: str) -> dict[str, Any]:
    """Return the catalog metadata for a table or view."""
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table_name} AS JSON").collect()[0][0]
    )


def create_parquet_table(
    spark: SparkSession,
    table_name: str,
    schema: StructType,
    partition_by: Sequence[str],
    location: str,
) -> None:
    """Create an external Parquet table if it doesn't exist. Partitions must be registered separately."""
    partition_clause = (
        f"PARTITIONED BY ({column_list(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION {string(location)}"
    )


def add_missing_columns(
    spark: SparkSession, table_name: str, schema: StructType
) -> None:
    """Add any columns in `schema` that are missing from the table. Existing files return null for them."""
    existing_columns = {name.lower() for name in spark.table(table_name).columns}
    if missing_fields := [
        field for field in schema if field.name.lower() not in existing_columns
    ]:
        spark.sql(
            f"ALTER TABLE {table_name} ADD COLUMNS ({StructType(missing_fields).toDDL()})"
        )


class Catalog:
    """Resolves object names and manages views. All tables are external, so DDL never deletes data."""

    def __init__(
        self,
        spark: SparkSession,
        fs: RunFileSystem,
        prefix: str,
        root: str,
        database_prefix: str,
    ) -> None:
        self._spark = spark
        self._files = fs
        self._prefix = prefix.lower()
        self._root = root
        self._database_prefix = database_prefix
        self._created: set[Layer] = set()

    def database(self, layer: Layer) -> str:
        """Return the layer's database name, creating the database on first use."""
        name = f"{self._prefix}_{layer}"
        if layer not in self._created:
            location = f"{self._root}/{layer}"
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {identifier(name)} LOCATION {string(location)}"
            )
            actual_location = self._files.qualify(
                unquote(self._spark.catalog.getDatabase(name).locationUri)
            )
            if actual_location != location:
                raise SettingsError(
                    f"the database {name} belongs to {actual_location}; give this store another name"
                )
            self._created.add(layer)
        return name

    def name(self, layer: Layer, name: str) -> str:
        """Return the object's quoted, qualified name for use in SQL."""
        return identifier(self.database(layer), name)

    def configured(self, view_path: str) -> str:
        """Resolve a configured DATABASE.VIEW path to a quoted name, creating the database if needed.

        The catalog doesn't support nested namespaces, so additional dots become underscores.
        """
        *namespace, view = map(checked_name, view_path.split("."))
        if not namespace:
            raise SettingsError(f"the view name {view_path!r} lacks its database")
        database = (self._database_prefix + "_".join(namespace)).lower()
        for layer in Layer:
            if database == f"{self._prefix}_{layer}":
                return self.name(layer, view)
        location = string(f"{self._root}/databases/{database}")
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {location}"
        )
        return identifier(database, view)

    def exists(self, layer: Layer, name: str) -> bool:
        return self._spark.catalog.tableExists(self.name(layer, name))

    def read(self, layer: Layer, name: str) -> DataFrame:
        return self._spark.table(self.name(layer, name))

    def views(self, layer: Layer) -> list[str]:
        rows = self._spark.sql(
            f"SHOW VIEWS IN {identifier(self.database(layer))}"
        ).collect()
        return sorted(row.viewName for row in rows if not row.isTemporary)

    def tables(self, layer: Layer) -> list[str]:
        rows = self._spark.sql(
            f"SHOW TABLES IN {identifier(self.database(layer))}"
        ).collect()
        return sorted(
            {row.tableName for row in rows if not row.isTemporary}.difference(
                self.views(layer)
            )
        )

    def read_by(self, layer: Layer, view: str) -> list[tuple[Layer, str]]:
        """Return the view's direct dependencies within this store."""
        view_sql = describe_table(self._spark, self.name(layer, view))["view_text"]
        references = re.findall(
            rf"`{self._prefix}_({'|'.join(Layer)})`\.`(\w+)`", view_sql
        )
        return [(Layer(layer), name) for layer, name in references]

    def add_view(self, layer: Layer, name: str, query: str) -> None:
        """Create a view if it doesn't exist."""
        self._spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name(layer, name)} AS {query}"
        )

    def put_view(self, layer: Layer, name: str, query: str) -> None:
        """Create or replace a view."""
        self.define(self.name(layer, name), query)

    def define(self, quoted_name: str, query: str) -> None:
        """Create or replace a view by its quoted name.

        Existing views are updated atomically with ALTER VIEW. CREATE OR REPLACE drops the old view
        first, which could make concurrent queries fail.
        """
        command = "ALTER" if self._spark.catalog.tableExists(quoted_name) else "CREATE"
        self._spark.sql(f"{command} VIEW {quoted_name} AS {query}")

    def drop_view(self, layer: Layer, name: str) -> None:
        self._spark.sql(f"DROP VIEW IF EXISTS {self.name(layer, name)}")
