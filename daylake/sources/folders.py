"""Register folders of files as external tables and publish views over them."""

from __future__ import annotations

import logging
import re
from datetime import UTC, datetime
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, unix_millis, when, xxhash64

from daylake.days import DAY_COLUMN
from daylake.errors import MissingSourceError, SettingsError
from daylake.files import RunFileSystem
from daylake.quoting import identifier
from daylake.sources.text import BLANK_LINE, TextFormat
from daylake.store import Layer, Store
from daylake.store.catalog import (
    add_missing_columns,
    create_parquet_table,
    describe_table,
)

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv", "text")
DAY_FOLDER = rf"{DAY_COLUMN}=([0-9]+|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})"

# Table property tracking the files whose footers were read: a modification-time watermark and a hash of their paths.
_FOOTERS_READ_PROPERTY = "daylake.footers_read"


class Registration(StrEnum):
    """The outcome of `register_folder`."""

    REGISTERED = "registered"
    REFRESHED = "refreshed"
    UNCONFIRMED = "unconfirmed"


def table_name(folder: str) -> str:
    """Derive a table name from the folder's basename, replacing invalid characters with underscores."""
    return re.sub(r"[^A-Za-z0-9_]", "_", folder.rstrip("/").rpartition("/")[2])


def list_files(
    spark: SparkSession, folder: str, pattern: str = "*.parquet"
) -> DataFrame:
    """Recursively list the path, modification time and length of matching files without opening them."""
    if not RunFileSystem(spark).exists(folder):
        raise MissingSourceError(f"{folder} doesn't exist")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(folder).drop("content")


def register_folder(
    store: Store,
    folder: str,
    file_format: str = "parquet",
    text_format: TextFormat = TextFormat(),
    name: str | None = None,
    confirm: bool = True,
    find_partitions: bool = True,
) -> Registration:
    """Register a folder as an external source table, or refresh an existing table to pick up new files.

    `confirm=False` is a dry run that only validates the format and checks that the folder exists.
    `find_partitions=False` skips partition discovery, so partitions must be added explicitly.
    """
    if file_format.lower() not in FORMATS:
        raise SettingsError(
            f"the format {file_format!r} is none of {', '.join(FORMATS)}"
        )
    if not store.files.exists(folder):
        raise MissingSourceError(f"{folder} doesn't exist")
    if not confirm:
        log.warning("%s is left as it is: registering wasn't confirmed", folder)
        return Registration.UNCONFIRMED

    spark, folder, name = (
        store.spark,
        store.files.qualify(folder),
        name or table_name(folder),
    )
    is_parquet = file_format.lower() == "parquet"
    suffixes = [""] if is_parquet else ["_lines", "_fields"]
    *_, table = backing_tables = [
        store.catalog.name(Layer.SOURCE, name + suffix) for suffix in suffixes
    ]
    already_registered = store.catalog.exists(Layer.SOURCE, name)
    if already_registered:
        for backing_table in backing_tables:
            spark.catalog.refreshTable(backing_table)
    elif is_parquet:
        _create_parquet_table(store, table, folder)
    else:
        schema = text_format.schema(spark, folder)
        lines_table = backing_tables[0]
        spark.catalog.createTable(table, folder, "csv", schema, **text_format.options())
        spark.catalog.createTable(lines_table, folder, "text", lineSep="\n")
        partition_cols_sql = "".join(
            f", {identifier(col_name)}"
            for col_name in spark.table(lines_table).columns[1:]
        )
        blank_lines_query = f"SELECT {text_format.fields(schema)}{partition_cols_sql} FROM {lines_table} WHERE {BLANK_LINE}"
        store.catalog.add_view(
            Layer.SOURCE, name, f"SELECT * FROM {table} UNION ALL {blank_lines_query}"
        )

    metadata = describe_table(spark, table)
    if store.files.qualify(metadata["location"]) != folder:
        raise SettingsError(
            f"{table} already stands for {metadata['location']}; choose another name"
        )
    if find_partitions and metadata.get("partition_columns"):
        spark.catalog.recoverPartitions(table)
    return Registration.REFRESHED if already_registered else Registration.REGISTERED


def publish_folder(
    store: Store,
    folder: str,
    file_format: str = "parquet",
    text_format: TextFormat = TextFormat(),
) -> str:
    """Register or refresh a folder, publish a view over all its columns and return the view name."""
    outcome = register_folder(store, folder, file_format, text_format)
    table = store.catalog.name(Layer.SOURCE, table_name(folder))
    view_name = f"vw_{table_name(folder)}"
    if file_format.lower() == "parquet":
        _add_new_columns(store.spark, table, folder)
    store.catalog.put_view(Layer.PRESENT, view_name, f"SELECT * FROM {table}")
    log.info("%s %s and published as %s", folder, outcome, view_name)
    return view_name


def _create_parquet_table(store: Store, table: str, folder: str) -> None:
    """Create an external Parquet table over `folder`.

    If it is partitioned by day, infer the schema from the latest non-empty day to avoid listing the full history.
    """
    for day_dir in reversed(
        [name for name in store.files.names(folder) if re.fullmatch(DAY_FOLDER, name)]
    ):
        partition_dirs = [day_dir]
        while entries := [
            name
            for name in store.files.names("/".join([folder, *partition_dirs]))
            if name[0] not in "._"
        ]:
            if "=" not in entries[0]:
                schema = (
                    store.spark.read.option("basePath", folder)
                    .parquet(f"{folder}/{day_dir}")
                    .schema
                )
                create_parquet_table(
                    store.spark,
                    table,
                    schema,
                    [name.partition("=")[0] for name in partition_dirs],
                    folder,
                )
                return
            partition_dirs.append(entries[0])
    store.spark.catalog.createTable(table, folder, "parquet")


def _add_new_columns(spark: SparkSession, table: str, folder: str) -> None:
    """Evolve the table schema by adding new columns found in the folder's Parquet files.

    Registration infers the schema from a single file, and a refresh never updates it.
    Only footers of files modified after the watermark are read, unless the set of older files has changed.
    """
    watermark, stored_hash = map(
        int,
        describe_table(spark, table)
        .get("table_properties", {})
        .get(_FOOTERS_READ_PROPERTY, "0 0")
        .split(),
    )
    mtime_ms = unix_millis("modificationTime")
    path_hash = xxhash64("path")
    aggregates = (
        F.max(mtime_ms),
        bit_xor(path_hash),
        bit_xor(when(mtime_ms <= watermark, path_hash)),
    )
    new_watermark, all_paths_hash, older_paths_hash = (
        list_files(spark, folder, "*").agg(*aggregates).first()
    )
    if all_paths_hash in (stored_hash, None):
        return
    reader = spark.read.options(mergeSchema=True, timeZone="UTC")
    if older_paths_hash == stored_hash:
        reader = reader.option(
            "modifiedAfter",
            f"{datetime.fromtimestamp(watermark // 1000, UTC):%Y-%m-%dT%H:%M:%S}",
        )
    add_missing_columns(spark, table, reader.parquet(folder).schema)
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ('{_FOOTERS_READ_PROPERTY}' = '{new_watermark} {all_paths_hash}')"
    )
