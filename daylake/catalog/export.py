"""Export a store's metadata as input tables for the catalog reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daylake.concurrency import run_concurrently
from daylake.config import Feed
from daylake.operators.inline import inline_table
from daylake.sources.tables import table_path
from daylake.store import Layer, Store
from daylake.store.catalog import (
    day_table_path,
    day_table_schema,
    listed_path,
    listed_schema,
)

OBJECTS_SCHEMA = "table_schema string, table_name string, table_type string, reads_from array<string>"
FEEDS_SCHEMA = (
    "table_name string, ref_schema_name string, ref_view_name string, s3_folder_name string, s3_table_name string, "
    "ref_keep_days int, s3_keep_days int, days_back_lookup int, is_active string, elt_type string"
)
UNLIMITED_DAYS = 2**31 - 1


def list_store_objects(store: Store) -> DataFrame:
    """List the store's tables, views and view dependencies. Each day partition is listed as a table."""

    def get_object_paths(layer: Layer, name: str) -> list[str]:
        if layer == Layer.DAYS:
            return [
                day_table_path(name, day) for day in store.day_tables(name).partitions()
            ]
        return [listed_path(layer, name)]

    def get_dependency_paths(view: tuple[Layer, str]) -> list[str]:
        return [
            path
            for dependency in store.catalog.read_by(*view)
            for path in get_object_paths(*dependency)
        ]

    layers = [layer for layer in Layer if layer != Layer.DAYS]
    tables = [(layer, name) for layer in layers for name in store.catalog.tables(layer)]
    tables += [(Layer.DAYS, prefix) for prefix in store.names(Layer.DAYS)]
    views = [(layer, name) for layer in layers for name in store.catalog.views(layer)]

    objects = [
        (path, "TABLE", None) for table in tables for path in get_object_paths(*table)
    ]
    objects += [
        (listed_path(*view), "VIEW", dependencies)
        for view, dependencies in zip(
            views,
            run_concurrently(store.spark, get_dependency_paths, views),
            strict=True,
        )
    ]
    rows = [
        (*path.rsplit(".", 1), table_type, dependencies)
        for path, table_type, dependencies in objects
    ]
    return inline_table(store.spark, rows, OBJECTS_SCHEMA)


def build_feed_config(store: Store, feeds: Sequence[Feed]) -> DataFrame:
    """Build a table of each feed's catalog locations and retention settings."""
    rows = [
        (
            feed.name,
            listed_schema(Layer.SLICES),
            feed.view_prefix,
            day_table_schema(feed.table_prefix),
            feed.table_prefix,
            feed.retention.copy_days,
            feed.retention.table_days,
            (
                UNLIMITED_DAYS
                if feed.retention.lookback is None
                else feed.retention.lookback
            ),
            "false" if not feed.active else "true" if feed.scheduled else "yes",
            "reflection" if feed.month_copy else None,
        )
        for feed in feeds
    ]
    return inline_table(store.spark, rows, FEEDS_SCHEMA)


def export_metadata(store: Store, feeds: Sequence[Feed], data_dir: str) -> None:
    """Write the catalog, registry, job history and feed config tables to `data_dir`. They must not exist yet."""
    tables = {
        "feed_config": build_feed_config(store, feeds),
        "catalog_objects": list_store_objects(store),
        "reflection_registry": store.registry(),
        "jobs_recent": store.job_log.read(),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
