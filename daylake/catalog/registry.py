"""Materialization registry reports: current status, missing materializations and usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    nullif,
    struct,
    upper,
    when,
)

from daylake.catalog.jobs import explode_dataset_reads
from daylake.catalog.objects import is_slice_view, object_path
from daylake.functions.days import extract_date_suffix
from daylake.functions.measures import coalesce_zero
from daylake.operators.lookup import skew_safe_join
from daylake.sources.tables import read_table, read_tables
from daylake.store.copies import COPY_PREFIX

# A ready materialization can serve reads; a failed one never will. All other statuses are non-terminal.
READY_STATUSES = ("ACTIVE", "CAN_ACCELERATE", "OK")
FAILED_STATUSES = ("FAILED", "INVALID", "DEPRECATED")


def get_materialization_states(registry: DataFrame) -> DataFrame:
    """Return each materialization's latest registry entry and its state: 'ready', 'failed' or 'waiting'."""
    latest_entries = registry.groupBy("reflection_name").agg(
        F.max(struct("created_ts", "reflection_id", "status")).alias("entry"),
        count("*").alias("entries"),
    )
    status = nullif(upper("entry.status"), lit(""))
    state = (
        when(status.isin(*READY_STATUSES), "ready")
        .when(status.isin(*FAILED_STATUSES), "failed")
        .otherwise("waiting")
    )
    return latest_entries.select(
        "reflection_name",
        "entry.reflection_id",
        status.alias("status"),
        state.alias("state"),
        "entries",
    )


def find_unmaterialized_views(catalog: DataFrame, registry: DataFrame) -> DataFrame:
    """Find day and range views whose materialization is 'missing' or has only 'failed' entries."""
    views = catalog.filter(
        is_slice_view() & extract_date_suffix(col("table_name")).isNotNull()
    ).select(
        object_path().alias("view_path"),
        concat(lit(COPY_PREFIX), lower("table_name")).alias("copy_name"),
    )
    attempts = registry.groupBy(col("reflection_name").alias("copy_name")).agg(
        count("*").alias("entries"),
        count_if(upper("status").isin(*FAILED_STATUSES)).alias("failures"),
    )
    is_missing = col("entries").isNull()
    return (
        views.join(attempts, "copy_name", "left")
        .filter(is_missing | (col("failures") == col("entries")))
        .select(
            "view_path",
            "copy_name",
            when(is_missing, "missing").otherwise("failed").alias("reason"),
            coalesce_zero("entries").alias("entries"),
        )
    )


def get_materialization_usage(
    registry: DataFrame, catalog: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Count the reads of each registry entry's view and mark it 'used', 'unused' or 'orphan' (view is missing)."""
    catalog_datasets = catalog.select(
        object_path().alias("dataset_name"), lit(True).alias("listed")
    )
    dataset_usage = (
        explode_dataset_reads(jobs)
        .unionByName(catalog_datasets, allowMissingColumns=True)
        .groupBy("dataset_name")
        .agg(
            count_if(col("listed").isNull()).alias("read_jobs"),
            F.max("submitted_ts").alias("last_read_ts"),
            F.max("listed").alias("listed"),
        )
    )
    read_count = coalesce_zero("read_jobs")
    usage_status = (
        when(col("listed").isNull(), "orphan")
        .when(read_count == 0, "unused")
        .otherwise("used")
    )
    return skew_safe_join(registry, dataset_usage, "dataset_name").select(
        "reflection_id",
        "dataset_name",
        "size_bytes",
        read_count.alias("read_jobs"),
        "last_read_ts",
        usage_status.alias("verdict"),
    )


def copy_status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the current status of every registered materialization."""
    return get_materialization_states(
        read_table(spark, data_dir, "reflection_registry")
    )


def pending_materializations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the views in the catalog that still need to be materialized."""
    return find_unmaterialized_views(
        *read_tables(
            spark, data_dir, ["catalog_objects", "reflection_registry"]
        ).values()
    )


def unused_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each materialization's storage size and flag unused or orphaned ones."""
    tables = read_tables(
        spark, data_dir, ["reflection_registry", "catalog_objects", "jobs_recent"]
    )
    return get_materialization_usage(*tables.values())
