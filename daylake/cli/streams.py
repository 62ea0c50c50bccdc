"""Streaming commands. Each processes all available input and exits, or runs until stopped if --every is set."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daylake.cli.options import resolve_sources, get_selected_feed, open_store
from daylake.config import Feed
from daylake.plans.schedule import split_list
from daylake.store import Store
from daylake.streaming import summaries
from daylake.streaming.day_tables import (
    load_stream,
    load_deduplicated_stream,
    split_trips,
    summarize_trip_tables,
)
from daylake.streaming.runner import parquet_stream
from daylake.streaming.text_ingest import (
    summarize_ingested_files,
    ingest_trip_lines,
    text_stream,
)


def _read_landing_stream(
    store: Store, feed: Feed, landing_dir: str, options: Namespace
) -> DataFrame:
    """Stream Parquet files from a landing directory using the feed's source schema."""
    return parquet_stream(
        store.spark,
        landing_dir,
        resolve_sources(store, options)(feed).schema,
        options.files_per_batch,
    )


def feed_days(spark: SparkSession, options: Namespace) -> None:
    """Append Parquet files from a landing directory to a feed's day tables."""
    store = open_store(spark, options)
    feed = get_selected_feed(spark, options)
    load_stream(
        store,
        feed,
        _read_landing_stream(store, feed, options.landing, options),
        options.every,
    ).awaitTermination()


def messages(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate incoming switch records and append them to the PREFIX_messages day tables."""
    store = open_store(spark, options)
    feed = get_selected_feed(spark, options)
    stream_df = _read_landing_stream(store, feed, options.landing, options)
    load_deduplicated_stream(
        store, f"{feed.table_prefix}_messages", stream_df, every=options.every
    ).awaitTermination()


def charges(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update hourly totals from incoming charges."""
    store = open_store(spark, options)
    charges_df = _read_landing_stream(
        store, get_selected_feed(spark, options), options.landing, options
    )
    summaries.track_hourly_charges(store, charges_df, options.every).awaitTermination()
    return summaries.read_summary(store, summaries.HOURLY_CHARGES)


def balances(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update each subscriber's balance from incoming adjustments."""
    store = open_store(spark, options)
    adjustments_df = _read_landing_stream(
        store, get_selected_feed(spark, options), options.landing, options
    )
    summaries.track_balances(store, adjustments_df, options.every).awaitTermination()
    return summaries.read_summary(store, summaries.BALANCES)


def stale_days(spark: SparkSession, options: Namespace) -> DataFrame:
    """Track stale days that need rebuilding. Each source's files land in a subdirectory named after it."""
    store = open_store(spark, options)
    schema = StructType.fromDDL(summaries.ARRIVALS_SCHEMA)
    streams_by_source = {
        name: parquet_stream(
            spark, f"{options.landing}/{name}", schema, options.files_per_batch
        )
        for name in split_list(options.tables)
    }
    summaries.track_stale_days(
        store, streams_by_source, options.every
    ).awaitTermination()
    return summaries.read_summary(store, summaries.DAY_STATUS)


def trips(spark: SparkSession, options: Namespace) -> DataFrame:
    """Split incoming Parquet trip files into a month's day tables."""
    store = open_store(spark, options)
    schema = spark.read.parquet(options.like).schema
    trips_df = parquet_stream(spark, options.landing, schema, options.files_per_batch)
    split_trips(store, trips_df, options.month, every=options.every).awaitTermination()
    return summarize_trip_tables(store)


def trip_text(spark: SparkSession, options: Namespace) -> DataFrame:
    """Parse incoming trip text files into typed rows and report a per-file ingestion summary."""
    store = open_store(spark, options)
    lines_df = text_stream(
        spark, options.landing, files_per_batch=options.files_per_batch
    )
    ingest_trip_lines(store, lines_df, options.every).awaitTermination()
    return summarize_ingested_files(store)
