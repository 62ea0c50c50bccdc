"""Resolve shared CLI options into stores, feeds, sources and days."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from daylake.config import Feed, feeds_from_file, feeds_from_table, find_feed
from daylake.plans.daily_run import select_days
from daylake.sources.feeds import SourceResolver, database_sources, folder_sources
from daylake.store import Store


def open_store(spark: SparkSession, options: Namespace) -> Store:
    return Store(spark, options.store, options.store_name)


def load_configured_feeds(spark: SparkSession, options: Namespace) -> list[Feed]:
    path = options.config
    return (
        feeds_from_file(path)
        if path.endswith(".json")
        else feeds_from_table(spark.read.parquet(path))
    )


def get_selected_feed(spark: SparkSession, options: Namespace) -> Feed:
    return find_feed(load_configured_feeds(spark, options), options.feed)


def resolve_sources(store: Store, options: Namespace) -> SourceResolver:
    if options.source_dir:
        return folder_sources(store, options.source_dir)
    return database_sources(store.spark, options.source_db)


def get_selected_days(options: Namespace) -> list[int]:
    return select_days(options.at or datetime.now(), options.days)
