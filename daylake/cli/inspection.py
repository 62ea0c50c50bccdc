"""Commands that inspect data without modifying it."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from daylake.catalog.export import export_metadata
from daylake.cli.options import (
    load_configured_feeds,
    resolve_sources,
    get_selected_feed,
    open_store,
)
from daylake.cli.reports import REPORTS
from daylake.days import DAY_COLUMN
from daylake.errors import SettingsError
from daylake.maintenance.reconcile import reconcile_feed
from daylake.plans.retention import list_stored_days
from daylake.sources.folders import list_files


def reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile a feed's stored days against the source at row level."""
    store = open_store(spark, options)
    feed = get_selected_feed(spark, options)
    return reconcile_feed(store, feed, resolve_sources(store, options)(feed))


def stored(spark: SparkSession, options: Namespace) -> DataFrame:
    """List a feed's materializations and day tables with their row counts."""
    return list_stored_days(
        open_store(spark, options), get_selected_feed(spark, options)
    ).orderBy("tier", DAY_COLUMN)


def files(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the Parquet files under a folder."""
    return list_files(spark, options.path, options.pattern).orderBy("path")


def leftovers(spark: SparkSession, options: Namespace) -> None:
    """Print the store's orphaned folders, one per line."""
    for path in open_store(spark, options).leftovers(removable_only=not options.all):
        print(path)


def export(spark: SparkSession, options: Namespace) -> None:
    """Export the store's objects, materialization registry, job history and feed config for the catalog reports."""
    export_metadata(
        open_store(spark, options), load_configured_feeds(spark, options), options.to
    )


def report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a report on the tables in a data folder."""
    report_fn = REPORTS[options.name]
    valid_settings = list(inspect.signature(report_fn).parameters)[2:]
    settings = {}
    for name, _, value in (setting.partition("=") for setting in options.settings):
        if name not in valid_settings:
            raise SettingsError(
                f"{options.name} has no setting {name!r}; it has {', '.join(valid_settings) or 'none'}"
            )
        settings[name] = int(value) if value.isdecimal() else value
    return report_fn(spark, options.data, **settings)
