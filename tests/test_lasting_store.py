"""Test jobs against a store populated by previous runs. Each run has its own file handle and an empty catalog."""

from dataclasses import replace
from datetime import datetime

import pytest

from daylake import Retention
from daylake.config import UNLIMITED_RETENTION, feed_from_settings
from daylake.errors import SettingsError, StoreError
from daylake.maintenance.compaction import compact
from daylake.maintenance.erasure import erase_subscribers, require_erased
from daylake.maintenance.reconcile import reconcile_feed, repair_stale_days
from daylake.maintenance.redelivery import load_latest_deliveries
from daylake.operators.inline import inline_table
from daylake.plans.daily_run import run_daily
from daylake.plans.day_load import DayLoad, store_rows
from daylake.plans.month_copy import rotate_month_copy
from daylake.plans.publish import publish_history
from daylake.plans.retention import expire_all_old_days, list_stored_days, sweep
from daylake.sources.feeds import database_sources, folder_source, folder_sources
from daylake.store import Layer, Store
from tests.support import (
    to_multiset,
    data_files,
    events_feed,
    events_source,
    local,
    reopen_store,
    get_physical_plan,
)

DAYS = ONE, TWO, NINE = 20251101, 20251102, 20251109
FEED = events_feed(retention=UNLIMITED_RETENTION)
EXPIRING_FEED = events_feed(retention=Retention(1, 1, 30))


def make_subscriber_df(store, msisdn_key):
    return inline_table(store.spark, [(msisdn_key,)], "msisdn_key bigint")


def get_events_source(store):
    return folder_source(store, store.location("test", "data"), "events")


def list_data_files(folders):
    return {file for folder in folders for file in data_files(folder)}


@pytest.mark.parametrize(
    ("job", "served"),
    [
        (lambda store: sweep(store, EXPIRING_FEED, TWO), [TWO] * 2),
        (
            lambda store: expire_all_old_days(
                store, replace(EXPIRING_FEED, retention=Retention(1, 1, 1)), TWO
            ),
            [TWO] * 2,
        ),
        (
            lambda store: DayLoad(store, EXPIRING_FEED, get_events_source(store)).run(
                [NINE]
            ),
            [NINE],
        ),
        (
            lambda store: DayLoad(store, FEED, get_events_source(store)).run(DAYS),
            [ONE, TWO, TWO, NINE],
        ),
        (
            lambda store: DayLoad(store, FEED, get_events_source(store)).run(
                [TWO], force=True
            ),
            [ONE, TWO],
        ),
        (lambda store: compact(store.feed_tables(FEED)), [ONE, TWO, TWO]),
        (
            lambda store: erase_subscribers(
                store, [FEED], make_subscriber_df(store, ONE)
            ),
            [TWO] * 2,
        ),
    ],
    ids=[
        "sweep",
        "expire all",
        "load and expire",
        "restart",
        "forced load",
        "compaction",
        "erasure",
    ],
)
def test_files_from_previous_run_are_in_use_or_listed_for_removal(store, job, served):
    initial_load = DayLoad(
        store, FEED, events_source(store, [(day, "row", day) for day in DAYS])
    )
    initial_load.run([ONE, TWO])
    initial_load.tables.append(initial_load.tables.read([TWO]))
    initial_load.tables.stage(initial_load.source.read_days([NINE], FEED.display))
    files_before = data_files(store.root)
    reopened_store = reopen_store(store)

    job(reopened_store)

    tables = reopened_store.feed_tables(FEED)
    copies = reopened_store.copies("events")
    active_files = list_data_files(map(copies.location, copies.ready()))
    active_files |= list_data_files(
        folder for day in tables.partitions() for folder in tables.locations(day)
    )
    removable_files = list_data_files(reopened_store.leftovers(removable_only=True))
    assert (
        sorted(row.tbl_dt for row in reopened_store.presentation("events").collect())
        == served
    )
    assert active_files | removable_files == list_data_files(
        reopened_store.location(layer, "events") for layer in (Layer.DAYS, Layer.COPIES)
    )
    assert (
        removable_files
        and not active_files & removable_files
        and files_before.items() <= data_files(store.root).items()
    )


def test_erasure_check_fails_only_if_leftover_files_contain_erased_rows(store):
    DayLoad(store, FEED, events_source(store, [(1, "a", ONE), (2, "b", TWO)])).run(
        [ONE, TWO]
    )
    reopened_store = reopen_store(store)
    erase_subscribers(reopened_store, [FEED], make_subscriber_df(store, 1))
    require_erased(reopened_store, make_subscriber_df(store, 3))
    with pytest.raises(StoreError, match="2 erased rows stay"):
        require_erased(reopened_store, make_subscriber_df(store, 1))


def test_retention_preserves_published_month_copy(store):
    feed = replace(EXPIRING_FEED, month_copy=True)
    source = events_source(store, [(1, "row", day) for day in DAYS])
    rotate_month_copy(store, feed, source, ONE)
    rotate_month_copy(store, feed, source, NINE)

    assert sweep(reopen_store(store), feed, 20251115) == set()
    assert expire_all_old_days(reopen_store(store), feed, 20260301).isEmpty()

    reopened_store = reopen_store(store)
    assert (
        to_multiset(list_stored_days(reopened_store, feed))
        == to_multiset([("copy", NINE, 1)])
        and reopened_store.presentation("events").count() == 3
    )
    assert f"= {TWO})], PushedFilters" in get_physical_plan(
        reopened_store.presentation("events").filter(f"tbl_dt = {TWO}")
    )


def test_store_opens_when_published_copy_is_missing(store, caplog):
    rotate_month_copy(
        store,
        replace(FEED, month_copy=True),
        events_source(store, [(1, "row", ONE)]),
        ONE,
    )
    store.copies("events").drop([f"events_{ONE}"])
    assert (
        reopen_store(store).catalog.views(Layer.PRESENT) == []
        and "events has no views" in caplog.text
    )


def test_sweep_is_noop_on_empty_store(store):
    assert (
        sweep(store, EXPIRING_FEED, TWO) == set()
        and store.catalog.views(Layer.PRESENT) == []
    )


@pytest.mark.parametrize(
    "display", [("file_id", "tbl_dt"), ("base_file_name", "file_id", "tbl_dt")]
)
def test_deliveries_are_deduplicated_across_incremental_loads(spark, store, display):
    schema = "base_file_name string, file_id bigint, processed_timestamp timestamp_ntz, tbl_dt int"
    initial_rows = [
        ("f", 1, datetime(2025, 11, 1), ONE),
        ("g", 2, None, ONE),
        ("h", 3, None, TWO),
    ]
    feed = replace(FEED, display=display)
    redelivered_row = ("f", 9, datetime(2025, 11, 9), NINE)
    load_latest_deliveries(
        store, feed, inline_table(spark, initial_rows, schema), [ONE, TWO]
    )
    reopened_store = reopen_store(store)

    load_latest_deliveries(
        reopened_store,
        feed,
        inline_table(spark, [*initial_rows, redelivered_row], schema),
        [NINE],
    )

    assert to_multiset(
        reopened_store.presentation("events").select("file_id", "tbl_dt")
    ) == to_multiset([(2, ONE), (3, TWO), (9, NINE)])
    assert reopened_store.feed_tables(feed).location(TWO) == store.feed_tables(
        feed
    ).location(TWO)


def read_after_load(store, feed, source):
    load_latest_deliveries(store, feed, source.read(), DAYS)
    return store.presentation(feed.name)


def read_after_rotation(store, feed, source):
    rotate_month_copy(store, feed, source, NINE)
    return store.presentation(feed.name)


def history(store, feed, source):
    store_rows(store, feed, source.read_days([], feed.display), [20251201])
    return store.presentation(publish_history(store, feed, source))


def read_after_reconciliation(store, feed, source):
    store_rows(store, feed, source.read_days([], feed.display), [ONE])
    return reconcile_feed(store, feed, source).filter("source_rows = 1")


def read_after_repair(store, feed, source):
    return repair_stale_days(store, feed, source).filter("rows_after = 1")


def read_by_days(store, feed, source):
    return source.read_days(DAYS, feed.display)


def test_load_rejects_source_opened_without_feed_folders(store):
    with pytest.raises(SettingsError, match="source folders"):
        DayLoad(
            store,
            replace(FEED, source_folders=("SMS",)),
            events_source(store, [(1, "a", ONE)]),
        )


def test_daily_run_does_not_list_old_source_partitions(spark, store):
    events_source(store, [(1, "row", day) for day in DAYS])
    # Synthetic malformed partition: any file listing that reaches it will fail.
    malformed_dir = (
        local(store.location("test", "data"))
        / "events.parquet"
        / "tbl_dt=20250101"
        / "level=2"
    )
    malformed_dir.mkdir(parents=True)
    (malformed_dir / "broken.parquet").write_text("broken")
    reopened_store = reopen_store(store)

    run_daily(
        reopened_store,
        [FEED],
        folder_sources(reopened_store, reopened_store.location("test", "data")),
        days=str(TWO),
    )

    partitions_df = spark.sql(
        f"SHOW PARTITIONS {reopened_store.catalog.name(Layer.SOURCE, 'events')}"
    )
    assert (
        to_multiset(partitions_df) == to_multiset([(f"tbl_dt={TWO}",)])
        and reopened_store.presentation("events").count() == 1
    )


def test_feeds_have_their_own_databases_folders_and_view_names(spark, store):
    def make_feed(name, view_name):
        source_store = Store.scratch(spark)
        events_source(source_store, [(1, name, ONE), (2, name, TWO)]).reveal()
        settings = {
            "table_name": name,
            "is_active": True,
            "hive_table_name": "events",
            "columns_json": '["note"]',
        }
        settings |= {
            "hive_source": "spark_catalog",
            "hive_schema_name": source_store.catalog.database(Layer.SOURCE),
        }
        settings |= {
            "s3_folder_name": f"{name}.parts",
            "symantic_view_name": f"all.core.{name}",
            "ba_view_name": view_name,
        }
        return feed_from_settings(settings)

    feeds = [
        make_feed("calls", "analysts.voice"),
        make_feed("charges", "present.charges"),
    ]
    run_daily(store, feeds, database_sources(spark), days=str(ONE))

    reopened_store = reopen_store(store)
    assert to_multiset(
        spark.table(f"{reopened_store.name}_analysts.voice")
    ) == to_multiset([("calls",)])
    assert to_multiset(
        spark.table(f"{reopened_store.name}_all_core.charges")
    ) == to_multiset([("charges", ONE)])
    assert reopened_store.catalog.read(Layer.DAYS, f"calls_{ONE}").count() == 1

    run_daily(reopened_store, feeds, database_sources(spark), days=str(TWO))
    assert (
        spark.table(f"{reopened_store.name}_analysts.voice").count()
        == reopened_store.presentation("charges").count()
        == 2
    )
    assert (
        len(data_files(f"{store.root}/targets/calls.parts")) == 2
        and len(reopened_store.all_tables()) == 2
    )


def test_target_folder_rejects_path_traversal(store):
    with pytest.raises(SettingsError):
        store.feed_tables(replace(FEED, target_folder=".."))
