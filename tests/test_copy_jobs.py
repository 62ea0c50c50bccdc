from collections import defaultdict
from dataclasses import replace

import pytest

from daylake import Layout
from daylake.concurrency import JOB_FAILURES
from daylake.errors import StoreError
from daylake.operators.inline import inline_table
from daylake.plans.materialize import materialize_days, materialize_with_layout
from daylake.plans.month_copy import rotate_month_copy
from daylake.sources.feeds import folder_sources
from daylake.store import Layer
from tests.support import (
    to_multiset,
    data_files,
    connect_duckdb,
    events_feed,
    events_source,
    session_settings,
    source_failing_on,
)

MONTHLY_FEED = events_feed(month_copy=True)


@pytest.fixture
def source(store):
    return events_source(
        store,
        [(1, "row", day) for day in (20251030, 20251031, 20251101, 20251102, 20251110)],
    )


def published_days(store):
    return sorted(row.tbl_dt for row in store.presentation("events").collect())


@pytest.mark.parametrize("layout", [Layout(), Layout(partition_by=("tbl_dt",))])
def test_rotation_drops_versions_from_previous_four_days_across_month_boundary(
    store, source, layout
):
    for day in (20251028, 20251031, 20251102, 20251110):
        rotate_month_copy(store, replace(MONTHLY_FEED, layout=layout), source, day)

    assert to_multiset(
        store.registry().select("reflection_name", "dataset_name")
    ) == to_multiset(
        (f"rfl_events_{day}", "refs.core.events_202511") for day in (20251102, 20251110)
    )
    assert published_days(store) == [20251101, 20251102, 20251110]
    assert store.catalog.views(Layer.COPIES) == [
        "rfl_events_20251102",
        "rfl_events_20251110",
    ]
    assert len(store.catalog.tables(Layer.COPIES)) == 2 and store.leftovers() == []


@pytest.mark.parametrize("day", [20251101, 20251102])
def test_failed_rotation_preserves_previous_version(store, source, day):
    rotate_month_copy(store, MONTHLY_FEED, source, 20251101)
    with pytest.raises(JOB_FAILURES):
        rotate_month_copy(
            store,
            MONTHLY_FEED,
            source_failing_on(store, source, 20251101),
            day,
            force=True,
        )
    assert store.copies("events").ready() == ["events_20251101"] and published_days(
        store
    ) == [20251101]


def test_forced_rotation_includes_late_arriving_rows(store, source):
    rotate_month_copy(store, MONTHLY_FEED, source, 20251101)
    source = events_source(store, [(2, "late", 20251101)])
    rotate_month_copy(store, MONTHLY_FEED, source, 20251101)
    assert published_days(store) == [20251101]
    rotate_month_copy(store, MONTHLY_FEED, source, 20251101, force=True)
    assert published_days(store) == [20251101, 20251101]


def test_failed_drop_does_not_fail_rotation(store, source, monkeypatch, caplog):
    def raise_store_error(_):
        raise StoreError("the folder is read-only")

    rotate_month_copy(store, MONTHLY_FEED, source, 20251101)
    monkeypatch.setattr(store.copies("events"), "drop", raise_store_error)
    rotate_month_copy(store, MONTHLY_FEED, source, 20251102)
    assert published_days(store) == [20251101, 20251102] and "read-only" in caplog.text


def test_materialize_days_continues_after_failures_and_is_idempotent(
    spark, store, source
):
    days = [20251030, 20251031, 20251101, 20251102, 20251103]
    feeds = [
        events_feed(view_schema="refs"),
        replace(events_feed("lost", view_schema="refs"), source="absent"),
    ]
    views = [("REFS", f"EVENTS_{day}", "VIEW") for day in days[1:]] + [
        ("refs", "lost_20251030", "VIEW")
    ]
    catalog_df = inline_table(
        spark, views, "table_schema string, table_name string, table_type string"
    )
    registry_df = inline_table(
        spark, [("rfl_events_20251031",)], "reflection_name string"
    )
    failing_source = source_failing_on(store, source, 20251102)
    default_resolver = folder_sources(store, store.root)

    def resolve_source(feed):
        return failing_source if feed.name == "events" else default_resolver(feed)

    def run_materialization():
        report_df = materialize_days(
            store, feeds, resolve_source, days, catalog_df, registry_df
        )
        return {
            row.copy_name: (row.outcome, row.row_count)
            for row in report_df.filter("outcome != 'no_view'").collect()
        }

    assert run_materialization() == {
        "rfl_events_20251031": ("exists", None),
        "rfl_events_20251101": ("created", 1),
        "rfl_events_20251102": ("failed", None),
        "rfl_events_20251103": ("created", 0),
        "rfl_lost_20251030": ("failed", None),
    }
    assert to_multiset(store.registry().select("status")) == {
        ("CAN_ACCELERATE",): 2,
        ("FAILED",): 2,
    }
    files_before = data_files(store.root)
    assert {outcome for outcome, _ in run_materialization().values()} == {
        "exists",
        "failed",
    }
    assert data_files(store.root) == files_before


def test_lookup_layout_colocates_subscriber_day_rows_and_sorts_within_files(
    spark, any_dir
):
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with session_settings(spark, small_files_conf):
        rows = materialize_with_layout(spark, any_dir).collect()

    source_rows = (
        connect_duckdb(any_dir)
        .execute("SELECT * EXCLUDE (file_id, processed_timestamp) FROM dpi_cdr")
        .fetchall()
    )
    assert to_multiset(row[:-2] for row in rows) == to_multiset(source_rows)
    rows_by_file = defaultdict(list)
    files_by_key = defaultdict(set)
    for row in sorted(rows, key=lambda row: row.row_in_file):
        rows_by_file[row.data_file].append(row)
        files_by_key[row.tbl_dt, row.msisdn_key].add(row.data_file)
    assert all(len(files) == 1 for files in files_by_key.values())
    for file_rows in rows_by_file.values():
        sort_keys = [
            [(value is not None, value or 0) for value in (row.msisdn_key, row.hr)]
            for row in file_rows
        ]
        assert (
            sort_keys == sorted(sort_keys)
            and len({row.tbl_dt for row in file_rows}) == 1
        )
        assert [row.row_in_file for row in file_rows] == list(range(len(file_rows)))
