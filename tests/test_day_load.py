from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from daylake import Layout, Retention
from daylake.concurrency import JOB_FAILURES
from daylake.config import UNLIMITED_RETENTION
from daylake.days import span
from daylake.errors import MissingSourceError, SettingsError, StoreError
from daylake.operators.inline import inline_table
from daylake.plans.daily_run import preview_daily, run_daily
from daylake.plans.day_load import DayLoad, limited_day_sample, rank_load_runs
from daylake.plans.publish import publish_history, read_with_source_fallback
from daylake.plans.retention import expire_all_old_days, list_stored_days, sweep
from daylake.sources.feeds import folder_sources
from daylake.store import Layer
from tests.support import (
    to_multiset,
    data_files,
    days_on_disk,
    connect_duckdb,
    events_feed,
    events_source,
    reopen_store,
    get_physical_plan,
    source_failing_on,
)

DAYS = span(20251029, 20251105)
FEED = events_feed(retention=UNLIMITED_RETENTION)


@pytest.fixture
def source(store):
    """Create a source with one row for each day in DAYS except 20251101."""
    return events_source(store, [(1, "first", day) for day in DAYS if day != 20251101])


@pytest.fixture
def sources(store, source):
    return folder_sources(store, store.location("test", "data"))


def published_days(store, feed=FEED):
    return sorted(row.tbl_dt for row in store.presentation(feed.name).collect())


def test_load_creates_view_copy_and_table_per_day(store, source):
    load = DayLoad(store, replace(FEED, display=("tbl_dt", "note")), source)
    load.run([20251101, 20251102])

    assert (
        store.catalog.views(Layer.SLICES)
        == load.copies.ready()
        == ["events_20251101", "events_20251102"]
    )
    assert load.tables.partitions() == [20251101, 20251102]
    for df in (
        store.catalog.read(Layer.SLICES, "events_20251102"),
        store.presentation("events"),
    ):
        assert (
            to_multiset(df)
            == to_multiset(load.copies.read_days([20251102]))
            == to_multiset([(20251102, "first")])
        )


def test_day_table_is_registered_as_view_until_it_expires(store, source):
    feed = replace(FEED, table_prefix="events_cst")
    DayLoad(store, feed, source).run([20251101, 20251102])
    assert store.catalog.read(Layer.DAYS, "events_cst_20251101").isEmpty()

    DayLoad(
        store, replace(feed, all_columns=True, retention=Retention(1, 1, 5)), source
    ).run([20251102], force=True)

    assert store.catalog.views(Layer.DAYS) == ["events_cst", "events_cst_20251102"]
    assert [
        row.secret
        for row in store.catalog.read(Layer.DAYS, "events_cst_20251102").collect()
    ] == ["hidden"]


def test_all_columns_applies_to_tables_but_not_copies(store, source):
    load = DayLoad(store, replace(FEED, all_columns=True), source)
    load.run([20251102])
    assert to_multiset(store.presentation("events")) == to_multiset(
        [(1, "first", "hidden", 20251102)]
    )
    assert "secret" not in load.copies.columns("events_20251102")


def test_display_columns_can_omit_partition_column(store, source):
    DayLoad(store, replace(FEED, display=("note",)), source).run([20251102, 20251103])
    assert to_multiset(store.presentation("events")) == {("first",): 2}


def test_presentation_view_supports_partition_and_column_pruning(store, source):
    DayLoad(store, FEED, source).run(DAYS)
    plan = get_physical_plan(
        store.presentation("events").filter(col("tbl_dt") == 20251102).select("note")
    )
    assert (
        plan.count("FileScan") == 1
        and "(1 paths)" in plan
        and "ReadSchema: struct<note:string>" in plan
    )


def test_existing_partitions_are_skipped_unless_forced(store, source):
    DayLoad(store, FEED, source).run([20251101, 20251102, 20251103])
    source = events_source(store, [(2, "late", 20251101), (2, "late", 20251102)])
    load = DayLoad(store, FEED, source)
    files_before = data_files(store.root)

    load.run([20251101, 20251102])
    assert data_files(store.root) == files_before

    other_day_files = data_files(load.tables.location(20251103))
    for _ in range(2):
        load.run([20251101], force=True)
        assert published_days(store) == [20251101, 20251102, 20251103]
    assert load.copies.read_days([20251101]).count() == 1
    assert data_files(load.tables.location(20251103)) == other_day_files


def test_retention_is_applied_per_tier_within_lookback_window(store, source):
    DayLoad(store, FEED, source).run(DAYS[:-1])

    DayLoad(store, replace(FEED, retention=Retention(2, 4, 7)), source).run([20251105])

    assert store.catalog.views(Layer.SLICES) == [
        "events_20251029",
        "events_20251104",
        "events_20251105",
    ]
    assert days_on_disk(store, Layer.COPIES, "events") == [20251029, 20251104, 20251105]
    assert (
        days_on_disk(store, Layer.DAYS, "events")
        == published_days(store)
        == [20251029, *DAYS[-4:]]
    )


def test_restart_reuses_copy_and_discards_uncommitted_table(store, source, monkeypatch):
    feed = replace(FEED, retention=Retention(1, 30, 5))
    interrupted_load = DayLoad(store, feed, source)
    interrupted_load.run(DAYS[:2])

    def interrupt_after_staging(df, *_, **__):
        interrupted_load.tables.stage(df)
        raise KeyboardInterrupt

    monkeypatch.setattr(interrupted_load.tables, "replace", interrupt_after_staging)
    with pytest.raises(KeyboardInterrupt):
        interrupted_load.run(DAYS[:3])
    committed_files = data_files(interrupted_load.tables.location(DAYS[0]))
    assert interrupted_load.tables.partitions() == DAYS[:2]
    (uncommitted_path,) = store.leftovers()

    store = reopen_store(store)
    restarted_load = DayLoad(store, feed, source_failing_on(store, source, DAYS[2]))
    restarted_load.run(DAYS)

    assert published_days(store) == [day for day in DAYS if day != 20251101]
    assert dict(rank_load_runs(restarted_load.tables).collect()) == {
        day: 1 if day in DAYS[:2] else 2 for day in DAYS
    }
    assert data_files(restarted_load.tables.location(DAYS[0])) == committed_files
    assert restarted_load.tables.leftovers(removable_only=True) == [uncommitted_path]


def test_committed_passes_are_preserved_when_later_pass_fails(store, source):
    load = DayLoad(store, FEED, source_failing_on(store, source, DAYS[-1]))
    with pytest.raises(JOB_FAILURES):
        load.run(DAYS, days_per_pass=3)
    assert load.tables.partitions() == DAYS[:6]

    retry = DayLoad(store, FEED, source)
    assert retry.run(DAYS).write_tables == set(DAYS[6:])
    assert retry.copies.ready_days() == set(DAYS)


def test_copy_build_failure_does_not_fail_load(store, source, caplog):
    DayLoad(
        store, replace(FEED, layout=Layout(local_sort=("no_such_column",))), source
    ).run([20251102])
    assert published_days(store) == [20251102]
    assert [row.status for row in store.registry().collect()] == ["FAILED"]
    assert "no copies of events" in caplog.text


def test_forced_load_ignores_stale_copy_when_refresh_fails(store, source):
    DayLoad(store, FEED, source).run([20251102])
    source = events_source(store, [(2, "late", 20251102)])
    DayLoad(
        store, replace(FEED, layout=Layout(local_sort=("no_such_column",))), source
    ).run([20251102], force=True)
    assert (
        published_days(store) == [20251102] * 2 and store.copies("events").ready() == []
    )


def test_limited_day_sample_returns_source_rows_up_to_daily_limit(spark, any_dir):
    sample_df = limited_day_sample(spark, any_dir, limit=20)
    connection = connect_duckdb(any_dir)
    expected_counts = connection.execute(
        "SELECT tbl_dt, least(count(*), 20) FROM dpi_cdr GROUP BY 1"
    ).fetchall()
    assert to_multiset(sample_df.groupBy("tbl_dt").count()) == to_multiset(
        expected_counts
    )
    assert to_multiset(sample_df) <= to_multiset(
        connection.execute(
            "SELECT * EXCLUDE (file_id, processed_timestamp) FROM dpi_cdr"
        ).fetchall()
    )


def test_scheduled_run_is_idempotent(store, sources):
    feeds = [
        FEED,
        events_feed("monthly", month_copy=True),
        events_feed("by_hand", scheduled=False),
    ]
    run_time = datetime(2025, 11, 5, 9)
    assert ("monthly", "rotate_month_copy", 20251104) in to_multiset(
        preview_daily(store, feeds, run_time)
    )

    assert run_daily(store, feeds, sources, run_time) == feeds[:2]
    files_before = data_files(store.root)
    run_daily(store, feeds, sources, run_time)

    assert (
        data_files(store.root) == files_before
        and preview_daily(store, feeds, run_time).isEmpty()
    )
    assert (
        published_days(store)
        == published_days(store, feeds[1])
        == [20251102, 20251103, 20251104]
    )


def test_requested_feeds_are_skipped_if_inactive_monthly_or_without_column_list(
    store, sources
):
    feeds = [
        events_feed("by_hand", scheduled=False),
        events_feed("off", active=False),
        events_feed("unlisted", display=None),
        events_feed("monthly", month_copy=True),
    ]
    assert (
        run_daily(
            store,
            feeds,
            sources,
            days="2025-11-02",
            feeds="BY_HAND, off,,unlisted,monthly",
        )
        == feeds[:1]
    )


@pytest.mark.parametrize(
    ("other", "request_", "error", "message"),
    [
        (
            replace(events_feed("other"), source="absent"),
            {},
            MissingSourceError,
            "absent",
        ),
        (
            events_feed("other", display=("nope",)),
            {},
            MissingSourceError,
            "no column nope",
        ),
        (events_feed("other", display=()), {}, SettingsError, "no display columns"),
        (
            events_feed("other"),
            {"feeds": "events,roaming"},
            SettingsError,
            "unknown feed",
        ),
        (
            events_feed("other"),
            {"days": "20251102,20251131"},
            SettingsError,
            "not a real day",
        ),
    ],
)
def test_invalid_request_fails_before_any_write(
    store, sources, other, request_, error, message
):
    with pytest.raises(error, match=message):
        run_daily(store, [FEED, other], sources, datetime(2025, 11, 5, 9), **request_)
    assert store.names(Layer.DAYS) == store.names(Layer.COPIES) == []


def test_sweep_is_idempotent_and_only_full_expiry_drops_days_beyond_lookback(
    store, source
):
    DayLoad(store, FEED, source).run(DAYS)
    feed = replace(FEED, retention=Retention(1, 3, 5))

    assert sweep(store, feed, as_of=20251104) == {20251031, 20251101}
    assert sweep(store, feed, as_of=20251104) == set()
    assert {
        row.tbl_dt
        for row in list_stored_days(store, feed).collect()
        if row.tier == "copy"
    } == {*DAYS[:2], *DAYS[-2:]}

    report_df = expire_all_old_days(store, feed, as_of=20251104)
    assert to_multiset(report_df.filter("dropped")) == to_multiset(
        [(20251029, 6, True, 1, 0), (20251030, 5, True, 1, 0)]
    )
    assert days_on_disk(store, Layer.DAYS, "events") == DAYS[-4:]


def test_history_reads_source_only_before_oldest_stored_day(store, source):
    with pytest.raises(StoreError, match="no day table"):
        publish_history(store, FEED, source)
    DayLoad(store, FEED, source).run([20251101, 20251103])

    history_df = store.presentation(publish_history(store, FEED, source))

    assert dict(history_df.select("tbl_dt", "tier").collect()) == dict.fromkeys(
        DAYS[:3], "cold"
    ) | {20251103: "hot"}
    assert "(3 paths)" in get_physical_plan(history_df)


def test_expired_days_are_served_from_cold_tier(store, source):
    DayLoad(store, FEED, source).run(DAYS)
    view = publish_history(store, FEED, source)
    for as_of, expected_hot_count in ((20251105, 2), (20251231, 0)):
        sweep(store, replace(FEED, retention=Retention(2, 2, None)), as_of)
        assert store.presentation(view).count() == source.read().count()
        assert (
            store.presentation(view).filter("tier = 'hot'").count()
            == expected_hot_count
        )


def test_read_falls_back_to_source_when_copy_is_not_ready(spark, store, source, caplog):
    DayLoad(store, FEED, source).build_copies(DAYS[:2])
    DayLoad(store, FEED, source_failing_on(store, source, DAYS[2])).build_copies(
        [DAYS[2]]
    )
    invalidated_entries = [
        ("z", f"rfl_events_{DAYS[0]}", "invalid", "", datetime(2999, 1, 1), 0)
    ]
    registry_df = store.registry().union(
        inline_table(spark, invalidated_entries, store.registry().schema.toDDL())
    )

    for result_df, expected_copy_days in (
        (read_with_source_fallback(store, FEED, source), DAYS[:2]),
        (read_with_source_fallback(store, FEED, source, registry_df), DAYS[1:2]),
    ):
        assert to_multiset(result_df.drop("served_from")) == to_multiset(
            source.read().drop("secret")
        )
        assert (
            sorted(
                row.tbl_dt for row in result_df.filter("served_from = 'copy'").collect()
            )
            == expected_copy_days
        )
    assert f"aren't ready for [{DAYS[2]}]" in caplog.text
