from dataclasses import replace
from datetime import datetime
from itertools import batched, permutations

import pytest
from pyspark.sql.functions import least, lit

from daylake import Store
from daylake.config import UNLIMITED_RETENTION
from daylake.maintenance import compaction
from daylake.maintenance.drift import SchemaDrift, republish
from daylake.maintenance.erasure import erase_subscribers
from daylake.maintenance.reconcile import reconcile, reconcile_feed, repair_stale_days
from daylake.maintenance.redelivery import load_latest_deliveries
from daylake.maintenance.upsert import merge_corrections, upsert
from daylake.maintenance.validation import load_validated
from daylake.operators.inline import inline_table
from daylake.plans.day_load import DayLoad, store_rows
from daylake.sources.feeds import folder_source
from daylake.store import Layer
from tests.support import (
    EVENTS_SCHEMA,
    to_multiset,
    data_files,
    events_feed,
    events_source,
    largest_shuffle,
    reopen_store,
    session_settings,
)

FEED = events_feed(retention=UNLIMITED_RETENTION)
ONE, TWO, THREE = 20251101, 20251102, 20251103


def test_reconciliation_counts_duplicates_and_is_null_safe(spark):
    schema = "note string, tbl_dt int"
    source_df = inline_table(
        spark, [("a", ONE)] * 3 + [(None, ONE), (None, TWO)], schema
    )
    stored_df = inline_table(
        spark, [("a", ONE), (None, ONE), ("A", ONE), (None, TWO), ("x", THREE)], schema
    )
    assert to_multiset(reconcile(source_df, stored_df)) == to_multiset(
        [(ONE, 4, 3, 2, 1, False), (TWO, 1, 1, 0, 0, True), (THREE, 0, 1, 0, 1, False)]
    )


def test_repair_reloads_only_stale_partitions_and_their_copies(store):
    DayLoad(store, FEED, events_source(store, [(1, "a", ONE), (1, "b", TWO)])).run(
        [ONE, TWO]
    )
    source = events_source(store, [(2, "late", TWO), (2, "new", THREE)])
    files_before = data_files(store.day_tables("events").location(ONE))

    assert to_multiset(repair_stale_days(store, FEED, source)) == to_multiset(
        [(ONE, "kept", 1, 1), (TWO, "rebuilt", 1, 2), (THREE, "created", 0, 1)]
    )
    assert data_files(store.day_tables("events").location(ONE)) == files_before
    assert store.copies("events").read_days([TWO]).count() == 2
    assert all(row.matches for row in reconcile_feed(store, FEED, source).collect())
    assert {row.action for row in repair_stale_days(store, FEED, source).collect()} == {
        "kept"
    }


def unpartitioned_source(store, rows_by_file):
    """Create an unpartitioned source with one file per list of (subscriber, note, day) rows."""
    data_dir = store.location("test", "data")
    for rows in rows_by_file:
        df = inline_table(
            store.spark,
            [(key, note, "hidden", day) for key, note, day in rows],
            EVENTS_SCHEMA,
        )
        df.coalesce(1).write.mode("append").parquet(f"{data_dir}/events.parquet")
    return folder_source(store, data_dir, "events")


@pytest.mark.parametrize("days_per_file", [2, 9])
def test_repair_avoids_shuffling_rows_when_source_is_clustered_by_day(
    spark, store, days_per_file
):
    days = range(ONE, ONE + 2 * days_per_file)
    rows_by_file = [
        [(key, "a", day) for key in range(200) for day in file_days]
        for file_days in batched(days, days_per_file)
    ]
    source = unpartitioned_source(store, rows_by_file)
    conf_before = spark.conf.getAll

    with largest_shuffle(spark) as max_shuffle_rows:
        assert to_multiset(repair_stale_days(store, FEED, source)) == to_multiset(
            [(day, "created", 0, 200) for day in days]
        )
        assert max_shuffle_rows() <= len(days)
    assert to_multiset(store.presentation("events")) == to_multiset(
        rows_by_file[0] + rows_by_file[1]
    )
    assert all(
        len(data_files(store.day_tables("events").location(day))) == 1 for day in days
    )
    assert spark.conf.getAll == conf_before


def test_repair_writes_one_file_for_day_spread_across_source_files(store):
    source = unpartitioned_source(
        store, [[(key, "a", ONE), (key, "b", TWO)] for key in range(30)]
    )
    with session_settings(store.spark, {"spark.sql.files.minPartitionNum": "30"}):
        assert to_multiset(
            repair_stale_days(store, FEED, source, since=TWO)
        ) == to_multiset([(TWO, "created", 0, 30)])
    assert len(data_files(store.day_tables("events").location(TWO))) == 1


@pytest.mark.parametrize("copied", [[], [TWO]])
def test_repair_preserves_nulls_and_duplicates_and_skips_null_partition_keys(
    store, copied
):
    initial_rows = [(1, "a", ONE), (1, "a", TWO)]
    late_rows = [(None, None, TWO), (None, None, TWO), (2, "", THREE)]
    source = unpartitioned_source(store, [initial_rows])
    store_rows(store, FEED, source.read())
    DayLoad(store, FEED, source).build_copies(copied)
    source = unpartitioned_source(store, [[*late_rows, (3, "no day", None)], []])
    files_before = data_files(store.day_tables("events").location(ONE))

    assert to_multiset(repair_stale_days(store, FEED, source)) == to_multiset(
        [(ONE, "kept", 1, 1), (TWO, "rebuilt", 1, 3), (THREE, "created", 0, 1)]
    )
    assert to_multiset(store.presentation("events")) == to_multiset(
        initial_rows + late_rows
    )
    assert data_files(store.day_tables("events").location(ONE)) == files_before
    assert {row.action for row in repair_stale_days(store, FEED, source).collect()} == {
        "kept"
    }


def test_schema_drift_is_reported_and_columns_are_resolved_by_name(spark, store):
    tables = store.day_tables("events")
    tables.replace(
        inline_table(spark, [("a", "b", ONE)], "left string, right string, tbl_dt int"),
        [ONE, 20251104],
    )
    tables.replace(
        inline_table(spark, [(TWO, "b", "a")], "tbl_dt int, right string, left string")
    )
    tables.replace(
        inline_table(spark, [("a", 1, THREE)], "left string, extra int, tbl_dt int")
    )
    files_before = data_files(store.root)

    drift = republish(store, replace(FEED, display=("left", "right", "tbl_dt")))

    assert drift == {
        TWO: SchemaDrift((), (), True),
        THREE: SchemaDrift(("right",), ("extra",), False),
    }
    assert to_multiset(store.presentation("events")) == to_multiset(
        [("a", "b", ONE), ("a", "b", TWO), ("a", None, THREE)]
    )
    assert data_files(store.root) == files_before


@pytest.mark.parametrize("broadcast_keys", [0, 10])
@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_merge_keeps_latest_version_regardless_of_batch_order(
    spark, monkeypatch, order, broadcast_keys
):
    monkeypatch.setattr("daylake.maintenance.upsert.BROADCAST_KEYS", broadcast_keys)
    batches = [
        [
            (1, 1, "first", ONE),
            (2, None, "undated", TWO),
            (None, 1, "keyless", ONE),
            (None, 1, "keyless", ONE),
        ],
        [(1, 3, None, THREE), (3, 1, "only", TWO)],
        [(1, 2, "between", TWO), (2, 1, "tie a", TWO), (2, 1, "tie b", TWO)],
    ]
    store = Store.scratch(spark)
    feed = replace(FEED, all_columns=True)

    for batch_index in (*order, 0):
        batch_df = inline_table(
            spark, batches[batch_index], "id int, version int, note string, tbl_dt int"
        )
        merge_corrections(store, feed, batch_df, key="id", order=["version"])

    assert to_multiset(store.presentation("events")) == to_multiset(
        [(1, 3, None, THREE), (2, 1, "tie b", TWO), (3, 1, "only", TWO)]
    )
    assert to_multiset(store.table(Layer.QUARANTINE, "events_keyless").read()) == {
        (None, 1, "keyless", ONE): 2
    }


def test_merge_does_not_rewrite_unaffected_partitions(spark, store):
    schema = "id int, version int, tbl_dt int"
    feed = replace(FEED, all_columns=True)
    merge_corrections(
        store,
        feed,
        inline_table(spark, [(1, 1, ONE), (2, 1, TWO)], schema),
        "id",
        ["version"],
    )
    files_before = data_files(store.day_tables("events").location(ONE))
    for batch in ([(2, 2, THREE)], []):
        merge_corrections(
            store, feed, inline_table(spark, batch, schema), "id", ["version"]
        )
    assert to_multiset(store.presentation("events")) == to_multiset(
        [(1, 1, ONE), (2, 2, THREE)]
    )
    assert data_files(store.day_tables("events").location(ONE)) == files_before


def test_repeated_upserts_do_not_accumulate_small_files(spark, store):
    table = store.table(Layer.SUMMARIES, "latest", key="bucket")
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "2"}):
        for version in range(8):
            updates_df = inline_table(
                spark,
                [(0, 0, version), (0, version, version)],
                "bucket int, id int, version int",
            )
            upsert(table, updates_df, ["bucket", "id"], ["version"])
    assert to_multiset(table.read()) == to_multiset(
        (0, key, key or 7) for key in range(8)
    )
    assert len(data_files(store.root)) <= 3


def test_superseded_deliveries_are_recorded_with_row_counts(spark, store):
    earlier_ts = datetime(2025, 11, 1)
    later_ts = datetime(2025, 11, 2)
    rows = [("f", 9, earlier_ts, ONE)] * 3 + [
        ("f", 2, later_ts, TWO),
        ("f", 7, None, TWO),
        ("f", None, earlier_ts, TWO),
    ]
    schema = "base_file_name string, file_id bigint, processed_timestamp timestamp_ntz, tbl_dt int"

    load_latest_deliveries(
        store, replace(FEED, display=("file_id",)), inline_table(spark, rows, schema)
    )

    assert to_multiset(store.presentation("events")) == to_multiset([(2,), (None,)])
    assert store.day_tables("events").partitions() == [ONE, TWO]
    superseded_df = store.table(Layer.QUARANTINE, "events_deliveries").read()
    assert to_multiset(
        superseded_df.select("file_id", "row_count", "kept_file_id")
    ) == to_multiset([(9, 3, 2), (7, 1, 2)])


def test_reloading_corrected_partition_clears_quarantined_rows(spark, store):
    schema = "msisdn string, transaction_date_time string, charging_amount string, tbl_dt int"
    # The phone number and malformed amount are synthetic test data.
    valid_row = ("+9990000001", "2025-11-01 10:00:00", "5", ONE)
    invalid_row = ("9990000001", "2025-11-01 10:00:00", "1,5", ONE)

    accepted_table, rejected_table = load_validated(
        store, inline_table(spark, [valid_row, invalid_row], schema), "events"
    )
    assert accepted_table.read().count() == 1
    assert to_multiset(
        rejected_table.read().select("charging_amount", "reject_reason")
    ) == to_multiset([("1,5", "bad_amount")])

    load_validated(store, inline_table(spark, [valid_row, valid_row], schema), "events")
    assert (accepted_table.read().count(), rejected_table.read().count()) == (2, 0)


@pytest.mark.parametrize("broadcast_files", [0, 100])
def test_compaction_balances_files_despite_duplicate_rows(
    spark, store, monkeypatch, broadcast_files
):
    monkeypatch.setattr(compaction, "BROADCAST_FILES", broadcast_files)
    tables = store.day_tables("events")
    for day, num_rows, num_files in (
        (ONE, 2500, 9),
        (TWO, 40, 4),
        (THREE, 900, 1),
        (20251104, 1001, 1),
    ):
        df = spark.range(0, num_rows, 1, num_files).select(
            least("id", lit(30)).alias("value")
        )
        tables.append(df.withColumn("tbl_dt", lit(day)), clustered=True)
    rows_before = to_multiset(tables.read())
    already_compact_files = data_files(tables.location(THREE))

    compaction_stats = compaction.compact(tables, rows_per_file=1000)

    assert to_multiset(compaction_stats) == to_multiset(
        [(ONE, 9, 3, 834), (TWO, 4, 1, 40), (THREE, 1, 1, 900), (20251104, 1, 2, 501)]
    )
    assert to_multiset(tables.read()) == rows_before
    assert (
        data_files(tables.location(THREE)) == already_compact_files
        and len(data_files(store.root)) == 7
    )


def test_erasure_logs_previous_run_folders_that_still_contain_erased_rows(
    spark, store, caplog
):
    DayLoad(store, FEED, events_source(store, [(1, "a", ONE), (2, "b", TWO)])).run(
        [ONE, TWO]
    )
    reopened_store = reopen_store(store)

    erase_subscribers(
        reopened_store, [FEED], inline_table(spark, [(1,)], "msisdn_key bigint")
    )

    assert reopened_store.day_tables("events").read().count() == 1
    assert store.day_tables("events").location(ONE) in caplog.text
