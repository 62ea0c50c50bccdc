"""Test each streaming job across a restart that replays its last micro-batch."""

from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from daylake import Retention
from daylake.maintenance.compaction import compact
from daylake.operators.inline import inline_table
from daylake.plans.day_load import DayLoad
from daylake.plans.retention import sweep
from daylake.store import Layer, StoredTable
from daylake.streaming import day_tables, summaries, text_ingest
from daylake.streaming.runner import (
    LISTING_TASKS,
    parquet_stream,
    with_state_partitions,
)
from tests.support import (
    EVENTS_SCHEMA,
    to_multiset,
    events_feed,
    events_source,
    largest_shuffle,
    reopen_store,
    session_settings,
    widest_stage,
)

ONE, TWO = 20251101, 20251102


@pytest.fixture
def replayed(store, monkeypatch):
    """Fail a stream between its batch write and checkpoint commit, add more input, then restart it."""

    def fail_after(write):
        def write_and_fail(*args, **kwargs):
            write(*args, **kwargs)
            raise RuntimeError("stopped for the test")

        return write_and_fail

    def run(start_query, write_more_files):
        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "append", fail_after(StoredTable.append))
            patch.setattr(StoredTable, "replace", fail_after(StoredTable.replace))
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                start_query(store).awaitTermination()
        write_more_files()
        reopened_store = reopen_store(store)
        start_query(reopened_store).awaitTermination()
        return reopened_store

    return run


@pytest.fixture
def play(spark, tmp_path, replayed):
    """Stream the first batch of rows before the restart and the rest after it, one file per batch."""

    def run(job, schema, first_batch, *remaining_batches):
        def write_batches(*batches):
            for rows in batches:
                inline_table(spark, rows, schema).coalesce(1).write.mode(
                    "append"
                ).parquet(str(tmp_path))

        write_batches(first_batch)
        stream_df = parquet_stream(
            spark, str(tmp_path), StructType.fromDDL(schema), files_per_batch=1
        )
        return replayed(
            lambda store: job(store, stream_df),
            lambda: write_batches(*remaining_batches),
        )

    return run


def test_late_rows_are_appended_to_batch_loaded_partition(store, play):
    feed = events_feed()
    DayLoad(store, feed, events_source(store, [(1, "loaded", ONE)])).run([ONE])
    late_row = (2, "late", "hidden", ONE)
    new_row = (3, "new", "hidden", TWO)

    reopened_store = play(
        lambda store, df: day_tables.load_stream(store, feed, df),
        EVENTS_SCHEMA,
        [late_row],
        [late_row, new_row],
    )

    assert to_multiset(reopened_store.presentation("events").select("note")) == {
        ("loaded",): 1,
        ("late",): 2,
        ("new",): 1,
    }


def test_drops_duplicates_and_keeps_corrections(play):
    columns = ["msg_unique_id_enrich", "note", "tbl_dt"]
    schema = "msg_unique_id_enrich bigint, note string, tbl_dt int"
    original_row = (1, None, ONE)
    corrected_row = (1, "corrected", ONE)
    null_id_row = (None, "a", ONE)

    reopened_store = play(
        lambda store, df: day_tables.load_deduplicated_stream(
            store, "messages", df, columns
        ),
        schema,
        [original_row, original_row, null_id_row],
        [null_id_row],
        [original_row, corrected_row],
    )

    assert to_multiset(reopened_store.day_tables("messages").read()) == {
        original_row: 1,
        corrected_row: 1,
        null_id_row: 2,
    }


def test_stream_tolerates_concurrent_retention_sweep_and_compaction(
    spark, store, tmp_path
):
    feed = events_feed(retention=Retention(1, 1, 5))
    stream_df = parquet_stream(spark, str(tmp_path), StructType.fromDDL(EVENTS_SCHEMA))
    query = day_tables.load_stream(store, feed, stream_df, every="100 milliseconds")

    def ingest_batch(key, *days):
        df = inline_table(
            spark, [(key, "row", "hidden", day) for day in days], EVENTS_SCHEMA
        )
        df.coalesce(1).write.mode("append").parquet(str(tmp_path))
        query.processAllAvailable()

    try:
        ingest_batch(1, ONE, TWO)
        sweep(reopen_store(store), feed, TWO)
        ingest_batch(2, TWO)
        compact(reopen_store(store).feed_tables(feed))
        ingest_batch(3, TWO)
    finally:
        query.stop()

    assert to_multiset(store.presentation("events")) == to_multiset(
        (key, "row", TWO) for key in (1, 2, 3)
    )
    assert len(store.feed_tables(feed).locations(TWO)) == 2


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (
            lambda store, df: day_tables.load_deduplicated_stream(
                store, "seen", df, df.columns
            ),
            (Layer.DAYS, "seen"),
        ),
        (summaries.track_balances, (Layer.SUMMARIES, "balance_changes")),
    ],
    ids=["messages", "balances"],
)
def test_shuffle_and_write_volume_scale_with_batch_size_not_table_size(
    spark, store, tmp_path, job, table
):
    def ingest_batch(ids_df, balance):
        df = ids_df.selectExpr(
            "id AS msisdn_key",
            "id AS msg_unique_id_enrich",
            f"{balance} AS ma_balanceafter_enrich",
            *(
                f"TIMESTAMP_NTZ '2025-11-01' AS {name}"
                for name in ("event_timestamp_enrich", "processed_timestamp")
            ),
            f"{ONE} AS tbl_dt",
        )
        df.write.mode("append").parquet(str(tmp_path))
        job(store, parquet_stream(spark, str(tmp_path), df.schema)).awaitTermination()

    ingest_batch(spark.range(1_000_000), 1)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), largest_shuffle(spark) as get_max_shuffle_rows:
        ingest_batch(spark.range(0, 1_000_000, 10_000), 2)

    stored_table = store.table(*table)
    latest_paths = [
        stored_table.locations(key)[-1] for key in stored_table.partitions()
    ]
    assert (
        get_max_shuffle_rows() == spark.read.parquet(*latest_paths).count() == 100
        and stored_table.read().count() == 1_000_100
    )


def test_trips_are_routed_to_day_partition_or_quarantine(play):
    month_end = datetime(2026, 1, 31, 23, 59, 59, 999999)
    next_month_start = datetime(2026, 2, 1)

    reopened_store = play(
        lambda store, df: day_tables.split_trips(store, df, 202601, "trips"),
        "tpep_pickup_datetime timestamp_ntz",
        [(month_end,), (None,)],
        [(next_month_start,), (month_end,)],
    )

    assert to_multiset(
        day_tables.summarize_trip_tables(reopened_store, "trips")
    ) == to_multiset(
        [
            ("trips_20260131", 2, month_end, month_end),
            ("quarantine", 2, next_month_start, next_month_start),
        ]
    )
    assert reopened_store.catalog.read(Layer.DAYS, "trips_20260131").columns == [
        "pickup_day",
        "tpep_pickup_datetime",
    ]


def test_far_future_timestamp_does_not_drop_late_charges(play):
    noon = datetime(2025, 11, 1, 12)
    future_ts = datetime(2035, 1, 1)
    charge = Decimal("1.00")

    reopened_store = play(
        summaries.track_hourly_charges,
        "original_timestamp_enrich timestamp_ntz, servicetypeenrich string, totalcharge_money decimal(18,2)",
        [(noon, None, charge), (future_ts, "SMS", None), (None, "SMS", charge)],
        [(noon.replace(minute=59), None, -3 * charge)],
    )

    assert to_multiset(
        summaries.read_summary(reopened_store, summaries.HOURLY_CHARGES)
    ) == to_multiset([(noon, None, 2, -2), (future_ts, "SMS", 1, 0)])


@pytest.mark.parametrize("fold_after", [1, 100])
def test_older_adjustment_does_not_overwrite_newer_balance(play, fold_after):
    earlier_ts = datetime(2025, 11, 1)
    later_ts = datetime(2025, 11, 2)

    reopened_store = play(
        partial(summaries.track_balances, buckets=1, fold_after=fold_after),
        "msisdn_key bigint, event_timestamp_enrich timestamp_ntz, ma_balanceafter_enrich bigint, "
        "msg_unique_id_enrich bigint, processed_timestamp timestamp_ntz",
        [(1, later_ts, 10, 1, earlier_ts), (2, earlier_ts, 20, None, earlier_ts)],
        [
            (1, earlier_ts, 99, 2, later_ts),
            (2, earlier_ts, 5, 3, earlier_ts),
            (3, later_ts, None, 4, later_ts),
        ],
    )

    assert dict(
        summaries.read_summary(reopened_store, summaries.BALANCES)
        .select("msisdn_key", "balance")
        .collect()
    ) == {1: 10, 2: 5}
    assert to_multiset(
        reopened_store.catalog.read(Layer.SUMMARIES, "balances").select("balance")
    ) == to_multiset([(10,), (5,)])
    assert reopened_store.table(Layer.SUMMARIES, "balance_changes").read().count() == (
        2 if fold_after == 1 else 4
    )


def test_with_state_partitions_does_not_modify_original_session(spark):
    stream_conf = with_state_partitions(
        spark.readStream.format("rate").load(), 3
    ).sparkSession.conf
    assert (
        stream_conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("spark.sql.shuffle.partitions"),
    ) == ("3", "8")
    assert stream_conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )


def test_day_needs_rebuild_when_late_rows_exceed_ten_percent(play):
    deadline = datetime(2025, 11, 3, 8)

    reopened_store = play(
        lambda store, df: summaries.track_stale_days(store, {"feed": df}),
        "tbl_dt int, processed_timestamp timestamp_ntz",
        [(ONE, None)] * 9 + [(TWO, deadline.replace(hour=7))] * 8,
        [(ONE, deadline), (TWO, deadline)],
    )

    assert to_multiset(
        summaries.read_summary(reopened_store, summaries.DAY_STATUS)
    ) == to_multiset(
        [("feed", ONE, 10, 1, deadline, False), ("feed", TWO, 9, 1, deadline, True)]
    )


def test_text_files_are_ingested_exactly_once(spark, tmp_path, replayed):
    folder = tmp_path / "trips"
    folder.mkdir()
    # The malformed lines are synthetic test data.
    header = "# export\npickup_time,pickup_zone,total_amount,payment_type,remark\n"
    (folder / "a+b 1.csv").write_text(
        header + '2026-01-05 10:00:00,Z1,"-2.5"\n2026-01-32 10:00:00,Z1,4\n'
    )

    def write_more_files():
        (folder / "c.csv").write_text(header + "2026-01-05 11:00:00,Z1, 4\n")
        (folder / "d.csv").write_text(header)

    lines_df = text_ingest.text_stream(spark, str(folder), files_per_batch=1)
    reopened_store = replayed(
        lambda store: text_ingest.ingest_trip_lines(store, lines_df), write_more_files
    )

    assert to_multiset(
        text_ingest.summarize_ingested_files(reopened_store)
    ) == to_multiset([("trips/a+b 1.csv", 1, 1, -2.5), ("trips/c.csv", 0, 1, 0)])
    rejected_df = reopened_store.table(
        Layer.QUARANTINE, text_ingest.LANDED_TRIPS
    ).read()
    assert to_multiset(
        rejected_df.select("total_amount", "reject_reason")
    ) == to_multiset([("4", "bad_time"), (" 4", "bad_amount")])


@pytest.fixture
def many_files(spark):
    """Yield a file count well above the core count, with Spark's default file listing parallelism in effect."""
    conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    with session_settings(
        spark, {f"{conf_prefix}.threshold": "32", f"{conf_prefix}.parallelism": "10000"}
    ):
        yield 5 * max(LISTING_TASKS, spark.sparkContext.defaultParallelism)
        assert spark.conf.get(f"{conf_prefix}.parallelism") == "10000"


def test_text_ingest_does_not_launch_one_task_per_file(
    spark, store, tmp_path, many_files
):
    folder = tmp_path / "trips"
    folder.mkdir()
    # The trips are synthetic test data.
    for n in range(many_files):
        (folder / f"{n}.csv").write_text(
            f"pickup_time,pickup_zone,total_amount\n2026-01-05 10:00:00,Z1,{n}\n \n"
        )

    lines_df = text_ingest.text_stream(spark, str(folder))
    with widest_stage(spark) as get_max_stage_tasks:
        text_ingest.ingest_trip_lines(store, lines_df).awaitTermination()
        assert get_max_stage_tasks() < many_files / 2
    assert lines_df.sparkSession is spark
    assert to_multiset(text_ingest.summarize_ingested_files(store)) == to_multiset(
        [(f"trips/{n}.csv", 1, 1, n) for n in range(many_files)]
    )
