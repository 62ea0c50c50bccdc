import random
from datetime import timedelta
from itertools import chain
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from daylake import Layout, Store
from daylake.concurrency import JOB_FAILURES
from daylake.errors import SettingsError, StoreError
from daylake.files import RunFileSystem, get_shared_work_dir
from daylake.operators.inline import inline_table
from daylake.store import Layer, StoredTable
from daylake.store.table import Batch
from tests.support import (
    to_multiset,
    data_files,
    days_on_disk,
    inject_read_failure,
    local,
    reopen_store,
    session_settings,
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: inline_table(spark, pairs, "note string, tbl_dt int")


def crash(*_):
    raise KeyboardInterrupt


def test_replace_leaves_other_partitions_unchanged(store, rows):
    table = store.day_tables("events")
    table.replace(rows(("a", 1), ("b", 2), ("c", 3)))
    files_before = data_files(table.location(1))

    table.replace(rows(("new", 2), ("not asked for", 1)), [2, 3, 4])

    assert table.partitions() == [1, 2, 3, 4]
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("new", 2)])
    assert data_files(table.location(1)) == files_before
    assert len(data_files(store.root)) == 2 and store.leftovers() == []


def test_partition_is_readable_as_plain_parquet(spark, store, rows):
    table = store.day_tables("events")
    table.replace(rows(("a", 1), ("b", 2)))
    assert to_multiset(spark.read.parquet(table.location(2))) == to_multiset([("b",)])


def test_skewed_write_splits_only_the_large_partition(spark, store):
    table = store.day_tables("events")
    skewed_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "xxhash64(id) AS value", "int(if(id % 100 = 0, 2, 1)) AS tbl_dt"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        table.replace(skewed_df)
    assert len(data_files(table.location(1))) >= 4
    assert len(data_files(table.location(2))) == 1


def test_failed_write_leaves_table_unchanged(store, rows):
    table = store.day_tables("events")
    table.replace(rows(("a", 1)))
    with pytest.raises(JOB_FAILURES):
        table.replace(
            inject_read_failure(
                rows(("b", 1), ("c", 2)).repartition(2), col("tbl_dt") == 2, "note"
            )
        )
    assert to_multiset(table.read()) == to_multiset([("a", 1)])
    assert store.leftovers() == []


def test_reopened_store_restores_tables_and_copies_from_disk(store, rows):
    store.day_tables("events").replace(rows(("a", 1)), [1, 2])
    store.copies("events").build_days([20251101], rows(("c", 20251101)), Layout())

    reopened_store = reopen_store(store)

    assert reopened_store.day_tables("events").partitions() == [1, 2]
    assert to_multiset(reopened_store.day_tables("events").read()) == to_multiset(
        [("a", 1)]
    )
    assert to_multiset(
        reopened_store.copies("events").read_days([20251101])
    ) == to_multiset([("c", 20251101)])


def test_orphan_files_from_previous_run_are_listed_but_not_deleted(store, rows):
    previous_table = store.day_tables("events")
    previous_table.replace(rows(("a", 1), ("b", 2), ("c", 3)))
    uncommitted = previous_table.stage(rows(("half", 4)))
    files_before = data_files(store.root)

    reopened_store = reopen_store(store)
    table = reopened_store.day_tables("events")
    table.drop([1])
    table.replace(rows(("new", 2)))
    table.discard_unused()

    assert to_multiset(table.read()) == to_multiset([("new", 2), ("c", 3)])
    assert files_before.items() <= data_files(store.root).items()
    assert reopened_store.leftovers() == sorted(
        [
            previous_table.location(1),
            previous_table.location(2),
            f"{store.location(Layer.DAYS, 'events')}/{uncommitted.write}",
        ]
    )


def test_orphan_files_are_removable_only_when_no_reader_or_writer_can_be_active(
    spark, store, rows
):
    store.day_tables("events").replace(rows(("a", 1), ("b", 2)))
    replaced_path = store.day_tables("events").location(1)
    writer = reopen_store(store).day_tables("events")
    uncommitted = writer.stage(rows(("never finished", 3)))
    writer.replace(rows(("new", 1)))
    writer.stage(rows(("being written", 4)))

    def list_removable_paths(grace_period):
        return Store(spark, store.root, store.name, grace_period).leftovers(
            removable_only=True
        )

    uncommitted_path = f"{store.location(Layer.DAYS, 'events')}/{uncommitted.write}"
    assert list_removable_paths(timedelta(hours=1)) == [uncommitted_path]
    assert list_removable_paths(timedelta()) == [replaced_path, uncommitted_path]


def test_only_folders_created_by_current_run_can_be_removed(spark, tmp_path):
    fs = RunFileSystem(spark)
    (tmp_path / "theirs").mkdir()
    owned_dir = fs.new_folder(str(tmp_path), "own")
    fs.ensure_folder(owned_dir)

    assert not any(
        map(
            fs.remove_own,
            [
                str(tmp_path),
                str(tmp_path / "theirs"),
                f"{owned_dir}/../theirs",
                f"{owned_dir}/..",
            ],
        )
    )
    assert fs.remove_own(owned_dir)
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_running_query_reads_its_snapshot_after_partition_is_replaced(spark, rows):
    table = Store.scratch(spark, reader_grace=timedelta(hours=1)).day_tables("events")
    table.replace(rows(("old", 1), ("expiring", 2)))
    snapshot_rdd = table.read().rdd
    snapshot_rdd.getNumPartitions()

    table.replace(rows(("new", 1)))
    table.drop([2])
    table.discard_unused()

    assert to_multiset(snapshot_rdd) == to_multiset([("old", 1), ("expiring", 2)])
    assert to_multiset(table.read()) == to_multiset([("new", 1)])
    table.discard_unused(wait_for_readers=False)
    assert table.leftovers() == []


def test_catalog_resyncs_after_crash_between_index_commit_and_ddl(
    spark, store, rows, monkeypatch
):
    table = store.day_tables("events")
    table.replace(rows(("old", 1)))
    monkeypatch.setattr(table, "_register_partitions", crash)
    with pytest.raises(KeyboardInterrupt):
        table.replace(rows(("new", 1), ("added", 2)))

    same_catalog_store = Store(spark, store.root, store.name)

    assert to_multiset(same_catalog_store.day_tables("events").read()) == to_multiset(
        [("new", 1), ("added", 2)]
    )


def test_catalog_resyncs_after_commits_through_another_catalog(spark, store, rows):
    store.day_tables("events").replace(rows(("old", 1), ("old", 2), ("old", 3)))
    other_catalog_table = reopen_store(store).day_tables("events")
    other_catalog_table.replace(rows(("new", 1)))
    other_catalog_table.replace(rows(("new", 2)))
    other_catalog_table.drop([3])

    assert to_multiset(
        Store(spark, store.root, store.name).day_tables("events").read()
    ) == to_multiset([("new", 1), ("new", 2)])


def test_opening_table_does_not_revert_concurrent_commit(
    spark, store, rows, monkeypatch
):
    writer = store.day_tables("events")
    register_columns = StoredTable._register_columns
    writer.replace(rows(("a", 1)))

    def commit_then_register(table):
        monkeypatch.undo()
        writer.append(rows(("b", 1)))
        register_columns(table)

    monkeypatch.setattr(StoredTable, "_register_columns", commit_then_register)
    Store(spark, store.root, store.name).day_tables("events")

    assert (
        to_multiset(spark.table(writer.name))
        == to_multiset(writer.read())
        == to_multiset([("a", 1), ("b", 1)])
    )


def test_rejects_duplicate_store_name(spark, store, tmp_path):
    store.day_tables("events")
    with pytest.raises(SettingsError, match="another name"):
        Store(spark, str(tmp_path), store.name).day_tables("events")


def test_copy_rejects_empty_string_partition_value_instead_of_writing_null(store, rows):
    copies = store.copies("events")
    layout = Layout(partition_by=("note",))
    copies.build("events_all", rows(("007", 1), ("a/b", 1), (None, 1)), layout)
    with pytest.raises(JOB_FAILURES, match="empty text"):
        copies.build("events_all", rows(("", 1)), layout)
    assert to_multiset(copies.read(["events_all"])) == to_multiset(
        [("007", 1), ("a/b", 1), (None, 1)]
    )


def test_rejects_concurrent_writer(store, rows):
    first_writer = store.day_tables("events")
    second_writer = reopen_store(store).day_tables("events")
    first_writer.replace(rows(("first", 1)))
    with pytest.raises(StoreError, match="another run"):
        second_writer.replace(rows(("second", 2)))
    with pytest.raises(StoreError, match="another run"):
        second_writer.leftovers()
    assert to_multiset(reopen_store(store).day_tables("events").read()) == to_multiset(
        [("first", 1)]
    )


def test_batch_append_is_idempotent(store, rows):
    table = store.day_tables("events")
    table.append(rows(("a", 1)), Batch("stream", 0))
    assert table.read().count() == 1
    for _ in range(2):
        table.append(rows(("a", 1), ("b", 2)), Batch("stream", 1))
    table.append(rows(("c", 2)), Batch("other", 0))
    table.append(rows(), Batch("other", 1))

    assert to_multiset(table.read()) == to_multiset(
        [("a", 1), ("a", 1), ("b", 2), ("c", 2)]
    )
    assert store.leftovers() == []


@pytest.mark.parametrize("change", ["append", "replace"])
def test_multi_partition_write_is_atomic_and_moves_no_files(
    spark, rows, monkeypatch, change
):
    store = Store.scratch(spark, reader_grace=timedelta(hours=1))
    table = store.day_tables("events")
    run_sql = spark.sql
    observed_states = []
    table.replace(rows(("a", 1), ("b", 2)))
    table.append(rows(("c", 1)))
    rows_before = to_multiset(table.read())
    files_before = data_files(table.location(1))
    snapshot_df = spark.table(table.name)

    def run_sql_and_record_state(statement):
        result = run_sql(statement)
        observed_states.append(to_multiset(spark.table(table.name)))
        return result

    original_path = table.location(1)
    monkeypatch.setattr(spark, "sql", run_sql_and_record_state)
    getattr(table, change)(rows(("d", 1), ("e", 2), ("f", 3)))

    assert (
        all(state in (rows_before, observed_states[-1]) for state in observed_states)
        and observed_states[-1] == to_multiset(table.read()) != rows_before
    )
    assert (
        to_multiset(snapshot_df) == rows_before
        and data_files(original_path) == files_before
    )


def test_write_retries_after_commit_conflict(store, rows):
    table, attempts = store.day_tables("events"), []
    table.replace(rows(("a", 1), ("b", 2)))

    def append():
        attempts.append(table.partitions())
        reopen_store(store).day_tables("events").drop([1])
        table.append(rows(("c", 2)))

    table.beside_others(append)

    assert attempts == [[1, 2], [2]] and to_multiset(table.read()) == to_multiset(
        [("b", 2), ("c", 2)]
    )
    assert table.leftovers() == []


def test_next_run_recovers_append_interrupted_before_partition_registration(
    store, rows, monkeypatch
):
    table = store.day_tables("events")
    table.replace(rows(("a", 1), ("b", 2)))
    monkeypatch.setattr(table, "_register_partitions", crash)
    with pytest.raises(KeyboardInterrupt):
        table.append(rows(("c", 1), ("d", 2), ("e", 3)), Batch("stream", 0))

    reopened_table = reopen_store(store).day_tables("events")
    reopened_table.append(rows(("c", 1), ("d", 2), ("e", 3)), Batch("stream", 0))

    assert to_multiset(reopened_table.read()) == to_multiset(
        [("a", 1), ("b", 2), ("c", 1), ("d", 2), ("e", 3)]
    )


def test_random_operations_and_restarts_match_in_memory_model(store, rows):
    rng, expected = random.Random(5), {}
    store.day_tables("events").declare(rows().schema)
    for step in range(30):
        store = reopen_store(store) if rng.random() < 0.25 else store
        table, days = store.day_tables("events"), rng.sample(
            range(4), rng.randint(0, 3)
        )
        new_rows_by_day = {
            day: [(f"step {step}", day)] * rng.randint(0, 2) for day in days
        }
        action = rng.choice(["replace", "append", "append", "drop"])
        if action == "replace":
            table.replace(rows(*chain(*new_rows_by_day.values())), days)
            expected |= new_rows_by_day
        elif action == "append":
            table.append(rows(*chain(*new_rows_by_day.values())))
            expected |= {
                day: expected.get(day, []) + new_rows
                for day, new_rows in new_rows_by_day.items()
                if new_rows
            }
        else:
            table.drop(days)
            expected = {
                day: day_rows for day, day_rows in expected.items() if day not in days
            }
        table.discard_unused()

        assert table.partitions() == sorted(expected)
        assert to_multiset(table.read()) == to_multiset(chain(*expected.values()))
        assert not [
            path
            for path in table.leftovers()
            for day in expected
            if table.location(day).startswith(path)
        ]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(store, rows):
    table = store.day_tables("events")
    table.replace(rows(("a", 1)))
    table.replace(rows(("b", 2)).select("tbl_dt", lit(7).alias("extra")))
    assert to_multiset(table.read()) == to_multiset([("a", 1, None), (None, 2, 7)])
    with pytest.raises(StoreError, match="note is string"):
        table.replace(rows(("c", 3)).withColumn("note", lit(1)))
    with pytest.raises(StoreError, match="needs an integer or a date in tbl_dt"):
        table.replace(rows(("c", None)))


def test_registry_and_job_log_track_every_build(store, rows):
    copies = store.copies("events")
    copies.build_days([20251101, 20251102], rows(("a", 20251101)), Layout())
    with pytest.raises(JOB_FAILURES):
        copies.build(
            "events_all",
            inject_read_failure(rows(("b", 1)), lit(True), "note"),
            Layout(),
        )
    copies.drop(["events_20251101", "events_never_built"])

    assert to_multiset(
        store.registry().select("reflection_name", "status", "dataset_name")
    ) == to_multiset(
        [
            ("rfl_events_20251102", "CAN_ACCELERATE", "refs.core.events_20251102"),
            ("rfl_events_all", "FAILED", "refs.core.events_all"),
        ]
    )
    assert to_multiset(store.job_log.read().select("query_type", "status")) == {
        ("ACCELERATOR_CREATE", "COMPLETED"): 2,
        ("ACCELERATOR_CREATE", "FAILED"): 1,
        ("ACCELERATOR_DROP", "COMPLETED"): 1,
    }
    assert copies.read_days([20251102]).count() == 0
    assert days_on_disk(store, Layer.COPIES, "events") == [20251102]
    with pytest.raises(StoreError, match="no complete copy"):
        copies.read(["events_all"])


def test_completed_copies_are_queryable_as_sql_views(store, rows):
    copies = store.copies("events")
    days = [20251101, 20251102, 20251103]
    store.copies("events_lite").build(
        "events_lite_all", rows(("other feed", 1)), Layout()
    )
    two_days_df = rows(("a", days[0]), ("b", days[1])).withColumn("size", lit(7))
    copies.build_days(days, two_days_df, Layout(partition_by=("note",)))
    copies.rebuild(
        ["events_20251102"], rows(("rebuilt", days[1])).withColumn("size", lit(8))
    )
    assert store.catalog.read(Layer.COPIES, "rfl_events_20251103").isEmpty()
    copies.drop(["events_20251103"])

    reopened_store = reopen_store(store)
    reopened_store.all_copies()

    for catalog in (store.catalog, reopened_store.catalog):
        assert {
            name: to_multiset(catalog.read(Layer.COPIES, name))
            for name in catalog.views(Layer.COPIES)
        } == {
            "rfl_events_20251101": to_multiset([("a", days[0], 7)]),
            "rfl_events_20251102": to_multiset([("rebuilt", days[1], 8)]),
            "rfl_events_lite_all": to_multiset([("other feed", 1)]),
        }


def test_store_supports_special_characters_in_root_path(spark, tmp_path, rows):
    store = Store(spark, str(tmp_path / "it's 100% odd"), "awkward", timedelta())
    table = store.day_tables("events")
    table.replace(rows(("a", 1)))
    table.replace(rows(("b", 1)))
    table.append(rows(("c", 1)))
    assert to_multiset(table.read()) == to_multiset([("b", 1), ("c", 1)])
    assert local(table.location(1)).is_relative_to(tmp_path / "it's 100% odd")


def test_rejects_path_traversal_in_table_name(store):
    with pytest.raises(SettingsError):
        store.day_tables("../elsewhere")


def test_shared_work_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_work_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/w/"}
            )
        )
        == "hdfs:/w"
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_work_dir(SimpleNamespace(sparkContext=context, conf={}))
