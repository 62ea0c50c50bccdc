import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daylake.errors import MissingSourceError, SettingsError
from daylake.operators.inline import inline_table
from daylake.sources.feeds import database_sources, folder_sources
from daylake.sources.folders import Registration, publish_folder, register_folder
from daylake.sources.text import TextFormat
from daylake.store import Layer
from tests.support import (
    to_multiset,
    data_files,
    events_feed,
    events_source,
    session_settings,
)


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "it's 100% odd" / "2026-01"
    path.mkdir(parents=True)
    return path


def test_republishing_folder_picks_up_new_files(spark, store, folder):
    spark.range(2).write.mode("append").parquet(str(folder))
    view = publish_folder(store, str(folder))
    assert (view, store.presentation(view).count()) == ("vw_2026_01", 2)

    spark.range(3).write.mode("append").parquet(str(folder))

    assert register_folder(store, str(folder)) == Registration.REFRESHED
    assert store.presentation(publish_folder(store, str(folder))).count() == 5
    assert data_files(store.root) == {}


def test_republishing_folder_merges_new_columns_into_schema(spark, store, folder):
    spark.range(1).write.mode("append").parquet(str(folder))
    publish_folder(store, str(folder))
    spark.range(1, 2).selectExpr("id", "'new' AS note").write.mode("append").parquet(
        str(folder)
    )
    assert to_multiset(
        store.presentation(publish_folder(store, str(folder)))
    ) == to_multiset([(0, None), (1, "new")])


def test_refresh_reads_only_new_footers_unless_a_backdated_file_arrives(
    spark, store, folder
):
    def write_file(column, mtime):
        pq.write_table(pa.table({column: [1]}), folder / f"{column}.parquet")
        os.utime(folder / f"{column}.parquet", (mtime, mtime))

    write_file("a", 2000)
    publish_folder(store, str(folder))
    write_file("b", 1000)
    assert store.presentation(publish_folder(store, str(folder))).columns == ["a", "b"]

    (folder / "b.parquet").write_text("made unreadable for the test")
    os.utime(folder / "b.parquet", (1000, 1000))
    write_file("c", 3000)
    assert store.presentation(publish_folder(store, str(folder))).columns == [
        "a",
        "b",
        "c",
    ]


def test_registration_requires_confirmation(spark, store, folder):
    spark.range(2).write.mode("append").parquet(str(folder))
    assert (
        register_folder(store, str(folder), confirm=False) == Registration.UNCONFIRMED
    )
    assert store.catalog.tables(Layer.SOURCE) == []
    assert register_folder(store, str(folder)) == Registration.REGISTERED
    assert (store.catalog.tables(Layer.SOURCE), store.catalog.views(Layer.PRESENT)) == (
        ["2026_01"],
        [],
    )


def test_missing_folder_or_unknown_format_creates_nothing(store, folder):
    with pytest.raises(MissingSourceError):
        publish_folder(store, str(folder / "absent"))
    with pytest.raises(SettingsError, match="'json'"):
        publish_folder(store, str(folder), "json")
    with pytest.raises(MissingSourceError, match="no line"):
        publish_folder(store, str(folder), "csv")
    assert store.catalog.tables(Layer.SOURCE) == [] and list(folder.iterdir()) == []


def test_rejects_duplicate_folder_name(spark, store, tmp_path):
    for parent in "ab":
        spark.range(1).write.parquet(str(tmp_path / parent / "trips"))
    publish_folder(store, str(tmp_path / "a" / "trips"))
    with pytest.raises(SettingsError, match="already stands for"):
        publish_folder(store, str(tmp_path / "b" / "trips"))


def test_text_files_with_headers(store, folder):
    # The rows with mismatched field counts are synthetic test data.
    (folder / "a.csv").write_text(
        '# note\n\n zone , remark \n007,"a,""b"""\nNULL\n x ,back\\,surplus\n"",a#b'
    )
    (folder / "b.csv").write_text("zone,remark\n")
    (folder / "c.csv").write_text("")

    df = store.presentation(publish_folder(store, str(folder), "CSV"))

    assert df.dtypes == [("zone", "string"), ("remark", "string")]
    assert to_multiset(df) == to_multiset(
        [("007", 'a,"b"'), ("NULL", None), (" x ", "back\\"), (None, "a#b")]
    )


def test_file_split_across_tasks_preserves_whitespace_lines_and_repeated_headers(
    spark, store, folder
):
    (folder / "large.csv").write_text(
        "# note\nzone,remark\n" + "1,a\n  \n\n\t\r\n# note\nzone,remark\n" * 100
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "301"}):
        df = store.presentation(publish_folder(store, str(folder), "csv"))
        assert (
            df.filter("zone = '1'")
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 8
        )
        assert to_multiset(df) == dict.fromkeys(
            [("1", "a"), ("  ", None), ("\t\r", None), ("zone", "remark")], 100
        )


def test_headerless_schema_uses_most_common_field_count(store, folder):
    (folder / "a.txt").write_text('short\n1|"a|b"|c,d\n2||\n3|4|5|6\n')
    df = store.presentation(
        publish_folder(store, str(folder), "text", TextFormat("|", header=False))
    )
    assert df.columns == ["c0", "c1", "c2"]
    assert to_multiset(df) == to_multiset(
        [("short", None, None), ("1", "a|b", "c,d"), ("2", None, None), ("3", "4", "5")]
    )


def test_registers_partitions_only_for_requested_days_and_source_folders(
    spark, store, folder
):
    rows = [
        (1, day, service)
        for day in (20251101, 20251102)
        for service in ("SMS", "sms", "a/b", "USSD", None)
    ]
    df = inline_table(spark, rows, "id int, tbl_dt int, service string")
    df.write.partitionBy("tbl_dt", "service").parquet(str(folder / "events.parquet"))
    paths_before = sorted(folder.rglob("*"))
    feed = events_feed(source_folders=("SMS", "a/b", "VOICE"))
    source = folder_sources(store, str(folder))(feed)

    source.reveal([20251101, 20251103])

    assert to_multiset(spark.table(source.table)) == to_multiset(
        [(1, 20251101, "SMS"), (1, 20251101, "a/b")]
    )
    assert to_multiset(source.read().select("service")) == {("SMS",): 2, ("a/b",): 2}
    assert sorted(folder.rglob("*")) == paths_before


def test_reads_sources_from_database_tables(spark, store):
    events_source(store, [(1, "a", 20251101)]).reveal()
    source = database_sources(spark, store.catalog.database(Layer.SOURCE))(
        events_feed()
    )
    assert source.filed_by_day and source.read().count() == 1
    with pytest.raises(MissingSourceError):
        database_sources(spark, store.catalog.database(Layer.PRESENT))(events_feed())
