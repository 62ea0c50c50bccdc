"""End-to-end CLI tests. Each invocation reopens the store with an empty catalog."""

import shutil
import uuid
from pathlib import Path

import pytest

from daylake.cli import main
from tests.support import to_multiset, connect_duckdb, local

EXAMPLES = Path(__file__).parent.parent / "examples"


@pytest.fixture
def run(spark, sample_dir, tmp_path, monkeypatch):
    """Provide a CLI runner that expands STORE, CONFIG and SOURCE to common options and returns the command's output."""
    monkeypatch.setattr("daylake.cli.get_spark", lambda master: spark)

    def run_command(line, exit_code=0):
        name = f"cli_{uuid.uuid4().hex}"
        common_options = {
            "STORE": ["--store", str(tmp_path / "store"), "--store-name", name],
            "CONFIG": ["--config", str(EXAMPLES / "feeds.json")],
            "SOURCE": ["--source-dir", sample_dir],
        }
        arguments = [
            argument
            for token in line.split()
            for argument in common_options.get(token, [token])
        ]
        assert main([*arguments, "--output", str(tmp_path / name)]) == exit_code
        return (
            spark.read.parquet(str(tmp_path / name))
            if (tmp_path / name).exists()
            else None
        )

    return run_command


def test_store_lifecycle_end_to_end(run, tmp_path, capsys):
    run("daily STORE CONFIG SOURCE --at 2025-11-28T09:00")
    plan_df = run(
        "daily STORE CONFIG SOURCE --at 2025-11-29T09:00 --feeds dpi_cdr --plan"
    )
    assert to_multiset(plan_df.drop("feed")) == to_multiset(
        [
            ("write_tables", 20251128),
            ("write_copies", 20251128),
            ("drop_copies", 20251125),
            ("drop_copies", 20251126),
        ]
    )

    mismatches_df = run("reconcile dpi_cdr STORE CONFIG SOURCE").filter("NOT matches")
    repaired_df = run("repair dpi_cdr STORE CONFIG SOURCE --since 2025-11-25").filter(
        "action = 'created'"
    )
    assert to_multiset(repaired_df.select("tbl_dt", "rows_after")) == to_multiset(
        mismatches_df.select("tbl_dt", "missing_rows")
    )
    assert (
        run("compact dpi_cdr STORE CONFIG --rows-per-file 100")
        .filter("largest_file_rows <= 100")
        .count()
        == 8
    )
    run("erase STORE CONFIG SOURCE", exit_code=1)
    assert (
        run("expire dpi_cdr STORE CONFIG --as-of 20251215 --all-older")
        .filter("NOT dropped")
        .count()
        == 2
    )
    run("publish dpi_cdr STORE CONFIG")
    run("history dpi_cdr STORE CONFIG SOURCE")

    run("leftovers STORE")
    assert capsys.readouterr().out == ""
    run("leftovers STORE --all")
    orphaned_paths = capsys.readouterr().out.splitlines()
    assert orphaned_paths and all(
        path.startswith(f"file:{tmp_path}/store/") for path in orphaned_paths
    )

    run(f"export STORE CONFIG --to {tmp_path}/metadata")
    day_tables_df = run(f"report list_day_tables --data {tmp_path}/metadata").filter(
        "table_schema LIKE '%dpi_cdr_days'"
    )
    assert sorted(row.table_name for row in day_tables_df.collect()) == [
        "dpi_cdr_20251201",
        "dpi_cdr_20251202",
    ]
    assert to_multiset(
        run(f"report copy_status_lookup --data {tmp_path}/metadata").select("state")
    ).keys() == {("ready",)}
    assert (
        run(f"report latest_build_job --data {tmp_path}/metadata")
        .filter("job_id IS NULL")
        .isEmpty()
    )


def test_erase_succeeds_after_orphaned_files_are_deleted(run, tmp_path, capsys):
    run("repair dpi_cdr STORE CONFIG SOURCE --since 2025-11-01")
    run("erase STORE CONFIG SOURCE", exit_code=1)
    run("leftovers STORE --all")
    for orphaned_dir in map(local, capsys.readouterr().out.splitlines()):
        assert orphaned_dir.is_relative_to(tmp_path)
        shutil.rmtree(orphaned_dir)
    assert (
        run("erase STORE CONFIG SOURCE")
        .filter("rows_erased > 0 OR rows_before != rows_after")
        .isEmpty()
    )


def test_load_commands_end_to_end(run, spark, sample_dir, tmp_path):
    assert (
        run(f"append STORE CONFIG SOURCE --blocks {EXAMPLES}/date_blocks.json").count()
        == 7 + 8
    )
    assert (
        run(f"split {sample_dir}/yellow_tripdata.parquet STORE --month 202601").count()
        == 31
    )
    config_option = f"--config {sample_dir}/feed_config.parquet"
    assert (
        run(
            f"materialize STORE {config_option} SOURCE --month 202511 --metadata {sample_dir}"
        ).count()
        == 9 * 30
    )
    run(f"merge msc_cdrs STORE CONFIG --batch {sample_dir}/msc_daas.parquet")

    spark.read.parquet(f"{sample_dir}/dpi_cdr.parquet").repartition(2).write.parquet(
        f"{tmp_path}/landing"
    )
    assert run(f"files {tmp_path}/landing").count() == 2
    run(
        f"stream dpi_cdr STORE CONFIG SOURCE --landing {tmp_path}/landing --files-per-batch 1"
    )
    assert to_multiset(
        run("reconcile dpi_cdr STORE CONFIG SOURCE").select("matches")
    ).keys() == {(True,)}
    assert [(run(f"folder {tmp_path}/landing STORE").count(),)] == (
        connect_duckdb(sample_dir).execute("SELECT count(*) FROM dpi_cdr").fetchall()
    )


def test_cleaning_commands_write_only_requested_days(run):
    assert {
        row.tbl_dt
        for row in run("validate cis_cdr STORE CONFIG SOURCE --days 20251110").collect()
    } == {20251110}
    run("deliveries msc_cdrs STORE CONFIG SOURCE --days 20251110,20251111")
    run("copy msc_cdrs STORE CONFIG SOURCE")
    assert to_multiset(
        run("stored msc_cdrs STORE CONFIG").drop("row_count")
    ) == to_multiset([("table", 20251110), ("table", 20251111)])


def test_streaming_commands_end_to_end(run, spark, sample_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    for table in ("msc_daas", "cs6_ccn_cdr", "cs6_sdp_cdr", "yellow_tripdata"):
        (landing_dir / table).mkdir(parents=True)
        shutil.copyfile(
            f"{sample_dir}/{table}.parquet", landing_dir / table / "first.parquet"
        )
    (landing_dir / "text").mkdir()
    (landing_dir / "text" / "a.csv").write_text(
        "time,zone,amount\n2026-01-05 10:00:00,Z1,2\n"
    )
    common_options = f"STORE --config {sample_dir}/feed_config.parquet SOURCE --landing {landing_dir}"

    def sum_column(df, column):
        return df.groupBy().sum(column).first()[0]

    def count_source_rows(table, column="*"):
        return (
            connect_duckdb(sample_dir)
            .execute(f"SELECT count({column}) FROM {table}")
            .fetchone()[0]
        )

    run(f"stream-messages msc_cdrs {common_options}/msc_daas")
    assert list((tmp_path / "store" / "days" / "msc_cdrs_messages").rglob("*.parquet"))
    hourly_charges_df = run(f"stream-charges cs6_ccn_cdr {common_options}/cs6_ccn_cdr")
    assert sum_column(hourly_charges_df, "events") == count_source_rows(
        "cs6_ccn_cdr", "original_timestamp_enrich"
    )
    assert not run(
        f"stream-balances cs6_sdp_cdr {common_options}/cs6_sdp_cdr"
    ).isEmpty()
    stale_days_df = run(
        f"stream-stale-days STORE --landing {landing_dir} --tables msc_daas,cs6_sdp_cdr"
    )
    assert sum_column(stale_days_df, "row_count") == count_source_rows(
        "msc_daas"
    ) + count_source_rows("cs6_sdp_cdr")
    trips_dir = landing_dir / "yellow_tripdata"
    destinations_df = run(
        f"stream-trips STORE --landing {trips_dir} --like {trips_dir} --month 202601"
    )
    assert sum_column(destinations_df, "row_count") == count_source_rows(
        "yellow_tripdata"
    )
    assert to_multiset(
        run(f"stream-trip-text STORE --landing {landing_dir}/text")
    ) == to_multiset([("text/a.csv", 1, 0, 2)])


def test_summarize_adds_days_incrementally(run, sample_dir):
    run(f"summarize STORE --data {sample_dir} --days 20251110")
    summaries = (
        run(f"summarize STORE --data {sample_dir} --days 20251111")
        .orderBy("tbl_dt")
        .collect()
    )
    assert [row.tbl_dt for row in summaries] == [20251110, 20251111] and summaries[
        1
    ].active_7d > summaries[1].active_1d


def test_report_accepts_parameters(run, sample_dir):
    page_df = run(f"report result_page offset=3 limit=2 --data {sample_dir}")
    assert sorted(row.position for row in page_df.collect()) == [4, 5]


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("daily STORE CONFIG SOURCE --feeds roaming", "unknown feed"),
        ("daily STORE CONFIG SOURCE --days 20251131", "not a real day"),
        ("folder /no/such/folder STORE", "doesn't exist"),
        ("report unbilled_calls --data /no/such/folder", "doesn't exist"),
        ("publish dpi_cdr STORE CONFIG", "no day table"),
        ("report result_page page=2 --data anywhere", "has no setting 'page'"),
    ],
)
def test_invalid_command_logs_error_and_exits_nonzero(run, caplog, line, message):
    run(line, exit_code=1)
    assert message in caplog.text
