"""Report tests that compare output on small synthetic inputs with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from daylake.catalog.objects import compute_freshness, find_parquet_files
from daylake.catalog.registry import get_materialization_usage
from daylake.monitoring.arrival import (
    audit_files,
    compute_partition_offsets,
    compute_load_coverage,
)
from daylake.monitoring.columns import profile_columns
from daylake.operators.inline import inline_table
from daylake.reports.bonus import bonus_ledger
from daylake.reports.products import summarize_request_outcomes
from daylake.reports.revenue import revenue_by_service, shortcode_summary
from daylake.reports.trips import trips_by_zone
from daylake.reports.usage import usage_rollup
from tests.support import to_multiset

ONE, TWO = 20251101, 20251102
EARLY = datetime(2025, 11, 1, 9)
LATE = datetime(2025, 11, 1, 21)


@pytest.fixture
def table(spark):
    return lambda schema, *rows: inline_table(spark, rows, schema)


def test_trips_by_zone_counts_refunds_and_sums_only_valid_amounts(table):
    midnight = datetime(2026, 1, 31)
    trips_df = table(
        "tpep_pickup_datetime timestamp_ntz, pickup_zone string, passenger_count int, "
        "total_amount double, trip_distance double",
        (midnight, "A", 2, 10.0, 1.0),
        (midnight.replace(hour=23), "A", None, -4.0, 4.0),
        (midnight, "A", 1, float("nan"), 0.0),
        (midnight, None, None, None, None),
        (datetime(2026, 2, 1), "A", 1, 9.0, 9.0),
    )
    assert to_multiset(trips_by_zone(trips_df, 202601)) == to_multiset(
        [(midnight, "A", 3, 3, 10.0, 1, 2.5), (midnight, None, 1, 0, 0.0, 0, None)]
    )


def test_cumulative_net_revenue_resets_each_month(table):
    charges_df = table(
        "tbl_dt int, servicetypeenrich string, msisdn_key bigint, totalcharge_money decimal(18,2)",
        (20251031, "SMS", 1, 100),
        (ONE, "sms", 1, 5),
        (ONE, "SMS", 1, 2),
        (ONE, "SMS", 2, -3),
        (TWO, "SMS", None, 1),
        (TWO, None, 3, None),
    )
    assert to_multiset(revenue_by_service(charges_df)) == to_multiset(
        [
            (20251031, "SMS", 1, 100, 0, 1, 100),
            (ONE, "SMS", 3, 7, 3, 1, 4),
            (TWO, "SMS", 1, 1, 0, 0, 5),
            (TWO, "UNKNOWN", 1, 0, 0, 0, 0),
        ]
    )


def test_shortcode_summary_classifies_codes_over_five_characters_as_long(table):
    charges_df = table(
        "servicetypeenrich string, otherpartymsisdn string, totalcharge_money decimal(18,2)",
        ("VAS", "12345", 2),
        ("VAS", "12345", 3),
        ("VAS", "123456", 7),
        ("VAS", None, None),
        ("SMS", "12345", 50),
    ).selectExpr(
        "*",
        f"{TWO} AS tbl_dt",
        "1L AS msisdn_key",
        *(
            f"'x' AS {name}"
            for name in (
                "serviceclassid",
                "vas_productname",
                "vas_originating_services",
            )
        ),
        "'GAMES' AS vas_category_enrich",
    )
    summary_df = shortcode_summary(charges_df, date(2026, 1, 1))
    columns = (
        "shortcode",
        "event_count",
        "event_amount",
        "long_short_code_amt",
        "normal_short_code_amt",
    )
    assert to_multiset(summary_df.select(*columns)) == to_multiset(
        [("12345", 2, 5, 0, 5), ("123456", 1, 7, 7, 0), (None, 1, 0, 0, 0)]
    )
    assert to_multiset(summary_df.select(summary_df.columns[:5])) == {
        (date(2025, 11, 2), 7, 202511, "VAS", "GAMES"): 3
    }


def test_request_outcomes_use_latest_status_per_request(table):
    events_df = table(
        "msg_unique_id_enrich bigint, processed_timestamp timestamp_ntz, status string, "
        "product_id string, channel_name string, failure_reason string",
        (1, EARLY, "PENDING", "p", "SMS", None),
        (1, LATE, " success", "p", "sms ", None),
        (2, EARLY, "FAILURE", "p", "SMS", "timeout"),
        (3, EARLY, "FAILURE", "p", "SMS", "balance"),
        (4, EARLY, "FAILURE", "p", "SMS", None),
        (5, EARLY, "PENDING", "p", "APP", "ignored"),
        (None, EARLY, "SUCCESS", "p", "APP", None),
    )
    assert to_multiset(summarize_request_outcomes(events_df)) == to_multiset(
        [("p", "SMS", 4, 1, 3, 0.25, "balance"), ("p", "APP", 1, 0, 0, None, None)]
    )


def test_usage_rollup_counts_distinct_subscribers(table):
    usage_df = table(
        "tbl_dt int, network_type_enrich string, data_type_enrich string, msisdn_key bigint, "
        "trafficdown bigint, trafficup bigint",
        (ONE, "4g", "VIDEO", 1, 10, 1),
        (ONE, "4G", " ", 1, -1, 2),
        (ONE, "4G", None, None, 5, None),
        (TWO, "5G", "VIDEO", 1, 100, 4),
    )
    assert to_multiset(usage_rollup(usage_df)) == to_multiset(
        [
            (3, ONE, "4G", "VIDEO", 1, 1, 10, 1),
            (3, ONE, "4G", "UNKNOWN", 2, 1, 5, 2),
            (3, TWO, "5G", "VIDEO", 1, 1, 100, 4),
            (2, ONE, "4G", None, 3, 1, 15, 3),
            (2, TWO, "5G", None, 1, 1, 100, 4),
            (1, ONE, None, None, 3, 1, 15, 3),
            (1, TWO, None, None, 1, 1, 100, 4),
            (0, None, None, None, 4, 1, 115, 7),
        ]
    )


def test_usage_rollup_keeps_duplicates_and_rows_with_null_subscriber_or_date(table):
    usage_df = table(
        "tbl_dt int, network_type_enrich string, data_type_enrich string, msisdn_key bigint, "
        "trafficdown bigint, trafficup bigint",
        (None, None, "", 1, 7, None),
        (ONE, "3G", "CHAT", 1, 10, 1),
        (ONE, "3G", "CHAT", 1, 10, 1),
        (ONE, "4G", "CHAT", 1, 100, 4),
        (ONE, "4G", "CHAT", 2, 200, 8),
        (TWO, "4G", "CHAT", None, None, -1),
    )
    assert to_multiset(usage_rollup(usage_df)) == to_multiset(
        [
            (3, None, "UNKNOWN", "UNKNOWN", 1, 1, 7, 0),
            (3, ONE, "3G", "CHAT", 2, 1, 20, 2),
            (3, ONE, "4G", "CHAT", 2, 2, 300, 12),
            (3, TWO, "4G", "CHAT", 1, 0, 0, 0),
            (2, None, "UNKNOWN", None, 1, 1, 7, 0),
            (2, ONE, "3G", None, 2, 1, 20, 2),
            (2, ONE, "4G", None, 2, 2, 300, 12),
            (2, TWO, "4G", None, 1, 0, 0, 0),
            (1, None, None, None, 1, 1, 7, 0),
            (1, ONE, None, None, 4, 2, 320, 14),
            (1, TWO, None, None, 1, 0, 0, 0),
            (0, None, None, None, 6, 2, 327, 14),
        ]
    )
    assert usage_rollup(usage_df.limit(0)).isEmpty()


def test_profile_columns_distinguishes_blanks_from_nulls(table):
    df = table(
        "a string, b int, c string",
        ("né!", 1, None),
        ("", 1, None),
        (" ", None, None),
        (" ", 2, None),
    )
    assert to_multiset(profile_columns(df)) == to_multiset(
        [("a", 1, 0, 3, 3, 3), ("b", 2, 1, 2, None, None), ("c", 3, 4, 0, 0, None)]
    )


def test_audit_files_detects_missing_and_duplicate_lines(table):
    rows = [
        (7, 1, ONE),
        (7, 4, ONE),
        (7, 4, TWO),
        (7, 0, ONE),
        (8, None, TWO),
        (None, 1, ONE),
    ]
    audit_df = audit_files(
        {"feed": table("file_id bigint, line_number bigint, tbl_dt int", *rows)}
    )
    assert to_multiset(audit_df) == to_multiset(
        [("feed", 7, 4, 1, 4, 2, 1, ONE, TWO), ("feed", 8, 1, 1, 0, 0, 0, TWO, TWO)]
    )


def test_load_coverage_uses_8am_cutoff(table):
    arrival_times = [
        None,
        *(
            datetime(2025, 11, day, *time)
            for day in (2, 4)
            for time in ((7, 59, 59), (8,))
        ),
    ]
    df = table(
        "tbl_dt int, processed_timestamp timestamp_ntz",
        *((ONE, arrival_time) for arrival_time in arrival_times),
    )
    assert to_multiset(compute_load_coverage({"feed": df})) == to_multiset(
        [("feed", ONE, 5, 1, 2, 1, 1)]
    )


def test_partition_offsets_span_months_and_group_invalid_dates_separately(table):
    df = table(
        "tbl_dt int, date_key int",
        (ONE, ONE),
        (TWO, TWO),
        (ONE, TWO),
        (ONE, 20251030),
        (ONE, 20251131),
    )
    assert to_multiset(
        compute_partition_offsets({"feed": df}).drop("source_table")
    ) == to_multiset([(-1, 1, 0.25), (0, 2, 0.75), (2, 1, 1.0), (None, 1, None)])


def test_materialization_usage_counts_only_reads_matching_full_dataset_path(table):
    registry_df = table(
        "reflection_id string, dataset_name string, size_bytes bigint",
        *((n, f"s.{n}", 1) for n in "abc"),
    )
    catalog_df = table("table_schema string, table_name string", ("s", "a"), ("s", "b"))
    jobs_df = table(
        "queried_datasets string, query_type string, submitted_ts timestamp_ntz",
        ("[s.a, s.a, s.c]", "REST", EARLY),
        ("[s.bb, s.a]", "JDBC", LATE),
        ("[s.b]", "ACCELERATOR_CREATE", LATE),
    )
    assert to_multiset(
        get_materialization_usage(registry_df, catalog_df, jobs_df).drop(
            "dataset_name", "size_bytes"
        )
    ) == to_multiset(
        [("a", 2, LATE, "used"), ("b", 0, None, "unused"), ("c", 1, EARLY, "orphan")]
    )


def test_lists_only_parquet_files_in_landing_zone(table):
    file_names = ["a.parquet", "b.parquet", "c.PARQUET", "a.parquet.crc"]
    catalog_rows = [
        ("store.core.x", "d.parquet"),
        *(("store.landing.x", name) for name in file_names),
    ]
    files_df = find_parquet_files(
        table("table_schema string, table_name string", *catalog_rows)
    )
    assert to_multiset(files_df) == to_multiset(
        ("store.landing.x", name, 2) for name in file_names[:2]
    )


def test_freshness_reports_active_feed_without_daily_tables_as_due(table):
    catalog_rows = [
        ("store.core.old", "a_20251125"),
        ("store.core.new", "b_20251201"),
        ("store.core.new", "b_20251232"),
    ]
    catalog_df = table(
        "table_schema string, table_name string", *catalog_rows
    ).selectExpr("*", "'TABLE' AS table_type")
    config_df = table(
        "s3_folder_name string, is_active string, elt_type string",
        ("store.core.new", "true", None),
        ("store.core.never", " Y", None),
        ("store.core.off", "false", None),
        ("store.core.monthly", "true", "reflection"),
    )
    assert to_multiset(
        compute_freshness(catalog_df, config_df, 20251202)
    ) == to_multiset(
        [
            ("store.core.old", 20251125, 7, 3, 4),
            ("store.core.new", 20251201, 1, 2, 0),
            ("store.core.never", None, None, 3, None),
        ]
    )


def test_bonus_ledger_preserves_positions_when_elements_are_malformed(table):
    charges_df = table(
        "da_enrich_ids string, da_enrich_before string, da_enrich_change string, da_enrich_after string",
        (" 07 ||", "1,5| -2.5", "3.123|4", None),
        ("", None, "", None),
    ).selectExpr(
        "*",
        "1 AS tbl_dt",
        "2 AS msisdn_key",
        "3 AS original_timestamp_enrich",
        "4 AS servicetypeenrich",
    )
    assert [row[4:] for row in bonus_ledger(charges_df).collect()] == [
        (1, "07", None, None, None),
        (2, None, Decimal("-2.5"), 4, None),
        (3, None, None, None, None),
    ]
