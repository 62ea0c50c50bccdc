"""Verify that approximate results match exact results within their error bounds."""

import math
from collections import defaultdict

import pytest

from daylake.days import age
from daylake.feeds import DATA_USAGE, FEED_TABLES
from daylake.monitoring.arrival import (
    approx_arrival_delay_quantiles,
    estimate_delay_quantiles,
)
from daylake.monitoring.volume import approx_heavy_subscribers, find_hot_keys
from daylake.reports.subscribers import (
    estimate_active_subscribers,
    approx_active_subscribers,
    daily_sketches,
)
from tests.support import connect_duckdb


def test_active_subscribers_are_within_five_percent(spark, any_dir):
    subscribers_by_day = defaultdict(set)
    for table in FEED_TABLES:
        for day, key in (
            connect_duckdb(any_dir)
            .execute(f"SELECT tbl_dt, msisdn_key FROM {table}")
            .fetchall()
        ):
            if key is not None:
                subscribers_by_day[day].add(key)

    estimates = approx_active_subscribers(spark, any_dir).collect()

    assert sorted(row.tbl_dt for row in estimates) == sorted(subscribers_by_day)
    for row in estimates:
        for window_days in (1, 7, 30):
            exact_count = len(
                set().union(
                    *(
                        keys
                        for day, keys in subscribers_by_day.items()
                        if 0 <= age(day, row.tbl_dt) < window_days
                    )
                )
            )
            assert row[f"active_{window_days}d"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_sketch_size_is_bounded_for_a_million_subscribers(spark):
    df = spark.range(2_000_000).selectExpr(
        "id AS msisdn_key", "int(20251101 + id % 2) AS tbl_dt"
    )
    sketches_df = daily_sketches({"feed": df})
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())
    last_day_row = (
        estimate_active_subscribers(sketches_df).filter("tbl_dt = 20251102").first()
    )
    assert (last_day_row.active_1d, last_day_row.active_7d) == pytest.approx(
        (1_000_000, 2_000_000), rel=0.03
    )


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    delays = {}
    for table in set(FEED_TABLES) - {DATA_USAGE}:
        delay_expr = "(epoch_us(processed_timestamp) - epoch_us(original_timestamp_enrich)) / 1e6"
        query = f"SELECT tbl_dt, list_sort(list({delay_expr})) FROM {table} WHERE {delay_expr} IS NOT NULL GROUP BY 1"
        delays |= {
            (table, day): values
            for day, values in connect_duckdb(any_dir).execute(query).fetchall()
        }

    estimates = approx_arrival_delay_quantiles(spark, any_dir).collect()

    assert sorted(row[:2] for row in estimates) == sorted(delays)
    for row in estimates:
        sorted_delays = delays[row[:2]]
        row_count = row.timed_rows
        assert row_count == len(sorted_delays)
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            min_rank = math.floor((quantile - 0.005) * row_count)
            max_rank = math.ceil((quantile + 0.005) * row_count)
            assert (
                sorted_delays[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_delays[max_rank - 1]
            )


def test_delay_quantiles_stay_accurate_across_many_partitions(spark):
    start_expr = "TIMESTAMP_NTZ '2025-11-01'"
    df = spark.range(0, 1_000_000, 1, 40).selectExpr(
        "20251101 AS tbl_dt",
        f"{start_expr} AS original_timestamp_enrich",
        f"{start_expr} + make_dt_interval(0, 0, 0, id * 7919 % 1000000) AS processed_timestamp",
    )
    assert estimate_delay_quantiles({"feed": df}).first()[3:] == pytest.approx(
        (500_000, 950_000, 990_000), abs=5_000
    )


def test_heavy_subscribers_include_all_above_one_percent_and_none_below_half_a_percent(
    spark, any_dir
):
    estimates = approx_heavy_subscribers(spark, any_dir).collect()
    for table in FEED_TABLES:
        query = f"SELECT msisdn_key, count(*) FROM {table} WHERE msisdn_key IS NOT NULL GROUP BY 1"
        exact_counts = dict(connect_duckdb(any_dir).execute(query).fetchall())
        keyed_row_count, heavy_hitters = sum(exact_counts.values()), {
            row.msisdn_key: row for row in estimates if row.source_table == table
        }
        assert {
            key for key, count in exact_counts.items() if count >= keyed_row_count / 100
        } <= heavy_hitters.keys()
        for key, row in heavy_hitters.items():
            assert (
                row.keyed_rows == keyed_row_count
                and exact_counts[key] >= keyed_row_count / 200
            )
            assert abs(row.estimated_rows - exact_counts[key]) <= keyed_row_count / 200


def test_hot_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS msisdn_key"
    (hot_key_row,) = find_hot_keys(
        {"feed": spark.range(0, 2_000_000, 1, 20).selectExpr(key_expr)}
    ).collect()
    assert hot_key_row.msisdn_key == -1 and hot_key_row.estimated_rows == pytest.approx(
        20_000, abs=2_000
    )
