"""Tests for the reports on small datasets, including non-default settings."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

from daylake.catalog.export import FEEDS_SCHEMA, OBJECTS_SCHEMA
from daylake.catalog.jobs import summarize_job_history, get_latest_builds
from daylake.catalog.lineage import find_affected_views, compute_rebuild_levels
from daylake.days import span, to_date
from daylake.monitoring.volume import detect_volume_anomalies
from daylake.operators.inline import inline_table
from daylake.reports.calls import reassemble_calls
from daylake.reports.products import count_daily_product_subscribers
from daylake.reports.usage import top_users_by_bytes
from tests.support import to_multiset

NOON = datetime(2025, 11, 1, 12)


def test_counts_subscribers_over_period_spanning_multiple_bitmasks(spark):
    rng = random.Random(1)
    first_day = 20250101
    last_day = 20250720
    starts = [
        datetime(2024, 12, 1) + timedelta(hours=12 * rng.randrange(480))
        for _ in range(80)
    ]
    durations = [
        timedelta(hours=12 * rng.choice([-1, 0, 1, 2, 14, 130])) for _ in starts
    ]
    subscriptions = [
        (rng.randrange(25), start, start + duration)
        for start, duration in zip(starts, durations, strict=True)
    ]

    def get_subscribers(day):
        midnight = datetime.combine(day, datetime.min.time())
        return {
            key
            for key, start, end in subscriptions
            if start < midnight + timedelta(1) and end > max(start, midnight)
        }

    days = [
        day for day in map(to_date, span(first_day, last_day)) if get_subscribers(day)
    ]
    events_df = inline_table(
        spark,
        subscriptions,
        "msisdn_key bigint, activation_time timestamp_ntz, expiry_time timestamp_ntz",
    )
    assert to_multiset(
        count_daily_product_subscribers(
            events_df.selectExpr("*", "'P' AS product_id", "'success' AS status"),
            first_day,
            last_day,
        )
    ) == to_multiset(
        (
            day,
            "P",
            len(get_subscribers(day)),
            len(get_subscribers(day) - get_subscribers(day - timedelta(1))),
        )
        for day in days
    )


def test_null_subscriber_traffic_counts_toward_daily_total_but_is_not_ranked(spark):
    rows = [
        (None, 70, None, 1),
        (2, 10, -1, 1),
        (1, 4, 6, 1),
        (3, 10, None, 1),
        (5, None, -1, 2),
    ]
    usage_df = inline_table(
        spark,
        rows,
        "msisdn_key bigint, trafficdown bigint, trafficup bigint, tbl_dt int",
    )
    assert to_multiset(top_users_by_bytes(usage_df, count=2)) == to_multiset(
        [(1, 1, 1, 10, 0.1), (1, 2, 2, 10, 0.1), (2, 1, 5, 0, None)]
    )


def test_reassemble_calls_sums_corrected_partial_records_and_counts_missing_ones(spark):
    partial_records = [
        (1, None, 1800, NOON),
        (3, NOON, 999, None),
        (3, NOON + timedelta(1), 40, None),
        (1, None, 1800, NOON),
    ]
    schema = "partial_record int, processed_timestamp timestamp_ntz, duration int, event_timestamp_enrich timestamp_ntz"
    records_df = inline_table(spark, partial_records, schema).selectExpr(
        "*",
        "'MOC' AS record_type",
        "'msc' AS msc_address",
        "7 AS call_reference_number",
    )
    assert to_multiset(reassemble_calls(records_df)) == to_multiset(
        [("msc", 7, NOON, 1840, 2, 1)]
    )


def test_no_alert_at_exactly_half_or_twice_the_baseline(spark):
    volumes = dict(
        zip(span(20251101, 20251112), [10] * 7 + [5, 20, 4, 21, 0], strict=True)
    )
    feed_df = inline_table(
        spark, [(day,) for day in Counter(volumes).elements()], "tbl_dt int"
    )
    alerts = (
        detect_volume_anomalies({"feed": feed_df}, 20251101, 20251112)
        .orderBy("tbl_dt")
        .collect()
    )
    assert [row.alert for row in alerts] == ["ok"] * 9 + ["low", "high", "empty"]
    assert [row.baseline for row in alerts] == [None] * 7 + [10] * 5


def test_median_excludes_jobs_without_a_duration(spark):
    end_times = [
        None,
        *(NOON + timedelta(seconds=seconds) for seconds in (-0.5, 1, 1.9, 4, 61)),
    ]
    schema = "submitted_ts timestamp_ntz, final_state_ts timestamp_ntz"
    jobs_df = inline_table(spark, [(NOON, end) for end in end_times], schema)
    summary_df = summarize_job_history(
        jobs_df.selectExpr("*", "'REST' AS query_type", "'FAILED' AS status"),
        timeout_seconds=60,
    )
    assert to_multiset(summary_df) == to_multiset(
        [(date(2025, 11, 1), "REST", 6, 6, 1, 2.5, 61)]
    )


def test_latest_builds_match_longer_paths_and_treat_underscore_literally(spark):
    registry_df = inline_table(
        spark, [("refs.a_1",), ("refs.a_1",), ("refs.b_1",)], "dataset_name string"
    )
    build_jobs = [
        ("j1", "[refs.a_1, refs.a_1]", NOON),
        ("j2", "[refs.a_1_2]", NOON),
        ("j3", "[refs.bx1]", NOON),
    ]
    jobs_df = inline_table(
        spark,
        build_jobs,
        "job_id string, queried_datasets string, submitted_ts timestamp_ntz",
    )
    latest_builds_df = get_latest_builds(
        registry_df, jobs_df.selectExpr("*", "'ACCELERATOR_CREATE' AS query_type")
    )
    assert to_multiset(latest_builds_df) == to_multiset(
        [("refs.a_1", "j2", NOON, 2), ("refs.b_1", None, None, 0)]
    )


def test_cycle_takes_precedence_over_missing_dependency(spark):
    dependencies = {
        "base": ["s.table"],
        "top": ["s.base", "s.table"],
        "lost": ["s.gone"],
        "loop": ["s.loop"],
    }
    views = [
        ("s", name, "VIEW", paths)
        for name, paths in (dependencies | {"both": ["s.lost", "s.loop"]}).items()
    ]
    levels_df = compute_rebuild_levels(
        inline_table(
            spark, [("s", "table", "TABLE", ["s.top"]), *views], OBJECTS_SCHEMA
        )
    )
    assert to_multiset(levels_df.filter("state = 'ok'").drop("state")) == to_multiset(
        [("s.base", 1), ("s.top", 2)]
    )
    assert to_multiset(levels_df.filter("level IS NULL").drop("level")) == to_multiset(
        [("s.lost", "broken"), ("s.loop", "cyclic"), ("s.both", "cyclic")]
    )


def test_cleanup_breaks_only_views_that_bypass_the_union_view(spark):
    expired_path = "store.core.f_days.f_20251120"
    recent_path = "store.core.f_days.f_20251201"
    objects = [
        *(
            (*path.rsplit(".", 1), "TABLE", None)
            for path in (expired_path, recent_path)
        ),
        ("semantic.core", "f", "VIEW", [expired_path, recent_path]),
        ("analysts", "careful", "VIEW", ["semantic.core.f"]),
        ("analysts", "direct", "VIEW", [expired_path]),
        ("analysts", "on_top", "VIEW", ["analysts.direct", "analysts.careful"]),
        ("analysts", "recent", "VIEW", [recent_path]),
    ]
    empty_feeds_df = inline_table(spark, [], FEEDS_SCHEMA)
    affected_df = find_affected_views(
        inline_table(spark, objects, OBJECTS_SCHEMA), empty_feeds_df, as_of=20251202
    )
    assert dict(affected_df.select("view_path", "effect").collect()) == {
        "semantic.core.f": "shrinks",
        "analysts.careful": "shrinks",
        "analysts.direct": "breaks",
        "analysts.on_top": "breaks",
    }
