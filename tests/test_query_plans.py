"""Test the physical plan properties that reports need in order to scale to large feeds."""

import re

import pytest

from daylake.catalog.jobs import result_page
from daylake.cli.reports import REPORTS
from daylake.feeds import FEED_TABLES
from daylake.reports.calls import unbilled_calls
from daylake.reports.subscribers import daily_activity
from daylake.reports.trips import trip_daily_summary
from daylake.reports.usage import data_usage_rollup, top_data_subscribers
from daylake.sources.tables import read_tables
from tests.support import get_physical_plan, session_settings


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_broadcasts_cross_joins_and_python_udfs(spark, data_root, name):
    plan = get_physical_plan(REPORTS[name](spark, str(data_root / "sf0.001")))
    assert not [
        operator
        for operator in ("Broadcast", "CartesianProduct", "EvalPython")
        if operator in plan
    ]


def test_daily_activity_combines_feeds_in_one_shuffle(spark, sample_dir):
    assert (
        get_physical_plan(
            daily_activity(read_tables(spark, sample_dir, FEED_TABLES))
        ).count("Exchange")
        == 1
    )


def test_ranking_applies_limit_before_shuffle_and_scans_once(spark, sample_dir):
    ranking_df = top_data_subscribers(spark, sample_dir)
    ranking_df.collect()
    assert "row_number(), 10, Partial" in get_physical_plan(ranking_df)
    assert get_physical_plan(ranking_df).count("FileScan") == 1


def test_usage_rollup_shuffles_only_key_columns_per_subscriber(
    spark, sample_dir, capsys
):
    data_usage_rollup(spark, sample_dir).explain("formatted")
    exchange_inputs = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    shuffled_columns = {
        frozenset(re.findall(r"(\w+)#", columns))
        for columns in exchange_inputs
        if "msisdn_key" in columns
    }
    assert shuffled_columns == {
        frozenset({"tbl_dt", "network", "data_type", "msisdn_key"})
    }


def test_pagination_avoids_global_sort(spark, sample_dir):
    assert "TakeOrderedAndProject(limit=200, offset=100" in get_physical_plan(
        result_page(spark, sample_dir)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    calls_plan = get_physical_plan(unbilled_calls(spark, sample_dir))
    assert (
        "EqualTo(record_type,MOC)" in calls_plan
        and "In(servicetypeenrich" in calls_plan
        and "raw_record" not in calls_plan
    )
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2026-01-01" in get_physical_plan(
        trip_daily_summary(spark, sample_dir)
    )
