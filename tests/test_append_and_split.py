from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from daylake.operators.inline import inline_table
from daylake.plans.month_split import split_month, build_split_report
from daylake.store import Layer
from tests.support import (
    to_multiset,
    data_files,
    events_feed,
    events_source,
    inject_read_failure,
)

FEED = events_feed(display=("tbl_dt", "note"))


@pytest.fixture
def source(store):
    return events_source(
        store, [(1, "row", day) for day in (20251101, 20251102, 20251103)]
    )


def appended(store):
    return dict(
        store.catalog.read(Layer.APPENDED, "events")
        .filter("note = 'row'")
        .groupBy("tbl_dt")
        .count()
        .collect()
    )


@pytest.fixture
def trips(spark):
    valid_pickups = [
        datetime(2026, 2, 1),
        datetime(2026, 2, 1, 23, 59, 59, 999999),
        datetime(2026, 2, 9, 12),
    ]
    invalid_pickups = [datetime(2026, 3, 1), datetime(2026, 1, 31, 23, 59, 59), None]
    rows = [("zone", pickup) for pickup in valid_pickups + invalid_pickups]
    return inline_table(
        spark, rows, "zone string, tpep_pickup_datetime timestamp_ntz"
    ).repartition(2)


def test_split_month_creates_a_view_for_each_day(store, trips):
    assert set(split_month(store, trips, 202602, "trips").values()) == {"created"}
    assert store.catalog.views(Layer.DAYS) == [
        "trips",
        *(f"trips_202602{day:02d}" for day in range(1, 29)),
    ]
    first_day_df = store.catalog.read(Layer.DAYS, "trips_20260201")
    assert first_day_df.columns == ["pickup_day", "zone", "tpep_pickup_datetime"]
    assert to_multiset(first_day_df.select("pickup_day")) == {
        (datetime(2026, 2, 1),): 2
    }
    assert store.catalog.read(Layer.DAYS, "trips_20260202").isEmpty()


def test_split_month_reports_and_retries_only_the_failed_day(store, trips):
    outcomes = split_month(
        store,
        inject_read_failure(trips, F.day("tpep_pickup_datetime") == 9, "zone"),
        202602,
    )
    assert [day for day, outcome in outcomes.items() if outcome != "created"] == [
        20260209
    ]
    files_before = data_files(store.root)

    report_df = build_split_report(
        store, split_month(store, trips.union(trips), 202602)
    )

    assert to_multiset(
        report_df.filter("row_count > 0").select("day_table", "outcome", "row_count")
    ) == to_multiset(
        [
            ("yellow_tripdata_20260201", "exists", 2),
            ("yellow_tripdata_20260209", "created", 2),
        ]
    )
    assert files_before.items() <= data_files(store.root).items()
