"""Split a month of trips into one table per pickup day."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daylake.concurrency import run_with_bisect_retry
from daylake.days import DAY_COLUMN, month_days
from daylake.errors import StoreError
from daylake.functions.days import date_to_key, midnight, within_days
from daylake.operators.daily import count_rows_per_day
from daylake.operators.inline import inline_table
from daylake.plans.publish import name_day_tables
from daylake.sources.tables import read_table
from daylake.store import Store

log = logging.getLogger(__name__)

TRIPS = "yellow_tripdata"
PICKUP = "tpep_pickup_datetime"


def with_pickup_day(trips_df: DataFrame) -> DataFrame:
    """Add `pickup_day` as the first column and the day partition key as the last."""
    pickup = col(PICKUP)
    return trips_df.select(
        midnight(pickup).alias("pickup_day"),
        "*",
        date_to_key(pickup.cast("date")).alias(DAY_COLUMN),
    )


def split_month(
    store: Store, trips_df: DataFrame, month: int, prefix: str = TRIPS
) -> dict[int, str]:
    """Write each day of a yyyyMM month as PREFIX_yyyyMMdd in a single scan of the trips.

    Days without trips get an empty table. Existing tables are never overwritten, so an interrupted
    split can be resumed by rerunning it. Returns 'exists', 'created' or 'failed' per day.
    """
    tables = store.day_tables(prefix)
    days = month_days(month)
    existing_days = set(tables.partitions()).intersection(days)
    if existing_days:
        log.info(
            "%s: %d days of %d exist and are kept", prefix, len(existing_days), month
        )

    def write_batch(batch: Sequence[int]) -> None:
        tables.replace(
            with_pickup_day(
                trips_df.filter(within_days(col(PICKUP), batch[0], batch[-1]))
            ),
            batch,
        )

    failed_days = run_with_bisect_retry(
        write_batch, [day for day in days if day not in existing_days]
    )
    name_day_tables(store, prefix, ["pickup_day", *trips_df.columns])
    return (
        dict.fromkeys(days, "created")
        | dict.fromkeys(existing_days, "exists")
        | dict.fromkeys(failed_days, "failed")
    )


def build_split_report(
    store: Store, outcomes: Mapping[int, str], prefix: str = TRIPS
) -> DataFrame:
    """Return the outcome, row count and first and last pickup times for each day table."""
    outcomes_df = inline_table(
        store.spark,
        [(day, f"{prefix}_{day}", outcome) for day, outcome in outcomes.items()],
        f"{DAY_COLUMN} int, day_table string, outcome string",
    )
    pickup_aggs = F.min(PICKUP).alias("first_pickup"), F.max(PICKUP).alias(
        "last_pickup"
    )
    stats_df = count_rows_per_day(
        store.day_tables(prefix).read(outcomes), outcomes, *pickup_aggs
    )
    return outcomes_df.join(stats_df, DAY_COLUMN).drop(DAY_COLUMN)


def trip_month_split(
    spark: SparkSession, data_dir: str, month: int = 202601
) -> DataFrame:
    """Split a month of trips into day tables in a new store and return all stored rows."""
    store = Store.scratch(spark)
    require_complete(split_month(store, read_table(spark, data_dir, TRIPS), month))
    return store.day_tables(TRIPS).read().drop(DAY_COLUMN)


def require_complete(outcomes: Mapping[int, str]) -> None:
    if failed_days := [day for day, outcome in outcomes.items() if outcome == "failed"]:
        raise StoreError(
            f"the days {failed_days} couldn't be stored; split the month again to retry them"
        )
