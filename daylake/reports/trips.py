"""Taxi trip reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, when

from daylake.days import month_days
from daylake.functions.days import midnight, within_days
from daylake.functions.measures import total
from daylake.plans.month_split import PICKUP, TRIPS
from daylake.sources.tables import read_table


def trips_by_zone(trips: DataFrame, month: int) -> DataFrame:
    """Aggregate trips, passengers, revenue, refunds and mean distance per pickup day and zone for `month` (yyyyMM)."""

    def keep_finite_positive(col_name: str) -> Column:
        # Spark orders NaN above infinity, so the upper bound excludes both.
        return when((col(col_name) > 0) & (col(col_name) < float("inf")), col(col_name))

    days = month_days(month)
    return (
        trips.filter(within_days(col(PICKUP), days[0], days[-1]))
        .groupBy(midnight(col(PICKUP)).alias("pickup_day"), "pickup_zone")
        .agg(
            count("*").alias("trips"),
            total("passenger_count").alias("passengers"),
            total(keep_finite_positive("total_amount")).alias("revenue"),
            count_if(col("total_amount") < 0).alias("refunded_trips"),
            avg(keep_finite_positive("trip_distance")).alias("mean_distance"),
        )
    )


def trip_daily_summary(
    spark: SparkSession, data_dir: str, month: int = 202601
) -> DataFrame:
    """Summarize a month of trips."""
    return trips_by_zone(read_table(spark, data_dir, TRIPS), month)
