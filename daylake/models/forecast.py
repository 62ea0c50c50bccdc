"""Forecast a feed's hourly row volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    percentile,
    regr_slope,
    try_divide,
    when,
)

from daylake.days import DAY_COLUMN, age, shift, span, to_date
from daylake.feeds import DATA_USAGE, FIRST_DAY
from daylake.functions.measures import clamp_non_negative, coalesce_zero
from daylake.operators.inline import inline_table
from daylake.sources.tables import read_table

# Exclude days beyond this factor above or below their weekday's median from training, as outages or spikes.
OUTLIER_FACTOR = 1.6


def compute_hourly_volumes(df: DataFrame, first: int, last: int) -> DataFrame:
    """Count the rows in every hour from day `first` through `last`, adding the day number and weekday."""
    calendar_df = inline_table(
        df.sparkSession,
        [
            (day, hour, age(first, day), to_date(day).weekday())
            for day in span(first, last)
            for hour in range(24)
        ],
        f"{DAY_COLUMN} int, hr int, day_number int, weekday int",
    )
    in_range = col(DAY_COLUMN).between(first, last) & col("hr").between(0, 23)
    counts_df = (
        df.filter(in_range)
        .groupBy(DAY_COLUMN, "hr")
        .agg(count("*").alias("actual_rows"))
    )
    return calendar_df.join(counts_df, [DAY_COLUMN, "hr"], "left").fillna(0)


def forecast_hours(
    df: DataFrame, first: int, train_until: int, days_ahead: int = 7
) -> DataFrame:
    """Forecast hourly row counts after `train_until` as the product of trend, weekday level and hourly share.

    The feed is scanned once. All later steps process 24 rows per day, regardless of feed size.
    """
    volumes_df = compute_hourly_volumes(df, first, shift(train_until, days_ahead))
    weekday_window = Window.partitionBy("weekday")
    hour_window = Window.partitionBy("hr")
    global_window = Window.partitionBy()
    actual_rows = col("actual_rows")
    day_rows = col("day_rows")
    is_training = col(DAY_COLUMN) <= train_until

    weekday_median = percentile(when(is_training, day_rows), 0.5).over(weekday_window)
    flagged_df = volumes_df.withColumn(
        "day_rows", F.sum(actual_rows).over(Window.partitionBy(DAY_COLUMN))
    ).withColumn(
        "usual",
        is_training
        & day_rows.between(
            weekday_median / OUTLIER_FACTOR, weekday_median * OUTLIER_FACTOR
        ),
    )
    is_inlier = col("usual")
    levels_df = flagged_df.withColumns(
        {
            "level": avg(when(is_inlier, day_rows)).over(weekday_window),
            "elapsed": col("day_number")
            - avg(when(is_inlier, col("day_number"))).over(weekday_window),
            "hour_rows": F.sum(when(is_inlier, actual_rows)).over(hour_window),
        }
    )
    growth_rate = regr_slope(
        when(is_inlier, try_divide(day_rows, "level")), "elapsed"
    ).over(global_window)
    hourly_share = try_divide(
        "hour_rows", F.sum(when(is_inlier, actual_rows)).over(global_window)
    )
    forecast = clamp_non_negative(
        col("level") * (1 + coalesce_zero(growth_rate) * col("elapsed")) * hourly_share
    )
    return levels_df.select(
        DAY_COLUMN, "hr", actual_rows, forecast.alias("forecast_rows")
    ).filter(~is_training)


def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first: int = FIRST_DAY,
    train_until: int = 20251125,
) -> DataFrame:
    """Return one week of forecast and actual hourly row counts for the data usage feed."""
    return forecast_hours(read_table(spark, data_dir, DATA_USAGE), first, train_until)
