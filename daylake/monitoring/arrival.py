"""Arrival latency and completeness checks for the feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    percentile_approx,
    when,
)

from daylake.days import DAY_COLUMN, LOOKBACK_DAYS
from daylake.feeds import (
    ADJUSTMENTS,
    CHARGING,
    DATA_USAGE,
    FEED_TABLES,
    SUBSCRIPTIONS,
    SWITCH_CALLS,
)
from daylake.functions.days import (
    key_to_date,
    scheduled_load_time,
    seconds_between,
    text_to_date,
)
from daylake.functions.measures import coalesce_zero, total
from daylake.operators.union import union_labelled
from daylake.sources.tables import read_tables

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000


def compute_load_coverage(
    feeds: Mapping[str, DataFrame], lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count rows per feed and day by arrival status: in time for the first load, recoverable by a
    forced reload within the lookback window, too late for that window, or unknown."""
    arrival = col("processed_timestamp")
    first_load = scheduled_load_time()
    last_load = scheduled_load_time(lookback_days)
    return (
        union_labelled(feeds, lambda df: df.select(DAY_COLUMN, arrival))
        .groupBy("source_table", DAY_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count_if(arrival < first_load).alias("on_time_rows"),
            count_if((arrival >= first_load) & (arrival < last_load)).alias(
                "recoverable_rows"
            ),
            count_if(arrival >= last_load).alias("missed_rows"),
            count_if(arrival.isNull()).alias("unknown_rows"),
        )
    )


def estimate_delay_quantiles(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate event-to-arrival delay percentiles, in seconds, per feed and day."""
    delay = seconds_between(
        col("original_timestamp_enrich"), col("processed_timestamp")
    ).cast("double")
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        union_labelled(feeds, lambda df: df.select(DAY_COLUMN, delay.alias("delay")))
        .filter(col("delay").isNotNull())
        .groupBy("source_table", DAY_COLUMN)
        .agg(
            count("*").alias("timed_rows"),
            *(
                estimates[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def audit_files(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Report each source file's missing, duplicate and unnumbered lines, and the date range it covers.

    Rows are aggregated by line number first, so a very large file is spread across all tasks.
    """
    line_number = when(col("line_number") >= 1, col("line_number")).alias("line")
    line_counts_df = (
        union_labelled(
            feeds,
            lambda df: df.filter(col("file_id").isNotNull()).select(
                "file_id", line_number, DAY_COLUMN
            ),
        )
        .groupBy("source_table", "file_id", "line")
        .agg(
            count("*").alias("rows"),
            F.min(DAY_COLUMN).alias("first_day"),
            F.max(DAY_COLUMN).alias("last_day"),
        )
    )
    is_numbered = col("line").isNotNull()
    last_line = coalesce_zero(F.max("line"))
    return line_counts_df.groupBy("source_table", "file_id").agg(
        F.sum("rows").alias("row_count"),
        total(when(~is_numbered, col("rows"))).alias("unnumbered_rows"),
        last_line.alias("last_line"),
        (last_line - count("line")).alias("missing_lines"),
        total(when(is_numbered, col("rows") - 1)).alias("repeated_lines"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def compute_partition_offsets(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per feed by the offset in days from event date to partition date.

    A query for one day's events must read that many extra daily tables. `share_so_far` is the cumulative
    share of rows with a known event date up to that offset. `days_after` is null if the date is unknown.
    """
    days_after = datediff(
        key_to_date(col(DAY_COLUMN)), text_to_date(col("date_key").cast("string"))
    )
    counts_df = (
        union_labelled(feeds, lambda df: df.select(DAY_COLUMN, "date_key"))
        .groupBy("source_table", DAY_COLUMN, "date_key")
        .count()
        .groupBy("source_table", days_after.alias("days_after"))
        .agg(F.sum("count").alias("row_count"))
    )
    has_event_date = col("days_after").isNotNull()
    feed_window = Window.partitionBy("source_table")
    dated_row_count = F.sum(when(has_event_date, col("row_count")))
    cumulative_share = dated_row_count.over(
        feed_window.orderBy("days_after")
    ) / dated_row_count.over(feed_window)
    return counts_df.withColumn("share_so_far", when(has_event_date, cumulative_share))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each feed the load schedule covers."""
    return compute_load_coverage(read_tables(spark, data_dir, FEED_TABLES))


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delays for feeds with event timestamps, to help tune the load schedule."""
    return estimate_delay_quantiles(
        read_tables(
            spark, data_dir, [SUBSCRIPTIONS, ADJUSTMENTS, SWITCH_CALLS, CHARGING]
        )
    )


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the collector files of feeds that include line numbers."""
    return audit_files(
        read_tables(spark, data_dir, [SUBSCRIPTIONS, ADJUSTMENTS, SWITCH_CALLS])
    )


def filing_day_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offsets from event date to partition date for feeds that include an event date."""
    return compute_partition_offsets(
        read_tables(
            spark, data_dir, [SUBSCRIPTIONS, ADJUSTMENTS, SWITCH_CALLS, DATA_USAGE]
        )
    )
