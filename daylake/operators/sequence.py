"""Skew-safe lag and time-tolerance joins for event sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    pmod,
    struct,
    when,
)

from daylake.functions.days import epoch_micros


def with_lag(
    events_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    block: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add column `name` with the `value` of the key's previous event, as a skew-safe `lag`.

    `block` splits a key's events into contiguous blocks, such as by event hour, and must be non-decreasing
    along `order_by`. The lag is first computed within each block. Only the first and last event of each
    block then share one window per key, where each first event takes the previous block's last value.
    """
    block_window = Window.partitionBy(key, "_block").orderBy(*order_by)
    lagged_df = events_df.withColumn("_block", block).withColumns(
        {
            name: lag(value).over(block_window),
            "_first": lag(lit(False), 1, True).over(block_window),
            "_last": lead(lit(False), 1, True).over(block_window),
        }
    )
    interior_block = when(~(col("_first") | col("_last")), col("_block"))
    cross_block_lag = lag(value).over(
        Window.partitionBy(key, interior_block).orderBy(*order_by)
    )
    previous_value = when(col("_first"), cross_block_lag).otherwise(col(name))
    return lagged_df.select(*events_df.columns, previous_value.alias(name))


def anti_join_within_tolerance(
    events_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Return events that have no row in `other_df` with the same keys within `tolerance_seconds` (inclusive).

    Time is split into buckets as wide as one row's match interval, 2 * `tolerance_seconds`. Each interval
    covers the end of one bucket and the start of the next, so together they leave at most one gap per
    bucket. Each event is checked against that gap, which avoids a pairwise join.
    """
    tolerance_micros = tolerance_seconds * 1_000_000
    bucket_width = max(2 * tolerance_micros, 1)
    micros = epoch_micros(col(time_col))
    null_long = lit(None).cast("long")

    def to_bucket(time_micros: Column) -> Column:
        return (time_micros - pmod(time_micros, lit(bucket_width))).alias("_slot")

    interval_bounds = array(
        struct(
            to_bucket(micros - tolerance_micros),
            (micros - tolerance_micros).alias("_from"),
            null_long.alias("_until"),
        ),
        struct(
            to_bucket(micros + tolerance_micros),
            null_long.alias("_from"),
            (micros + tolerance_micros).alias("_until"),
        ),
    )
    coverage_df = (
        other_df.dropna(subset=[*keys, time_col])
        .select(*keys, inline(interval_bounds))
        .groupBy(*keys, "_slot")
        .agg(F.min("_from").alias("_from"), F.max("_until").alias("_until"))
    )
    is_matched = coalesce(
        (micros <= col("_until")) | (micros >= col("_from")), lit(False)
    )
    bucketed_df = events_df.select("*", to_bucket(micros))
    return (
        bucketed_df.join(coverage_df, [*keys, "_slot"], "left")
        .filter(~is_matched)
        .select(*events_df.columns)
    )
