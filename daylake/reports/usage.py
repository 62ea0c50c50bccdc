"""Data usage reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count_distinct,
    desc,
    get,
    grouping_id,
    lag,
    lit,
    nullif,
    try_divide,
    when,
)

from daylake.days import DAY_COLUMN
from daylake.feeds import DATA_USAGE, SUBSCRIBER_KEY
from daylake.functions.measures import clamp_non_negative, total, traffic_bytes
from daylake.functions.text import normalize_code
from daylake.operators.daily import count_rows_per_day
from daylake.operators.ranking import top_per_group
from daylake.sources.tables import read_table


def daily_totals(usage: DataFrame, days: Iterable[int]) -> DataFrame:
    """Compute daily control totals for load reconciliation: rows, distinct subscribers and raw download bytes."""
    subscriber_count = count_distinct(SUBSCRIBER_KEY).alias("subscribers")
    return count_rows_per_day(
        usage, days, subscriber_count, F.sum("trafficdown").alias("bytes_down")
    )


def usage_rollup(usage: DataFrame) -> DataFrame:
    """Roll up records, exact distinct subscribers and bytes by day, network and data type.

    `level` is the number of columns a row is grouped by. Records and bytes are pre-aggregated map-side.
    Subscribers are counted in a separate scan, so the subscriber-level shuffle carries only keys.
    The two scans share only the grouping columns.
    """

    def normalize_dimension(col_name: str) -> Column:
        return coalesce(nullif(normalize_code(col(col_name)), lit("")), lit("UNKNOWN"))

    dimensions = {
        "network": normalize_dimension("network_type_enrich"),
        "data_type": normalize_dimension("data_type_enrich"),
    }
    group_cols = [DAY_COLUMN, *dimensions]
    traffic = usage.groupBy(DAY_COLUMN, "network_type_enrich", "data_type_enrich").agg(
        F.count("*").alias("records"),
        F.sum(clamp_non_negative("trafficdown")).alias("bytes_down"),
        F.sum(clamp_non_negative("trafficup")).alias("bytes_up"),
    )
    flags_df = _flag_first_occurrences(usage.withColumns(dimensions), group_cols)

    flag_cols = [f"first_{level}" for level in range(len(group_cols) + 1)]
    sums = [
        total(col_name).alias(col_name)
        for col_name in ("records", "bytes_down", "bytes_up", *flag_cols)
    ]
    base_totals = (
        traffic.withColumns(dimensions)
        .unionByName(flags_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*sums)
    )
    rolled_up = base_totals.rollup(*group_cols).agg(
        (len(group_cols) - bit_count(grouping_id())).alias("level"), *sums
    )
    subscriber_count = get(array(*flag_cols), "level").alias("subscribers")
    return rolled_up.select(
        "level", *group_cols, "records", subscriber_count, "bytes_down", "bytes_up"
    )


def _flag_first_occurrences(usage: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and non-null subscriber, with a first-occurrence flag for each rollup level.

    `first_N` is 1 on a subscriber's first row within each subtotal over the first N grouping columns.
    The flags make distinct counts additive; a distinct count in the rollup would shuffle every subscriber's
    rows once per level. Deduplicating before the window limits skew, since no subscriber can then have
    more rows than the report itself.
    """
    deduplicated = (
        usage.filter(col(SUBSCRIBER_KEY).isNotNull())
        .select(*group_cols, SUBSCRIBER_KEY)
        .distinct()
    )
    keys = [SUBSCRIBER_KEY, *group_cols]
    window = Window.partitionBy(SUBSCRIBER_KEY).orderBy(*group_cols)
    changed_levels = [
        when(~col(key).eqNullSafe(lag(key).over(window)), level)
        for level, key in enumerate(keys)
    ]
    flags = [
        (col("new_from_level") <= level).cast("long").alias(f"first_{level}")
        for level in range(len(keys))
    ]
    return deduplicated.withColumn("new_from_level", coalesce(*changed_levels)).select(
        *group_cols, *flags
    )


def top_users_by_bytes(usage: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top `count` subscribers by bytes, with their share of the daily total."""
    subscriber_totals = usage.groupBy(DAY_COLUMN, SUBSCRIBER_KEY).agg(
        F.sum(traffic_bytes()).alias("total_bytes")
    )
    # Rank null subscriber keys last instead of filtering them out first, so that the ranking
    # and the daily totals share one scan and shuffle.
    order_by = [col(SUBSCRIBER_KEY).isNull(), desc("total_bytes"), col(SUBSCRIBER_KEY)]
    top_subscribers = top_per_group(
        subscriber_totals, [DAY_COLUMN], order_by, count
    ).filter(col(SUBSCRIBER_KEY).isNotNull())
    day_totals = subscriber_totals.groupBy(DAY_COLUMN).agg(
        F.sum("total_bytes").alias("day_bytes")
    )
    return top_subscribers.join(day_totals, DAY_COLUMN).select(
        DAY_COLUMN,
        "position",
        SUBSCRIBER_KEY,
        "total_bytes",
        try_divide("total_bytes", "day_bytes").alias("day_share"),
    )


def data_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all data traffic with subtotals."""
    return usage_rollup(read_table(spark, data_dir, DATA_USAGE))


def top_data_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top ten subscribers by data usage."""
    return top_users_by_bytes(read_table(spark, data_dir, DATA_USAGE))
