"""Subscriber reports across all feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from daylake.days import DAY_COLUMN
from daylake.feeds import (
    ADJUSTMENTS,
    CHARGING,
    DATA_USAGE,
    FEED_TABLES,
    SUBSCRIBER_KEY,
    SUBSCRIPTIONS,
    SWITCH_CALLS,
)
from daylake.functions.days import date_to_key, key_to_date
from daylake.functions.measures import (
    clamp_non_negative,
    sum_money,
    total,
    traffic_bytes,
)
from daylake.operators.checkpoint import Checkpoints
from daylake.operators.graph import connected_components
from daylake.operators.lookup import skew_safe_join
from daylake.operators.union import union_all
from daylake.reports.calls import is_outgoing
from daylake.sources.tables import read_table, read_tables
from daylake.store import Layer, Store

# Each daily HyperLogLog sketch has 2 ** 14 registers: at most 16 KiB, with a standard error of 0.8%.
SKETCH_BITS = 14


def daily_activity(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate call duration, data usage, charges, refills and product events per subscriber and day.

    The five feeds are unioned and aggregated in a single shuffle; joining them would take five shuffles.
    """
    is_refill = col("adjustment_type_enrich") == "REFILL"
    measures = {
        SWITCH_CALLS: when(is_outgoing(), clamp_non_negative("duration")).alias(
            "seconds"
        ),
        DATA_USAGE: traffic_bytes().alias("bytes"),
        CHARGING: col("totalcharge_money").alias("charge"),
        ADJUSTMENTS: when(is_refill, col("ma_change_enrich")).alias("refill"),
        SUBSCRIPTIONS: lit(1).alias("product_event"),
    }
    events = union_all(
        (
            feeds[name].select(SUBSCRIBER_KEY, DAY_COLUMN, measures[name])
            for name in measures
        ),
        fill_missing=True,
    )
    return (
        events.filter(col(SUBSCRIBER_KEY).isNotNull())
        .groupBy(SUBSCRIBER_KEY, DAY_COLUMN)
        .agg(
            total("seconds").alias("call_seconds"),
            total("bytes").alias("data_bytes"),
            sum_money("charge").alias("charged_amount"),
            sum_money("refill").alias("refill_amount"),
            count("product_event").alias("product_events"),
        )
    )


def daily_sketches(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Build one HyperLogLog sketch per day of the subscribers present in any feed."""
    activity = union_all(
        df.select(DAY_COLUMN, SUBSCRIBER_KEY) for df in feeds.values()
    ).filter(col(SUBSCRIBER_KEY).isNotNull())
    return activity.groupBy(DAY_COLUMN).agg(
        hll_sketch_agg(SUBSCRIBER_KEY, SKETCH_BITS).alias("sketch")
    )


def estimate_active_subscribers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct active subscribers over rolling windows ending on each day that has a sketch."""
    day_offset = col("age")
    exploded = sketches.select(
        "*", explode(sequence(lit(0), lit(max(window_days) - 1))).alias("age")
    )
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(day_offset < days, col("sketch")))
        ).alias(f"active_{days}d")
        for days in window_days
    ]
    window_end = date_to_key(date_add(key_to_date(col(DAY_COLUMN)), day_offset))
    per_day = (
        exploded.withColumn(DAY_COLUMN, window_end)
        .groupBy(DAY_COLUMN)
        .agg(*estimates, F.min(day_offset).alias("age"))
    )
    return per_day.filter(day_offset == 0).drop("age")


def valid_imei() -> Column:
    """Return a switch record's IMEI as a long, or null if it is malformed or the all-zero placeholder."""
    imei = col("originating_equipment_id")
    return when(imei.rlike(r"\A(?!0{15})[0-9]{15}\z"), imei.cast("long"))


def find_shared_device_groups(call_records: DataFrame) -> DataFrame:
    """Find the connected components of subscribers linked by shared devices.

    Each subscriber is linked only to the device's minimum subscriber key, so a SIM box with n subscribers
    adds n edges instead of n squared.
    """
    checkpoints = Checkpoints(call_records.sparkSession)
    device_users = checkpoints.save(
        call_records.select(SUBSCRIBER_KEY, valid_imei().alias("device"))
        .dropna()
        .distinct()
    )
    min_subscribers = checkpoints.save(
        device_users.groupBy("device").agg(F.min(SUBSCRIBER_KEY).alias("holder"))
    )
    edges = device_users.join(min_subscribers, "device").select(
        col(SUBSCRIBER_KEY).alias("src"), col("holder").alias("dst")
    )
    components = connected_components(edges).withColumnRenamed("node", SUBSCRIBER_KEY)

    device_counts = edges.groupBy(col("src").alias(SUBSCRIBER_KEY)).agg(
        count_if(col("src") == col("dst")).alias("held")
    )
    group_id = coalesce("root", SUBSCRIBER_KEY).alias("group_id")
    members = checkpoints.save(
        device_counts.join(components, SUBSCRIBER_KEY, "left").select(
            SUBSCRIBER_KEY, group_id, "held"
        )
    )
    checkpoints.release(keep_last=1)
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("held").alias("group_devices")
    )
    return skew_safe_join(members, group_stats, "group_id").select(
        SUBSCRIBER_KEY, *group_stats.columns
    )


def store_daily_activity(store: Store, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize `feeds`, overwrite the matching days in subscriber_days and return the full table."""
    table = store.table(Layer.SUMMARIES, "subscriber_days")
    table.replace(daily_activity(feeds))
    return table.read()


def store_daily_sketches(store: Store, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite the sketches for the days in `feeds` and return all stored sketches.

    Sketches are retained longer than day tables.
    """
    table = store.table(Layer.SUMMARIES, "subscriber_sketches")
    table.replace(daily_sketches(feeds), clustered=True)
    return table.read()


def subscriber_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily activity summary for all subscribers in a scratch store."""
    return store_daily_activity(
        Store.scratch(spark), read_tables(spark, data_dir, FEED_TABLES)
    )


def approx_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches to a scratch store and estimate active subscribers from the sketches alone."""
    return estimate_active_subscribers(
        store_daily_sketches(
            Store.scratch(spark), read_tables(spark, data_dir, FEED_TABLES)
        )
    )


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscribers by shared devices to detect multi-SIM users and SIM boxes."""
    return find_shared_device_groups(read_table(spark, data_dir, SWITCH_CALLS))
