"""Account balance continuity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daylake.feeds import ADJUSTMENTS, SUBSCRIBER_KEY
from daylake.functions.days import hour_start
from daylake.operators.latest import keep_max_per_key
from daylake.operators.sequence import with_lag
from daylake.sources.tables import read_table


def find_balance_mismatches(adjustments_df: DataFrame) -> DataFrame:
    """Return adjustments whose opening balance differs from the subscriber's previous closing balance."""
    sort_keys = ["event_ts", "msg_unique_id_enrich"]
    events_df = adjustments_df.select(
        SUBSCRIBER_KEY,
        col("event_timestamp_enrich").alias("event_ts"),
        "msg_unique_id_enrich",
        "processed_timestamp",
        col("ma_balanceafter_enrich").alias("closing_balance"),
        col("ma_balancebefore_enrich").alias("opening_balance"),
    ).dropna(subset=[SUBSCRIBER_KEY, *sort_keys, "closing_balance", "opening_balance"])
    deduped_df = keep_max_per_key(
        events_df, [SUBSCRIBER_KEY, *sort_keys], ["processed_timestamp"]
    )
    hour = hour_start(col("event_ts"))
    lagged_df = with_lag(
        deduped_df,
        SUBSCRIBER_KEY,
        sort_keys,
        hour,
        value="closing_balance",
        name="previous_balance",
    )
    difference = col("opening_balance") - col("previous_balance")
    return lagged_df.filter(difference != 0).select(
        SUBSCRIBER_KEY,
        *sort_keys,
        "previous_balance",
        "opening_balance",
        difference.alias("difference"),
    )


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discontinuities in subscriber balances, which indicate missing records."""
    return find_balance_mismatches(read_table(spark, data_dir, ADJUSTMENTS))
