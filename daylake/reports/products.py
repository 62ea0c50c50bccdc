"""Product subscription reports: request outcomes and daily active subscribers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from daylake.days import age, to_date
from daylake.feeds import FIRST_DAY, LAST_DAY, SUBSCRIBER_KEY, SUBSCRIPTIONS
from daylake.functions.text import normalize_code
from daylake.operators.latest import keep_max_per_key
from daylake.sources.tables import read_table

# Days per bitmask. These bits, plus one for the preceding day, fit in a long without using the sign bit.
MASK_DAYS = 60


def summarize_request_outcomes(events: DataFrame) -> DataFrame:
    """Summarize final request statuses and the most common failure reason per product and channel."""
    request_versions = events.filter(col("msg_unique_id_enrich").isNotNull()).select(
        "msg_unique_id_enrich",
        "processed_timestamp",
        normalize_code(col("status")).alias("status"),
        "product_id",
        normalize_code(col("channel_name")).alias("channel"),
        "failure_reason",
    )
    requests = keep_max_per_key(
        request_versions, ["msg_unique_id_enrich"], ["processed_timestamp"]
    )
    is_failure = col("status") == "FAILURE"
    by_reason = requests.groupBy(
        "product_id", "channel", when(is_failure, col("failure_reason")).alias("reason")
    ).agg(
        count("*").alias("requests"),
        count_if(col("status") == "SUCCESS").alias("succeeded"),
        count_if(is_failure).alias("failed"),
    )
    top_failure = F.min(
        when(col("reason").isNotNull(), struct(-col("failed"), "reason"))
    )
    return by_reason.groupBy("product_id", "channel").agg(
        F.sum("requests").alias("requests"),
        F.sum("succeeded").alias("succeeded"),
        F.sum("failed").alias("failed"),
        try_divide(F.sum("succeeded"), F.sum("succeeded") + F.sum("failed")).alias(
            "success_rate"
        ),
        top_failure["reason"].alias("top_failure_reason"),
    )


def count_daily_product_subscribers(
    events: DataFrame, first: int, last: int
) -> DataFrame:
    """Count active subscribers and new subscribers (inactive the previous day) per day and product.

    Each subscription is encoded as a bitmask of its active days, and masks are combined with bitwise OR.
    This merges overlaps and renewals, and shuffles one row per product, subscriber and block of days
    instead of one for every day. Bit 0 represents the day before the block starts.
    """
    start = col("activation_time")
    end = col("expiry_time")
    first_date = lit(to_date(first))
    last_offset = age(first, last)

    def to_day_offset(timestamp: Column) -> Column:
        return datediff(timestamp.cast("date"), first_date)

    valid_subscriptions = (
        events.dropna(subset=[SUBSCRIBER_KEY, "product_id", "activation_time"])
        .filter(
            (normalize_code(col("status")) == "SUCCESS")
            & (end.isNull() | (end > start))
        )
        .select(
            "product_id",
            SUBSCRIBER_KEY,
            greatest(to_day_offset(start), lit(-1)).alias("since"),
            least(
                to_day_offset(end - lit(timedelta(microseconds=1))), lit(last_offset)
            ).alias("until"),
            explode(lit(list(range(0, last_offset + 1, MASK_DAYS)))).alias("block"),
        )
    )
    bit_ranges = valid_subscriptions.withColumns(
        {
            "low": greatest(col("since") - col("block") + 1, lit(0)),
            "high": least(col("until") - col("block") + 1, lit(MASK_DAYS)),
        }
    ).filter(col("low") <= col("high"))
    masks = bit_ranges.groupBy("product_id", SUBSCRIBER_KEY, "block").agg(
        expr("bit_or(shiftleft(1L, high + 1) - shiftleft(1L, low))").alias("mask")
    )
    bit = col("bit")
    exploded_days = masks.select(
        "*",
        explode(sequence(lit(1), lit(min(MASK_DAYS, last_offset + 1)))).alias("bit"),
    )
    return (
        exploded_days.filter(getbit("mask", bit) == 1)
        .groupBy(
            date_add(first_date, col("block") + bit - 1).alias("active_day"),
            "product_id",
        )
        .agg(
            count("*").alias("subscribers"),
            count_if(getbit("mask", bit - 1) == 0).alias("new_subscribers"),
        )
    )


def product_subscription_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcomes of all subscription requests."""
    return summarize_request_outcomes(read_table(spark, data_dir, SUBSCRIPTIONS))


def active_subscriptions_per_day(
    spark: SparkSession, data_dir: str, first: int = FIRST_DAY, last: int = LAST_DAY
) -> DataFrame:
    """Count each product's daily active subscribers from day `first` through `last`."""
    return count_daily_product_subscribers(
        read_table(spark, data_dir, SUBSCRIPTIONS), first, last
    )
