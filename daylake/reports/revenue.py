"""Revenue reports based on the charging feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    length,
    lit,
    upper,
    weekday,
    when,
)

from daylake.days import DAY_COLUMN
from daylake.feeds import CHARGING, SUBSCRIBER_KEY
from daylake.functions.days import key_to_date, month_key
from daylake.functions.measures import MONEY_TYPE, sum_money
from daylake.sources.tables import read_table
from daylake.store import Layer, Store

# Maximum length of a normal short code. Longer codes are reported under long_short_code_amt.
NORMAL_CODE_LENGTH = 5


def revenue_by_service(charges: DataFrame) -> DataFrame:
    """Aggregate revenue, refunds, paying subscribers and month-to-date net revenue per day and service."""
    amount = col("totalcharge_money")
    daily = charges.groupBy(
        DAY_COLUMN,
        coalesce(upper("servicetypeenrich"), lit("UNKNOWN")).alias("service"),
    ).agg(
        count("*").alias("events"),
        sum_money(when(amount > 0, amount)).alias("revenue"),
        sum_money(when(amount < 0, -amount)).alias("refunds"),
        count_distinct(when(amount > 0, col(SUBSCRIBER_KEY))).alias(
            "paying_subscribers"
        ),
    )
    month_to_date_window = Window.partitionBy(
        "service", floor(col(DAY_COLUMN) / 100)
    ).orderBy(DAY_COLUMN)
    net_revenue = F.sum(col("revenue") - col("refunds")).over(month_to_date_window)
    return daily.withColumn("net_month_to_date", net_revenue.cast(MONEY_TYPE))


def shortcode_summary(charges: DataFrame, created_date: date) -> DataFrame:
    """Aggregate value-added service (VAS) charges per day, subscriber, short code, tariff and product."""
    vas_totals = (
        charges.filter(col("servicetypeenrich") == "VAS")
        .groupBy(
            DAY_COLUMN,
            SUBSCRIBER_KEY,
            "otherpartymsisdn",
            "serviceclassid",
            "vas_productname",
            "vas_originating_services",
            "vas_category_enrich",
        )
        .agg(
            count("*").alias("event_count"),
            sum_money("totalcharge_money").alias("event_amount"),
        )
    )
    event_date = key_to_date(col(DAY_COLUMN))
    amount = col("event_amount")
    long_code_amount = when(
        length("otherpartymsisdn") > NORMAL_CODE_LENGTH, amount
    ).otherwise(0)
    return vas_totals.select(
        event_date.alias("date_dt"),
        (weekday(event_date) + 1).alias("dow"),
        month_key(event_date).alias("month"),
        lit("VAS").alias("call_type"),
        col("vas_category_enrich").alias("product_type"),
        "otherpartymsisdn",
        "serviceclassid",
        col("otherpartymsisdn").alias("shortcode"),
        col("vas_productname").alias("vasshortcode_nm"),
        col("vas_originating_services").alias("service_provider"),
        col("vas_category_enrich").alias("vas_category"),
        "event_count",
        "event_amount",
        long_code_amount.cast(MONEY_TYPE).alias("long_short_code_amt"),
        (amount - long_code_amount).cast(MONEY_TYPE).alias("normal_short_code_amt"),
        lit(created_date).alias("created_date"),
        SUBSCRIBER_KEY,
        DAY_COLUMN,
    )


def store_shortcode_summary(store: Store, charges: DataFrame) -> DataFrame:
    """Summarize `charges`, overwrite the matching days in cs18_vas_shortcode and return the full table."""
    table = store.table(Layer.SUMMARIES, "cs18_vas_shortcode")
    table.replace(shortcode_summary(charges, date.today()))
    return table.read()


def charging_revenue_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and month-to-date revenue for each service."""
    return revenue_by_service(read_table(spark, data_dir, CHARGING))


def vas_shortcode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily short-code summary of all VAS charges in a scratch store."""
    return store_shortcode_summary(
        Store.scratch(spark), read_table(spark, data_dir, CHARGING)
    )
