"""Parse the raw string fields of subscription events and quarantine invalid rows."""

from __future__ import annotations

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim, when

from daylake.concurrency import run_concurrently
from daylake.days import DAY_COLUMN
from daylake.feeds import SUBSCRIPTIONS
from daylake.functions.days import date_to_key
from daylake.functions.text import to_amount, to_phone_number, to_timestamp
from daylake.operators.daily import get_distinct_days
from daylake.operators.union import union_all
from daylake.sources.tables import read_table
from daylake.store import Layer, Store, StoredTable


def validate(events_df: DataFrame) -> DataFrame:
    """Add the parsed phone number, timestamp and amount (null if invalid) and the first `reject_reason`, if any."""
    parsed_df = events_df.withColumns(
        {
            "subscriber_number": to_phone_number(trim("msisdn")),
            "transaction_ts": to_timestamp(trim("transaction_date_time")),
            "amount": to_amount(trim("charging_amount")),
        }
    )
    reject_reason = (
        when(col("subscriber_number").isNull(), "bad_number")
        .when(col("transaction_ts").isNull(), "bad_time")
        .when(col("amount").isNull(), "bad_amount")
        .when(
            date_to_key(col("transaction_ts").cast("date")) != col(DAY_COLUMN),
            "wrong_day",
        )
    )
    return parsed_df.withColumn("reject_reason", reject_reason)


def load_validated(
    store: Store,
    events_df: DataFrame,
    table_name: str,
    partitioned_by_day: bool = False,
) -> tuple[StoredTable, StoredTable]:
    """Write valid events to the `table_name` day tables and quarantine invalid ones with their raw values.

    Both tables are overwritten for every day in `events_df`, so loading a corrected day clears its quarantine.
    If each input file holds a single day, set `partitioned_by_day` to write valid rows without a shuffle.
    """
    validated_df = validate(events_df)
    is_valid = col("reject_reason").isNull()
    days = get_distinct_days(events_df)
    valid_table = store.day_tables(table_name)
    quarantine = store.table(Layer.QUARANTINE, table_name)
    writes = [
        partial(
            valid_table.replace,
            validated_df.filter(is_valid).drop("reject_reason"),
            days,
            partitioned_by_day,
        ),
        partial(quarantine.replace, validated_df.filter(~is_valid), days),
    ]
    run_concurrently(store.spark, call, writes)
    return valid_table, quarantine


def validated_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load all subscription events into a new store; return their parsed fields and reject reasons."""
    events_df = read_table(spark, data_dir, SUBSCRIPTIONS)
    tables = load_validated(
        Store.scratch(spark), events_df, f"{SUBSCRIPTIONS}_validated"
    )
    return union_all((table.read() for table in tables), fill_missing=True).select(
        "msg_unique_id_enrich",
        DAY_COLUMN,
        "subscriber_number",
        "transaction_ts",
        "amount",
        "reject_reason",
    )
