"""Ledger of the bonus accounts debited for each charge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    lit,
    nullif,
    posexplode,
    split,
    trim,
    when,
)

from daylake.days import DAY_COLUMN
from daylake.feeds import CHARGING, SUBSCRIBER_KEY
from daylake.functions.text import to_amount
from daylake.operators.daily import get_distinct_days
from daylake.sources.tables import read_table
from daylake.store import Layer, Store

# Maps ledger columns to the charging feed's parallel, pipe-delimited list columns.
PACKED_LISTS = {
    "account_id": "da_enrich_ids",
    "balance_before": "da_enrich_before",
    "amount_used": "da_enrich_change",
    "balance_after": "da_enrich_after",
}


def bonus_ledger(charges_df: DataFrame) -> DataFrame:
    """Explode each charge's pipe-delimited lists into one row per 1-based position in the longest list.

    Missing or blank elements and invalid amounts become null without shifting other elements. No shuffle is needed.
    """

    def parse_field(name: str) -> Column:
        text = nullif(trim(col("account")[name]), lit(""))
        return (text if name == "account_id" else to_amount(text, signed=True)).alias(
            name
        )

    array_cols = [
        when(col(source_col) != "", split(source_col, r"\|"))
        .otherwise(array())
        .alias(name)
        for name, source_col in PACKED_LISTS.items()
    ]
    charge_cols = [
        DAY_COLUMN,
        SUBSCRIBER_KEY,
        "original_timestamp_enrich",
        "servicetypeenrich",
    ]
    exploded_df = charges_df.select(
        *charge_cols, posexplode(arrays_zip(*array_cols)).alias("index", "account")
    )
    return exploded_df.select(
        *charge_cols,
        (col("index") + 1).alias("position"),
        *map(parse_field, PACKED_LISTS),
    )


def store_bonus_ledger(store: Store, charges_df: DataFrame) -> DataFrame:
    """Overwrite the bonus_ledger summary partitions for the days in `charges_df` and return the full table."""
    table = store.table(Layer.SUMMARIES, "bonus_ledger")
    table.replace(bonus_ledger(charges_df), get_distinct_days(charges_df))
    return table.read()


def bonus_account_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed ledger of all bonus account transactions in a new store."""
    return store_bonus_ledger(
        Store.scratch(spark), read_table(spark, data_dir, CHARGING)
    )
