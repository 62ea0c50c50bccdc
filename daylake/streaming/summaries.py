"""Streaming queries that keep the store's summary tables up to date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from daylake.days import DAY_COLUMN
from daylake.feeds import SUBSCRIBER_KEY
from daylake.functions.days import hour_start, is_late_arrival, key_to_date, month_key
from daylake.functions.measures import sum_money
from daylake.operators.latest import keep_max_per_key
from daylake.operators.union import union_labelled
from daylake.quoting import column_list
from daylake.store import Layer, Store, StoredTable
from daylake.streaming.runner import append_stream, upsert_stream, with_state_partitions

HOURLY_CHARGES = "hourly_charges"
BALANCES = "balances"
DAY_STATUS = "day_status"

# The only feed columns needed to detect stale days.
ARRIVALS_SCHEMA = f"{DAY_COLUMN} int, processed_timestamp timestamp_ntz"

# Running totals are partially aggregated in each task and have few groups, so they need few state partitions.
TOTALS_PARTITIONS = 4

# Ordering columns that determine a subscriber's latest balance.
LATEST_BALANCE_ORDER = (
    "balance_ts",
    "msg_unique_id_enrich",
    "processed_timestamp",
    "balance",
)


def read_summary(store: Store, summary_name: str) -> DataFrame:
    """Read the current state of a summary, without its partition column."""
    if summary_name == BALANCES:
        return keep_max_per_key(
            _balance_changes_table(store).read().drop("bucket"),
            [SUBSCRIBER_KEY],
            LATEST_BALANCE_ORDER,
        )
    table = store.table(Layer.SUMMARIES, summary_name)
    return table.read().drop(table.key)


def track_hourly_charges(
    store: Store, charges: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain event counts and total charges per event hour and service type in HOURLY_CHARGES.

    The state has one row per hour and service type, so it stays small even though nothing is evicted.
    """
    table = store.table(Layer.SUMMARIES, HOURLY_CHARGES, key="month")
    event_time = col("original_timestamp_enrich")
    hourly_df = (
        charges.filter(event_time.isNotNull())
        .groupBy(hour_start(event_time).alias("hour_start"), "servicetypeenrich")
        .agg(
            count("*").alias("events"),
            sum_money("totalcharge_money").alias("total_charge"),
        )
        .withColumn("month", month_key(col("hour_start").cast("date")))
    )
    hourly_df = with_state_partitions(hourly_df, TOTALS_PARTITIONS)
    key_columns = ["hour_start", "servicetypeenrich"]
    return upsert_stream(
        store,
        HOURLY_CHARGES,
        hourly_df,
        table,
        key_columns,
        order=["events"],
        every=every,
    )


def track_stale_days(
    store: Store, feeds: Mapping[str, DataFrame], every: str | None = None
) -> StreamingQuery:
    """Track each feed's days in DAY_STATUS, flagging a day for rebuild when over 10% of its rows arrived late."""
    table = store.table(Layer.SUMMARIES, DAY_STATUS, key="month")
    day_status_df = (
        union_labelled(feeds, lambda df: df.select(DAY_COLUMN, "processed_timestamp"))
        .groupBy("source_table", DAY_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count_if(is_late_arrival()).alias("late_rows"),
            F.max("processed_timestamp").alias("last_arrival"),
        )
        .withColumn("needs_rebuild", 10 * col("late_rows") > col("row_count"))
        .withColumn("month", month_key(key_to_date(col(DAY_COLUMN))))
    )
    day_status_df = with_state_partitions(day_status_df, TOTALS_PARTITIONS)
    return upsert_stream(
        store,
        DAY_STATUS,
        day_status_df,
        table,
        ["source_table", DAY_COLUMN],
        order=["row_count"],
        every=every,
    )


def track_balances(
    store: Store,
    adjustments: DataFrame,
    every: str | None = None,
    buckets: int = 4,
    fold_after: int = 100,
) -> StreamingQuery:
    """Maintain each subscriber's balance as of their latest event in the BALANCES view.

    Upserts are merge-on-read: each batch appends its own latest balances and the view selects the latest per
    subscriber, so write cost depends only on batch size. Rows are hashed by subscriber into `buckets` partitions.
    A bucket with more than `fold_after` writes is compacted to its latest balances, at most one bucket per batch.
    """
    table = _balance_changes_table(store)
    events_df = adjustments.select(
        SUBSCRIBER_KEY,
        col("event_timestamp_enrich").alias("balance_ts"),
        col("ma_balanceafter_enrich").alias("balance"),
        "msg_unique_id_enrich",
        "processed_timestamp",
        pmod(xxhash64(SUBSCRIBER_KEY), lit(buckets)).cast("int").alias("bucket"),
    ).dropna(subset=[SUBSCRIBER_KEY, "balance_ts", "balance"])

    def get_latest_balances(df: DataFrame) -> DataFrame:
        return keep_max_per_key(df, ["bucket", SUBSCRIBER_KEY], LATEST_BALANCE_ORDER)

    def compact_bucket() -> None:
        write_count, bucket = max(
            ((len(table.locations(key)), key) for key in table.partitions()),
            default=(0, 0),
        )
        if write_count > fold_after:
            table.replace(
                get_latest_balances(table.read([bucket])), [bucket], clustered=True
            )

    table.declare(events_df.schema)
    latest_query = f"SELECT {SUBSCRIBER_KEY}, max(struct({column_list(LATEST_BALANCE_ORDER)})) AS latest FROM {table.name} GROUP BY 1"
    store.catalog.put_view(
        Layer.SUMMARIES,
        BALANCES,
        f"SELECT {SUBSCRIBER_KEY}, latest.* FROM ({latest_query})",
    )
    return append_stream(
        store,
        BALANCES,
        events_df,
        {table: get_latest_balances},
        every,
        lambda: table.beside_others(compact_bucket),
    )


def _balance_changes_table(store: Store) -> StoredTable:
    return store.table(Layer.SUMMARIES, "balance_changes", key="bucket")
