"""Streams that append to day tables, so late-arriving rows reach their partition without a rebuild."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, concat_ws, count, lit
from pyspark.sql.streaming import StreamingQuery

from daylake.config import Feed
from daylake.days import DAY_COLUMN, month_days
from daylake.functions.days import within_days
from daylake.maintenance.upsert import MESSAGE_KEY
from daylake.operators.lookup import BROADCAST_KEYS, anti_join
from daylake.operators.projection import project
from daylake.plans.month_split import PICKUP, TRIPS, with_pickup_day
from daylake.plans.publish import name_day_tables, publish
from daylake.store import Layer, Store, StoredTable
from daylake.streaming.runner import append_stream

# Deduplication key: switch records that match on these columns are the same version of the same message.
SWITCH_MESSAGE_COLUMNS = (
    MESSAGE_KEY,
    DAY_COLUMN,
    "msisdn_key",
    "event_timestamp_enrich",
    "record_type",
    "call_status",
    "standarized_terminating",
    "duration",
)


def load_stream(
    store: Store, feed: Feed, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each row to the feed's matching day table exactly once. New days appear in the feed's views."""
    feed.require_no_limit()
    day_tables = store.feed_tables(feed)
    projected_df = project(stream_df, feed.stored(stream_df.columns))
    day_tables.declare(projected_df.schema)
    publish(store, feed)
    register_day_views = partial(
        name_day_tables, store, feed.table_prefix, day_tables.columns
    )
    return append_stream(
        store,
        f"{feed.name}_load",
        projected_df,
        {day_tables: lambda batch_df: batch_df},
        every,
        register_day_views,
    )


def load_deduplicated_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    columns: Sequence[str] = SWITCH_MESSAGE_COLUMNS,
    every: str | None = None,
) -> StreamingQuery:
    """Append `columns` of each message to the `name` day tables, skipping exact duplicates.

    Corrections differ in at least one column and are kept, as are all rows without a message ID.
    Deduplicating against the day tables catches duplicates however late they arrive, even across restarts.
    Retention also bounds that history, whereas a state store without a watermark grows indefinitely.
    """
    day_tables = store.day_tables(name)

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        is_missing_id = col(MESSAGE_KEY).isNull()
        return _filter_new_messages(
            day_tables, batch_df.filter(~is_missing_id)
        ).unionByName(batch_df.filter(is_missing_id))

    routes = {day_tables: deduplicate_batch}
    return append_stream(
        store,
        f"{name}_without_repeats",
        project(stream_df, columns),
        routes,
        every,
        cached=True,
    )


def _filter_new_messages(day_tables: StoredTable, messages_df: DataFrame) -> DataFrame:
    """Return the distinct messages that are not already stored.

    The scan is pruned to the incoming messages' days and ID range. If there are few enough IDs to
    broadcast, a semi join further reduces it to stored rows with a matching ID.
    """
    if not day_tables.partitions():
        return messages_df.distinct()
    agg_exprs = (
        count("*"),
        collect_set(DAY_COLUMN),
        F.min(MESSAGE_KEY),
        F.max(MESSAGE_KEY),
    )
    row_count, days, min_id, max_id = messages_df.agg(*agg_exprs).first()
    existing_df = day_tables.read(days).filter(col(MESSAGE_KEY).between(min_id, max_id))
    if row_count <= BROADCAST_KEYS:
        existing_df = existing_df.join(
            broadcast(messages_df.select(MESSAGE_KEY)), MESSAGE_KEY, "left_semi"
        )
    return anti_join(messages_df.distinct(), project(existing_df, messages_df.columns))


def split_trips(
    store: Store,
    trips_df: DataFrame,
    month: int,
    prefix: str = TRIPS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each trip in `month` (yyyyMM) to the table for its pickup day and quarantine all other trips."""
    day_tables = store.day_tables(prefix)
    quarantine = store.table(Layer.QUARANTINE, prefix, key="split_month")
    days = month_days(month)
    in_month = within_days(col(PICKUP), days[0], days[-1])
    should_quarantine = col(PICKUP).isNull() | ~in_month
    routes = {
        day_tables: lambda batch_df: with_pickup_day(batch_df.filter(in_month)),
        quarantine: lambda batch_df: batch_df.filter(should_quarantine).withColumn(
            quarantine.key, lit(month)
        ),
    }
    register_day_views = partial(
        name_day_tables, store, prefix, ["pickup_day", *trips_df.columns]
    )
    return append_stream(
        store,
        f"{prefix}_{month}_split",
        trips_df,
        routes,
        every,
        after_batch=register_day_views,
    )


def summarize_trip_tables(store: Store, prefix: str = TRIPS) -> DataFrame:
    """Return the row count and the first and last pickup time for each day table and the quarantine table."""
    valid_df = (
        store.day_tables(prefix)
        .read()
        .select(concat_ws("_", lit(prefix), DAY_COLUMN).alias("destination"), PICKUP)
    )
    quarantined_df = (
        store.table(Layer.QUARANTINE, prefix)
        .read()
        .select(lit("quarantine").alias("destination"), PICKUP)
    )
    return (
        valid_df.unionByName(quarantined_df)
        .groupBy("destination")
        .agg(
            count("*").alias("row_count"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )
