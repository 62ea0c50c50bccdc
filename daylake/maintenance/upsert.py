"""Upsert late-arriving and corrected records into stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, count

from daylake.config import Feed
from daylake.operators.checkpoint import Checkpoints
from daylake.operators.daily import get_distinct_days
from daylake.operators.latest import keep_max_per_key
from daylake.operators.lookup import BROADCAST_KEYS, semi_join, anti_join
from daylake.operators.projection import project
from daylake.plans.publish import publish
from daylake.store import Layer, Store, StoredTable

MESSAGE_KEY = "msg_unique_id_enrich"
VERSION_ORDER_COLUMNS = ("processed_timestamp", "file_id", "line_number")


def upsert(
    table: StoredTable, changes_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> None:
    """Merge `changes_df` into the table, keeping each key's latest row by `order`, whether stored or incoming.

    Changes may arrive out of order or more than once. Only the affected partitions are rewritten.
    If the partition column isn't one of the keys, an update may move a row to another partition,
    so the key columns are scanned to locate the old version.

    If the changed keys are few enough to broadcast, unmatched stored rows are copied without a shuffle.
    """
    table.declare(changes_df.schema)
    latest_df = keep_max_per_key(changes_df, keys, order)
    if not table.partitions():
        table.replace(latest_df)
        return

    checkpoints = Checkpoints(table.spark)
    latest_df = checkpoints.save(latest_df)
    key_count, affected_partitions = latest_df.agg(
        count("*"), collect_set(table.key)
    ).first()
    use_broadcast = key_count <= BROADCAST_KEYS
    changed_keys_df = (
        broadcast(latest_df.select(*keys)) if use_broadcast else latest_df.select(*keys)
    )
    if table.key not in keys:
        matched_partitions = (
            semi_join(table.read(), changed_keys_df)
            .select(table.key)
            .distinct()
            .collect()
        )
        affected_partitions = {
            *affected_partitions,
            *(partition for (partition,) in matched_partitions),
        }

    stored_df = table.read(affected_partitions)
    candidates_df = (
        semi_join(stored_df, changed_keys_df) if use_broadcast else stored_df
    )
    merged_df = keep_max_per_key(
        latest_df.unionByName(candidates_df, allowMissingColumns=True), keys, order
    )
    if use_broadcast:
        merged_df = merged_df.hint("rebalance", table.key).unionByName(
            anti_join(stored_df, changed_keys_df)
        )
    table.replace(merged_df, affected_partitions, clustered=use_broadcast)
    checkpoints.release()


def merge_corrections(
    store: Store,
    feed: Feed,
    batch_df: DataFrame,
    key: str = MESSAGE_KEY,
    order: Sequence[str] = VERSION_ORDER_COLUMNS,
) -> None:
    """Upsert a batch into the feed's day tables, keeping only the latest version of each message.

    Rows with a null key go to the feed's quarantine table.
    """
    feed.require_no_limit()
    changes_df = project(batch_df, feed.stored(batch_df.columns))
    is_null_key = col(key).isNull()
    _append_to_quarantine(
        store.table(Layer.QUARANTINE, f"{feed.table_prefix}_keyless"),
        changes_df.filter(is_null_key),
    )
    upsert(store.feed_tables(feed), changes_df.filter(~is_null_key), [key], order)
    publish(store, feed)


def _append_to_quarantine(quarantine: StoredTable, df: DataFrame) -> None:
    """Append only the rows that aren't already quarantined, so replaying a batch is idempotent."""
    if quarantine.partitions() and set(df.columns) <= set(quarantine.columns):
        df = anti_join(df, project(quarantine.read(get_distinct_days(df)), df.columns))
    quarantine.append(df)
