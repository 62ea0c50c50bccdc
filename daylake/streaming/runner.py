"""Helpers for starting streaming queries that write to a store."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from daylake.concurrency import run_concurrently
from daylake.maintenance.upsert import upsert
from daylake.session import rebind_to_session, new_session_with_setting
from daylake.store import Store, StoredTable
from daylake.store.table import Batch

# File listing for a micro-batch uses one task per core, or this many if the cluster has fewer cores.
LISTING_TASKS = 32

_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def file_stream(
    spark: SparkSession, read_stream: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Open a file stream with `read_stream`, limiting the file listing parallelism of each micro-batch.

    By default Spark starts one task per file, and each task result is many times larger than the file status
    it carries. A source reads the limit from the session that opened it, so `read_stream` gets its own session.
    The stream still runs in `spark`, whose configuration is unchanged.
    """
    num_tasks = min(
        max(spark.sparkContext.defaultParallelism, LISTING_TASKS),
        int(spark.conf.get(_LISTING_PARALLELISM)),
    )
    return rebind_to_session(
        spark,
        read_stream(new_session_with_setting(spark, _LISTING_PARALLELISM, num_tasks)),
    )


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, reading each file once."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def append_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    routes: Mapping[StoredTable, Callable[[DataFrame], DataFrame]],
    every: str | None = None,
    after_batch: Callable[[], None] = lambda: None,
    cached: bool = False,
) -> StreamingQuery:
    """Apply each table's transform in `routes` to every micro-batch and append the result exactly once.

    Each table commits the batch ID together with the rows, so a batch replayed after a crash is appended
    only to tables that haven't committed it. The tables are created up front, and other runs may expire
    or compact them concurrently. With `cached`, each batch is persisted so its files are read only once.
    """
    for table, transform in routes.items():
        table.declare(
            transform(store.spark.createDataFrame([], stream_df.schema).limit(0)).schema
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint restarts batch IDs at 0, but under a different query ID.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch = Batch(f"{name}/{query_id}", batch_id)

        def append_batch(table: StoredTable) -> None:
            if not table.has_taken(batch):
                table.append(routes[table](batch_df), batch)

        if cached:
            batch_df.persist()
        try:
            run_concurrently(
                store.spark,
                lambda table: table.beside_others(lambda: append_batch(table)),
                routes,
            )
        finally:
            batch_df.unpersist()
        after_batch()

    return (
        _create_stream_writer(store, name, stream_df, every)
        .foreachBatch(process_batch)
        .start()
    )


def upsert_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    table: StoredTable,
    key_columns: Sequence[str],
    order: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into a table. A given key must always map to the same partition.

    Replaying a batch is idempotent. The table is created up front.
    """
    table.declare(stream_df.schema)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.beside_others(
            lambda: upsert(table, batch_df, [table.key, *key_columns], order)
        )

    return (
        _create_stream_writer(store, name, stream_df, every)
        .outputMode("update")
        .foreachBatch(upsert_batch)
        .start()
    )


def with_state_partitions(stream_df: DataFrame, num_partitions: int) -> DataFrame:
    """Rebind the stream to a new session in which queries use `num_partitions` state store partitions.

    A query takes this number from its session's shuffle partitions, which must not change for other jobs.
    """
    return rebind_to_session(
        new_session_with_setting(
            stream_df.sparkSession, "spark.sql.shuffle.partitions", num_partitions
        ),
        stream_df,
    )


def _create_stream_writer(
    store: Store, name: str, stream_df: DataFrame, every: str | None
) -> DataStreamWriter:
    return (
        stream_df.writeStream.queryName(f"{store.name}_{name}")
        .option("checkpointLocation", store.location("streams", name))
        .trigger(**{"processingTime": every} if every else {"availableNow": True})
    )
