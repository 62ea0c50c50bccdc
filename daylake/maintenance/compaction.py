"""Compact partitions fragmented by appends into a few evenly sized files."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr

from daylake.operators.checkpoint import Checkpoints
from daylake.operators.inline import inline_table
from daylake.quoting import identifier
from daylake.store import StoredTable
from daylake.store.table import PartitionKey

ROWS_PER_FILE = 1_000_000

# Broadcast the file list up to this many files (about 100 MB). A longer list requires a second shuffle.
BROADCAST_FILES = 1_000_000


class _PartitionStats(NamedTuple):
    """A partition's current file and row counts, and its target file count."""

    partition: PartitionKey
    files: int
    rows: int
    largest_file: int
    files_needed: int


def list_data_files(table: StoredTable) -> DataFrame:
    """List the table's non-empty data files with their partition and row count (`file_rows`)."""
    file_name = col("_metadata.file_name").alias("data_file")
    return table.read().groupBy(table.key, file_name).agg(count("*").alias("file_rows"))


def compact(table: StoredTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Compact each partition into the fewest evenly sized files of at most `rows_per_file` rows.

    Partitions already at the target file count are skipped unless a file is oversized. Rows are
    assigned to output files by position rather than by value, so hot keys and duplicate rows
    can't skew file sizes. Old files are deleted only after the new ones are committed.

    Returns `files_before`, `files_after` and `largest_file_rows` per partition.
    """
    checkpoints = Checkpoints(table.spark)
    partition_column = table.key
    row_offset = F.sum("file_rows").over(
        Window.partitionBy(partition_column).orderBy("data_file")
    ) - col("file_rows")
    files_df = checkpoints.save(
        list_data_files(table).withColumn("_first_row", row_offset)
    )
    files_needed = ceil(F.sum("file_rows") / rows_per_file)
    stats_df = files_df.groupBy(partition_column).agg(
        count("*"), F.sum("file_rows"), F.max("file_rows"), files_needed
    )
    partition_stats = [_PartitionStats(*row) for row in stats_df.collect()]
    if to_compact := [
        stats
        for stats in partition_stats
        if stats.files > stats.files_needed or stats.largest_file > rows_per_file
    ]:
        table.replace(
            _repartition_for_compaction(table, files_df, to_compact),
            [stats.partition for stats in to_compact],
            clustered=True,
        )
    checkpoints.release()

    before_df = _build_partition_lookup(
        table,
        [(stats.partition, stats.files) for stats in partition_stats],
        "files_before int",
    )
    after_aggs = count("*").cast("int").alias("files_after"), F.max("file_rows").alias(
        "largest_file_rows"
    )
    return before_df.join(
        list_data_files(table).groupBy(partition_column).agg(*after_aggs),
        partition_column,
    )


def _repartition_for_compaction(
    table: StoredTable, files_df: DataFrame, to_compact: Sequence[_PartitionStats]
) -> DataFrame:
    """Read the `to_compact` partitions and repartition them into one task per output file."""
    *task_offsets, num_tasks = accumulate(
        (stats.files_needed for stats in to_compact), initial=0
    )
    targets_df = _build_partition_lookup(
        table,
        [
            (stats.partition, stats.rows, stats.files_needed, offset)
            for stats, offset in zip(to_compact, task_offsets, strict=True)
        ],
        "_rows bigint, _files int, _first_task int",
    )
    files_df = files_df.join(targets_df, table.key)
    if sum(stats.files for stats in to_compact) <= BROADCAST_FILES:
        files_df = broadcast(files_df)
    task_id = expr("int(_first_task + (_first_row + _row) * _files div _rows)").alias(
        "_task"
    )
    return (
        table.read(stats.partition for stats in to_compact)
        .selectExpr(
            "*", "_metadata.file_name AS data_file", "_metadata.row_index AS _row"
        )
        .join(files_df, [table.key, "data_file"])
        .select(*map(identifier, table.columns), task_id)
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def _build_partition_lookup(
    table: StoredTable, rows: Sequence[tuple], values_ddl: str
) -> DataFrame:
    key_ddl = table.read().select(table.key).schema.toDDL()
    return inline_table(table.spark, rows, f"{key_ddl}, {values_ddl}")
