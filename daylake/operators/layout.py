"""Write Parquet with configurable partitioning, distribution and local sort order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when

from daylake.config import Layout


def apply_layout(df: DataFrame, layout: Layout, clustered: bool = False) -> DataFrame:
    """Repartition and sort `df` for writing, using at most one shuffle.

    With distribution columns, rows are range-partitioned on the partition and distribution columns. A hot
    key is then spread over as many tasks as it has partitions, each task writes one or two large files
    instead of a small one per partition, and lookups can skip files by key range. Otherwise, partitions
    are rebalanced by size, unless each task already holds only a few of them (`clustered`).

    The sort starts with the partition columns so that the writer doesn't need to sort again.
    """
    if layout.distribute_by:
        df = df.repartitionByRange(
            *dict.fromkeys(layout.partition_by + layout.distribute_by)
        )
    elif layout.partition_by and not clustered:
        df = df.hint("rebalance", *layout.partition_by)
    if layout.local_sort:
        df = df.sortWithinPartitions(
            *dict.fromkeys(layout.partition_by + layout.local_sort)
        )
    return df


def write_with_layout(
    df: DataFrame, output_dir: str, layout: Layout, clustered: bool = False
) -> None:
    """Write `df` to a new directory. Rows with the same partition and distribution keys share a file.

    Partition paths can't distinguish an empty string from null, so an empty string in a partition column
    fails the write instead of being read back as null.
    """
    for name, dtype in df.dtypes:
        if dtype == "string" and name in layout.partition_by:
            error_expr = raise_error(f"can't partition by {name}: it holds empty text")
            df = df.withColumn(
                name, when(col(name) == "", error_expr).otherwise(col(name))
            )
    writer = apply_layout(df, layout, clustered).write
    if layout.distribute_by:
        # A session-level maxRecordsPerFile would split a key's rows across files.
        writer = writer.option("maxRecordsPerFile", 0)
    writer.partitionBy(*layout.partition_by).parquet(output_dir)


def with_file_position(parquet_df: DataFrame) -> DataFrame:
    """Add each row's Parquet file path and its zero-based index within that file."""
    return parquet_df.select(
        "*",
        col("_metadata.file_path").alias("data_file"),
        col("_metadata.row_index").alias("row_in_file"),
    )
