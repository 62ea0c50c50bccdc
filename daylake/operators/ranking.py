"""Row numbering, pagination and top-N without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, struct

from daylake.errors import SettingsError
from daylake.operators.checkpoint import Checkpoints

# Up to this offset + limit, a page is computed by merging each partition's top rows in a single task.
SHALLOW_PAGE_ROWS = 10_000


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add `position`, the one-based row number within each group.

    Rows are range-partitioned, so a large group spans many similarly sized partitions. They are numbered
    within each partition and offset by the group's row count in earlier partitions. Range bounds are
    sampled, so the partitioned data is checkpointed to ensure both steps see the same ranges.
    """
    partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = Checkpoints(df.sparkSession).save(
        partitioned_df.withColumn("_group", struct(*group_by, lit(0)))
    )

    cumulative_window = Window.partitionBy("_group").orderBy("_range")
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .count()
        .select(
            "_group",
            "_range",
            (F.sum("count").over(cumulative_window) - col("count")).alias("_offset"),
        )
    )
    local_row_number = row_number().over(
        Window.partitionBy("_group", "_range").orderBy(*order_by)
    )
    return partitioned_df.join(offsets_df, ["_group", "_range"]).select(
        *df.columns, (col("_offset") + local_row_number).alias("position")
    )


def paginate(
    df: DataFrame, order_by: Sequence[Column], offset: int = 0, limit: int = 100
) -> DataFrame:
    """Skip `offset` rows and return the next `limit`, each with its global `position`.

    Consecutive pages have no gaps or overlaps as long as `order_by` has no ties.
    """
    if offset < 0 or limit < 0:
        raise SettingsError("a page's offset and limit can't be negative")
    if offset + limit > SHALLOW_PAGE_ROWS:
        return with_row_number(df, [], order_by).filter(
            col("position").between(offset + 1, offset + limit)
        )
    position = row_number().over(Window.orderBy(*order_by)).cast("long") + offset
    return (
        df.orderBy(*order_by)
        .offset(offset)
        .limit(limit)
        .withColumn("position", position)
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group with their `position`.

    For small limits, Spark's window group limit optimization keeps only each task's top rows per group
    before the shuffle. Beyond its threshold, range-partitioned row numbering is used instead.
    """
    if limit < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            "position",
            row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    else:
        ranked_df = with_row_number(df, group_by, order_by)
    return ranked_df.filter(col("position") <= limit).withColumn(
        "position", col("position").cast("int")
    )
