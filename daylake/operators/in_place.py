"""Shuffle-free partitioned writes for input files that are already clustered by day."""

from __future__ import annotations

from collections.abc import Collection
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, spark_partition_id

from daylake.days import DAY_COLUMN
from daylake.operators.union import union_all
from daylake.session import rebind_to_session, new_session_with_setting

# Maximum open output files per task. Each buffers several MB, so more would cost more than the sort they avoid.
MAX_OPEN_FILES = 5

# At this average number of days per task, rows are read by about three scans. Beyond that, a shuffle is cheaper.
MEAN_DAYS_PER_TASK = 12

# Output file budget: a fixed number per day regardless of size, plus one per ROWS_PER_EXTRA_FILE rows.
SMALL_FILES_PER_DAY = 12
ROWS_PER_EXTRA_FILE = 100_000


def prepare_shuffle_free_write(
    df: DataFrame, days: Collection[int]
) -> DataFrame | None:
    """Prepare a scan of `days` for a day-partitioned write without a shuffle or sort.

    A pass over the day column counts the days in each task, and thus the files it would write. Concurrent
    writers keep these files open, so Spark doesn't have to sort the task's whole input by day. If a task
    has more than `MAX_OPEN_FILES` days, each batch of that many days gets its own scan, which skips
    non-matching row groups. Returns None if the input is so poorly clustered that a shuffle is better:
    either many scans would read the same rows, or the write would produce too many small files.
    """
    task_stats_df = df.groupBy(spark_partition_id()).agg(
        count_distinct(DAY_COLUMN).alias("days"), count("*").alias("rows")
    )
    summary_df = task_stats_df.agg(
        F.max("days"), avg("days"), F.sum("days"), F.sum("rows")
    )
    max_days, mean_days, file_count, row_count = summary_df.fillna(0).first()
    if (
        mean_days > MEAN_DAYS_PER_TASK
        or file_count
        > SMALL_FILES_PER_DAY * len(days) + row_count / ROWS_PER_EXTRA_FILE
    ):
        return None

    # Spark falls back to sorting as soon as a task reaches this limit.
    write_session = new_session_with_setting(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES + 1
    )
    if max_days > MAX_OPEN_FILES:
        df = union_all(
            df.filter(col(DAY_COLUMN).isin(*batch))
            for batch in batched(sorted(days), MAX_OPEN_FILES)
        )
        # Co-partitioned scans, such as those of a bucketed table, would otherwise be merged into the same tasks.
        write_session.conf.set("spark.sql.unionOutputPartitioning", False)
    return rebind_to_session(write_session, df)
