"""Feed volume monitoring: total row counts, daily anomalies and hot subscriber keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    inline,
    lit,
    size,
    sort_array,
    spark_partition_id,
    when,
)

from daylake.days import DAY_COLUMN, span
from daylake.feeds import FEED_TABLES, FIRST_DAY, LAST_DAY, SUBSCRIBER_KEY
from daylake.operators.inline import inline_table
from daylake.operators.union import union_labelled
from daylake.sources.tables import read_tables

BASELINE_DAYS = 7
SKETCH_MERGE_GROUPS = 512


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, and its first and last day if it has a day column."""

    def summarize(df: DataFrame) -> DataFrame:
        day = col(DAY_COLUMN) if DAY_COLUMN in df.columns else lit(None).cast("int")
        return df.agg(
            F.count("*").alias("row_count"),
            (F.count("*") > 0).alias("has_rows"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )

    return union_labelled(tables, summarize, label="table_name")


def detect_volume_anomalies(
    feeds: Mapping[str, DataFrame], first: int, last: int
) -> DataFrame:
    """Compare each feed's daily row count with the median of the previous seven days.

    A day is 'empty' with no rows, 'low' below half the baseline, 'high' above twice it, and otherwise 'ok'.
    """
    feed_days_df = union_labelled(
        feeds,
        lambda df: df.select(DAY_COLUMN).filter(col(DAY_COLUMN).between(first, last)),
    )
    calendar_df = inline_table(
        feed_days_df.sparkSession,
        [(name, day) for name in feeds for day in span(first, last)],
        f"source_table string, {DAY_COLUMN} int",
    )
    counts_df = feed_days_df.groupBy(*calendar_df.columns).agg(
        F.count("*").alias("row_count")
    )
    volumes_df = calendar_df.join(counts_df, calendar_df.columns, "left").fillna(0)

    baseline_window = (
        Window.partitionBy("source_table")
        .orderBy(DAY_COLUMN)
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    sorted_counts = sort_array(collect_list("row_count").over(baseline_window))
    count = col("row_count")
    baseline = col("baseline")
    alert = (
        when(count == 0, "empty")
        .when(2 * count < baseline, "low")
        .when(count > 2 * baseline, "high")
    )
    median = when(
        size(sorted_counts) == BASELINE_DAYS, get(sorted_counts, BASELINE_DAYS // 2)
    )
    return volumes_df.withColumn("baseline", median).withColumn(
        "alert", alert.otherwise("ok")
    )


def find_hot_keys(feeds: Mapping[str, DataFrame], share: float = 0.01) -> DataFrame:
    """Find subscribers with at least `share` of a feed's rows. No result has less than half that share.

    Each task builds a fixed-size frequent-items sketch, so no keys are shuffled. The sketch is sized to
    keep the count error below a tenth of `share`. Sketches are merged in two stages so that no single
    task receives all of them.
    """
    top_k = int(2 / share)
    max_items_tracked = int(50 / share)
    sketches_df = (
        union_labelled(
            feeds,
            lambda df: df.select(SUBSCRIBER_KEY).filter(
                col(SUBSCRIBER_KEY).isNotNull()
            ),
        )
        .withColumn("merger", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("source_table", "merger")
        .agg(
            expr(
                f"approx_top_k_accumulate({SUBSCRIBER_KEY}, {max_items_tracked}) AS sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy("source_table")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("rows").alias("keyed_rows"),
        )
    )
    top_keys = inline(expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        SUBSCRIBER_KEY, "estimated_rows"
    )
    is_hot_key = col("estimated_rows") >= 0.75 * share * col("keyed_rows")
    return sketches_df.select("source_table", top_keys, "keyed_rows").filter(is_hot_key)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the feeds and the registry, as a quick check before and after loads."""
    return count_table_rows(
        read_tables(spark, data_dir, [*FEED_TABLES, "reflection_registry"])
    )


def feed_volume_alerts(
    spark: SparkSession, data_dir: str, first: int = FIRST_DAY, last: int = LAST_DAY
) -> DataFrame:
    """Flag empty, low-volume and high-volume days across all feeds."""
    return detect_volume_anomalies(
        read_tables(spark, data_dir, FEED_TABLES), first, last
    )


def approx_heavy_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys that would skew a copy distributed by subscriber."""
    return find_hot_keys(read_tables(spark, data_dir, FEED_TABLES))
