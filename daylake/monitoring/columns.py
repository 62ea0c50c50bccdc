"""Column profiling for the feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, trim, when
from pyspark.sql.types import StringType

from daylake.feeds import ADJUSTMENTS, SUBSCRIPTIONS
from daylake.functions.days import month_key, text_to_date, text_to_key
from daylake.functions.measures import coalesce_zero
from daylake.operators.inline import inline_table
from daylake.operators.union import union_all
from daylake.quoting import identifier
from daylake.sources.tables import read_table

# Spark skips whole-stage codegen for scans of over 100 columns. Narrower scans read the same bytes in total.
COLUMNS_PER_SCAN = 60


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column, plus blank count and max length for strings.

    All columns share one aggregation over (column, value). A separate distinct count per column would
    multiply the rows by the number of columns before any partial aggregation.
    """

    def unpivot(offset: int, columns: Sequence[str]) -> DataFrame:
        values_sql = ", ".join(f"string({identifier(name)})" for name in columns)
        exploded_df = df.selectExpr(
            f"posexplode(array({values_sql})) AS (position, value)"
        )
        return exploded_df.filter("value IS NOT NULL").withColumn(
            "position", col("position") + offset + 1
        )

    offsets = range(0, len(df.columns), COLUMNS_PER_SCAN)
    unpivoted_df = union_all(
        unpivot(offset, df.columns[offset : offset + COLUMNS_PER_SCAN])
        for offset in offsets
    )
    value, count = col("value"), col("count")
    stats_df = (
        unpivoted_df.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum(count).alias("filled"),
            F.count(value).alias("values"),
            F.sum(when(trim(value) == "", count)).alias("blanks"),
            F.max(length(value)).alias("longest"),
        )
    )
    columns_df = inline_table(
        df.sparkSession,
        [
            (field.name, position, isinstance(field.dataType, StringType))
            for position, field in enumerate(df.schema, 1)
        ],
        "column_name string, position int, is_text boolean",
    )
    return columns_df.join(stats_df, "position", "left").select(
        "column_name",
        "position",
        (df.count() - coalesce_zero("filled")).alias("null_count"),
        coalesce_zero("values").alias("distinct_count"),
        when(col("is_text"), coalesce_zero("blanks")).alias("blank_count"),
        when(col("is_text"), col("longest")).alias("max_length"),
    )


def profile_day_formats(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct date string in `column` with its row count and, if valid, its parsed date."""
    parsed_date = text_to_date(col(column))
    return (
        df.groupBy(column)
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "day_key": text_to_key(col(column)),
                "day_date": parsed_date,
                "month_key": month_key(parsed_date),
            }
        )
    )


def feed_column_profile(
    spark: SparkSession, data_dir: str, table: str = ADJUSTMENTS
) -> DataFrame:
    """Profile a feed to help choose its display columns."""
    return profile_columns(read_table(spark, data_dir, table))


def normalize_day_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date strings of subscription events and show which are invalid."""
    return profile_day_formats(read_table(spark, data_dir, SUBSCRIPTIONS), "dt")
