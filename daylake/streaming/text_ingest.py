"""Streaming ingestion of trip text files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    replace,
    substring_index,
    to_date,
    url_decode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from daylake.days import DAY_COLUMN
from daylake.functions.days import date_to_key
from daylake.functions.measures import sum_money
from daylake.functions.text import to_amount, to_timestamp
from daylake.quoting import identifier
from daylake.sources.text import BLANK_LINE, TextFormat
from daylake.store import Layer, Store
from daylake.streaming.runner import append_stream, file_stream

TRIP_TEXT = TextFormat(
    columns=("pickup_time", "pickup_zone", "total_amount", "payment_type", "remark")
)
LANDED_TRIPS = "landed_trips"


def text_stream(
    spark: SparkSession,
    path: str,
    text_format: TextFormat = TRIP_TEXT,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the lines of files that arrive in a folder, adding `file_path` (folder/name) and `landed_on`."""
    schema = text_format.schema(spark, path)
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    escaped_path = replace(
        substring_index("_metadata.file_path", "/", -2), lit("+"), lit("%2B")
    )
    metadata_columns = (
        url_decode(escaped_path).alias("file_path"),
        date_to_key(to_date("_metadata.file_modification_time")).alias("landed_on"),
    )

    def read_stream(session: SparkSession) -> DataFrame:
        non_blank_df = (
            session.readStream.schema(schema)
            .options(**text_format.options(), **rate_limit_options)
            .csv(path)
        )
        blank_df = (
            session.readStream.options(lineSep="\n", **rate_limit_options)
            .text(path)
            .filter(BLANK_LINE)
        )
        blank_df = blank_df.select(expr(text_format.fields(schema)), *metadata_columns)
        return non_blank_df.select(
            *map(identifier, schema.names), *metadata_columns
        ).union(blank_df)

    return file_stream(spark, read_stream)


def ingest_trip_lines(
    store: Store, lines_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Parse each line's pickup time and amount, and append valid lines to the LANDED_TRIPS day tables.

    Invalid lines are quarantined unchanged, with their source file and rejection reason.
    """
    day_tables = store.day_tables(LANDED_TRIPS)
    quarantine = store.table(Layer.QUARANTINE, LANDED_TRIPS, key="landed_on")
    pickup_time = to_timestamp(col("pickup_time"))
    amount = to_amount(col("total_amount"), signed=True)
    reject_reason = when(pickup_time.isNull(), "bad_time").when(
        amount.isNull(), "bad_amount"
    )
    typed_columns = {
        "pickup_time": pickup_time,
        "total_amount": amount,
        DAY_COLUMN: date_to_key(pickup_time.cast("date")),
    }
    routes = {
        day_tables: lambda batch_df: batch_df.filter(
            reject_reason.isNull()
        ).withColumns(typed_columns),
        quarantine: lambda batch_df: batch_df.filter(
            reject_reason.isNotNull()
        ).withColumn("reject_reason", reject_reason),
    }
    return append_stream(store, LANDED_TRIPS, lines_df, routes, every)


def summarize_ingested_files(store: Store) -> DataFrame:
    """Return the accepted and rejected line counts and the total accepted amount for each ingested file."""
    accepted_df = (
        store.day_tables(LANDED_TRIPS).read().select("file_path", "total_amount")
    )
    rejected_df = store.table(Layer.QUARANTINE, LANDED_TRIPS).read().select("file_path")
    return (
        accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            count("total_amount").alias("accepted_lines"),
            count_if(col("total_amount").isNull()).alias("rejected_lines"),
            sum_money("total_amount").alias("total_amount"),
        )
    )
