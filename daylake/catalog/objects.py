"""Catalog object reports: day tables, landing files, date gaps, freshness and retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    left,
    length,
    lit,
    lower,
    trim,
    upper,
    when,
)

from daylake.config import Retention
from daylake.config import TRUTHY_STRINGS
from daylake.days import DAY_COLUMN, LOOKBACK_DAYS, span, to_date
from daylake.feeds import FIRST_DAY, LAST_DAY
from daylake.functions.days import date_to_key, extract_date_suffix, text_to_date
from daylake.operators.lookup import skew_safe_join
from daylake.operators.ranking import with_row_number
from daylake.sources.tables import read_table, read_tables
from daylake.store.catalog import Layer, listed_schema
from daylake.store.copies import COPY_PREFIX

# Catalog schemas (or schema prefixes) for day tables, day views and landing files.
DAY_TABLE_SCHEMAS = f"{listed_schema(Layer.DAYS)}."
DAY_VIEW_SCHEMA = listed_schema(Layer.SLICES)
LANDING_SCHEMAS = "store.landing."


def object_path() -> Column:
    return concat_ws(".", "table_schema", "table_name")


def is_table() -> Column:
    return col("table_type") == "TABLE"


def is_view() -> Column:
    return col("table_type") == "VIEW"


def is_slice_view() -> Column:
    return is_view() & (lower("table_schema") == DAY_VIEW_SCHEMA)


def _filter_day_tables(catalog: DataFrame) -> DataFrame:
    day_tables = catalog.filter(
        is_table() & col("table_schema").startswith(DAY_TABLE_SCHEMAS)
    )
    return day_tables.select("table_schema", "table_name")


def _get_stored_days(catalog: DataFrame) -> DataFrame:
    day = text_to_date(extract_date_suffix(col("table_name")))
    return (
        _filter_day_tables(catalog)
        .select("table_schema", day.alias("day"))
        .dropna()
        .distinct()
    )


def build_day_table_listing(catalog: DataFrame) -> DataFrame:
    """Rank each feed's day tables by name, adding the table's date suffix and the feed's earliest day."""
    tables = _filter_day_tables(catalog).withColumn(
        DAY_COLUMN, extract_date_suffix(col("table_name")).cast("int")
    )
    earliest_days = tables.groupBy("table_schema").agg(
        F.min(DAY_COLUMN).alias("oldest_day")
    )
    ranked = with_row_number(tables, ["table_schema"], [col("table_name")])
    return skew_safe_join(ranked, earliest_days, "table_schema").select(
        "table_schema",
        "table_name",
        col("position").cast("int"),
        DAY_COLUMN,
        "oldest_day",
    )


def find_parquet_files(catalog: DataFrame) -> DataFrame:
    """List the .parquet files in each landing folder, with the folder's file count."""
    files = catalog.filter(
        col("table_schema").startswith(LANDING_SCHEMAS)
        & col("table_name").endswith(".parquet")
    ).select(col("table_schema").alias("folder"), col("table_name").alias("file_name"))
    return skew_safe_join(
        files,
        files.groupBy("folder").agg(count("*").alias("files_in_folder")),
        "folder",
    )


def find_day_gaps(catalog: DataFrame) -> DataFrame:
    """Return the gaps between each feed's stored days as date ranges to backfill."""
    previous_day = lag("day").over(Window.partitionBy("table_schema").orderBy("day"))
    return (
        _get_stored_days(catalog)
        .select(
            "table_schema",
            date_to_key(date_add(previous_day, 1)).alias("gap_start"),
            date_to_key(date_sub("day", 1)).alias("gap_end"),
            (datediff("day", previous_day) - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def compute_freshness(
    catalog: DataFrame, config: DataFrame, newest_due: int
) -> DataFrame:
    """Compute each feed's lag behind `newest_due`, the latest day that a run would load.

    `due_days` counts the missing days in the lookback window. `unreachable_days` counts the days between
    the feed's latest day and that window, which require a backfill. An active feed that should have day
    tables but has none is reported with all lookback days due and nulls for the other metrics.
    """
    is_active = lower(trim("is_active")).isin(*TRUTHY_STRINGS)
    expected_feeds = config.filter(
        is_active & ~col("elt_type").eqNullSafe("reflection")
    )

    def compute_lag_days(grace_days: int) -> Column:
        days = datediff(lit(to_date(newest_due)), F.max("day")) - grace_days
        return when(days < 0, 0).otherwise(days)

    in_lookback = datediff(lit(to_date(newest_due)), "day").between(
        0, LOOKBACK_DAYS - 1
    )
    return (
        _get_stored_days(catalog)
        .unionByName(
            expected_feeds.select(col("s3_folder_name").alias("table_schema")),
            allowMissingColumns=True,
        )
        .groupBy("table_schema")
        .agg(
            date_to_key(F.max("day")).alias("newest_day"),
            compute_lag_days(0).alias("days_behind"),
            (LOOKBACK_DAYS - count_if(in_lookback)).cast("int").alias("due_days"),
            compute_lag_days(LOOKBACK_DAYS).alias("unreachable_days"),
        )
    )


def check_objects_exist(
    config: DataFrame, catalog: DataFrame, registry: DataFrame, days: Sequence[int]
) -> DataFrame:
    """Check whether the view, day table and materialization exist for each configured feed and day in `days`."""
    feed_days = config.select("*", explode(lit(list(days))).alias(DAY_COLUMN)).select(
        col("table_name").alias("feed"),
        DAY_COLUMN,
        col("ref_schema_name").alias("view_schema"),
        concat_ws("_", "ref_view_name", DAY_COLUMN).alias("view"),
        col("s3_folder_name").alias("folder"),
        concat_ws("_", "s3_table_name", DAY_COLUMN).alias("day_table"),
    )
    expected_objects = feed_days.selectExpr(
        "feed",
        DAY_COLUMN,
        f"stack(3, 'VIEW', view_schema, view, 'TABLE', folder, day_table, 'COPY', '', '{COPY_PREFIX}' || view)"
        " AS (kind, place, name)",
    )
    materializations = registry.selectExpr(
        "'COPY' AS table_type", "'' AS table_schema", "reflection_name AS table_name"
    )
    existing_objects = catalog.select(*materializations.columns).unionByName(
        materializations
    )
    matches = existing_objects.join(
        expected_objects,
        (col("table_type") == col("kind"))
        & (upper("table_schema") == upper("place"))
        & (upper("table_name") == upper("name")),
    )
    is_exact_match = (col("table_schema") == col("place")) & (
        col("table_name") == col("name")
    )
    object_type = col("kind")
    existence_flags = matches.groupBy("feed", DAY_COLUMN).agg(
        bool_or((object_type == "VIEW") & is_exact_match).alias("view_exists"),
        bool_or(object_type == "VIEW").alias("view_exists_any_case"),
        bool_or((object_type == "TABLE") & is_exact_match).alias("table_exists"),
        bool_or((object_type == "COPY") & is_exact_match).alias("copy_exists"),
    )
    return (
        feed_days.select("feed", DAY_COLUMN)
        .join(existence_flags, ["feed", DAY_COLUMN], "left")
        .fillna(False)
    )


def preview_cleanup(catalog: DataFrame, config: DataFrame, as_of: int) -> DataFrame:
    """Return the action that a cleanup on `as_of` would take for each day table and day view.

    The action is 'keep', 'drop' or 'stranded'. A 'stranded' object is past its retention period but outside
    the lookback window, so cleanup will never drop it. Unconfigured feeds use the default retention.
    """
    name = col("table_name")
    default_retention = Retention()
    day = text_to_date(extract_date_suffix(name))
    is_day_table = is_table() & lower("table_schema").startswith(DAY_TABLE_SCHEMAS)
    is_range = name.rlike(r"_[0-9]{8}_[0-9]{8}\z")
    feed_key = when(is_table(), col("table_schema")).otherwise(
        left(name, length(name) - 9)
    )
    objects = catalog.filter(
        (is_day_table | is_slice_view()) & day.isNotNull() & ~is_range
    ).select(
        "table_schema",
        "table_name",
        "table_type",
        lower(feed_key).alias("owner"),
        extract_date_suffix(name).cast("int").alias(DAY_COLUMN),
        datediff(lit(to_date(as_of)), day).alias("age_days"),
    )
    retention_rules = config.selectExpr(
        "stack(2, 'TABLE', lower(s3_folder_name), s3_keep_days, 'VIEW', lower(ref_view_name), ref_keep_days)"
        " AS (table_type, owner, keep)",
        "days_back_lookup",
    )
    retention_days = coalesce(
        "keep",
        when(is_table(), default_retention.table_days).otherwise(
            default_retention.copy_days
        ),
    )
    lookback = coalesce("days_back_lookup", lit(default_retention.lookback))
    age = col("age_days")
    action = (
        when(age < retention_days, "keep")
        .when(age < lookback, "drop")
        .otherwise("stranded")
    )
    return objects.join(retention_rules, ["table_type", "owner"], "left").select(
        "table_schema",
        "table_name",
        DAY_COLUMN,
        "age_days",
        retention_days.alias("keep_days"),
        action.alias("action"),
    )


def list_day_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the day tables of all feeds in the catalog."""
    return build_day_table_listing(read_table(spark, data_dir, "catalog_objects"))


def list_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Parquet files in the catalog's landing folders."""
    return find_parquet_files(read_table(spark, data_dir, "catalog_objects"))


def missing_day_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges for each feed in the catalog."""
    return find_day_gaps(read_table(spark, data_dir, "catalog_objects"))


def feed_freshness(
    spark: SparkSession, data_dir: str, newest_due: int = LAST_DAY
) -> DataFrame:
    """Show which feeds are stale and whether the next run can bring them up to date."""
    return compute_freshness(
        *read_tables(spark, data_dir, ["catalog_objects", "feed_config"]).values(),
        newest_due,
    )


def object_exists_check(
    spark: SparkSession, data_dir: str, first: int = FIRST_DAY, last: int = LAST_DAY
) -> DataFrame:
    """Check which objects of the configured feeds exist from day `first` through `last`."""
    tables = read_tables(
        spark, data_dir, ["feed_config", "catalog_objects", "reflection_registry"]
    )
    return check_objects_exist(*tables.values(), span(first, last))


def retention_plan(
    spark: SparkSession, data_dir: str, as_of: int = LAST_DAY
) -> DataFrame:
    """Preview a retention cleanup of the entire catalog."""
    return preview_cleanup(
        *read_tables(spark, data_dir, ["catalog_objects", "feed_config"]).values(),
        as_of,
    )
