"""Job history reports: materialization builds, dataset reads and job durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
)

from daylake.functions.days import seconds_between
from daylake.functions.measures import coalesce_zero, total
from daylake.operators.ranking import paginate
from daylake.operators.substring import join_on_substring
from daylake.sources.tables import read_table, read_tables
from daylake.store.job_log import BUILD_JOB, READ_JOBS

TIMEOUT_SECONDS = 7200


def explode_dataset_reads(jobs: DataFrame) -> DataFrame:
    """Explode each read job's `[path, path]` list into one row per distinct dataset, with the submission time."""
    paths = split(translate("queried_datasets", "[]", ""), ",")
    datasets = array_distinct(transform(paths, lambda path: trim(path)))
    read_jobs = jobs.filter(col("query_type").isin(*READ_JOBS))
    return read_jobs.select(explode(datasets).alias("dataset_name"), "submitted_ts")


def get_latest_builds(registry: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the latest matching build job and the match count for each registered dataset.

    A job matches if the dataset name is a literal substring of its dataset list, so a longer path that
    starts with the name also matches. Each distinct list is searched only once.
    """
    datasets = registry.select("dataset_name").distinct()
    builds = (
        jobs.filter(col("query_type") == BUILD_JOB)
        .groupBy("queried_datasets")
        .agg(
            F.max(struct("submitted_ts", "job_id")).alias("newest"),
            count("*").alias("jobs"),
        )
    )
    matched_builds = (
        join_on_substring(builds, "queried_datasets", datasets, "dataset_name")
        .groupBy("dataset_name")
        .agg(F.max("newest").alias("newest"), F.sum("jobs").alias("jobs"))
    )
    return datasets.join(matched_builds, "dataset_name", "left").select(
        "dataset_name",
        "newest.job_id",
        "newest.submitted_ts",
        coalesce_zero("jobs").alias("matching_jobs"),
    )


def summarize_job_history(
    jobs: DataFrame, timeout_seconds: int = TIMEOUT_SECONDS
) -> DataFrame:
    """Compute job, failure and timeout counts and median and maximum duration per day and job type.

    The median is exact. It is computed from a histogram of whole seconds, which avoids sorting all of
    a day's jobs or collecting them in one partition.
    """
    start = col("submitted_ts")
    end = col("final_state_ts")
    seconds = col("seconds")
    group_keys = ["submit_day", "query_type"]
    histogram = jobs.groupBy(
        start.cast("date").alias("submit_day"),
        "query_type",
        when(end >= start, seconds_between(start, end).cast("long")).alias("seconds"),
    ).agg(
        count("*").alias("jobs"),
        count_if(col("status").isin("FAILED", "CANCELED")).alias("failed"),
    )

    timed_count = when(seconds.isNotNull(), col("jobs"))
    window = Window.partitionBy(*group_keys)
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum(timed_count).over(window.orderBy(seconds)),
            "timed": F.sum(timed_count).over(window),
        }
    )
    lower_median = F.min(when(2 * col("up_to") >= col("timed"), seconds))
    upper_median = F.min(when(2 * col("up_to") > col("timed"), seconds))
    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("jobs").alias("jobs"),
        F.sum("failed").alias("failed_jobs"),
        total(when(seconds > timeout_seconds, col("jobs"))).alias("overdue_jobs"),
        ((lower_median + upper_median) / 2).alias("median_seconds"),
        F.max(seconds).alias("max_seconds"),
    )


def get_job_history_page(jobs: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return one page of the job history, most recent job first."""
    sort_order = [desc("submitted_ts"), desc("job_id")]
    detail_cols = ["submitted_ts", "query_type", "queried_datasets", "status"]
    return paginate(
        jobs.select("job_id", *detail_cols), sort_order, offset, limit
    ).select("job_id", "position", *detail_cols)


def latest_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest materialization job for each registered dataset."""
    return get_latest_builds(
        *read_tables(spark, data_dir, ["reflection_registry", "jobs_recent"]).values()
    )


def job_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the full job history."""
    return summarize_job_history(read_table(spark, data_dir, "jobs_recent"))


def result_page(
    spark: SparkSession, data_dir: str, offset: int = 100, limit: int = 100
) -> DataFrame:
    """Fetch a page of the job history."""
    return get_job_history_page(
        read_table(spark, data_dir, "jobs_recent"), offset, limit
    )
