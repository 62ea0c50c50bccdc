"""Shared test helpers."""

import inspect
import math
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
from pyspark.sql.functions import col, raise_error, when

from daylake import Feed, Store
from daylake.operators.inline import inline_table
from daylake.sources.feeds import Source, folder_source
from daylake.store import Layer

EVENTS_SCHEMA = "msisdn_key bigint, note string, secret string, tbl_dt int"


def comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}") if math.isfinite(value) else repr(value)
    return value


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset for order-independent comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(comparable, row)) for row in rows)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def sql_file(query):
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def assert_agrees_with_sql(spark, query, data_dir):
    actual_df = query(spark, data_dir)
    expected = connect_duckdb(data_dir).execute(
        sql_file(query).read_text(encoding="utf-8")
    )
    assert actual_df.columns == [column[0] for column in expected.description]
    assert to_multiset(actual_df) == to_multiset(expected.fetchall())


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def largest_shuffle(spark):
    """Yield a function returning the maximum shuffle records written by any stage since entering the context."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().nextJobId()

    def get_max_shuffle_records():
        context.listenerBus().waitUntilEmpty()
        jobs = map(
            tracker.getJobInfo, range(first_job_id, context.dagScheduler().nextJobId())
        )
        stage_ids = [
            stage_id
            for job in jobs
            if job
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        ]
        return max(
            context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )

    yield get_max_shuffle_records


@contextmanager
def widest_stage(spark):
    """Yield a function returning the maximum task count of any stage since entering the context."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().nextJobId()

    def get_max_task_count():
        context.listenerBus().waitUntilEmpty()
        jobs = map(
            tracker.getJobInfo, range(first_job_id, context.dagScheduler().nextJobId())
        )
        stages = [
            tracker.getStageInfo(stage_id)
            for job in jobs
            if job
            for stage_id in job.stageIds
        ]
        return max(stage.numTasks for stage in stages if stage)

    yield get_max_task_count


def get_physical_plan(df):
    """Return the physical plan as text. This is the final plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def local(location):
    return Path(urlparse(location).path)


def data_files(location):
    """Map each Parquet file under `location` to its modification time."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in local(location).rglob("*.parquet")
        if file.is_file()
    }


def days_on_disk(store, layer, name):
    return sorted(
        {
            int(path.name.partition("=")[2])
            for path in local(store.location(layer, name)).rglob("tbl_dt=*")
        }
    )


def reopen_store(store):
    """Reopen the store as a new run would, with an empty catalog and no files written by that run."""
    name = f"later_{uuid.uuid4().hex}"
    return Store(store.spark, store.root, name, timedelta(), database_prefix=f"{name}_")


def events_feed(name="events", **settings):
    return Feed(
        name,
        "events",
        name,
        name,
        **{"display": ("msisdn_key", "note", "tbl_dt")} | settings,
    )


def events_source(store, rows):
    """Append (subscriber, note, day) rows to the store's day-partitioned test source and return the source."""
    events_df = inline_table(
        store.spark,
        [(key, note, "hidden", day) for key, note, day in rows],
        EVENTS_SCHEMA,
    )
    data_dir = store.location("test", "data")
    events_df.coalesce(1).write.mode("append").partitionBy("tbl_dt").parquet(
        f"{data_dir}/events.parquet"
    )
    return folder_source(store, data_dir, "events")


def inject_read_failure(df, condition, column):
    """Return a DataFrame that fails the job when `column` is read for a row matching `condition`."""
    return df.withColumn(
        column, when(condition, raise_error("unreadable row")).otherwise(col(column))
    )


def source_failing_on(store, source, day):
    """Wrap the test source in a view that raises an error when `day` is read."""
    source.reveal()
    note_expr = f"CASE WHEN tbl_dt = {day} THEN raise_error('unreadable day') ELSE note END AS note"
    store.catalog.put_view(
        Layer.SOURCE,
        "failing",
        f"SELECT msisdn_key, {note_expr}, secret, tbl_dt FROM {source.table}",
    )
    return Source.of(store.spark, store.catalog.name(Layer.SOURCE, "failing"))
