"""SparkSession setup for the CLI and per-job config overrides. Library functions accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from daylake.files import unique_name

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed day partitions in writes and hot keys in joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site per column is costly on feeds with over a hundred columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No session adds its own JARs, so all sessions can share one class loader and its compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, listing paths on the driver is faster than launching a job with one task per path.
LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("daylake").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def new_session_with_setting(spark: SparkSession, key: str, value: int) -> SparkSession:
    """Create a session that copies the configuration of `spark` and overrides one setting."""
    new_session = spark.newSession()
    for conf_entry in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(*conf_entry)
    new_session.conf.set(key, value)
    return new_session


def rebind_to_session(target_session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind `df` to `target_session` so that its jobs run with that session's configuration."""
    source_session = df.sparkSession
    view_name = unique_name("moved")
    df.createGlobalTempView(view_name)
    try:
        return target_session.table(
            f"{source_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        source_session.catalog.dropGlobalTempView(view_name)
