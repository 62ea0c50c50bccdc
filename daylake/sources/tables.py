"""Read tables from a data directory with one Parquet file or folder per table, named NAME.parquet."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from daylake.concurrency import run_concurrently
from daylake.errors import MissingSourceError
from daylake.files import RunFileSystem


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    if not RunFileSystem(spark).exists(path):
        raise MissingSourceError(f"{path} doesn't exist")
    return spark.read.parquet(path)


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple tables into a dict keyed by name, listing their files concurrently."""
    names = list(names)
    tables = run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )
    return dict(zip(names, tables, strict=True))
