"""Truncate lineage by checkpointing DataFrames to the cluster's shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daylake.files import RunFileSystem, get_shared_work_dir


class Checkpoints:
    """Parquet checkpoints for the intermediate results of one job.

    A checkpoint survives executor loss. Its actual size is also known, so the planner can choose
    correctly between a broadcast join and a shuffle join.
    """

    compression = "snappy"

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._files = RunFileSystem(spark)
        self._folders: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back to truncate its lineage."""
        checkpoint_dir = self._files.new_folder(
            get_shared_work_dir(self._spark), "daylake_step"
        )
        self._folders.append(checkpoint_dir)
        df.write.parquet(checkpoint_dir, compression=self.compression)
        return self._spark.read.schema(df.schema).parquet(checkpoint_dir)

    def release(self, keep_last: int = 0) -> None:
        """Delete all checkpoints except the latest `keep_last`."""
        while len(self._folders) > keep_last:
            self._files.remove_own(self._folders.pop(0))
