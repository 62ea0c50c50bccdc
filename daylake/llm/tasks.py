"""Helpers for running vectorized code in Spark tasks and persisting its output so it survives executor loss."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daylake.errors import StoreError
from daylake.files import RunFileSystem, get_shared_work_dir, unique_name
from daylake.llm.arrays import split_by_size
from daylake.operators.checkpoint import Checkpoints

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Text is processed in slices of about this size, which keeps a task's arrays near 100 MB.
SLICE_BYTES = 3 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


class Checkpointer(Checkpoints):
    """Writes zstd-compressed checkpoints for corpus-scale jobs and cleans up their upstream shuffle files.

    Spark only exposes shuffle cleanup as a session setting. A query on another thread that finishes
    during a save also has its completed shuffles cleaned up, which does not affect its results.
    """

    compression = "zstd"

    def save(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().save(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield columns in `schema` order."""
    to_batches = _prepare_batch_converter(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: to_batches(func(batches)), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to batches containing about `slice_bytes` of `text`. Individual texts are never split."""
    return map_batches(
        df,
        lambda batches: map(func, rebatch_by_bytes(batches, "text", slice_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[int, Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by `key` and call `func` with each group's key value and an iterator over its batches."""
    to_batches = _prepare_batch_converter(df.sparkSession, schema)

    def process_group(
        keys: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from to_batches(func(keys[0].as_py(), batches))

    return df.groupBy(key).applyInArrow(process_group, schema)


def rebatch_by_bytes(batches: Batches, column: str, target_bytes: int) -> Batches:
    """Split batches into slices with about `target_bytes` in the given string or binary column."""
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, stop - start)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for task output and return its fully qualified URI. It must not already exist."""
    fs = RunFileSystem(spark)
    if fs.exists(folder):
        raise StoreError(f"{folder} exists already")
    fs.ensure_folder(folder)
    return fs.qualify(folder)


@contextmanager
def task_output(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from a task. A task retry overwrites it with the same content."""
    fs, path = _locate(address)
    temp_path = f"{path.rpartition('/')[0]}/_draft_{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_task_input(address: str) -> pa.NativeFile:
    """Open a file for random access from a task."""
    fs, path = _locate(address)
    return fs.open_input_file(path)


def _locate(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(address, safe=":/@").replace("s3a://", "s3://", 1))


def _prepare_batch_converter(
    spark: SparkSession, schema: str
) -> Callable[[Iterable[Columns]], Batches]:
    _ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batches(results: Iterable[Columns]) -> Batches:
        for columns in results:
            arrays = [
                (
                    column.cast(data_type)
                    if isinstance(column, pa.Array)
                    else pa.array(column, data_type)
                )
                for column, data_type in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return to_batches


def _ship_package(spark: SparkSession) -> None:
    """Make daylake importable on executors where it isn't installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        fs = RunFileSystem(spark)
        archive_uri = fs.qualify(
            f"{get_shared_work_dir(spark)}/{unique_name('daylake_code')}.zip"
        )
        fs.write_bytes(archive_uri, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(archive_uri)
    _contexts_with_package.add(spark.sparkContext)
