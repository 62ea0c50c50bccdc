"""The store's job history: one JSON line per dataset that a job built, loaded or dropped."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from daylake.files import RunFileSystem, unique_name

# Values of `query_type` in the job history tables.
BUILD_JOB = "ACCELERATOR_CREATE"
DROP_JOB = "ACCELERATOR_DROP"
LOAD_JOB = "LOAD"
READ_JOBS = ("REST", "UI_RUN", "JDBC", "ODBC")

SCHEMA = (
    "job_id string, queried_datasets string, query_type string, "
    "submitted_ts timestamp_ntz, status string, final_state_ts timestamp_ntz"
)


def now() -> str:
    """Return the current UTC time as an ISO 8601 string without a timezone offset."""
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")


class JobLog:
    """Append-only log with one small file per job, so concurrent jobs never write to the same file."""

    def __init__(self, spark: SparkSession, fs: RunFileSystem, folder: str) -> None:
        self._spark = spark
        self._files = fs
        self._folder = folder

    @contextmanager
    def job(self, query_type: str, datasets: Sequence[str]) -> Iterator[None]:
        """Record the start time, end time and final status of the `with` block."""
        submitted_ts, status = now(), "FAILED"
        try:
            yield
            status = "COMPLETED"
        finally:
            self.record(query_type, datasets, submitted_ts, status)

    def record(
        self, query_type: str, datasets: Sequence[str], submitted_ts: str, status: str
    ) -> None:
        """Record a finished job, using the current time as its end time."""
        job = {
            "query_type": query_type,
            "submitted_ts": submitted_ts,
            "status": status,
            "final_state_ts": now(),
        }
        lines = [
            json.dumps(
                job | {"job_id": str(uuid.uuid4()), "queried_datasets": f"[{dataset}]"}
            )
            for dataset in datasets
        ]
        self._files.write_text(
            f"{self._folder}/{unique_name('job')}.json", "\n".join(lines)
        )

    def read(self) -> DataFrame:
        """Read the job history with the schema expected by the `daylake.catalog.jobs` reports."""
        self._files.ensure_folder(self._folder)
        return self._spark.read.schema(SCHEMA).json(self._folder)
