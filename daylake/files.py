"""File utilities backed by the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import tempfile
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from daylake.errors import SettingsError, StoreError


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs. Names with the same prefix sort chronologically."""
    return f"{prefix}_{datetime.now(UTC):%Y%m%d%H%M%S%f}_{uuid.uuid4().hex[:8]}"


def get_shared_work_dir(spark: SparkSession) -> str:
    """Return a working directory that is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daylake-"))
    return sc.getCheckpointDir()


class RunFileSystem:
    """File system access scoped to one run. Only deletes paths that the run created."""

    def __init__(self, spark: SparkSession) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop_settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._created: set[str] = set()

    def _locate(self, path: str):
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._hadoop_settings), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified, normalized form of `path`, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def ensure_folder(self, directory: str) -> None:
        fs, hadoop_path = self._locate(directory)
        fs.mkdirs(hadoop_path)

    def new_folder(self, parent: str, prefix: str) -> str:
        """Reserve a unique directory path under `parent` and mark it as owned by this run."""
        directory = self.qualify(f"{parent}/{unique_name(prefix)}")
        self._created.add(directory)
        return directory

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
        if self.exists(path):
            raise StoreError(f"{path} exists already")
        temp_path = f"{path.rpartition('/')[0]}/{unique_name('_draft')}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)
        self._created.add(self.qualify(path))

    def move(self, path: str, target: str) -> None:
        fs, hadoop_path = self._locate(path)
        if not fs.rename(hadoop_path, self._new_path(target)):
            raise StoreError(f"could not move {path} to {target}")

    def remove_own(self, path: str) -> bool:
        """Delete `path` and return True if this run created it or its parent directory; otherwise return False."""
        path = self.qualify(path)
        if path not in self._created and path.rpartition("/")[0] not in self._created:
            return False
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
        self._created.discard(path)
        return True
