"""Versioned storage directory for a table or a feed's materialized copies.

Files are never overwritten. Each write goes to a new subdirectory, and a small JSON index (manifest)
tracks the active ones. Incomplete writes are never committed to the index, so readers don't see them.

    dpi_cdr/_index/0000000007.json
    dpi_cdr/write_6_20251201080012345678_1a2b3c4d/tbl_dt=20251130/part-00000.parquet

Each write directory name is prefixed with the index version that the write started from.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Collection, Iterable
from datetime import timedelta
from typing import Any

from py4j.protocol import Py4JJavaError

from daylake.errors import ConcurrentModificationError
from daylake.files import RunFileSystem

log = logging.getLogger(__name__)

WRITE_PREFIX = "write_"


def write_of(part: str) -> str:
    return part.partition("/")[0]


class IndexedFolder:
    """Tracks data as *parts*: relative paths to a whole write directory or to one partition, `WRITE/KEY=VALUE`."""

    def __init__(self, fs: RunFileSystem, path: str, reader_grace: timedelta) -> None:
        self.path = path
        self._files = fs
        self._reader_grace = reader_grace
        self.version = 0
        self.index: dict[str, Any] = {}
        self._retired: dict[str, float] = {}
        self.reload()

    def reload(self) -> bool:
        """Load the latest index and return whether the version changed."""
        latest_version = self._newest_version()
        if latest_version == self.version:
            return False
        try:
            payload = json.loads(
                self._files.read_text(self._index_file(latest_version))
            )
        except Py4JJavaError:
            # A concurrent commit may have deleted this index after writing the next version. If so, retry.
            if self._newest_version() == latest_version:
                raise
            return self.reload()
        self.version, self.index, self._retired = (
            latest_version,
            payload["index"],
            payload["retired"],
        )
        return True

    def new_write(self) -> str:
        """Reserve a new write directory and return its name."""
        return self._files.new_folder(
            self.path, f"{WRITE_PREFIX}{self.version}"
        ).rpartition("/")[2]

    def abandon(self, write_dir: str) -> None:
        """Delete an uncommitted write directory."""
        self._files.remove_own(f"{self.path}/{write_dir}")

    def commit(self, index: dict[str, Any], given_up: Iterable[str]) -> None:
        """Commit `index` as the next version, failing if another run has committed in the meantime.

        Parts in `given_up` are tombstoned and retained for the grace period so running queries can finish.
        """
        self._require_current()
        tombstones = self._retired | dict.fromkeys(given_up, time.time())
        self._files.write_text(
            self._index_file(self.version + 1),
            json.dumps({"index": index, "retired": tombstones}),
        )
        self.version, self.index, self._retired = self.version + 1, index, tombstones
        self._files.remove_own(self._index_file(self.version - 1))

    def remove_retired(self, active_parts: Collection[str]) -> None:
        """Delete tombstoned parts written by this run whose grace period has expired."""
        retained = self.being_read()
        expired, self._retired = self._retired.keys() - retained.keys(), retained
        referenced_writes = {write_of(part) for part in (*active_parts, *retained)}
        self._remove(
            {
                part if write_of(part) in referenced_writes else write_of(part)
                for part in expired
            }
        )

    def remove_unused(
        self, active_parts: Collection[str], wait_for_readers: bool
    ) -> None:
        """Delete data written by this run that is not in `active_parts`, including incomplete writes."""
        self._remove(
            self._unused(
                {*active_parts, *(self.being_read() if wait_for_readers else ())}
            )
        )

    def leftovers(
        self, active_parts: Collection[str], removable_only: bool
    ) -> list[str]:
        """The folders besides `in_use`: replaced, expired or never finished.

        A folder isn't removable while a query may be reading it or a job may be writing it. Only a write
        that started from the current index can still be committed.
        """
        parts = self._unused(
            {*active_parts, *(self.being_read() if removable_only else ())}
        )
        in_progress_prefix = f"{WRITE_PREFIX}{self.version}_"
        return [
            f"{self.path}/{part}"
            for part in parts
            if not (removable_only and part.startswith(in_progress_prefix))
        ]

    def being_read(self) -> dict[str, float]:
        """Return tombstoned parts still within the reader grace period, mapped to their tombstone timestamps."""
        cutoff = time.time() - self._reader_grace.total_seconds()
        return {
            part: timestamp
            for part, timestamp in self._retired.items()
            if timestamp > cutoff
        }

    def _unused(self, referenced_parts: Collection[str]) -> list[str]:
        referenced_writes = {write_of(part) for part in referenced_parts}
        candidates = []
        for write_dir in self._files.names(self.path):
            if not write_dir.startswith(WRITE_PREFIX) or write_dir in referenced_parts:
                continue
            if write_dir in referenced_writes:
                names = self._files.names(f"{self.path}/{write_dir}")
                candidates += [f"{write_dir}/{name}" for name in names if "=" in name]
            else:
                candidates.append(write_dir)
        # A stale index would make newly committed directories look unused.
        self._require_current()
        return [part for part in candidates if part not in referenced_parts]

    def _remove(self, parts: Iterable[str]) -> None:
        if skipped_parts := [
            part for part in parts if not self._files.remove_own(f"{self.path}/{part}")
        ]:
            log.info(
                "%s has %d leftover folders from earlier runs",
                self.path,
                len(skipped_parts),
            )

    def _require_current(self) -> None:
        if self._newest_version() != self.version:
            raise ConcurrentModificationError(
                f"another run has changed {self.path}; start this one again"
            )

    def _index_file(self, version: int) -> str:
        return f"{self.path}/_index/{version:010d}.json"

    def _newest_version(self) -> int:
        names = self._files.names(f"{self.path}/_index")
        return max(
            (int(name.removesuffix(".json")) for name in names if name[0].isdigit()),
            default=0,
        )
