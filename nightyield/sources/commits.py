"""Atomic writes on a plain file system.

Overwriting in place loses data if a job fails partway through. Instead, each write goes to a new folder and becomes
visible only once a versioned commit record references it. Nothing is ever overwritten or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

_STATE_FILE = "state.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits during this job's write. The job is safe to retry."""


class CommitLog:
    """Log of committed writes for the table, export or model at ``root``, on any file system Spark can access."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(str(root)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.root = self._files.makeQualified(self._path(str(root))).toString()

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits.

        Versions are consecutive from 1, so a binary search avoids listing the directory.
        """
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )

    def publish(
        self,
        write_fn: Callable[[str], None] | None = None,
        after: int | None = None,
        **state: Any,
    ) -> str:
        """Call ``write_fn``, if given, with a new folder path, commit the folder with ``state``, and return the path.

        The new version follows ``after``, which defaults to the latest version.
        """
        version = (self.version() if after is None else after) + 1
        folder = f"write=w{uuid.uuid4().hex[:16]}"
        if write_fn:
            write_fn(f"{self.root}/{folder}")
        self.commit(version, folder=folder, **state)
        return f"{self.root}/{folder}"

    def published(self, version: int | None = None) -> tuple[str, dict[str, Any]]:
        """Return the folder and state of ``version``, which defaults to the latest.

        Raises if nothing has been committed.
        """
        if not (version := version or self.version()):
            raise FileNotFoundError(f"Nothing is stored at {self.root}")
        with closing(self._files.open(self._state_file(version))) as stream:
            state = json.loads(stream.readAllBytes())
        return f"{self.root}/{state['folder']}", state

    def commit(self, version: int, folder: str, **state: Any) -> None:
        """Commit ``version``, or raise ``ConcurrentWriteError`` if another writer committed it first.

        Each commit record is a folder, because a rename never replaces a non-empty folder: if two writers race, only
        the first reads back its own record. This requires atomic rename, which most object stores lack.
        """
        staging_dir = f"{self.root}/_commits/draft-{uuid.uuid4().hex}"
        with closing(
            self._files.create(self._path(f"{staging_dir}/{_STATE_FILE}"), False)
        ) as stream:
            stream.write(
                bytearray(
                    json.dumps({**state, "version": version, "folder": folder}), "ascii"
                )
            )
        renamed = self._is_free(version) and self._files.rename(
            self._path(staging_dir), self._state_file(version).getParent()
        )
        if not renamed or self.published(version)[1]["folder"] != folder:
            raise ConcurrentWriteError(
                f"Another job has written to {self.root} in the meantime"
            )

    def subfolders(self, folder: str) -> list[str]:
        """Return the names of the immediate subfolders of ``folder``."""
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(folder))
            if status.isDir()
        ]

    def _state_file(self, version: int) -> Any:
        return self._path(f"{self.root}/_commits/v{version:010d}/{_STATE_FILE}")

    def _is_free(self, version: int) -> bool:
        return not self._files.exists(self._state_file(version))
