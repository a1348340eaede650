"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on local or shared storage. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self, name: str) -> str:
        """Return the file's fully qualified URI."""
        return (
            self._system.makeQualified(self._new_path(self / name)).toUri().toString()
        )

    def exists(self, name: str) -> bool:
        return self._system.exists(self._new_path(self / name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern with ``*`` wildcards."""
        escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.path)
        entries = (
            self._system.globStatus(self._new_path(f"{escaped_path}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in entries
        )

    def signature(self, name: str) -> tuple[int, int, int]:
        """Return the file count, total size and modification time, used to detect a re-exported table."""
        path = self._new_path(self / name)
        summary = self._system.getContentSummary(path)
        return (
            summary.getFileCount(),
            summary.getLength(),
            self._system.getFileStatus(path).getModificationTime(),
        )

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it on exit."""
        path = self / f"temporary-{uuid.uuid4().hex}"
        self._system.mkdirs(self._new_path(path))
        try:
            yield path
        finally:
            self._system.delete(self._new_path(path), True)

    def read_json(self, name: str) -> dict:
        stream = self._system.open(self._new_path(self / name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        self.create(name, json.dumps(content, indent=1).encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        parent, _, filename = (self / name).rpartition("/")
        target_path = self._new_path(self / name)
        temp_path = self._new_path(f"{parent}/.{filename}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            self._system.delete(temp_path, False)
            raise FileExistsError(self / name)
