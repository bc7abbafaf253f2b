"""Folder utilities and small JSON journals for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self, name: str = ".") -> tuple[Any, Any]:
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def absolute(self) -> str:
        """Return the fully qualified path, which resolves the same way in any session."""
        fs, hadoop_path = self._locate()
        return fs.makeQualified(hadoop_path).toString()

    def encoded_path(self) -> str:
        """Return the absolute, percent-encoded path as it appears in ``_metadata.file_path``."""
        fs, hadoop_path = self._locate()
        return fs.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/")

    def create(self) -> None:
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        fs, hadoop_path = self._locate()
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        statuses = (
            fs.listStatus(hadoop_path, glob_filter) if fs.exists(hadoop_path) else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def move_to(self, target: Folder) -> None:
        """Rename this folder or file, failing if ``target`` already exists."""
        fs, hadoop_path = self._locate()
        if target.exists() or not fs.rename(hadoop_path, target._locate()[1]):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        fs, hadoop_path = self._locate(name)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid4().hex}"
        fs, hadoop_path = self._locate(temp_name)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        (self / temp_name).move_to(self / name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def remove(self) -> None:
        fs, hadoop_path = self._locate()
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


class Journal:
    """A single-writer, append-only log of JSON records, stored one per file and numbered from 1."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def __len__(self) -> int:
        """Count the records by binary search to avoid listing a large journal."""

        def is_missing(record_no: int) -> bool:
            return not (self.folder / f"{record_no:010}.json").exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def write(self, record_no: int, record: Mapping[str, Any]) -> None:
        """Write record ``record_no``, failing if another writer has already created it."""
        self.folder.write_text(f"{record_no:010}.json", json.dumps(record, default=str))

    def append(self, record: Mapping[str, Any]) -> None:
        self.write(len(self) + 1, record)

    def record(self, record_no: int) -> dict[str, Any]:
        return json.loads(self.folder.read_text(f"{record_no:010}.json"))

    def latest(self) -> dict[str, Any] | None:
        record_no = len(self)
        return self.record(record_no) if record_no else None

    def read(self, schema: str) -> DataFrame:
        """Read all records as a DataFrame."""
        return self.folder.spark.read.schema(schema).json(self.folder.path)
