"""Lightweight metadata operations on any file system that Spark is configured for."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from signalframe.session import new_scratch_dir

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


class HadoopFolder:
    """A directory on a Hadoop file system. Paths passed to its methods are relative to that directory."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(path).toString().rstrip("/")

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def _listed(self, statuses, depth: int) -> list[str]:
        """Return the last `depth` components of each listed path, sorted. Fetches all paths in one Py4J call."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def is_folder(self, name: str) -> bool:
        return self._fs.getFileStatus(self._path(name)).isDirectory()

    def children(self, name: str = "") -> list[str]:
        """Sorted names directly under `name`; none if it does not exist."""
        if not self.exists(name):
            return []
        return self._listed(self._fs.listStatus(self._path(name)), 1)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        depth = pattern.count("/") + 1
        return self._listed(
            self._fs.globStatus(self._new_path(f"{escaped_uri}/{pattern}")), depth
        )

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._path(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename `name` to `new_name`, which must not already exist."""
        if self.exists(new_name) or not self._fs.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(f"cannot publish {self.uri}/{new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Callers must only pass paths they wrote in the current run."""
        self._fs.delete(self._path(name), True)

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._path(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Atomically create a small JSON file by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex[:8]}.draft"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


def new_scratch_location(spark: SparkSession) -> str:
    """Return a unique path in shared scratch storage. It is deleted when an enclosing `temporary_tables` exits."""
    parent_dir = _temporary_folder.get()
    return (
        f"{parent_dir}/{uuid.uuid4().hex}"
        if parent_dir
        else new_scratch_dir(spark, "table")
    )


def scratch_table(rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back.

    Unlike a checkpoint, this gives the query planner accurate size statistics.
    """
    location = new_scratch_location(rows.sparkSession)
    rows.write.partitionBy(*partition_by).parquet(location)
    scratch_df = rows.sparkSession.read.schema(rows.schema).parquet(location)
    return scratch_df.select(*rows.columns) if partition_by else scratch_df


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Place scratch tables written inside the block in a temporary directory, and delete it on exit."""
    folder = HadoopFolder(spark, new_scratch_dir(spark, "temporary"))
    token = _temporary_folder.set(folder.uri)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        folder.remove("")
