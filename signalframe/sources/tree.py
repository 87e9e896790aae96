"""List, read and write directory trees on the executors.

Spark's built-in file sources skip empty files, fail on unreadable ones and cannot read byte ranges, and loading a
delivery has to handle all three cases. These functions use Arrow file systems instead (local, HDFS, S3, GCS, Azure).
"""

import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyarrow.fs import (
    FileSelector,
    FileSystem,
    FileType,
    LocalFileSystem,
    SubTreeFileSystem,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from signalframe.session import create_local_df, task_slots
from signalframe.sources.filesystem import HadoopFolder, scratch_table

ENTRY_SCHEMA = "location string, path string, modified_ts timestamp_ntz, n_bytes bigint"
_ENTRY_FIELDS = {
    "location": pa.string(),
    "path": pa.string(),
    "modified_ts": pa.timestamp("us"),
    "n_bytes": pa.int64(),
}

# Directory depth expanded by each listing stage: the root, then each patient's admissions, then everything below.
_LISTING_STAGE_DEPTHS = (1, 2, None)
_ENTRIES_PER_BATCH = 10_000


class FileSystemCache(dict):
    """Per-task cache of Arrow file systems, keyed by location."""

    def __missing__(self, location: str) -> FileSystem:
        if location.startswith("file:"):
            filesystem = LocalFileSystem()
            base_path = location.removeprefix("file:")
        else:
            filesystem, base_path = FileSystem.from_uri(
                location.replace("s3a://", "s3://", 1)
            )
        return self.setdefault(
            location, SubTreeFileSystem(base_path or "/", filesystem)
        )


def _walk(fs_cache: FileSystemCache, entry: dict, depth: int | None) -> Iterator[dict]:
    """Yield the files up to `depth` levels below an entry, and the directories (null `n_bytes`) at that depth."""
    if entry["n_bytes"] is not None or depth == 0:
        yield entry
        return
    for child in fs_cache[entry["location"]].get_file_info(
        FileSelector(entry["path"], allow_not_found=True)
    ):
        if child.type == FileType.File:
            yield {
                **entry,
                "path": child.path,
                "modified_ts": child.mtime_ns // 1000,
                "n_bytes": child.size,
            }
        elif child.type == FileType.Directory:
            yield from _walk(
                fs_cache, {**entry, "path": child.path}, depth and depth - 1
            )


def _expand_directories(entries_df: DataFrame, depth: int | None) -> DataFrame:
    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        children = (
            child
            for batch in batches
            for entry in batch.to_pylist()
            for child in _walk(fs_cache, entry, depth)
        )
        while rows := list(itertools.islice(children, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, pa.schema(_ENTRY_FIELDS))

    return entries_df.repartition(
        task_slots(entries_df.sparkSession), "path"
    ).mapInArrow(expand_partition, ENTRY_SCHEMA)


def list_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Return a snapshot of all files under the roots: `location`, `path`, `modified_ts` (UTC) and `n_bytes`.

    `path` starts with the root's name, and `location` is the root's parent directory. A root that
    does not exist contributes no files.
    """
    folders = sorted(
        {HadoopFolder(spark, root).uri.rpartition("/")[::2] for root in roots}
    )
    if len({name for _, name in folders}) < len(folders):
        raise ValueError("dataset roots must have different names")
    entries_df = create_local_df(
        spark,
        [{"location": location, "path": name} for location, name in folders],
        ENTRY_SCHEMA,
    )
    for depth in _LISTING_STAGE_DEPTHS:
        entries_df = _expand_directories(entries_df, depth)
    return scratch_table(entries_df)


def _map_files(
    files_df: DataFrame,
    column: str,
    dtype: str,
    read_fn: Callable[[pa.NativeFile], Any],
) -> DataFrame:
    """Set `column` to `read_fn` of each file; null if missing or permission is denied. Other errors fail the task."""
    arrow_type = to_arrow_type(DataType.fromDDL(dtype))

    def read_batch(locations: pa.Array, paths: pa.Array) -> pa.Array:
        fs_cache = FileSystemCache()

        def read_or_none(location: str, path: str) -> Any:
            try:
                with fs_cache[location].open_input_file(path) as stream:
                    return read_fn(stream)
            except (FileNotFoundError, PermissionError):
                return None

        return pa.array(
            map(read_or_none, locations.to_pylist(), paths.to_pylist()), arrow_type
        )

    repartitioned_df = files_df.repartition(task_slots(files_df.sparkSession), "path")
    return repartitioned_df.withColumn(
        column, arrow_udf(read_batch, dtype)("location", "path")
    )


def check_files_readable(files_df: DataFrame) -> DataFrame:
    """Return the file listing with `n_bytes` set to null for files that cannot be opened."""
    return scratch_table(
        _map_files(files_df, "n_bytes", "bigint", lambda stream: stream.size())
    )


def read_files(files_df: DataFrame) -> DataFrame:
    """Read listed files as `path`, `modified_ts` and binary `content` (null if unreadable). Each must fit in a row."""
    return _map_files(files_df, "content", "binary", lambda stream: stream.read()).drop(
        "location", "n_bytes"
    )


def read_text_files(files_df: DataFrame) -> DataFrame:
    """Like `read_files`, with `content` decoded as UTF-8 text."""
    return read_files(files_df).withColumn(
        "content", make_valid_utf8(col("content").cast("string"))
    )


def write_files(pieces_df: DataFrame, location: str) -> None:
    """Write rows of `path`, `piece` and binary `content` as files under a new directory.

    Each file's pieces are streamed in order, so the file need not fit in memory. It is written to a temporary
    path and renamed once complete, which makes task retries safe.
    """
    folder = HadoopFolder(pieces_df.sparkSession, location)
    if folder.exists():
        raise FileExistsError(f"{location} already exists")
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = FileSystemCache()[uri]
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, pieces in itertools.groupby(rows, key=lambda row: row["path"]):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"{path!r} is not a plain relative path")
            temp_path = f"{path}.{uuid.uuid4().hex[:8]}.draft"
            filesystem.create_dir(path.rpartition("/")[0])
            with filesystem.open_output_stream(temp_path) as stream:
                for piece in pieces:
                    stream.write(piece["content"])
            filesystem.move(temp_path, path)
        yield from ()

    sorted_df = pieces_df.repartition(
        task_slots(pieces_df.sparkSession), "path"
    ).sortWithinPartitions("path", "piece")
    sorted_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
