"""A store of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so Spark writes every change to a new directory, called a *part*. A small
manifest then maps each partition of each table to the parts that contain it:

    LOCATION/_manifests/00000007.json
    LOCATION/data_chunks/part=v7-1f0c9a2e/patient_id=.../*.parquet

A change appends rows, or overwrites whole partitions or tables. A run that stops before writing its manifest
commits nothing. Only one writer at a time is supported.

Obsolete files are deleted only if the same `Store` instance wrote them. Those from earlier runs are never read
again but stay on disk; `obsolete_paths` lists them for the operator to purge.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from signalframe.schemas import (
    ALL_TABLES,
    BY_PATIENT_STATE_TYPE,
    SIDE_TABLE_PARTITION_KEYS,
    SORT_ORDERS,
    STORE_TABLES,
    Columns,
    to_ddl,
)
from signalframe.session import (
    run_in_parallel,
    create_local_df,
    submit,
    configure_session,
)
from signalframe.sources.filesystem import HadoopFolder
from signalframe.sources.pruning import KeyFilter

_MANIFESTS, _STREAMS = "_manifests", "_streams"
_FORMAT_VERSION = 2
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark's partition discovery is quadratic in the number of folders per scan. Tables with more folders than this are
# read as a union of smaller scans, a few of which are listed concurrently.
MAX_SCAN_FOLDERS = 2000
_MAX_CONCURRENT_LISTINGS = 4

# Max rows per Parquet page. When patients share a partition, readers use the page index to skip other patients' rows.
PAGE_ROWS = 1000

# Hadoop writes a checksum sidecar for every local file, which dominates the write cost for patients with few rows.
# Parquet already checksums every page, so disable the sidecars and verify page checksums on read instead.
_NO_CHECKSUM_FILES_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_VERIFY_PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": True}

# Name of the marker that a stream writes to one of its folders once that folder is no longer needed.
SPENT = "_spent"

# Property listing the staged parts that an interrupted job may still commit. The next change clears it.
HELD = "held_parts"


@dataclass(frozen=True)
class Table:
    """Manifest metadata for one table.

    `partitions` maps each value of the first partition column to the parts that contain it; an unpartitioned
    table has a single partition. `highest_id` is the maximum id ever stored, including deleted rows.
    """

    name: str
    columns: Columns
    partition_by: list[str] = field(default_factory=list)
    partitions: dict[str, list[str]] = field(default_factory=dict)
    highest_id: int | None = None
    version: int = 0

    def partition_name(self, value: Any) -> str:
        return (
            f"{self.partition_by[0]}={_NULL_PARTITION if value is None else value}"
            if self.partition_by
            else ""
        )

    def only(self, values: Iterable) -> "Table":
        names = self.partitions.keys() & map(self.partition_name, values)
        return replace(
            self, partitions={name: self.partitions[name] for name in sorted(names)}
        )

    @property
    def folders(self) -> list[str]:
        return [
            f"{part}/{name}".rstrip("/")
            for name, parts in self.partitions.items()
            for part in parts
        ]

    def scan(self, spark: SparkSession, location: str) -> DataFrame:
        if not self.partitions:
            null_columns = (
                lit(None).cast(dtype).alias(column)
                for column, dtype in self.columns.items()
            )
            return spark.range(0).select(*null_columns).limit(0)

        def read_folders(folders: Sequence[str]) -> DataFrame:
            reader = spark.read.schema(to_ddl(self.columns)).options(
                basePath=f"{location}/{self.name}", **_VERIFY_PAGE_CHECKSUM_OPTIONS
            )
            return reader.parquet(
                *(f"{location}/{folder}" for folder in folders)
            ).select(*self.columns)

        if len(folders := self.folders) <= MAX_SCAN_FOLDERS:
            return read_folders(folders)
        with ThreadPoolExecutor(_MAX_CONCURRENT_LISTINGS) as pool:
            futures = [
                submit(pool, spark, read_folders, batch)
                for batch in batched(folders, MAX_SCAN_FOLDERS)
            ]
        return reduce(DataFrame.union, (future.result() for future in futures))


def _get_part_path(folder: str) -> str:
    return "/".join(folder.split("/")[:2])


def _get_table_folders(tables: dict[str, Table]) -> set[str]:
    return {folder for table in tables.values() for folder in table.folders}


def _manifest_path(version: int) -> str:
    return f"{_MANIFESTS}/{version:08d}.json"


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: the new `part`, the `partitions` it contains and the partition values it `replaces`."""

    part: str = ""
    partitions: Sequence[str] = ()
    highest_id: int | None = None
    replaces: Sequence = ()

    def as_table(self, template: Table) -> Table:
        return replace(template, partitions=dict.fromkeys(self.partitions, [self.part]))


class Store:
    """The five core tables at one location, plus the report tables and `properties` that jobs maintain."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure_session(spark)
        self._folder = HadoopFolder(spark, location)
        self.location = self._folder.uri
        manifest_paths = self._manifests()
        manifest = (
            self._folder.read_json(manifest_paths[-1])
            if manifest_paths
            else {"format": _FORMAT_VERSION}
        )
        if manifest.get("format") != _FORMAT_VERSION:
            raise ValueError(
                f"another version wrote the store at {location}; export its tables and import them"
            )
        self.version: int = manifest.get("version", 0)
        self.properties: dict[str, Any] = manifest.get("properties", {})
        self._last_removal: int = manifest.get("last_removal", 0)
        self._tables = {
            table["name"]: Table(**table) for table in manifest.get("tables", [])
        }
        self._scans: dict[tuple[str, ...], DataFrame] = {}
        self._own_parts: set[str] = set()
        self._staged_parts: set[str] = set()
        self._own_versions: set[int] = set()

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Store":
        """Open the existing store at `location`."""
        store = cls(spark, location)
        if not store.version:
            raise FileNotFoundError(f"no store at {location}")
        return store

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        chunk_layout: Sequence[str] = BY_PATIENT_STATE_TYPE,
        reset: bool = False,
    ) -> "Store":
        """Open the store, creating it with empty tables if it does not exist.

        `reset` truncates all tables and gives streams new checkpoints; `obsolete_paths` then lists the leftover files.
        """
        store = cls(spark, location)
        if reset or not store.version:
            layouts = {**SIDE_TABLE_PARTITION_KEYS, "data_chunks": chunk_layout}
            tables = {
                name: Table(name, columns, list(layouts.get(name, ())))
                for name, columns in ALL_TABLES.items()
            }
            store._publish(tables, {"generation": uuid.uuid4().hex[:12]})
        return store

    def layout(self, name: str) -> tuple[str, ...]:
        """Return the table's partition columns."""
        return tuple(self._tables[name].partition_by)

    def has_files(self, name: str) -> bool:
        """Return whether the table may have rows, without running a Spark job."""
        return bool(self._tables[name].partitions)

    def changed_in(self, name: str) -> int:
        """Return the store version in which the table was last modified."""
        return self._tables[name].version

    def max_id(self, name: str) -> int:
        """Return the maximum id ever stored in a core table, or 0. New ids start above it, so none is reused."""
        return self._tables[name].highest_id or 0

    def stream_folder(self, name: str) -> str:
        """Return the folder that holds a stream's checkpoint."""
        return f"{self.location}/{_STREAMS}/{self.properties['generation']}/{name}"

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot of a table, optionally pruned to some values of its first partition column.

        Pruned partitions are not listed. Read the table again after any change that removes rows from it.
        """
        if partitions is not None:
            return self._tables[name].only(partitions).scan(self.spark, self.location)
        return self._scan(self._tables[name])

    def partitions(self, name: str) -> DataFrame:
        """Return the distinct values of a partitioned table's first partition column."""
        table = self._tables[name]
        column = table.partition_by[0]
        rows = [{"value": folder.partition("=")[2]} for folder in table.partitions]
        values_df = create_local_df(self.spark, rows, "value string")
        return values_df.select(
            nullif("value", lit(_NULL_PARTITION))
            .cast(table.columns[column])
            .alias(column)
        )

    def partitions_of(self, name: str, df: DataFrame) -> list:
        """Return the table's partition values that occur in `df`, as accepted by `read` and `Change.overwrite`."""
        partition_cols = self.layout(name)
        return [
            row[0]
            for row in df.select(partition_cols[0] if partition_cols else lit(True))
            .distinct()
            .collect()
        ]

    def check_schemas(self) -> None:
        """Raise if the files of any core table do not match its declared schema."""

        def check_schema(table: Table) -> None:
            actual = table.columns
            expected = STORE_TABLES[table.name]
            if table.partitions:
                reader = self.spark.read.options(
                    basePath=f"{self.location}/{table.name}", mergeSchema=True
                )
                df = reader.parquet(
                    *(f"{self.location}/{folder}" for folder in table.folders)
                ).drop("part")
                actual = dict(df.dtypes) | {
                    column: table.columns[column] for column in table.partition_by
                }
            if actual != expected:
                raise ValueError(
                    f"table {table.name} has columns {actual}, not the declared {expected}"
                )

        run_in_parallel(
            self.spark,
            *(partial(check_schema, self._tables[name]) for name in STORE_TABLES),
        )

    def obsolete_paths(self) -> list[str]:
        """List the data, manifests and stream state left by earlier runs that may contain traces of deleted rows.

        Call this only while no job is writing, otherwise the result includes that job's uncommitted parts.
        """
        live_folders = self._live_folders()
        live_parts, obsolete = set(map(_get_part_path, live_folders)), []
        for part in (
            part
            for part in self._folder.matching("*/part=*")
            if part.partition("/")[0] in self._tables
        ):
            if part not in live_parts:
                obsolete.append(part)
            elif part not in live_folders:
                obsolete += [
                    folder
                    for folder in self._folder.matching(f"{part}/*=*")
                    if folder not in live_folders
                ]
        obsolete += [
            manifest
            for manifest in self._manifests()
            if manifest < _manifest_path(self._last_removal)
        ]
        current = f"{_STREAMS}/{self.properties['generation']}"
        obsolete += [
            generation
            for generation in self._folder.matching(f"{_STREAMS}/*")
            if generation != current
        ]
        obsolete += [
            marker.rpartition("/")[0]
            for marker in self._folder.matching(f"{current}/*/*/*/{SPENT}")
        ]
        return [f"{self.location}/{path}" for path in obsolete]

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction that collects writes, runs them concurrently on exit and commits them atomically.

        Every write sees the store as it was before the transaction.
        """
        change = Change(self)
        previous_folders = _get_table_folders(self._tables)
        try:
            yield change
            tables = change._run()
        except BaseException:
            self._remove_own_obsolete(previous_folders)
            raise
        self._publish(tables, change.properties)
        self._remove_own_obsolete(previous_folders | change._spoilt)

    @contextmanager
    def staged(
        self, name: str, df: DataFrame, highest_id: int
    ) -> Iterator[WriteResult]:
        """Stage pre-partitioned rows for `Change.adopt`. They are deleted on exit unless adopted or `HELD`."""
        self._staged_parts.add(part := self._new_part(name))
        try:
            yield replace(
                self._write(self._tables[name], df, arranged=True, part=part),
                highest_id=highest_id,
            )
        finally:
            if part not in self._own_parts and part not in self.properties.get(
                HELD, ()
            ):
                self._folder.remove(part)

    def read_staged(self, name: str, staged: WriteResult) -> DataFrame:
        """Read a staged part that has not been committed yet."""
        return self._scan(staged.as_table(self._tables[name]))

    def _new_part(self, name: str) -> str:
        return f"{name}/part=v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _scan(self, table: Table) -> DataFrame:
        """Return a cached scan, reusing its file listing for as long as the table's folders are unchanged."""
        if (key := (table.name, *table.folders)) not in self._scans:
            self._scans[key] = table.scan(self.spark, self.location)
        return self._scans[key]

    def _manifests(self) -> list[str]:
        return self._folder.matching(f"{_MANIFESTS}/*.json")

    def _publish(self, tables: dict[str, Table], properties: dict[str, Any]) -> None:
        version = self.version + 1
        if any(manifest >= _manifest_path(version) for manifest in self._manifests()):
            raise FileExistsError(
                f"another job has changed the store at {self.location} meanwhile"
            )
        last_removal = (
            version
            if _get_table_folders(self._tables) - _get_table_folders(tables)
            else self._last_removal
        )
        metadata = {
            "format": _FORMAT_VERSION,
            "version": version,
            "last_removal": last_removal,
            "properties": properties,
        }
        self._folder.write_json(
            _manifest_path(version),
            {**metadata, "tables": [*map(asdict, tables.values())]},
        )
        self._scans = {
            key: scan
            for key, scan in self._scans.items()
            if list(key[1:]) == tables[key[0]].folders
        }
        self.version, self._last_removal, self._tables, self.properties = (
            version,
            last_removal,
            tables,
            properties,
        )
        self._own_versions.add(version)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        arranged: bool = False,
        part: str = "",
        width: int | None = None,
    ) -> WriteResult:
        df = df.select(
            *(
                col(column).cast(dtype).alias(column)
                for column, dtype in table.columns.items()
            )
        )
        options = dict(_NO_CHECKSUM_FILES_OPTIONS)
        if table.partition_by:
            cluster_cols = [
                column
                for column in SORT_ORDERS.get(table.name, ())
                if column not in table.partition_by
            ]
            options |= (
                {"parquet.page.row.count.limit": PAGE_ROWS} if cluster_cols else {}
            )
            # Range partitioning on id splits a large partition across tasks and lets readers skip row groups by id.
            sort_cols = [
                *table.partition_by,
                *cluster_cols,
                *table.columns.keys() & {"id"},
            ]
            if not arranged:
                df = (
                    df.repartitionByRange(width, *sort_cols)
                    if width
                    else df.repartitionByRange(*sort_cols)
                )
            df = df.sortWithinPartitions(*sort_cols)
        if not part:
            self._own_parts.add(part := self._new_part(table.name))
        df.write.options(**options).partitionBy(*table.partition_by).parquet(
            f"{self.location}/{part}"
        )
        partitions = (
            [name for name in self._folder.children(part) if "=" in name]
            if table.partition_by
            else [""]
        )
        return WriteResult(part, partitions)

    def _write_new(
        self,
        table: Table,
        df: DataFrame,
        arranged: bool = False,
        width: int | None = None,
    ) -> WriteResult:
        """Like `_write`, but for rows that may have new ids: also records the maximum id for core tables."""
        result = self._write(table, df, arranged, width=width)
        if table.name not in STORE_TABLES:
            return result
        # Reading a partitioned table back would list and open files for every patient just to get the maximum id.
        added_df = df if table.partition_by else self._scan(result.as_table(table))
        n_rows, max_id = added_df.select(
            count("*"), F.max(col("id").cast(table.columns["id"]))
        ).first()
        return replace(result, highest_id=max_id) if n_rows else WriteResult()

    def _live_folders(self) -> set[str]:
        return _get_table_folders(self._tables).union(self.properties.get(HELD, ()))

    def _remove_own_obsolete(self, previous_folders: set[str]) -> None:
        live_folders = self._live_folders()
        unused_parts = self._own_parts - set(map(_get_part_path, live_folders))
        self._own_parts -= unused_parts
        # Keep the previous manifest for readers that have just listed it, unless it references removed data.
        expired = {
            version
            for version in self._own_versions
            if version < max(self._last_removal, self.version - 1)
        }
        self._own_versions -= expired
        dropped = [
            folder
            for folder in previous_folders - live_folders
            if _get_part_path(folder) in self._own_parts
        ]
        for path in (*unused_parts, *dropped, *map(_manifest_path, expired)):
            self._folder.remove(path)


class Change:
    """A set of writes that `Store.change` commits atomically. Each write projects its input to the table's schema.

    `arranged` means the input is pre-partitioned so that each task covers few table partitions, and is written without
    a shuffle. Other input is range-partitioned into `width` tasks, or the session's number of shuffle partitions.
    """

    def __init__(self, store: Store):
        self._store = store
        self.properties = {
            key: value for key, value in store.properties.items() if key != HELD
        }
        self._tables = dict(store._tables)
        self._writes: list[tuple[str, Callable[[], WriteResult]]] = []
        self._rewritten: set[str] = set()
        self._spoilt: set[str] = set()

    def append(
        self, name: str, df: DataFrame, arranged: bool = False, width: int | None = None
    ) -> None:
        """Append rows. For a partitioned table, `df` is evaluated more than once and must be deterministic."""
        self._writes.append(
            (
                name,
                partial(
                    self._store._write_new, self._tables[name], df, arranged, width
                ),
            )
        )

    def adopt(
        self, name: str, staged: WriteResult, exclude_df: DataFrame | None = None
    ) -> None:
        """Append staged rows, except those matching `exclude_df`. Only partitions with a match are rewritten."""
        store = self._store
        table = staged.as_table(self._tables[name])
        if staged.part in store._staged_parts:
            store._own_parts.add(staged.part)
        if exclude_df is not None:
            exclude_filter = KeyFilter(exclude_df)
            affected = table.only(
                store.partitions_of(name, exclude_filter.keep(store._scan(table)))
            )
            if affected.partitions:
                rewritten = store._write(
                    table, exclude_filter.drop(store._scan(affected)), arranged=True
                )
                self._writes.append(
                    (name, lambda: replace(rewritten, highest_id=staged.highest_id))
                )
            self._spoilt.update(affected.folders)
            staged = replace(
                staged,
                partitions=sorted(table.partitions.keys() - affected.partitions.keys()),
            )
        self._writes.append((name, lambda: staged))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] | None = None,
        arranged: bool = False,
        width: int | None = None,
    ) -> None:
        """Overwrite the whole table with `df`, optionally changing its partition columns."""
        table = self._claim(name)
        if partition_by is not None:
            table = replace(
                table, columns=ALL_TABLES[name], partition_by=list(partition_by)
            )
        self._tables[name] = replace(
            table, partitions={}, version=self._store.version + 1
        )
        self.append(name, df, arranged, width)

    def overwrite(
        self, name: str, partitions: Sequence, df: DataFrame, arranged: bool = False
    ) -> None:
        """Overwrite the given partitions with `df`. Nothing is written if `partitions` is empty."""
        table = self._claim(name)
        if partitions:
            self._writes.append(
                (
                    name,
                    lambda: replace(
                        self._store._write(table, df, arranged), replaces=partitions
                    ),
                )
            )

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Delete the rows that match a row of `keys_df` on all of its columns. Null keys never match.

        Deleting by the first partition column drops whole partitions. Any other key rewrites the affected partitions.
        """
        store, table = self._store, self._claim(name)

        def drop_partitions() -> WriteResult:
            return WriteResult(
                replaces=store.partitions_of(
                    name, store.partitions(name).join(keys_df, keys_df.columns, "semi")
                )
            )

        def rewrite_partitions() -> WriteResult:
            key_filter = KeyFilter(keys_df)
            affected = store.partitions_of(name, key_filter.keep(store.read(name)))
            if not affected:
                return WriteResult()
            return replace(
                store._write(
                    table, key_filter.drop(store.read(name, affected)), arranged=True
                ),
                replaces=affected,
            )

        if table.partitions:
            self._writes.append(
                (
                    name,
                    (
                        drop_partitions
                        if keys_df.columns == table.partition_by[:1]
                        else rewrite_partitions
                    ),
                )
            )

    def upsert(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert rows, replacing existing rows that have the same non-null key."""
        self.delete(name, df.select(*key_cols))
        self.append(name, df)

    def _claim(self, name: str) -> Table:
        """Allow one rewrite per table, since two rewrites of a partition would each keep the rows the other deletes."""
        if name in self._rewritten:
            raise ValueError(f"a change can take rows out of {name} only once")
        self._rewritten.add(name)
        return self._tables[name]

    def _run(self) -> dict[str, Table]:
        results = run_in_parallel(
            self._store.spark, *(write for _, write in self._writes)
        )
        # Apply overwrites first, so that they do not drop rows appended in the same change.
        for (name, _), result in sorted(
            zip(self._writes, results), key=lambda pair: not pair[1].replaces
        ):
            table = self._tables[name]
            replaced = set(map(table.partition_name, result.replaces))
            partitions = {
                partition: parts
                for partition, parts in table.partitions.items()
                if partition not in replaced
            }
            partitions |= {
                partition: [*partitions.get(partition, []), result.part]
                for partition in result.partitions
            }
            if partitions != table.partitions:
                max_id = max(
                    {table.highest_id, result.highest_id} - {None}, default=None
                )
                version = self._store.version + 1
                self._tables[name] = replace(
                    table, partitions=partitions, highest_id=max_id, version=version
                )
        return self._tables
