"""Shared test data builders and assertion helpers. All patients and signals in the tests are synthetic."""

import math
import shutil
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from signalframe.schemas import INPUT_TABLES, STORE_TABLES, to_ddl
from signalframe.sources.store import Store

SCHEMAS = {**STORE_TABLES, **INPUT_TABLES}

# One hour before daylight saving time starts in the test session's time zone.
BASE_TIMESTAMP = datetime(2021, 3, 28, 1, 0)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def packed(values) -> bytes:
    return np.asarray(values, "<f8").tobytes()


def raw(frames) -> bytes:
    return np.asarray(frames).astype("<u2").tobytes()


def sample(row_id: int, patient_id: int, start: float = 0, **changes) -> dict:
    return {
        "id": row_id,
        "start_ts": timestamp_at(start),
        "num_samples": 512,
        "sample_freq": 256,
        "conversion_factor": 0.25,
        "num_channels": 2,
        "elec_names": "GA1,ECG",
        "pat_id": patient_id,
        "adm_id": 1,
        "rec_id": 1,
        "duration_in_sec": 2,
        "sample_bytes": 2,
        "data_file": f"inv/pat_{patient_id}/adm_1/rec_1/{row_id}.data",
        **changes,
    }


def make_seizure(row_id: int, patient_id: int, onset: float, offset: float) -> dict:
    timestamps = {"onset_ts": timestamp_at(onset), "offset_ts": timestamp_at(offset)}
    return {
        "id": row_id,
        "pat_id": patient_id,
        **timestamps,
        "onset_sample": 0,
        "offset_sample": 0,
    }


def make_header(start: float = 0, **changes) -> str:
    """Build the text of a header file, omitting fields set to None."""
    fields = {
        **sample(0, 999, start),
        "elec_names": "[GA1,ECG]",
        "id": None,
        "data_file": None,
        **changes,
    }
    return "".join(
        f"{key}={value}\n" for key, value in fields.items() if value is not None
    )


def make_file_row(path: str, content, modified_sec: float = 0) -> dict:
    return {"path": path, "modified_ts": timestamp_at(modified_sec), "content": content}


def make_arrow_table(table_name: str, records) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist(list(records), schema)


def table(spark, table_name: str, records):
    """Create a DataFrame from dicts using the named table's schema. Missing columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), to_ddl(SCHEMAS[table_name])
    )


def write_snapshot(snapshot_dir: Path, tables: dict) -> str:
    snapshot_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def write_file_tree(root_dir: Path, files: dict) -> str:
    for path, content in files.items():
        (root_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root_dir)


def run_sql(snapshot_dir: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    for path in Path(snapshot_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql).to_arrow_table()


def rows(df, *columns: str) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples, sorted by non-float columns first, nulls last."""
    result = df if isinstance(df, pa.Table) else df.toArrow()
    result = result.select(list(columns or result.column_names))
    fields = sorted(result.schema, key=lambda field: pa.types.is_floating(field.type))
    result = result.sort_by(
        [
            (field.name, "ascending")
            for field in fields
            if not pa.types.is_nested(field.type)
        ]
    )
    return list(zip(*(column.to_pylist() for column in result.columns)))


def assert_rows_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(rows(actual), rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def list_data_files(location: str, subdir: str = "") -> set[Path]:
    return set((local_path(location) / subdir).rglob("*.parquet"))


def purge(locations: list[str]) -> None:
    """Delete the files and directories that a store reports as obsolete, simulating manual cleanup."""
    for path in map(local_path, locations):
        shutil.rmtree(path) if path.is_dir() else path.unlink()


def interrupt_after_commits(monkeypatch, n_commits: int) -> None:
    """Allow `n_commits` more commits across all stores, then raise KeyboardInterrupt on any further commit."""
    original_publish = Store._publish
    remaining_commits = iter(range(n_commits))

    def publish_or_interrupt(store: Store, *manifest) -> None:
        if next(remaining_commits, None) is None:
            raise KeyboardInterrupt
        original_publish(store, *manifest)

    monkeypatch.setattr(Store, "_publish", publish_or_interrupt)


def count_shuffles_with_column(df, column: str = "data") -> int:
    """Count the shuffle exchanges in the physical plan whose schema includes the column."""

    def count(node) -> int:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        return (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        ) + sum(map(count, children))

    plan = df._jdf.queryExecution().executedPlan()
    return count(plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)


def count_shuffled_rows(df) -> int:
    """Count the shuffle records written when the DataFrame was collected."""

    def count(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count(node.plan())
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return n_written + sum(
            count(node.children().apply(index))
            for index in range(node.children().size())
        )

    return count(df._jdf.queryExecution().executedPlan().executedPlan())


def get_physical_plan(df) -> str:
    """Return the physical plan as text. This is the final adaptive plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


@contextmanager
def settings(spark, changes: dict):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
