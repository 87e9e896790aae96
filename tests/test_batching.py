"""Test chunk selection, pagination, batch ordering and exports."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from signalframe.jobs import exports
from signalframe.operators.examples import STANDARDIZE, Transform, transform_examples
from signalframe.operators.selection import Selection, fetch_by_id, select_chunks
from signalframe.operators.windows import rewindow_chunks
from tests.support import list_data_files, packed, rows, table

ROWS = [
    {
        "id": 401 * i,
        "patient_id": 1 + (i % 5 == 0),
        "seizure_state": 2 * (i % 2),
        "data_type": i % 4,
        "data": packed([i, 1]),
    }
    for i in range(253)
]


@pytest.fixture
def chunks(spark):
    return table(spark, "data_chunks", ROWS)


def read_column_in_file_order(folder, column: str) -> list:
    return [
        value
        for path in sorted(list_data_files(str(folder)))
        for value in pq.ParquetFile(path).read()[column].to_pylist()
    ]


@pytest.mark.parametrize(
    "selection, patients, expected",
    [
        (Selection(), None, [0, 2, 4]),
        (Selection(states=None), None, [0, 1, 2, 3, 4]),
        (Selection(states=[]), None, []),
        (Selection(types=[]), None, []),
        (Selection([2, 0, 2], [1]), None, [0, 2]),
        (Selection(), [2, 3], [2]),
        (Selection(), [], []),
    ],
)
def test_none_disables_filter_and_empty_list_selects_nothing(
    spark, selection, patients, expected
):
    codes = [(0, 1), (1, 1), (2, 1), (None, 1), (0, None)]
    records = [
        {"id": i, "patient_id": i, "seizure_state": state, "data_type": data_type}
        for i, (state, data_type) in enumerate(codes)
    ]
    selected_df = select_chunks(
        table(spark, "data_chunks", records), selection, patients
    )
    assert [row_id for (row_id,) in rows(selected_df, "id")] == expected


def test_fetch_by_id_requires_exactly_one_match(chunks):
    assert fetch_by_id(chunks, 401).data_type == 1
    for df, row_id in [(chunks, 400), (chunks.union(chunks), 401)]:
        with pytest.raises(LookupError):
            fetch_by_id(df, row_id)


def test_patient_files_are_in_batch_order(spark, tmp_path, many_slices):
    invalid_rows = [
        {**ROWS[1], "id": -1, "data": None},
        {**ROWS[1], "id": -2, "data": b"abc"},
    ]
    chunks_df = table(spark, "data_chunks", ROWS + invalid_rows)
    first_value = Transform(
        lambda example: {"first": example["values"][0]}, "first double"
    )
    examples_df = exports.export_patient_batches(
        chunks_df, str(tmp_path), [1], page_size=20, transform=first_value
    )
    assert read_column_in_file_order(
        tmp_path / "examples/patient_id=1", "ordinal"
    ) == list(range(202))
    assert rows(examples_df, "id", "first") == [
        (401 * i, i) for i in range(253) if i % 5
    ]
    assert rows(spark.read.parquet(str(tmp_path / "quarantine")), "id", "status") == [
        (-2, "ragged"),
        (-1, "missing"),
    ]


def test_token_files_are_in_batch_order(chunks, tmp_path):
    exports.export_token_batches(chunks, str(tmp_path / "tokens"), batch_size=5)
    assert read_column_in_file_order(tmp_path, "batch") == [i // 5 for i in range(253)]
    assert read_column_in_file_order(tmp_path, "tokens") == [
        list(row["data"]) for row in ROWS
    ]


def test_vectorized_and_per_row_transforms_match(spark):
    values = [
        [1, 2, 6],
        [0.1] * 3,
        [5],
        [1e200, 3e200],
        [1e-200, 3e-200],
        [4, 0, 2],
        [],
        [np.nan],
    ]
    chunks_df = table(
        spark,
        "data_chunks",
        [{"id": i, "data": packed(payload)} for i, payload in enumerate(values)],
    )
    per_row_transform = Transform(STANDARDIZE.function, STANDARDIZE.schema)
    vectorized, per_row = (
        transform_examples(chunks_df.coalesce(1), transform, finite_only=True).collect()
        for transform in (STANDARDIZE, per_row_transform)
    )
    assert vectorized == per_row and [row.id for row in vectorized] == list(range(6))
    assert [row["values"] for row in vectorized[1:5]] == [
        [0, 0, 0],
        [0],
        [-1, 1],
        [-1, 1],
    ]


def test_rewindow_merges_chunks_into_longer_windows(spark):
    states_by_second = [(0, 1), (1, 0), (2, 0), (3, 2), (4, 0), (7, 0), (3, 0)]
    records = [
        {
            "id": i,
            "sample_id": 1,
            "channel_index": 0,
            "chunk_index": second,
            "seizure_state": state,
            "data": packed([i]),
        }
        for i, (second, state) in enumerate(states_by_second)
    ]
    windows_df = rewindow_chunks(
        table(spark, "data_chunks", records), n_seconds=2, payload_bytes=8
    )
    assert rows(windows_df, "window_index", "seizure_state", "data") == [
        (0, 1, packed([0, 1])),
        (1, 0, packed([2, 6])),
    ]
