"""Compare long-format recordings (one row per reading) with their binary files. Invalid readings are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from signalframe.cli import main
from signalframe.jobs import readings as jobs
from signalframe.jobs.readings import load_readings
from signalframe.jobs.signals import load_signals
from signalframe.operators import blocks, readings, signals
from signalframe.operators.recordings import SignalSettings
from signalframe.plans import working_store
from signalframe.schemas import CATALOG_TABLES
from signalframe.session import create_local_df
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.store import Store
from tests import plain_signal
from tests.support import (
    make_file_row,
    get_physical_plan,
    raw,
    rows,
    sample,
    make_seizure,
    interrupt_after_commits,
    table,
    write_snapshot,
)

COLUMNS = ["sample_id", "frame_index", "channel_index", "reading"]
SCHEMA = "sample_id bigint, frame_index bigint, channel_index int, reading int"
LONG_FRAMES = np.random.default_rng(4).integers(0, 65536, (40_001, 3))
CATALOG = {
    "datasets": [{"id": 1, "name": "inv"}],
    "patients": [{"id": 1, "dataset_id": 1}],
    "seizures": [make_seizure(1, 1, 20, 25)],
}
LONG_SAMPLE = sample(1, 1, sample_freq=768, num_channels=3, elec_names="GA1,ECG,FP")


def make_readings_df(spark, recordings: dict[int, np.ndarray]):
    columns = [
        [
            np.full(frames.size, sample_id),
            *np.indices(frames.shape).reshape(2, -1),
            frames.ravel(),
        ]
        for sample_id, frames in recordings.items()
    ]
    return spark.createDataFrame(pa.table(dict(zip(COLUMNS, np.hstack(columns)))))


def shuffle_rows(df):
    """Distribute the rows across several partitions in pseudorandom order."""
    return df.repartition(5, F.hash(*COLUMNS)).sortWithinPartitions(xxhash64(*COLUMNS))


@pytest.fixture
def short_ranges(monkeypatch):
    """Make packed pieces shorter than a block's overlap margin and misaligned with block boundaries."""
    monkeypatch.setattr(readings, "PIECE_FRAMES", 700)
    monkeypatch.setattr(blocks, "BLOCK_READINGS", 5000)


def test_long_recording_split_across_tasks_matches_binary_file(
    spark, short_ranges, as_if_large
):
    readings_df = shuffle_rows(make_readings_df(spark, {1: LONG_FRAMES}))
    samples = table(spark, "samples", [LONG_SAMPLE])
    decimated = (
        readings.decimate_readings(readings_df, samples)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    values = [
        row[-1] for row in rows(decimated, "frame_index", "channel_index", "value")
    ]
    np.testing.assert_allclose(
        values, plain_signal.decimate(LONG_FRAMES, 3).ravel(), rtol=0, atol=1e-7
    )
    assert len(decimated["task"].unique()) > 3
    files = table(
        spark,
        "signal_files",
        [make_file_row(LONG_SAMPLE["data_file"], raw(LONG_FRAMES))],
    )
    assert rows(readings.window_readings(readings_df, samples, 2)) == rows(
        signals.window_signal(samples, files, 2)
    )


@pytest.mark.parametrize(
    "settings", [SignalSettings(), SignalSettings(64, 2, 10, signed=True)]
)
def test_stored_chunks_are_bit_identical_to_binary_file_load(
    spark, tmp_path, short_ranges, settings
):
    recordings = {1: LONG_FRAMES, 2: LONG_FRAMES[:700, :2], 3: LONG_FRAMES[:100, :2]}
    samples = [LONG_SAMPLE, sample(2, 1, 60), sample(3, 1, 70)]
    files = [
        make_file_row(row["data_file"], raw(recordings[row["id"]])) for row in samples
    ]
    snapshot_dir = write_snapshot(
        tmp_path / "tables", {**CATALOG, "samples": samples, "signal_files": files}
    )
    snapshot = Snapshot(spark, snapshot_dir)
    reference_store = working_store(snapshot, copy=CATALOG_TABLES)
    expected = rows(load_signals(reference_store, snapshot, settings))

    inputs = {
        n: frames.astype(np.uint16).view(np.int16) if settings.signed else frames
        for n, frames in recordings.items()
    }
    assert (
        rows(
            load_readings(
                shuffle_rows(make_readings_df(spark, inputs)),
                snapshot,
                str(tmp_path / "store"),
                settings,
            )
        )
        == expected
    )
    stored_chunks = rows(Store.open(spark, str(tmp_path / "store")).read("data_chunks"))
    assert stored_chunks == rows(reference_store.read("data_chunks")) and {
        row[2] for row in stored_chunks
    } == {0, 1, 2}


@pytest.mark.parametrize("kind", ["int", "double", "decimal(9, 1)", "string"])
def test_pack_readings_sends_three_columns_to_python_for_any_input_type(
    spark, monkeypatch, kind
):
    frames = np.array([[-32768, 32767], [-1, 0]])
    readings_df = make_readings_df(spark, {1: frames}).select(
        *(col(name).cast(kind) for name in COLUMNS)
    )
    column_counts = []
    map_in_arrow = type(readings_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        column_counts.append(len(df.columns))
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(readings_df), "mapInArrow", spy_map_in_arrow)
    assert rows(readings.pack_readings(readings_df, signed=True)) == [
        (1, 0, 0, 2, 2, 4, raw(frames))
    ]
    assert column_counts[0] == 3


def test_validation_errors_quarantine_only_affected_recordings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(readings, "PIECE_FRAMES", 64)
    valid = [
        (frame, channel, 7 * frame + channel)
        for frame in range(256)
        for channel in range(2)
    ]
    out_of_range_rows = [(0, 0, -1), (0, 0, 65536), (-1, 0, 1), (0, 2, 1), (0, -1, 1)]
    duplicate_cases = [
        [*valid, valid[5]],
        [*valid[1:], valid[1]],
        valid + valid[:1] * 9000,
    ]
    cases = [
        (None, valid, {}),
        (None, valid, {"sample_bytes": 4, "data_file": sample(0, 1)["data_file"]}),
        *(
            ("null_reading", [*valid[1:], row], {})
            for row in [(0, 0, None), (0, None, 1), (None, 0, 1)]
        ),
        *(("out_of_range", [*valid[1:], row], {}) for row in out_of_range_rows),
        *(("repeated_reading", case_rows, {}) for case_rows in duplicate_cases),
        *(
            ("missing_reading", case_rows, {})
            for case_rows in [
                valid[1:],
                valid[:-1],
                valid[::2],
                valid[:128] + valid[256:],
            ]
        ),
        ("missing_reading", [*valid, (2**63 - 1, 0, 1)], {}),
        ("rate", valid, {"sample_freq": 1000}),
        ("short", valid[:54], {}),
        ("names", valid, {"elec_names": "ECG"}),
        ("dataset", valid, {"pat_id": 9}),
        (None, valid, {}),
    ]
    samples = [
        sample(n, 1, n, **overrides) for n, (_, _, overrides) in enumerate(cases)
    ] + [sample(500, 1)]
    input_rows = [
        (n, *row) for n, (_, case_rows, _) in enumerate(cases) for row in case_rows
    ] + [(777, 0, 0, 1), (None, 0, 0, 1)]
    readings_df = shuffle_rows(
        create_local_df(spark, [dict(zip(COLUMNS, row)) for row in input_rows], SCHEMA)
    )
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path / "tables", {**CATALOG, "samples": samples})
    )
    report = load_readings(readings_df, snapshot, str(tmp_path / "store"))

    faults = [
        *enumerate(fault for fault, _, _ in cases),
        (777, "uncatalogued"),
        (None, "uncatalogued"),
    ]
    store = Store.open(spark, str(tmp_path / "store"))
    expected = [(n, fault, "failed" if fault else "loaded") for n, fault in faults]
    assert rows(report, "sample_id", "fault", "action") == expected
    assert rows(store.read("data_chunks").groupBy("sample_id").count()) == [
        (n, 2) for n, fault in faults if not fault
    ]
    assert rows(store.read("load_report")) == rows(report)


def test_interrupted_load_resumes_without_reprocessing_committed_recordings(
    spark, tmp_path, monkeypatch
):
    sample_ids = range(1, 9)
    location = str(tmp_path / "store")
    catalog = write_snapshot(
        tmp_path / "tables",
        {**CATALOG, "samples": [sample(n, 1, 10 * n) for n in sample_ids]},
    )
    make_readings_df(
        spark, {n: LONG_FRAMES[n : n + 512, :2] for n in sample_ids}
    ).write.parquet(str(tmp_path / "readings"))
    command = [
        "load-readings",
        location,
        str(tmp_path / "readings"),
        "--catalog",
        catalog,
    ]

    def read_chunks() -> list[tuple]:
        return rows(Store.open(spark, location).read("data_chunks"), "id", "sample_id")

    expected = [(1 + i, 1 + i // 4) for i in range(32)]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        # Four commits: the empty store, its catalog, and two batches.
        interrupt_after_commits(patch, 4)
        main(command)
    assert read_chunks() == expected[:16]

    assembled_ids = []
    original_with_readings = jobs.with_readings

    def spy_with_readings(samples, pieces):
        assembled_ids.extend(rows(pieces, "sample_id"))
        return original_with_readings(samples, pieces)

    monkeypatch.setattr(jobs, "with_readings", spy_with_readings)
    main([*command, "--save", str(tmp_path / "report")])
    assert read_chunks() == expected and assembled_ids == [(5,), (6,), (7,), (8,)]
    report = rows(
        spark.read.parquet(str(tmp_path / "report")), "sample_id", "fault", "action"
    )
    assert report == [(n, None, "kept" if n <= 4 else "loaded") for n in sample_ids]


def test_load_interrupted_during_packing_keeps_completed_passes(
    spark, tmp_path, monkeypatch
):
    sample_ids = range(1, 9)
    location = str(tmp_path / "store")
    catalog = write_snapshot(
        tmp_path / "tables",
        {**CATALOG, "samples": [sample(n, 1, 10 * n) for n in sample_ids]},
    )
    shuffle_rows(
        make_readings_df(spark, {n: LONG_FRAMES[n : n + 512, :2] for n in sample_ids})
    ).write.parquet(str(tmp_path / "readings"))
    scan_plans = []
    original_pack_readings = jobs.pack_readings

    def interrupt_third_pass(readings_df, *args):
        scan_plans.append(get_physical_plan(readings_df))
        if len(scan_plans) == 3:
            raise KeyboardInterrupt
        return original_pack_readings(readings_df, *args)

    monkeypatch.setattr(jobs, "pack_readings", interrupt_third_pass)
    with pytest.raises(KeyboardInterrupt):
        load_readings(
            spark.read.parquet(str(tmp_path / "readings")),
            Snapshot(spark, catalog),
            location,
        )
    chunks = Store.open(spark, location).read("data_chunks")
    assert rows(chunks.groupBy("sample_id").count()) == [(n, 4) for n in (1, 2, 3, 4)]
    assert (
        "GreaterThanOrEqual(sample_id,3), LessThanOrEqual(sample_id,4)" in scan_plans[1]
    )


def test_empty_input_loads_nothing_and_conflicting_catalog_is_rejected(spark, tmp_path):
    catalog, other_catalog = (
        write_snapshot(tmp_path / str(n), {**CATALOG, "samples": [sample(1, 1, n)]})
        for n in (1, 2)
    )
    empty_df = create_local_df(spark, [], SCHEMA)
    location = str(tmp_path / "store")
    assert load_readings(empty_df, Snapshot(spark, catalog), location).isEmpty()
    with pytest.raises(ValueError, match="at least one pass"):
        load_readings(empty_df, None, location, n_passes=0)
    with pytest.raises(ValueError, match="catalog of its own"):
        load_readings(empty_df, Snapshot(spark, other_catalog), location)
