"""Test interrupted loads and unreadable files, counting every block read. File corruption is simulated."""

from collections import Counter, deque
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from signalframe import joins
from signalframe.functions.times import add_seconds
from signalframe.jobs import waves
from signalframe.jobs.erasure import erase_patients
from signalframe.jobs.maintenance import import_tables
from signalframe.jobs.readings import load_readings
from signalframe.jobs.signals import load_signals
from signalframe.jobs.waves import MIN_WAVES, WAVE_SEC, WaveSizer, Wave
from signalframe.operators import blocks
from signalframe.operators.recordings import SignalSettings
from signalframe.operators.signals import read_signal
from signalframe.schemas import BY_PATIENT_STATE_TYPE, CATALOG_TABLES
from signalframe.sources.delivery import RawTree
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.store import Store
from tests import plain_signal, support
from tests.support import (
    list_data_files,
    make_file_row,
    purge,
    raw,
    rows,
    sample,
    interrupt_after_commits,
    write_snapshot,
    write_file_tree,
)

# Twelve recordings across patients 1, 2 and 3. Each spans three blocks and produces 24 chunks.
FRAMES = {
    sample_id: np.random.default_rng(sample_id).integers(0, 65536, (12 * 1024, 2))
    for sample_id in range(1, 13)
}
SAMPLES = [
    sample(
        sample_id,
        1 + (sample_id > 1) + (sample_id > 8),
        20 * sample_id,
        sample_freq=1024,
    )
    for sample_id in FRAMES
]
FILES = {row["data_file"]: raw(FRAMES[row["id"]]) for row in SAMPLES}
BLOCK_START_FRAMES = (0, 4096, 8192)
GIB = 1 << 30


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Snapshot:
    catalog = {
        "datasets": [{"id": 1, "name": "inv"}],
        "patients": [{"id": patient_id, "dataset_id": 1} for patient_id in (1, 2, 3)],
        "samples": SAMPLES,
        "signal_files": [make_file_row(*item) for item in FILES.items()],
    }
    return Snapshot(spark, write_snapshot(tmp_path_factory.mktemp("tables"), catalog))


@pytest.fixture(scope="module")
def tree(spark, tmp_path_factory):
    files_df = RawTree.under(
        spark, write_file_tree(tmp_path_factory.mktemp("raw"), FILES)
    ).read("signal_files")
    return SimpleNamespace(read=lambda name: files_df)


def create_store(
    snapshot: Snapshot, folder: Path, layout=BY_PATIENT_STATE_TYPE
) -> Store:
    store = Store.create(snapshot.spark, str(folder / "store"), layout)
    import_tables(store, snapshot, CATALOG_TABLES)
    return store


@pytest.fixture
def count_reads(monkeypatch, tmp_path_factory):
    """Provide a function that makes the given blocks unreadable and returns a getter for other blocks' read counts."""
    monkeypatch.setattr(blocks, "BLOCK_READINGS", 8192)
    original_read = blocks._read

    def start_counting(*unreadable_blocks: tuple[int, int]):
        log_path = tmp_path_factory.mktemp("reads") / "log"
        log_path.touch()

        def read_spy(block, mounts):
            if (block.sample_id, block.first_frame) in unreadable_blocks:
                raise OSError("bad sector")
            with log_path.open("a") as log_file:
                log_file.write(f"{block.sample_id} {block.first_frame}\n")
            return original_read(block, mounts)

        monkeypatch.setattr(blocks, "_read", read_spy)
        return lambda: Counter(
            tuple(map(int, line.split())) for line in log_path.read_text().splitlines()
        )

    return start_counting


def expected_block_counts(sample_ids) -> Counter:
    return Counter(
        (sample_id, first_frame)
        for sample_id in sample_ids
        for first_frame in BLOCK_START_FRAMES
    )


def verify_stored_recordings(store: Store, loaded_last=()) -> list[int]:
    """Assert that stored recordings are complete and correct, with no extra chunks, and return their sample IDs."""
    store = Store.open(store.spark, store.location)
    chunks = rows(
        store.read("data_chunks"),
        "sample_id",
        "chunk_index",
        "channel_index",
        "id",
        "data",
    )
    sample_ids = sorted({chunk[0] for chunk in chunks})
    assert [chunk[:3] for chunk in chunks] == [
        (sample_id, *index) for sample_id in sample_ids for index in np.ndindex(12, 2)
    ]
    chunk_ids = [
        chunk[3] for chunk in sorted(chunks, key=lambda chunk: chunk[0] in loaded_last)
    ]
    assert chunk_ids == sorted(set(chunk_ids))
    assert rows(store.read("loaded_samples"), "sample_id") in (
        [],
        [(sample_id,) for sample_id in sample_ids],
    )
    for sample_id in sample_ids:
        actual = np.array(
            [np.frombuffer(chunk[4]) for chunk in chunks if chunk[0] == sample_id]
        ).reshape(12, 2, 256)
        expected = plain_signal.normalize(plain_signal.decimate(FRAMES[sample_id], 4))
        np.testing.assert_allclose(
            actual.swapaxes(1, 2).reshape(-1, 2), expected, atol=1e-9
        )
    return sample_ids


def test_interrupted_default_load_keeps_committed_waves_and_rerun_decodes_only_the_rest(
    spark, tables, tree, tmp_path, monkeypatch, count_reads
):
    store = create_store(tables, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        interrupt_after_commits(patch, 2)
        load_signals(store, tree)
    assert verify_stored_recordings(store) == [1, 2, 3, 4, 5, 6]

    get_read_counts = count_reads()
    committed_mtimes = {
        path: path.stat().st_mtime_ns
        for path in list_data_files(store.location, "data_chunks")
    }
    report = load_signals(Store.open(spark, store.location), tree)
    assert get_read_counts() == expected_block_counts(
        range(7, 13)
    ) and verify_stored_recordings(store) == list(FRAMES)
    assert rows(report, "sample_id", "action") == [
        (sample_id, "kept" if sample_id <= 6 else "loaded") for sample_id in FRAMES
    ]
    assert rows(Store.open(spark, store.location).read("load_report")) == rows(report)
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in committed_mtimes.items()
    )


def test_failed_job_keeps_committed_waves_and_leaves_no_orphan_files(
    tables, tree, tmp_path, monkeypatch
):
    original_read = blocks._read
    monkeypatch.setattr(
        blocks,
        "_read",
        lambda block, mounts: (
            1 / 0 if block.sample_id == 8 else original_read(block, mounts)
        ),
    )
    store = create_store(tables, tmp_path)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        load_signals(store, tree)
    assert (
        verify_stored_recordings(store) == [1, 2, 3, 4, 5, 6]
        and store.obsolete_paths() == []
    )


@pytest.mark.parametrize(
    "layout, wave_bytes", [(BY_PATIENT_STATE_TYPE, None), ((), GIB)]
)
def test_mid_file_read_failures_are_isolated_and_count_toward_max_faults(
    tables, tree, tmp_path, count_reads, layout, wave_bytes
):
    store = create_store(tables, tmp_path, layout)
    get_read_counts = count_reads((2, 4096), (5, 8192), *expected_block_counts([10]))
    report = rows(
        load_signals(store, tree, SignalSettings(max_faults=1), wave_bytes=wave_bytes)
    )
    ids_by_action = {
        action: [row[0] for row in report if row[4] == action] for *_, action in report
    }
    assert ids_by_action == {
        "loaded": [1, 3, 4, 9, 11, 12],
        "failed": [2, 5, 10],
        "skipped": [6, 7, 8],
    }
    assert [row[0] for row in report if row[3] == "unreadable"] == ids_by_action[
        "failed"
    ]
    assert (
        verify_stored_recordings(store) == ids_by_action["loaded"]
        and rows(store.read("load_report")) == report
    )
    assert set(get_read_counts().values()) == {
        1
    } and get_read_counts() >= expected_block_counts(ids_by_action["loaded"])
    assert store.obsolete_paths() == []

    get_read_counts = count_reads()
    load_signals(store, tree)
    assert get_read_counts() == expected_block_counts([2, 5, 6, 7, 8, 10])
    assert store.read("data_chunks").select("id").distinct().count() == 288


@pytest.mark.parametrize("is_sent_again", [False, True])
def test_interrupted_reload_is_atomic_per_patient_and_resumes_unless_files_changed(
    tables, tmp_path, monkeypatch, count_reads, is_sent_again
):
    store = create_store(tables, tmp_path)
    load_signals(store, tables, wave_bytes=GIB)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        # Commit one wave for the first patient and three for the second.
        interrupt_after_commits(patch, 4)
        load_signals(store, tables, replace=True)
    reload_status_df = (
        store.read("data_chunks")
        .selectExpr("patient_id", "id > 288 AS is_new")
        .distinct()
    )
    assert rows(reload_status_df) == [(1, True), (2, True), (3, False)]

    files_df = tables.read("signal_files")
    files_df = files_df.withColumn(
        "modified_ts", add_seconds("modified_ts", lit(int(is_sent_again)))
    )
    get_read_counts = count_reads()
    load_signals(store, SimpleNamespace(read=lambda name: files_df), replace=True)
    assert get_read_counts() == expected_block_counts(
        FRAMES if is_sent_again else [9, 10, 11, 12]
    )
    assert (
        verify_stored_recordings(store) == list(FRAMES)
        and store.read("data_chunks").filter("id <= 288").isEmpty()
    )


def interrupt_reload_in_second_patient(
    store: Store, source, monkeypatch, settings=None
) -> Store:
    """Interrupt a reload once recordings 2-6 (of patient 2's seven) are staged, then reopen the store as a new run."""
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        interrupt_after_commits(patch, 3)
        load_signals(store, source, settings, replace=True)
    return Store.open(store.spark, store.location)


@pytest.mark.parametrize("layout", [BY_PATIENT_STATE_TYPE, ()])
def test_reload_interrupted_mid_patient_keeps_old_chunks_visible_and_reuses_staged_recordings(
    tables, tree, tmp_path, monkeypatch, count_reads, layout
):
    store = create_store(tables, tmp_path, layout)
    load_signals(store, tree, wave_bytes=GIB)
    count_reads((3, 4096))
    store = interrupt_reload_in_second_patient(store, tree, monkeypatch)
    chunk_counts_df = (
        store.read("data_chunks")
        .groupBy("patient_id", (col("id") > 288).alias("is_new"))
        .count()
    )
    assert rows(chunk_counts_df) == [(1, True, 24), (2, False, 168), (3, False, 96)]
    assert store.read("load_report").filter(col("action") != "loaded").isEmpty()

    purge(store.obsolete_paths())
    get_read_counts = count_reads()
    files_before = list_data_files(store.location)
    report = load_signals(store, tree, replace=True)
    assert (
        get_read_counts() == expected_block_counts([3, *range(7, 13)])
        and list_data_files(store.location) >= files_before
    )
    assert rows(report, "sample_id", "action") == [
        (sample_id, "loaded") for sample_id in range(2, 13)
    ]
    purge(store.obsolete_paths())
    assert verify_stored_recordings(store, loaded_last=[3, *range(7, 13)]) == list(
        FRAMES
    )
    assert store.read("data_chunks").filter(col("id") <= 288).isEmpty()


def test_staged_recordings_are_skipped_when_earlier_faults_exceed_max_faults(
    tables, tree, tmp_path, monkeypatch, count_reads
):
    settings = SignalSettings(max_faults=1)
    count_reads((4, 4096), (5, 8192))
    store = interrupt_reload_in_second_patient(
        create_store(tables, tmp_path), tree, monkeypatch, settings
    )
    report = load_signals(store, tree, settings, replace=True).filter(
        col("action") != "loaded"
    )
    assert rows(report, "sample_id", "action") == [
        (n, "failed" if n < 6 else "skipped") for n in range(4, 9)
    ]
    assert verify_stored_recordings(store) == [1, 2, 3, 9, 10, 11, 12]


def test_erasure_marks_staged_patient_files_obsolete(
    tables, tree, tmp_path, monkeypatch
):
    def list_patient_files() -> list[Path]:
        return [
            path
            for path in list_data_files(store.location, "data_chunks")
            if "patient_id=2" in path.parts
        ]

    store = interrupt_reload_in_second_patient(
        create_store(tables, tmp_path), tree, monkeypatch
    )
    assert list_patient_files()
    erase_patients(store, [2])
    purge(store.obsolete_paths())
    load_signals(store, tree, replace=True, wave_bytes=GIB)
    assert (
        verify_stored_recordings(store) == [1, 9, 10, 11, 12]
        and not list_patient_files()
    )


def test_wave_ends_mid_patient_only_when_that_patient_fills_it():
    slices = deque(
        Wave(n, n, 10, range(n, n + 1), n % 2 == 1) for n in (0, 1, 3, 5, 7, 8, 9, 10)
    )
    planned_waves = [WaveSizer(80, 1, wave_bytes=30).take(slices) for _ in range(4)]
    assert [(wave.first, wave.last) for wave in planned_waves] == [
        (0, 0),
        (1, 5),
        (7, 8),
        (9, 10),
    ] and not slices
    assert [(wave.is_open, wave.is_last) for wave in planned_waves] == [
        (0, 0),
        (1, 0),
        (0, 0),
        (0, 1),
    ]


def test_each_wave_reads_only_its_rows_from_file_table(tables, tmp_path, monkeypatch):
    file_counts = []
    original_decode = waves.decode_chunks

    def decode_spy(planned_df, files_df, *args):
        file_counts.append(files_df.count())
        return original_decode(planned_df, files_df, *args)

    monkeypatch.setattr(blocks, "BLOCK_READINGS", 8192)
    monkeypatch.setattr(waves, "decode_chunks", decode_spy)
    store = create_store(tables, tmp_path)
    load_signals(store, tables, wave_bytes=2 * FRAMES[1].size * 2)
    assert file_counts == [2] * 6 and verify_stored_recordings(store) == list(FRAMES)


@pytest.mark.parametrize(
    "n_cores, gib_per_sec",
    [(8, 0.07), (8000, 70), (2, 70)],
    ids=["laptop", "cluster", "growing"],
)
def test_wave_duration_converges_to_target_for_any_cluster_size(n_cores, gib_per_sec):
    total_bytes = int(3600 * gib_per_sec) * GIB
    sizer = WaveSizer(total_bytes, n_cores)
    durations = []
    slices = deque(
        Wave(n, n, sizer.slice_bytes, range(n, n + 1))
        for n in range(total_bytes // sizer.slice_bytes)
    )
    while slices:
        wave = sizer.take(slices)
        durations.append(30 + wave.n_bytes / GIB / gib_per_sec)
        sizer.note(wave, durations[-1])
    assert (
        max(durations) <= WAVE_SEC
        and np.median(durations) > 0.9 * WAVE_SEC
        and len(durations) < 35
    )


def test_fast_load_respects_minimum_wave_count():
    sizer = WaveSizer(1000, 8)
    sizer.note(Wave(0, 0, 250, range(1)), 0.001)
    assert sizer.allowance == sizer.slice_bytes == 1000 / MIN_WAVES
    with pytest.raises(ValueError):
        WaveSizer(1000, 8, wave_bytes=0)


@pytest.mark.parametrize("replace", [False, True])
def test_wave_shuffles_only_its_own_signal_files(
    tables, tmp_path, monkeypatch, as_if_large, replace
):
    joined_paths = []
    original_decode = waves.decode_chunks

    def decode_spy(planned_df, files_df, *args):
        joined_paths.extend(rows(files_df, "path"))
        return original_decode(planned_df, files_df, *args)

    monkeypatch.setattr(waves, "decode_chunks", decode_spy)
    store = create_store(tables, tmp_path)
    load_signals(store, tables, replace=replace)
    assert sorted(joined_paths) == sorted((path,) for path in FILES)
    assert verify_stored_recordings(store) == list(FRAMES)


def test_wave_shuffles_only_its_own_readings(
    tables, tmp_path, monkeypatch, as_if_large
):
    joined_pieces = []
    original_decode = waves.decode_chunks

    def decode_spy(planned_df, pieces_df, *args):
        joined_pieces.extend(rows(pieces_df, "sample_id", "piece_frame"))
        return original_decode(planned_df, pieces_df, *args)

    monkeypatch.setattr(waves, "decode_chunks", decode_spy)
    store = create_store(tables, tmp_path)
    readings_df = read_signal(tables.read("samples"), tables.read("signal_files"))
    load_readings(
        readings_df,
        None,
        store.location,
        wave_bytes=4 * len(raw(FRAMES[1])),
        n_passes=1,
    )
    assert sorted(joined_pieces) == [
        (sample_id, frame) for sample_id in FRAMES for frame in BLOCK_START_FRAMES
    ]
    assert verify_stored_recordings(store) == list(FRAMES)


@pytest.fixture
def signal_shuffles(spark, monkeypatch):
    """Record the number of signal shuffles per wave when the load's recordings exceed the broadcast threshold."""
    shuffle_counts = []
    original_decode = waves.decode_chunks

    def decode_spy(*args):
        chunks_df = original_decode(*args)
        shuffle_counts.append(support.count_shuffles_with_column(chunks_df, "content"))
        return chunks_df

    monkeypatch.setattr(waves, "decode_chunks", decode_spy)
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield shuffle_counts


@pytest.mark.parametrize("is_small", [True, False])
def test_small_wave_of_large_load_shuffles_files_once(
    tables, tmp_path, monkeypatch, signal_shuffles, is_small
):
    if not is_small:
        monkeypatch.setattr(joins, "MAX_MEASURED_BYTES", 100)
    store = create_store(tables, tmp_path)
    load_signals(store, tables)
    assert signal_shuffles == [
        1 if is_small else 2
    ] * MIN_WAVES and verify_stored_recordings(store) == list(FRAMES)


def test_small_wave_of_large_load_shuffles_pieces_once(
    tables, tmp_path, signal_shuffles
):
    store = create_store(tables, tmp_path)
    readings_df = read_signal(tables.read("samples"), tables.read("signal_files"))
    load_readings(
        readings_df,
        None,
        store.location,
        wave_bytes=6 * len(raw(FRAMES[1])),
        n_passes=1,
    )
    assert signal_shuffles == [1, 1] and verify_stored_recordings(store) == list(FRAMES)
