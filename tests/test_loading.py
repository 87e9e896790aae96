"""Tests for loading from an on-disk directory tree, including rerun behavior."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from signalframe.jobs.catalog import (
    append_seizures,
    load_catalog,
    register_datasets,
    register_patients,
)
from signalframe.jobs.erasure import erase_patients
from signalframe.jobs.raw_trees import (
    RecordingFormat,
    convert_readings,
    write_routed_annotations,
    read_converted,
    validate_tree,
)
from signalframe.jobs.signals import build_store, extend_store, load_signals
from signalframe.operators.discovery import discover_recordings
from signalframe.operators.recordings import SignalSettings
from signalframe.plans import working_store
from signalframe.schemas import BY_PATIENT, CATALOG_TABLES, STORE_TABLES
from signalframe.session import create_local_df
from signalframe.sources.delivery import RawTree
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.store import Store
from tests.support import (
    timestamp_at,
    list_data_files,
    make_file_row,
    make_header,
    raw,
    rows,
    sample,
    make_seizure,
    interrupt_after_commits,
    table,
    write_snapshot,
    write_file_tree,
)

LEVELS = np.array([1, 2, 3, 4, 5])
SHORT_HORIZON_SETTINGS = SignalSettings(horizon_sec=60)


@pytest.fixture(scope="module")
def tree(spark, tmp_path_factory):
    """Build a raw tree of three recordings with a distinct constant per channel, plus synthetic invalid files."""
    files = {
        "inv/pat_1/seizure_list": f"{timestamp_at(155)} {timestamp_at(160)} 0 0\n{timestamp_at(235)} {timestamp_at(240)} 0 0\ncut short"
    }
    for name, rate, n_frames, start in [
        ("1/1", 1024, 61440, 0),
        ("1/2", 1024, 61140, 60),
        ("ü 2/_3", 512, 30720, 125),
    ]:
        stem = f"inv/pat_1/adm_1/rec_{name}"
        files[f"{stem}.head"] = make_header(
            start, sample_freq=rate, num_channels=5, elec_names="[GA1,GA2,FP,ECG,EKG]"
        )
        files[f"{stem}.data"] = raw(np.tile(LEVELS, (n_frames, 1)))
    files |= {
        "inv/pat_1/adm_1/rec_1/empty.head": "",
        "inv/pat_1/adm_1/rec_1/lost.head": make_header(500),
    }
    files |= {
        "surf30/pat_2/seizure_list": "",
        "inv/pat_x/seizure_list": "",
        "notes.txt": "",
    }
    return RawTree.under(
        spark, write_file_tree(tmp_path_factory.mktemp("raw data"), files)
    )


def test_build_store_loads_tree_and_is_idempotent(spark, tree, tmp_path):
    summary = rows(
        build_store(spark, tree, str(tmp_path), SHORT_HORIZON_SETTINGS),
        "patient_id",
        "data_type",
        "seizure_state",
        "n_chunks",
    )
    chunks_per_channel = {0: 107, 1: 7, 2: 65}
    expected = [
        (1, data_type, state, n * count)
        for data_type, n in enumerate([2, 1, 1, 1])
        for state, count in chunks_per_channel.items()
    ]
    assert summary == [*expected, (2, None, None, 0)]

    store = Store.open(spark, str(tmp_path))
    for channel, data in rows(store.read("data_chunks"), "channel_index", "data"):
        np.testing.assert_allclose(
            np.frombuffer(data), [LEVELS[channel] / np.linalg.norm(LEVELS)] * 256
        )
    assert rows(
        store.read("load_report").filter("action = 'failed'"), "data_file", "fault"
    ) == [("inv/pat_1/adm_1/rec_1/lost.data", "missing")]

    def read_store_tables() -> list:
        reopened = Store.open(spark, str(tmp_path))
        return [rows(reopened.read(name)) for name in [*STORE_TABLES, "rejected_files"]]

    first_run = read_store_tables()
    assert [row[:3] for row in first_run[-1]] == [
        ("inv/pat_1/adm_1/rec_1/empty.head", None, "bad_header"),
        ("inv/pat_1/seizure_list", 3, "token_count"),
        ("inv/pat_x", None, "bad_id"),
    ]
    build_store(spark, tree, str(tmp_path), SHORT_HORIZON_SETTINGS)
    assert read_store_tables() == first_run


def test_missing_root_yields_no_recordings(spark, tmp_path):
    missing_tree = RawTree(spark, [str(tmp_path / "inv")])
    assert discover_recordings(
        missing_tree.read("header_files"), missing_tree.read("signal_files")
    ).isEmpty()


def test_invalid_tree_fails_validation(tree):
    with pytest.raises(ValueError, match="faulty files"):
        validate_tree(tree)


def test_catalog_merge_is_idempotent_and_preserves_ids(spark, odd):
    snapshot = Snapshot(spark, odd)
    store = working_store(snapshot, copy=CATALOG_TABLES)
    load_catalog(store, snapshot)
    first_run = [rows(store.read(name)) for name in CATALOG_TABLES]
    assert rows(store.read("samples").filter("id = 1"), "start_ts") == [
        (timestamp_at(-7),)
    ]
    quarantined = rows(store.read("rejected_files"), "path", "reason")
    assert {
        ("inv/pat_103/seizure_list", "unreadable"),
        ("inv/pat_1002/adm_1/1.head", "misplaced"),
    } <= set(quarantined)
    assert all(
        len({row[0] for row in table_rows}) == len(table_rows)
        for table_rows in first_run
    )
    assert set(rows(load_catalog(store, snapshot), "action", "n_inserted")) == {
        ("known", 0)
    }
    assert ("new",) not in rows(register_patients(store, snapshot), "action")
    # Compare reprs because one stored conversion factor is NaN, and NaN != NaN.
    assert repr([rows(store.read(name)) for name in CATALOG_TABLES]) == repr(first_run)


def test_register_datasets_deduplicates_and_rejects_empty_names(spark, tmp_path):
    store = Store.create(spark, str(tmp_path))
    for names, ids in [
        (["surf", "surf"], {"surf": 1}),
        (["surf", "pilot", "inv"], {"surf": 1, "inv": 2, "pilot": 3}),
    ]:
        with store.change() as change:
            assert register_datasets(store, change, names) == ids
    with pytest.raises(ValueError), store.change() as change:
        register_datasets(store, change, [""])
    assert rows(store.read("datasets")) == [(1, "surf"), (2, "inv"), (3, "pilot")]


def test_append_seizures_from_single_patient_file(spark, odd, tmp_path):
    store = working_store(Snapshot(spark, odd), copy=["patients"])
    path = (
        write_file_tree(
            tmp_path,
            {"list": f"{timestamp_at(1)} {timestamp_at(2)} 3 4\nnot a seizure"},
        )
        + "/list"
    )
    for incomplete_kwargs in ({"patient_id": 102}, {"list_file": path}, {}):
        with pytest.raises(ValueError):
            append_seizures(store, **incomplete_kwargs)
    with pytest.raises(LookupError):
        append_seizures(store, patient_id=902, list_file=path)
    append_seizures(store, patient_id=102, list_file=path)
    assert rows(store.read("seizures")) == [
        (1, 102, timestamp_at(1), timestamp_at(2), 3, 4)
    ]
    assert rows(store.read("rejected_files").drop("path")) == [
        (2, "token_count", "not a seizure")
    ]
    erase_patients(store, [102])
    assert store.read("rejected_files").isEmpty()


def test_incremental_delivery_with_only_latest_file(spark, tmp_path):
    samples = [sample(sample_id, 1, start=sample_id) for sample_id in range(7)]
    tables = {
        "datasets": [{"id": 1, "name": "inv"}],
        "patients": [{"id": 1, "dataset_id": 1}],
        "samples": samples,
        "data_chunks": [{"id": 1, "patient_id": 1, "sample_id": 99}],
        "signal_files": [
            make_file_row(samples[-1]["data_file"], raw(np.ones((256, 2))))
        ],
    }
    snapshot = Snapshot(spark, write_snapshot(tmp_path, tables))
    store = working_store(snapshot, copy=STORE_TABLES)
    assert rows(load_signals(store, snapshot), "action") == [("failed",)] * 6 + [
        ("skipped",)
    ]
    assert rows(load_signals(store, snapshot, only_arrived=True), "action") == [
        ("loaded",)
    ]
    assert rows(store.read("load_report"), "action") == [("failed",)] * 6 + [
        ("loaded",)
    ]
    load_signals(store, snapshot, replace=True, only_arrived=True)
    assert rows(store.read("data_chunks"), "id", "sample_id") == [
        (1, 99),
        (4, 6),
        (5, 6),
    ]


def test_unreadable_files_have_null_size_and_content(spark, tmp_path):
    raw_tree = RawTree.under(
        spark,
        write_file_tree(tmp_path, {"inv/a.data": b"12", "inv/pat_1/seizure_list": "#"}),
    )
    for path in ("inv/a.data", "inv/pat_1/seizure_list"):
        (tmp_path / path).unlink()
    assert rows(raw_tree.read("signal_files"), "path", "n_bytes") == [
        ("inv/a.data", None)
    ]
    assert rows(raw_tree.read("seizure_lists"), "path", "content") == [
        ("inv/pat_1/seizure_list", None)
    ]


def test_repeated_reload_leaves_other_patient_partitions_untouched(spark, odd):
    snapshot = Snapshot(spark, odd)
    store = working_store(snapshot, copy=STORE_TABLES, layout=BY_PATIENT)
    other_files = {
        path
        for path in list_data_files(store.location)
        if path.parent.name in ("patient_id=103", "patient_id=702")
    }
    loads = []
    for _ in range(2):
        load_signals(store, snapshot, replace=True)
        loads.append(rows(store.read("data_chunks").drop("id")))
        assert max(Counter(rows(store.read("data_chunks"), "id")).values()) == 1
    assert loads[0] == loads[1]
    assert other_files and other_files <= list_data_files(store.location)


def make_recording_files(patient_id: int, count: int) -> dict:
    """Return signal and header files for `count` two-second recordings (2 KB and four chunks each)."""
    stems = {f"inv/pat_{patient_id}/adm_1/rec_1/{i}": 10 * i for i in range(count)}
    signals = {f"{stem}.data": raw(np.ones((512, 2))) for stem in stems}
    return signals | {
        f"{stem}.head": make_header(start) for stem, start in stems.items()
    }


def test_read_failure_counts_against_error_budget(spark, tmp_path):
    tree = RawTree.under(
        spark,
        write_file_tree(
            tmp_path / "raw", make_recording_files(1, 3) | make_recording_files(2, 1)
        ),
    )
    store = Store.create(spark, str(tmp_path / "store"))
    signal_files_df = tree.read("signal_files")
    load_catalog(store, tree)
    (tmp_path / "raw/inv/pat_1/adm_1/rec_1/1.data").write_bytes(b"shrunken")
    delivery = SimpleNamespace(read=lambda name: signal_files_df)
    report = load_signals(
        store, delivery, SignalSettings(max_faults=0), wave_bytes=4096
    )
    expected = [
        (1, None, "loaded"),
        (2, "unreadable", "failed"),
        (3, None, "skipped"),
        (4, None, "loaded"),
    ]
    assert rows(report, "sample_id", "fault", "action") == expected
    assert rows(store.read("data_chunks"), "id", "sample_id") == [
        *enumerate([1] * 4, 1),
        *enumerate([4] * 4, 13),
    ]


def test_interrupted_extend_keeps_complete_recordings_and_does_not_reuse_ids(
    spark, tmp_path, monkeypatch
):
    tables = {
        "datasets": [{"id": 1, "name": "inv"}],
        "patients": [{"id": 1, "dataset_id": 1}, {"id": 2, "dataset_id": 1}],
        "samples": [sample(5, 1), sample(6, 3), sample(8, 2)],
        "seizures": [make_seizure(1, 3, 0, 99)],
        "data_chunks": [
            {"id": 70, "patient_id": 1, "sample_id": 9},
            {"id": 80, "patient_id": 2},
        ],
    }
    store = working_store(
        Snapshot(spark, write_snapshot(tmp_path / "tables", tables)), copy=STORE_TABLES
    )
    erase_patients(store, [2])
    tree = RawTree.under(
        spark,
        write_file_tree(
            tmp_path / "raw",
            make_recording_files(1, 1)
            | make_recording_files(2, 1)
            | make_recording_files(3, 2),
        ),
    )

    def read_chunks() -> list[tuple]:
        return rows(
            Store.open(spark, store.location).read("data_chunks"),
            "id",
            "sample_id",
            "seizure_state",
        )

    expected = [(70, 9, None), *((81 + i, 10 + i // 4, 0) for i in range(8))]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        interrupt_after_commits(patch, 2)
        extend_store(spark, tree, store.location, exclude=[2])
    assert read_chunks() == expected[:5]
    report = extend_store(spark, tree, store.location, exclude=[2])
    assert (
        rows(report, "sample_id", "action") == [(10, "kept"), (11, "loaded")]
        and read_chunks() == expected
    )


def test_routing_preserves_seizure_list_content(spark, tmp_path):
    fetched = [
        make_file_row("inv_30/A_1/seizure_list", "old"),
        make_file_row("inv_30/B_1/seizure_list", "né\r\n", 1),
        make_file_row("x/A_1/seizure_list", ""),
    ]
    headers = table(spark, "header_files", [make_file_row("inv/pat_103/a.head", "")])
    report = write_routed_annotations(
        table(spark, "fetched_lists", fetched), headers, str(tmp_path)
    )
    assert [status for _, status, _ in rows(report)] == [
        "superseded",
        "routed",
        "no_patient",
    ]
    assert (
        tmp_path / "tree/inv/pat_103/seizure_list"
    ).read_bytes() == "né\r\n".encode()
    assert rows(Snapshot(spark, str(tmp_path)).read("seizure_lists")) == [
        ("inv/pat_103/seizure_list", timestamp_at(1), "né\r\n")
    ]


def test_converted_readings_round_trip_in_order(spark, tmp_path, many_slices):
    readings = spark.range(140_004).selectExpr(
        "if(id < 4, 8L, 9L) AS patient_id",
        f"TIMESTAMP_NTZ'{timestamp_at(3700.5)}' AS ts",
        "id",
        "int(id * 7 % 65536) AS reading",
    )
    seizures = create_local_df(
        spark,
        [
            {
                "patient_id": 9,
                "onset_ts": timestamp_at(3701),
                "offset_ts": timestamp_at(3702.25),
            }
        ],
        "patient_id bigint, onset_ts timestamp_ntz, offset_ts timestamp_ntz",
    )
    location = str(tmp_path / "raw")
    recording_format = RecordingFormat(channels=["GA1", "ECG"], root="inv")
    convert_readings(readings, seizures, location, ["id"], recording_format)
    values = np.arange(140_004) * 7 % 65536
    assert rows(read_converted(spark, location)) == [
        (8, timestamp_at(3700.5), 2, 0, 0, raw(values[:4])),
        (9, timestamp_at(3700.5), 70_000, 273, 1, raw(values[4:])),
    ]
    with pytest.raises(FileExistsError):
        convert_readings(readings, seizures, location, ["id"], recording_format)
