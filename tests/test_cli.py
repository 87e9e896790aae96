"""Test the CLI end to end, from raw file ingestion to patient erasure."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from signalframe.cli import main
from signalframe.operators.windows import rewindow_chunks
from signalframe.sources.store import Store
from signalframe.training.classifier import train_state_classifier
from tests.support import (
    make_arrow_table,
    timestamp_at,
    make_header,
    packed,
    purge,
    raw,
    rows,
    write_snapshot,
    write_file_tree,
)


def test_end_to_end_from_ingestion_to_patient_erasure(spark, tmp_path, capsys):
    files = {
        "fetched/inv_30/A_1/seizure_list": f"{timestamp_at(3605)} {timestamp_at(3610)} 0 0"
    }
    for seed, patient_dir in enumerate(["raw/inv/pat_102", "raw/surf30/pat_203"]):
        files[f"{patient_dir}/adm_1/rec_1/1.head"] = make_header()
        files[f"{patient_dir}/adm_1/rec_1/1.data"] = raw(
            np.random.default_rng(seed).integers(0, 999, (2560, 2))
        )
    root = write_file_tree(tmp_path, files)
    store_dir = str(tmp_path / "store")

    def run_cli(*args) -> None:
        main([str(arg) for arg in args])

    def read_output(name: str, *columns: str) -> list[tuple]:
        return rows(spark.read.parquet(f"{root}/{name}"), *columns)

    run_cli(
        "load-catalog", store_dir, "--roots", f"{root}/raw/inv", f"{root}/raw/surf30"
    )
    run_cli("load-signals", store_dir, "--raw", f"{root}/raw", "--patients", 102)
    run_cli(
        "load-signals", store_dir, "--raw", f"{root}/raw", "--save", f"{root}/loaded"
    )
    assert read_output("loaded", "patient_id", "action") == [
        (102, "kept"),
        (203, "loaded"),
    ]
    run_cli(
        "route-annotations", f"{root}/fetched", f"{root}/routed", "--raw", f"{root}/raw"
    )
    run_cli("append-seizures", store_dir, "--raw", f"{root}/routed/tree")
    run_cli("relabel", store_dir)
    run_cli("report", store_dir, "--save", f"{root}/summary")
    assert read_output(
        "summary", "dataset", "data_type", "seizure_state", "n_chunks"
    ) == [
        *(
            ("inv", data_type, state, count)
            for data_type in (0, 1)
            for state, count in [(0, 4), (2, 6)]
        ),
        *(("surf", data_type, 0, 10) for data_type in (1, 3)),
    ]

    run_cli(
        "export-batches",
        store_dir,
        f"{root}/batches",
        "--patients",
        102,
        "--types",
        1,
        "--batch-size",
        4,
    )
    assert [batch for (batch,) in read_output("batches/examples", "batch")] == [
        0
    ] * 4 + [1] * 4 + [2] * 2
    run_cli("export-tokens", store_dir, f"{root}/tokens", "--states", 2)
    assert {
        (label, len(tokens))
        for label, tokens in read_output("tokens", "label", "tokens")
    } == {(2, 2048)}
    run_cli("train", store_dir, f"{root}/model", "--epochs", 2)
    run_cli("score", store_dir, f"{root}/model", "--save", f"{root}/risk")
    assert len(read_output("risk")) == 20
    chunks_df = Store.open(spark, store_dir).read("data_chunks")
    assert (
        train_state_classifier(chunks_df, f"{root}/from python", epochs=1).count() == 40
    )
    assert (
        rows(rewindow_chunks(chunks_df, 5).selectExpr("length(data) AS n_bytes"))
        == [(5 * 256 * 8,)] * 8
    )
    run_cli(
        "train",
        store_dir,
        f"{root}/network",
        "--model",
        "sequence",
        "--epochs",
        1,
        "--shards",
        2,
        "--batch-size",
        9,
    )
    assert "batch_size=9" in (tmp_path / "network/run.json").read_text()
    run_cli("score-sequences", store_dir, f"{root}/network", f"{root}/scores")
    assert read_output("scores", "n_tokens") == [(2048,)] * 40

    run_cli("outside-cohort", store_dir, 203, "--save", f"{root}/outside")
    assert read_output("outside", "patient_id") == [(102,)]
    run_cli("erase-patients", store_dir, 102)
    assert "still on disk" in capsys.readouterr().err
    run_cli("obsolete", store_dir)
    obsolete_paths = capsys.readouterr().out.splitlines()
    assert list(tmp_path.glob("store/**/patient_id=102"))
    purge(obsolete_paths)
    assert not list(tmp_path.glob("store/**/patient_id=102"))
    run_cli("check", store_dir, "--save", f"{root}/breaches")
    assert read_output("breaches") == []
    assert set(
        rows(Store.open(spark, store_dir).read("data_chunks"), "patient_id")
    ) == {(203,)}


def test_train_requires_explicit_width_for_imported_and_appended_chunks(
    spark, tmp_path
):
    values = np.random.default_rng(0).random((40, 256))
    store_dir = str(tmp_path / "store")
    payloads = map(packed, [*values[:2], *values[2:, :64]])
    chunks = [
        {"id": i, "seizure_state": i % 2 * 2, "data": data}
        for i, data in enumerate(payloads)
    ]
    main(
        [
            "import-tables",
            store_dir,
            write_snapshot(tmp_path / "tables", {"data_chunks": chunks}),
        ]
    )
    with pytest.raises(SystemExit, match="38 with 64 values, 2 with 256 values"):
        main(["train", store_dir, str(tmp_path / "model"), "--epochs", "1"])
    main(
        ["train", store_dir, str(tmp_path / "model"), "--epochs", "1", "--values", "64"]
    )
    report = json.loads((tmp_path / "model/report.json").read_text())
    assert (report["n_examples"], report["n_unusable"]) == (38, 2)

    files = {
        "inv/pat_1/adm_1/rec_1/1.head": make_header(),
        "inv/pat_1/adm_1/rec_1/1.data": raw(np.ones((512, 2))),
    }
    main(
        [
            "extend",
            store_dir,
            "--raw",
            write_file_tree(tmp_path / "raw", files),
            "--wave-bytes",
            "4096",
        ]
    )
    with pytest.raises(SystemExit, match="--values"):
        main(["train", store_dir, str(tmp_path / "other")])


def test_stream_once_processes_all_available_input(spark, tmp_path):
    (tmp_path / "data_chunks").mkdir()
    pq.write_table(
        make_arrow_table("data_chunks", [{"id": 1}, {"id": 2}]),
        tmp_path / "data_chunks/1.parquet",
    )
    main(["stream", str(tmp_path / "store"), "counts", str(tmp_path), "--once"])
    assert rows(
        Store.open(spark, str(tmp_path / "store")).read("chunk_counts"), "n_chunks"
    ) == [(2,)]


def test_streams_ingest_new_raw_files_without_duplicates(spark, tmp_path):
    def write_patient_files(patient_id: int) -> str:
        stem = f"inv/pat_{patient_id}/adm_1/rec_ü 1/1"
        files = {
            f"{stem}.head": make_header(),
            f"{stem}.data": raw(np.full((512, 2), [3, 4])),
        }
        return write_file_tree(tmp_path / "raw data", files)

    store_dir = str(tmp_path / "store")
    main(
        [
            "build",
            store_dir,
            "--raw",
            write_patient_files(1),
            "--window-sec",
            "2",
            "--wave-bytes",
            "4096",
        ]
    )
    raw_dir = write_patient_files(2)
    for job in ("catalog", "signals"):
        main(["stream", store_dir, job, raw_dir, "--tree", "--once"])
    chunks = rows(
        Store.open(spark, store_dir).read("data_chunks"), "id", "patient_id", "data"
    )
    assert [row[:2] for row in chunks] == [(1, 1), (2, 1), (3, 2), (4, 2)]
    np.testing.assert_allclose(
        [np.frombuffer(row[2]) for row in chunks], [[0.6] * 512, [0.8] * 512] * 2
    )
    with pytest.raises(SystemExit, match="window_sec=2"):
        main(["load-signals", store_dir, "--raw", raw_dir, "--window-sec", "1"])


def test_missing_input_path_fails_before_reset(spark, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        main(
            [
                "build",
                str(tmp_path / "store"),
                "--reset",
                "--raw",
                str(tmp_path / "missing"),
            ]
        )
    assert not (tmp_path / "store").exists()
