"""Tests for detecting and handling invalid payloads and mixed payload widths. The invalid payloads are synthetic."""

import json

import numpy as np
import pytest

from signalframe.cli import main
from signalframe.operators.widths import infer_payload_width, payload_widths
from signalframe.operators.windows import rewindow_chunks
from signalframe.training import baselines, classifier, per_patient
from tests.support import packed, rows, table, write_snapshot

VALUES = np.random.default_rng(0).random((1000, 256))
INVALID_PAYLOADS = [
    None,
    b"",
    bytes(509),
    packed(range(32)),
    packed(range(32)),
    packed([1]),
]


def make_chunks(width_fn) -> list[dict]:
    """Build 1,000 chunks (20 seconds of two channels per recording), using `width_fn` to map each id to a width."""
    positions = (
        {"sample_id": n // 40, "chunk_index": n % 40 // 2, "channel_index": n % 2}
        for n in range(1000)
    )
    labels = (
        {"patient_id": n // 200, "seizure_state": n % 2 * 2, "data_type": 1}
        for n in range(1000)
    )
    return [
        {"id": n, **pos, **label, "data": packed(VALUES[n, : width_fn(n)])}
        for n, (pos, label) in enumerate(zip(positions, labels))
    ]


MIXED_WIDTH_CHUNKS = make_chunks(lambda n: 256 if n < 80 else 64)
CHUNKS_WITH_INVALID_PAYLOADS = [
    {**chunk, "data": INVALID_PAYLOADS[n]} if n < len(INVALID_PAYLOADS) else chunk
    for n, chunk in enumerate(make_chunks(lambda n: 64))
]


def test_payload_widths_classifies_each_length(spark):
    assert rows(
        payload_widths(table(spark, "data_chunks", CHUNKS_WITH_INVALID_PAYLOADS))
    ) == [
        (0, 0, 1, 1, "empty"),
        (8, 1, 1, 1, "cut"),
        (256, 32, 2, 1, "cut"),
        (509, None, 1, 1, "ragged"),
        (512, 64, 994, 25, "sound"),
        (None, None, 1, 1, "missing"),
    ]


@pytest.mark.parametrize(
    "widths",
    [
        lambda n: 256 if n == 5 else 64,
        lambda n: 64 if n == 5 else 256,
        lambda n: 32 if n < 40 else 64,
        lambda n: 100 if n == 5 else 64,
    ],
    ids=["one new chunk", "one old chunk", "a narrower load", "a longer payload"],
)
def test_infer_width_returns_none_even_when_second_valid_width_is_rare(spark, widths):
    assert infer_payload_width(table(spark, "data_chunks", make_chunks(widths))) is None


def test_short_payload_without_sample_id_is_not_treated_as_truncated(spark):
    chunks_df = table(spark, "data_chunks", CHUNKS_WITH_INVALID_PAYLOADS)
    assert (
        infer_payload_width(chunks_df),
        infer_payload_width(chunks_df.drop("sample_id")),
    ) == (64, None)


def test_rewindowing_processes_each_width_separately(spark):
    def count_windows_by_width(chunks: list[dict]) -> list[tuple]:
        windows_df = rewindow_chunks(table(spark, "data_chunks", chunks), 5)
        return rows(
            windows_df.selectExpr("length(data) div 40 AS width")
            .groupBy("width")
            .count()
        )

    assert count_windows_by_width(MIXED_WIDTH_CHUNKS) == [(64, 184), (256, 16)]
    assert count_windows_by_width(CHUNKS_WITH_INVALID_PAYLOADS) == [(64, 198)]


@pytest.mark.parametrize(
    "train",
    [
        classifier.fit_classifier,
        classifier.train_state_classifier,
        classifier.validate_across_patients,
        baselines.fit_weighted_logistic,
        baselines.fit_focal_epochs,
        per_patient.train_patient_classifiers,
    ],
)
def test_linear_models_reject_and_report_mixed_widths(spark, tmp_path, train):
    with pytest.raises(ValueError, match="920 with 64 values, 80 with 256 values"):
        train(table(spark, "data_chunks", MIXED_WIDTH_CHUNKS), str(tmp_path))


def test_cli_requires_explicit_width_for_mixed_data_and_skips_invalid_payloads(
    spark, tmp_path
):
    def train(
        chunks: list[dict] | None, model_name: str, *options: str
    ) -> tuple[int, int]:
        if chunks:
            snapshot_path = write_snapshot(tmp_path / "tables", {"data_chunks": chunks})
            main(["import-tables", str(tmp_path / "store"), snapshot_path])
        main(
            [
                "train",
                str(tmp_path / "store"),
                str(tmp_path / model_name),
                "--epochs",
                "1",
                *options,
            ]
        )
        report = json.loads((tmp_path / model_name / "report.json").read_text())
        return report["n_examples"], report["n_unusable"]

    with pytest.raises(SystemExit, match="80 with 256 values.*--values"):
        train(MIXED_WIDTH_CHUNKS, "refused")
    assert train(None, "chosen", "--values", "256") == (80, 920)
    assert train(CHUNKS_WITH_INVALID_PAYLOADS, "damaged") == (994, 6)
