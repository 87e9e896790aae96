"""Tests for training and scoring one classifier per chunk width. Corrupt payloads are synthetic."""

import json

import numpy as np
import pytest

from signalframe.cli import main
from signalframe.training.classifier import train_state_classifier
from signalframe.training.per_width import (
    load_width_classifiers,
    score_windows_by_width,
    train_width_classifiers,
)
from tests.support import (
    timestamp_at,
    packed,
    count_shuffles_with_column,
    roc_auc,
    rows,
    table,
    write_snapshot,
)

RNG = np.random.default_rng(0)


def make_chunk(chunk_id: int, n_values: int, label: int) -> dict:
    """Build a chunk row. Preictal variance is higher at width 64 and lower otherwise, so no single model fits both."""
    stddev = 0.08 if label == (n_values == 64) else 0.05
    metadata = {
        "patient_id": 1,
        "sample_id": chunk_id // 40,
        "chunk_start_ts": timestamp_at(chunk_id % 300),
    }
    return {
        "id": chunk_id,
        **metadata,
        "seizure_state": 2 * label,
        "data": packed(RNG.normal(0.4, stddev, n_values)),
    }


# 92% of chunks have width 64 and 8% have width 256, plus a single chunk of a third width.
VALID_CHUNKS = [
    *(make_chunk(n, 256 if n < 80 else 64, n % 2) for n in range(1000)),
    make_chunk(1000, 100, 1),
]
INVALID_PAYLOADS = [
    None,
    b"",
    bytes(509),
    packed(range(32)),
    packed([np.nan] * 64),
    packed([np.inf] * 256),
]
ALL_CHUNKS = [
    *VALID_CHUNKS,
    *(
        {**VALID_CHUNKS[100], "id": -n, "data": data}
        for n, data in enumerate(INVALID_PAYLOADS, 1)
    ),
]


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Return a directory containing the chunk store and the output of the `train` command."""
    base_dir = tmp_path_factory.mktemp("widths")
    main(
        [
            "import-tables",
            str(base_dir / "store"),
            write_snapshot(base_dir / "tables", {"data_chunks": ALL_CHUNKS}),
        ]
    )
    main(
        [
            "train",
            str(base_dir / "store"),
            str(base_dir / "model"),
            "--model",
            "per-width",
        ]
    )
    return base_dir


def test_classifies_holdout_chunks_of_both_widths(spark, trained):
    holdout_df = table(
        spark,
        "data_chunks",
        [make_chunk(n, 256 if n < 150 else 64, n % 2) for n in range(300)],
    )
    risks = score_windows_by_width(
        holdout_df, load_width_classifiers(spark, str(trained / "model"))
    )
    _, labels, scores = zip(*rows(risks, "chunk_start_ts", "n_preictal", "risk"))
    assert (
        roc_auc(labels[:150], scores[:150]) > 0.95
        and roc_auc(labels[150:], scores[150:]) > 0.95
    )
    assert count_shuffles_with_column(risks) == 0


def test_no_models_or_scores_without_valid_chunks(spark, tmp_path):
    invalid_df = table(spark, "data_chunks", ALL_CHUNKS[len(VALID_CHUNKS) :][:3])
    assert train_width_classifiers(invalid_df, str(tmp_path)).isEmpty()
    models = load_width_classifiers(spark, str(tmp_path))
    assert models == {} and score_windows_by_width(invalid_df, models).isEmpty()
