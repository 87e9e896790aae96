"""Test filtered values against the whole-file reference implementation, and block reads against whole-file reads."""

from collections import defaultdict

import numpy as np
import pytest

from signalframe.jobs.signals import load_signals
from signalframe.operators import blocks, signals
from signalframe.operators.recordings import SignalSettings, find_undecodable_recordings
from signalframe.plans import streams, working_store
from signalframe.plans import signals as plans
from signalframe.schemas import CATALOG_TABLES
from signalframe.sources.delivery import RawTree
from signalframe.sources.snapshot import Snapshot
from tests import plain_signal
from tests.support import (
    timestamp_at,
    make_file_row,
    packed,
    raw,
    rows,
    run_sql,
    sample,
    make_seizure,
    table,
    write_snapshot,
    write_file_tree,
)

FRAMES = np.random.default_rng(2).integers(0, 65536, (20001, 2))
LONG_SAMPLE = sample(1, 1, sample_freq=768)


@pytest.fixture(scope="module", params=["odd", "small"])
def filtered(request):
    """Return a snapshot folder and the downsampled frames of its filterable recordings, keyed by sample ID."""
    folder = request.getfixturevalue(request.param)
    filterable_query = """FROM samples JOIN signal_files ON path = data_file
        WHERE sample_bytes = 2 AND sample_freq > 0 AND sample_freq % 256 = 0 AND num_channels > 0
          AND octet_length(content) / 2 % num_channels = 0 AND octet_length(content) / 2 / num_channels >= 28"""
    return folder, {
        row["id"]: plain_signal.downsample_recording(row)
        for row in run_sql(folder, filterable_query).to_pylist()
    }


@pytest.mark.parametrize(
    "plan, scale",
    [
        (plans.decimate_signal, np.array),
        (plans.normalize_frames, plain_signal.normalize),
    ],
)
def test_downsampled_frames_match_reference(result_of, filtered, plan, scale):
    folder, frames = filtered
    expected = [
        (i, *index, value)
        for i in sorted(frames)
        for index, value in np.ndenumerate(scale(frames[i]))
    ]
    np.testing.assert_allclose(
        rows(result_of(plan, folder)), expected, rtol=0, atol=1e-7
    )


def test_each_stored_chunk_contains_one_channel(result_of, filtered):
    folder, frames = filtered
    normalized = {
        sample_id: plain_signal.normalize(values)
        for sample_id, values in frames.items()
    }
    chunks = result_of(plans.ingest_signals, folder).to_pylist()
    assert len({chunk["id"] for chunk in chunks}) == len(chunks)
    for chunk in chunks:
        values = normalized[chunk["sample_id"]][256 * chunk["chunk_index"] :][
            :256, chunk["channel_index"]
        ]
        expected = [values[0], values.mean(), values @ np.arange(1, 257)]
        assert [
            chunk["first_value"],
            chunk["mean_value"],
            chunk["ramp_sum"],
        ] == pytest.approx(expected, abs=1e-8)


def test_streaming_ingest_matches_reference(result_of, filtered):
    folder, frames = filtered
    report = result_of(streams.stream_signal_ingest, folder)
    for sample_id, fault, mean in rows(report, "sample_id", "fault", "mean_value"):
        n_frames = 0 if fault else len(frames[sample_id]) // 256 * 256
        assert mean == (
            pytest.approx(plain_signal.normalize(frames[sample_id][:n_frames]).mean())
            if n_frames
            else None
        )


def test_rebuilt_store_has_expected_mean_values(result_of, odd):
    [noisy_recording] = run_sql(
        odd, "FROM samples JOIN signal_files ON path = data_file WHERE id = 1"
    ).to_pylist()
    first_mean, second_mean = plain_signal.normalize(
        plain_signal.downsample_recording(noisy_recording)
    ).mean(axis=0)
    # The other files contain the constant frame (3, 4), whose channels normalize to 0.6 and 0.8.
    expected = [
        (102, 0, first_mean),
        (102, 1, second_mean),
        (1002, 0, 0.7),
        (1002, 1, 0.8),
        (1002, 3, 0.6),
    ]
    means = rows(
        result_of(plans.rebuild_store, odd).drop_null(),
        "patient_id",
        "data_type",
        "mean_value",
    )
    np.testing.assert_allclose(means, [*expected, (1202, 1, 0.8), (1202, 3, 0.6)])


def test_resumed_ingest_assigns_ids_after_existing_max(result_of, odd):
    min_id_by_sample = dict(
        rows(run_sql(odd, "SELECT sample_id, min(id) FROM data_chunks GROUP BY 1"))
    )
    [(max_id,)] = rows(run_sql(odd, "SELECT max(id) FROM data_chunks"))
    report = [
        row
        for row in result_of(plans.resume_signal_ingest, odd).to_pylist()
        if row["n_chunks"]
    ]
    assert all(
        row["first_id"] == min_id_by_sample[row["sample_id"]]
        for row in report
        if row["action"] == "kept"
    )
    assert (
        min(row["first_id"] for row in report if row["action"] == "loaded")
        == max_id + 1
    )


def test_undecodable_files_are_reported(spark, odd):
    snapshot = Snapshot(spark, odd)
    report = find_undecodable_recordings(
        snapshot.read("samples"), snapshot.read("signal_files")
    )
    assert rows(report.groupBy("fault").count()) == [
        ("frames", 3),
        ("missing", 1),
        ("width", 2),
    ]


@pytest.fixture(params=["table", "tree"])
def long_delivery(request, spark, tmp_path, monkeypatch):
    """Return a source with one recording that spans multiple blocks."""
    monkeypatch.setattr(blocks, "BLOCK_READINGS", 5000)
    if request.param == "tree":
        return RawTree.under(
            spark,
            write_file_tree(tmp_path / "raw", {LONG_SAMPLE["data_file"]: raw(FRAMES)}),
        )
    return Snapshot(
        spark,
        write_snapshot(
            tmp_path / "raw",
            {"signal_files": [make_file_row(LONG_SAMPLE["data_file"], raw(FRAMES))]},
        ),
    )


def test_blockwise_results_match_whole_file(spark, long_delivery):
    inputs = table(spark, "samples", [LONG_SAMPLE]), long_delivery.read("signal_files")
    assert raw([row[-1] for row in rows(signals.read_signal(*inputs))]) == raw(FRAMES)
    values = [row[-1] for row in rows(signals.decimate_signal(*inputs))]
    np.testing.assert_allclose(
        values, plain_signal.decimate(FRAMES, 3).ravel(), rtol=0, atol=1e-7
    )
    assert rows(signals.window_signal(*inputs, window_sec=2)) == [
        (
            1,
            i,
            j,
            timestamp_at(2 * i),
            timestamp_at(2 * i + 2),
            packed(FRAMES[1536 * i :][:1536, j]),
        )
        for i in range(13)
        for j in range(2)
    ]
    is_negative = FRAMES >= 32768
    profile = rows(
        signals.profile_signed_signal(*inputs),
        "channel_index",
        "n_negative",
        "n_sign_flips",
    )
    assert profile == [
        (j, is_negative[:, j].sum(), np.diff(is_negative[:, j]).sum()) for j in range(2)
    ]


def test_chunks_span_blocks_with_custom_settings(spark, tmp_path, long_delivery):
    catalog = {
        "datasets": [{"id": 1, "name": "inv"}],
        "patients": [{"id": 1, "dataset_id": 1}],
        "samples": [{**LONG_SAMPLE, "sample_freq": 400}],
        "seizures": [make_seizure(1, 1, 31, 33)],
    }
    store = working_store(
        Snapshot(spark, write_snapshot(tmp_path / "catalog", catalog)),
        copy=CATALOG_TABLES,
    )
    settings = SignalSettings(
        rate_hz=128, window_sec=2, horizon_sec=20, signed=True, allow_rate_drift=True
    )
    load_signals(store, long_delivery, settings)

    expected = plain_signal.normalize(
        plain_signal.decimate(FRAMES.astype(np.uint16).view(np.int16), 3)
    )
    expected_states = defaultdict(int, {**dict.fromkeys(range(5, 15), 2), 15: 1, 16: 1})
    stored_chunks = rows(
        store.read("data_chunks"),
        "id",
        "chunk_index",
        "channel_index",
        "chunk_start_ts",
        "seizure_state",
        "data",
    )
    assert [row[:-1] for row in stored_chunks] == [
        (1 + 2 * i + j, i, j, timestamp_at(2 * i), expected_states[i])
        for i in range(26)
        for j in range(2)
    ]
    for _, i, j, _, _, data in stored_chunks:
        np.testing.assert_allclose(
            np.frombuffer(data), expected[256 * i :][:256, j], atol=1e-9
        )


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError):
        SignalSettings(window_sec=0)
