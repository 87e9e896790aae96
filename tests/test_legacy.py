"""Test position backfill and channel deinterleaving of legacy chunks on small inputs with known results."""

import numpy as np

from signalframe.jobs import maintenance
from signalframe.operators.windows import POSITION_KEYS
from signalframe.plans import maintenance as plans
from signalframe.plans import maintenance_sql, working_store
from signalframe.schemas import BY_PATIENT
from signalframe.sources.snapshot import Snapshot
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    packed,
    rows,
    run_sql,
    sample,
    write_snapshot,
)


def test_backfill_assigns_positions_in_load_order(spark, tmp_path, many_slices):
    samples = [
        sample(1, 1, 5000, num_samples=256),
        sample(2, 1, 0, num_samples=256 * 700),
        sample(3, 1),
        sample(4, 2),
    ]
    legacy_chunks = [
        {"id": 40 * i, "patient_id": 1, "data": packed([i])} for i in range(1402)
    ]
    other_chunks = [
        {"id": 1, "patient_id": 1, "sample_id": 3},
        {"id": 2, "patient_id": 2},
        {"id": 3, "chunk_index": 9},
    ]
    snapshot = Snapshot(
        spark,
        write_snapshot(
            tmp_path, {"samples": samples, "data_chunks": legacy_chunks + other_chunks}
        ),
    )
    store = working_store(snapshot, copy=["samples", "data_chunks"], layout=BY_PATIENT)
    positions = [
        (2, second, channel, timestamp_at(second))
        for second in range(700)
        for channel in (0, 1)
    ]
    positions += [(1, 0, channel, timestamp_at(5000)) for channel in (0, 1)]
    for _ in range(2):
        assert rows(maintenance.backfill_legacy_chunks(store)) == [(2, 4, 1)]
        chunks_df = store.read("data_chunks")
        backfilled = rows(
            chunks_df.filter("id % 40 = 0").drop(
                "patient_id", "seizure_state", "data_type"
            )
        )
        assert backfilled == [
            (chunk["id"], chunk["data"], *pos)
            for chunk, pos in zip(legacy_chunks, positions)
        ]
        assert rows(chunks_df.filter("id % 40 > 0")) == rows(
            snapshot.read("data_chunks").filter("id % 40 > 0")
        )


def test_backfill_matches_reference_sql_on_generated_tables(spark, small):
    actual = plans.trace_legacy_chunks(spark, small).toArrow()
    assert_rows_equal(actual, run_sql(small, maintenance_sql.TRACE_LEGACY_CHUNKS))


def test_repair_deinterleaves_channels_and_quarantines_remaining_chunks(
    spark, tmp_path
):
    frames = np.random.default_rng(0).random((64, 3))
    frames[5, 1] = np.nan
    interleaved = list(map(packed, frames.reshape(3, 64)))
    rejects = {
        "superseded": (1, 0, 0, interleaved[2]),
        "no_position": (1, None, 0, interleaved[0]),
        "payload_size": (1, 0, 1, b"short"),
        "unknown_sample": (9, 0, 0, interleaved[0]),
        "channel_out_of_range": (1, 0, 3, interleaved[0]),
        "incomplete_window": (1, 1, 0, interleaved[0]),
    }
    records = [
        *rejects.values(),
        *((1, 0, channel, interleaved[channel]) for channel in (2, 0, 1)),
    ]
    chunks = [
        dict(zip([*POSITION_KEYS, "data"], row), id=i) for i, row in enumerate(records)
    ]
    snapshot_dir = write_snapshot(
        tmp_path, {"samples": [sample(1, 1, num_channels=3)], "data_chunks": chunks}
    )
    repaired_df, quarantine_df = maintenance.repair_legacy_chunks(
        Snapshot(spark, snapshot_dir), str(tmp_path / "out")
    )
    assert rows(repaired_df, "channel_index", "data") == list(
        enumerate(map(packed, frames.T))
    )
    assert rows(quarantine_df, "id", "reason", "data") == [
        (i, reason, rejects[reason][3]) for i, reason in enumerate(rejects)
    ]
