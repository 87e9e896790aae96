"""Test alarms and their reports against a pure-Python reference implementation."""

import math
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from signalframe.cli import main
from signalframe.plans import working_store
from signalframe.session import create_local_df
from signalframe.sources.snapshot import Snapshot
from signalframe.training.alarms import AlarmRule, evaluate_alarms, raise_alarms
from tests.support import (
    timestamp_at,
    rows,
    make_seizure,
    settings,
    table,
    write_snapshot,
)

MICROSECOND = timedelta(microseconds=1)
LABELED_ALARM_COLUMNS = (
    "patient_id",
    "chunk_start_ts",
    "alarm",
    "n_onsets",
    "lead_us",
    "false_alarm",
)


def make_risks_df(spark, risks):
    records = [
        dict(zip(["patient_id", "chunk_start_ts", "risk"], row)) for row in risks
    ]
    return create_local_df(
        spark, records, "patient_id bigint, chunk_start_ts timestamp_ntz, risk double"
    )


def reference_evaluation(risks, onsets, rule: AlarmRule) -> tuple[list, list]:
    """Return the labeled windows and, for each onset within a prediction horizon, its first alarm if any."""
    last_alarms, windows, outcomes = {}, [], {}
    for patient, start, risk in sorted(risks):
        is_suppressed = patient in last_alarms and start - last_alarms[
            patient
        ] <= timedelta(seconds=rule.quiet_sec)
        if alarm := risk is not None and risk > rule.threshold and not is_suppressed:
            last_alarms[patient] = start
        end = start + timedelta(seconds=rule.window_sec)
        leads = {
            onset: (onset - end) // MICROSECOND
            for onset_patient, onset in onsets
            if onset_patient == patient
        }
        leads = {
            onset: lead
            for onset, lead in leads.items()
            if 0 <= lead <= rule.horizon_sec * 10**6
        }
        windows.append(
            (
                patient,
                start,
                alarm,
                len(leads),
                min(leads.values(), default=None),
                alarm and not leads,
            )
        )
        for onset, lead in leads.items():
            if (
                not outcomes.setdefault((patient, onset), (False, None, None))[0]
                and alarm
            ):
                outcomes[patient, onset] = True, start, lead
    return windows, sorted((*key, *outcome) for key, outcome in outcomes.items())


@pytest.mark.parametrize(
    "rule",
    [
        AlarmRule(),
        AlarmRule(threshold=0.2, quiet_sec=600, horizon_sec=1800, window_sec=2),
    ],
)
def test_alarms_onsets_and_rates_match_reference(spark, tmp_path, as_if_large, rule):
    rng = random.Random(rule.quiet_sec)

    def random_time_sec() -> float:
        """Draw times that are often exactly a suppression period or horizon apart, or off by 1 us or 1 s."""
        return (
            rng.choice([0, -(10**10)])
            + 600 * rng.randrange(200)
            + rng.choice([0, 0, 1, 2, 1e-6, -1e-6, 77])
        )

    windows = {
        (rng.choice([1] * 12 + [2, 3, 4]), timestamp_at(random_time_sec()))
        for _ in range(1500)
    }
    risk_levels = [None, math.nan, 0.1, 0.5, 0.6, 0.9]
    risks = [
        (*key, None if key[0] == 4 else rng.choice(risk_levels))
        for key in sorted(windows)
    ]
    seizures = [
        make_seizure(n, rng.choice([1, 2, 4, 9]), random_time_sec(), 0)
        for n in range(150)
    ]
    seizures += [{**row, "id": row["id"] + 1000} for row in seizures[:50]]
    risks_df = make_risks_df(
        spark, [*risks, (None, timestamp_at(0), 0.9), (1, None, 0.9)]
    )
    labeled_df = evaluate_alarms(
        risks_df, table(spark, "seizures", seizures), str(tmp_path), rule
    )

    expected, outcomes = reference_evaluation(
        risks, [(row["pat_id"], row["onset_ts"]) for row in seizures], rule
    )
    assert (
        rows(labeled_df, *LABELED_ALARM_COLUMNS) == expected
        and rows(pq.read_table(tmp_path / "onsets")) == outcomes
    )
    for actual in pq.read_table(tmp_path / "patients").to_pylist():
        patient_windows, onsets = (
            [row for row in records if row[0] == actual["patient_id"]]
            for records in (expected, outcomes)
        )
        scored_sec = rule.window_sec * sum(
            row[0] == actual["patient_id"] and row[2] is not None for row in risks
        )
        n_false_alarms = sum(row[5] for row in patient_windows)
        leads = [row[4] / 10**6 for row in onsets if row[2]]
        assert actual == pytest.approx(
            {
                "patient_id": actual["patient_id"],
                "scored_sec": scored_sec,
                "n_alarms": sum(row[2] for row in patient_windows),
                "n_false_alarms": n_false_alarms,
                "n_onsets": len(onsets),
                "n_warned": len(leads),
                "mean_lead_sec": sum(leads) / len(leads) if leads else None,
                "sensitivity": len(leads) / len(onsets) if onsets else None,
                "false_alarms_per_hour": (
                    3600 * n_false_alarms / scored_sec if scored_sec else None
                ),
            }
        )
    assert pq.read_table(tmp_path / "patients").num_rows == 4


@pytest.mark.parametrize("quiet_sec", [0, 3600, 50_000])
def test_alarm_suppression_spans_partitions_under_sustained_high_risk(
    spark, many_slices, quiet_sec
):
    start_expr = (
        f"TIMESTAMP_NTZ'{timestamp_at(0)}' + id * INTERVAL 1 SECOND AS chunk_start_ts"
    )
    risks_df = spark.range(120_000).selectExpr(
        "id", "7 AS patient_id", start_expr, "0.9D AS risk"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        alarms_df = raise_alarms(risks_df, AlarmRule(quiet_sec=quiet_sec))
        assert alarms_df.rdd.getNumPartitions() == 16
        assert rows(alarms_df.filter("alarm"), "id") == [
            (second,) for second in range(0, 120_000, quiet_sec + 1)
        ]


def test_cli_accepts_external_and_empty_risk_scores(spark, tmp_path):
    snapshot = Snapshot(
        spark,
        write_snapshot(tmp_path / "tables", {"seizures": [make_seizure(1, 1, 61, 70)]}),
    )
    store = working_store(snapshot, copy=["seizures"])
    for name, risks, expected in [
        (
            "some",
            [(1, timestamp_at(0), 0.4), (1, timestamp_at(100), 0.4)],
            [(2, 1, 60, 1800)],
        ),
        ("none", [], []),
    ]:
        make_risks_df(spark, risks).write.parquet(str(tmp_path / name / "risks"))
        options = [
            "--risks",
            str(tmp_path / name / "risks"),
            "--threshold",
            "0.3",
            "--quiet-sec",
            "10",
        ]
        main(["evaluate-alarms", store.location, str(tmp_path / name), *options])
        metrics_df = spark.read.parquet(str(tmp_path / name / "patients"))
        assert (
            rows(
                metrics_df,
                "n_alarms",
                "sensitivity",
                "mean_lead_sec",
                "false_alarms_per_hour",
            )
            == expected
        )
