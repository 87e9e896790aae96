"""Evaluate pre-seizure risk scores as a warning system: alarms, predicted seizures and false alarms.

Each alarm starts a per-patient cooldown, so whether a window raises an alarm depends on all earlier windows. To avoid
scanning them in a single task, the windows are partitioned into slices, and each slice first summarizes how its last
alarm depends on when the incoming cooldown ends. Only these summaries are scanned sequentially, after which the slices
are processed independently.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnan,
    pmod,
    try_divide,
    when,
)

from signalframe.functions import div
from signalframe.functions.times import MICROS_PER_SECOND, to_micros
from signalframe.joins import join_lookup
from signalframe.operators.labels import has_timeline_position, count_upcoming_onsets
from signalframe.operators.ordering import Ordered
from signalframe.schemas import HORIZON_SEC
from signalframe.training.classifier import EPOCHS, validate_across_patients
from signalframe.training.features import Task


@dataclass(frozen=True)
class AlarmRule:
    """Settings for raising and evaluating alarms.

    A risk above `threshold` raises an alarm unless the patient had one within the last `quiet_sec` (the cooldown).
    An alarm covers onsets from the end of its window to `horizon_sec` later, inclusive.
    """

    threshold: float = 0.5
    quiet_sec: int = HORIZON_SEC
    horizon_sec: int = HORIZON_SEC
    window_sec: int = 1

    def __post_init__(self) -> None:
        if min(self.quiet_sec, self.horizon_sec) < 0 or self.window_sec < 1:
            raise ValueError(
                f"the window must be positive, and the quiet time and the horizon not negative: {self}"
            )


def _compute_alarm_transitions(times: np.ndarray, cooldown_us: int) -> dict[str, list]:
    """Given sorted above-threshold `times`, return the possible `first_alarms` and their resulting `last_alarms`."""
    next_idx = times.searchsorted(times + cooldown_us, "right")
    last_idx = np.where(next_idx < len(times), next_idx, np.arange(len(times)))
    while not np.array_equal(last_idx, jumped_idx := last_idx[last_idx]):
        last_idx = jumped_idx
    # A cooldown that started before times[0] has expired by index next_idx[0], so the first alarm cannot be later.
    last_idx = last_idx[: next_idx[0] + 1]
    distinct_idx = np.flatnonzero(np.append(last_idx[1:] != last_idx[:-1], True))
    return {
        "first_alarms": [times[distinct_idx]],
        "last_alarms": [times[last_idx[distinct_idx]]],
    }


def _propagate_cooldowns(candidates: DataFrame, cooldown_us: int) -> DataFrame:
    """Return the cooldown end time for the patient carried over into each `_slice`. At most one row per slice."""

    def summarize_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            slices, patients, times = (
                column.to_numpy() for column in pa.Table.from_batches(buffered).columns
            )
            for patient in {patients[0], patients[-1]}:
                transitions = _compute_alarm_transitions(
                    times[patients == patient], cooldown_us
                )
                yield pa.record_batch(
                    {"patient_id": [patient], "_slice": slices[:1], **transitions}
                )

    def scan_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patient, cooldown_end = None, 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            first_idx = 0
            if row["patient_id"] == patient:
                yield pa.record_batch(
                    {
                        "patient_id": [patient],
                        "_slice": [row["_slice"]],
                        "_quiet": [cooldown_end],
                    }
                )
                first_idx = bisect_right(row["first_alarms"], cooldown_end)
            if first_idx < len(row["last_alarms"]):
                patient = row["patient_id"]
                cooldown_end = row["last_alarms"][first_idx] + cooldown_us

    ordered = candidates.select("_slice", "patient_id", "_at").sortWithinPartitions(
        "patient_id", "_at"
    )
    summary_schema = (
        "patient_id long, _slice int, first_alarms array<long>, last_alarms array<long>"
    )
    summaries = ordered.mapInArrow(summarize_slice, summary_schema)
    sorted_summaries = summaries.repartition("patient_id").sortWithinPartitions(
        "patient_id", "_slice"
    )
    return broadcast(
        sorted_summaries.mapInArrow(
            scan_summaries, "patient_id long, _slice long, _quiet long"
        )
    )


def raise_alarms(risks: DataFrame, rule: AlarmRule = AlarmRule()) -> DataFrame:
    """Add a boolean `alarm` column based on `risk`, dropping rows without a `patient_id` or `chunk_start_ts`.

    A null or NaN risk never raises an alarm.
    """
    cooldown_us = rule.quiet_sec * MICROS_PER_SECOND
    exceeds_threshold = (col("risk") > rule.threshold) & ~isnan("risk")
    keys = {
        "patient_id": col("patient_id").cast("long"),
        "_at": to_micros("chunk_start_ts"),
    }
    flagged = risks.filter(has_timeline_position()).withColumns(
        {**keys, "alarm": exceeds_threshold.eqNullSafe(True)}
    )
    ordered = Ordered.of(flagged, ["patient_id"], ["_at"])
    df = ordered.sliced
    if ordered.n_slices > 1:
        df = df.join(
            _propagate_cooldowns(df.filter(col("alarm")), cooldown_us),
            ["patient_id", "_slice"],
            "left",
        )
        df = df.withColumn(
            "alarm", col("alarm") & ~(col("_at") <= col("_quiet")).eqNullSafe(True)
        )

    def apply_cooldown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patient, cooldown_end = None, 0
        for batch in batches:
            candidate_idx, alarms, i = (
                np.flatnonzero(batch["alarm"]),
                np.zeros(len(batch), bool),
                0,
            )
            patients, times = (
                batch[name].to_numpy()[candidate_idx] for name in ("patient_id", "_at")
            )
            while i < len(candidate_idx):
                if patients[i] != patient or times[i] > cooldown_end:
                    alarms[candidate_idx[i]], patient, cooldown_end = (
                        True,
                        patients[i],
                        times[i] + cooldown_us,
                    )
                i += times[i : patients.searchsorted(patient, "right")].searchsorted(
                    cooldown_end, "right"
                )
            yield batch.set_column(
                batch.schema.get_field_index("alarm"), "alarm", pa.array(alarms)
            )

    df = df.select(*flagged.columns).sortWithinPartitions("patient_id", "_at")
    return df.mapInArrow(apply_cooldown, df.schema).drop("_at")


def label_alarms(
    alarms: DataFrame, seizures: DataFrame, rule: AlarmRule = AlarmRule()
) -> DataFrame:
    """Add `n_onsets` (onsets in the window's horizon), `lead_us` (time to the first) and a `false_alarm` flag."""
    with_onsets = count_upcoming_onsets(
        alarms, seizures, rule.horizon_sec, rule.window_sec
    )
    return with_onsets.withColumn("false_alarm", col("alarm") & (col("n_onsets") == 0))


def compute_onset_outcomes(
    alarms: DataFrame, seizures: DataFrame, rule: AlarmRule = AlarmRule()
) -> DataFrame:
    """Return `warned`, the first `alarm_ts` and `lead_us` for each distinct onset within some window's horizon.

    This is a range join on horizon-length time buckets. Only windows in an onset's own bucket or the previous one can
    cover it, and if any does, so does the first or last window of one of those buckets. Onsets therefore only need to
    be joined to these boundary windows and to the alarms.
    """
    horizon_us = rule.horizon_sec * MICROS_PER_SECOND
    end_us = to_micros("chunk_start_ts") + rule.window_sec * MICROS_PER_SECOND
    onset_us = to_micros("onset_ts")
    window_bucket, onset_bucket = (
        div(ts - pmod(ts, horizon_us + 1), horizon_us + 1) for ts in (end_us, onset_us)
    )
    windows = alarms.select(
        "patient_id",
        window_bucket.alias("cell"),
        end_us.alias("end_us"),
        "chunk_start_ts",
        "alarm",
    )
    first_and_last = explode(array(F.min("end_us"), F.max("end_us"))).alias("end_us")
    boundary_windows = windows.groupBy("patient_id", "cell").agg(first_and_last)
    candidates = windows.filter(col("alarm")).unionByName(
        boundary_windows, allowMissingColumns=True
    )

    onsets = seizures.select(col("pat_id").alias("patient_id"), "onset_ts").distinct()
    bucketed = onsets.withColumn("cell", explode(array(onset_bucket - 1, onset_bucket)))
    joined = join_lookup(
        bucketed, candidates, ["patient_id", "cell"], spread_by="onset_ts"
    )
    lead_us = onset_us - col("end_us")
    return (
        joined.filter(lead_us.between(0, horizon_us))
        .groupBy("patient_id", "onset_ts")
        .agg(
            (count("alarm") > 0).alias("warned"),
            F.min("chunk_start_ts").alias("alarm_ts"),
            F.max(when(col("alarm"), lead_us)).alias("lead_us"),
        )
    )


def compute_alarm_metrics(
    labelled_alarms: DataFrame, outcomes: DataFrame, rule: AlarmRule = AlarmRule()
) -> DataFrame:
    """Return each scored patient's counts, `false_alarms_per_hour` of scored time, `sensitivity` and `mean_lead_sec`.

    Sensitivity is the fraction of onsets from `compute_onset_outcomes` covered by an alarm, or null with no onsets.
    """
    window_stats = labelled_alarms.groupBy("patient_id").agg(
        (count("risk") * rule.window_sec).alias("scored_sec"),
        count_if("alarm").alias("n_alarms"),
        count_if("false_alarm").alias("n_false_alarms"),
    )
    onset_stats = outcomes.groupBy("patient_id").agg(
        count("*").alias("n_onsets"),
        count_if("warned").alias("n_warned"),
        (avg("lead_us") / MICROS_PER_SECOND).alias("mean_lead_sec"),
    )
    rates = {
        "sensitivity": try_divide("n_warned", "n_onsets"),
        "false_alarms_per_hour": try_divide(3600 * col("n_false_alarms"), "scored_sec"),
    }
    return (
        window_stats.join(onset_stats, "patient_id", "left")
        .fillna(0, ["n_onsets", "n_warned"])
        .withColumns(rates)
    )


def evaluate_alarms(
    risks: DataFrame, seizures: DataFrame, output: str, rule: AlarmRule = AlarmRule()
) -> DataFrame:
    """Raise and evaluate alarms from any model's `risk` per `patient_id` and `chunk_start_ts`.

    Writes the result of `compute_onset_outcomes` to `output/onsets` and of `compute_alarm_metrics` to `output/patients`.
    Returns `output/windows`: the risks with the columns added by `raise_alarms` and `label_alarms`.
    """

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{output}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{output}/{name}")

    labelled = write_and_reload(
        label_alarms(raise_alarms(risks, rule), seizures, rule), "windows"
    )
    write_and_reload(
        compute_alarm_metrics(
            labelled,
            write_and_reload(
                compute_onset_outcomes(labelled, seizures, rule), "onsets"
            ),
            rule,
        ),
        "patients",
    )
    return labelled


def evaluate_seizure_alarms(
    chunks: DataFrame,
    seizures: DataFrame,
    output: str,
    task: Task = Task(),
    rule: AlarmRule = AlarmRule(),
    epochs: int = EPOCHS,
) -> DataFrame:
    """Run `evaluate_alarms` on held-out patients. A window's risk is the mean probability over its `n_chunks`."""
    held_out = validate_across_patients(
        chunks, output, task, epochs=epochs, keep=["chunk_start_ts"]
    )
    aggregates = count("*").alias("n_chunks"), avg("probability").alias("risk")
    return evaluate_alarms(
        held_out.groupBy("patient_id", "chunk_start_ts").agg(*aggregates),
        seizures,
        output,
        rule,
    )
