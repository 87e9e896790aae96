"""Label signal windows with their seizure state.

A window from s to e is *ictal* if one of the patient's seizures has onset <= e and offset >= s. Otherwise it is
*preictal* if an onset lies between e and e plus the horizon. All bounds are inclusive.

Each rule is expressed as the interval of window starts s that it matches. These intervals are flattened into a
timeline where each window matches at most one segment, so labelling causes no join fan-out and needs no aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    stack,
    when,
)

from signalframe.functions import div
from signalframe.functions.times import MICROS_PER_SECOND, to_micros
from signalframe.operators.intervals import Timeline
from signalframe.schemas import HORIZON_SEC, ICTAL, NONE, PREICTAL

# Inclusive bounds on the window starts that a rule matches, in terms of a seizure's `onset_us` and `offset_us`.
IntervalRule = tuple[Column, Column]


def _ictal_interval(window_sec: int) -> IntervalRule:
    return col("onset_us") - window_sec * MICROS_PER_SECOND, col("offset_us")


def _preictal_interval(window_sec: int, horizon_sec: int) -> IntervalRule:
    onset = col("onset_us")
    return (
        onset - (window_sec + horizon_sec) * MICROS_PER_SECOND,
        onset - window_sec * MICROS_PER_SECOND,
    )


def _straddling_interval(boundary_us: Column, window_sec: int) -> IntervalRule:
    return boundary_us - (window_sec * MICROS_PER_SECOND - 1), boundary_us - 1


def _build_timeline(
    seizures: DataFrame, rules: Mapping[str, IntervalRule], query_spans: DataFrame
) -> Timeline:
    """Build a timeline of the rules' intervals. It is only guaranteed to be complete within `query_spans`."""
    seizure_times_df = seizures.withColumns(
        {"onset_us": to_micros("onset_ts"), "offset_us": to_micros("offset_ts")}
    )
    fields = (
        field
        for kind, (lower, upper) in rules.items()
        for field in (lit(kind), lower, upper + 1)
    )
    stacked = stack(lit(len(rules)), *fields).alias("kind", "start_us", "stop_us")
    spans = seizure_times_df.select("id", col("pat_id").alias("patient_id"), stacked)
    return Timeline(spans, list(rules), query_spans)


def _join_timeline(
    chunks: DataFrame,
    seizures: DataFrame,
    rules: Mapping[str, IntervalRule],
    how: str,
    row_key: str = "id",
) -> DataFrame:
    points = chunks.withColumn("at_us", to_micros("chunk_start_ts"))
    query_spans = points.select(
        "patient_id",
        col("at_us").alias("start_us"),
        (col("at_us") + 1).alias("stop_us"),
    )
    return _build_timeline(seizures, rules, query_spans).locate(points, how, row_key)


def _state_rules(window_sec: int, horizon_sec: int) -> dict[str, IntervalRule]:
    return {
        "ictal": _ictal_interval(window_sec),
        "preictal": _preictal_interval(window_sec, horizon_sec),
    }


def _seizure_state() -> Column:
    return (
        when(col("ictal") > 0, ICTAL)
        .when(col("preictal") > 0, PREICTAL)
        .otherwise(NONE)
    )


def has_timeline_position() -> Column:
    """Return a predicate for chunks that have a patient ID and a start time. Legacy chunks may lack either."""
    return col("patient_id").isNotNull() & col("chunk_start_ts").isNotNull()


def label_chunks(
    chunks: DataFrame,
    seizures: DataFrame,
    horizon_sec: int = HORIZON_SEC,
    window_sec: int = 1,
) -> DataFrame:
    """Add a `state` column derived from the seizures, dropping chunks without a patient ID or start time."""
    joined_df = _join_timeline(
        chunks.filter(has_timeline_position()),
        seizures,
        _state_rules(window_sec, horizon_sec),
        "left",
    )
    return joined_df.select(*chunks.columns, _seizure_state().alias("state"))


def restate_chunks(
    chunks: DataFrame,
    seizures: DataFrame,
    horizon_sec: int = HORIZON_SEC,
    window_sec: int = 1,
) -> DataFrame:
    """Recompute `seizure_state` from the seizures. Chunks without a patient ID or start time are left unchanged."""
    joined_df = _join_timeline(
        chunks, seizures, _state_rules(window_sec, horizon_sec), "left"
    )
    state = when(has_timeline_position(), _seizure_state()).otherwise(
        col("seizure_state")
    )
    return joined_df.withColumn("seizure_state", state).select(*chunks.columns)


def match_ictal(
    chunks: DataFrame, seizures: DataFrame, window_sec: int = 1
) -> DataFrame:
    """Return chunks that overlap a seizure, with the number of overlapping seizures and the ID of the earliest."""
    joined_df = _join_timeline(
        chunks, seizures, {"n_seizures": _ictal_interval(window_sec)}, "inner"
    )
    return joined_df.select(
        "id", "patient_id", "n_seizures", col("first.id").alias("seizure_id")
    )


def match_preictal(
    chunks: DataFrame,
    seizures: DataFrame,
    horizon_sec: int = HORIZON_SEC,
    window_sec: int = 1,
) -> DataFrame:
    """Return chunks that end within the horizon before an onset, with the next seizure's ID and the lead time."""
    joined_df = _join_timeline(
        chunks,
        seizures,
        {"ahead": _preictal_interval(window_sec, horizon_sec)},
        "inner",
    )
    return joined_df.select(
        "id", "patient_id", col("first.id").alias("seizure_id"), _lead_time(horizon_sec)
    )


def _lead_time(horizon_sec: int) -> Column:
    return (
        col("first.opened_us") + (horizon_sec * MICROS_PER_SECOND) - col("at_us")
    ).alias("lead_us")


def count_upcoming_onsets(
    windows: DataFrame,
    seizures: DataFrame,
    horizon_sec: int = HORIZON_SEC,
    window_sec: int = 1,
) -> DataFrame:
    """Add the number of distinct onsets within the horizon after each window's end, and the lead time to the first."""
    onsets_df = seizures.groupBy("pat_id", "onset_ts").agg(
        F.min("id").alias("id"), F.max("offset_ts").alias("offset_ts")
    )
    joined_df = _join_timeline(
        windows,
        onsets_df,
        {"ahead": _preictal_interval(window_sec, horizon_sec)},
        "left",
        "chunk_start_ts",
    )
    return joined_df.select(
        *windows.columns,
        coalesce("ahead", lit(0)).alias("n_onsets"),
        _lead_time(horizon_sec),
    )


def find_ambiguous_windows(
    chunks: DataFrame,
    seizures: DataFrame,
    horizon_sec: int = HORIZON_SEC,
    window_sec: int = 1,
) -> DataFrame:
    """Return chunks whose label is ambiguous because they strictly contain an onset, offset or preictal start."""
    onset = col("onset_us")
    boundaries = {
        "has_onset": onset,
        "has_offset": col("offset_us"),
        "has_horizon": onset - horizon_sec * MICROS_PER_SECOND,
    }
    rules = {
        flag: _straddling_interval(boundary_us, window_sec)
        for flag, boundary_us in boundaries.items()
    }
    joined_df = _join_timeline(chunks, seizures, rules, "inner")
    return joined_df.select(
        "id",
        "patient_id",
        "seizure_state",
        *((col(flag) > 0).alias(flag) for flag in rules),
    )


def sweep_horizons(
    chunks: DataFrame,
    seizures: DataFrame,
    horizons_sec: Sequence[int],
    window_sec: int = 1,
) -> DataFrame:
    """Count each patient's chunks by state for every horizon, in a single pass over the chunks."""
    horizons = sorted(set(horizons_sec))
    rules = {
        "ictal": _ictal_interval(window_sec),
        **{f"within_{h}": _preictal_interval(window_sec, h) for h in horizons},
    }
    joined_df = _join_timeline(
        chunks.filter(has_timeline_position()), seizures, rules, "left"
    )
    counts_df = joined_df.groupBy("patient_id").agg(
        count("*").alias("n_chunks"),
        count_if(col("ictal") > 0).alias("n_ictal"),
        *(
            count_if((col("ictal") == 0) & (col(f"within_{h}") > 0)).alias(
                f"within_{h}"
            )
            for h in horizons
        ),
    )
    fields = (field for h in horizons for field in (lit(h), col(f"within_{h}")))
    unpivoted_df = counts_df.select(
        "*", stack(lit(len(horizons)), *fields).alias("horizon_sec", "n_preictal")
    )
    return unpivoted_df.select(
        "patient_id",
        "horizon_sec",
        (col("n_chunks") - col("n_ictal") - col("n_preictal")).alias("n_none"),
        "n_ictal",
        "n_preictal",
    )


def compute_state_runs(
    recordings: DataFrame,
    seizures: DataFrame,
    horizon_sec: int = HORIZON_SEC,
    window_sec: int = 1,
) -> DataFrame:
    """Return the ictal and preictal window ranges of recordings (`sample_id`, `patient_id`, `start_ts`, `n_windows`).

    Each run has `sample_id`, `state`, `first_window` and `stop_window` (exclusive). The bounds are computed
    arithmetically, without generating a row per window.
    """
    window_us = window_sec * MICROS_PER_SECOND
    recording_spans = recordings.withColumn("origin_us", to_micros("start_ts")).select(
        "sample_id",
        "patient_id",
        "origin_us",
        col("origin_us").alias("start_us"),
        (col("origin_us") + (col("n_windows").cast("long") - 1) * window_us + 1).alias(
            "stop_us"
        ),
    )
    timeline = _build_timeline(
        seizures, _state_rules(window_sec, horizon_sec), recording_spans
    )
    runs_df = timeline.intersect(recording_spans, row_key="sample_id").select(
        "sample_id",
        _seizure_state().alias("state"),
        div(col("start_us") - col("origin_us") + (window_us - 1), window_us).alias(
            "first_window"
        ),
        div(col("stop_us") - col("origin_us") + (window_us - 1), window_us).alias(
            "stop_window"
        ),
    )
    return runs_df.filter(col("first_window") < col("stop_window"))


def count_window_states(
    samples: DataFrame,
    seizures: DataFrame,
    horizon_sec: int = HORIZON_SEC,
    window_sec: int = 1,
) -> DataFrame:
    """Count the expected windows per state for each catalogued recording, based on its header metadata."""
    recordings = samples.select(
        col("id").alias("sample_id"),
        col("pat_id").alias("patient_id"),
        "start_ts",
        div(greatest("duration_in_sec", lit(0)), window_sec).alias("n_windows"),
    )
    state_counts_df = (
        compute_state_runs(recordings, seizures, horizon_sec, window_sec)
        .groupBy("sample_id")
        .agg(
            F.sum(
                when(col("state") == ICTAL, col("stop_window") - col("first_window"))
            ).alias("ictal"),
            F.sum(
                when(col("state") == PREICTAL, col("stop_window") - col("first_window"))
            ).alias("preictal"),
        )
    )
    return recordings.join(state_counts_df, "sample_id", "left").select(
        "sample_id",
        "patient_id",
        (
            col("n_windows") - coalesce("ictal", lit(0)) - coalesce("preictal", lit(0))
        ).alias("n_none"),
        coalesce("ictal", lit(0)).alias("n_ictal"),
        coalesce("preictal", lit(0)).alias("n_preictal"),
    )
