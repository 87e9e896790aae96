"""Per-patient timeline operators for recordings and seizures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    hour,
    least,
    lit,
    min_by,
    session_window,
    stack,
    struct,
    when,
)

from signalframe.functions import div
from signalframe.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
    to_micros,
)
from signalframe.joins import join_lookup, salt_hot_keys
from signalframe.operators.intervals import (
    time_bucket,
    explode_time_buckets,
    merge_periods,
)
from signalframe.operators.labels import has_timeline_position
from signalframe.operators.ordering import Ordered
from signalframe.schemas import HORIZON_SEC, STATES

SESSION_GAP_SEC = 60


def _with_end_ts(samples: DataFrame) -> DataFrame:
    """Return sample start times and keys with `recorded_sec` (negative durations clamped to 0) and `end_ts`."""
    recorded_sec = (
        greatest("duration_in_sec", lit(0)).cast("long").alias("recorded_sec")
    )
    with_duration = samples.select(
        "id", "pat_id", "adm_id", "rec_id", "start_ts", recorded_sec
    )
    return with_duration.withColumn("end_ts", add_seconds("start_ts", "recorded_sec"))


def _get_file_intervals(samples: DataFrame) -> DataFrame:
    nonempty_files = samples.filter(col("duration_in_sec") > 0).withColumn(
        "start_us", to_micros("start_ts")
    )
    return nonempty_files.select(
        "*",
        (
            col("start_us") + col("duration_in_sec").cast("long") * MICROS_PER_SECOND
        ).alias("stop_us"),
    )


def patient_seizures(seizures: DataFrame) -> DataFrame:
    """Number each patient's seizures by onset, adding the duration and the time since the previous seizure ended."""
    ordered = Ordered.of(
        seizures.select("id", "pat_id", "onset_ts", "offset_ts"),
        ["pat_id"],
        ["onset_ts", "id"],
    )
    numbered = ordered.running(
        sum_before={"earlier": lit(1)},
        max_before={"previous": struct("onset_ts", "id", "offset_ts")},
    )
    return numbered.rows.select(
        "id",
        "pat_id",
        (col("earlier") + 1).alias("ordinal"),
        "onset_ts",
        "offset_ts",
        micros_between("onset_ts", "offset_ts").alias("duration_us"),
        micros_between("previous.offset_ts", "onset_ts").alias("since_previous_us"),
    )


def patient_samples(samples: DataFrame) -> DataFrame:
    """Number each patient's recordings by start time, adding the preceding gap and the cumulative time before each."""
    ordered = Ordered.of(
        _with_end_ts(samples).drop("adm_id", "rec_id"), ["pat_id"], ["start_ts", "id"]
    ).running(
        sum_before={"earlier": lit(1), "recorded_before_sec": "recorded_sec"},
        max_before={"previous": struct("start_ts", "id", "end_ts")},
    )
    return ordered.rows.select(
        "id",
        "pat_id",
        (col("earlier") + 1).alias("ordinal"),
        "start_ts",
        "end_ts",
        micros_between("previous.end_ts", "start_ts").alias("gap_us"),
        "recorded_before_sec",
    )


def recording_continuity(samples: DataFrame) -> DataFrame:
    """Compute coverage, gaps and overlaps per long recording (files grouped by patient, admission and `rec_id`)."""
    keys = ["pat_id", "adm_id", "rec_id"]
    files = Ordered.of(
        _with_end_ts(samples.filter(col("duration_in_sec") > 0)),
        keys,
        ["start_ts", "id"],
    )
    with_latest_end = files.running(max_before={"latest_end": "end_ts"}).rows
    gaps = with_latest_end.withColumn(
        "gap_us", micros_between("latest_end", "start_ts")
    )
    return gaps.groupBy(*keys).agg(
        count("*").alias("n_files"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum(
            greatest(
                col("recorded_sec") * MICROS_PER_SECOND + least("gap_us", lit(0)),
                lit(0),
            )
        ).alias("covered_us"),
        count_if(col("gap_us") > 0).alias("n_gaps"),
        count_if(col("gap_us") < 0).alias("n_overlaps"),
        greatest(F.max("gap_us"), lit(0)).alias("longest_gap_us"),
    )


def recording_sessions(
    samples: DataFrame,
    existing_sessions: DataFrame | None = None,
    gap_sec: int = SESSION_GAP_SEC,
) -> DataFrame:
    """Sessionize each patient's recordings, starting a new session after a gap longer than `gap_sec`.

    Sessions merge the same way as files, so incremental runs can pass `existing_sessions` instead of their source
    files.
    """
    periods = _with_end_ts(samples).select(
        "pat_id",
        "start_ts",
        "end_ts",
        lit(1).cast("long").alias("n_files"),
        "recorded_sec",
    )
    if existing_sessions is not None:
        periods = periods.unionByName(existing_sessions)
    return merge_periods(periods, ["pat_id"], gap_sec, sums=["n_files", "recorded_sec"])


def state_episodes(chunks: DataFrame, window_sec: int = 1) -> DataFrame:
    """Merge each patient's contiguous windows with the same stored seizure state into episodes."""
    keys = ["patient_id", "seizure_state"]
    labelled = chunks.filter(
        has_timeline_position() & col("seizure_state").isin(*STATES)
    )
    windows = labelled.groupBy(*keys, "chunk_start_ts").count()
    # Sessionize within each hour first, so only a few partial episodes need to be merged across hours.
    hour_keys = [col("chunk_start_ts").cast("date"), hour("chunk_start_ts")]
    hourly_sessions = windows.groupBy(
        *keys, *hour_keys, session_window("chunk_start_ts", f"{window_sec} seconds")
    )
    partial_episodes = hourly_sessions.agg(
        count("*").alias("n_windows"), F.sum("count").alias("n_chunks")
    ).select(
        *keys,
        col("session_window.start").alias("start_ts"),
        col("session_window.end").alias("end_ts"),
        "n_windows",
        "n_chunks",
    )
    return merge_periods(
        partial_episodes, keys, gap_sec=0, sums=["n_windows", "n_chunks"]
    )


def locate_seizures(seizures: DataFrame, samples: DataFrame) -> DataFrame:
    """Map each onset to its file, frame and long recording, using the latest-starting file if several contain it."""
    seizure_onsets = seizures.select(
        col("id").alias("seizure_id"), "pat_id", to_micros("onset_ts").alias("onset_us")
    )
    onsets = seizure_onsets.select(
        "pat_id", "onset_us", time_bucket(col("onset_us")).alias("cell")
    ).distinct()
    # Deduplicate both file intervals and onsets before the join.
    files = (
        _get_file_intervals(samples.filter(col("sample_freq") > 0))
        .groupBy("pat_id", "start_us", "stop_us")
        .agg(col("start_us").alias("file_us"), F.min("id").alias("id"))
    )
    files, onsets, join_keys = salt_hot_keys(
        explode_time_buckets(files), onsets, ["pat_id", "cell"], spread_by="id"
    )
    onset_files = (
        files.join(onsets, join_keys)
        .filter(
            (col("start_us") <= col("onset_us")) & (col("onset_us") < col("stop_us"))
        )
        .groupBy("pat_id", "onset_us")
        .agg(
            min_by("id", struct(-col("file_us"), "id")).alias("sample_id"),
            (col("onset_us") - F.max("file_us")).alias("elapsed_us"),
        )
    )
    recording_starts = samples.groupBy("pat_id", "rec_id").agg(
        to_micros(F.min("start_ts")).alias("origin_us")
    )
    sample_rates = samples.select(col("id").alias("sample_id"), "rec_id", "sample_freq")
    with_sample_rate = join_lookup(
        onset_files, sample_rates, "sample_id", spread_by="onset_us"
    )
    located = join_lookup(
        with_sample_rate, recording_starts, ["pat_id", "rec_id"], spread_by="onset_us"
    )
    onset_frame = div("elapsed_us", MICROS_PER_SECOND) * col("sample_freq") + div(
        col("elapsed_us") % MICROS_PER_SECOND * col("sample_freq"), MICROS_PER_SECOND
    )
    return join_lookup(
        seizure_onsets, located, ["pat_id", "onset_us"], "left", spread_by="seizure_id"
    ).select(
        "seizure_id",
        "pat_id",
        "sample_id",
        "rec_id",
        onset_frame.alias("onset_frame"),
        (col("onset_us") - col("origin_us")).alias("rec_offset_us"),
    )


def _running_totals_at(
    query_points: DataFrame, files: DataFrame, chunk_ends: DataFrame
) -> DataFrame:
    """Compute per-patient running totals and return their values at `query_points` (`pat_id`, `at_us`).

    `chunks`, `opened` and `closed` count the chunk ends, file starts and file ends at exactly that timestamp. Their
    `_before` columns and `windows_before` cover strictly earlier timestamps, and `covered_us` is the cumulative
    recorded time up to the timestamp.
    """
    events = (
        query_points.select("pat_id", "at_us", lit("asked").alias("event"))
        .union(chunk_ends.select("patient_id", "at_us", lit("chunks")))
        .union(
            files.select(
                "pat_id",
                stack(lit(2), "start_us", lit("opened"), "stop_us", lit("closed")),
            )
        )
    )
    counts = (
        count_if(col("event") == event).alias(event)
        for event in ("asked", "chunks", "opened", "closed")
    )
    timeline = Ordered.of(
        events.groupBy("pat_id", "at_us").agg(*counts), ["pat_id"], ["at_us"]
    )
    running_counts = timeline.running(
        sum_before={
            "chunks_before": "chunks",
            "windows_before": (col("chunks") > 0).cast("int"),
            "opened_before": "opened",
            "closed_before": "closed",
        },
        max_before={"previous_us": "at_us"},
    )
    covered_delta = when(
        col("opened_before") > col("closed_before"), col("at_us") - col("previous_us")
    ).otherwise(0)
    totals = running_counts.running(sum_before={"covered_before": covered_delta}).rows
    return totals.filter(col("asked") > 0).select(
        "*", (col("covered_before") + covered_delta).alias("covered_us")
    )


def preictal_coverage(
    seizures: DataFrame,
    samples: DataFrame,
    chunks: DataFrame,
    horizon_sec: int = HORIZON_SEC,
    window_sec: int = 1,
) -> DataFrame:
    """Compute how much of each seizure's preictal interval was recorded and how much is loaded as chunks.

    Preictal intervals overlap, so this uses prefix sums instead of a range join. Running totals are computed once per
    patient, and an interval's result is the totals at its end (`side` 1) minus those at its start (`side` -1).
    """
    horizon_us = horizon_sec * MICROS_PER_SECOND
    endpoint_columns = stack(
        lit(2), "onset_us", lit(1), col("onset_us") - horizon_us, lit(-1)
    ).alias("at_us", "side")
    endpoints = seizures.withColumn("onset_us", to_micros("onset_ts")).select(
        col("id").alias("seizure_id"), "pat_id", endpoint_columns
    )
    chunk_ends = chunks.filter(has_timeline_position()).withColumn(
        "at_us", to_micros("chunk_start_ts") + window_sec * MICROS_PER_SECOND
    )
    # Chunks in hourly buckets that overlap no preictal interval cancel out of every difference, so drop them early.
    intervals = endpoints.filter(col("side") < 0).select(
        "pat_id",
        col("at_us").alias("start_us"),
        (col("at_us") + (horizon_us + 1)).alias("stop_us"),
    )
    preictal_buckets = (
        explode_time_buckets(intervals)
        .select(col("pat_id").alias("patient_id"), "cell")
        .distinct()
    )
    bucketed_chunks = chunk_ends.select(
        "id", "patient_id", "at_us", time_bucket(col("at_us")).alias("cell")
    )
    candidate_chunks = join_lookup(
        bucketed_chunks, preictal_buckets, ["patient_id", "cell"], "semi"
    )
    totals = _running_totals_at(
        endpoints, _get_file_intervals(samples), candidate_chunks
    )
    endpoint_totals = join_lookup(
        endpoints, totals, ["pat_id", "at_us"], spread_by="seizure_id"
    )
    is_end = col("side") > 0
    cumulative_windows = col("windows_before") + (col("chunks") > 0).cast("int")
    signed_totals = {
        "recorded_us": col("side") * col("covered_us"),
        "n_samples": when(is_end, col("opened_before")).otherwise(
            -col("closed_before") - col("closed")
        ),
        "n_chunks": when(is_end, col("chunks_before") + col("chunks")).otherwise(
            -col("chunks_before")
        ),
        "n_windows": when(is_end, cumulative_windows).otherwise(-col("windows_before")),
    }
    differences = (F.sum(total).alias(name) for name, total in signed_totals.items())
    return endpoint_totals.groupBy("seizure_id", "pat_id").agg(*differences)
