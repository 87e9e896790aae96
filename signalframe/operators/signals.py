"""Decode binary recordings into readings, downsampled frames, channel profiles and chunks."""

import math
from types import SimpleNamespace

import numpy as np
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    octet_length,
    transform,
    when,
)

from signalframe.functions import div
from signalframe.functions.lowpass import Decimator
from signalframe.functions.parsing import parse_electrodes, signal_type
from signalframe.functions.payloads import VALUE_BYTES, pack_rows
from signalframe.functions.times import MICROS_PER_SECOND, chunk_bounds, to_micros
from signalframe.joins import fits_broadcast_measured
from signalframe.operators.blocks import (
    TASK_BYTES,
    Kernel,
    split_into_blocks,
    frames_in_file,
    map_blocks,
    repartition_blocks,
    join_signal_files,
)
from signalframe.operators.labels import compute_state_runs
from signalframe.operators.ordering import Ordered
from signalframe.operators.recordings import (
    SignalSettings,
    samples_to_recordings,
    decoding_error_reason,
    filtering_error_reason,
)
from signalframe.schemas import CHUNK_COLUMNS, NONE
from signalframe.sources.filesystem import scratch_table

_FRAME_KEYS = {"sample_id": "bigint", "frame_index": "bigint", "channel_index": "int"}

# Approximate fixed overhead per recording, measured in chunks. Most of it comes from opening files in the store.
_RECORDING_COST = 64


def _filter_padding_frames() -> Column:
    """Return the frames needed for filter edge effects to decay below double precision, as a multiple of `factor`."""
    return col("factor") * greatest(lit(256), div(lit(1024), "factor"))


def _get_valid_recordings(
    samples: DataFrame, signal_files: DataFrame, error_reason: Column
) -> DataFrame:
    return join_signal_files(samples_to_recordings(samples), signal_files).filter(
        error_reason.isNull()
    )


def _with_decimation_factor(
    recordings: DataFrame, settings: SignalSettings
) -> DataFrame:
    return recordings.select(
        "*", greatest(div("sample_freq", settings.rate_hz), lit(1)).alias("factor")
    )


def _grid_indices(
    first_step: int, n_steps: int, n_channels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the step and channel indices of each cell in a flattened steps-by-channels matrix."""
    steps = np.arange(first_step, first_step + n_steps)
    channels = np.arange(n_channels, dtype=np.int32)
    return np.repeat(steps, n_channels), np.tile(channels, n_steps)


def _build_frame_rows(
    sample_id: int, first_frame: int, signal: np.ndarray, value_column: str
) -> dict:
    frames, channels = _grid_indices(first_frame, signal.shape[1], len(signal))
    return {
        "sample_id": sample_id,
        "frame_index": frames,
        "channel_index": channels,
        value_column: signal.T.ravel(),
    }


def _build_window_rows(
    sample_id: int, first_window: int, signal: np.ndarray, window_frames: int
) -> dict:
    """Build one row per complete window and channel, with that channel's values as the payload."""
    n_channels = len(signal)
    n_windows = signal.shape[1] // window_frames
    windowed = signal[:, : n_windows * window_frames].reshape(
        n_channels, n_windows, window_frames
    )
    windows, channels = _grid_indices(first_window, n_windows, n_channels)
    payloads = pack_rows(windowed.swapaxes(0, 1).reshape(-1, window_frames))
    return {
        "sample_id": sample_id,
        "chunk_index": windows,
        "channel_index": channels,
        "data": payloads,
    }


class _Downsampler(dict):
    """Downsample blocks using a per-task cache of filters keyed by decimation factor."""

    def __missing__(self, factor: int) -> Decimator:
        return self.setdefault(factor, Decimator(factor))

    def __call__(
        self, block: SimpleNamespace, readings: np.ndarray, normalize: bool
    ) -> np.ndarray:
        start = block.lead_frames // block.factor
        n_frames = -(-block.block_frames // block.factor)
        signal = self[block.factor](readings)[:, start : start + n_frames]
        if not normalize:
            return signal
        norms = np.sqrt(np.einsum("cf,cf->f", signal, signal))
        return signal / np.where(norms > 0, norms, 1.0)


def read_signal(
    samples: DataFrame, signal_files: DataFrame, signed: bool = False
) -> DataFrame:
    """Decode one `reading` row per recording, frame and channel. The file size determines the frame count."""
    blocks = split_into_blocks(
        _get_valid_recordings(samples, signal_files, decoding_error_reason()), keep=[]
    )

    def kernel(block: SimpleNamespace, readings: np.ndarray) -> dict:
        return _build_frame_rows(
            block.sample_id, block.first_frame, readings, "reading"
        )

    return map_blocks(
        repartition_blocks(blocks), kernel, {**_FRAME_KEYS, "reading": "int"}, signed
    )


def decimate_signal(
    samples: DataFrame,
    signal_files: DataFrame,
    settings: SignalSettings = SignalSettings(),
    normalize: bool = False,
) -> DataFrame:
    """Downsample recordings into one `value` row per recording, output frame and channel.

    `normalize` scales each frame to unit Euclidean norm across its channels; a zero frame stays zero.
    """
    recordings = _with_decimation_factor(
        _get_valid_recordings(samples, signal_files, filtering_error_reason(settings)),
        settings,
    )
    blocks = split_into_blocks(
        recordings, keep=["factor"], unit=col("factor"), margin=_filter_padding_frames()
    )
    downsample = _Downsampler()

    def kernel(block: SimpleNamespace, readings: np.ndarray) -> dict:
        signal = downsample(block, readings, normalize)
        return _build_frame_rows(
            block.sample_id, block.first_frame // block.factor, signal, "value"
        )

    return map_blocks(
        repartition_blocks(blocks),
        kernel,
        {**_FRAME_KEYS, "value": "double"},
        settings.signed,
    )


def window_signal(
    samples: DataFrame,
    signal_files: DataFrame,
    window_sec: int = 1,
    signed: bool = False,
) -> DataFrame:
    """Split unfiltered recordings into one packed payload per window and channel, dropping a partial last window."""
    recordings = _get_valid_recordings(
        samples.filter(col("sample_freq") > 0), signal_files, decoding_error_reason()
    )
    with_timing = recordings.withColumns(
        {
            "start_us": to_micros("start_ts"),
            "unit": col("sample_freq").cast("long") * window_sec,
        }
    )

    def kernel(block: SimpleNamespace, readings: np.ndarray) -> dict:
        rows = _build_window_rows(
            block.sample_id, block.first_frame // block.unit, readings, block.unit
        )
        return {**rows, "start_ts": block.start_us}

    keys = ["sample_id", "chunk_index", "channel_index"]
    output_schema = {
        **{name: CHUNK_COLUMNS[name] for name in [*keys, "data"]},
        "start_ts": "timestamp_ntz",
    }
    blocks = split_into_blocks(with_timing, keep=["start_us", "unit"], unit=col("unit"))
    windows = map_blocks(repartition_blocks(blocks), kernel, output_schema, signed)
    return windows.select(
        *keys, *chunk_bounds("start_ts", "chunk_index", window_sec), "data"
    )


def profile_signed_signal(samples: DataFrame, signal_files: DataFrame) -> DataFrame:
    """Compute each channel's range and mean as signed, calibrated values, and count its sign changes.

    Sign changes mark the points where decoding the file as unsigned distorts the waveform.
    """
    calibrated = samples.filter(F.abs("conversion_factor") < math.inf)
    blocks = split_into_blocks(
        _get_valid_recordings(calibrated, signal_files, decoding_error_reason()),
        keep=["conversion_factor"],
        margin=1,
    )

    def kernel(block: SimpleNamespace, readings: np.ndarray) -> dict:
        readings = np.ascontiguousarray(
            readings[:, : block.lead_frames + block.block_frames]
        )
        unpadded = readings[:, block.lead_frames :]
        is_negative = readings < 0
        return {
            "sample_id": block.sample_id,
            "channel_index": np.arange(len(unpadded)),
            "scale": block.conversion_factor,
            "n_frames": block.block_frames,
            "low": unpadded.min(axis=1),
            "high": unpadded.max(axis=1),
            "total": unpadded.sum(axis=1, dtype=np.int64),
            "n_negative": is_negative[:, block.lead_frames :].sum(axis=1),
            "n_sign_flips": (is_negative[:, 1:] != is_negative[:, :-1]).sum(axis=1),
        }

    stat_columns = dict.fromkeys(
        ["n_frames", "low", "high", "total", "n_negative", "n_sign_flips"], "bigint"
    )
    output_schema = {
        "sample_id": "bigint",
        "channel_index": "int",
        "scale": "double",
        **stat_columns,
    }
    return (
        map_blocks(repartition_blocks(blocks), kernel, output_schema, signed=True)
        .groupBy("sample_id", "channel_index")
        .agg(
            F.sum("n_frames").alias("n_frames"),
            F.min(least(col("low") * col("scale"), col("high") * col("scale"))).alias(
                "min_value"
            ),
            F.max(
                greatest(col("low") * col("scale"), col("high") * col("scale"))
            ).alias("max_value"),
            (F.sum("total") / F.sum("n_frames") * F.max("scale")).alias("mean_value"),
            F.sum("n_negative").alias("n_negative"),
            F.sum("n_sign_flips").alias("n_sign_flips"),
        )
    )


def _make_chunk_kernel(settings: SignalSettings, after_id: int) -> Kernel:
    downsample = _Downsampler()
    window_us = settings.window_sec * MICROS_PER_SECOND
    window_frames = settings.window_frames

    def kernel(block: SimpleNamespace, readings: np.ndarray) -> dict:
        signal = downsample(block, readings, normalize=True)
        rows = _build_window_rows(
            block.sample_id, block.first_window, signal, window_frames
        )
        windows = rows["chunk_index"]
        channels = rows["channel_index"]
        states = np.full(len(windows), NONE, np.int32)
        for start, stop, state in block.runs or ():
            states[windows.searchsorted(start) : windows.searchsorted(stop)] = state
        return {
            **rows,
            "id": after_id
            + 1
            + block.chunks_before
            + windows * block.num_channels
            + channels,
            "patient_id": block.patient_id,
            "seizure_state": states,
            "data_type": np.array(block.types, np.int16)[channels],
            "chunk_start_ts": block.start_us + windows * window_us,
        }

    return kernel


def plan_chunks(
    recordings: DataFrame,
    seizures: DataFrame,
    settings: SignalSettings,
    should_load: Column,
) -> DataFrame:
    """Build a scratch table of validated recordings with the metadata needed to decode their chunks.

    Adds the decimation `factor`, seizure state `runs`, channel `types` and `start_us`. Recordings that match
    `should_load` yield `n_chunks` chunks from `load_bytes` bytes; both are 0 for the rest. `chunks_before` and
    `bytes_before` are their running totals, ordered by patient and time. `work_before` is the running total of chunks
    plus a fixed overhead for each recording that has any.
    """
    n_windows = div(
        div(frames_in_file() + col("factor") - 1, "factor"), settings.window_frames
    )
    windowed = _with_decimation_factor(recordings, settings).withColumn(
        "n_windows", when(should_load, n_windows).otherwise(0)
    )
    has_windows = col("n_windows") > 0
    sizes = {
        "n_chunks": col("n_windows") * col("num_channels"),
        "load_bytes": col("n_bytes"),
    }
    with_sizes = windowed.withColumns(
        {name: when(has_windows, size).otherwise(0) for name, size in sizes.items()}
    )
    ordered = Ordered.of(with_sizes, [], ["patient_id", "start_ts", "sample_id"])

    runs = compute_state_runs(
        ordered.rows.filter(has_windows),
        seizures,
        settings.horizon_sec,
        settings.window_sec,
    )
    # A recording's runs do not overlap, so the collected list is bounded by its number of windows.
    runs = runs.groupBy("sample_id").agg(
        collect_list(array("first_window", "stop_window", "state")).alias("runs")
    )
    channel_types = transform(
        parse_electrodes("elec_names"),
        lambda electrode: signal_type(electrode, "dataset"),
    )
    cost = when(has_windows, col("n_chunks") + _RECORDING_COST)
    running_totals = {
        "chunks_before": "n_chunks",
        "bytes_before": "load_bytes",
        "work_before": cost,
    }
    labelled = ordered.running(sum_before=running_totals).rows.join(
        runs, "sample_id", "left"
    )
    return scratch_table(
        labelled.withColumns(
            {"start_us": to_micros("start_ts"), "types": channel_types}
        )
    )


def can_broadcast(planned: DataFrame) -> bool:
    """Return whether the `plan_chunks` data that `decode_chunks` needs is small enough to broadcast."""
    # Estimated row size: fixed overhead, the path (stored as both key and value) and the two arrays.
    n_types, n_runs = (
        coalesce(array_size(column), lit(0)) for column in ("types", "runs")
    )
    row_bytes = 160 + 2 * octet_length("data_file") + 4 * n_types + 48 * n_runs
    return fits_broadcast_measured(planned.filter(col("n_chunks") > 0), row_bytes)


def decode_chunks(
    planned: DataFrame,
    signal_files: DataFrame,
    settings: SignalSettings,
    numbers: range,
    after_id: int = 0,
    failures: Accumulator | None = None,
    broadcast: bool = False,
) -> DataFrame:
    """Decode `plan_chunks` rows into downsampled, normalized, windowed and labelled rows for the chunk table.

    Ids, states and types come from block metadata, so decoded values are never shuffled. Ids start after `after_id`
    and are ordered by patient, recording, window and channel. `numbers` holds the chunks' zero-based positions in that
    order. Each task gets a contiguous range of them, so it writes to only a few store partitions. Ranges are balanced
    by estimated cost, so many short recordings are distributed across tasks as evenly as one long recording.
    See `map_blocks` for `failures` and `join_signal_files` for `broadcast`.
    """
    input_window_frames = col("factor") * settings.window_frames
    first_window = div("first_frame", input_window_frames).alias("first_window")
    block_columns = [
        "patient_id",
        "factor",
        "chunks_before",
        "start_us",
        "types",
        "runs",
        first_window,
    ]
    to_load = planned.filter(col("n_chunks") > 0)
    blocks = split_into_blocks(
        join_signal_files(to_load, signal_files, broadcast),
        block_columns,
        unit=input_window_frames,
        margin=_filter_padding_frames(),
    )

    n_cores = planned.sparkSession.sparkContext.defaultParallelism
    n_recordings, min_cost_offset = to_load.select(
        count("*"), coalesce(F.min("work_before"), lit(0))
    ).first()
    total_cost = len(numbers) + n_recordings * _RECORDING_COST
    n_tasks = n_cores * (
        total_cost * settings.window_frames * VALUE_BYTES // (n_cores * TASK_BYTES) + 1
    )
    cost_offset = col("work_before") + col("first_window") * col("num_channels")
    partition_id = div(cost_offset - min_cost_offset, total_cost // n_tasks + 1).cast(
        "int"
    )
    partitioned = blocks.repartitionById(n_tasks, partition_id)
    return map_blocks(
        partitioned,
        _make_chunk_kernel(settings, after_id),
        CHUNK_COLUMNS,
        settings.signed,
        failures,
    )
