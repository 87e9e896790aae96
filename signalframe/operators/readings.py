"""Process long-format recordings: one row per `sample_id`, `frame_index` and `channel_index` with a 16-bit `reading`.

These rows are about 20 times larger than the readings they hold and may arrive in any order. Each task therefore packs
its rows into binary fragments, and a single shuffle assembles the fragments into *pieces*: bounded frame ranges with
the same layout as a binary file. The signal operators accept pieces in place of files. Each piece is routed to its own
block and provides the overlap for adjacent blocks, so no task has to hold an entire recording, however long.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, isnull, lit, shiftleft, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from signalframe.operators.blocks import coalesce_batches
from signalframe.operators.recordings import READING_BYTES, SignalSettings
from signalframe.operators.signals import decimate_signal, window_signal
from signalframe.sources.filesystem import scratch_table
from signalframe.sources.pruning import KeyFilter

PIECE_FRAMES = 1 << 12

# Validation errors for a recording's readings, in order of reporting priority.
FLAWS = (
    "uncatalogued",
    "null_reading",
    "out_of_range",
    "repeated_reading",
    "missing_reading",
)
_NULL, _OUT_OF_RANGE, _REPEATED = 1, 2, 4

_PACKED = ("frame", "channel", "reading")
_HEAD = "sample_id bigint, piece_frame bigint, flaws int"
_FRAGMENTS = f"{_HEAD}, frame binary, channel binary, reading binary"
_PIECES = f"{_HEAD}, n_frames int, n_channels int, n_readings int, content binary"
_PACKING_BYTES = 32 << 20


def _pack_fragments(batch: pa.RecordBatch, piece_frames: int) -> pa.RecordBatch:
    """Pack a batch into one row per piece, with frame offsets, channels and readings as 16-bit arrays.

    The input `cell` holds the channel and the reading in 16 bits each. A negative `frame` encodes an error flag.
    """
    sample_codes = (
        batch["sample_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    frames = batch["frame"].to_numpy()
    pieces = np.maximum(frames, 0) // piece_frames * piece_frames
    order = np.lexsort((pieces, sample_codes))
    frames, pieces, cells = (
        frames[order],
        pieces[order],
        np.where(frames < 0, 0, batch["cell"].to_numpy())[order],
    )
    starts = np.flatnonzero(
        np.append(True, (np.diff(sample_codes[order]) != 0) | (np.diff(pieces) != 0))
    )
    offsets = pa.py_buffer(
        (np.append(starts, len(order)) * READING_BYTES).astype(np.int32)
    )

    def to_binary_array(values: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(
            pa.binary(),
            len(starts),
            [None, offsets, pa.py_buffer(values.astype("<u2"))],
        )

    keys = {
        "sample_id": batch["sample_id"].take(order[starts]),
        "piece_frame": pieces[starts],
    }
    error_flags = np.bitwise_or.reduceat(
        -np.minimum(frames, 0).astype(np.int32), starts
    )
    columns = map(to_binary_array, [np.maximum(frames, 0) - pieces, cells >> 16, cells])
    return pa.record_batch(
        {**keys, "flaws": error_flags, **dict(zip(_PACKED, columns))}
    )


def _iter_fragment_runs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[tuple, int, np.ndarray]]:
    """Yield the key, error flags and stacked frames, channels and readings of each piece in a sorted fragment batch."""
    unpacked = np.stack(
        [np.frombuffer(b"".join(batch[name].to_pylist()), "<u2") for name in _PACKED]
    )
    offsets = np.append(
        0, np.cumsum(pc.binary_length(batch["reading"]).to_numpy()) // READING_BYTES
    )
    keys = list(zip(batch["sample_id"].to_pylist(), batch["piece_frame"].to_pylist()))
    flags = batch["flaws"].to_numpy()
    starts = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
    for start, stop in pairwise([*starts, len(keys)]):
        yield keys[start], np.bitwise_or.reduce(flags[start:stop]), unpacked[
            :, offsets[start] : offsets[stop]
        ]


def _assemble_piece(runs: Iterator[tuple[tuple, int, np.ndarray]]) -> dict:
    """Merge fragment runs into one piece. Readings beyond its capacity imply duplicates and are not buffered."""
    error_flags = 0
    n_channels = 0
    n_readings = 0
    buffered_runs = []
    for _, run_flags, run in runs:
        n_channels = max(n_channels, int(run[1].max()) + 1)
        n_readings = n_readings + run.shape[1]
        error_flags |= run_flags | _REPEATED * (n_readings > PIECE_FRAMES * n_channels)
        buffered_runs += [] if error_flags else [run]
    if error_flags:
        return {"flaws": error_flags, "n_channels": n_channels}
    frames, channels, readings = np.hstack(buffered_runs)
    unique_cells, indices = np.unique(
        frames.astype(np.int64) * n_channels + channels, return_index=True
    )
    shape = {
        "n_frames": int(frames.max()) + 1,
        "n_channels": n_channels,
        "n_readings": n_readings,
    }
    return {
        "flaws": _REPEATED * (len(unique_cells) < n_readings),
        **shape,
        "content": readings[indices].tobytes(),
    }


def _cast_to_long(readings: DataFrame, name: str) -> Column:
    """Cast a column to long, avoiding the slower `try_cast` if it already has an integral type."""
    [field] = readings.select(name).schema
    return (
        col(name).cast("long")
        if isinstance(field.dataType, IntegralType)
        else col(name).try_cast("long")
    )


def pack_readings(
    readings: DataFrame, signed: bool = False, leave_out: KeyFilter | None = None
) -> DataFrame:
    """Pack readings into a scratch table of pieces with `sample_id`, `piece_frame` (the first frame) and `content`.

    Fragments of recordings that match `leave_out` are dropped before the shuffle.
    """
    frame, channel, reading = (
        _cast_to_long(readings, name)
        for name in ("frame_index", "channel_index", "reading")
    )
    min_value = -(1 << 15) if signed else 0
    is_integer = (
        (frame == col("frame_index"))
        & (channel == col("channel_index"))
        & (reading == col("reading"))
    )
    is_valid = (
        is_integer
        & (frame >= 0)
        & channel.between(0, 0xFFFF)
        & reading.between(min_value, min_value + 0xFFFF)
    )
    is_null = frame.isNull() | channel.isNull() | reading.isNull()
    # Every column and check adds a cost per reading, so validate each row once and encode it as three integers.
    frame_or_error = (
        when(is_valid, frame)
        .when(is_null, -_NULL)
        .otherwise(-_OUT_OF_RANGE)
        .alias("frame")
    )
    cell = shiftleft(channel, 16).bitwiseOR(reading.bitwiseAND(0xFFFF))
    encoded = readings.select(
        col("sample_id").cast("long"),
        frame_or_error,
        coalesce(cell, lit(0)).alias("cell"),
    )
    schema = to_arrow_schema(StructType.fromDDL(_PIECES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_fragments(batch, PIECE_FRAMES)
            for batch in coalesce_batches(batches, _PACKING_BYTES)
        )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_piece = groupby(
            (run for batch in batches for run in _iter_fragment_runs(batch)),
            itemgetter(0),
        )
        pieces = (
            {"sample_id": key[0], "piece_frame": key[1], **_assemble_piece(runs)}
            for key, runs in by_piece
        )
        return coalesce_batches(
            pa.RecordBatch.from_pylist([piece], schema) for piece in pieces
        )

    fragments = encoded.mapInArrow(pack, _FRAGMENTS)
    key_columns = ("sample_id", "piece_frame")
    partitioned = (leave_out.drop(fragments) if leave_out else fragments).repartition(
        *key_columns
    )
    return scratch_table(
        partitioned.sortWithinPartitions(*key_columns).mapInArrow(assemble, _PIECES)
    )


def with_readings(samples: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the samples that have readings, with their equivalent file size (`n_bytes`) and first error (`flaw`).

    Readings with an unknown sample id also produce a row. Like a file, a recording ends at its last frame regardless
    of its header, so missing readings are only detected up to that frame.
    """
    sample_stats = pieces.groupBy(col("sample_id").alias("id")).agg(
        bit_or("flaws").alias("flaws"),
        F.max(col("piece_frame") + (col("n_frames") - 1)).alias("last_frame"),
        F.max("n_channels").alias("n_channels"),
        F.sum("n_readings").alias("n_readings"),
    )
    error_conditions = [
        isnull("pat_id"),
        col("flaws").bitwiseAND(_NULL) > 0,
        (col("flaws").bitwiseAND(_OUT_OF_RANGE) > 0)
        | (col("n_channels") > col("num_channels")),
        col("flaws").bitwiseAND(_REPEATED) > 0,
        col("n_readings")
        < (col("last_frame").cast("decimal(20)") + 1) * col("num_channels"),
    ]
    error_reason = coalesce(*map(when, error_conditions, FLAWS)).alias("flaw")
    joined = sample_stats.join(
        samples.withColumn("sample_bytes", lit(READING_BYTES)), "id", "left"
    )
    return joined.select(
        *samples.columns,
        (col("n_readings") * READING_BYTES).alias("n_bytes"),
        error_reason,
    )


def _readings_to_signal_files(
    readings: DataFrame, samples: DataFrame, signed: bool
) -> tuple[DataFrame, DataFrame]:
    pieces = pack_readings(readings, signed)
    return scratch_table(with_readings(samples, pieces).where(isnull("flaw"))), pieces


def decimate_readings(
    readings: DataFrame,
    samples: DataFrame,
    settings: SignalSettings = SignalSettings(),
    normalize: bool = False,
) -> DataFrame:
    """Apply `decimate_signal` to long-format readings. Invalid recordings produce no rows."""
    return decimate_signal(
        *_readings_to_signal_files(readings, samples, settings.signed),
        settings,
        normalize,
    )


def window_readings(
    readings: DataFrame, samples: DataFrame, window_sec: int = 1, signed: bool = False
) -> DataFrame:
    """Apply `window_signal` to long-format readings. Invalid recordings produce no rows."""
    return window_signal(
        *_readings_to_signal_files(readings, samples, signed), window_sec, signed
    )
