"""Repair chunks written by legacy loaders: backfill missing lineage and deinterleave channels."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnull,
    length,
    sequence,
    sort_array,
    struct,
    when,
)

from signalframe.functions import div
from signalframe.functions.payloads import VALUE_BYTES
from signalframe.functions.times import chunk_bounds
from signalframe.joins import join_lookup
from signalframe.operators.integrity import count_expected_windows
from signalframe.operators.ordering import Ordered, number_by_id
from signalframe.operators.windows import POSITION_KEYS
from signalframe.session import materialize
from signalframe.sources.pruning import KeyFilter

# Number of values per payload written by legacy loaders.
LEGACY_PAYLOAD_WIDTH = 64

LINEAGE_COLUMNS = [*POSITION_KEYS, "chunk_start_ts"]
_WINDOW_KEY = POSITION_KEYS[:2]
_POSITIONS_PER_BUCKET = 1024


def find_unreferenced_samples(samples: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the recordings that should have chunks but are not referenced by any.

    `n_places` is the expected chunk count, and `places_before` is its sum over the patient's earlier
    unreferenced recordings.
    """
    unreferenced_df = count_expected_windows(samples).join(
        chunks.select("sample_id").distinct(), "sample_id", "anti"
    )
    slot_counts_df = unreferenced_df.select(
        "*", (col("n_windows") * col("num_channels")).alias("n_places")
    ).filter(col("n_places") > 0)
    ordered = Ordered.of(slot_counts_df, ["patient_id"], ["start_ts", "sample_id"])
    return ordered.running(sum_before={"places_before": "n_places"}).rows


def count_chunk_slots(recordings: DataFrame, chunks: DataFrame) -> DataFrame:
    """Count chunks without a `sample_id` (`n_old_chunks`) and slots in `recordings` (`n_places`) per affected patient."""
    legacy_by_patient = chunks.filter(
        col("sample_id").isNull() & col("patient_id").isNotNull()
    ).groupBy("patient_id")
    slot_counts_df = recordings.groupBy("patient_id").agg(
        F.sum("n_places").alias("n_places")
    )
    return (
        legacy_by_patient.agg(count("*").alias("n_old_chunks"))
        .join(slot_counts_df, "patient_id", "left")
        .fillna(0, "n_places")
    )


def infer_chunk_positions(
    recordings: DataFrame, chunks: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return `id`, `patient_id` and the inferred `LINEAGE_COLUMNS` for the patients' chunks without a `sample_id`.

    Legacy loaders wrote a patient's chunks in order of recording time, window and channel, so the k-th chunk by
    ID maps to the k-th slot. Both sides of the join are bucketed by position to distribute a patient across tasks.
    """
    legacy_df = KeyFilter(patients.select("patient_id")).keep(
        chunks.filter(col("sample_id").isNull()).select("id", "patient_id")
    )
    numbered_df = number_by_id(legacy_df, ["patient_id"]).select(
        "*", div("position", _POSITIONS_PER_BUCKET).alias("cell")
    )
    first_slot = col("places_before")
    last_slot = col("places_before") + col("n_places") - 1
    buckets = explode(
        sequence(
            div(first_slot, _POSITIONS_PER_BUCKET),
            div(last_slot, _POSITIONS_PER_BUCKET),
        )
    ).alias("cell")
    offset = col("position") - first_slot
    matched_df = (
        numbered_df.join(recordings.select("*", buckets), ["patient_id", "cell"])
        .filter(col("position").between(first_slot, last_slot))
        .withColumn("chunk_index", div(offset, "num_channels").cast("int"))
        .withColumn("channel_index", (offset % col("num_channels")).cast("int"))
    )
    return matched_df.select(
        "id",
        "patient_id",
        *POSITION_KEYS,
        chunk_bounds("start_ts", "chunk_index", 1)[0]
    )


def find_unrepairable_chunks(chunks: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the `id` and rejection `reason` of every chunk that `deinterleave_chunks` cannot process.

    The reasons are `no_position`, `payload_size`, `unknown_sample`, `channel_out_of_range`, `superseded` (by a
    duplicate with a higher ID) and `incomplete_window`.
    """
    channel_counts_df = samples.select(col("id").alias("sample_id"), "num_channels")
    is_missing_position = (
        isnull("sample_id") | isnull("chunk_index") | isnull("channel_index")
    )
    reason = (
        when(is_missing_position, "no_position")
        .when(
            ~col("n_bytes").eqNullSafe(LEGACY_PAYLOAD_WIDTH * VALUE_BYTES),
            "payload_size",
        )
        .when(col("num_channels").isNull(), "unknown_sample")
        .when(
            (col("channel_index") < 0) | (col("channel_index") >= col("num_channels")),
            "channel_out_of_range",
        )
    )
    payload_sizes_df = chunks.select(
        "id", *POSITION_KEYS, length("data").alias("n_bytes")
    )
    checked_df = materialize(
        join_lookup(
            payload_sizes_df, channel_counts_df, "sample_id", "left"
        ).withColumn("reason", reason)
    )
    valid_df = checked_df.filter(col("reason").isNull())
    latest_df = valid_df.groupBy(*POSITION_KEYS).agg(F.max("id").alias("kept_id"))
    latest_df = latest_df.withColumn(
        "n_present", count("*").over(Window.partitionBy(*_WINDOW_KEY))
    )
    superseded_or_incomplete_df = join_lookup(
        valid_df, latest_df, POSITION_KEYS
    ).filter((col("id") < col("kept_id")) | (col("n_present") < col("num_channels")))
    invalid_df = checked_df.filter(col("reason").isNotNull()).select("id", "reason")
    return invalid_df.union(
        superseded_or_incomplete_df.select(
            "id",
            when(col("id") < col("kept_id"), "superseded").otherwise(
                "incomplete_window"
            ),
        )
    )


def deinterleave_chunks(chunks: DataFrame) -> DataFrame:
    """Deinterleave payloads so that each chunk contains only its own channel's values.

    `chunks` must contain complete windows with exactly one chunk per channel. Legacy loaders split a window's
    interleaved values into contiguous slices, one per chunk. Concatenated in channel order, these form a
    frames-by-channels matrix whose columns are the correct payloads. Values are copied byte for byte.
    """

    def transpose(windows: pa.Array) -> pa.Array:
        def split_channels(payloads: list[bytes]) -> list[bytes]:
            frames = np.frombuffer(b"".join(payloads), np.uint64).reshape(
                -1, len(payloads)
            )
            return [channel.tobytes() for channel in frames.T]

        return pa.array(map(split_channels, windows.to_pylist()), pa.list_(pa.binary()))

    non_key_columns = [name for name in chunks.columns if name not in POSITION_KEYS]
    sorted_chunks = sort_array(collect_list(struct("channel_index", *non_key_columns)))
    windows_df = chunks.groupBy(*_WINDOW_KEY).agg(sorted_chunks.alias("chunk"))
    windows_df = windows_df.withColumn(
        "own", arrow_udf(transpose, "array<binary>")(col("chunk.data"))
    )
    exploded_df = windows_df.select(
        *_WINDOW_KEY, inline(arrays_zip("chunk", "own"))
    ).select(*_WINDOW_KEY, "chunk.*", "own")
    return exploded_df.withColumn("data", col("own")).select(*chunks.columns)
