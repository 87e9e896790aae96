"""Find duplicate chunks of a recording window and combine chunks into longer windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, length, lit, max_by, struct, when

from signalframe.functions import div
from signalframe.functions.payloads import VALUE_BYTES
from signalframe.joins import join_lookup
from signalframe.schemas import ICTAL, STATES

POSITION_KEYS = ["sample_id", "chunk_index", "channel_index"]


def find_superseded_chunks(chunks: DataFrame) -> DataFrame:
    """Return chunks superseded by a later load of the same window, with the latest duplicate's id as `kept_id`."""
    positions = chunks.select("id", *POSITION_KEYS).dropna()
    duplicates = (
        positions.groupBy(*POSITION_KEYS)
        .agg(F.max("id").alias("kept_id"), count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
    )
    return (
        join_lookup(positions, duplicates, POSITION_KEYS)
        .filter(col("id") < col("kept_id"))
        .select("id", *POSITION_KEYS, "kept_id")
    )


def rewindow_chunks(
    chunks: DataFrame, n_seconds: int, payload_bytes: int | None = None
) -> DataFrame:
    """Concatenate one-second chunks into windows of `n_seconds`, dropping incomplete windows.

    Only payloads of equal width are concatenated. If `payload_bytes` is set, only that width is used; otherwise any
    positive multiple of `VALUE_BYTES` is. By default, a mixed-width table therefore keeps all its widths, and a window
    that is complete in two widths yields a row for each.

    Duplicate chunks are resolved to the latest one. A window is ictal if any of its seconds is, and otherwise takes the
    state of its last second. Using one aggregate per second shuffles payloads only once and deduplicates them map-side,
    regardless of the number of duplicates.
    """
    if n_seconds < 1:
        raise ValueError(f"a window needs at least one second, not {n_seconds}")
    width = length("data")
    valid_chunks = chunks.filter(
        col("sample_id").isNotNull()
        & col("channel_index").isNotNull()
        & (col("chunk_index") >= 0)
        & col("seizure_state").isin(*STATES)
        & (
            (width > 0) & (width % VALUE_BYTES == 0)
            if payload_bytes is None
            else width == payload_bytes
        )
    )
    slot_columns = [f"second_{slot}" for slot in range(n_seconds)]
    chunk_struct = struct(
        "patient_id", "data_type", "chunk_start_ts", "seizure_state", "data"
    )
    latest_per_slot = [
        max_by(
            chunk_struct, when(col("chunk_index") % n_seconds == slot, col("id"))
        ).alias(name)
        for slot, name in enumerate(slot_columns)
    ]
    window_index = div("chunk_index", n_seconds).cast("int").alias("window_index")
    complete_windows = (
        valid_chunks.groupBy("sample_id", "channel_index", window_index, width)
        .agg(*latest_per_slot)
        .dropna(subset=slot_columns)
    )
    states = [col(name)["seizure_state"] for name in slot_columns]
    return complete_windows.select(
        "sample_id",
        "channel_index",
        "window_index",
        *(
            col(slot_columns[0])[name].alias(name)
            for name in ("patient_id", "data_type", "chunk_start_ts")
        ),
        when(lit(ICTAL).isin(states), ICTAL)
        .otherwise(states[-1])
        .alias("seizure_state"),
        concat(*(col(name)["data"] for name in slot_columns)).alias("data"),
    )
