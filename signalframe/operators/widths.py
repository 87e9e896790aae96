"""Classify stored payload widths to distinguish corrupt chunks from valid chunks written by a different load.

A rare width does not imply corruption, since one load may be a thousand times smaller than another.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, desc, length, lit, when

from signalframe.functions import div
from signalframe.functions.payloads import VALUE_BYTES
from signalframe.operators.legacy import LEGACY_PAYLOAD_WIDTH
from signalframe.operators.recordings import SignalSettings

# Values per payload that loaders write by default. Payloads of these widths are never classified as corrupt.
STANDARD_WIDTHS = (LEGACY_PAYLOAD_WIDTH, SignalSettings().window_frames)

_MAX_REPORTED_WIDTHS = 5


def payload_widths(chunks: DataFrame) -> DataFrame:
    """Return one row per payload length with `n_bytes`, `n_values`, `n_chunks`, `n_samples` and `verdict`.

    The verdict is `missing` for a null payload, `empty` for zero bytes, and `ragged` if the length is not a multiple of
    `VALUE_BYTES`. A load writes all chunks of a recording with the same width, so a non-standard width is `cut`
    (truncated) if it occurs only in recordings that have more chunks of a larger width. Any other is `sound` (valid).
    """
    n_bytes = col("n_bytes")
    n_chunks = col("count")
    sample_id = (
        col("sample_id") if "sample_id" in chunks.columns else lit(None).cast("long")
    ).alias("sample_id")
    n_values = when(n_bytes % VALUE_BYTES == 0, div(n_bytes, VALUE_BYTES)).cast("int")
    wider_rows = (
        Window.partitionBy("sample_id")
        .orderBy(desc("n_bytes"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_outnumbered = col("sample_id").isNotNull() & (
        F.max(when(n_values > 0, n_chunks)).over(wider_rows) > n_chunks
    )
    length_stats = (
        chunks.groupBy(sample_id, length("data").alias("n_bytes"))
        .count()
        .withColumn("is_outnumbered", is_outnumbered.eqNullSafe(True))
        .groupBy("n_bytes")
        .agg(F.sum(n_chunks), count("sample_id"), bool_and("is_outnumbered"))
        .toDF("n_bytes", "n_chunks", "n_samples", "is_outnumbered")
    )
    verdict = (
        when(n_bytes.isNull(), "missing")
        .when(n_bytes == 0, "empty")
        .when(n_values.isNull(), "ragged")
        .when(col("is_outnumbered") & ~n_values.isin(*STANDARD_WIDTHS), "cut")
        .otherwise("sound")
    )
    return length_stats.select(
        "n_bytes",
        n_values.alias("n_values"),
        "n_chunks",
        "n_samples",
        verdict.alias("verdict"),
    )


def _most_common_widths(chunks: DataFrame) -> dict[int, int]:
    valid_widths = (
        payload_widths(chunks)
        .filter(col("verdict") == "sound")
        .select("n_values", "n_chunks")
    )
    return dict(
        valid_widths.orderBy(desc("n_chunks"), "n_values").take(_MAX_REPORTED_WIDTHS)
    )


def infer_payload_width(chunks: DataFrame) -> int | None:
    """Return the number of values per valid payload, or None if there are no valid payloads or their widths differ."""
    widths = list(_most_common_widths(chunks))
    return widths[0] if len(widths) == 1 else None


def require_uniform_width(chunks: DataFrame) -> int:
    """Return the width shared by all valid payloads, raising `ValueError` unless there is exactly one such width."""
    widths = _most_common_widths(chunks)
    if len(widths) == 1:
        return min(widths)
    found = (
        ", ".join(
            f"{n_chunks} with {n_values} values"
            for n_values, n_chunks in widths.items()
        )
        or "none is sound"
    )
    hint = "choose one by n_values or --values, or train a classifier for each by --model per-width"
    raise ValueError(f"the chunks have no common payload width ({found}); {hint}")
