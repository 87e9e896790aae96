"""Data profiling of stored chunks, for debugging a load."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    inline,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    spark_partition_id,
    sqrt,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from signalframe.functions.payloads import decode_payload, value_statistics
from signalframe.operators.labels import has_timeline_position
from signalframe.schemas import SIGNAL_TYPES, STATES

_CLASS_COLUMNS = ["seizure_state", "data_type"]
_MERGE_FAN_IN = 256
_QUANTILE_SKETCH_SIZE = 4096
_DISTINCT_SKETCH_BITS = 14


def with_payload_statistics(
    df: DataFrame, *metrics: str, of: str = "data"
) -> DataFrame:
    """Replace the payload column `of` with `n_values`, `n_nonfinite` and the requested `value_statistics` metrics."""
    return (
        df.withColumn(of, value_statistics(of, metrics)).select("*", f"{of}.*").drop(of)
    )


def payload_profile(chunks: DataFrame) -> DataFrame:
    """Summarize invalid payloads, flat-line chunks and value statistics per patient, signal type and state."""
    stats_df = with_payload_statistics(
        chunks, "min_value", "max_value", "value_sum", "square_sum"
    )
    is_valid = (col("n_values") > 0) & (col("n_nonfinite") == 0)
    metrics = "n_values", "min_value", "max_value", "value_sum", "square_sum"
    masked_df = stats_df.withColumns(
        {name: when(is_valid, col(name)) for name in metrics}
    )
    return masked_df.groupBy("patient_id", "data_type", "seizure_state").agg(
        count("*").alias("n_chunks"),
        count_if(isnull("n_values")).alias("n_unusable"),
        count_if(col("min_value") == col("max_value")).alias("n_flat"),
        coalesce(F.sum("n_values"), lit(0)).alias("n_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (F.sum("value_sum") / F.sum("n_values")).alias("mean_value"),
        sqrt(F.sum("square_sum") / F.sum("n_values")).alias("rms_value"),
    )


def partition_profile(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count, ID range and total payload bytes of each partition."""
    aggregations = [
        count("*").alias("n_chunks"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    ]
    return chunks.groupBy(*keys).agg(
        *aggregations, coalesce(F.sum(length("data")), lit(0)).alias("n_bytes")
    )


def _is_valid_class() -> Column:
    return col("seizure_state").isin(*STATES) & col("data_type").isin(*SIGNAL_TYPES)


def _group_by_salted_class(df: DataFrame) -> GroupedData:
    """Group by state and type, salted by partition ID so that no single reducer merges every task's sketch."""
    return df.select("*", (spark_partition_id() % _MERGE_FAN_IN).alias("salt")).groupBy(
        *_CLASS_COLUMNS, "salt"
    )


def estimate_value_quantiles(
    chunks: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of the finite values per signal type and state, with a rank error of about 0.1 percent."""
    values_df = chunks.filter(_is_valid_class()).select(
        *_CLASS_COLUMNS, explode_outer(decode_payload("data")).alias("value")
    )
    partial_df = _group_by_salted_class(
        values_df.filter(F.abs("value") < math.inf)
    ).agg(kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    merged_df = partial_df.groupBy(*_CLASS_COLUMNS).agg(
        kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    quantiles = [
        kll_sketch_get_quantile_double("sketch", lit(pct / 100)) for pct in percentiles
    ]
    pairs = (
        struct(lit(pct).alias("pct"), value.alias("value"))
        for pct, value in zip(percentiles, quantiles)
    )
    quantiles_df = merged_df.select("*", inline(array(*pairs)))
    return quantiles_df.select(
        "data_type",
        "seizure_state",
        "pct",
        kll_sketch_get_n_double("sketch").alias("n_values"),
        "value",
    )


def estimate_distinct_counts(chunks: DataFrame) -> DataFrame:
    """Estimate distinct patients, recordings and windows per state and type, with a subtotal per state.

    A theta sketch retains the smallest hashes of a set, so estimates are unaffected by channel count, reruns or
    row order. Small counts are exact; large ones have a standard error of 0.8 percent.
    """
    window_hash = when(
        has_timeline_position(), xxhash64("patient_id", "chunk_start_ts")
    )
    sketch_inputs = {
        "est_patients": "patient_id",
        "est_samples": "sample_id",
        "est_windows": window_hash,
    }
    sketches = (
        theta_sketch_agg(value, lit(_DISTINCT_SKETCH_BITS)).alias(name)
        for name, value in sketch_inputs.items()
    )
    partial_df = _group_by_salted_class(chunks.filter(_is_valid_class())).agg(
        count("*").alias("n_chunks"), *sketches
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, lit(_DISTINCT_SKETCH_BITS))).alias(
            name
        )
        for name in sketch_inputs
    )
    return partial_df.groupingSets(
        [_CLASS_COLUMNS, _CLASS_COLUMNS[:1]], *_CLASS_COLUMNS
    ).agg(F.sum("n_chunks").alias("n_chunks"), *estimates)
