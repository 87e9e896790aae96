"""Database-style constraint checks and load completeness reconciliation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    stack,
    when,
)

from signalframe.functions import div
from signalframe.joins import join_lookup
from signalframe.operators.recordings import SignalSettings
from signalframe.schemas import FOREIGN_KEYS, SIGNAL_TYPES, STATES, STORE_TABLES
from signalframe.sources.snapshot import Tables


def _join_parent(df: DataFrame, key: str, parent_df: DataFrame) -> DataFrame:
    return join_lookup(
        df,
        parent_df.select(col("id").alias(key), lit(True).alias(f"known_{key}")),
        key,
        "left",
    )


def _is_orphan(key: str) -> Column:
    return col(key).isNotNull() & col(f"known_{key}").isNull()


def _with_first_id(df: DataFrame, column: str) -> DataFrame:
    return join_lookup(
        df, df.groupBy(column).agg(F.min("id").alias("first_id")), column, "left"
    )


def _find_violations(
    table: str, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    violated_rule = explode(
        array(*(when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    checked_df = df.select(
        lit(table).alias("table_name"),
        col("id").alias("row_id"),
        violated_rule.alias("rule"),
    )
    return checked_df.filter(col("rule").isNotNull())


def check_integrity(tables: Tables) -> DataFrame:
    """Return one row (`table_name`, `row_id`, `rule`) per constraint violation in the five store tables."""
    datasets, patients, samples, seizures, chunks = map(tables.read, STORE_TABLES)
    is_duplicate = col("id") > col("first_id")
    violation_dfs = [
        _find_violations(
            "datasets",
            _with_first_id(datasets, "name"),
            {
                "no_name": isnull("name") | (col("name") == ""),
                "repeated_name": is_duplicate,
            },
        ),
        _find_violations(
            "patients",
            _join_parent(patients, "dataset_id", datasets),
            {"null_key": isnull("dataset_id"), "orphan": _is_orphan("dataset_id")},
        ),
        _find_violations(
            "samples",
            _join_parent(_with_first_id(samples, "data_file"), "pat_id", patients),
            {"orphan": _is_orphan("pat_id"), "repeated_file": is_duplicate},
        ),
        _find_violations(
            "seizures",
            _join_parent(seizures, "pat_id", patients),
            {
                "orphan": _is_orphan("pat_id"),
                "reversed": col("offset_ts") < col("onset_ts"),
            },
        ),
        _find_violations(
            "data_chunks",
            _join_parent(
                _join_parent(chunks, "sample_id", samples), "patient_id", patients
            ),
            {
                "null_key": isnull("patient_id")
                | isnull("seizure_state")
                | isnull("data_type"),
                "orphan": _is_orphan("patient_id"),
                "orphan_sample": _is_orphan("sample_id"),
                "bad_state": ~col("seizure_state").isin(*STATES),
                "bad_type": ~col("data_type").isin(*SIGNAL_TYPES),
            },
        ),
    ]
    return reduce(DataFrame.union, violation_dfs)


def find_key_violations(tables: Tables) -> DataFrame:
    """Return null or duplicate primary keys and dangling foreign keys as (`table_name`, `id`, `n_rows`)."""

    def stack_keys(table: str) -> DataFrame:
        fields = [lit(table), col("id"), lit(1)]
        for key, parent in FOREIGN_KEYS[table].items():
            fields += [lit(parent), col(key), lit(0)]
        stacked = stack(lit(1 + len(FOREIGN_KEYS[table])), *fields).alias(
            "table_name", "id", "holds"
        )
        return (
            tables.read(table)
            .select(stacked)
            .filter((col("holds") == 1) | col("id").isNotNull())
        )

    grouped_keys = reduce(DataFrame.union, map(stack_keys, STORE_TABLES)).groupBy(
        "table_name", "id"
    )
    return grouped_keys.agg(F.sum("holds").alias("n_rows")).filter(
        (col("n_rows") != 1) | col("id").isNull()
    )


def count_expected_windows(
    samples: DataFrame, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Compute each recording's expected window count from its header metadata.

    Returns `sample_id`, `patient_id`, `start_ts`, `num_channels` and `n_windows`.
    """
    rate = settings.rate_hz
    downsample_factor = div("sample_freq", settings.rate_hz)
    is_loadable = (col("sample_freq") >= rate) & (
        lit(settings.allow_rate_drift) | (col("sample_freq") % rate == 0)
    )
    n_windows = div(
        div(col("num_samples") + downsample_factor - 1, downsample_factor),
        settings.window_frames,
    )
    return samples.select(
        col("id").alias("sample_id"),
        col("pat_id").alias("patient_id"),
        "start_ts",
        "num_channels",
        when(
            is_loadable & (col("num_samples") > 0) & (col("num_channels") > 0),
            n_windows,
        )
        .otherwise(0)
        .alias("n_windows"),
    )


def reconcile_chunks(
    samples: DataFrame, chunks: DataFrame, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Compare each recording's stored chunks with the windows and channels expected from its header."""
    expected_df = count_expected_windows(samples, settings).drop(
        "patient_id", "start_ts"
    )
    in_range = (
        (col("chunk_index") >= 0)
        & (col("chunk_index") < col("n_windows"))
        & (col("channel_index") >= 0)
        & (col("channel_index") < col("num_channels"))
    )
    slots_df = join_lookup(chunks, expected_df, "sample_id").select(
        "sample_id",
        when(
            in_range,
            col("chunk_index").cast("long") * col("num_channels")
            + col("channel_index"),
        ).alias("slot"),
    )
    # Count distinct slots with 64-bit bitmaps, which reduces the shuffle by a factor of up to 64.
    bit = call_function(
        "shiftleft", lit(1).cast("long"), (col("slot") % 64).cast("int")
    )
    bitmaps_df = slots_df.groupBy("sample_id", div("slot", 64)).agg(
        count("*").alias("n_stored"), bit_or(bit).alias("bits")
    )
    actual_df = bitmaps_df.groupBy("sample_id").agg(
        F.sum("n_stored").alias("n_stored"), F.sum(bit_count("bits")).alias("n_present")
    )
    counts_df = expected_df.join(actual_df, "sample_id", "left").select(
        "sample_id",
        (col("n_windows") * col("num_channels")).alias("n_expected"),
        coalesce("n_stored", lit(0)).alias("n_stored"),
        coalesce("n_present", lit(0)).alias("n_present"),
    )
    status = (
        when(col("n_stored") == 0, "not_loaded")
        .when(col("n_present") < col("n_expected"), "incomplete")
        .when(col("n_stored") > col("n_present"), "surplus")
        .otherwise("complete")
        .alias("status")
    )
    return counts_df.select(
        "*",
        (col("n_expected") - col("n_present")).alias("n_missing"),
        (col("n_stored") - col("n_present")).alias("n_surplus"),
        status,
    )
