"""Summary statistics for a store. Chunks are aggregated before any join, and payloads are never read."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping_id,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from signalframe.operators.catalog import patient_datasets
from signalframe.schemas import STATES, STORE_TABLES
from signalframe.sources.snapshot import Tables

GROUP_KEYS = ("patient_id", "data_type", "seizure_state")


def _count_chunks_by_group(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy(*GROUP_KEYS).agg(count("*").alias("n_chunks"))


def chunk_summary(
    chunks: DataFrame, patients: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Count chunks per patient, signal type and state. A patient without chunks gets one row with a count of 0."""
    joined = patient_datasets(patients, datasets, "inner").join(
        _count_chunks_by_group(chunks), "patient_id", "left"
    )
    return joined.select(
        *GROUP_KEYS,
        "dataset_id",
        "dataset",
        coalesce("n_chunks", lit(0)).alias("n_chunks")
    )


def chunk_totals(
    chunks: DataFrame, patients: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Roll up counts of patients, chunks and non-empty groups at each `level`: `patient`, `dataset` and `all`."""
    patient_aggs = [F.sum("n_chunks").alias("n_chunks"), count("*").alias("n_groups")]
    chunk_counts = (
        _count_chunks_by_group(chunks).groupBy("patient_id").agg(*patient_aggs)
    )
    patient_totals = patient_datasets(patients, datasets, "inner").join(
        chunk_counts, "patient_id", "left"
    )
    # Placeholder rows keep empty datasets in the rollup and ensure a grand total on empty input, without adding counts.
    null_dataset = datasets.sparkSession.range(1, numPartitions=1).select(lit(None))
    placeholders = datasets.select(col("id").alias("dataset_id")).union(null_dataset)
    grouped = patient_totals.unionByName(placeholders, allowMissingColumns=True).rollup(
        "dataset_id", "patient_id"
    )
    totals = grouped.agg(
        when(grouping_id() == 0, "patient")
        .when(grouping_id() == 1, "dataset")
        .otherwise("all")
        .alias("level"),
        count("patient_id").alias("n_patients"),
        count("n_chunks").alias("n_loaded"),
        coalesce(F.sum("n_chunks"), lit(0)).alias("n_chunks"),
        coalesce(F.sum("n_groups"), lit(0)).alias("n_groups"),
    )
    valid_totals = totals.filter(
        (col("level") == "all")
        | when(col("level") == "dataset", col("dataset_id"))
        .otherwise(col("patient_id"))
        .isNotNull()
    )
    return valid_totals.select(
        "level",
        "dataset_id",
        "patient_id",
        "n_patients",
        "n_loaded",
        "n_chunks",
        "n_groups",
    )


def patient_counts(patients: DataFrame, datasets: DataFrame) -> DataFrame:
    """Count the patients in each dataset."""
    counts = patients.groupBy("dataset_id").count()
    joined = datasets.select(
        col("id").alias("dataset_id"), col("name").alias("dataset")
    ).join(counts, "dataset_id", "left")
    return joined.select(
        "dataset_id", "dataset", coalesce("count", lit(0)).alias("n_patients")
    )


def seizure_counts(patients: DataFrame, seizures: DataFrame) -> DataFrame:
    """Count total seizures and distinct seizure intervals for each catalogued patient."""
    intervals = seizures.groupBy(
        col("pat_id").alias("patient_id"), "onset_ts", "offset_ts"
    ).count()
    counts = intervals.groupBy("patient_id").agg(
        F.sum("count").alias("n_seizures"),
        count("*").alias("n_distinct"),
        F.min("onset_ts").alias("first_onset_ts"),
        F.max("onset_ts").alias("last_onset_ts"),
    )
    joined = patients.select(col("id").alias("patient_id")).join(
        counts, "patient_id", "left"
    )
    return joined.fillna(0, ["n_seizures", "n_distinct"])


def catalog_summary(
    patients: DataFrame, datasets: DataFrame, samples: DataFrame, seizures: DataFrame
) -> DataFrame:
    """Summarize each catalogued patient's dataset, recording and seizure totals, and earliest timestamps."""
    recording_stats = samples.groupBy(col("pat_id").alias("patient_id")).agg(
        count("*").alias("n_samples"),
        F.sum("duration_in_sec").alias("recorded_sec"),
        F.min("start_ts").alias("first_start_ts"),
    )
    seizure_stats = seizures.groupBy(col("pat_id").alias("patient_id")).agg(
        count("*").alias("n_seizures"), F.min("onset_ts").alias("first_onset_ts")
    )
    patient_info = patient_datasets(patients, datasets)
    joined = patient_info.join(recording_stats, "patient_id", "left").join(
        seizure_stats, "patient_id", "left"
    )
    counts = (
        coalesce(name, lit(0)).alias(name)
        for name in ("n_samples", "recorded_sec", "n_seizures")
    )
    return joined.select(
        "patient_id", "dataset", *counts, "first_start_ts", "first_onset_ts"
    )


def class_balance(chunks: DataFrame) -> DataFrame:
    """Compute each state's `share` of a patient's chunks and its `overall_share`, for use in loss weighting."""
    valid_chunks = chunks.filter(
        col("patient_id").isNotNull() & col("seizure_state").isin(*STATES)
    )
    state_counts = array(*(count_if(col("seizure_state") == state) for state in STATES))
    counts_by_state = map_from_arrays(lit(list(STATES)), state_counts)
    counts = valid_chunks.groupBy("patient_id").agg(
        counts_by_state.alias("counts"), count("*").alias("total")
    )
    exploded = counts.select(
        "patient_id", "total", explode("counts").alias("seizure_state", "n_chunks")
    )
    overall_shares = exploded.groupBy("seizure_state").agg(
        (F.sum("n_chunks") / F.sum("total")).alias("overall_share")
    )
    # Safe to broadcast: there is only one row per state.
    return exploded.join(broadcast(overall_shares), "seizure_state").select(
        "patient_id",
        "seizure_state",
        "n_chunks",
        (col("n_chunks") / col("total")).alias("share"),
        "overall_share",
    )


def compute_table_stats(tables: Tables) -> DataFrame:
    """Compute `n_rows`, `min_id`, `max_id` and `n_nulls` (the null cell count) for each of the five store tables."""

    def get_row_stats(name: str) -> DataFrame:
        n_nulls = sum(
            isnull(column).cast("int") for column in STORE_TABLES[name]
        ).alias("n_nulls")
        return tables.read(name).select(
            lit(name).alias("table_name"), lit(1).alias("is_row"), "id", n_nulls
        )

    row_stats = reduce(DataFrame.union, map(get_row_stats, STORE_TABLES))
    # Placeholder rows keep empty tables in the result without affecting the counts.
    table_names = explode(lit(list(STORE_TABLES)))
    placeholders = row_stats.sparkSession.range(1, numPartitions=1).select(
        table_names, lit(0), lit(None), lit(0)
    )
    return (
        row_stats.union(placeholders)
        .groupBy("table_name")
        .agg(
            F.sum("is_row").alias("n_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum("n_nulls").alias("n_nulls"),
        )
    )
