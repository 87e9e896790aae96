"""Deletion, repair and migration plans, each run on a scratch store created from the snapshot."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, length, lit, when

from signalframe.jobs import erasure, maintenance
from signalframe.operators import selection
from signalframe.operators.legacy import LINEAGE_COLUMNS
from signalframe.operators.profiles import partition_profile
from signalframe.operators.selection import get_patients_in_list
from signalframe.operators.summary import compute_table_stats
from signalframe.operators.windows import POSITION_KEYS
from signalframe.plans import working_store
from signalframe.schemas import (
    BY_PATIENT,
    BY_PATIENT_STATE_TYPE,
    BY_STATE_TYPE,
    BY_TYPE,
    SCHEMAS,
    STORE_TABLES,
)
from signalframe.session import new_scratch_dir, configure_session
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.store import Store


def reopen_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five tables to a store, reopen it by location, validate its schemas and return table statistics."""
    store = Store.open(
        spark,
        working_store(Snapshot(spark, folder), copy=STORE_TABLES, layout=()).location,
    )
    store.check_schemas()
    return compute_table_stats(store)


def patients_with_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogued patients that have at least one chunk."""
    configure_session(spark)
    patients = spark.read.schema(SCHEMAS["patients"]).parquet(
        f"{folder}/patients.parquet"
    )
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    return selection.patients_with_chunks(patients, chunks)


def patients_outside_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogued patients that have chunks but are not in the `keep` list."""
    configure_session(spark)
    patients = spark.read.schema(SCHEMAS["patients"]).parquet(
        f"{folder}/patients.parquet"
    )
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    patient_lists = spark.read.schema(SCHEMAS["patient_lists"]).parquet(
        f"{folder}/patient_lists.parquet"
    )
    return selection.patients_outside_cohort(
        patients, chunks, get_patients_in_list(patient_lists, "keep")
    )


def _count_rows_per_patient(**tables: DataFrame) -> DataFrame:
    """Count rows per `patient_id`, including null, with one count column per input table."""
    tagged_dfs = (
        df.select("patient_id", lit(name).alias("source"))
        for name, df in tables.items()
    )
    count_exprs = [count_if(col("source") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged_dfs).groupBy("patient_id").agg(*count_exprs)


def delete_patient_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the chunks of patients in the `remove` list and return per-patient row counts before and after."""
    snapshot = Snapshot(spark, folder)
    store = working_store(
        snapshot, copy=["data_chunks", "samples", "seizures"], layout=BY_PATIENT
    )
    listed_patients = get_patients_in_list(snapshot.read("patient_lists"), "remove")
    erasure.delete_patient_chunks(store, listed_patients)
    counts = _count_rows_per_patient(
        n_listed=listed_patients,
        n_before=snapshot.read("data_chunks"),
        n_after=store.read("data_chunks"),
        n_samples=store.read("samples").withColumnRenamed("pat_id", "patient_id"),
        n_seizures=store.read("seizures").withColumnRenamed("pat_id", "patient_id"),
    )
    return counts.filter(col("n_listed") + col("n_before") > 0).select(
        "patient_id",
        (col("n_listed") > 0).alias("listed"),
        "n_before",
        "n_after",
        "n_samples",
        "n_seizures",
    )


def prune_to_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the chunks of catalogued patients not in the `keep` list and report chunk counts and bytes freed."""
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot, copy=["data_chunks", "patients"], layout=BY_PATIENT)
    pruned_patients, _ = erasure.prune_to_cohort(
        store, get_patients_in_list(snapshot.read("patient_lists"), "keep")
    )
    chunks_before = snapshot.read("data_chunks")
    payload_sizes = chunks_before.groupBy("patient_id").agg(
        coalesce(F.sum(length("data")), lit(0)).alias("freed")
    )
    counts = _count_rows_per_patient(
        n_before=chunks_before, n_after=store.read("data_chunks")
    )
    return counts.join(
        payload_sizes.join(pruned_patients, "patient_id", "semi"), "patient_id", "left"
    ).select(
        "patient_id",
        col("freed").isNotNull().alias("pruned"),
        "n_before",
        "n_after",
        coalesce("freed", lit(0)).alias("bytes_freed"),
    )


def _build_deletion_report(before: Snapshot, after: Store) -> DataFrame:
    counts_before = compute_table_stats(before).select(
        "table_name", col("n_rows").alias("n_before")
    )
    return counts_before.join(compute_table_stats(after), "table_name").select(
        "table_name",
        "n_before",
        (col("n_before") - col("n_rows")).alias("n_deleted"),
        col("n_rows").alias("n_after"),
        "min_id",
        "max_id",
    )


def cascade_delete_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade-delete the patients in the `remove` list and return per-table row counts before and after."""
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot, copy=STORE_TABLES, layout=BY_PATIENT)
    erasure.erase_patients(
        store, get_patients_in_list(snapshot.read("patient_lists"), "remove")
    )
    return _build_deletion_report(snapshot, store)


def cascade_delete_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade-delete the `surf` dataset and return per-table row counts before and after."""
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot, copy=STORE_TABLES, layout=BY_PATIENT)
    erasure.delete_dataset(store, "surf")
    return _build_deletion_report(snapshot, store)


def _migrate_and_profile(
    spark: SparkSession, folder: str, layout: Sequence[str]
) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot)
    maintenance.repartition_chunk_table(store, layout, snapshot)
    return partition_profile(store.read("data_chunks"), layout)


def partition_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Repartition the chunk table by signal type and profile each partition."""
    return _migrate_and_profile(spark, folder, BY_TYPE)


def partition_by_state_type(spark: SparkSession, folder: str) -> DataFrame:
    """Repartition the chunk table by seizure state and signal type, and profile each partition."""
    return _migrate_and_profile(spark, folder, BY_STATE_TYPE)


def partition_by_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Repartition the chunk table by patient, seizure state and signal type, and profile each partition."""
    return _migrate_and_profile(spark, folder, BY_PATIENT_STATE_TYPE)


def relabel_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute seizure states from the seizures table and return the changed chunks, read back from the store."""
    store = working_store(
        Snapshot(spark, folder), copy=["data_chunks", "seizures"], layout=BY_PATIENT
    )
    changes = maintenance.relabel_chunks(store).select("id", "old_state")
    updated_chunks = store.read("data_chunks").join(changes, "id")
    return updated_chunks.select(
        "id", "patient_id", "old_state", col("seizure_state").alias("new_state")
    )


def drop_rerun_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the chunks written by repeated loads and return the dropped duplicates."""
    store = working_store(
        Snapshot(spark, folder), copy=["data_chunks"], layout=BY_PATIENT
    )
    return maintenance.drop_rerun_chunks(store)


def trace_legacy_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the lineage columns of chunks with a null `sample_id` and read those chunks back from the store."""
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot, copy=["data_chunks", "samples"], layout=BY_PATIENT)
    maintenance.backfill_legacy_chunks(store)
    legacy_chunks = store.read("data_chunks").join(
        snapshot.read("data_chunks").filter(col("sample_id").isNull()), "id", "semi"
    )
    status = (
        when(col("patient_id").isNull(), "no_patient")
        .when(col("sample_id").isNull(), "mismatch")
        .otherwise("traced")
    )
    return legacy_chunks.select(
        "id", "patient_id", status.alias("status"), *LINEAGE_COLUMNS
    )


def unmix_legacy_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """De-interleave the channels of complete windows, write the repaired chunks and read them back."""
    repaired_chunks, _ = maintenance.repair_legacy_chunks(
        Snapshot(spark, folder), new_scratch_dir(spark, "unmixed")
    )
    return repaired_chunks.select(
        "id", "patient_id", *POSITION_KEYS, "seizure_state", "data_type", "data"
    )
