"""Plans that decode binary recordings into readings and frames and ingest them as chunks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit, when

from signalframe.functions import div
from signalframe.functions.payloads import VALUE_BYTES
from signalframe.jobs import signals as jobs
from signalframe.jobs.erasure import erase_patients
from signalframe.operators import recordings, signals
from signalframe.operators.catalog import attach_electrodes
from signalframe.operators.profiles import with_payload_statistics
from signalframe.operators.recordings import SignalSettings
from signalframe.operators.selection import filter_by_patients
from signalframe.plans import working_store
from signalframe.schemas import BY_PATIENT, ICTAL, PREICTAL, SCHEMAS, STORE_TABLES
from signalframe.session import new_scratch_dir, configure_session
from signalframe.sources.filesystem import scratch_table
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.store import Store

SLOW_SIGNED_WINDOWS = SignalSettings(
    rate_hz=64, window_sec=2, horizon_sec=1800, signed=True
)

# Tables whose ids are generated at load time, mapped to their patient id column.
_NUMBERED_TABLES = {
    "samples": "pat_id",
    "seizures": "pat_id",
    "data_chunks": "patient_id",
}


def error_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each delivered recording as ok, failed, or skipped because the error budget was exceeded."""
    snapshot = Snapshot(spark, folder)
    settings = SignalSettings()
    validation_results = recordings.validate_recordings(
        snapshot, snapshot.read("signal_files"), settings
    )
    statuses = recordings.apply_error_budget(
        scratch_table(validation_results), settings.max_faults
    )
    return statuses.select("sample_id", "patient_id", "fault", "status")


def audit_signal_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each delivered binary file's size with the size expected from the catalog."""
    configure_session(spark)
    signal_files = spark.read.schema(SCHEMAS["signal_files"]).parquet(
        f"{folder}/signal_files.parquet"
    )
    samples = spark.read.schema(SCHEMAS["samples"]).parquet(f"{folder}/samples.parquet")
    return recordings.audit_signal_files(signal_files, samples)


def read_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Decode recordings into one row per reading and write the undecodable recordings to a report."""
    configure_session(spark)
    samples = spark.read.schema(SCHEMAS["samples"]).parquet(f"{folder}/samples.parquet")
    signal_files = spark.read.schema(SCHEMAS["signal_files"]).parquet(
        f"{folder}/signal_files.parquet"
    )
    recordings.find_undecodable_recordings(samples, signal_files).write.parquet(
        new_scratch_dir(spark, "undecodable")
    )
    return signals.read_signal(samples, signal_files)


def profile_signed_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each channel's range of signed, calibrated values and its number of sign flips."""
    configure_session(spark)
    samples = spark.read.schema(SCHEMAS["samples"]).parquet(f"{folder}/samples.parquet")
    signal_files = spark.read.schema(SCHEMAS["signal_files"]).parquet(
        f"{folder}/signal_files.parquet"
    )
    return signals.profile_signed_signal(samples, signal_files)


def decimate_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample every recording to 256 Hz."""
    configure_session(spark)
    samples = spark.read.schema(SCHEMAS["samples"]).parquet(f"{folder}/samples.parquet")
    signal_files = spark.read.schema(SCHEMAS["signal_files"]).parquet(
        f"{folder}/signal_files.parquet"
    )
    return signals.decimate_signal(samples, signal_files)


def normalize_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample every recording to 256 Hz and scale each frame to unit norm, producing the input to chunking."""
    configure_session(spark)
    samples = spark.read.schema(SCHEMAS["samples"]).parquet(f"{folder}/samples.parquet")
    signal_files = spark.read.schema(SCHEMAS["signal_files"]).parquet(
        f"{folder}/signal_files.parquet"
    )
    return signals.decimate_signal(samples, signal_files, normalize=True)


def encode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Export unfiltered recordings as binary-encoded, one-second, single-channel chunks."""
    configure_session(spark)
    samples = spark.read.schema(SCHEMAS["samples"]).parquet(f"{folder}/samples.parquet")
    signal_files = spark.read.schema(SCHEMAS["signal_files"]).parquet(
        f"{folder}/signal_files.parquet"
    )
    windows = signals.window_signal(samples, signal_files)
    output_path = new_scratch_dir(spark, "exchange")
    windows.write.parquet(output_path)
    return spark.read.parquet(output_path)


def describe_chunks(chunks: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each chunk's position, electrode and labels, with summary statistics instead of its payload."""
    # Materialize first, or hot-key detection before a large join would scan every patient's files a second time.
    chunk_stats = scratch_table(
        with_payload_statistics(chunks, "first_value", "value_sum", "ramp_sum")
    )
    metadata_cols = (
        "sample_id",
        "chunk_index",
        "channel_index",
        "id",
        "patient_id",
        "electrode",
        "chunk_start_ts",
    )
    mean_value = (col("value_sum") / col("n_values")).alias("mean_value")
    return attach_electrodes(chunk_stats, samples).select(
        *metadata_cols,
        "seizure_state",
        "data_type",
        "n_values",
        "first_value",
        mean_value,
        "ramp_sum",
    )


def _ingest_and_describe(
    spark: SparkSession, folder: str, settings: SignalSettings
) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot)
    jobs.load_signals(store, snapshot, settings, catalog=snapshot)
    return describe_chunks(store.read("data_chunks"), snapshot.read("samples"))


def ingest_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered recordings into an empty chunk table and summarize each stored chunk."""
    return _ingest_and_describe(spark, folder, SignalSettings()).drop("n_values")


def ingest_signals_with_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Load and summarize recordings using signed readings, two-second windows at 64 Hz and a 30-minute horizon."""
    return _ingest_and_describe(spark, folder, SLOW_SIGNED_WINDOWS)


def resume_signal_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load the recordings that have no chunks yet and return chunk counts per delivered recording."""
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot, copy=STORE_TABLES, layout=BY_PATIENT)
    report = jobs.load_signals(store, snapshot)
    agg_exprs = [
        count("*").alias("n_chunks"),
        count_if(col("seizure_state") == ICTAL).alias("n_ictal"),
        count_if(col("seizure_state") == PREICTAL).alias("n_preictal"),
        F.min("id").alias("first_id"),
    ]
    chunk_counts = store.read("data_chunks").groupBy("sample_id").agg(*agg_exprs)
    report_with_counts = report.select("sample_id", "patient_id", "action").join(
        chunk_counts, "sample_id", "left"
    )
    return report_with_counts.fillna(0, ["n_chunks", "n_ictal", "n_preictal"])


def replace_patient_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the delivered patients' chunks in a copy of the chunk table and return chunk and value counts."""
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot, copy=STORE_TABLES, layout=BY_PATIENT)
    reloaded_patients = (
        jobs.load_signals(store, snapshot, replace=True)
        .select("patient_id", lit(True).alias("reloaded"))
        .distinct()
    )
    group_keys = ["patient_id", "seizure_state", "data_type"]
    agg_exprs = [
        count("*").alias("n_chunks"),
        coalesce(F.sum(div(length("data"), VALUE_BYTES)), lit(0)).alias("n_values"),
    ]
    counts = (
        store.read("data_chunks")
        .groupBy(*group_keys)
        .agg(*agg_exprs)
        .join(reloaded_patients, "patient_id", "left")
    )
    return counts.select(
        *group_keys,
        col("reloaded").isNotNull().alias("replaced"),
        "n_chunks",
        "n_values",
    )


def rebuild_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build a complete store using only the raw delivery and return its summary."""
    return jobs.build_store(
        spark, Snapshot(spark, folder), new_scratch_dir(spark, "store"), reset=True
    )


def extend_store(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the patient with each table's max-id row, load the delivery's new patients and count rows per patient.

    Deleted ids are never reused, so any final row with an id up to the previous maximum is a retained row.
    """
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot, copy=STORE_TABLES, layout=BY_PATIENT)
    max_ids = {table: store.max_id(table) for table in _NUMBERED_TABLES}
    max_id_patient_dfs = [
        snapshot.read(table).filter(col("id") == max_ids[table]).select(key)
        for table, key in _NUMBERED_TABLES.items()
    ]
    erased_patients = scratch_table(
        reduce(DataFrame.union, max_id_patient_dfs).toDF("patient_id")
    )
    erase_patients(store, erased_patients)
    excluded_patients = filter_by_patients(
        snapshot.read("patients").select(col("id").alias("patient_id")), erased_patients
    )
    jobs.extend_store(spark, snapshot, store.location, exclude=excluded_patients)
    extended_store = Store.open(spark, store.location)

    def tag_rows_by_stage(table: str) -> DataFrame:
        columns = (
            lit(table).alias("table_name"),
            col(_NUMBERED_TABLES[table]).alias("patient_id"),
            "id",
        )
        final_rows = extended_store.read(table).select(
            *columns,
            when(col("id") > max_ids[table], "added").otherwise("kept").alias("stage"),
        )
        return final_rows.union(snapshot.read(table).select(*columns, lit("before")))

    count_exprs = (
        count_if(col("stage") == stage).alias(f"n_{stage}")
        for stage in ("before", "kept", "added")
    )
    grouped = reduce(DataFrame.union, map(tag_rows_by_stage, _NUMBERED_TABLES)).groupBy(
        "table_name", "patient_id"
    )
    return grouped.agg(
        *count_exprs,
        F.min(when(col("stage") == "added", col("id"))).alias("first_new_id"),
    )
