"""Summary statistics, data profiling and data quality checks for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from signalframe.operators import integrity, profiles, summary, widths
from signalframe.schemas import SCHEMAS
from signalframe.session import configure_session
from signalframe.sources.snapshot import Snapshot

PERCENTS = (1, 25, 50, 75, 99)


def chunk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count chunks by patient, signal type and seizure state."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    patients = spark.read.schema(SCHEMAS["patients"]).parquet(
        f"{folder}/patients.parquet"
    )
    datasets = spark.read.schema(SCHEMAS["datasets"]).parquet(
        f"{folder}/datasets.parquet"
    )
    return summary.chunk_summary(chunks, patients, datasets)


def chunk_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up patient, chunk and group counts to the patient, dataset and overall levels."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    patients = spark.read.schema(SCHEMAS["patients"]).parquet(
        f"{folder}/patients.parquet"
    )
    datasets = spark.read.schema(SCHEMAS["datasets"]).parquet(
        f"{folder}/datasets.parquet"
    )
    return summary.chunk_totals(chunks, patients, datasets)


def patient_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the patients in each dataset."""
    configure_session(spark)
    patients = spark.read.schema(SCHEMAS["patients"]).parquet(
        f"{folder}/patients.parquet"
    )
    datasets = spark.read.schema(SCHEMAS["datasets"]).parquet(
        f"{folder}/datasets.parquet"
    )
    return summary.patient_counts(patients, datasets)


def seizure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and distinct seizures per patient."""
    configure_session(spark)
    patients = spark.read.schema(SCHEMAS["patients"]).parquet(
        f"{folder}/patients.parquet"
    )
    seizures = spark.read.schema(SCHEMAS["seizures"]).parquet(
        f"{folder}/seizures.parquet"
    )
    return summary.seizure_counts(patients, seizures)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proportion of chunks in each seizure state, per patient and overall."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    return summary.class_balance(chunks)


def payload_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile invalid payloads, constant signals and value ranges by patient, signal type and seizure state."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    return profiles.payload_profile(chunks)


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of the stored values by signal type and seizure state."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    return profiles.estimate_value_quantiles(chunks, PERCENTS)


def approx_distinct_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of patients, recordings and recorded seconds per class."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    return profiles.estimate_distinct_counts(chunks)


def check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows that violate integrity constraints."""
    return integrity.check_integrity(Snapshot(spark, folder))


def reconcile_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each recording's stored chunks against the chunks expected from its header."""
    configure_session(spark)
    samples = spark.read.schema(SCHEMAS["samples"]).parquet(f"{folder}/samples.parquet")
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    return integrity.reconcile_chunks(samples, chunks)


def payload_widths(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct payload lengths and classify each as valid or corrupt."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    return widths.payload_widths(chunks)
