"""Seizure state labeling and timeline analysis of recordings and seizures."""

from pyspark.sql import DataFrame, SparkSession

from signalframe.operators import labels, timeline
from signalframe.schemas import SCHEMAS
from signalframe.session import configure_session

CANDIDATE_HORIZONS_SEC = (300, 900, 1800, 3600, 7200)


def match_ictal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chunks that overlap a seizure, with the earliest matching seizure's ID."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    seizures = spark.read.schema(SCHEMAS["seizures"]).parquet(
        f"{folder}/seizures.parquet"
    )
    return labels.match_ictal(chunks, seizures)


def match_preictal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chunks in the hour before a seizure, with the lead time to its onset."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    seizures = spark.read.schema(SCHEMAS["seizures"]).parquet(
        f"{folder}/seizures.parquet"
    )
    return labels.match_preictal(chunks, seizures)


def label_seizure_state(spark: SparkSession, folder: str) -> DataFrame:
    """Count each recording's seconds by seizure state from the catalog alone, without loading signal data."""
    configure_session(spark)
    samples = spark.read.schema(SCHEMAS["samples"]).parquet(f"{folder}/samples.parquet")
    seizures = spark.read.schema(SCHEMAS["seizures"]).parquet(
        f"{folder}/seizures.parquet"
    )
    return labels.count_window_states(samples, seizures)


def horizon_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each patient's class counts for preictal horizons from five minutes to two hours."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    seizures = spark.read.schema(SCHEMAS["seizures"]).parquet(
        f"{folder}/seizures.parquet"
    )
    return labels.sweep_horizons(chunks, seizures, CANDIDATE_HORIZONS_SEC)


def mixed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chunks whose one-second window spans a seizure state transition."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    seizures = spark.read.schema(SCHEMAS["seizures"]).parquet(
        f"{folder}/seizures.parquet"
    )
    return labels.find_ambiguous_windows(chunks, seizures)


def patient_seizures(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each patient's seizures by onset time."""
    configure_session(spark)
    seizures = spark.read.schema(SCHEMAS["seizures"]).parquet(
        f"{folder}/seizures.parquet"
    )
    return timeline.patient_seizures(seizures)


def patient_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each patient's recordings by start time."""
    configure_session(spark)
    samples = spark.read.schema(SCHEMAS["samples"]).parquet(f"{folder}/samples.parquet")
    return timeline.patient_samples(samples)


def recording_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute coverage, gaps and overlaps for each sequence of consecutive recording files."""
    configure_session(spark)
    samples = spark.read.schema(SCHEMAS["samples"]).parquet(f"{folder}/samples.parquet")
    return timeline.recording_continuity(samples)


def locate_seizures(spark: SparkSession, folder: str) -> DataFrame:
    """Find the recording file and frame that contain each seizure's onset."""
    configure_session(spark)
    seizures = spark.read.schema(SCHEMAS["seizures"]).parquet(
        f"{folder}/seizures.parquet"
    )
    samples = spark.read.schema(SCHEMAS["samples"]).parquet(f"{folder}/samples.parquet")
    return timeline.locate_seizures(seizures, samples)


def preictal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of the hour before each seizure is recorded and loaded."""
    configure_session(spark)
    seizures = spark.read.schema(SCHEMAS["seizures"]).parquet(
        f"{folder}/seizures.parquet"
    )
    samples = spark.read.schema(SCHEMAS["samples"]).parquet(f"{folder}/samples.parquet")
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    return timeline.preictal_coverage(seizures, samples, chunks)


def state_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each patient's chunks into contiguous episodes with the same stored seizure state."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    return timeline.state_episodes(chunks)
