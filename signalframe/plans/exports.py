"""Plans that select, paginate and export training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, size

from signalframe.functions.payloads import VALUE_BYTES
from signalframe.jobs import exports
from signalframe.operators import windows
from signalframe.operators.batching import PAGE_SIZE, PATIENT_BATCH_SIZE, page_index
from signalframe.operators.examples import STANDARDIZE
from signalframe.operators.legacy import LEGACY_PAYLOAD_WIDTH
from signalframe.operators.profiles import with_payload_statistics
from signalframe.operators.selection import (
    Selection,
    get_patients_in_list,
    lookup_chunks,
    select_chunks,
    compute_selection_sizes,
)
from signalframe.schemas import ECG, INTRACRANIAL_EEG, PREICTAL, SCHEMAS, SURFACE_EEG
from signalframe.session import new_scratch_dir, configure_session

SELECTIONS = {
    "default": Selection(),
    "ecg": Selection(types=[ECG]),
    "all": Selection(states=None),
}
BRAIN_SIGNALS = Selection(types=[INTRACRANIAL_EEG, SURFACE_EEG])
LONG_WINDOW_SEC = 5


def select_patient_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Select the non-ictal ECG chunks of the patients on the `study` list."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    patient_lists = spark.read.schema(SCHEMAS["patient_lists"]).parquet(
        f"{folder}/patient_lists.parquet"
    )
    selected = select_chunks(
        chunks, SELECTIONS["ecg"], get_patients_in_list(patient_lists, "study")
    )
    return selected.select("id", "patient_id", "seizure_state", "data_type", "data")


def select_cohort_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of all EEG chunks that a training run would use."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    return select_chunks(chunks, BRAIN_SIGNALS).select("id")


def lookup_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the requested chunks by id, flagging ids that are not found."""
    configure_session(spark)
    requests = spark.read.schema(SCHEMAS["chunk_requests"]).parquet(
        f"{folder}/chunk_requests.parquet"
    )
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    patients = spark.read.schema(SCHEMAS["patients"]).parquet(
        f"{folder}/patients.parquet"
    )
    datasets = spark.read.schema(SCHEMAS["datasets"]).parquet(
        f"{folder}/datasets.parquet"
    )
    return lookup_chunks(requests, chunks, patients, datasets)


def selection_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count the examples, pages and mini-batches per patient for each of `SELECTIONS`."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    patients = spark.read.schema(SCHEMAS["patients"]).parquet(
        f"{folder}/patients.parquet"
    )
    return compute_selection_sizes(
        chunks, patients, SELECTIONS, PAGE_SIZE, PATIENT_BATCH_SIZE
    )


def page_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the page index for the training selection across all patients, with a shuffled read order."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    return page_index(select_chunks(chunks))


def export_patient_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Export each patient's examples in shuffled pages and batches, and return each example's position."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    examples = exports.export_patient_batches(chunks, new_scratch_dir(spark, "batches"))
    position_columns = ("page", "page_offset", "ordinal", "batch")
    return examples.select(
        "id",
        "patient_id",
        "seizure_state",
        "data_type",
        size("values").alias("n_values"),
        *position_columns,
    )


def export_token_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Export all examples as batches of byte tokens, and return each batch's size and checksums."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    examples = exports.export_token_batches(chunks, new_scratch_dir(spark, "tokens"))
    aggregates = [
        count("*").cast("int").alias("n_examples"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        count_if(col("label") == PREICTAL).cast("int").alias("n_preictal"),
        F.sum("n_values").alias("n_tokens"),
        coalesce(F.sum(col("value_sum").cast("long")), lit(0)).alias("token_sum"),
        coalesce(F.sum(col("ramp_sum").cast("long")), lit(0)).alias("ramp_sum"),
    ]
    return (
        with_payload_statistics(examples, "value_sum", "ramp_sum", of="tokens")
        .groupBy("batch")
        .agg(*aggregates)
    )


def transform_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Export standardized training examples and return summary statistics for each."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    examples = exports.export_transformed(
        chunks, new_scratch_dir(spark, "examples"), STANDARDIZE
    )
    return with_payload_statistics(
        examples, "min_value", "max_value", "line_length", of="values"
    ).drop("n_nonfinite")


def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the binary payloads into a table of arrays, and return each chunk's statistics or quarantine reason."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    decoded, quarantined = exports.export_decoded(
        chunks, new_scratch_dir(spark, "decoded")
    )
    stat_names = ("first_value", "last_value", "min_value", "max_value", "ramp_sum")
    stats = with_payload_statistics(
        decoded.select("id", lit("ok").alias("status"), "values"),
        *stat_names,
        of="values",
    )
    return stats.unionByName(
        quarantined.select("id", "status"), allowMissingColumns=True
    )


def rewindow_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Export five-second chunks built from the stored one-second chunks."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    rewindowed = windows.rewindow_chunks(
        chunks, LONG_WINDOW_SEC, LEGACY_PAYLOAD_WIDTH * VALUE_BYTES
    )
    output_path = new_scratch_dir(spark, "windows")
    rewindowed.write.parquet(output_path)
    return spark.read.parquet(output_path)
