"""Plans that ingest raw headers and seizure lists into the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from signalframe.jobs import catalog as jobs
from signalframe.jobs.raw_trees import write_routed_annotations
from signalframe.operators import catalog, discovery
from signalframe.operators.headers import (
    accepted_headers,
    header_problems,
    parse_headers,
)
from signalframe.operators.seizure_lists import (
    parse_seizure_lines,
    filter_patient_seizure_lists,
)
from signalframe.operators.summary import catalog_summary
from signalframe.plans import working_store
from signalframe.schemas import CATALOG_TABLES, SCHEMAS
from signalframe.session import new_scratch_dir, configure_session
from signalframe.sources.snapshot import Snapshot, Tables


def discover_patients(spark: SparkSession, folder: str) -> DataFrame:
    """List the delivery's patient folders, with the reason for any that cannot be loaded."""
    configure_session(spark)
    header_files = spark.read.schema(SCHEMAS["header_files"]).parquet(
        f"{folder}/header_files.parquet"
    )
    seizure_lists = spark.read.schema(SCHEMAS["seizure_lists"]).parquet(
        f"{folder}/seizure_lists.parquet"
    )
    return discovery.discover_patients(header_files, seizure_lists)


def discover_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """List the delivery's headers and whether each has a matching binary file."""
    configure_session(spark)
    header_files = spark.read.schema(SCHEMAS["header_files"]).parquet(
        f"{folder}/header_files.parquet"
    )
    signal_files = spark.read.schema(SCHEMAS["signal_files"]).parquet(
        f"{folder}/signal_files.parquet"
    )
    return discovery.discover_recordings(header_files, signal_files)


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the headers and return the accepted ones as typed rows."""
    configure_session(spark)
    header_files = spark.read.schema(SCHEMAS["header_files"]).parquet(
        f"{folder}/header_files.parquet"
    )
    return accepted_headers(parse_headers(header_files))


def validate_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Report every missing or mistyped header field so it can be fixed before loading."""
    configure_session(spark)
    header_files = spark.read.schema(SCHEMAS["header_files"]).parquet(
        f"{folder}/header_files.parquet"
    )
    return header_problems(parse_headers(header_files))


def read_seizure_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each seizure list line into an interval, or report why it is invalid."""
    configure_session(spark)
    seizure_lists = spark.read.schema(SCHEMAS["seizure_lists"]).parquet(
        f"{folder}/seizure_lists.parquet"
    )
    return parse_seizure_lines(filter_patient_seizure_lists(seizure_lists)).drop("line")


def _summarize_catalog(store: Tables) -> DataFrame:
    return catalog_summary(
        *map(store.read, ("patients", "datasets", "samples", "seizures"))
    )


def ingest_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivery into an empty catalog and summarize each stored patient."""
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot)
    jobs.load_catalog(store, snapshot)
    return _summarize_catalog(store)


def merge_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivery into a copy of the catalog and report the changes per patient."""
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot, copy=CATALOG_TABLES)
    merge_results = jobs.load_catalog(store, snapshot)
    patients = _summarize_catalog(store).join(merge_results, "patient_id", "left")
    return patients.select(
        "patient_id",
        when(col("action") == "new", "inserted")
        .when(col("action") == "known", "merged")
        .otherwise("untouched")
        .alias("action"),
        coalesce("n_updated", lit(0)).alias("n_updated"),
        coalesce("n_inserted", lit(0)).alias("n_inserted"),
        "n_samples",
        "n_seizures",
        "first_start_ts",
    )


def register_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Register the delivery's datasets and patients in a copy of the catalog."""
    snapshot = Snapshot(spark, folder)
    return jobs.register_patients(
        working_store(snapshot, copy=["datasets", "patients"]), snapshot
    )


def append_seizures(spark: SparkSession, folder: str) -> DataFrame:
    """Append the delivered seizures of registered patients to a copy of the seizures table and return all its rows."""
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot, copy=["seizures", "patients"])
    previous_max_id = jobs.append_seizures(store, snapshot.read("seizure_lists"))
    return store.read("seizures").select(
        "*", (col("id") > previous_max_id).alias("is_new")
    )


def route_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Route the separately fetched seizure lists to their patient folders."""
    configure_session(spark)
    fetched_lists = spark.read.schema(SCHEMAS["fetched_lists"]).parquet(
        f"{folder}/fetched_lists.parquet"
    )
    header_files = spark.read.schema(SCHEMAS["header_files"]).parquet(
        f"{folder}/header_files.parquet"
    )
    return write_routed_annotations(
        fetched_lists, header_files, new_scratch_dir(spark, "annotations")
    )


def classify_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the electrode and signal type for each channel of each recording."""
    configure_session(spark)
    samples = spark.read.schema(SCHEMAS["samples"]).parquet(f"{folder}/samples.parquet")
    patients = spark.read.schema(SCHEMAS["patients"]).parquet(
        f"{folder}/patients.parquet"
    )
    datasets = spark.read.schema(SCHEMAS["datasets"]).parquet(
        f"{folder}/datasets.parquet"
    )
    return catalog.classify_channels(samples, patients, datasets)


def attach_electrodes(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each chunk with its recording file, electrode and dataset."""
    configure_session(spark)
    chunks = spark.read.schema(SCHEMAS["data_chunks"]).parquet(
        f"{folder}/data_chunks.parquet"
    )
    samples = spark.read.schema(SCHEMAS["samples"]).parquet(f"{folder}/samples.parquet")
    patients = spark.read.schema(SCHEMAS["patients"]).parquet(
        f"{folder}/patients.parquet"
    )
    datasets = spark.read.schema(SCHEMAS["datasets"]).parquet(
        f"{folder}/datasets.parquet"
    )
    enriched = catalog.attach_dataset(
        catalog.attach_electrodes(chunks, samples), patients, datasets
    )
    return enriched.select("id", "rec_id", "data_file", "electrode", "dataset")
