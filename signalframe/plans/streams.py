"""Plans that replay the snapshot's tables through the streaming jobs, across multiple batches and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from signalframe.operators.profiles import with_payload_statistics
from signalframe.plans import working_store
from signalframe.schemas import BY_PATIENT, CATALOG_TABLES, ICTAL, NONE, PREICTAL
from signalframe.sources.snapshot import Snapshot
from signalframe.streaming.catalog import (
    catalog_headers,
    collect_seizures,
    pair_files,
    track_sessions,
)
from signalframe.streaming.chunks import count_chunks, ingest_arrivals, label_arrivals
from signalframe.streaming.inbox import replay


def stream_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog headers as they arrive and return the ingestion progress per patient."""
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot)
    replay(catalog_headers, store, header_files=snapshot.read("header_files"))
    return store.read("header_progress")


def stream_seizure_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest seizure lists as they arrive and return the newly inserted seizures."""
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot, copy=["seizures"])
    previous_max_id = store.max_id("seizures")
    replay(collect_seizures, store, seizure_lists=snapshot.read("seizure_lists"))
    return (
        store.read("seizures")
        .filter(col("id") > previous_max_id)
        .select(col("pat_id").alias("patient_id"), "onset_ts", "offset_ts")
    )


def stream_pair_files(spark: SparkSession, folder: str) -> DataFrame:
    """Mark each recording as ready once its header and signal files have arrived, and return the ready recordings."""
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot)
    replay(
        pair_files,
        store,
        header_files=snapshot.read("header_files"),
        signal_files=snapshot.read("signal_files"),
    )
    return store.read("ready_recordings")


def stream_recording_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize recordings that are catalogued out of order and return the monitoring sessions."""
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot)
    replay(track_sessions, store, samples=snapshot.read("samples"))
    return store.read("sessions")


def stream_signal_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each binary file as it arrives and return chunk statistics per recording."""
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot, copy=CATALOG_TABLES, layout=BY_PATIENT)
    replay(ingest_arrivals, store, signal_files=snapshot.read("signal_files"))
    state_by_column = {"n_none": NONE, "n_ictal": ICTAL, "n_preictal": PREICTAL}
    count_exprs = (
        count_if(col("seizure_state") == state).alias(name)
        for name, state in state_by_column.items()
    )
    agg_exprs = [
        *count_exprs,
        (F.sum("value_sum") / F.sum("n_values")).alias("mean_value"),
    ]
    chunk_stats = (
        with_payload_statistics(store.read("data_chunks"), "value_sum")
        .groupBy("sample_id")
        .agg(*agg_exprs)
    )
    report = store.read("load_report").select("sample_id", "patient_id", "fault")
    return report.join(chunk_stats, "sample_id", "left").fillna(
        0, list(state_by_column)
    )


def stream_chunk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally count chunks by patient, hour, signal type and seizure state, and return the counts."""
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot)
    replay(count_chunks, store, data_chunks=snapshot.read("data_chunks").drop("data"))
    return store.read("chunk_counts").drop("patient_group")


def stream_late_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Label chunks on arrival, relabel them on late-arriving seizure annotations and return the final labels."""
    snapshot = Snapshot(spark, folder)
    store = working_store(snapshot)
    chunks = snapshot.read("data_chunks").drop("data")
    replay(
        label_arrivals, store, data_chunks=chunks, seizures=snapshot.read("seizures")
    )
    return store.read("chunk_labels").select(
        "id", "patient_id", col("state").alias("final_state")
    )
