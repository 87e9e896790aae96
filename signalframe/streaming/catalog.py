"""Streaming jobs that update the catalog while a file transfer is in progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    left,
    length,
    lit,
    pmod,
    size,
    struct,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from signalframe.functions.times import micros_between
from signalframe.jobs.catalog import add_seizures, merge_delivery
from signalframe.operators.headers import (
    accepted_headers,
    parse_headers,
    rejected_headers,
)
from signalframe.operators.ordering import assign_ids
from signalframe.operators.seizure_lists import (
    get_valid_seizures,
    parse_seizure_lines,
    filter_patient_seizure_lists,
    get_rejected_lines,
)
from signalframe.operators.timeline import SESSION_GAP_SEC, recording_sessions
from signalframe.session import materialize
from signalframe.sources.delivery import with_file_size
from signalframe.sources.filesystem import scratch_table
from signalframe.sources.pruning import KeyFilter
from signalframe.sources.store import Change, Store
from signalframe.streaming.sink import write_stream_to_store

_N_FOLDER_GROUPS = 64


def follow_delivery(
    header_files: DataFrame, seizure_lists: DataFrame, store: Store
) -> DataStreamWriter:
    """Merge incoming files into the catalog with the same rules as `load_catalog`, including patients and datasets."""
    files_df = header_files.select("*", lit(True).alias("is_header")).union(
        seizure_lists.select("*", lit(False))
    )

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        merge_delivery(
            store,
            change,
            batch_df.filter(col("is_header")),
            batch_df.filter(~col("is_header")),
        )

    return write_stream_to_store(files_df, store, "catalog", process_batch)


def _update_progress(parsed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return updated progress totals for the patients in `parsed_df`."""
    new_df = parsed_df.withColumn("accepted", size("problems") == 0).select(
        "patient_id",
        col("accepted").cast("int").alias("n_accepted"),
        (~col("accepted")).cast("int").alias("n_rejected"),
        when(col("accepted"), col("duration_in_sec"))
        .otherwise(0)
        .alias("recorded_sec"),
        when(col("accepted"), col("start_ts")).alias("first_start_ts"),
        when(col("accepted"), col("start_ts")).alias("last_start_ts"),
    )
    existing_df = KeyFilter(parsed_df.select("patient_id")).keep(stored_df)
    sums = (
        F.sum(name).alias(name) for name in ("n_accepted", "n_rejected", "recorded_sec")
    )
    aggs = [
        *sums,
        F.min("first_start_ts").alias("first_start_ts"),
        F.max("last_start_ts").alias("last_start_ts"),
    ]
    return existing_df.unionByName(new_df).groupBy("patient_id").agg(*aggs)


def catalog_headers(header_files: DataFrame, store: Store) -> DataStreamWriter:
    """Append accepted headers to `samples`, quarantine the rest, and upsert `header_progress` per patient.

    Every header is processed regardless of its folder. Patients are not registered; use `follow_delivery` for that.
    """

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        parsed_df = materialize(parse_headers(batch_df))
        samples_df = assign_ids(
            accepted_headers(parsed_df), ["path"], after=store.max_id("samples")
        )
        change.append("samples", samples_df.withColumnRenamed("patient_id", "pat_id"))
        change.append("rejected_files", rejected_headers(parsed_df))
        change.upsert(
            "header_progress",
            _update_progress(parsed_df, store.read("header_progress")),
            ["patient_id"],
        )

    return write_stream_to_store(header_files, store, "headers", process_batch)


def collect_seizures(seizure_lists: DataFrame, store: Store) -> DataStreamWriter:
    """Append new intervals to `seizures`, deduplicated per patient, and quarantine invalid lines.

    Deduplication uses an anti join against the table itself, so the stream has no unbounded state.
    """
    key_cols = ["pat_id", "onset_ts", "offset_ts"]

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        lines_df = materialize(
            parse_seizure_lines(filter_patient_seizure_lists(batch_df))
        )
        first_line = F.min(
            struct("path", "line_no", "onset_sample", "offset_sample")
        ).alias("line")
        deduped_df = (
            get_valid_seizures(lines_df)
            .groupBy(*key_cols)
            .agg(first_line)
            .select(*key_cols, "line.*")
        )
        existing_df = KeyFilter(
            lines_df.select(col("patient_id").alias("pat_id"))
        ).keep(store.read("seizures"))
        add_seizures(
            store,
            change,
            deduped_df.join(existing_df.select(*key_cols).distinct(), key_cols, "anti"),
        )
        change.append("rejected_files", get_rejected_lines(lines_df))

    return write_stream_to_store(seizure_lists, store, "seizure_lists", process_batch)


def pair_files(
    header_files: DataFrame, signal_files: DataFrame, store: Store
) -> DataStreamWriter:
    """Append a recording to `ready_recordings` once its header and its binary file have both arrived.

    An unmatched file is buffered in `waiting_files` until its counterpart arrives. That table is partitioned by a hash
    bucket of the patient folder, and each micro-batch rewrites only the buckets that received files.
    """
    stem = left("path", length("path") - 5).alias("stem")
    headers_df = header_files.filter(col("path").endswith(".head")).select(
        stem, col("modified_ts").alias("header_ts")
    )
    signals_df = with_file_size(signal_files).filter(col("path").endswith(".data"))
    signals_df = signals_df.select(
        stem, col("modified_ts").alias("signal_ts"), col("n_bytes").alias("data_bytes")
    )
    bucket = pmod(F.hash(substring_index("stem", "/", 2)), _N_FOLDER_GROUPS).alias(
        "folder_group"
    )
    aggs = [
        F.max(name).alias(name) for name in ("header_ts", "signal_ts", "data_bytes")
    ]
    timing_cols = {
        "ready_ts": greatest("header_ts", "signal_ts"),
        "wait_us": micros_between("header_ts", "signal_ts"),
    }

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        new_files_df = scratch_table(batch_df.select("*", bucket))
        partitions = store.partitions_of("waiting_files", new_files_df)
        files_df = store.read("waiting_files", partitions).unionByName(new_files_df)
        recordings_df = (
            files_df.groupBy("folder_group", "stem").agg(*aggs).withColumns(timing_cols)
        )
        change.append(
            "ready_recordings", recordings_df.filter(col("wait_us").isNotNull())
        )
        change.overwrite(
            "waiting_files", partitions, recordings_df.filter(col("wait_us").isNull())
        )

    return write_stream_to_store(
        headers_df.unionByName(signals_df, allowMissingColumns=True),
        store,
        "pairs",
        process_batch,
    )


def track_sessions(
    samples: DataFrame, store: Store, gap_sec: int = SESSION_GAP_SEC
) -> DataStreamWriter:
    """Update `sessions` incrementally, merging new files into existing sessions without rereading old files."""

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        existing_df = KeyFilter(batch_df.select("pat_id")).keep(store.read("sessions"))
        change.delete("sessions", batch_df.select("pat_id"))
        change.append("sessions", recording_sessions(batch_df, existing_df, gap_sec))

    return write_stream_to_store(samples, store, "sessions", process_batch)
