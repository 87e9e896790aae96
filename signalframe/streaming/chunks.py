"""Streaming jobs that ingest, count and label chunks."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    hour,
    least,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from signalframe.functions import div
from signalframe.functions.times import MICROS_PER_SECOND, to_micros
from signalframe.jobs.settings import resolve_load_settings, get_stored_settings
from signalframe.jobs.waves import SignalLoad, StoredRecordings
from signalframe.operators.labels import has_timeline_position, label_chunks
from signalframe.operators.recordings import (
    SignalSettings,
    validate_recordings,
    without_budget,
)
from signalframe.operators.rejects import to_rejected_rows
from signalframe.schemas import ICTAL, NONE, SIDE_TABLE_PARTITION_KEYS
from signalframe.session import run_in_parallel
from signalframe.sources.filesystem import scratch_table
from signalframe.sources.pruning import KeyFilter
from signalframe.sources.store import Change, Store
from signalframe.streaming.sink import write_stream_to_store

# Number of `chunk_labels` partitions that patient-days are bucketed into.
N_DAY_GROUPS = 32

# Number of `chunk_counts` partitions that patients are bucketed into. Prime, since ids often share trailing digits.
N_PATIENT_GROUPS = 31

_DAY_US = 86_400 * MICROS_PER_SECOND


def ingest_arrivals(
    signal_files: DataFrame,
    store: Store,
    settings: SignalSettings | None = None,
    wave_bytes: int | None = None,
) -> DataStreamWriter:
    """Ingest each incoming file as chunks, for every recording at its path that has no chunks yet.

    Each recording gets a row in `load_report`, and uncatalogued files are quarantined. No error budget applies,
    since files arrive in any order. A backlog of more than a few minutes' work is committed in batches (waves).
    """
    settings = resolve_load_settings(store, settings)

    def load_batch(batch_df: DataFrame) -> DataFrame:
        recordings_df = scratch_table(
            validate_recordings(store, batch_df, settings, only_arrived=True)
        )
        seizures_df = store.read("seizures")
        stored_recordings = StoredRecordings(store)
        SignalLoad(
            store,
            recordings_df,
            without_budget,
            batch_df,
            seizures_df,
            settings,
            stored_recordings,
        ).run(wave_bytes, min_waves=1)
        return batch_df.select("path").join(
            recordings_df.select(col("data_file").alias("path")), "path", "anti"
        )

    def quarantine(unmatched_df: DataFrame, change: Change) -> None:
        change.append(
            "rejected_files", to_rejected_rows(unmatched_df, lit("uncatalogued"))
        )

    return write_stream_to_store(
        signal_files, store, "signals", quarantine, prepare=load_batch
    )


def _with_patient_group(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "patient_group", pmod("patient_id", N_PATIENT_GROUPS).cast("int")
    )


def count_chunks(chunks: DataFrame, store: Store) -> DataStreamWriter:
    """Incrementally update `chunk_counts` per patient, recorded hour, type and state.

    The table is partitioned into a fixed number of patient buckets; a micro-batch rewrites only its patients' buckets.
    """
    if store.layout("chunk_counts") != (
        partition_cols := SIDE_TABLE_PARTITION_KEYS["chunk_counts"]
    ):
        with store.change() as change:
            change.replace(
                "chunk_counts",
                _with_patient_group(store.read("chunk_counts")),
                partition_cols,
            )
    key_cols = ["patient_id", "hour_ts", "data_type", "seizure_state"]
    hour_ts = col("chunk_start_ts").cast("date").cast(
        "timestamp_ntz"
    ) + make_dt_interval(lit(0), hour("chunk_start_ts"))

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        new_counts_df = scratch_table(
            batch_df.groupBy(*key_cols).agg(
                count("*").alias("n_chunks"), F.max("id").alias("max_id")
            )
        )
        partitions = store.partitions_of(
            "chunk_counts", _with_patient_group(new_counts_df)
        )
        grouped = (
            store.read("chunk_counts", partitions)
            .drop("patient_group")
            .unionByName(new_counts_df)
            .groupBy(*key_cols)
        )
        aggs = [F.sum("n_chunks").alias("n_chunks"), F.max("max_id").alias("max_id")]
        change.overwrite(
            "chunk_counts", partitions, _with_patient_group(grouped.agg(*aggs))
        )

    return write_stream_to_store(
        chunks.withColumn("hour_ts", hour_ts).select(*key_cols, "id"),
        store,
        "counts",
        process_batch,
    )


def _epoch_day(micros: Column) -> Column:
    return div(micros - pmod(micros, _DAY_US), _DAY_US)


def _day_group(patient_col: str, day: Column) -> Column:
    """Assign a patient's days to buckets round-robin, starting at an offset hashed from the patient id."""
    return pmod(F.hash(patient_col) + day, N_DAY_GROUPS).cast("int").alias("day_group")


def _with_day_group(chunks: DataFrame) -> DataFrame:
    return chunks.select(
        "*", _day_group("patient_id", _epoch_day(to_micros("chunk_start_ts")))
    )


def _get_affected_day_groups(
    seizures: DataFrame, settings: SignalSettings
) -> DataFrame:
    """Return the `day_group` of each day on which a chunk overlapping a seizure or its preictal horizon may start."""
    first_day = _epoch_day(
        to_micros("onset_ts")
        - (settings.horizon_sec + settings.window_sec) * MICROS_PER_SECOND
    )
    last_day = least(
        _epoch_day(to_micros(greatest("onset_ts", "offset_ts"))),
        first_day + N_DAY_GROUPS - 1,
    )
    return seizures.withColumn("day", explode(sequence(first_day, last_day))).select(
        _day_group("pat_id", col("day"))
    )


def label_arrivals(
    chunks: DataFrame, seizures: DataFrame, store: Store
) -> DataStreamWriter:
    """Maintain each chunk's `state` in `chunk_labels`, including for late-arriving seizure annotations.

    New chunks are labelled against all known seizures. New seizures are upserted by id and applied to
    existing labels, which can only be upgraded: from none to preictal, or to ictal.

    The table is partitioned into a fixed number of patient-day buckets, sorted by patient and time. A new seizure is
    checked against its patient's rows in the buckets it can affect, and only buckets with an upgrade are rewritten.
    """
    if store.layout("chunk_labels") != SIDE_TABLE_PARTITION_KEYS["chunk_labels"]:
        with store.change() as change:
            change.replace(
                "chunk_labels",
                _with_day_group(store.read("chunk_labels")),
                SIDE_TABLE_PARTITION_KEYS["chunk_labels"],
            )
    chunk_events_df = chunks.filter(has_timeline_position()).select(
        struct("id", "patient_id", "chunk_start_ts").alias("chunk")
    )
    events_df = chunk_events_df.unionByName(
        seizures.select(struct("*").alias("seizure")), allowMissingColumns=True
    )
    settings = get_stored_settings(store)
    assign_labels = partial(
        label_chunks, horizon_sec=settings.horizon_sec, window_sec=settings.window_sec
    )

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        new_chunks_df = batch_df.filter(col("chunk").isNotNull()).select("chunk.*")
        new_seizures_df = scratch_table(
            batch_df.filter(col("seizure").isNotNull())
            .select("seizure.*")
            .hint("rebalance")
        )
        change.upsert("seizures", new_seizures_df, ["id"])

        def label_new_chunks() -> None:
            existing_df = KeyFilter(
                new_chunks_df.select(col("patient_id").alias("pat_id"))
            ).keep(store.read("seizures"))
            change.append(
                "chunk_labels",
                assign_labels(
                    _with_day_group(new_chunks_df),
                    existing_df.unionByName(new_seizures_df),
                ),
            )

        def upgrade_labels(labels_df: DataFrame) -> DataFrame:
            old_state = col("old_state")
            new_state = col("state")
            relabelled_df = assign_labels(
                labels_df.withColumnRenamed("state", "old_state"), new_seizures_df
            )
            return relabelled_df.withColumn(
                "state",
                when((old_state == ICTAL) | (new_state == NONE), old_state).otherwise(
                    new_state
                ),
            )

        def update_existing_labels() -> None:
            if store.has_files("chunk_labels"):
                candidate_partitions = store.partitions_of(
                    "chunk_labels", _get_affected_day_groups(new_seizures_df, settings)
                )
                patient_filter = KeyFilter(
                    new_seizures_df.select(col("pat_id").alias("patient_id"))
                )
                relabelled_df = upgrade_labels(
                    patient_filter.keep(
                        store.read("chunk_labels", candidate_partitions)
                    )
                )
                changed_partitions = store.partitions_of(
                    "chunk_labels",
                    relabelled_df.filter(col("state") != col("old_state")),
                )
                change.overwrite(
                    "chunk_labels",
                    changed_partitions,
                    upgrade_labels(store.read("chunk_labels", changed_partitions)),
                )

        run_in_parallel(store.spark, label_new_chunks, update_existing_labels)

    return write_stream_to_store(events_df, store, "labels", process_batch)
