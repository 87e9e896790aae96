"""Jobs that load binary recordings into the chunk table and build a store from a raw delivery."""

import operator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from signalframe.jobs.catalog import add_new_patients, load_catalog
from signalframe.jobs.maintenance import relabel_chunks
from signalframe.jobs.settings import resolve_load_settings
from signalframe.jobs.waves import SignalLoad, ResumableReload, StoredRecordings
from signalframe.operators.catalog import patient_datasets
from signalframe.operators.integrity import find_key_violations
from signalframe.operators.profiles import with_payload_statistics
from signalframe.operators.recordings import (
    SignalSettings,
    apply_error_budget,
    validate_recordings,
)
from signalframe.operators.selection import Patients, filter_by_patients
from signalframe.operators.summary import GROUP_KEYS
from signalframe.session import materialize
from signalframe.sources.filesystem import scratch_table, temporary_tables
from signalframe.sources.snapshot import Tables
from signalframe.sources.store import Store

_PENDING_EXTENSION_KEY = "unfinished_extension"


def load_signals(
    store: Store,
    delivery: Tables,
    settings: SignalSettings | None = None,
    replace: bool = False,
    patients: Patients | None = None,
    only_arrived: bool = False,
    wave_bytes: int | None = None,
    catalog: Tables | None = None,
) -> DataFrame:
    """Load the delivered recordings as labelled chunks, optionally restricted to `patients`.

    Chunks are committed in waves (batches) of a few minutes' work, or of about `wave_bytes` of raw signal. Recordings
    that already have chunks are kept, so rerunning an interrupted load resumes after its last committed wave.

    With `replace`, each delivered patient's existing chunks are instead replaced atomically. Other patients are not
    affected. An interrupted replacement also resumes, reporting only the remaining recordings, unless the store or a
    file's size or modification time has changed in the meantime.

    A catalogued file that is missing from the delivery is a fault. For incremental deliveries, `only_arrived` ignores
    missing files and preserves their chunks, even with `replace`. `catalog` overrides the store's own catalog.

    Returns this load's rows of `load_report`: each recording's `fault` and its `action`, which is `loaded`,
    `kept`, `failed`, or `skipped` if its patient exceeded the error budget.
    """
    settings = resolve_load_settings(store, settings)
    catalog = catalog or store
    signal_files = delivery.read("signal_files")
    seizures = catalog.read("seizures")
    assign_status = partial(apply_error_budget, max_faults=settings.max_faults)
    with temporary_tables(store.spark):
        validated_df = scratch_table(
            filter_by_patients(
                validate_recordings(catalog, signal_files, settings, only_arrived),
                patients,
            )
        )
        if replace:
            fingerprint_inputs = (
                validated_df,
                seizures,
                signal_files.select("path", "modified_ts"),
            )
            load_state = ResumableReload(
                store,
                "sample_id" if only_arrived else "patient_id",
                settings,
                fingerprint_inputs,
            )
            validated_df = load_state.remaining(validated_df)
        else:
            load_state = StoredRecordings(store)
        load = SignalLoad(
            store,
            validated_df,
            assign_status,
            signal_files,
            seizures,
            settings,
            load_state,
        )
        load.run(wave_bytes)
        return materialize(load.report)


@dataclass(frozen=True)
class _CatalogIdRangeView:
    """A view of a store's catalog that filters samples and seizures to the given inclusive id ranges."""

    store: Store
    id_ranges: dict[str, list[list[int]]]

    def read(self, name: str) -> DataFrame:
        range_filters = [
            col("id").between(min_id, max_id)
            for min_id, max_id in self.id_ranges.get(name, ())
        ]
        return self.store.read(name).filter(
            reduce(operator.or_, range_filters or [lit(True)])
        )


def extend_store(
    spark: SparkSession,
    delivery: Tables,
    location: str,
    settings: SignalSettings | None = None,
    exclude: Patients = (),
    wave_bytes: int | None = None,
) -> DataFrame:
    """Append new patients' catalog rows and chunks to an existing store without modifying existing rows.

    New patients are loaded from the delivery only, ignoring any orphaned rows with their ids. The store keeps no
    record of erased patients, so `exclude` any whose folders are still delivered. Rerun to resume after an interruption.

    Returns this load's rows of `load_report`, like `load_signals`.
    """
    store = Store.open(spark, location)
    settings = resolve_load_settings(store, settings)
    pending_ranges = store.properties.get(_PENDING_EXTENSION_KEY, {})
    with temporary_tables(spark), store.change() as change:
        stored_recordings = StoredRecordings(store)
        catalog_files = map(delivery.read, ["header_files", "seizure_lists"])
        new_ranges = add_new_patients(
            store, change, *catalog_files, exclude, stored_recordings.ids
        )
        stored_recordings.save(change)
        change.properties[_PENDING_EXTENSION_KEY] = {
            name: [*pending_ranges.get(name, []), id_range]
            for name, id_range in new_ranges.items()
        }
    catalog = _CatalogIdRangeView(store, store.properties[_PENDING_EXTENSION_KEY])
    report = load_signals(
        store, delivery, settings, wave_bytes=wave_bytes, catalog=catalog
    )
    with store.change() as change:
        del change.properties[_PENDING_EXTENSION_KEY]
    return report


def verify_keys(store: Store) -> None:
    """Raise `ValueError` if any of the five tables has a duplicate primary key or a dangling foreign key."""
    violations = find_key_violations(store).take(5)
    if violations:
        raise ValueError(
            f"the store at {store.location} has broken keys, such as {violations}"
        )


def build_store(
    spark: SparkSession,
    delivery: Tables,
    location: str,
    settings: SignalSettings | None = None,
    reset: bool = False,
    wave_bytes: int | None = None,
) -> DataFrame:
    """Load a delivery's catalog and signals, then verify and summarize the result.

    With `reset`, an existing store's tables are dropped and `Store.obsolete_paths` lists its files.
    Otherwise, existing chunks are kept and relabelled.
    Every stage is idempotent, so restarting after an interruption between stages produces the same store.

    Returns `n_chunks`, `n_samples` and the payloads' `mean_value` per patient, signal type and state.
    """
    store = Store.create(spark, location, reset=reset)
    load_catalog(store, delivery)
    if store.has_files("data_chunks"):
        relabel_chunks(store)
    load_signals(store, delivery, settings, wave_bytes=wave_bytes)
    verify_keys(store)
    aggregates = [
        count("*").alias("n_chunks"),
        count_distinct("sample_id").alias("n_samples"),
        (F.sum("value_sum") / F.sum("n_values")).alias("mean_value"),
    ]
    stats_df = (
        with_payload_statistics(store.read("data_chunks"), "value_sum")
        .groupBy(*GROUP_KEYS)
        .agg(*aggregates)
    )
    summary_df = patient_datasets(store.read("patients"), store.read("datasets")).join(
        stats_df, "patient_id", "left"
    )
    return summary_df.select(
        *GROUP_KEYS, "dataset", "n_chunks", "n_samples", "mean_value"
    ).fillna(0, ["n_chunks", "n_samples"])
