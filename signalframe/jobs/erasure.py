"""Jobs that delete patient data.

Each job is a single atomic store change, so an interrupted job leaves no orphaned rows and is safe to rerun.
No chunks are rewritten if the store is partitioned by patient.

Deleted rows disappear from the tables immediately, but files from earlier runs remain on disk. Each job therefore
returns the obsolete paths: the deletion is complete only once they have been purged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from signalframe.functions.parsing import patient_id_from_path
from signalframe.operators.selection import (
    Patients,
    filter_by_patients,
    to_patient_ids_df,
    patients_outside_cohort,
)
from signalframe.schemas import BY_PATIENT
from signalframe.sources.filesystem import scratch_table
from signalframe.sources.store import Change, Store

_CHUNK_TABLE_NAMES = ("data_chunks", "rejected_chunks", "loaded_samples")
_REPORT_TABLES = (
    "load_report",
    "header_progress",
    "chunk_counts",
    "chunk_labels",
    "untraced_patients",
)

# For each table with patient data, the column that identifies the patient: either an id or a path containing it.
_PATIENT_KEY_COLUMNS = {
    "patients": "id",
    **dict.fromkeys(["samples", "seizures", "sessions"], "pat_id"),
    **dict.fromkeys([*_CHUNK_TABLE_NAMES, *_REPORT_TABLES], "patient_id"),
}
_PATIENT_PATH_COLUMNS = {
    "rejected_files": "path",
    "ready_recordings": "stem",
    "waiting_files": "stem",
}


def delete_patient_chunks(store: Store, patients: Patients) -> list[str]:
    """Delete the patients' chunks, including quarantined ones, but keep their catalog rows."""
    patient_ids = to_patient_ids_df(store.spark, patients)
    with store.change() as change:
        for table in _CHUNK_TABLE_NAMES:
            change.delete(table, patient_ids)
    return store.obsolete_paths()


def prune_to_cohort(store: Store, cohort: Patients) -> tuple[DataFrame, list[str]]:
    """Delete the chunks of catalogued patients outside `cohort`. Returns those patients and the obsolete paths."""
    # Partitions are never empty, so when partitioned by patient, listing them finds patients with chunks without a scan.
    is_partitioned_by_patient = store.layout("data_chunks")[:1] == BY_PATIENT
    loaded_patients = (
        store.partitions("data_chunks")
        if is_partitioned_by_patient
        else store.read("data_chunks")
    )
    excluded_patients = scratch_table(
        patients_outside_cohort(store.read("patients"), loaded_patients, cohort)
    )
    return excluded_patients, delete_patient_chunks(store, excluded_patients)


def _cascade_delete(store: Store, change: Change, patient_ids: DataFrame) -> None:
    for table, key_column in _PATIENT_KEY_COLUMNS.items():
        change.delete(table, patient_ids.toDF(key_column))
    for table, path_column in _PATIENT_PATH_COLUMNS.items():
        if store.has_files(table):
            with_patient_id = store.read(table).withColumn(
                "patient_id", patient_id_from_path(path_column)
            )
            change.delete(
                table,
                filter_by_patients(
                    with_patient_id, patient_ids.toDF("patient_id")
                ).select(path_column),
            )


def erase_patients(store: Store, patients: Patients) -> list[str]:
    """Delete the patients and their recordings, seizures, chunks and reports, even if they are not in the catalog."""
    with store.change() as change:
        _cascade_delete(store, change, to_patient_ids_df(store.spark, patients))
    return store.obsolete_paths()


def delete_dataset(store: Store, name: str) -> list[str]:
    """Delete all datasets that match `name` exactly, cascading to their patients and all dependent rows."""
    dataset_ids = store.read("datasets").filter(col("name") == name).select("id")
    patient_ids = (
        store.read("patients")
        .join(dataset_ids.toDF("dataset_id"), "dataset_id", "semi")
        .select("id")
    )
    with store.change() as change:
        change.delete("datasets", dataset_ids)
        _cascade_delete(store, change, patient_ids)
    return store.obsolete_paths()
