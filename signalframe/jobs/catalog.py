"""Jobs that load a delivery's patients, headers and seizure lists into the catalog.

Invalid input is quarantined in the store's `rejected_files` table with a reason and never fails the load.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count_if, lit, when

from signalframe.functions.parsing import patient_folder
from signalframe.joins import join_lookup
from signalframe.operators.catalog import compare_with_catalog
from signalframe.operators.discovery import discover_patients, find_misplaced_files
from signalframe.operators.headers import (
    accepted_headers,
    parse_headers,
    rejected_headers,
)
from signalframe.operators.ordering import assign_ids
from signalframe.operators.rejects import to_rejected_rows
from signalframe.operators.seizure_lists import (
    SEIZURE_COLUMNS,
    get_valid_seizures,
    parse_seizure_lines,
    filter_patient_seizure_lists,
    get_rejected_lines,
    get_unreadable_lists,
)
from signalframe.operators.selection import Patients, fetch_by_id, to_patient_ids_df
from signalframe.session import run_in_parallel, create_local_df, materialize
from signalframe.sources.filesystem import scratch_table
from signalframe.sources.snapshot import Tables
from signalframe.sources.store import Change, Store

_LOADABLE_ACTIONS = ("new", "known")


def register_datasets(
    store: Store, change: Change, names: Iterable[str]
) -> dict[str, int]:
    """Insert missing datasets in alphabetical order and return a mapping of each given name to its lowest id."""
    names = sorted(set(names))
    if not all(names):
        raise ValueError("a dataset needs a name")
    existing_ids, max_id = {}, store.max_id("datasets")
    if names and store.has_files("datasets"):
        min_id_exprs = [F.min(when(col("name") == name, col("id"))) for name in names]
        min_ids = store.read("datasets").agg(*min_id_exprs).first()
        existing_ids = {
            name: stored_id
            for name, stored_id in zip(names, min_ids)
            if stored_id is not None
        }
    new_ids = {
        name: new_id
        for new_id, name in enumerate(
            (name for name in names if name not in existing_ids), max_id + 1
        )
    }
    if new_ids:
        rows = [{"id": new_id, "name": name} for name, new_id in new_ids.items()]
        change.append(
            "datasets", create_local_df(store.spark, rows, "id bigint, name string")
        )
    return {**existing_ids, **new_ids}


def _classify_folders(
    store: Store, header_files: DataFrame, seizure_lists: DataFrame
) -> DataFrame:
    folders = discover_patients(header_files, seizure_lists)
    return scratch_table(
        compare_with_catalog(folders, store.read("patients"), store.read("datasets"))
    )


def _join_to_folders(files: DataFrame, folders: DataFrame, how: str) -> DataFrame:
    files_with_folder = files.withColumn("folder", patient_folder("path"))
    return join_lookup(
        files_with_folder, folders.select("folder"), "folder", how, spread_by="path"
    )


def _insert_patients_and_datasets(
    store: Store, change: Change, folders: DataFrame
) -> DataFrame:
    """Insert new patients and their datasets. Returns `folders` with `dataset_id` populated for those patients."""
    dataset_names = (
        folders.filter(col("action") == "new").agg(collect_set("dataset")).first()[0]
    )
    dataset_id = col("dataset_id")
    for name, registered_id in register_datasets(store, change, dataset_names).items():
        dataset_id = when(
            (col("action") == "new") & (col("dataset") == name), registered_id
        ).otherwise(dataset_id)
    folders = folders.withColumn("dataset_id", dataset_id)
    if dataset_names:
        change.append(
            "patients",
            folders.filter(col("action") == "new").select(
                col("patient_id").alias("id"), "dataset_id"
            ),
        )
    return folders


def register_patients(store: Store, delivery: Tables) -> DataFrame:
    """Insert a delivery's new patients and datasets. Returns its patients marked `new`, `known` or `conflict`."""
    folders = _classify_folders(
        store, delivery.read("header_files"), delivery.read("seizure_lists")
    )
    with store.change() as change:
        return _insert_patients_and_datasets(store, change, folders).filter(
            col("action").isin(*_LOADABLE_ACTIONS, "conflict")
        )


def _upsert_samples(store: Store, change: Change, headers: DataFrame) -> DataFrame:
    existing = store.read("samples").select(
        "id", col("pat_id").alias("patient_id"), "data_file"
    )
    join_keys = ["patient_id", "data_file"]
    updates = join_lookup(existing, headers, join_keys)
    inserts = headers.join(existing.select(*join_keys).distinct(), join_keys, "anti")
    upserts = updates.unionByName(inserts, allowMissingColumns=True).select(
        "*", col("id").isNull().alias("is_new")
    )
    samples = assign_ids(upserts, ["path", "id"], after=store.max_id("samples"))
    change.upsert("samples", samples.withColumnRenamed("patient_id", "pat_id"), ["id"])
    count_exprs = [
        count_if(~col("is_new")).alias("n_updated"),
        count_if("is_new").alias("n_inserted"),
    ]
    return samples.groupBy("patient_id").agg(*count_exprs)


def add_seizures(store: Store, change: Change, seizures: DataFrame) -> int:
    """Append valid seizures, assigning ids in path and line order. Returns the previous maximum id."""
    max_id = store.max_id("seizures")
    change.append("seizures", assign_ids(seizures, ["path", "line_no"], after=max_id))
    return max_id


def _replace_seizures(
    store: Store, change: Change, patients: DataFrame, seizures: DataFrame
) -> None:
    """Replace the stored seizures of `patients`. Patients whose seizures are unchanged keep their seizure ids."""
    if store.has_files("seizures"):
        columns = ["pat_id", *SEIZURE_COLUMNS]
        existing = join_lookup(
            store.read("seizures"),
            patients.select("patient_id").toDF("pat_id"),
            "pat_id",
            "semi",
        )
        deltas = existing.select(*columns, lit(-1).alias("copies")).union(
            seizures.select(*columns, lit(1))
        )
        differences = (
            deltas.groupBy(*columns)
            .agg(F.sum("copies").alias("copies"))
            .filter(col("copies") != 0)
        )
        changed_patients = materialize(differences.select("pat_id").distinct())
        change.delete("seizures", changed_patients)
        seizures = join_lookup(
            seizures, changed_patients, "pat_id", "semi", spread_by="line_no"
        )
    add_seizures(store, change, seizures)


def _quarantine_rejects(
    change: Change, delivered_dfs: list[DataFrame], rejected_dfs: list[DataFrame]
) -> None:
    """Write the delivery's rejects to `rejected_files`, replacing any earlier rows for the delivered paths."""
    change.delete(
        "rejected_files",
        reduce(DataFrame.union, (df.select("path") for df in delivered_dfs)),
    )
    change.append(
        "rejected_files", reduce(DataFrame.union, rejected_dfs).hint("rebalance")
    )


class _ParsedDelivery:
    """A delivery's parsed headers and seizure lines, and its patient folders classified against the catalog."""

    def __init__(self, store: Store, header_files: DataFrame, seizure_lists: DataFrame):
        self._files = header_files, seizure_lists
        self.lists = filter_patient_seizure_lists(seizure_lists).filter(
            col("content").isNotNull()
        )
        self.folders, self._headers, self._lines = run_in_parallel(
            store.spark,
            lambda: _classify_folders(store, header_files, seizure_lists),
            lambda: materialize(parse_headers(header_files)),
            lambda: materialize(parse_seizure_lines(self.lists)),
        )

    def headers_in(self, folders: DataFrame) -> DataFrame:
        return _join_to_folders(accepted_headers(self._headers), folders, "semi")

    def seizures_in(self, folders: DataFrame) -> DataFrame:
        return _join_to_folders(get_valid_seizures(self._lines), folders, "semi")

    def quarantine_rejects(self, change: Change) -> None:
        rejected_folders = self.folders.filter(~col("action").isin(*_LOADABLE_ACTIONS))
        rejected_dfs = [
            to_rejected_rows(rejected_folders, col("action"), path="folder"),
            to_rejected_rows(
                _join_to_folders(
                    find_misplaced_files(*self._files), rejected_folders, "anti"
                ),
                lit("misplaced"),
            ),
            rejected_headers(self._headers),
            get_unreadable_lists(self._files[1]),
            get_rejected_lines(self._lines),
        ]
        _quarantine_rejects(
            change,
            [self.folders.select(col("folder").alias("path")), *self._files],
            rejected_dfs,
        )


def merge_delivery(
    store: Store, change: Change, header_files: DataFrame, seizure_lists: DataFrame
) -> DataFrame:
    """Merge a delivery into the catalog within an existing change. See `load_catalog`."""
    parsed = _ParsedDelivery(store, header_files, seizure_lists)
    loadable = parsed.folders.filter(col("action").isin(*_LOADABLE_ACTIONS))
    upsert_counts, *_ = run_in_parallel(
        store.spark,
        lambda: _upsert_samples(store, change, parsed.headers_in(loadable)),
        lambda: _replace_seizures(
            store,
            change,
            _join_to_folders(parsed.lists, loadable, "semi"),
            parsed.seizures_in(loadable),
        ),
        lambda: _insert_patients_and_datasets(store, change, parsed.folders),
        lambda: parsed.quarantine_rejects(change),
    )
    return (
        loadable.select("patient_id", "action")
        .join(upsert_counts, "patient_id", "left")
        .fillna(0)
    )


def add_new_patients(
    store: Store,
    change: Change,
    header_files: DataFrame,
    seizure_lists: DataFrame,
    exclude: Patients = (),
    loaded_sample_ids: DataFrame | None = None,
) -> dict[str, list[int]]:
    """Append patients not yet in the catalog, except those in `exclude`, with their recordings and seizures.

    Pass `loaded_sample_ids` (the `sample_id` of every loaded recording) to avoid scanning the chunk table.

    Returns the inclusive id ranges of the new `samples` and `seizures`.
    """
    parsed = _ParsedDelivery(store, header_files, seizure_lists)
    new_folders = parsed.folders.filter(col("action") == "new").join(
        to_patient_ids_df(store.spark, exclude), "patient_id", "anti"
    )
    headers = parsed.headers_in(new_folders)
    seizures = parsed.seizures_in(new_folders)
    _insert_patients_and_datasets(store, change, new_folders)
    # Start above every id referenced by a chunk, so that a new recording cannot inherit orphaned chunks.
    referenced_ids = (
        store.read("data_chunks") if loaded_sample_ids is None else loaded_sample_ids
    )
    max_referenced_id = referenced_ids.select(
        coalesce(F.max("sample_id"), lit(0))
    ).first()[0]
    max_sample_id = max(store.max_id("samples"), max_referenced_id)
    change.append(
        "samples",
        assign_ids(headers, ["path"], after=max_sample_id).withColumnRenamed(
            "patient_id", "pat_id"
        ),
    )
    max_seizure_id = add_seizures(store, change, seizures)
    parsed.quarantine_rejects(change)
    return {
        "samples": [max_sample_id + 1, max_sample_id + headers.count()],
        "seizures": [max_seizure_id + 1, max_seizure_id + seizures.count()],
    }


def load_catalog(store: Store, delivery: Tables) -> DataFrame:
    """Merge a delivery into an empty or existing catalog.

    New patients are inserted, recordings are upserted by patient and data file, and a patient's seizure list
    replaces their stored seizures, so the load is idempotent. Chunks are not modified: relabel them after a
    seizure list changes, and reload the patient after a header changes.

    Returns the loaded patients: `patient_id`, `action` (`new` or `known`), `n_updated` and `n_inserted`.
    """
    with store.change() as change:
        return merge_delivery(
            store, change, delivery.read("header_files"), delivery.read("seizure_lists")
        )


def append_seizures(
    store: Store,
    seizure_lists: DataFrame | None = None,
    patient_id: int | None = None,
    list_file: str | None = None,
) -> int:
    """Append seizures for catalogued patients, from a delivery's lists or from a single patient's list file.

    Seizures are not deduplicated, and stored chunks keep their labels until they are relabelled. Returns the
    previous maximum seizure id; all new seizures have higher ids.
    """
    if (patient_id is None) != (list_file is None):
        raise ValueError("a patient id and a list file must be given together")
    if (seizure_lists is None) == (list_file is None):
        raise ValueError("give either a delivery's lists or one patient's list file")
    if seizure_lists is None:
        fetch_by_id(store.read("patients"), patient_id)
        # Build a synthetic path from the file name and patient id, so that erasing the patient also finds these rejects.
        path = lit(f"{list_file.replace('/', ':')}/pat_{int(patient_id)}/seizure_list")
        seizure_lists = (
            store.spark.read.text(list_file, wholetext=True)
            .toDF("content")
            .withColumn("path", path)
        )
    parsed = parse_seizure_lines(filter_patient_seizure_lists(seizure_lists))
    known_patients = store.read("patients").select(
        col("id").alias("patient_id"), lit(True).alias("catalogued")
    )
    is_unknown_patient = (col("status") == "ok") & col("catalogued").isNull()
    status = when(is_unknown_patient, "unknown_patient").otherwise(col("status"))
    joined = join_lookup(
        parsed, known_patients, "patient_id", "left", spread_by="line_no"
    )
    lines = materialize(joined.withColumn("status", status))
    with store.change() as change:
        max_id = add_seizures(store, change, get_valid_seizures(lines))
        _quarantine_rejects(
            change,
            [seizure_lists],
            [get_unreadable_lists(seizure_lists), get_rejected_lines(lines)],
        )
    return max_id
