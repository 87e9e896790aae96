"""Test that store transactions are atomic and that a store deletes only the files it wrote."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, col, lit, raise_error

from signalframe import joins
from signalframe.jobs import erasure, maintenance
from signalframe.jobs.signals import extend_store, verify_keys
from signalframe.operators.rejects import to_rejected_rows
from signalframe.plans import working_store
from signalframe.plans import maintenance as maintenance_plans
from signalframe.plans import signals as signal_plans
from signalframe.schemas import (
    BY_PATIENT,
    BY_PATIENT_STATE_TYPE,
    BY_STATE_TYPE,
    BY_TYPE,
    CHUNK_COLUMNS,
    STORE_TABLES,
)
from signalframe.sources import pruning
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.store import Store, Table
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    timestamp_at,
    list_data_files,
    make_file_row,
    make_header,
    local_path,
    count_shuffles_with_column,
    purge,
    rows,
    sample,
    make_seizure,
    settings,
    table,
    write_snapshot,
)

CHUNKS = [
    {
        "id": i,
        "patient_id": [1, 2, None][i % 3],
        "seizure_state": 0,
        "data_type": [0, 1, 1, 9][i % 4],
        "data": bytes([i]),
    }
    | {
        "sample_id": 1,
        "chunk_index": i // 2,
        "channel_index": 0,
        "chunk_start_ts": timestamp_at(i),
    }
    for i in range(12)
]
TABLES = {
    "datasets": [{"id": 1, "name": "inv"}],
    "patients": [{"id": 1, "dataset_id": 1}, {"id": 2, "dataset_id": 1}],
    "samples": [sample(1, 1), sample(2, 2)],
    "seizures": [make_seizure(1, 1, 3, 3)],
    "data_chunks": CHUNKS,
}


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    return Snapshot(
        spark, write_snapshot(tmp_path_factory.mktemp("tables with spaces"), TABLES)
    )


def read_stored_payloads(store: Store) -> list[bytes]:
    files = list_data_files(store.location, "data_chunks")
    return sorted(
        data
        for path in files
        for data in pq.ParquetFile(path).read()["data"].to_pylist()
    )


def stop(*_):
    raise KeyboardInterrupt


def test_new_store_has_empty_tables_with_expected_schemas(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.open(spark, str(tmp_path))
    store = Store.create(spark, str(tmp_path))
    assert {
        name: dict(store.read(name).dtypes) for name in STORE_TABLES
    } == STORE_TABLES
    assert store.read("data_chunks").isEmpty() and store.max_id("samples") == 0


def test_reopened_store_preserves_rows_and_schemas(spark, snapshot, tmp_path):
    maintenance.import_tables(Store.create(spark, str(tmp_path / "my store")), snapshot)
    store = Store.open(spark, str(tmp_path / "my store"))
    store.check_schemas()
    verify_keys(store)
    assert store.read("data_chunks").dtypes == list(CHUNK_COLUMNS.items())
    assert all(
        rows(store.read(name)) == rows(snapshot.read(name)) for name in STORE_TABLES
    )


def test_writes_one_file_per_patient_and_detects_corruption(spark, tmp_path):
    # The payload and corruption are synthetic. The payload has no repeated bytes, so compression leaves it unchanged.
    payload = bytes(range(200))
    store = Store.create(spark, str(tmp_path), BY_PATIENT)
    with store.change() as txn:
        txn.append(
            "data_chunks", table(spark, "data_chunks", [{**CHUNKS[0], "data": payload}])
        )
    [path] = list_data_files(store.location)
    assert list(path.parent.iterdir()) == [path] and rows(
        store.read("data_chunks"), "data"
    ) == [(payload,)]
    path.write_bytes(path.read_bytes().replace(payload[90:110], bytes(20), 1))
    with pytest.raises(Exception, match="CRC checksum verification failed"):
        store.read("data_chunks").collect()


def test_detects_files_with_mismatched_schema(snapshot):
    store = working_store(snapshot, copy=["patients"])
    [path] = list_data_files(store.location)
    pq.write_table(
        pq.ParquetFile(path)
        .read()
        .rename_columns(["id", "site"])
        .replace_schema_metadata(),
        path.parent / "x.parquet",
    )
    with pytest.raises(ValueError, match="patients"):
        store.check_schemas()


@pytest.mark.parametrize(
    "patient", [{"id": 1, "dataset_id": 1}, {"id": 3, "dataset_id": 9}]
)
def test_duplicate_ids_and_orphan_rows_fail_key_verification(spark, snapshot, patient):
    store = working_store(snapshot, copy=["datasets", "patients"])
    with store.change() as txn:
        txn.append("patients", table(spark, "patients", [patient]))
    with pytest.raises(ValueError, match="broken keys"):
        verify_keys(store)


def test_create_drops_existing_tables_only_on_reset(spark, snapshot):
    location = working_store(snapshot, copy=["patients"]).location
    assert Store.create(spark, location).read("patients").count() == 2
    assert Store.create(spark, location, reset=True).read("patients").count() == 0


def test_failed_write_rolls_back_transaction(spark, snapshot):
    store = working_store(snapshot, copy=["patients"])
    files_before = list_data_files(store.location)
    with pytest.raises(Exception, match="disk full"), store.change() as txn:
        txn.delete("patients", spark.range(2))
        txn.append(
            "samples",
            snapshot.read("samples").withColumn("id", raise_error("disk full")),
        )
    assert Store.open(spark, store.location).read("patients").count() == 2
    assert list_data_files(store.location) == files_before


def test_stale_writer_is_rejected(spark, snapshot):
    store = working_store(snapshot)
    stale_store = Store.open(spark, store.location)
    maintenance.import_tables(store, snapshot, ["patients"])
    with pytest.raises(FileExistsError):
        maintenance.import_tables(stale_store, snapshot, ["datasets"])


def test_transaction_cannot_rewrite_table_twice(spark, snapshot):
    with pytest.raises(ValueError, match="only once"), working_store(
        snapshot
    ).change() as txn:
        txn.delete("patients", spark.range(1))
        txn.delete("patients", spark.range(2))


@pytest.mark.parametrize(
    "layout, listed_keys",
    [((), 9), ((), 0), (BY_TYPE, 9), (BY_PATIENT, 9), (BY_PATIENT_STATE_TYPE, 0)],
)
def test_deleted_payloads_are_removed_from_data_files(
    spark, snapshot, monkeypatch, layout, listed_keys
):
    monkeypatch.setattr(pruning, "MAX_LISTED_KEYS", listed_keys)
    store = working_store(snapshot, copy=["data_chunks"], layout=layout)
    expected_df = snapshot.read("data_chunks").filter("NOT patient_id <=> 1")
    for _ in range(2):
        erasure.delete_patient_chunks(store, [1, 1, 77])
        assert rows(Store.open(spark, store.location).read("data_chunks")) == rows(
            expected_df
        )
        assert read_stored_payloads(store) == [
            data for (data,) in rows(expected_df, "data")
        ]


def test_other_patients_files_are_not_rewritten(snapshot):
    store = working_store(snapshot, copy=STORE_TABLES, layout=BY_PATIENT)
    unaffected_files = {
        path
        for path in list_data_files(store.location)
        if path.parent.name != "patient_id=1"
    }
    erasure.delete_patient_chunks(store, [])
    erasure.delete_patient_chunks(store, [1])
    assert list_data_files(store.location) == unaffected_files
    assert not list(local_path(store.location).rglob("patient_id=1"))


@pytest.fixture
def scanned(monkeypatch) -> list[str]:
    """Record the name of each table whose files are listed by `Table.scan`."""
    table_names, original_scan = [], Table.scan
    monkeypatch.setattr(
        Table,
        "scan",
        lambda self, *args: table_names.append(self.name) or original_scan(self, *args),
    )
    return table_names


@pytest.mark.parametrize("layout", [BY_PATIENT, BY_PATIENT_STATE_TYPE, BY_TYPE])
def test_cohort_pruning_skips_chunk_scan_when_partitioned_by_patient(
    spark, snapshot, scanned, layout
):
    store = Store.open(
        spark,
        working_store(
            snapshot, copy=["data_chunks", "patients"], layout=layout
        ).location,
    )
    scanned.clear()
    assert [rows(erasure.prune_to_cohort(store, [2])[0]) for _ in range(2)] == [
        [(1, 1)],
        [],
    ]
    assert ("data_chunks" in scanned) == (layout == BY_TYPE)
    assert rows(store.read("data_chunks")) == rows(
        snapshot.read("data_chunks").filter("NOT patient_id <=> 1")
    )


def test_import_tracks_max_id_without_scanning_patient_partitions(snapshot, scanned):
    store = working_store(snapshot, copy=["data_chunks"], layout=BY_PATIENT)
    assert store.max_id("data_chunks") == 11 and scanned == []


def test_large_import_sorts_with_more_shuffle_partitions(spark, snapshot, monkeypatch):
    def import_and_count_files() -> int:
        with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            store = working_store(snapshot, copy=["data_chunks"], layout=BY_PATIENT)
        assert rows(store.read("data_chunks")) == rows(snapshot.read("data_chunks"))
        return len(list_data_files(store.location))

    assert import_and_count_files() == 3
    monkeypatch.setattr(joins, "_estimated_bytes", lambda df: 1 << 30)
    assert import_and_count_files() >= 8


def test_extend_store_reads_existing_chunks_once_and_never_reuses_referenced_ids(
    spark, tmp_path, monkeypatch
):
    existing_tables = {
        **TABLES,
        "data_chunks": [*CHUNKS, {**CHUNKS[0], "id": 50, "sample_id": 70}],
    }
    store = working_store(
        Snapshot(spark, write_snapshot(tmp_path / "old", existing_tables)),
        copy=STORE_TABLES,
        layout=BY_PATIENT,
    )
    tables_read, original_read = [], Store.read
    monkeypatch.setattr(
        Store,
        "read",
        lambda self, name, *args: tables_read.append(name)
        or original_read(self, name, *args),
    )
    for patient_id, sample_id in (3, 71), (4, 72):
        stem = f"inv/pat_{patient_id}/adm_1/rec_1/1"
        files = {
            "header_files": [make_file_row(f"{stem}.head", make_header())],
            "signal_files": [make_file_row(f"{stem}.data", bytes(2048))],
        }
        report = extend_store(
            spark,
            Snapshot(spark, write_snapshot(tmp_path / str(patient_id), files)),
            store.location,
        )
        assert rows(report, "sample_id", "action") == [(sample_id, "loaded")]
    assert tables_read.count("data_chunks") == 1


def test_obsolete_files_from_previous_runs_are_listed_but_not_deleted(spark, snapshot):
    store = Store.open(
        spark, working_store(snapshot, copy=["data_chunks"], layout=BY_PATIENT).location
    )
    files_before = list_data_files(store.location)
    erasure.delete_patient_chunks(store, [1])
    assert list_data_files(store.location) == files_before
    obsolete_dirs = {
        path
        for path in map(local_path, store.obsolete_paths())
        if path.parent.name != "_manifests"
    }
    assert obsolete_dirs == {
        path.parent for path in files_before if path.parent.name == "patient_id=1"
    }

    purge(store.obsolete_paths())
    purged_store = Store.open(spark, store.location)
    assert (
        purged_store.read("data_chunks").count() == 8
        and purged_store.obsolete_paths() == []
    )


def test_imported_source_files_are_never_modified(snapshot):
    contents_before = {
        path: path.read_bytes() for path in list_data_files(snapshot.folder)
    }
    store = working_store(snapshot, copy=STORE_TABLES)
    erasure.delete_dataset(store, "inv")
    assert [store.read(name).count() for name in STORE_TABLES] == [0, 0, 0, 0, 4]
    assert {
        path: path.read_bytes() for path in list_data_files(snapshot.folder)
    } == contents_before


def test_erasure_deletes_from_quarantine_tables(spark, snapshot):
    store = working_store(snapshot, copy=["data_chunks"], layout=())
    maintenance.repartition_chunk_table(store, BY_TYPE)
    with store.change() as txn:
        paths_df = spark.sql(
            "SELECT explode(array('inv/pat_1/seizure_list', 'inv/pat_2')) AS path"
        )
        txn.append("rejected_files", to_rejected_rows(paths_df, lit("misplaced")))
    erasure.erase_patients(store, [1])
    assert rows(store.read("rejected_chunks"), "patient_id") == [(2,), (None,)]
    assert rows(store.read("rejected_files"), "path") == [("inv/pat_2",)]
    assert store.obsolete_paths() == []


def test_failed_transaction_after_rewrite_leaves_store_readable(spark, snapshot):
    store = working_store(snapshot, copy=["patients"])
    erasure.erase_patients(store, [1])
    with pytest.raises(KeyboardInterrupt), store.change():
        stop()
    assert rows(Store.open(spark, store.location).read("patients")) == [(2, 1)]
    erasure.erase_patients(store, [2])
    Store.open(spark, store.location).check_schemas()


def test_interrupted_erasure_deletes_nothing_and_rerun_completes(
    spark, snapshot, monkeypatch
):
    store = working_store(snapshot, copy=STORE_TABLES, layout=BY_PATIENT)
    monkeypatch.setattr(store, "_publish", stop)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_patients(store, [1])
    reopened_store = Store.open(spark, store.location)
    assert [reopened_store.read(name).count() for name in STORE_TABLES] == [
        1,
        2,
        2,
        1,
        12,
    ]
    erasure.erase_patients(reopened_store, [1])
    assert [reopened_store.read(name).count() for name in STORE_TABLES] == [
        1,
        1,
        1,
        0,
        8,
    ]


def test_interrupted_migration_preserves_table_and_rerun_loses_no_chunks(
    spark, snapshot, monkeypatch
):
    store = working_store(snapshot, copy=["data_chunks"], layout=())
    original_rows = rows(snapshot.read("data_chunks"))
    monkeypatch.setattr(store, "_publish", stop)
    with pytest.raises(KeyboardInterrupt):
        maintenance.repartition_chunk_table(store, BY_TYPE)
    reopened_store = Store.open(spark, store.location)
    assert (
        reopened_store.layout("data_chunks") == ()
        and rows(reopened_store.read("data_chunks")) == original_rows
    )
    for _ in range(2):
        maintenance.repartition_chunk_table(reopened_store, BY_TYPE)
    assert (
        reopened_store.layout("data_chunks") == BY_TYPE
        and reopened_store.read("rejected_chunks").count() == 3
    )
    assert (
        rows(
            reopened_store.read("data_chunks").union(
                reopened_store.read("rejected_chunks")
            )
        )
        == original_rows
    )


@pytest.fixture
def payload_shuffles(monkeypatch) -> dict[str, int]:
    """Record the number of payload shuffles in the most recent write to each table."""
    shuffle_counts = {}
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, location: str) -> None:
        shuffle_counts[local_path(location).parent.name] = count_shuffles_with_column(
            writer._df
        )
        original_write(writer, location)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return shuffle_counts


@pytest.mark.parametrize("layout", [BY_TYPE, BY_STATE_TYPE])
def test_migration_to_few_partitions_does_not_shuffle_valid_payloads(
    snapshot, payload_shuffles, layout
):
    store = working_store(snapshot)
    maintenance.repartition_chunk_table(store, layout, snapshot)
    assert payload_shuffles["data_chunks"] == 0
    assert rows(store.read("data_chunks")) == rows(
        snapshot.read("data_chunks").filter("data_type < 9")
    )


def test_migration_adds_no_shuffle_when_catalog_exceeds_broadcast_threshold(
    spark, tmp_path, payload_shuffles
):
    tables = {
        "patients": [{"id": patient_id} for patient_id in range(2, 20_000)],
        "data_chunks": CHUNKS,
    }
    source = Snapshot(spark, write_snapshot(tmp_path, tables))
    store = working_store(source)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        maintenance.repartition_chunk_table(store, BY_PATIENT_STATE_TYPE, source)
    assert payload_shuffles["data_chunks"] == 1
    assert rows(store.read("data_chunks"), "id") == [(1,), (4,), (10,)]
    assert rows(store.read("data_chunks").union(store.read("rejected_chunks"))) == rows(
        source.read("data_chunks")
    )


def test_relabelled_chunks_move_to_their_new_partition(snapshot):
    store = working_store(snapshot, copy=["data_chunks", "seizures"])
    assert rows(maintenance.relabel_chunks(store)) == [(0, 1, 0, 2), (3, 1, 0, 1)]
    assert rows(
        store.read("data_chunks").filter("seizure_state > 0"), "id", "data"
    ) == [(0, b"\0"), (3, b"\3")]
    assert read_stored_payloads(store) == [chunk["data"] for chunk in CHUNKS]
    assert maintenance.relabel_chunks(store).isEmpty()


def test_deduplication_keeps_latest_chunks_and_compaction_preserves_rows(snapshot):
    store = working_store(snapshot, copy=["data_chunks"], layout=())
    assert rows(maintenance.drop_rerun_chunks(store), "id", "kept_id") == [
        (i, i + 1) for i in range(0, 12, 2)
    ]
    assert maintenance.drop_rerun_chunks(store).isEmpty()
    maintenance.compact_table(store, "data_chunks")
    assert rows(store.read("data_chunks")) == rows(snapshot.read("data_chunks"))[1::2]


def test_manifest_lists_partitions_not_files(snapshot):
    store = working_store(snapshot, copy=["data_chunks", "seizures"], layout=BY_PATIENT)
    unaffected_files = {
        path
        for path in list_data_files(store.location)
        if path.parent.name != "patient_id=1"
    }
    maintenance.relabel_chunks(store)
    assert unaffected_files < list_data_files(store.location)
    manifest_json = max(
        local_path(store.location).glob("_manifests/*.json")
    ).read_text()
    [chunks_entry] = [
        entry
        for entry in json.loads(manifest_json)["tables"]
        if entry["name"] == "data_chunks"
    ]
    assert ".parquet" not in manifest_json and [
        len(partitions) for partitions in chunks_entry["partitions"].values()
    ] == [1, 1, 1]


def test_fitted_models_can_still_be_applied_after_a_write(spark, snapshot):
    # In Spark 4.1, an observed metric makes the session unserializable, and with it any model that has a summary.
    working_store(snapshot, copy=["samples"])
    training_df = spark.range(2).select(
        col("id").alias("label"), array_to_vector(array("id")).alias("features")
    )
    assert (
        len(
            LogisticRegression(maxIter=1)
            .fit(training_df)
            .transform(training_df)
            .collect()
        )
        == 2
    )


def test_max_ids_persist_after_rows_are_deleted(spark, snapshot):
    store = working_store(snapshot, copy=STORE_TABLES, layout=BY_PATIENT)
    erasure.delete_dataset(store, "inv")
    assert [
        Store.open(spark, store.location).max_id(name) for name in STORE_TABLES
    ] == [1, 2, 2, 1, 11]


@pytest.mark.parametrize(
    "module, plan",
    [
        (maintenance_plans, "prune_to_cohort"),
        (maintenance_plans, "relabel_chunks"),
        (maintenance_plans, "drop_rerun_chunks"),
        (signal_plans, "resume_signal_ingest"),
    ],
)
def test_store_built_from_multi_file_snapshot_is_self_contained(
    spark, tmp_path, monkeypatch, module, plan
):
    tables, stores = generate_edge_case_tables(), []
    folder = write_snapshot(tmp_path, tables)
    (tmp_path / "data_chunks.parquet").unlink()
    chunks_df = table(spark, "data_chunks", tables["data_chunks"])
    chunks_df.repartitionByRange(20, "patient_id", "id").write.parquet(
        f"{folder}/data_chunks.parquet"
    )

    def create_store_spy(*args, **kwargs) -> Store:
        stores.append(working_store(*args, **kwargs))
        return stores[-1]

    monkeypatch.setattr(module, "working_store", create_store_spy)
    result_df = getattr(module, plan)(spark, folder)
    row_delta_exprs = {
        "prune_to_cohort": "-sum(if(pruned, n_before, 0))",
        "drop_rerun_chunks": "-count(*)",
        "resume_signal_ingest": "sum(if(action = 'loaded', n_chunks, 0))",
    }
    files = list_data_files(stores[0].location, "data_chunks")
    ids_on_disk = sorted(
        (row_id,)
        for path in files
        for row_id in pq.ParquetFile(path).read()["id"].to_pylist()
    )
    assert ids_on_disk == rows(stores[0].read("data_chunks"), "id")
    assert (
        len(ids_on_disk)
        == len(tables["data_chunks"])
        + result_df.selectExpr(row_delta_exprs.get(plan, "0")).first()[0]
    )
