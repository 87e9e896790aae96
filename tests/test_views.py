"""Test SQL views over store tables: which rows are visible and how much data queries scan."""

import pytest
from pyspark.errors import AnalysisException

from signalframe.cli import main
from signalframe.jobs import maintenance
from signalframe.jobs.erasure import erase_patients
from signalframe.jobs.maintenance import relabel_chunks, choose_partition_columns
from signalframe.plans import admissions, working_store
from signalframe.plans.admissions import ADMISSION_REPORT
from signalframe.schemas import BY_PATIENT_STATE_TYPE, BY_STATE_TYPE, STORE_TABLES
from signalframe.session import task_slots, configure_session
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.store import Store
from signalframe.sources.views import ViewBackedStore, query_store
from tests.support import (
    timestamp_at,
    list_data_files,
    get_physical_plan,
    rows,
    sample,
    make_seizure,
    interrupt_after_commits,
    table,
    write_snapshot,
)

CHUNKS = [
    {
        "id": n,
        "patient_id": 1 + n % 3,
        "seizure_state": 0,
        "data_type": n % 2,
        "chunk_start_ts": timestamp_at(n),
    }
    for n in range(12)
]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    tables = {
        "patients": [{"id": patient_id} for patient_id in (1, 2, 3)],
        "samples": [sample(patient_id, patient_id) for patient_id in (1, 2, 3)],
        "seizures": [make_seizure(1, 2, 5.5, 20)],
        "data_chunks": CHUNKS,
    }
    return working_store(
        Snapshot(spark, write_snapshot(tmp_path, tables)), copy=STORE_TABLES
    )


def test_views_expose_full_tables_and_reflect_commits(spark, store):
    session = spark.newSession()
    view_store = ViewBackedStore.open(session, store.location)
    for name, columns in STORE_TABLES.items():
        assert session.table(name).dtypes == list(columns.items())
        assert rows(session.table(name)) == rows(store.read(name))
    erase_patients(view_store, [1, 3])
    assert rows(
        session.sql(
            "SELECT DISTINCT patient_id FROM data_chunks UNION SELECT pat_id FROM samples"
        )
    ) == [(2,)]
    for statement in (
        "INSERT INTO patients VALUES (9, 9)",
        "INSERT OVERWRITE data_chunks TABLE data_chunks",
    ):
        with pytest.raises(AnalysisException):
            session.sql(statement)
    ViewBackedStore.create(session, store.location, reset=True)
    assert session.table("data_chunks").isEmpty()


def test_query_excludes_erased_replaced_and_uncommitted_rows(spark, store, monkeypatch):
    reopened_store = Store.open(spark, store.location)
    erase_patients(reopened_store, [1])
    relabel_chunks(reopened_store)
    with monkeypatch.context() as patch, pytest.raises(
        KeyboardInterrupt
    ), reopened_store.change() as txn:
        interrupt_after_commits(patch, 0)
        txn.append(
            "data_chunks", table(spark, "data_chunks", [{**CHUNKS[2], "id": 99}])
        )

    assert spark.read.parquet(f"{store.location}/data_chunks").count() == 12 + 4 + 1
    visible_rows = rows(
        query_store(spark, store.location, "SELECT id, seizure_state FROM data_chunks")
    )
    assert visible_rows == [
        (1, 2),
        (2, 0),
        (4, 2),
        (5, 0),
        (7, 1),
        (8, 0),
        (10, 1),
        (11, 0),
    ]
    assert rows(query_store(spark, store.location, "SELECT id FROM samples")) == [
        (2,),
        (3,),
    ]


def test_query_applies_partition_pruning(spark, store):
    partition_by_predicate = {
        "patient_id = :n": "patient_id=1",
        "seizure_state < 1 AND data_type = :n": "data_type=1",
    }
    for predicate, partition_dir in partition_by_predicate.items():
        result_df = query_store(
            spark,
            store.location,
            f"SELECT id FROM data_chunks WHERE {predicate}",
            {"n": 1},
        )
        assert result_df.collect()
        expected_files = [
            path
            for path in list_data_files(store.location, "data_chunks")
            if partition_dir in path.parts
        ]
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert (
            scan.metrics().apply("numFiles").value()
            == len(expected_files)
            < len(list_data_files(store.location, "data_chunks"))
        )
    report_plan = get_physical_plan(
        query_store(spark, store.location, ADMISSION_REPORT)
    )
    assert not any(
        node in report_plan for node in ("data:binary", "Cartesian", "NestedLoop")
    )


def test_table_with_many_partitions_uses_bounded_scans_with_pruning(
    spark, store, monkeypatch
):
    expected_df = store.read("data_chunks")
    monkeypatch.setattr("signalframe.sources.store.MAX_SCAN_FOLDERS", 2)
    full_df = query_store(spark, store.location, "TABLE data_chunks")
    assert full_df.dtypes == expected_df.dtypes and rows(full_df) == rows(expected_df)
    filtered_df = query_store(
        spark, store.location, "SELECT id FROM data_chunks WHERE patient_id = 3"
    )
    assert sorted(row.id for row in filtered_df.collect()) == [2, 5, 8, 11]
    leaves = filtered_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    expected_files = [
        path
        for path in list_data_files(store.location, "data_chunks")
        if "patient_id=3" in path.parts
    ]
    assert [scan.relation().location().rootPaths().size() for scan in scans] == [2, 1]
    assert [scan.metrics().apply("numFiles").value() for scan in scans] == [
        0,
        len(expected_files),
    ]


@pytest.mark.parametrize(
    "n_patients, n_each, layout",
    [
        (0, 1, BY_PATIENT_STATE_TYPE),
        (2000, 1, BY_PATIENT_STATE_TYPE),
        (2001, 2000, BY_PATIENT_STATE_TYPE),
        (2001, 1999, BY_STATE_TYPE),
    ],
)
def test_partitions_by_patient_unless_it_creates_many_small_partitions(
    spark, n_patients, n_each, layout
):
    columns = f"id div {n_each} AS patient_id", "0 AS seizure_state", "0 AS data_type"
    assert (
        choose_partition_columns(spark.range(n_patients * n_each).selectExpr(*columns))
        == layout
    )


def test_shared_partitions_use_few_files_and_support_data_skipping_by_patient(
    spark, tmp_path, monkeypatch
):
    chunks = [
        {"id": n, "patient_id": n % 100, "seizure_state": 0, "data_type": n // 20_000}
        for n in range(40_000)
    ]
    tables = {
        "data_chunks": [*chunks, {"id": -1}],
        "patient_lists": [{"list_name": "remove", "patient_id": 0}],
    }
    stores = []
    monkeypatch.setattr(maintenance, "MAX_SCAN_FOLDERS", 50)
    monkeypatch.setattr(
        admissions,
        "erase_patients",
        lambda *args: stores.append(args[0]) or erase_patients(*args),
    )
    report = admissions.query_store_sql(spark, write_snapshot(tmp_path, tables))
    assert rows(report, "patient_id", "n_chunks") == [
        *((patient_id, 400) for patient_id in range(1, 100)),
        (None, 1),
    ]
    assert len(list_data_files(stores[0].location, "data_chunks")) < 12

    result_df = query_store(
        spark,
        stores[0].location,
        "SELECT id FROM data_chunks WHERE patient_id = 7 AND data_type = 0",
    )
    assert sorted(row.id for row in result_df.collect()) == list(range(7, 20_000, 100))
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2000


def test_partition_discovery_parallelism_matches_cluster_task_slots(spark, monkeypatch):
    monkeypatch.setattr("signalframe.session._is_local", lambda spark: False)
    session = configure_session(spark.newSession())
    assert session.conf.get(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    ) == str(task_slots(session))


def test_query_inherits_session_config_and_preserves_caller_views(
    spark, store, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.range(5).createTempView("patients")
    result_df = query_store(
        session, store.location, "SELECT count(*), current_timezone() FROM patients"
    )
    assert (
        rows(result_df) == [(3, "Asia/Tokyo")]
        and session.table("patients").count() == 5
    )
    main(
        [
            "sql",
            store.location,
            "SELECT max(id) AS id FROM data_chunks",
            "--save",
            str(tmp_path / "answer"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "answer"))) == [(11,)]
    with pytest.raises(FileNotFoundError):
        query_store(spark, str(tmp_path / "nowhere"), "SELECT 1")
