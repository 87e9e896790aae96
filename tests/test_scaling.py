"""Tests for the physical plan properties that determine scalability on a cluster."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnull, lit, spark_partition_id, when
from signalframe.joins import join_lookup
from signalframe.operators.labels import match_ictal
from signalframe.operators.recordings import (
    SignalSettings,
    apply_error_budget,
    validate_recordings,
)
from signalframe.operators.selection import Selection, select_chunks
from signalframe.operators.signals import decode_chunks, plan_chunks
from signalframe.operators.windows import find_superseded_chunks
from signalframe.plans import (
    catalog,
    exports,
    signals,
    summaries,
    timeline,
    working_store,
)
from signalframe.session import new_scratch_dir
from signalframe.sources import pruning
from signalframe.sources.snapshot import Snapshot
from tests.support import (
    timestamp_at,
    make_file_row,
    count_shuffles_with_column,
    get_physical_plan,
    rows,
    sample,
    settings,
    count_shuffled_rows,
    write_snapshot,
)


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize(
    "plan",
    [
        summaries.chunk_summary,
        summaries.chunk_totals,
        summaries.class_balance,
        summaries.check_integrity,
        summaries.reconcile_chunks,
        timeline.match_ictal,
        timeline.horizon_sweep,
        timeline.locate_seizures,
        catalog.attach_electrodes,
        exports.select_cohort_chunks,
        exports.page_chunks,
    ],
)
def test_reports_avoid_payload_scans_and_cross_joins(spark, odd, plan):
    plan_text = get_physical_plan(plan(spark, odd))
    assert not re.search(
        "data:binary|CartesianProduct|NestedLoop|Python|InArrow|SinglePartition",
        plan_text,
    )


def test_select_chunks_prunes_partitions(spark, odd):
    store = working_store(Snapshot(spark, odd), copy=["data_chunks"])
    plan_text = get_physical_plan(
        select_chunks(store.read("data_chunks"), Selection(types=[1]), [103])
    )
    [filters] = re.findall(r"PartitionFilters: \[(.*?)\]", plan_text)
    assert all(
        column in filters for column in ("patient_id", "seizure_state", "data_type")
    )


def test_decoded_signal_is_never_shuffled(spark, odd):
    snapshot = Snapshot(spark, odd)
    defaults = SignalSettings()
    files = snapshot.read("signal_files")
    recordings = validate_recordings(snapshot, files, defaults)
    planned_df = plan_chunks(
        recordings, snapshot.read("seizures"), defaults, isnull("fault")
    )
    plan_text = get_physical_plan(
        decode_chunks(planned_df, files, defaults, range(1000))
    )
    assert "Exchange" not in plan_text[: plan_text.index("MapInArrow")]


def test_short_recordings_are_balanced_across_tasks_despite_size_skew(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    samples = [sample(n, n) for n in range(41)]
    file_rows = [
        make_file_row(row["data_file"], bytes(1024 * (1 if row["id"] else 200)))
        for row in samples
    ]
    catalog_tables = {
        "datasets": [{"id": 1, "name": "inv"}],
        "patients": [{"id": n, "dataset_id": 1} for n in range(41)],
    }
    snapshot = Snapshot(
        spark,
        write_snapshot(
            tmp_path, {**catalog_tables, "samples": samples, "signal_files": file_rows}
        ),
    )
    files = snapshot.read("signal_files")
    defaults = SignalSettings()
    planned_df = plan_chunks(
        validate_recordings(snapshot, files, defaults),
        snapshot.read("seizures"),
        defaults,
        lit(True),
    )
    decoded_df = decode_chunks(planned_df, files, defaults, range(480)).select(
        "id", "patient_id", spark_partition_id()
    )
    ids, patient_ids, partition_ids = zip(*rows(decoded_df))
    assert ids == tuple(range(1, 481)) and list(partition_ids) == sorted(partition_ids)
    assert max(Counter(dict(zip(patient_ids, partition_ids)).values()).values()) <= 12


@pytest.mark.parametrize("max_words, most_candidates", [(1 << 22, 1300), (4, 30_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_candidates
):
    monkeypatch.setattr(pruning, "MAX_FILTER_WORDS", max_words)
    bloom_filter = pruning.BloomFilter(spark.range(0, 30_000, 30))
    ids_df = spark.range(30_000).selectExpr("int(id) AS id")
    candidates = bloom_filter.candidates(ids_df)
    assert candidates.filter(
        "id % 30 = 0"
    ).count() == 1000 and "Exchange hash" not in get_physical_plan(candidates)
    assert (
        30_000 - bloom_filter.others(ids_df).count()
        == candidates.count()
        <= most_candidates
    )


def test_error_budget_applies_window_group_limit_before_shuffle(spark, odd):
    assert re.search(
        "WindowGroupLimit.*Partial", get_physical_plan(signals.error_budget(spark, odd))
    )


def test_error_budget_excludes_undelivered_patients_from_shuffles(spark, as_if_large):
    columns = (
        "id AS sample_id",
        "id div 10 AS patient_id",
        "timestamp_seconds(id) AS start_ts",
    )
    recordings_df = spark.range(20_000).selectExpr(
        *columns, "if(id < 400 AND id % 10 = 0, true, null) AS arrived"
    )
    validated_df = recordings_df.withColumn("fault", when(isnull("arrived"), "missing"))
    result_df = apply_error_budget(validated_df, 5)
    statuses = ["ok", *["failed"] * 6, *["skipped"] * 3]
    assert rows(result_df, "sample_id", "status") == list(enumerate(statuses * 40))
    assert 400 <= count_shuffled_rows(result_df) < 2000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    facts_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN int(id % 100) END AS key"
    )
    lookup_df = spark.range(90).selectExpr("id AS key", "string(id) AS name")
    joined_df = join_lookup(facts_df, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))


def test_duplicates_of_one_window_are_distributed_across_tasks(spark, as_if_large):
    key_exprs = [
        "if(id % 3 = 0, 7, id div 3) AS sample_id",
        "id div 99999 AS chunk_index",
        "0 AS channel_index",
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        superseded_df = find_superseded_chunks(
            spark.range(90_000).selectExpr("id", *key_exprs)
        )
        partition_sizes = [
            count
            for _, count in rows(superseded_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 20_000


def test_duplicate_seizures_and_windows_do_not_cause_join_explosion(spark):
    ts_literal = f"TIMESTAMP_NTZ'{timestamp_at(0)}'"
    chunks = spark.range(200_000).selectExpr(
        "id", "id div 200000 AS patient_id", f"{ts_literal} AS chunk_start_ts"
    )
    seizures = chunks.selectExpr(
        "id",
        "patient_id AS pat_id",
        f"{ts_literal} AS onset_ts",
        f"{ts_literal} AS offset_ts",
    )
    assert rows(
        match_ictal(chunks, seizures).groupBy("n_seizures", "seizure_id").count()
    ) == [(200_000, 0, 200_000)]


def test_scratch_dir_on_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "work")
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_dir(configured_session, "work").startswith(
        "hdfs:///shared/work-"
    )
