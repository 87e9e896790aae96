"""Compare each plan expressible in SQL with its reference query, on generated and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from signalframe.plans import (
    admissions,
    admissions_sql,
    catalog,
    catalog_sql,
    exports,
    exports_sql,
    maintenance,
    maintenance_sql,
    signals,
    signals_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
    timeline,
    timeline_sql,
)
from tests.support import assert_rows_equal, run_sql

MAX_CONCURRENT_PLANS = 6

_SQL_MODULES = {
    admissions: admissions_sql,
    catalog: catalog_sql,
    signals: signals_sql,
    timeline: timeline_sql,
    summaries: summaries_sql,
    exports: exports_sql,
    maintenance: maintenance_sql,
    streams: streams_sql,
}

FULL_PLAN_SQL = {
    plan: getattr(sql_module, name.upper())
    for module, sql_module in _SQL_MODULES.items()
    for name, plan in vars(module).items()
    if callable(plan) and hasattr(sql_module, name.upper())
}

# Columns omitted by these queries are covered by the signal and batching tests.
PARTIAL_PLAN_SQL = {
    signals.ingest_signals: signals_sql.INGESTED_CHUNK_KEYS,
    signals.ingest_signals_with_settings: signals_sql.SLOW_WINDOW_KEYS,
    signals.extend_store: signals_sql.EXTENDED_STORE_COUNTS,
    signals.resume_signal_ingest: signals_sql.RESUME_SIGNAL_COUNTS,
    signals.rebuild_store: signals_sql.REBUILT_CHUNK_COUNTS,
    streams.stream_signal_ingest: signals_sql.ARRIVED_RECORDING_COUNTS,
    exports.page_chunks: exports_sql.PAGE_EXTENTS,
    exports.export_patient_batches: exports_sql.PATIENT_PAGES,
}

# Read-only plans also run on the generated tables; the others take too long to run twice.
READ_ONLY_PLANS = [
    plan
    for plan in FULL_PLAN_SQL
    if plan.__module__ in (summaries.__name__, timeline.__name__)
]
SKEWED_JOIN_PLANS = [
    catalog.attach_electrodes,
    catalog.route_annotations,
    signals.error_budget,
    signals.read_signal,
    summaries.check_integrity,
    exports.lookup_by_id,
    exports.export_token_batches,
    maintenance.drop_rerun_chunks,
    maintenance.relabel_chunks,
    maintenance.unmix_legacy_chunks,
]


def precompute_plans_concurrently(request, test_name: str, snapshot_dir: str) -> None:
    """Run a test's selected plans in a thread pool before the comparisons, since small jobs are mostly idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_PLANS) as pool:
        for item in request.session.items:
            if item.originalname == test_name:
                pool.submit(
                    request.getfixturevalue("result_of"),
                    item.callspec.params["plan"],
                    snapshot_dir,
                )


@pytest.fixture(scope="module")
def odd_results(request, odd):
    precompute_plans_concurrently(request, "test_odd_tables", odd)


@pytest.fixture(scope="module")
def generated_results(request, small):
    precompute_plans_concurrently(request, "test_generated_tables", small)


@pytest.mark.parametrize("plan", [*FULL_PLAN_SQL, *PARTIAL_PLAN_SQL])
def test_odd_tables(result_of, odd, odd_results, plan):
    actual = result_of(plan, odd)
    expected = run_sql(odd, {**FULL_PLAN_SQL, **PARTIAL_PLAN_SQL}[plan])
    assert expected.num_rows, "the odd tables must give every plan something to find"
    assert_rows_equal(
        actual.select(expected.column_names) if plan in PARTIAL_PLAN_SQL else actual,
        expected,
    )


@pytest.mark.parametrize("plan", READ_ONLY_PLANS)
def test_generated_tables(result_of, small, generated_results, plan):
    assert_rows_equal(result_of(plan, small), run_sql(small, FULL_PLAN_SQL[plan]))


def test_large_table_code_paths_match_reference_sql(spark, odd, as_if_large, subtests):
    plans = [
        *(plan for plan in FULL_PLAN_SQL if plan.__module__ == timeline.__name__),
        *SKEWED_JOIN_PLANS,
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_PLANS) as pool:
        results = list(pool.map(lambda plan: plan(spark, odd).toArrow(), plans))
    for plan, actual in zip(plans, results):
        with subtests.test(plan.__name__):
            assert_rows_equal(actual, run_sql(odd, FULL_PLAN_SQL[plan]))
