"""Test approximate quantiles and distinct counts against exact results."""

import numpy as np
import pytest

from signalframe.operators.profiles import estimate_distinct_counts
from signalframe.plans import summaries
from tests.support import rows, run_sql

FROM_VALID_CHUNKS_SQL = (
    "FROM data_chunks WHERE seizure_state IN (0, 1, 2) AND data_type IN (0, 1, 2, 3)"
)


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, odd, data_dir) -> str:
    return odd if request.param == "odd" else str(data_dir / request.param)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    payloads_sql = f"SELECT data_type, seizure_state, list(data) {FROM_VALID_CHUNKS_SQL} AND octet_length(data) % 8 = 0 GROUP BY ALL"
    groups = {
        (data_type, state): np.frombuffer(b"".join(data))
        for data_type, state, data in rows(run_sql(folder, payloads_sql))
    }
    actual = rows(summaries.approx_value_quantiles(spark, folder))
    assert [row[:3] for row in actual] == [
        (*group, percent) for group in groups for percent in summaries.PERCENTS
    ]
    for data_type, state, percent, n_values, value in actual:
        values = groups[data_type, state][np.isfinite(groups[data_type, state])]
        assert n_values == len(values)
        assert (
            100 * (values < value).mean() <= percent + 0.5
            and 100 * (values <= value).mean() >= percent - 0.5
        )


def test_small_distinct_counts_are_exact(spark, folder):
    exact_sql = f"""SELECT seizure_state, data_type, count(*), count(DISTINCT patient_id), count(DISTINCT sample_id),
            count(DISTINCT patient_id || ' ' || chunk_start_ts) AS windows
        {FROM_VALID_CHUNKS_SQL} GROUP BY GROUPING SETS ((seizure_state, data_type), (seizure_state))"""
    assert rows(summaries.approx_distinct_windows(spark, folder)) == rows(
        run_sql(folder, exact_sql)
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    chunks_df = spark.range(200_000).selectExpr(
        "0 AS seizure_state",
        "1S AS data_type",
        "id AS patient_id",
        "bigint(NULL) AS sample_id",
        "DATE'2020-01-01' AS chunk_start_ts",
    )
    [(*_, n_patients, n_samples, n_windows), _] = rows(
        estimate_distinct_counts(chunks_df)
    )
    assert (n_patients, n_samples, n_windows) == pytest.approx(
        (200_000, 0, 200_000), rel=0.03
    )
    duplicated_df = chunks_df.union(
        chunks_df.filter("patient_id > 150000")
    ).repartition(3)
    assert [row[3:] for row in rows(estimate_distinct_counts(duplicated_df))] == [
        (n_patients, n_samples, n_windows)
    ] * 2
