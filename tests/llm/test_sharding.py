"""Test shard assignment against a global sort by fractional rank, and the source distribution of each shard."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from signalframe.llm import sharding
from signalframe.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import list_data_files, rows

SOURCE_EXPR = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 = 1 THEN NULL WHEN id < 40 THEN string(id) ELSE 'web' END"


@pytest.fixture
def docs(spark):
    return spark.range(2003).selectExpr("id AS doc_id", f"{SOURCE_EXPR} AS source")


@pytest.mark.parametrize("n_bands", [1, 11])
def test_shard_order_matches_global_sort_by_fractional_rank(docs, monkeypatch, n_bands):
    monkeypatch.setattr(sharding, "task_slots", lambda spark: n_bands)
    rank_expr = (
        "row_number() OVER (PARTITION BY source ORDER BY xxhash64(5, doc_id)) - 1"
    )
    phase_expr = "(xxhash64(5, 'phase', source) / pow(2, 64) + 0.5)"
    ranked_df = docs.withColumn(
        "fraction",
        expr(f"({rank_expr} + {phase_expr}) / count(*) OVER (PARTITION BY source)"),
    )
    actual = rows(assign_shards(docs, 7, seed=5), "shard", "slot", "doc_id")
    assert [row[2] for row in actual] == [
        row[1] for row in sorted(rows(ranked_df, "fraction", "doc_id"))
    ]
    assert [row[:2] for row in actual] == [
        (shard, slot) for shard in range(7) for slot in range(286 + (shard < 1))
    ]


@pytest.mark.parametrize("single_files", [False, True])
def test_written_shards_preserve_source_distribution(docs, tmp_path, single_files):
    actual = rows(
        write_shards(docs, str(tmp_path / "out"), 10, single_files=single_files),
        "shard",
        "source",
    )
    counts = Counter(actual)
    source_totals = Counter(source for _, source in actual)
    assert all(
        abs(counts[shard, source] - n / 10) < 3
        for shard in range(10)
        for source, n in source_totals.items()
    )
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in list_data_files(str(tmp_path))
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file) and (
        len(slots_per_file) == 10 or not single_files
    )


def test_assigns_shards_to_edge_case_and_duplicate_rows(spark):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 100_000),
            (1, "a"),
            (1, "a"),
            (None, "b"),
            (None, "c"),
        ],
    )
    assigned = assign_shards(docs_df, 24).toArrow()
    assert rows(assigned, *docs_df.columns) == rows(docs_df)
    assert rows(assigned, "shard", "slot") == [(shard, 0) for shard in range(12)]


def test_written_shards_preserve_columns_with_conflicting_names(spark, tmp_path):
    docs_df = with_conflicting_columns(make_documents_df(spark, ["a", "b", None])).drop(
        "shard"
    )
    shards = write_shards(docs_df, str(tmp_path / "out"), 2).toArrow()
    assert shards.column_names == [*docs_df.columns, "shard", "slot"]
    assert rows(shards, *docs_df.columns) == rows(docs_df)
