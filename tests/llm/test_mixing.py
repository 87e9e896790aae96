"""Test dataset mixing against a reference that sorts each source by its sampling hash."""

from collections import Counter
from dataclasses import replace

import pytest

from signalframe.llm.mixing import DatasetMixer, rotating_weights, allocate_budget
from tests.llm.corpus import make_documents_df
from tests.support import get_physical_plan, rows


def test_allocate_budget_redistributes_excess_from_capped_sources():
    sizes = {"a": 10, "b": 110, "c": 880, "d": 0}
    weights = {"a": 2, "b": 1, "c": 1, "d": 5}
    assert allocate_budget(sizes, weights, 1.0, 3) == {
        "a": 30,
        "b": 330,
        "c": 640,
        "d": 0,
    }
    assert allocate_budget(sizes, {"a": 1}, 1.0, 3) == {"a": 30, "b": 0, "c": 0, "d": 0}


def test_thresholds_match_sorted_hash_cutoff_and_samples_are_nested(spark):
    source_expr = "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 60 > 0 THEN concat('s', id % 4) END AS source"
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'' AS text", source_expr, "id * id % 501 AS tokens"
    )
    mixer = DatasetMixer(size="tokens", seed=3)
    previous_copies = Counter()
    for quotas in mixer.plan(docs, rotating_weights, budgets=[0.1, 0.11, 1.5]):
        marked_df = mixer.mark(docs, quotas).selectExpr(
            "*", "shiftrightunsigned(xxhash64(3, doc_id, text), 4) AS draw"
        )
        assert "Sort" not in get_physical_plan(marked_df)
        actual = rows(
            marked_df, "draw", "source", "size", "source_size", "target", "copies"
        )
        cumulative_size = Counter()
        for sample_hash, source, size, source_size, target, copies in actual:
            epochs, remainder = divmod(target, source_size)
            assert not size or copies == epochs + (
                cumulative_size[source] + size / 2 < remainder
            )
            assert previous_copies[sample_hash] <= copies <= 3
            cumulative_size[source], previous_copies[sample_hash] = (
                cumulative_size[source] + size,
                copies,
            )


def test_handles_edge_case_rows_and_sources(spark):
    input_rows = [
        (1, "w " * 100_000, None, "b"),
        (2, None, None, "a"),
        (3, "", None, "b"),
        (None, "x y", None, "é"),
    ]
    docs = make_documents_df(spark, [*input_rows, *[(4, "a b c", None, None)] * 2])
    mixer = DatasetMixer()
    [quotas] = mixer.plan(docs, rotating_weights)
    assert [(quota.source, quota.target) for quota in quotas] == [
        ("a", 0),
        ("b", 99_984),
        ("é", 6),
        (None, 18),
    ]
    sample_counts = Counter(
        doc_id for (doc_id,) in rows(mixer.take(docs, quotas), "doc_id")
    )
    assert [sample_counts[doc_id] for doc_id in (1, 2, 4, None)] == [1, 0, 6, 3]
    assert rows(
        mixer.take(docs, quotas, numbered=True).filter("doc_id IS NULL"), "copy"
    ) == [(0,), (1,), (2,)]
    with pytest.raises(ValueError, match="more than 3 sources"):
        replace(mixer, max_sources=3).plan(docs, {})
