"""Test exact deduplication against a reference implementation that groups by normalised text."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from signalframe.llm import exact_dedup
from signalframe.llm.exact_dedup import drop_exact_duplicates, mark_copies
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, words
from tests.support import get_physical_plan, rows

LONG_TEXT = generate_text(0, 100_000)
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            LONG_TEXT,
            LONG_TEXT + "x",
            LONG_TEXT + " ",
            "a b",
            "ab",
            "a  b",
            "a\tb ",
            "A b",
        ]
    ),
    *((100 + i, "the hot text" + " " * (i % 3)) for i in range(200)),
    *((500 + i, f"one opening for all of these {i % 150}") for i in range(200)),
    *[
        (900, "repeated"),
        (900, "repeated"),
        (None, "repeated"),
        (None, "nameless"),
        (None, "nameless"),
    ],
]


def brute_force(prefer_longest: bool) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups["".join(words(text))].append(
            (-len(text or "") * prefer_longest, doc_id is None, doc_id)
        )
    return [
        (
            member[2],
            min(members)[2],
            len(members),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for rank, member in enumerate(sorted(members))
    ]


@pytest.mark.parametrize("prefer_longest", [False, True])
def test_groups_spanning_range_partitions_match_brute_force(
    spark, monkeypatch, prefer_longest
):
    monkeypatch.setattr(exact_dedup, "task_slots", lambda spark: 13)
    result_df = mark_copies(
        make_documents_df(spark, ROWS), prefer_longest=prefer_longest, carry=["doc_id"]
    )
    assert sorted(rows(result_df), key=repr) == sorted(
        brute_force(prefer_longest), key=repr
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_content_key", lambda content: lit("same"))
    result_df = mark_copies(make_documents_df(spark, ROWS), carry=["doc_id"])
    assert sorted(rows(result_df), key=repr) == sorted(brute_force(False), key=repr)


def test_hot_key_is_spread_across_partitions_in_one_shuffle(spark, monkeypatch):
    scratch_dfs = []
    monkeypatch.setattr(exact_dedup, "task_slots", lambda spark: 8)
    monkeypatch.setattr(
        exact_dedup, "scratch_table", lambda df: scratch_dfs.append(df) or df
    )
    mark_copies(spark.range(8000).selectExpr("id AS doc_id", "'all the same' AS text"))
    assert get_physical_plan(scratch_dfs[0]).count("Exchange") == 1
    assert (
        max(count for _, count in rows(scratch_dfs[0].groupBy("range").count())) < 2000
    )


def test_drop_exact_duplicates_keeps_one_intact_row_per_group(spark):
    docs = make_documents_df(
        spark, [(2, "a b", "aa", None), (1, "ab", None, "web"), (3, None), (3, None)]
    )
    assert rows(drop_exact_duplicates(docs)) == [
        (1, "ab", None, "web"),
        (3, None, None, None),
    ]
