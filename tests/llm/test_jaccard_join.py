"""Test the Jaccard similarity join against brute force, and the LSH forest and connected components in isolation."""

import random

import pytest
from pyspark.sql.functions import col

from signalframe.llm import components, crowds, jaccard_join
from signalframe.llm.components import connected_components
from signalframe.llm.jaccard_join import LshForest, drop_similar, link_similar
from signalframe.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    make_near_duplicate_pages,
    words,
)
from tests.support import rows

STREAM = words(generate_text(1, 400))
LONG = generate_text(2, 60_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *["one", "two words", "two  words", "Two words"],
    # One pair exactly at the similarity threshold and one just below it.
    *["a b c d e f g h", "a b c d e f g h i", "k l m n o p q", "k l m n o p q r"],
    *(" ".join(STREAM[start : start + 100]) for start in range(0, 200, 8)),
    *(apply_random_edits(generate_text(3), seed, seed % 4) for seed in range(90)),
    *(
        apply_random_edits(generate_text(seed // 2), seed, seed % 3)
        for seed in range(20, 120)
    ),
    *(
        f"{generate_text(4, 80)} {generate_text(seed, 6 + seed % 30)}"
        for seed in range(200, 280)
    ),
    *[
        LONG,
        apply_random_edits(LONG, 0, 500),
        LONG[: len(LONG) // 2] + generate_text(5, 30_000),
    ],
]
ROWS = [
    *enumerate(TEXTS),
    *[(9000, generate_text(6))] * 2,
    (None, generate_text(6)),
    *[(None, generate_text(7))] * 2,
    (3, generate_text(8)),
]


def brute_force() -> list[tuple]:
    """Return each row's ID, cluster ID, link count and whether it is the representative of its cluster."""
    shingle_sets = [
        set(zip(*(words(text)[k:] for k in range(5)))) or {tuple(words(text))}
        for _, text in ROWS
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if 9 * len(a & b) >= 4 * (len(a) + len(b))
        ]
        for a in shingle_sets
    ]
    labels = [
        (doc_id is None, doc_id, row_idx) for row_idx, (doc_id, _) in enumerate(ROWS)
    ]
    while labels != (
        propagated := [min(labels[j] for j in neighbors) for neighbors in adjacency]
    ):
        labels = propagated
    return [
        (ROWS[i][0], label[1], len(adjacency[i]) - 1, label[2] == i)
        for i, label in enumerate(labels)
    ]


def test_clusters_and_link_counts_across_many_tiles_match_brute_force(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(crowds, "TEXTS_PER_BLOCK", 12)
    monkeypatch.setattr(crowds, "SHINGLES_PER_BLOCK", 50_000)
    actual = rows(
        link_similar(make_documents_df(spark, ROWS)), "doc_id", "class_id", "n_links"
    )
    assert sorted(actual, key=repr) == sorted(
        (row[:3] for row in brute_force()), key=repr
    )


def test_drop_similar_keeps_one_row_per_cluster(spark, monkeypatch):
    monkeypatch.setattr(crowds, "TEXTS_PER_BLOCK", 12)
    expected = [
        row
        for row, (*_, is_representative) in zip(ROWS, brute_force())
        if is_representative
    ]
    assert sorted(
        rows(drop_similar(make_documents_df(spark, ROWS)), "doc_id", "text"), key=repr
    ) == sorted(expected, key=repr)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many rows each join sends to tiled pairwise comparison."""
    counts = []
    original_compare = jaccard_join._compare

    def spy_compare(tiled_df, forest):
        counts.append(tiled_df.count())
        return original_compare(tiled_df, forest)

    monkeypatch.setattr(jaccard_join, "_compare", spy_compare)
    return counts


def test_loose_cluster_is_deduplicated_with_few_comparisons(spark, compared):
    variants = [
        apply_random_edits(generate_text(1, 200), seed, 3) for seed in range(3000)
    ]
    assert rows(
        drop_similar(make_documents_df(spark, variants).checkpoint()), "doc_id"
    ) == [(0,)]
    # An all-pairs comparison of the 6 blocks would send 18,000 rows.
    assert compared[0] < 4500


def test_template_variants_and_shared_passages_need_few_comparisons(spark, compared):
    variants = [
        apply_random_edits(generate_text(1, 200), seed, 1) for seed in range(3000)
    ]
    shared_passage_texts = [
        generate_text(2, 80) + "".join(f" {seed}-{i}" for i in range(25))
        for seed in range(3000)
    ]
    result_df = link_similar(
        make_documents_df(spark, variants + shared_passage_texts).checkpoint()
    )
    expected = [
        (doc_id, 0, 2999) if doc_id < 3000 else (doc_id, doc_id, 0)
        for doc_id in range(6000)
    ]
    assert (
        rows(result_df, "doc_id", "class_id", "n_links") == expected
        and compared[0] < 600
    )


def test_comparisons_scale_with_link_count_for_templated_pages(spark, compared):
    for n_texts in (4000, 16_000):
        docs = make_documents_df(spark, make_near_duplicate_pages(n_texts)).checkpoint()
        actual = rows(link_similar(docs), "doc_id", "class_id", "n_links")
        assert actual == [(doc_id, doc_id - doc_id % 2, 1) for doc_id in range(n_texts)]
    assert compared == [4000, 16_000]


def test_pages_similar_to_their_template_avoid_all_pairs_comparison(spark, compared):
    template = generate_text(0, 170)
    result_df = link_similar(
        make_documents_df(
            spark, [template, *make_near_duplicate_pages(8000, template)]
        ).checkpoint()
    )
    assert rows(result_df, "doc_id", "class_id", "n_links") == [
        (0, 0, 8000),
        *((doc_id, 0, 2) for doc_id in range(1, 8001)),
    ]
    # An all-pairs comparison of the 16 blocks would send 128,000 rows.
    assert compared[0] < 25_000


def test_long_chain_of_overlapping_texts_avoids_all_pairs_comparison(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(crowds, "TEXTS_PER_BLOCK", 20)
    chain = [
        " ".join(map(str, range(start, start + 100))) for start in range(0, 16_000, 8)
    ]
    assert rows(
        drop_similar(make_documents_df(spark, chain).checkpoint()), "doc_id"
    ) == [(0,)]
    # An all-pairs comparison of the 100 blocks would send 200,000 rows.
    assert compared[0] < 12_000


def test_prefixes_shorten_until_expected_and_probe_recall_reach_target():
    forest = LshForest(recall=0.99, trees=16)
    theoretical_depths = forest.shorten({0: 1000})
    assert (
        forest.expected_recall(theoretical_depths)
        >= 0.99
        > forest.expected_recall([theoretical_depths[0] + 1, *theoretical_depths[1:]])
    )
    assert (
        sum(forest.shorten({0: 980, 50: 15, 70: 5}))
        == forest.trees * forest.depth - 50
        < sum(theoretical_depths)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1, trees=4)


def test_probe_recall_matches_expected_recall(spark):
    forest = LshForest(trees=8, recall=0.5)
    docs = make_documents_df(
        spark, [generate_text(seed, 104) for seed in range(2000)]
    ).coalesce(1)
    n_hits = docs.filter(forest.sign(col("text")).probe_step == 0).count()
    assert n_hits / 2000 == pytest.approx(
        forest.expected_recall([forest.depth] * 8), abs=0.04
    )


def test_connected_components_converge_quickly_on_long_paths(spark, monkeypatch):
    iterations = []
    original_scratch_table = components.scratch_table
    monkeypatch.setattr(
        components,
        "scratch_table",
        lambda edges: iterations.append(1) or original_scratch_table(edges),
    )
    paths = [list(range(64)), random.Random(0).sample(range(100, 164), 64), [200, 200]]
    edges = create_local_df(
        spark,
        [{"a": a, "b": b} for path in paths for a, b in zip(path, path[1:])],
        "a int, b int",
    )
    expected = sorted(
        (vertex, min(path)) for path in paths for vertex in path if vertex != min(path)
    )
    assert rows(connected_components(edges)) == expected and len(iterations) <= 10


def test_connected_components_of_random_graph_with_self_loops_and_duplicate_edges(
    spark,
):
    rng, labels = random.Random(1), list(range(400))
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] * 2 + [
        (5, 5)
    ]
    for a, b in pairs:
        labels = [
            min(labels[a], labels[b]) if label in (labels[a], labels[b]) else label
            for label in labels
        ]
    edges = create_local_df(spark, [{"a": a, "b": b} for a, b in pairs], "a int, b int")
    assert rows(connected_components(edges)) == [
        pair for pair in enumerate(labels) if pair[0] != pair[1]
    ]
