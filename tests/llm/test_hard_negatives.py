"""Test hard negative mining against all-pairs scoring, and its inverted index in isolation. All vectors are synthetic."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from signalframe.llm import hard_negatives
from signalframe.llm.hard_negatives import (
    InvertedIndex,
    MiningConfig,
    search_score_windows,
    mine_hard_negatives,
)
from tests.llm.corpus import make_embeddings_df, with_conflicting_columns
from tests.support import get_physical_plan, rows

RNG = np.random.default_rng(0)
CENTRES = RNG.normal(0, 0.1, (4, 40))
CLUSTERED_ROWS = [
    (i, (CENTRES[i % 4] + RNG.normal(0, 0.15, 40)) * RNG.uniform(0.3, 2), i % 4)
    for i in range(600)
]
EDGE_CASE_ROWS = [
    # A third of all rows share the same vector, split across two labels.
    *((1000 + i, CLUSTERED_ROWS[0][1], i % 2) for i in range(300)),
    *[CLUSTERED_ROWS[10]] * 2,
    (20, CLUSTERED_ROWS[21][1], 3),
    *(
        (2000 + 10 * i, vector, 0)
        for i, vector in enumerate(
            [None, [1, None], [math.nan], [math.inf, 1], [], [0.7]]
        )
    ),
    *[
        (None, CLUSTERED_ROWS[0][1], 0),
        (3000, CLUSTERED_ROWS[0][1], None),
        (3010, CLUSTERED_ROWS[0][1], 77),
        (-10, [4e3] * 41, 1),
    ],
    *[(3020, CENTRES[0], 88), (3030, -CENTRES[0], 88)],
]


def brute_force(input_rows: list[tuple], config: MiningConfig) -> list[tuple]:
    valid_rows = {}
    for vec_id, vector, label in input_rows:
        if (
            None not in (vec_id, label)
            and vector is not None
            and np.isfinite(np.array(vector, float)).all()
        ):
            row = label, [
                math.floor(float(np.float32(value)) * config.scale) for value in vector
            ]
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triplets = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % 10 == 0):
        anchor_label, query = valid_rows[anchor]
        scores = {
            i: sum(a * b for a, b in zip(query, vector))
            for i, (_, vector) in valid_rows.items()
            if i != anchor
        }
        ranked_ids = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked_ids if valid_rows[i][0] == anchor_label][
            : config.n_positives
        ]:
            low, high = (
                config.min_percent * scores[positive],
                config.max_percent * scores[positive],
            )
            negatives = [
                i
                for i in ranked_ids
                if valid_rows[i][0] != anchor_label and low <= 100 * scores[i] <= high
            ][: config.n_negatives]
            triplets += [
                (anchor, positive, rank, i, scores[positive], scores[i])
                for rank, i in enumerate(negatives, 1)
            ]
    return sorted(triplets)


def test_triplets_across_many_tiles_match_brute_force(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(hard_negatives, "ENTRIES_PER_BLOCK", 2000)
    result_df = mine_hard_negatives(
        make_embeddings_df(spark, CLUSTERED_ROWS + EDGE_CASE_ROWS),
        col("vec_id") % 10 == 0,
    )
    assert rows(result_df) == brute_force(
        CLUSTERED_ROWS + EDGE_CASE_ROWS, MiningConfig()
    )
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Cartesian", "NestedLoop", "Broadcast", "SinglePartition")
    )


def test_skewed_labels_match_brute_force(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(hard_negatives, "ENTRIES_PER_BLOCK", 900)
    input_rows = [
        (i, vector, -1 if i % 3 == 0 else i // 8) for i, vector, _ in CLUSTERED_ROWS
    ]
    result_df = mine_hard_negatives(
        make_embeddings_df(spark, input_rows), col("vec_id") % 10 == 0
    )
    assert rows(result_df) == brute_force(input_rows, MiningConfig())


def test_positive_search_scales_linearly_for_small_label_groups(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ENTRIES_PER_BLOCK", 1600)

    def assign_tiles(n_rows: int, label_expr: str):
        df = spark.range(n_rows).selectExpr(
            "id", f"{label_expr} label", "array(id) vector", "id % 10 = 0 is_anchor"
        )
        return hard_negatives._TiledSearch(df).deal(
            df.filter("is_anchor").drop("is_anchor"), same_label=True
        )

    assert (
        assign_tiles(4000, "id div 8").count() < 3 * 4000
        and assign_tiles(32_000, "id div 8").count() < 3 * 32_000
    )
    tile_sizes = (
        assign_tiles(8000, "if(id % 3 = 0, -1, id div 8)")
        .groupBy("bucket", "row_block", "anchor_block")
        .count()
    )
    # A tile holds two blocks of about 100 rows, even for the hot label with a third of all rows.
    assert tile_sizes.select(F.max("count")).first()[0] < 300


def test_custom_config_and_column_names(spark):
    config = MiningConfig(
        n_positives=2, n_negatives=7, min_percent=0, max_percent=40, scale=10
    )
    columns = format_string("%04d", "vec_id"), "embedding", F.hex("label")
    df = (
        make_embeddings_df(spark, CLUSTERED_ROWS)
        .select(*columns)
        .toDF("the.id", "label", "vector")
    )
    is_anchor = col("`the.id`").endswith("0")
    result_df = mine_hard_negatives(
        with_conflicting_columns(df), is_anchor, "the.id", "label", "vector", config
    )
    assert [tuple(map(int, row)) for row in rows(result_df)] == brute_force(
        CLUSTERED_ROWS, config
    )


@pytest.mark.parametrize(
    "table",
    [[], CLUSTERED_ROWS[1:9], CLUSTERED_ROWS[:1]],
    ids=["no rows", "no anchor", "only an anchor"],
)
def test_returns_empty_without_anchors_or_candidates(spark, table):
    assert mine_hard_negatives(
        make_embeddings_df(spark, table), col("vec_id") % 10 == 0
    ).isEmpty()


def test_rejects_invalid_percentages_and_overflowing_scale(spark):
    with pytest.raises(ValueError, match="percentages"):
        MiningConfig(min_percent=96)
    with pytest.raises(ValueError, match="lower the scale"):
        mine_hard_negatives(make_embeddings_df(spark, [(0, [1e30], 0)]), lit(True))


@settings(max_examples=150, deadline=None)
@given(st.integers(0, 2**32), st.sampled_from([1, 3, 100, 10**8]), st.integers(1, 4))
def test_score_windows_return_top_k_at_any_magnitude(seed, max_magnitude, top_k):
    rng = np.random.default_rng(seed)
    queries, vectors = (
        rng.integers(-max_magnitude, max_magnitude + 1, (n, 32))
        * (rng.random((n, 1)) < 0.9)
        for n in (5, 60)
    )
    scores = queries @ vectors.T
    tags = (rng.integers(3, size=5), rng.integers(3, size=60))
    # Use actual scores as window bounds so that some rows fall exactly on the boundary.
    windows = np.sort(
        np.take_along_axis(scores, rng.integers(60, size=(5, 6)), axis=1).reshape(
            5, 3, 2
        )
    )
    expected = []
    for query_idx, window_idx in np.ndindex(5, 3):
        (low, high), query_scores = windows[query_idx, window_idx], scores[query_idx]
        candidates = [
            row
            for row in np.argsort(-query_scores, kind="stable")
            if tags[0][query_idx] != tags[1][row]
        ]
        expected += [
            (query_idx, window_idx, row, query_scores[row])
            for row in candidates
            if low <= query_scores[row] <= high
        ][:top_k]
    actual = [
        tuple(hit)
        for hits in search_score_windows(queries, windows, top_k, vectors, tags)
        for hit in hits.T
    ]
    assert sorted(actual) == sorted(expected)


def test_high_threshold_skips_dimensions_and_prunes_most_pairs():
    raw_vectors = RNG.normal(size=(3000, 64))
    vectors = np.floor(
        256 * raw_vectors / np.linalg.norm(raw_vectors, axis=1, keepdims=True)
    ).astype(np.int64)
    index = InvertedIndex(vectors, hard_negatives._suffix_norms(vectors), 0.8 * 256)
    queries = vectors[:50]
    min_scores = np.ceil(0.8 * 256 * np.linalg.norm(queries, axis=1))
    pairs = set(zip(*index.candidates(queries, min_scores, np.full(50, 2**40))))
    assert index.depths.mean() < 2.2 and len(pairs) < 0.01 * 50 * 3000
    assert (
        pairs
        >= set(zip(*np.nonzero(queries @ vectors.T >= min_scores[:, None])))
        >= {(i, i) for i in range(50)}
    )
