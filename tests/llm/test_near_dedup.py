"""Test near-duplicate detection against brute force, MinHash sketch accuracy, and scaling on skewed data."""

import numpy as np
import pytest
from pyspark.sql.functions import array, arrays_overlap, col, lit

from signalframe.llm import crowds, near_dedup
from signalframe.llm.near_dedup import MinHashConfig, mark_near_duplicates
from tests.llm.corpus import (
    BLANK_TEXTS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    make_near_duplicate_pages,
    words,
)
from tests.support import rows


def number_sequence_text(start: int, count: int) -> str:
    return " ".join(map(str, range(start, start + count)))


LONG_TEXT = generate_text(2, 60_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *BLANK_TEXTS,
    *["ONE", "two words", "Two\tWords", "words two", "é", "É"],
    # One pair exactly at the similarity threshold and one just below it.
    *[
        number_sequence_text(0, 19),
        number_sequence_text(0, 22),
        number_sequence_text(100, 18),
        number_sequence_text(100, 21),
    ],
    *(number_sequence_text(1000 + 7 * i, 100) for i in range(25)),
    *(apply_random_edits(generate_text(3), seed, seed % 6) for seed in range(90)),
    *(
        apply_random_edits(generate_text(seed // 2), seed, seed % 4).upper()
        for seed in range(20, 120)
    ),
    *(
        f"{generate_text(4, 80)} {generate_text(seed, 3 + seed % 25)}"
        for seed in range(200, 280)
    ),
    *[
        LONG_TEXT,
        apply_random_edits(LONG_TEXT, 0, 500),
        LONG_TEXT[: len(LONG_TEXT) // 2] + generate_text(5, 30_000),
    ],
]
ROWS = [
    *enumerate(TEXTS),
    *[(9000, generate_text(6))] * 2,
    (None, generate_text(6)),
    *[(None, generate_text(7))] * 2,
    (3, generate_text(8)),
]


def brute_force(size: int = 3, min_percent: int = 85) -> list[tuple]:
    token_lists = [[word.encode().lower() for word in words(text)] for _, text in ROWS]
    shingle_sets = [
        {
            tuple(tokens[start : start + size])
            for start in range(max(len(tokens) - size, 0) + 1)
        }
        - {()}
        for tokens in token_lists
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= min_percent * len(a | b)
        ]
        for a in shingle_sets
    ]
    labels = [(doc_id is None, doc_id or 0) for doc_id, _ in ROWS]
    while labels != (
        propagated := [
            min(labels[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    ):
        labels = propagated
    component_ids = [None if is_null else min_id for is_null, min_id in labels]
    return sorted(
        (
            (row[0], len(shingles), component_id, row[0] == component_id)
            for row, shingles, component_id in zip(ROWS, shingle_sets, component_ids)
        ),
        key=repr,
    )


def collect_near_duplicates(spark, **options) -> list[tuple]:
    result_df = mark_near_duplicates(make_documents_df(spark, ROWS), **options)
    return sorted(
        rows(result_df, "doc_id", "n_shingles", "component_id", "kept"), key=repr
    )


def test_components_across_many_tiles_match_brute_force(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(crowds, "TEXTS_PER_BLOCK", 12)
    monkeypatch.setattr(crowds, "SHINGLES_PER_BLOCK", 50_000)
    assert collect_near_duplicates(spark) == brute_force()


def test_finds_all_links_when_bucket_representative_is_not_a_duplicate(
    spark, monkeypatch
):
    original_sign = MinHashConfig.sign
    monkeypatch.setattr(
        MinHashConfig,
        "sign",
        lambda self, text: original_sign(self, text).withField(
            "buckets", array(lit(0))
        ),
    )
    monkeypatch.setattr(crowds, "TEXTS_PER_BLOCK", 12)
    assert collect_near_duplicates(
        spark, sketching=MinHashConfig(shingle_words=4, min_percent=70, band_rows=3)
    ) == brute_force(4, 70)


def test_skewed_groups_and_shared_templates_scale_linearly(spark, monkeypatch):
    row_counts = []
    original_confirm = near_dedup._confirm
    monkeypatch.setattr(
        near_dedup,
        "_confirm",
        lambda tiled_df, config: row_counts.append(tiled_df.count())
        or original_confirm(tiled_df, config),
    )
    monkeypatch.setattr(crowds, "TEXTS_PER_BLOCK", 100)
    template = generate_text(1, 200)
    variants = [apply_random_edits(template, seed, 2) for seed in range(4000)]
    texts = [
        *make_near_duplicate_pages(4000, generate_text(0, 170)),
        *variants,
        *[generate_text(2)] * 4000,
    ]
    actual = rows(
        mark_near_duplicates(make_documents_df(spark, texts).checkpoint()),
        "doc_id",
        "component_id",
    )
    assert actual == [
        (doc_id, doc_id - doc_id % (2 if doc_id < 4000 else 4000))
        for doc_id in range(12_000)
    ]
    # An all-pairs comparison of the blocks in both candidate groups would send 320,000 texts.
    assert sum(row_counts) < 60_000


@pytest.mark.parametrize("n_shared, passing", [(200, 1), (190, 1), (170, 1), (120, 0)])
def test_sketches_estimate_high_similarities(spark, n_shared, passing):
    config = MinHashConfig()
    starts = range(0, 300_000, 1000)
    pairs_df = make_documents_df(
        spark,
        [
            (
                start,
                number_sequence_text(start, 202),
                number_sequence_text(start, n_shared + 2),
            )
            for start in starts
        ],
    )
    signature_a, signature_b = (config.sign(col(column)) for column in ("text", "lang"))
    signatures_df = (
        pairs_df.coalesce(1)
        .select(signature_a.alias("a"), signature_b.alias("b"))
        .checkpoint()
    )
    distance = config.distance(signatures_df.a.sketch, signatures_df.b.sketch)
    shares_bucket = arrays_overlap("a.buckets", "b.buckets")
    distances, bucket_matches = np.array(
        signatures_df.select(distance, shares_bucket).collect()
    ).T
    estimates = list(map(config.similarity, distances))
    assert np.mean(estimates) == pytest.approx(n_shared / 200, abs=0.01)
    assert np.mean(
        (distances <= config.max_distance) & bucket_matches
    ) == pytest.approx(passing, abs=0.01 * (not passing))
    assert not passing or np.std(estimates) < 0.025


@pytest.mark.parametrize(
    "changes",
    [{"min_percent": 0}, {"min_percent": 50}, {"n_bands": 65}, {"sketch_bits": 100}],
)
def test_rejects_invalid_minhash_config(changes):
    with pytest.raises(ValueError):
        MinHashConfig(**changes)
