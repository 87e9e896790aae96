"""Test each pipeline stage on a corpus with injected low-quality and duplicate documents."""

import hashlib
from collections import Counter

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import rows

CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 200), "aa", ["a", "b", None][doc_id % 3])
    for doc_id in range(90)
]
INJECTED_ROWS = [
    *((100 + seed, junk(seed), "aa", "a") for seed in range(4)),
    *[(200, CLEAN_ROWS[0][1], "aa", "b"), CLEAN_ROWS[1]],
    (300, CLEAN_ROWS[2][1] + " One more.", "aa", "a"),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, rank_file):
    make_documents_df(spark, CLEAN_ROWS + INJECTED_ROWS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded_df = run(spark, str(tmp_path), str(tmp_path / "out"))
    filtered, exact_deduped, near_deduped, mixed = (
        rows(spark.read.parquet(f"{tmp_path}/out/{name}")) for name, _ in STAGES[:4]
    )
    assert Counter(filtered) == Counter(CLEAN_ROWS + INJECTED_ROWS[4:])
    assert (
        exact_deduped == [*CLEAN_ROWS, INJECTED_ROWS[-1]] and near_deduped == CLEAN_ROWS
    )
    words_per_source = Counter(
        source for _, text, _, source in mixed for _ in words(text)
    )
    assert set(mixed) <= set(CLEAN_ROWS) and words_per_source == {
        "a": 3000,
        "b": 6000,
        None: 9000,
    }
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, *_ in mixed
    ]
    assert rows(encoded_df, "doc_id", "decoded_sha256") == digests


def test_every_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, rank_file, subtests
):
    duplicate_rows = [(50, generate_text(1), None, None)] * 2
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 50_000),
                *duplicate_rows,
                (None, generate_text(2)),
            ],
        )
    )
    for (name, stage), n_rows in zip(STAGES, [4, 8, 8, 11, 11]):
        with subtests.test(name):
            result = stage(spark, docs.checkpoint(), "").toArrow()
            passthrough_columns = [
                column
                for column in docs.columns
                if column != "text" or name != "byte_bpe"
            ]
            assert (
                result.column_names[: len(passthrough_columns)] == passthrough_columns
                and result.num_rows == n_rows
            )
            assert set(map(repr, rows(result, *passthrough_columns))) <= set(
                map(repr, rows(docs, *passthrough_columns))
            )


def test_empty_corpus_produces_empty_output(spark, tmp_path, rank_file):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).isEmpty()
