"""End-to-end pipeline tests on generated and empty tables, plus column name conflict tests for every operator."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from signalframe.llm import (
    byte_bpe,
    exact_dedup,
    jaccard_join,
    language_id,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    sharding,
    url_filter,
    warc,
    whitening,
)
from signalframe.llm.exact_dedup import mark_copies
from signalframe.llm.jaccard_join import link_similar
from signalframe.llm.language_id import identify_languages, train_language_model
from signalframe.llm.mixing import DatasetMixer
from signalframe.llm.quality_classifier import train_quality_classifier
from signalframe.llm.quality_rules import DEFAULT_RULES, evaluate_documents
from signalframe.llm.sharding import assign_shards
from signalframe.llm.url_filter import UrlModel, judge_urls
from signalframe.llm.warc import write_archives
from tests.llm.corpus import (
    make_documents_df,
    make_embeddings_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows, run_sql

PLANS = [
    exact_dedup.exact_copies,
    byte_bpe.token_round_trip,
    warc.archive_round_trip,
    jaccard_join.similar_documents,
    sharding.stratified_shards,
    quality_rules.rule_verdicts,
    mixing.source_mix,
    quality_classifier.quality_scores,
    language_id.predicted_languages,
    near_dedup.near_duplicates,
    url_filter.url_verdicts,
    whitening.leading_components,
]

SQL = {
    exact_dedup.exact_copies: exact_dedup.EXACT_COPIES_SQL,
    warc.archive_round_trip: warc.ARCHIVE_ROUND_TRIP_SQL,
    jaccard_join.similar_documents: jaccard_join.SIMILAR_DOCUMENTS_SQL,
    quality_rules.rule_verdicts: quality_rules.RULE_VERDICTS_SQL,
    near_dedup.near_duplicates: near_dedup.NEAR_DUPLICATES_SQL,
}

# Operators keyed by the space-separated names of the columns they add.
OPERATORS = {
    "keep_id group_size kept text_sha256": mark_copies,
    "host path rule verdict block_probability": lambda df: judge_urls(
        df, UrlModel(), url="text"
    ),
    "class_id n_links": link_similar,
    "n_shingles component_id kept": near_dedup.mark_near_duplicates,
    "shard slot": lambda df: assign_shards(df, 2),
    "n_words rejected_by kept": lambda df: evaluate_documents(df, DEFAULT_RULES),
    "size source_size target copies": lambda df: DatasetMixer().mark(
        df, *DatasetMixer().plan(df, {None: 1}, [0.5])
    ),
    "score kept": lambda df: train_quality_classifier(df).score(df),
    "lang_pred score": lambda df: identify_languages(df, train_language_model(df)),
}


@pytest.mark.parametrize("tables", ["small", "odd_corpus"])
@pytest.mark.parametrize("plan", SQL)
def test_plans_match_reference_sql(request, result_of, tables, plan):
    input_dir = request.getfixturevalue(tables)
    assert_rows_equal(result_of(plan, input_dir), run_sql(input_dir, SQL[plan]))


@pytest.mark.parametrize(
    "plan", [quality_rules.rule_verdicts, quality_classifier.quality_scores]
)
def test_quality_filters_agree_with_held_out_manual_labels(result_of, data_dir, plan):
    labels = pq.read_table(data_dir / "sf0.01/labels.parquet").to_pandas()
    keep_rates = (
        result_of(plan, str(data_dir / "sf0.01"))
        .to_pandas()
        .merge(labels)
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.95


def test_language_id_is_accurate_on_held_out_documents(result_of, small):
    docs = pq.read_table(f"{small}/documents.parquet").to_pandas()
    held_out = (
        result_of(language_id.predicted_languages, small)
        .to_pandas()
        .merge(docs)
        .query("held_out")
    )
    assert len(held_out) > 20 and (held_out.lang == held_out.lang_pred).mean() > 0.95


def test_empty_tables_produce_empty_results(spark, tmp_path, rank_file):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_embeddings_df(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    pages_df = spark.sql("SELECT 1L AS page_id, '' AS url, '' AS html WHERE false")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda plan: plan(spark, str(tmp_path)).collect(), PLANS)
        )
    assert judge_urls(pages_df, UrlModel()).isEmpty()


@pytest.mark.parametrize("added", OPERATORS)
def test_operators_replace_conflicting_columns_and_preserve_others(spark, added):
    base_df = make_documents_df(
        spark,
        [
            (1, generate_text(1), "aa"),
            (2, generate_text(1), "aa"),
            (3, generate_text(2), "aa"),
        ],
    )
    conflicting_df = with_conflicting_columns(base_df)
    output_cols = added.split()
    with ThreadPoolExecutor(2) as pool:
        expected, actual = pool.map(
            lambda df: OPERATORS[added](df).toArrow(), [base_df, conflicting_df]
        )
    passthrough_cols = [
        name for name in conflicting_df.columns if name.lower() not in output_cols
    ]
    assert actual.column_names == passthrough_cols + output_cols
    assert rows(actual, *passthrough_cols) == rows(conflicting_df, *passthrough_cols)
    assert rows(actual, "doc_id", *output_cols) == [
        pytest.approx(row) for row in rows(expected, "doc_id", *output_cols)
    ]


def test_write_archives_ignores_extra_columns(spark, tmp_path):
    pages_df = with_conflicting_columns(
        make_documents_df(spark, ["a", "a"])
    ).withColumn("page_id", lit("not the id"))
    index_df = write_archives(
        pages_df,
        str(tmp_path / "out"),
        id_column="doc_id",
        url="source",
        content="text",
    )
    assert rows(index_df, "page_id", "record_type") == [(0, "response"), (1, "revisit")]


def test_tokenization_and_revisit_resolution_replace_conflicting_columns(
    spark, tmp_path, rank_file
):
    docs_df = with_conflicting_columns(make_documents_df(spark, ["a", "a"])).selectExpr(
        "*", "'x' AS N_Tokens", "'y' AS token_ids"
    )
    encoded_df = byte_bpe.tokenize_documents(
        docs_df, byte_bpe.ByteBpe(spark, rank_file)
    )
    assert encoded_df.columns == [
        *docs_df.columns[:-2],
        "token_ids",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ]
    assert rows(encoded_df, "ids", "n_tokens") == [("ids", 1)] * 2

    write_archives(
        docs_df, str(tmp_path / "out"), id_column="doc_id", url="source", content="text"
    )
    records_df = warc.read_archives(spark, str(tmp_path / "out/archives")).selectExpr(
        "*", "7 AS refers_to", "1 AS `a.b`"
    )
    resolved = rows(
        warc.resolve_revisits(records_df, "payload"),
        "page_id",
        "refers_to",
        "payload",
        "a.b",
    )
    assert (
        resolved == [(0, None, b"a", 1), (1, 0, b"a", 1)]
        and warc.resolve_revisits(records_df.limit(0)).isEmpty()
    )
