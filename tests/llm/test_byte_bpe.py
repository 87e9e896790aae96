"""Test byte-level BPE encoding against tiktoken on unsplit texts, and decoding back to bytes."""

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from signalframe.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    read_ranks,
    split_text,
    tokenize_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import get_physical_plan, rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    *["<|endoftext|> it's 12,345 o'clock!?  \n\n we'll"] * 2,
    generate_text(1, 30_000, "bb"),
    "汉字，文本。" * 2000,
    "a" * 100_000,
    "x" + " \n" * 10_000 + " y" + "\u2003" * 10_000 + "\x1c" + "\n" * 10_001,
]


@settings(max_examples=500, deadline=None)
@given(st.text("as1'.,/ \n\t\x1c\x85\u00a0é汉，_²", max_size=30), st.integers(1, 5))
def test_split_text_preserves_pretokenization(text, segment_chars):
    pretokens = [
        pretoken
        for segment in split_text(text, segment_chars)
        for pretoken in regex.findall(SPLIT_PATTERN, segment)
    ]
    assert pretokens == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("segment_chars", [7, 1 << 15])
def test_token_ids_match_tiktoken_and_round_trip(spark, rank_file, segment_chars):
    reference = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(rank_file),
        special_tokens={},
    )
    tokenizer = ByteBpe(spark, rank_file, segment_chars)
    encoded_df = (
        make_documents_df(spark, TEXTS)
        .coalesce(1)
        .withColumn("ids", tokenizer.encode(col("text")))
    )
    actual = rows(
        encoded_df.withColumn("decoded", tokenizer.decode(col("ids"))),
        "doc_id",
        "ids",
        "decoded",
    )
    assert [row[1:] for row in actual] == [
        (reference.encode_ordinary(text or ""), (text or "").encode()) for text in TEXTS
    ]


def test_round_trips_whitespace_run_exceeding_regex_engine_limit(spark, rank_file):
    tokenizer = ByteBpe(spark, rank_file)
    text = expr("concat('a', repeat(' ', 1200000), 'b')")
    assert (
        spark.sql("SELECT 1")
        .select(tokenizer.decode(tokenizer.encode(text)) == text.cast("binary"))
        .first()[0]
    )


def test_decode_handles_partial_utf8_character_and_null(spark, rank_file):
    tokenizer = ByteBpe(spark, rank_file)
    partial_char_ids = lit([read_ranks(rank_file)[b"\xc3"]])
    decoded_df = spark.sql("SELECT 1").select(
        tokenizer.decode(partial_char_ids),
        tokenizer.decode(lit(None).cast("array<int>")),
    )
    assert tuple(decoded_df.first()) == (b"\xc3", b"")


def test_encode_udf_appears_once_in_plan(spark, rank_file):
    plan = get_physical_plan(
        tokenize_documents(make_documents_df(spark, ["a"]), ByteBpe(spark, rank_file))
    )
    assert plan.count("encode_texts(") == 1
