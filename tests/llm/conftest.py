import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from signalframe.llm.byte_bpe import DEFAULT_RANK_FILE
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


@pytest.fixture(scope="session")
def rank_file() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of vocabularies")
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write documents and pages tables with edge cases, duplicates, a near-duplicate chain and repeated lines."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    base_text = generate_text(1, 200)
    near_duplicates = [
        f"{base_text} {' '.join(map(str, range(n_added)))}"
        for n_added in (0, 30, 70, 400)
    ]
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *near_duplicates,
            base_text,
            base_text,
            "one line\n" * 12,
            generate_text(2).upper(),
        ],
    )
    pq.write_table(docs.toArrow(), corpus_dir / "documents.parquet")
    pages = docs.select(
        col("doc_id").alias("page_id"),
        col("source").alias("url"),
        col("text").alias("html"),
    )
    pq.write_table(pages.toArrow(), corpus_dir / "pages.parquet")
    return str(corpus_dir)
