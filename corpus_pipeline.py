"""Convert raw documents to token ids: filter, remove exact and near duplicates, mix sources, and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. Null text is treated as
empty, so the first stage filters it out. Other columns pass through regardless of name, except those that the last
stage overwrites: `token_ids`, `n_tokens`, `ids_sha256` and `decoded_sha256`. Empty input produces empty output. See
the operators in `signalframe.llm` for how ties and duplicate rows are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from signalframe.llm.byte_bpe import ByteBpe, tokenize_documents
from signalframe.llm.exact_dedup import drop_exact_duplicates
from signalframe.llm.jaccard_join import drop_similar
from signalframe.llm.mixing import DatasetMixer, rotating_weights
from signalframe.llm.quality_rules import drop_rejected, profile_rules, order_rules
from signalframe.session import build_session, new_scratch_dir, configure_session
from signalframe.sources.filesystem import temporary_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass all quality rules."""
    configure_session(spark)
    return drop_rejected(docs, order_rules(profile_rules(docs)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    configure_session(spark)
    return drop_exact_duplicates(docs, prefer_longest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    configure_session(spark)
    return drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight, using the input word count as the budget. A document appears up to three times."""
    configure_session(spark)
    mixer = DatasetMixer()
    [quotas] = mixer.plan(docs, rotating_weights)
    return mixer.take(docs, quotas)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, token count and verification checksums."""
    configure_session(spark)
    return tokenize_documents(docs, ByteBpe(spark)).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each writes a Parquet table under `output_dir` (default: a scratch directory)."""
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the stages' tables")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
