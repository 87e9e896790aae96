"""Word-based language identification with backoff to character n-grams (after Jauhiainen et al., 2016).

A word seen at least once in training is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean over its known n-grams, using the largest n for which it has any. The predicted language of a text
is the one with the highest mean score over all its words.

A word or n-gram that is missing from a language gets a smoothing floor shared by all languages: a quarter of the lowest
frequency observable in any of them. The model therefore stores only each language's *gain*, its log frequency relative
to that floor.

The vocabulary grows with the corpus, so the model is stored as two tables. The most frequent words, which cover nearly
all of any text, are broadcast and scored during the scan. The remaining words are looked up with a join.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    exp,
    explode,
    floor,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    ln,
    log2,
    lower,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from signalframe.functions.arrays import array_literal, bind_once
from signalframe.joins import join_lookup
from signalframe.llm.columns import (
    text_digest,
    named,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from signalframe.session import (
    run_in_parallel,
    create_local_df,
    task_slots,
    configure_session,
)
from signalframe.sources.filesystem import (
    HadoopFolder,
    new_scratch_location,
    scratch_table,
    temporary_tables,
)

UNDETERMINED = "und"

# Broadcast the most frequent words, up to this share of the training tokens and this number of gain entries.
# The n-gram table is broadcast if it fits the same entry limit. These limits affect the query plan, not the results.
BROADCAST_SHARE = 0.95
MAX_BROADCAST_GAINS = 1_000_000

# Sentinel value of `n` that distinguishes whole-word counts from n-gram counts.
_WORDS = 0
_FLOOR_SHARE = 0.25
_FEATURES = "feature string, count bigint, gains array<struct<lang: int, gain: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Word and n-gram tables with one row per `feature`, holding its `count` and its `gains` by language index."""

    languages: list[str]
    max_gram: int
    words: DataFrame
    grams: DataFrame

    def save(self, spark: SparkSession, folder: str) -> None:
        run_in_parallel(
            spark,
            lambda: self.words.write.parquet(f"{folder}/words"),
            lambda: self.grams.write.parquet(f"{folder}/grams"),
        )
        HadoopFolder(spark, folder).write_json(
            "languages.json", {"languages": self.languages, "max_gram": self.max_gram}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        tables = {
            name: spark.read.schema(_FEATURES).parquet(f"{folder}/{name}")
            for name in ("words", "grams")
        }
        return cls(**HadoopFolder(spark, folder).read_json("languages.json"), **tables)


def _words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters and their combining marks."""
    return regexp_extract_all(lower(text), lit(r"\p{L}[\p{L}\p{M}]*"), 0)


def _extract_longest_ngrams(word_col: str, max_gram: int) -> Column:
    """Extract the longest n-gram at each position of a space-padded word. Shorter n-grams are prefixes of these."""
    return regexp_extract_all(
        concat(lit(" "), word_col, lit(" ")), lit(f"(?=(.{{1,{max_gram}}}))."), 1
    )


def _explode_ngram_prefixes(ngrams: DataFrame) -> DataFrame:
    """Explode each `gram` into one row per prefix, as a `feature` of length `n`."""
    with_lengths = ngrams.withColumn("n", explode(sequence(lit(1), length("gram"))))
    return with_lengths.withColumn("feature", left("gram", "n")).where(
        col("feature") != " "
    )


def _count_ngrams(word_counts: DataFrame, max_gram: int) -> DataFrame:
    """Count the n-grams of each distinct word, weighted by the word's frequency."""
    total = F.sum("count").alias("count")
    ngram = explode(_extract_longest_ngrams("feature", max_gram)).alias("gram")
    longest_ngrams = (
        word_counts.select("lang", "count", ngram).groupBy("lang", "gram").agg(total)
    )
    return (
        _explode_ngram_prefixes(longest_ngrams)
        .groupBy("lang", "n", "feature")
        .agg(total)
    )


def train_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang", max_gram: int = 4
) -> LanguageModel:
    """Train a model from the word and n-gram counts of all labelled documents. Duplicate rows are each counted.

    Languages with no words are omitted. The model's tables are kept in scratch storage until it is saved; only the
    language names and totals are collected to the driver.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        named(lang).cast("string").alias("lang"), text_or_empty(text).alias("text")
    ).dropna()
    words = labelled.select("lang", explode(_words(col("text"))).alias("feature"))
    scratch_path = new_scratch_location(spark)
    with temporary_tables(spark):
        word_counts = scratch_table(
            words.groupBy("lang", "feature").count()
        ).withColumn("n", lit(_WORDS))
        ngram_counts = scratch_table(_count_ngrams(word_counts, max_gram))
        totals = (
            word_counts.unionByName(ngram_counts)
            .groupBy("lang", "n")
            .sum("count")
            .collect()
        )
        lang_ids = {
            name: index
            for index, name in enumerate(sorted({row.lang for row in totals}))
        }
        max_totals = dict(sorted((n, total) for _, n, total in totals))
        base_gains = [
            {
                "lang": name,
                "n": n,
                "number": lang_ids[name],
                "gain_of_one": math.log(max_totals[n] / total / _FLOOR_SHARE),
            }
            for name, n, total in totals
        ]
        base_gains = create_local_df(
            spark, base_gains, "lang string, n int, number int, gain_of_one double"
        )
        gain = struct(
            col("number").alias("lang"),
            (col("gain_of_one") + ln("count")).alias("gain"),
        )

        def build_features(counts: DataFrame) -> DataFrame:
            features = join_lookup(
                counts, base_gains, ["lang", "n"], spread_by="feature"
            ).groupBy("feature")
            return features.agg(
                F.sum("count").alias("count"), collect_list(gain).alias("gains")
            )

        LanguageModel(
            list(lang_ids),
            max_gram,
            build_features(word_counts),
            build_features(ngram_counts),
        ).save(spark, scratch_path)
    return LanguageModel.load(spark, scratch_path)


def _frequent_word_filter(model: LanguageModel) -> Column:
    """Return a predicate that selects the words to broadcast, based on a log-scale histogram of word counts."""
    bucket = floor(4 * log2("count"))
    histogram = sorted(
        model.words.groupBy(bucket).agg(F.sum("count"), F.sum(size("gains"))).collect(),
        reverse=True,
    )
    buckets, counts, n_gains = np.array(histogram).T
    within_limits = (counts.cumsum() <= BROADCAST_SHARE * counts.sum()) & (
        n_gains.cumsum() <= MAX_BROADCAST_GAINS
    )
    return bucket >= int(buckets.min(where=within_limits, initial=buckets[0] + 1))


def _score_frequent_words(
    text: Column, frequent_words: DataFrame, n_languages: int
) -> Column:
    """Return a struct of `n_words`, per-language `sums` of frequent-word gains, and the remaining `rare` words."""
    table = frequent_words.toArrow()
    broadcast_vocab = frequent_words.sparkSession.sparkContext.broadcast(
        (pd.Index(table["feature"].to_numpy(), object), table["gains"].combine_chunks())
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        (vocab, gains), words = (
            broadcast_vocab.value,
            texts.flatten().dictionary_encode(),
        )
        n_distinct = max(len(words.dictionary), 1)
        doc_word_keys = (
            pc.list_parent_indices(texts).to_numpy() * n_distinct
            + words.indices.to_numpy()
        )
        doc_word_keys, counts = np.unique(doc_word_keys, return_counts=True)
        doc_indices, word_ids = np.divmod(doc_word_keys, n_distinct)
        vocab_indices = vocab.get_indexer(
            pd.Index(words.dictionary.to_numpy(zero_copy_only=False), object)
        )[word_ids]
        is_rare = vocab_indices < 0

        matched_gains = gains.take(vocab_indices[~is_rare])
        key_indices = np.flatnonzero(~is_rare)[
            pc.list_parent_indices(matched_gains).to_numpy()
        ]
        lang_ids, values = (
            field.to_numpy() for field in matched_gains.flatten().flatten()
        )
        doc_lang_keys = doc_indices[key_indices] * n_languages + lang_ids
        sums = np.bincount(
            doc_lang_keys, values * counts[key_indices], len(texts) * n_languages
        ).astype(float)
        rare = pa.StructArray.from_arrays(
            [words.dictionary.take(word_ids[is_rare]), counts[is_rare]],
            ["word", "times"],
        )
        offsets = np.arange(len(texts) + 1)
        fields = {
            "n_words": pc.list_value_length(texts),
            "sums": pa.ListArray.from_arrays(offsets * n_languages, sums),
            "rare": pa.ListArray.from_arrays(
                doc_indices[is_rare].searchsorted(offsets), rare
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "n_words int, sums array<double>, rare array<struct<word: string, times: bigint>>"
    return arrow_udf(score_batch, schema)(_words(text))


def _score_unseen_words(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the `gains` of each distinct unseen `word`, keyed by `digest`. Words with no known letter are omitted."""
    # These rows are small but expensive to score, so repartition explicitly to prevent size-based coalescing.
    distinct_words = words.dropDuplicates(["digest"]).repartition(
        task_slots(words.sparkSession), "digest"
    )
    longest_ngrams = distinct_words.select(
        "digest", explode(_extract_longest_ngrams("word", model.max_gram)).alias("gram")
    )
    word_ngrams = _explode_ngram_prefixes(longest_ngrams)
    ngram_gains = model.grams.select("feature", "gains")
    if ngram_gains.select(F.sum(size("gains"))).first()[0] <= MAX_BROADCAST_GAINS:
        matched = word_ngrams.join(broadcast(ngram_gains), "feature")
    else:
        matched = join_lookup(word_ngrams, ngram_gains, "feature", spread_by="digest")
    by_lang = matched.select("digest", "n", posexplode("gains")).groupBy(
        "digest", "n", "col.lang"
    )
    totals = by_lang.agg(
        F.sum("col.gain").alias("gain"), count_if(col("pos") == 0).alias("n_grams")
    )
    totals_by_length = totals.groupBy("digest", "n").agg(
        collect_list(struct("lang", "gain")).alias("totals"),
        F.sum("n_grams").alias("n_grams"),
    )
    means = transform(
        "totals", lambda total: total.withField("gain", total.gain / col("n_grams"))
    )
    return totals_by_length.groupBy("digest").agg(max_by(means, "n").alias("gains"))


def _sum_rare_word_scores(
    partial_scores: DataFrame, rare_words: DataFrame, model: LanguageModel
) -> DataFrame:
    """Sum the gains of each text's `rare` words into `added`, a map of language to total, with one row per `number`."""
    doc_words = partial_scores.select("number", inline("rare"))
    word_gains = rare_words.select("feature", "gains")
    joined = join_lookup(
        doc_words, word_gains.toDF("word", "gains"), "word", "left", spread_by="number"
    )
    joined = scratch_table(
        joined.withColumn("word", when(isnull("gains"), col("word")))
    )
    # A word can be as long as a whole text, so its n-gram rows carry only its digest.
    unseen = (
        joined.where(col("word").isNotNull())
        .drop("gains")
        .withColumn("digest", text_digest(col("word")))
    )
    backoff_gains = scratch_table(
        _score_unseen_words(unseen.select("digest", "word"), model)
    )
    scored_unseen = join_lookup(unseen, backoff_gains, "digest", spread_by="number")
    scored = joined.unionByName(scored_unseen.drop("digest"))
    lang_gains = scored.select("number", "times", inline("gains")).repartition("number")
    totals = lang_gains.groupBy("number", "lang").agg(
        F.sum(col("times") * col("gain")).alias("gain")
    )
    return totals.groupBy("number").agg(
        map_from_entries(collect_list(struct("lang", "gain"))).alias("added")
    )


def _predict_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return a `verdict` struct of score and language per text `digest`. Texts with no words are omitted."""
    is_frequent = _frequent_word_filter(model)
    first_pass = _score_frequent_words(
        col("text"), model.words.where(is_frequent), len(model.languages)
    ).alias("found")
    partial_scores = texts.select("digest", first_pass).select(
        monotonically_increasing_id().alias("number"), "*"
    )
    partial_scores = scratch_table(
        partial_scores.select("number", "digest", "found.*")
    ).where(col("n_words") > 0)
    scores = partial_scores.drop("rare").join(
        _sum_rare_word_scores(partial_scores, model.words.where(~is_frequent), model),
        "number",
        "left",
    )

    def mean_gain(total: Column, lang: Column) -> Column:
        # Round so that floating-point summation order cannot affect tie-breaking.
        return F.round(
            (total + coalesce(try_element_at("added", lang), lit(0))) / col("n_words"),
            10,
        )

    def predict(means: Column) -> Column:
        max_mean = array_max(means)
        normalizer = bind_once(
            max_mean,
            lambda max_mean: aggregate(
                means, lit(0.0), lambda acc, x: acc + exp(x - max_mean)
            ),
        )
        language = get(
            array_literal(model.languages, "string"),
            array_position(means, max_mean) - 1,
        )
        return struct((1 / normalizer).alias("score"), language.alias("lang"))

    return scores.groupBy("digest").agg(
        F.max(bind_once(transform("sums", mean_gain), predict)).alias("verdict")
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1 to every row. The id is used only to reduce skew from repeated texts.

    The score is the predicted language's geometric mean word frequency, normalized over all languages. Ties go to the
    first language. The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Long texts are not truncated, and identical texts get identical results. Existing columns with the same
    names as the outputs are overwritten, and empty input gives an empty result.
    """
    if not model.languages:
        return unpack_columns(
            pack_columns(docs), lang_pred=lit(UNDETERMINED), score=lit(0.0)
        )
    spark = docs.sparkSession
    content = text_or_empty(text)
    packed = pack_columns(
        docs, id=named(id_column), text=content, digest=text_digest(content)
    )
    scratch_path = new_scratch_location(spark)
    with temporary_tables(spark):
        _predict_languages(packed, model).write.parquet(scratch_path)
    with_predictions = join_lookup(
        packed.drop("text"), spark.read.parquet(scratch_path), "digest", "left"
    )
    language = coalesce("verdict.lang", lit(UNDETERMINED))
    score = coalesce("verdict.score", lit(0.0))
    return unpack_columns(with_predictions, lang_pred=language, score=score)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    configure_session(spark)
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = train_language_model(docs.where(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
