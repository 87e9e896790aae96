"""A document quality classifier trained with weak supervision.

Overlapping labeling functions each vote good or bad on a document, or abstain. Expectation-maximisation (Dawid and
Skene, 1979) estimates each function's accuracy from their agreement across the whole corpus. The resulting soft
labels train a linear classifier on hashed words and word shapes, which also scores documents that no labeling
function covers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    exp,
    get,
    inline,
    lit,
    log,
    make_valid_utf8,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from signalframe.functions.arrays import array_literal, bind_once
from signalframe.llm.columns import (
    bounded_sample,
    count_matches,
    pack_columns,
    text_or_empty,
    unpack_columns,
    split_words,
)
from signalframe.llm.quality_rules import TEXT_METRICS, TextMetrics
from signalframe.session import configure_session
from signalframe.sources.filesystem import HadoopFolder, scratch_table, temporary_tables
from signalframe.training.model import sigmoid

BAD, GOOD, ABSTAIN = range(3)
_EXAMPLES_PER_TASK = 800


@dataclass(frozen=True)
class LabelingFunction:
    """Votes on a ratio of text metrics: `GOOD` within `good`, `BAD` outside `tolerable`, otherwise `ABSTAIN`."""

    name: str
    ratio: Callable[[TextMetrics], Column]
    tolerable: tuple[float, float]
    good: tuple[float, float] | None = None

    def vote(self, metrics: TextMetrics) -> Column:
        def apply_thresholds(ratio: Column) -> Column:
            is_good = ratio.between(*self.good) if self.good else lit(False)
            return (
                when(is_good, GOOD)
                .when(~ratio.between(*self.tolerable), BAD)
                .otherwise(ABSTAIN)
            )

        return bind_once(self.ratio(metrics), apply_thresholds)


def _per_word_rate(pattern: str) -> Callable[[TextMetrics], Column]:
    return lambda m: try_divide(count_matches(m.text, pattern), m["n_words"])


def _lexical_diversity(m: TextMetrics) -> Column:
    """Return Herdan's C (the log type-token ratio), which is largely insensitive to text length."""
    return try_divide(log(size(array_distinct(m["words"]))), log(m["n_words"]))


def _consecutive_repeat_ratio(m: TextMetrics) -> Column:
    """Return the fraction of words that equal the previous word."""
    repeats = bind_once(
        m["words"],
        lambda words: F.filter(words, lambda word, i: word == get(words, i - 1)),
    )
    return try_divide(size(repeats), m["n_words"])


DEFAULT_LABELLERS = (
    LabelingFunction(
        "sentences",
        _per_word_rate(r"[.?!](?<=\p{Ll}.)(?:\s+\p{Lu}|\s*$)"),
        (0.015, 0.4),
        good=(0.03, 0.25),
    ),
    LabelingFunction(
        "short_words",
        _per_word_rate(r" \p{Ll}{1,3}(?= )"),
        (0.05, 0.8),
        good=(0.12, 0.6),
    ),
    LabelingFunction(
        "non_letters",
        lambda m: try_divide(m["n_non_letters"], m["word_chars"]),
        (0.002, 0.12),
    ),
    LabelingFunction(
        "capitals", lambda m: try_divide(m["n_capitals"], m["word_chars"]), (0.001, 0.2)
    ),
    LabelingFunction(
        "symbols", lambda m: try_divide(m["n_symbols"], m["n_words"]), (0.0, 0.1)
    ),
    LabelingFunction("variety", _lexical_diversity, (0.75, 1.0)),
    LabelingFunction("stutter", _consecutive_repeat_ratio, (0.0, 0.15)),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior for a good document, and P(vote | class) indexed as `chances[labeling_function, class, vote]`."""

    prior: float
    chances: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeling function, excluding abstentions."""
        joint = self.chances[:, :, :ABSTAIN] * np.array(
            [[1 - self.prior], [self.prior]]
        )
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))

    @property
    def _evidence(self) -> tuple[float, np.ndarray]:
        """The prior log odds of a good document, and the log-likelihood ratio per labeling function and vote."""
        return float(np.log(self.prior / (1 - self.prior))), np.log(
            self.chances[:, GOOD] / self.chances[:, BAD]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each row of votes."""
        prior_log_odds, log_ratios = self._evidence
        return sigmoid(
            prior_log_odds + log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        )

    def posterior_column(self, votes: Column) -> Column:
        prior_log_odds, log_ratios = self._evidence
        terms = (
            get(array_literal(row, "double"), votes[i])
            for i, row in enumerate(log_ratios.tolist())
        )
        return 1 / (1 + exp(-sum(terms, lit(prior_log_odds))))


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_iter: int = 500
) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote patterns and their document counts.

    Initialising from the majority vote determines which of the two latent classes is the good one.
    """
    one_hot = np.eye(3)[patterns]
    n_good = one_hot[:, :, GOOD].sum(axis=1)
    n_bad = one_hot[:, :, BAD].sum(axis=1)
    posterior = (n_good + 0.5) / (n_good + n_bad + 1)
    for _ in range(max_iter):
        class_counts = counts[:, None] * np.stack([1 - posterior, posterior], axis=1)
        # One pseudocount per vote, plus one for the correct vote, stabilises estimates on a small or uniform corpus.
        vote_counts = np.einsum("pc,plv->lcv", class_counts, one_hot) + 1 + np.eye(2, 3)
        model = LabelModel(
            (class_counts[:, GOOD].sum() + 1) / (class_counts.sum() + 2),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        posterior, previous = model.posterior(patterns), posterior
        if np.allclose(posterior, previous, rtol=0, atol=1e-9):
            break
    return model


def _apply_labeling_functions(
    texts: DataFrame, labeling_functions: Sequence[LabelingFunction]
) -> DataFrame:
    text, words = col("text"), col("words")
    metrics_df = texts.withColumns(
        {"words": split_words(text), "word_chars": TEXT_METRICS["word_chars"](text)}
    )
    metrics = TextMetrics(
        text, words=words, n_words=size(words), word_chars=col("word_chars")
    )
    return metrics_df.select(
        "text", array(*(lf.vote(metrics) for lf in labeling_functions)).alias("votes")
    )


def _char_shape(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else character if character.isascii() else "?"


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


class _TermHasher:
    """Hashes a text's words, word shapes (`Aa,` for `Hello,`), and a marker for each repeated bigram into buckets."""

    def __init__(self, n_buckets: int):
        self.n_buckets = n_buckets
        self._shapes = np.frombuffer(
            "".join(
                _char_shape(chr(code_point)) for code_point in range(1 << 16)
            ).encode(),
            np.uint8,
        )

    def buckets(self, text: str) -> np.ndarray:
        shapes = self._shapes.take(
            np.frombuffer(f" {text}".encode("utf-32-le"), np.uint32), mode="clip"
        )
        shapes = _hash_words(shapes[1:][shapes[1:] != shapes[:-1]].tobytes())
        words = _hash_words(text.encode())
        bigrams = np.sort(3 * words[:-1] + words[1:])
        repeat_markers = np.zeros((bigrams[1:] == bigrams[:-1]).sum(), np.uint64)
        return (
            np.concatenate([words, ~shapes, repeat_markers]) % self.n_buckets
        ).astype(np.int32)

    def frequencies(self, text: Column) -> Column:
        """Return the relative frequency of each hash bucket as a sparse vector."""
        vector_type = to_arrow_type(VectorUDT())

        def vectorize(text: str) -> dict:
            buckets, counts = np.unique(self.buckets(text), return_counts=True)
            return {
                "type": 0,
                "size": self.n_buckets,
                "indices": buckets,
                "values": counts / counts.sum(),
            }

        def vectorize_batch(texts: pa.Array) -> pa.Array:
            return pa.array(map(vectorize, texts.to_pylist()), vector_type)

        return arrow_udf(vectorize_batch, VectorUDT())(make_valid_utf8(text))


@dataclass(frozen=True)
class QualityClassifier:
    """A label model and the linear classifier trained on it, whose logit is `intercept` plus the mean term weight."""

    label_model: LabelModel
    weights: Sequence[float] = (0.0,)
    intercept: float = 0.0

    def save(self, spark: SparkSession, folder: str) -> None:
        label_model_params = {
            "prior": self.label_model.prior,
            "chances": self.label_model.chances.tolist(),
        }
        classifier_params = {"weights": self.weights, "intercept": self.intercept}
        HadoopFolder(spark, folder).write_json(
            "quality_model.json", label_model_params | classifier_params
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityClassifier":
        params = HadoopFolder(spark, folder).read_json("quality_model.json")
        return cls(
            LabelModel(params["prior"], np.array(params["chances"])),
            params["weights"],
            params["intercept"],
        )

    def score(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add a `score` column from 0 to 1 and a `kept` column that is true when the score is at least `threshold`.

        Null, empty or blank texts score 0. If there was no training data, all other texts score 0.5. Identical
        texts get identical scores, and long texts are not truncated. Existing columns with an output column's name
        are overwritten, and empty input produces empty output.
        """
        hasher = _TermHasher(len(self.weights))
        weights = np.array(self.weights)
        intercept = self.intercept

        def score_batch(texts: pa.Array) -> pa.Array:
            means = [
                weights[buckets].mean() if buckets.size else -np.inf
                for buckets in map(hasher.buckets, texts.to_pylist())
            ]
            return pa.array(sigmoid(intercept + np.array(means)))

        scored_df = pack_columns(
            docs,
            score=arrow_udf(score_batch, "double")(
                make_valid_utf8(text_or_empty(text))
            ),
        )
        return unpack_columns(
            scored_df, score=col("score"), kept=col("score") >= threshold
        )


def train_quality_classifier(
    docs: DataFrame,
    text: str = "text",
    labeling_functions: Sequence[LabelingFunction] = DEFAULT_LABELLERS,
    max_examples: int = 5000,
    n_buckets: int = 1 << 16,
    regularization: float = 2e-3,
) -> QualityClassifier:
    """Fit the label model on the votes for all documents, and the classifier on at most `max_examples` of them.

    Only the counts of distinct vote patterns are collected to the driver: at most `3 ** len(labeling_functions)`
    rows. Texts with no words are excluded, and duplicate rows are counted separately.
    """
    texts = docs.select(text_or_empty(text).alias("text")).where(
        col("text").rlike(r"\S")
    )
    pattern_counts = sorted(
        _apply_labeling_functions(texts, labeling_functions)
        .groupBy("votes")
        .count()
        .collect()
    )
    patterns = np.array([votes for votes, _ in pattern_counts], int).reshape(
        -1, len(labeling_functions)
    )
    label_model = fit_label_model(
        patterns, np.array([count for _, count in pattern_counts], float)
    )

    sample_df = bounded_sample(texts, max_examples, col("text"))
    votes_df = _apply_labeling_functions(
        sample_df.repartition(-(-max_examples // _EXAMPLES_PER_TASK)),
        labeling_functions,
    )
    features = _TermHasher(n_buckets).frequencies(col("text"))
    soft_label = label_model.posterior_column(col("votes"))
    with temporary_tables(docs.sparkSession):
        train_df = scratch_table(
            votes_df.select(features.alias("features"), soft_label.alias("good"))
        )
        if train_df.isEmpty():
            return QualityClassifier(label_model)
        # Represent each soft label as one row per class, weighted by the class probability.
        positive = struct(lit(GOOD).alias("label"), col("good").alias("weight"))
        negative = struct(lit(BAD).alias("label"), (1 - col("good")).alias("weight"))
        estimator = LogisticRegression(
            weightCol="weight", regParam=regularization, elasticNetParam=1.0, maxIter=30
        )
        lr_model = estimator.fit(
            train_df.select("features", inline(array(positive, negative)))
        )
    return QualityClassifier(
        label_model, lr_model.coefficients.toArray().tolist(), lr_model.intercept
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on weak labels from the corpus and use it to score each document."""
    configure_session(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return train_quality_classifier(docs).score(docs).select("doc_id", "score", "kept")
