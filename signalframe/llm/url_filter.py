"""URL filtering with hand-written allow/block rules and a logistic regression fallback for unmatched URLs.

The model uses hashed character n-grams of the host and path as features. It is trained on a small labelled table
and applied as a single SQL expression, so classifying a crawl takes one scan with no shuffle or Python UDF. If no
labelled URLs are available, the rules can label a sample of the crawl, and the model generalises to the rest.
"""

import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    get,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from signalframe.functions.arrays import array_literal
from signalframe.llm.columns import (
    bounded_sample,
    named,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from signalframe.session import configure_session
from signalframe.sources.filesystem import HadoopFolder, scratch_table

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on `host` (lowercase) or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


# The rules used by `url_verdicts`, and the maximum number of rule-labelled URLs it trains on.
CRAWL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
CRAWL_EXAMPLES = 5000


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression with one weight per n-gram hash bucket. The untrained default always predicts 0.5."""

    weights: Sequence[float] = (0.0,)
    intercept: float = 0.0
    gram_sizes: Sequence[int] = (3, 4, 5)

    def save(self, spark: SparkSession, folder: str) -> None:
        HadoopFolder(spark, folder).write_json("url_model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "UrlModel":
        return cls(**HadoopFolder(spark, folder).read_json("url_model.json"))

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = array_literal(self.weights, "double")

        def add_weight(acc: Column, feature: Column) -> Column:
            # For integer terms, this matches the bucket index that `HashingTF` used during training.
            return acc + get(weights, pmod(F.hash(feature), len(self.weights)))

        return 1 / (
            1
            + exp(
                -aggregate(
                    _hash_ngram_features(host, path, self.gram_sizes),
                    lit(self.intercept),
                    add_weight,
                )
            )
        )


def extract_host(url: Column) -> Column:
    """Return the text from the first `://` to the next `/`, `?` or `#`, ASCII-lowercased; empty without a `://`."""
    return translate(
        regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Return the URL path, excluding the query string and fragment."""
    return regexp_extract(url, _HOST_AND_PATH, 2)


def _hash_ngram_features(
    host: Column, path: Column, gram_sizes: Sequence[int]
) -> Column:
    """Return the distinct character n-gram hashes, treating host and path n-grams as separate features.

    Digits are normalised to zero so that the model does not overfit to page numbers in a small training set.
    """

    def hash_ngrams(part: str, value: Column, size: int) -> Column:
        padded = concat(
            lit("^"), translate(lower(value), string.digits, "0" * 10), lit("$")
        )
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))."), 1)
        return transform(ngrams, lambda ngram: F.hash(lit(part), ngram))

    parts = {"host": host, "path": path}
    return array_distinct(
        concat(
            *(
                hash_ngrams(part, parts[part], size)
                for part in parts
                for size in gram_sizes
            )
        )
    )


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return `[name, verdict]` for the longest matching rule, or null. Block rules take precedence in a tie."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    matches = [
        when(rule.fits(host, path), array(lit(rule.name), lit(rule.verdict)))
        for rule in sorted_rules
    ]
    return coalesce(*matches, lit(None).cast("array<string>"))


def label_by_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url: str = "url"
) -> DataFrame:
    """Build a training set with each distinct `url` that matches a rule and its `blocked` label."""
    url_col = text_or_empty(url)
    verdict = _longest_matching_rule(
        rules, extract_host(url_col), extract_path(url_col)
    )[1]
    return (
        pages.select(url_col.alias("url"), (verdict == "block").alias("blocked"))
        .dropna()
        .distinct()
    )


def train_url_model(
    labelled_df: DataFrame,
    url: str = "url",
    blocked: str = "blocked",
    gram_sizes: Sequence[int] = (3, 4, 5),
    n_buckets: int = 1 << 15,
    regularization: float = 5e-3,
    max_examples: int = 100_000,
) -> UrlModel:
    """Fit the model on URLs with a boolean label, sampling down to `max_examples` rows if there are more.

    Unlabelled rows are dropped, a null URL has an empty host and path, and duplicate rows are counted separately.
    If either class is missing, return an intercept-only model that predicts the smoothed block rate.
    """
    labelled_df = labelled_df.select(
        text_or_empty(url).alias("url"), named(blocked).cast("double").alias("label")
    ).dropna()
    url_col = col("url")
    terms = _hash_ngram_features(
        extract_host(url_col), extract_path(url_col), gram_sizes
    )
    train_df = scratch_table(
        bounded_sample(labelled_df, max_examples, url_col).select(
            "label", terms.alias("terms")
        )
    )
    n_blocked, n_allowed = train_df.select(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    if not (n_blocked and n_allowed):
        return UrlModel(intercept=log((n_blocked + 1) / (n_allowed + 1)))
    features_df = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_buckets
    ).transform(train_df)
    lr_model = LogisticRegression(
        regParam=regularization, elasticNetParam=0.5, maxIter=30
    ).fit(features_df)
    return UrlModel(
        lr_model.coefficients.toArray().tolist(), lr_model.intercept, list(gram_sizes)
    )


def judge_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` (allow or block) and the model's `block_probability` to every row.

    The longest matching rule sets the verdict, and block rules take precedence in a tie. If no rule matches, `rule`
    is null and the URL is blocked when its probability exceeds `threshold`. A null URL, or one without `://`, has
    an empty host and path. Rows are classified independently, including duplicates, and URLs are not truncated.
    Existing columns with an output column's name are overwritten, and empty input produces empty output. Rules are
    scanned linearly for every URL, so `rules` should be a short list of overrides.
    """
    host, path = col("host"), col("path")
    matched_rule = _longest_matching_rule(rules, host, path)
    parsed_df = pack_columns(
        pages,
        host=extract_host(text_or_empty(url)),
        path=extract_path(text_or_empty(url)),
    )
    scored_df = parsed_df.withColumns(
        {"winner": matched_rule, "probability": model.block_probability(host, path)}
    )
    model_verdict = when(col("probability") > threshold, "block").otherwise("allow")
    return unpack_columns(
        scored_df,
        host=host,
        path=path,
        rule=col("winner")[0],
        verdict=coalesce(col("winner")[1], model_verdict),
        block_probability=col("probability"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL with `CRAWL_RULES`, falling back to a model trained on the rule-labelled URLs."""
    configure_session(spark)
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    model = train_url_model(
        label_by_rules(pages, CRAWL_RULES), max_examples=CRAWL_EXAMPLES
    )
    classified_df = judge_urls(pages, model, CRAWL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )
