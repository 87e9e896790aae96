"""Test URL rule matching and model generalization to unseen URLs. All URLs are synthetic."""

import math
import random
import re
import struct

import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from signalframe.llm import url_filter
from signalframe.llm.url_filter import (
    CRAWL_RULES,
    UrlModel,
    UrlRule,
    judge_urls,
    label_by_rules,
    train_url_model,
)
from signalframe.session import create_local_df
from tests.llm.corpus import generate_text, words
from tests.support import get_physical_plan, rows

RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("allow", "net", "/es/"),
    UrlRule("block", "net", "/es/"),
]
CASES = [
    (
        "https://A.Example.COM/en/x?q=/#f",
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?next=/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("x://net/es/a\nb://c", "net", "/es/a\nb://c", "net/es/", "block"),
    ("http://ÄB.org#/", "Äb.org", "", None, "allow"),
    ("http://a.org/" + "😀x" * 50_000, "a.org", "/" + "😀x" * 50_000, None, "allow"),
    *(
        (url, "", "", None, "allow")
        for url in (None, None, "", "example.com/en/", "://")
    ),
]


def labelled(spark, seed: int, n_rows: int):
    rng = random.Random(seed)

    def make_row(name: str) -> dict:
        host_suffix, path_prefix = rng.choice(
            [("", ""), ("", ""), ("-casino", ""), ("", "cheap-pills")]
        )
        return {
            "url": f"https://{name}{host_suffix}.test/{path_prefix}{rng.randrange(9999)}",
            "blocked": bool(host_suffix or path_prefix),
        }

    return create_local_df(
        spark,
        list(map(make_row, words(generate_text(seed, n_rows)))),
        "url string, blocked boolean",
    )


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = create_local_df(
        spark,
        [{"id": i, "url": case[0]} for i, case in enumerate(CASES)],
        "id int, url string",
    )
    actual = rows(
        judge_urls(pages_df, UrlModel(), RULES),
        "id",
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[1:] for row in actual] == CASES


def test_model_generalizes_to_unseen_urls_without_udfs_or_shuffle(spark, tmp_path):
    train_url_model(labelled(spark, 1, 600).coalesce(1), max_examples=400).save(
        spark, str(tmp_path)
    )
    result_df = judge_urls(
        labelled(spark, 2, 300).checkpoint(), UrlModel.load(spark, str(tmp_path))
    )
    assert result_df.filter("blocked = (verdict = 'block')").count() >= 295
    assert not any(
        node in get_physical_plan(result_df) for node in ("Exchange", "Python", "UDF")
    )


def test_scoring_and_training_hash_to_the_same_buckets(spark):
    terms_df = spark.range(-3, 4).selectExpr("int(id * 700000001) AS term")
    hashing_tf = HashingTF(numFeatures=1000)
    buckets = terms_df.select("term", pmod(F.hash("term"), 1000)).collect()
    assert all(hashing_tf.indexOf(term) == bucket for term, bucket in buckets)


@pytest.mark.parametrize(
    "labels, probability", [([], 0.5), ([None], 0.5), ([True, True, None], 0.75)]
)
def test_model_falls_back_to_smoothed_prior_without_both_classes(
    spark, labels, probability
):
    train_df = create_local_df(
        spark,
        [{"url": None, "blocked": label} for label in labels],
        "url string, blocked boolean",
    )
    result_df = judge_urls(
        spark.sql("SELECT 'http://a.test/' AS url"), train_url_model(train_df)
    )
    assert result_df.first().block_probability == pytest.approx(probability)


def reference_match_rule(url: str | None) -> tuple:
    """Return the URL's host and path, and the name and verdict of the longest matching rule."""
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + rest
    matching_rules = [
        rule
        for rule in CRAWL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule and rule.verdict


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Compute Spark's variant of 32-bit MurmurHash3, which mixes each trailing byte as a separate word."""

    def rotate_left(value: int, bits: int) -> int:
        return (value % 2**32 << bits | value % 2**32 >> 32 - bits) % 2**32

    for word in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        seed = (
            rotate_left(seed ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        ) % 2**32
    seed ^= len(data)
    for shift, factor in [(16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)]:
        seed = (seed ^ seed >> shift) * factor % 2**32
    return seed


def reference_probability(host: str, path: str, model: UrlModel) -> float:
    normalized_parts = {
        part: f"^{re.sub('[0-9]', '0', value.lower())}$"
        for part, value in [(b"host", host), (b"path", path)]
    }
    features = {
        murmur3_32(value[start : start + size].encode(), murmur3_32(part))
        for part, value in normalized_parts.items()
        for size in model.gram_sizes
        for start in range(len(value) - size + 1)
    }
    weights = [
        model.weights[murmur3_32(struct.pack("<I", feature)) % len(model.weights)]
        for feature in features
    ]
    return 1 / (1 + math.exp(-model.intercept - sum(weights)))


def test_url_verdicts_match_reference(spark, data_dir, monkeypatch):
    models = []
    monkeypatch.setattr(
        url_filter,
        "judge_urls",
        lambda *args: models.append(args[1]) or judge_urls(*args),
    )
    actual = rows(url_filter.url_verdicts(spark, str(data_dir / "sf0.01")))
    expected = []
    for page_id, url in rows(
        pq.read_table(data_dir / "sf0.01/pages.parquet"), "page_id", "url"
    ):
        host, path, rule, verdict = reference_match_rule(url)
        probability = reference_probability(host, path, *models)
        expected.append(
            (
                page_id,
                host,
                path,
                rule,
                verdict or ["allow", "block"][probability > 0.5],
                pytest.approx(probability),
            )
        )
    assert actual == expected and {(row[3] is None, row[4]) for row in actual} >= {
        (True, "allow"),
        (False, "block"),
    }


def test_model_trained_on_rule_labels_generalizes_to_held_out_hosts(spark, data_dir):
    pages_df = spark.read.parquet(str(data_dir / "sf0.1/pages.parquet"))
    is_held_out = pmod(F.hash(url_filter.extract_host(col("url"))), 4) == 0
    model = train_url_model(label_by_rules(pages_df.filter(~is_held_out), CRAWL_RULES))
    predictions = rows(
        judge_urls(pages_df.filter(is_held_out), model), "url", "verdict"
    )
    agreements = [
        verdict == reference_match_rule(url)[3]
        for url, verdict in predictions
        if reference_match_rule(url)[3]
    ]
    assert len(agreements) > 100 and sum(agreements) > 0.95 * len(agreements)
