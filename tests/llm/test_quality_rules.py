"""Test quality metrics against a pure-Python reference, plus rule ordering and short-circuit evaluation."""

import random
from collections import Counter

from pyspark.sql.functions import raise_error

from signalframe.llm.quality_rules import (
    DEFAULT_RULES,
    TOO_SHORT,
    RuleProfile,
    QualityRule,
    drop_rejected,
    profile_rules,
    evaluate_documents,
    order_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    junk,
    generate_text,
    words,
)
from tests.support import rows

METRIC_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def plain_measures(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = list(zip(*(tokens[k:] for k in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#😀", " "], [9, 9, 3, 1, 1], k=size))
        for size in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a a a",
        "a a a a a a",
        "x " * 100_000,
        generate_text(1, 50_000) + " " + generate_text(1, 70),
    ]
    actual = rows(
        evaluate_documents(
            make_documents_df(spark, texts).checkpoint(), [], report=METRIC_COLUMNS
        ),
        "doc_id",
        *METRIC_COLUMNS,
    )
    assert [row[1:] for row in actual] == list(map(plain_measures, texts))


def test_keeps_only_clean_documents_regardless_of_rule_order(spark):
    clean_texts = [
        generate_text(seed, 10 + 20 * seed, lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    numeric_text = " ".join(map(str, range(100, 200)))
    docs_df = make_documents_df(
        spark, [*clean_texts, *map(junk, range(8)), *EDGE_CASE_TEXTS, numeric_text]
    ).checkpoint()
    profiles = profile_rules(docs_df)
    assert {profile.rule: len(profile.rejected) for profile in profiles}[
        TOO_SHORT
    ] == len(EDGE_CASE_TEXTS)
    for rules in (order_rules(profiles), DEFAULT_RULES[::-1]):
        assert rows(drop_rejected(docs_df, rules), "doc_id", "text") == list(
            enumerate(clean_texts)
        )
        assert rows(
            evaluate_documents(docs_df, rules).filter("kept"), "doc_id", "text"
        ) == list(enumerate(clean_texts))


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rule_stats = {
        "slow": (10, range(50)),
        "twin": (1.1, range(30)),
        "cheap": (1, range(30)),
        "idle": (0.1, ()),
    }
    profiles = [
        RuleProfile(QualityRule(name, None), cost, frozenset(rejected))
        for name, (cost, rejected) in rule_stats.items()
    ]
    assert [rule.name for rule in order_rules(profiles)] == [
        "cheap",
        "slow",
        "idle",
        "twin",
    ]


def test_evaluation_short_circuits_after_first_rejection(spark):
    raising_rule = QualityRule(
        "trap", lambda metrics: raise_error(metrics.text).cast("boolean")
    )
    docs_df = make_documents_df(spark, ["too short", None]).checkpoint()
    assert (
        rows(evaluate_documents(docs_df, [TOO_SHORT, raising_rule]), "rejected_by")
        == [("too_short",)] * 2
    )
    assert drop_rejected(docs_df, [TOO_SHORT, raising_rule]).isEmpty()
