"""Heuristic quality rules, run as a short-circuit cascade.

A document is rejected by the first rule it fails, and later rules are not evaluated for it. Rule order affects the
cost but not which documents are kept, so each rule is profiled on a sample and the rules are ordered greedily by
additional rejections per second.

The rules compare text metrics: per-document counts that take at most `O(n log n)` time to compute.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from signalframe.functions.arrays import bind_once
from signalframe.llm.columns import (
    WORD_PATTERN,
    bounded_sample,
    count_matches,
    pack_columns,
    text_or_empty,
    unpack_columns,
    remove_whitespace,
    split_words,
)
from signalframe.session import configure_session
from signalframe.sources.filesystem import scratch_table, temporary_tables

REPEAT_NGRAM_SIZE = 5

# Lower bound on a rule's measured cost, since timings are noisy.
_MIN_SECONDS = 0.005


def count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return bind_once(
        values, lambda values: F.size(values) - F.size(array_distinct(values))
    ).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return count_duplicates(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    )


def word_ngrams(words: Column, size: int) -> Column:
    """Return all n-grams of `size` words as space-separated strings."""

    def build_ngrams(words: Column) -> Column:
        first_words = F.slice(words, 1, greatest(F.size(words) - (size - 1), lit(0)))
        return transform(
            first_words,
            lambda word, i: concat_ws(
                " ", word, *(words[i + k] for k in range(1, size))
            ),
        )

    return bind_once(words, build_ngrams)


def n_repeat_words(text: Column) -> Column:
    """Count the words covered by a repeated 5-gram, including its first occurrence."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == get(sorted_entries, i - 1).window) | (
                entry.window == get(sorted_entries, i + 1).window
            )

        return sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        # Each n-gram adds only the words that do not overlap the previous one. The first adds its full length.
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_NGRAM_SIZE)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(ngrams: Column) -> Column:
        entries = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        n_covered = bind_once(
            bind_once(sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return when(count_duplicates(ngrams) > 0, n_covered).otherwise(0)

    return bind_once(
        word_ngrams(split_words(text), REPEAT_NGRAM_SIZE), count_repeated_words
    ).cast("long")


TEXT_METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: count_matches(text, WORD_PATTERN),
    "word_chars": lambda text: length(remove_whitespace(text)).cast("long"),
    "n_symbols": lambda text: count_matches(text, r"[#*$%&|<>]"),
    "n_capitals": lambda text: count_matches(text, r"\p{Lu}"),
    "n_non_letters": lambda text: count_matches(text, r"[^\p{L}\s\p{M}]"),
    "n_lines": lambda text: count_matches(text, r"\S[^\n]*"),
    "n_dup_lines": n_dup_lines,
    "n_repeat_words": n_repeat_words,
}


class TextMetrics(dict):
    """Maps metric names to columns for `text`, falling back to `TEXT_METRICS` for any that are not precomputed."""

    def __init__(self, text: Column, **precomputed: Column):
        super().__init__(precomputed)
        self.text = text

    def __missing__(self, name: str) -> Column:
        return TEXT_METRICS[name](self.text)


@dataclass(frozen=True)
class QualityRule:
    """Rejects documents whose text metrics match a predicate."""

    name: str
    rejects: Callable[[TextMetrics], Column]


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 10)
REPEATED_PASSAGES = QualityRule(
    "repeated_passages", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]
)

DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    QualityRule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    QualityRule("symbols", lambda m: 100 * m["n_symbols"] > 25 * m["n_words"]),
    QualityRule("shouting", lambda m: 100 * m["n_capitals"] > 40 * m["word_chars"]),
    QualityRule(
        "few_letters", lambda m: 100 * m["n_non_letters"] > 50 * m["word_chars"]
    ),
    QualityRule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"]),
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's runtime on the sample and the IDs of the sample rows it rejected."""

    rule: QualityRule
    seconds: float
    rejected: frozenset[int]


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    text: str = "text",
    sample_rows: int = 1000,
    report: Sequence[str] = (),
) -> list[RuleProfile]:
    """Run each rule in isolation on at most `sample_rows` documents and measure its marginal cost.

    Timings exclude query planning and compilation, the baseline cost of a query with no rule, and the metrics that
    `evaluate_documents` always computes: `n_words` and those in `report`.
    """
    text_col = col("text")
    precomputed = {name: col(name) for name in ("n_words", *report)}
    sampled_texts = bounded_sample(
        docs.select(text_or_empty(text).alias("text")), sample_rows, text_col
    )
    columns = {
        "number": monotonically_increasing_id(),
        **{name: TEXT_METRICS[name](text_col) for name in precomputed},
    }
    with temporary_tables(docs.sparkSession):
        sample_df = scratch_table(sampled_texts.withColumns(columns))

        def time_filter(condition: Column) -> tuple[float, frozenset[int]]:
            query = sample_df.filter(condition).select("number")
            rejected_ids = frozenset(row.number for row in query.collect())
            start_time = time.perf_counter()
            query.collect()
            return time.perf_counter() - start_time, rejected_ids

        overhead, _ = time_filter(octet_length(text_col) < 0)
        runs = [
            time_filter(rule.rejects(TextMetrics(text_col, **precomputed)))
            for rule in rules
        ]
    return [
        RuleProfile(rule, max(elapsed - overhead, _MIN_SECONDS), row_ids)
        for rule, (elapsed, row_ids) in zip(rules, runs)
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[QualityRule]:
    """Order rules by rejections per second, ignoring rows already rejected. Ties go to the cheaper rule."""
    remaining, rejected_ids, ordered = list(profiles), frozenset(), []
    while remaining:
        best = max(
            remaining,
            key=lambda profile: (
                len(profile.rejected - rejected_ids) / profile.seconds,
                -profile.seconds,
            ),
        )
        remaining.remove(best)
        ordered.append(best.rule)
        rejected_ids |= best.rejected
    return ordered


def _first_failed_rule(rules: Sequence[QualityRule], metrics: TextMetrics) -> Column:
    """Return the name of the first failed rule, or null. `coalesce` short-circuits, so later rules are skipped."""
    return coalesce(
        *(when(rule.rejects(metrics), rule.name) for rule in rules),
        lit(None).cast("string"),
    )


def evaluate_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    text: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Add `n_words`, the metrics named in `report`, `rejected_by` (a rule name or null) and `kept` to every row.

    Rules run in the given order; see `order_rules`. Reported metrics are computed for every row and reused by the
    rules. All metrics are zero for null or empty texts, and long texts are not truncated. Rows are evaluated
    independently, including duplicates. Existing columns with an output column's name are overwritten, and empty
    input produces empty output.
    """
    metric_cols = {name: col(name) for name in ("n_words", *report)}
    metrics_df = pack_columns(
        docs,
        text=text_or_empty(text),
        **{name: TEXT_METRICS[name](text_or_empty(text)) for name in metric_cols},
    )
    evaluated_df = metrics_df.withColumn(
        "failure", _first_failed_rule(rules, TextMetrics(col("text"), **metric_cols))
    )
    return unpack_columns(
        evaluated_df, **metric_cols, rejected_by=col("failure"), kept=isnull("failure")
    )


def drop_rejected(
    docs: DataFrame, rules: Sequence[QualityRule], text: str = "text"
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as kept, preserving the input schema."""
    text_col = text_or_empty(text)
    failed_rule = bind_once(
        TEXT_METRICS["n_words"](text_col),
        lambda n: _first_failed_rule(rules, TextMetrics(text_col, n_words=n)),
    )
    return docs.filter(failed_rule.isNull())


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, whether it fails either base rule, and whether it passes all rules."""
    configure_session(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    metric_names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ordered_rules = order_rules(profile_rules(docs, report=metric_names))
    evaluated_df = evaluate_documents(docs, ordered_rules, report=metric_names)
    metrics = TextMetrics(
        text_or_empty("text"), **{name: col(name) for name in metric_names}
    )
    base_failed = TOO_SHORT.rejects(metrics) | REPEATED_PASSAGES.rejects(metrics)
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


# DuckDB SQL equivalent of `rule_verdicts`.
RULE_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS ls
    FROM documents
), windows AS (
    SELECT doc_id, place, count(*) OVER five AS n, string_agg(word, ' ') OVER five AS passage
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE n = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT inside) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS inside FROM repeated) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(ls) - len(list_distinct(ls)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, len(ls) AS n_lines, len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) AS n_non_letters
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 100 * n_dup_lines <= 50 * n_lines AND 100 * n_symbols <= 25 * n_words
        AND 100 * n_capitals <= 40 * word_chars AND 100 * n_non_letters <= 50 * word_chars
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM measured
"""
