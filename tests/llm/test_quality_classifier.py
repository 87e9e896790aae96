"""Test label model accuracy, classifier generalization, and each stage against a pure-Python reference."""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import xxhash

from signalframe.llm import quality_classifier
from signalframe.llm.quality_classifier import (
    ABSTAIN,
    BAD,
    DEFAULT_LABELLERS,
    GOOD,
    QualityClassifier,
    fit_label_model,
    train_quality_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    generate_text,
    words,
)
from tests.support import rows


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.65, 0.6, 0.55])
    true_labels = rng.random(50_000) < 0.7
    votes = ((rng.random((50_000, 5)) < accuracies) == true_labels[:, None]).astype(int)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(
        [model.prior, *model.accuracies], [0.7, *accuracies], atol=0.02
    )
    majority = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > (
        majority == true_labels
    ).mean() + 0.03


def test_classifier_generalizes_to_unseen_documents(spark, tmp_path):
    train_texts = [
        *(generate_text(seed, 20 + seed % 200) for seed in range(500)),
        *map(junk, range(500, 620)),
        *EDGE_CASE_TEXTS,
    ]
    train_quality_classifier(
        make_documents_df(spark, train_texts).checkpoint(), max_examples=500
    ).save(spark, str(tmp_path))
    classifier = QualityClassifier.load(spark, str(tmp_path))
    clean_texts = [
        *(generate_text(seed, 20 + seed % 200) for seed in range(1000, 1100)),
        generate_text(0, 50_000),
        generate_text(1000, 20),
    ]
    test_df = make_documents_df(
        spark, [*clean_texts, *map(junk, range(2000, 2040)), *EDGE_CASE_TEXTS]
    ).checkpoint()
    _, scores, kept = zip(*rows(classifier.score(test_df), "doc_id", "score", "kept"))
    assert kept[:142] == (True,) * 102 + (False,) * 40
    assert (
        scores[0] == scores[101]
        and scores[142:145] == (0, 0, 0)
        and all(0 <= score <= 1 for score in scores)
    )


def test_training_on_blank_text_yields_default_scores(spark):
    classifier = train_quality_classifier(make_documents_df(spark, [None, " "]))
    assert rows(
        classifier.score(make_documents_df(spark, [None, "word"])), "score"
    ) == [(0.0,), (0.5,)]


def plain_votes(text: str) -> list[int]:
    tokens = words(text)

    def count_matches(pattern: str) -> int:
        return len(regex.findall(pattern.replace("BLANK", r" \t-\r"), text))

    ratios = {
        "sentences": count_matches(r"(?<=\p{Ll})[.?!](?:[BLANK]+\p{Lu}|[BLANK]*$)")
        / len(tokens),
        "short_words": count_matches(r" \p{Ll}{1,3}(?= )") / len(tokens),
        "non_letters": count_matches(r"[^\p{L}\p{M}BLANK]") / len("".join(tokens)),
        "capitals": count_matches(r"\p{Lu}") / len("".join(tokens)),
        "symbols": sum(map(text.count, "#*$%&|<>")) / len(tokens),
        "variety": (
            math.log(len(set(tokens))) / math.log(len(tokens))
            if len(tokens) > 1
            else None
        ),
        "stutter": sum(a == b for a, b in itertools.pairwise(tokens)) / len(tokens),
    }
    votes = []
    for labeller in DEFAULT_LABELLERS:
        ratio, (low, high), good_range = (
            ratios[labeller.name],
            labeller.tolerable,
            labeller.good,
        )
        is_good = good_range and good_range[0] <= ratio <= good_range[1]
        is_bad = ratio is not None and not low <= ratio <= high
        votes.append(GOOD if is_good else BAD if is_bad else ABSTAIN)
    return votes


def reference_posteriors(votes: list[list[int]]) -> list[float]:
    """Run per-document expectation-maximization, initialized by majority vote, with the label model's pseudocounts."""
    posteriors = [
        (doc_votes.count(GOOD) + 0.5)
        / (doc_votes.count(GOOD) + doc_votes.count(BAD) + 1)
        for doc_votes in votes
    ]
    for _ in range(200):
        vote_counts, class_counts = Counter(), {
            GOOD: sum(posteriors),
            BAD: len(posteriors) - sum(posteriors),
        }
        for doc_votes, posterior in zip(votes, posteriors):
            for labeller, vote in enumerate(doc_votes):
                vote_counts[labeller, GOOD, vote] += posterior
                vote_counts[labeller, BAD, vote] += 1 - posterior
        likelihoods = {
            (labeller, label, vote): (count + 1 + (vote == label))
            / (class_counts[label] + 4)
            for (labeller, label, vote), count in vote_counts.items()
        }
        joint = [
            [
                (class_counts[label] + 1)
                * math.prod(
                    likelihoods[i, label, vote] for i, vote in enumerate(doc_votes)
                )
                for label in class_counts
            ]
            for doc_votes in votes
        ]
        posteriors = [good / (bad + good) for good, bad in joint]
    return posteriors


def reference_score(text: str | None, classifier: QualityClassifier) -> float:
    if not words(text):
        return 0.0
    shape_text = regex.sub(r"[\U00010000-\U0010FFFF]", "?", text)
    for pattern, shape in [
        (r"[^\P{L}\p{Lu}]", "a"),
        (r"\p{Lu}", "A"),
        (r"\d", "0"),
        (r"[^\x00-\x7F]", "?"),
    ]:
        shape_text = regex.sub(pattern, shape, shape_text)
    shapes = words("".join(character for character, _ in itertools.groupby(shape_text)))
    bigrams = list(itertools.pairwise(words(text)))
    terms = [
        *(xxhash.xxh3_64_intdigest(word.encode()) for word in words(text)),
        *(2**64 - 1 - xxhash.xxh3_64_intdigest(shape.encode()) for shape in shapes),
        *[0] * (len(bigrams) - len(set(bigrams))),
    ]
    mean_weight = sum(
        classifier.weights[term % len(classifier.weights)] for term in terms
    ) / len(terms)
    return (1 + math.tanh((classifier.intercept + mean_weight) / 2)) / 2


def test_votes_posteriors_and_scores_match_reference(
    spark, small, tmp_path, monkeypatch
):
    texts = [
        *pq.read_table(f"{small}/documents.parquet")["text"].to_pylist(),
        *map(junk, range(8)),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents_df(spark, texts)
    classifiers = []
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")

    def train_and_capture(df) -> QualityClassifier:
        classifiers.append(train_quality_classifier(df))
        return classifiers[0]

    monkeypatch.setattr(
        quality_classifier, "train_quality_classifier", train_and_capture
    )
    actual = rows(quality_classifier.quality_scores(spark, str(tmp_path)))
    expected_scores = [reference_score(text, *classifiers) for text in texts]
    assert actual == [
        (doc_id, pytest.approx(score, abs=1e-9), score >= 0.5)
        for doc_id, score in enumerate(expected_scores)
    ]

    votes_df = quality_classifier._apply_labeling_functions(
        docs_df.filter(docs_df.text.rlike(r"\S")), DEFAULT_LABELLERS
    )
    posterior_col = classifiers[0].label_model.posterior_column(votes_df.votes)
    non_blank_texts, votes, posteriors = zip(
        *votes_df.select("text", "votes", posterior_col).collect()
    )
    assert list(votes) == list(map(plain_votes, non_blank_texts))
    assert posteriors == pytest.approx(reference_posteriors(votes), abs=1e-6)
