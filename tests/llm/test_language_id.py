"""Test language identification against a pure Python reference model and on held-out texts."""

import functools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from signalframe.llm import language_id
from signalframe.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)
from tests.support import rows

LANGUAGES = sorted(SYLLABLES)
TRAINING_ROWS = [
    *(
        (seed, generate_text(seed, 100, lang), lang)
        for lang in LANGUAGES
        for seed in [*range(10), 0]
    ),
    *[
        (None, "unlabelled " * 50, None),
        (1, None, "dd"),
        (2, "123", "ee"),
        (3, "𐐀𐐨 " * 9, "bb"),
    ],
]
HELD_OUT = [
    (generate_text(seed, 3 + seed % 20, lang), lang)
    for lang in LANGUAGES
    for seed in range(100, 140)
]
TEXTS = [
    *(text for text, _ in HELD_OUT),
    *EDGE_CASE_TEXTS,
    "12 !\u0301",
    "汉字",
    "𐐨𐐨𐐨 qñq",
    "pf" * 50_000,
    generate_text(7, 20_000),
]


def letter_runs(text: str | None) -> list[str]:
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())


def char_ngrams(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return (
        [
            ngram
            for start in range(len(padded) - n + 1)
            if (ngram := padded[start : start + n]) != " "
        ]
        if n
        else [word]
    )


class ReferenceModel:
    """In-memory reference model that counts every word and character n-gram in the training rows."""

    def __init__(self, training_rows):
        self.counts = defaultdict(Counter)
        vocabularies = defaultdict(Counter)
        for _, text, lang, *_ in training_rows:
            vocabularies[lang].update(letter_runs(text) if lang else ())
        for lang, vocabulary in vocabularies.items():
            for word, count in vocabulary.items():
                for n in range(5):
                    for feature in char_ngrams(word, n):
                        self.counts[lang, n][feature] += count
        self.languages = sorted({lang for lang, _ in self.counts})
        self.totals = [
            np.array([self.counts[lang, n].total() for lang in self.languages])
            for n in range(5)
        ]
        self.word_scores = functools.cache(self.word_scores)

    def word_scores(self, word: str) -> np.ndarray:
        for n in (0, 4, 3, 2, 1):
            counts = [
                [self.counts[lang, n][feature] for lang in self.languages]
                for feature in char_ngrams(word, n)
            ]
            if seen_counts := list(filter(any, counts)):
                frequencies = np.array(seen_counts) / np.maximum(self.totals[n], 1)
                return np.log(
                    np.where(frequencies > 0, frequencies, 0.25 / self.totals[n].max())
                ).mean(axis=0)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple:
        if not letter_runs(text):
            return "und", 0
        geometric_means = np.exp(
            np.mean(list(map(self.word_scores, letter_runs(text))), axis=0)
        )
        return self.languages[geometric_means.argmax()], pytest.approx(
            geometric_means.max() / geometric_means.sum(), abs=1e-8
        )


def collect_predictions(spark, model: LanguageModel, texts) -> list[tuple]:
    predictions_df = identify_languages(
        make_documents_df(spark, texts).coalesce(2), model
    )
    return [row[1:] for row in rows(predictions_df, "doc_id", "lang_pred", "score")]


def test_predictions_match_reference_model_and_held_out_labels(spark, tmp_path):
    train_language_model(make_documents_df(spark, TRAINING_ROWS)).save(
        spark, str(tmp_path)
    )
    model = LanguageModel.load(spark, str(tmp_path))
    predictions = collect_predictions(spark, model, TEXTS)
    assert model.languages == LANGUAGES and predictions == list(
        map(ReferenceModel(TRAINING_ROWS).predict, TEXTS)
    )
    assert all(row[0] == lang for row, (_, lang) in zip(predictions, HELD_OUT))
    assert collect_predictions(spark, model, [None]) == [("und", 0)]


def test_rare_word_in_large_corpus_is_recognized_without_broadcast(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(language_id, "MAX_BROADCAST_GAINS", 100)
    # This word's n-grams suggest "aa", but it only occurs in the "bb" training data.
    loanword = "thonthonthonthon"
    training_rows = [
        *(
            (0, generate_text(seed, 2500, lang), lang)
            for lang in ("aa", "bb")
            for seed in range(100)
        ),
        (0, loanword, "bb"),
    ]
    reference = ReferenceModel(training_rows)
    texts = [loanword, f"{loanword}th", *TEXTS]
    model = train_language_model(make_documents_df(spark, training_rows))
    predictions = collect_predictions(spark, model, texts)
    assert min(reference.totals[0]) > 200_000 and model.words.count() == len(
        reference.counts["aa", 0] | reference.counts["bb", 0]
    )
    assert predictions == list(map(reference.predict, texts)) and [
        lang for lang, _ in predictions[:2]
    ] == ["bb", "aa"]


def test_handles_fifty_languages_and_tied_scores(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_BROADCAST_GAINS", 0)

    def generate_text_in_script(lang_idx: int, seed: int) -> str:
        return (
            generate_text(seed, 200)
            .lower()
            .translate(
                {
                    code_point: 0x4E00 + 5 * lang_idx + code_point
                    for code_point in range(97, 123)
                }
            )
        )

    languages = [f"l{lang_idx:02d}" for lang_idx in range(50)]
    training_rows = [
        (0, generate_text_in_script(lang_idx, 1), lang)
        for lang_idx, lang in [*enumerate(languages), (0, "z")]
    ]
    texts = [generate_text_in_script(lang_idx, 2) for lang_idx in range(50)]
    predictions = collect_predictions(
        spark, train_language_model(make_documents_df(spark, training_rows)), texts
    )
    assert (
        predictions == list(map(ReferenceModel(training_rows).predict, texts))
        and [lang for lang, _ in predictions] == languages
    )


def test_model_without_languages_predicts_undetermined(spark):
    docs = make_documents_df(spark, ["no label"])
    assert rows(
        identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
    ) == [("und", 0)]


def test_job_excludes_held_out_split_from_training(result_of, small):
    docs = rows(pq.read_table(f"{small}/documents.parquet"), "doc_id", "text", "lang")
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id, _, _ in docs
    }
    reference = ReferenceModel(doc for doc in docs if not is_held_out[doc[0]])
    expected = [
        (doc_id, is_held_out[doc_id], *reference.predict(text))
        for doc_id, text, _ in docs
    ]
    assert rows(result_of(language_id.predicted_languages, small)) == expected
