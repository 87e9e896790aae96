"""Helpers for building small test corpora. All texts are synthetic, including the deliberately low-quality ones."""

import random
import re

from pyspark.sql.functions import expr, lit

from signalframe.session import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "th er on an ing ed st ly ou",
    "bb": "ción ez ñ ado os ue rr ja mi",
    "cc": "sch ung ä keit pf tz ie ö",
}
STOPWORDS = {"aa": "the of and a to", "bb": "de la que el y", "cc": "der die und zu in"}

BLANK_TEXTS = [None, "", " \t\n\x0b\x0c\r"]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "one",
    "a\u00a0b\u2003c \x1c d",
    "😀 e\u0301 İ ß \x00",
    "line\n\nline\r\nline\n \n ",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 120, lang: str = "aa") -> str:
    """Generate random sentences in a synthetic language."""
    rng, sentences = random.Random(seed), []
    for start in range(0, n_words, 10):
        sentence_words = [
            (
                rng.choice(STOPWORDS[lang].split())
                if rng.random() < 0.3
                else "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(2, 5)))
            )
            for _ in range(min(10, n_words - start))
        ]
        sentences.append(
            " ".join(sentence_words).capitalize() + "." + rng.choice("   \n")
        )
    return "".join(sentences).strip()


def junk(seed: int) -> str:
    """Generate low-quality text, corrupted in one of four ways depending on the seed."""
    tokens = words(generate_text(seed))
    corrupted = [
        [f"{word}###" for word in tokens],
        [f"{word.upper()}!!" for word in tokens],
        [f"{word} |" for word in tokens],
    ]
    return " ".join([*corrupted, tokens[:1] * len(tokens)][seed % 4])


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    tokens = words(text)
    for position in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}"
    return " ".join(tokens)


def make_near_duplicate_pages(
    n_texts: int, template: str = generate_text(0, 140)
) -> list[str]:
    """Simulate a recrawl: 200-word pages with a shared template prefix, in pairs that differ only in the last word."""
    bodies = (
        [
            f"{page_idx // 2}-{position}"
            for position in range(199 - len(words(template)))
        ]
        for page_idx in range(n_texts)
    )
    return [
        " ".join([template, *body, f"end{page_idx}"])
        for page_idx, body in enumerate(bodies)
    ]


def make_documents_df(spark, rows):
    """Build a DataFrame from tuples in `DOCUMENT_SCHEMA` order, or from plain texts with their index as the ID."""
    column_names = [column.split()[0] for column in DOCUMENT_SCHEMA.split(",")]
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_local_df(
        spark, [dict(zip(column_names, row)) for row in records], DOCUMENT_SCHEMA
    )


def make_embeddings_df(spark, rows):
    """Build a DataFrame from tuples of an ID, a vector and an optional label."""
    records = [dict(zip(["vec_id", "embedding", "label"], row)) for row in rows]
    converted_records = [
        {
            **row,
            "embedding": None if row["embedding"] is None else list(row["embedding"]),
        }
        for row in records
    ]
    return create_local_df(
        spark, converted_records, "vec_id bigint, embedding array<float>, label int"
    )


def with_conflicting_columns(docs):
    """Add columns that collide with operator output and temporary columns, plus names that need quoting and a map."""
    column_names = "row id key Kept size score copies shard range first draw words n_words features payload ids host a.b c`d"
    return docs.select(
        "*",
        *(lit(name).alias(name) for name in column_names.split()),
        expr("map('k', 1) AS tags"),
    )
