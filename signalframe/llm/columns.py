"""Column expressions and DataFrame helpers shared by the corpus operators."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named(name: str) -> Column:
    """Return the top-level column with this exact name, quoted so that dots are treated literally."""
    return col(f"`{name.replace('`', '``')}`")


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(named(name), lit(""))


def text_digest(text: Column) -> Column:
    """Return a 16-byte hash of the text for use as a join key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of regex matches as a long."""
    return regexp_count(text, lit(pattern)).cast("long")


def remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace. Literal replacements operate on UTF-8 bytes and are several times faster than a regex."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE_CHARS, text)


def pack_columns(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct, so that the working `columns` can be added without name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_columns(packed_df: DataFrame, /, **results: Column) -> DataFrame:
    """Restore the input columns from the `row` struct and append `results`, replacing columns of the same name."""
    passthrough_names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in results
    ]
    fields = [col("row")[name].alias(name) for name in passthrough_names]
    return packed_df.select(
        *fields, *(column.alias(name) for name, column in results.items())
    )


def bounded_sample(df: DataFrame, max_rows: int, *key_columns: Column) -> DataFrame:
    """Sample approximately, and at most, `max_rows` rows. Return `df` unchanged if it is within the limit.

    Rows are selected by a hash of `key_columns`, so the sample does not depend on partitioning.
    """
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    sample_hash = xxhash64(lit("sample"), *key_columns)
    return (
        df.filter(pmod(sample_hash, n_rows) < max_rows)
        .orderBy(sample_hash)
        .limit(max_rows)
    )
