"""Key-based pruning of large tables using predicate pushdown, semi joins and Bloom filters."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from signalframe.joins import fits_broadcast, join_lookup
from signalframe.sources.filesystem import scratch_table

# Maximum number of IDs in an IN filter; larger key sets use a join.
MAX_LISTED_KEYS = 1000

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
MAX_FILTER_WORDS = 1 << 22
_KEYS_PER_WORD = 4


def build_in_filter(column: str, values: Iterable[int] | None) -> Column:
    """Build an IN predicate for integer `values`. `None` matches every row, and an empty iterable matches no rows."""
    if values is None:
        return lit(True)
    distinct_values = sorted({int(value) for value in values})
    return col(column).isin(distinct_values) if distinct_values else lit(False)


class BloomFilter:
    """Tests whether rows may match `keys_df` on its columns, without shuffling them.

    Apply it before a join so that few non-matching rows are shuffled. The filter is broadcast and bounded in
    size: its false positive rate grows as the key count exceeds its capacity, but it has no false negatives.
    """

    def __init__(self, keys_df: DataFrame):
        n_words = min(keys_df.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
        key_hash = xxhash64(
            *(col(column).cast(dtype) for column, dtype in keys_df.dtypes)
        )
        bit_positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12, 18)
        )
        masks = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        )
        self._word = shiftrightunsigned(key_hash, 24) % n_words
        self._bits = reduce(lambda a, b: a.bitwiseOR(b), masks)
        words_df = keys_df.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bits).alias("_set")
        )
        self._words = broadcast(scratch_table(words_df))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        all_bits_set = self._bits.bitwiseAND(bitwise_not("_set")) == 0
        return df.join(self._words, (col("_word") == self._word) & all_bits_set, how)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return self._join(df, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that the filter rejects, which definitely match no key."""
        return self._join(df, "anti")


def sift(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys_df` on its columns and the remaining rows, without shuffling it."""
    if fits_broadcast(keys_df):
        return tuple(
            df.join(broadcast(keys_df), keys_df.columns, how).select(*df.columns)
            for how in ("semi", "anti")
        )
    bloom_filter = BloomFilter(keys_df)
    return bloom_filter.candidates(df), bloom_filter.others(df)


class KeyFilter:
    """Keeps or drops a table's rows based on a set of single- or multi-column keys.

    A small set of IDs becomes an IN predicate, which enables partition pruning and row group skipping, so a
    small update or micro-batch avoids a full table scan. Any other key set uses a semi or anti join.
    """

    def __init__(self, keys_df: DataFrame):
        self._keys = keys_df.dropna().distinct()
        self._filter = None
        if [dtype for _, dtype in keys_df.dtypes] == ["bigint"]:
            ids = [row[0] for row in self._keys.take(MAX_LISTED_KEYS + 1)]
            if len(ids) <= MAX_LISTED_KEYS:
                self._filter = build_in_filter(keys_df.columns[0], ids)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        salt_column = "id" if "id" in df.columns else df.columns[-1]
        return join_lookup(df, self._keys, self._keys.columns, how, salt_column).select(
            *df.columns
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key."""
        return (
            self._join(df, "semi") if self._filter is None else df.filter(self._filter)
        )

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not match any key."""
        return (
            self._join(df, "anti")
            if self._filter is None
            else df.filter(~self._filter.eqNullSafe(True))
        )

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into candidate matches and the remaining rows. Neither is shuffled, regardless of key count."""
        return (
            sift(df, self._keys)
            if self._filter is None
            else (self.keep(df), self.drop(df))
        )
