"""Skew-tolerant joins, for data where a single key can account for a third of the rows.

Spark's adaptive skew join optimization does not apply when the other side is aggregated by the join key, which
is common here. When that side is too large to broadcast, these joins detect and salt the hot keys instead.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    xxhash64,
)

from signalframe.functions.arrays import array_literal
from signalframe.session import task_slots

_MAX_HOT_KEYS = 100
_SKETCH_ITEMS = 512

# Target bytes per sort task, and a cap on the shuffle partition multiplier, since size estimates can be far too high.
SORT_BYTES = 128 << 20
_MAX_WIDENING = 64

# Maximum in-memory size for a broadcast when the size is measured rather than estimated.
MAX_MEASURED_BYTES = 64 << 20
_BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_size_limit(df: DataFrame, config_key: str) -> int:
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", df.sparkSession.conf.get(config_key).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def _fits_size_limit(df: DataFrame, config_key: str) -> bool:
    return _estimated_bytes(df) <= _get_size_limit(df, config_key)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for `df` is within the session's broadcast threshold."""
    return _fits_size_limit(df, _BROADCAST_THRESHOLD)


def fits_broadcast_measured(df: DataFrame, row_bytes: Column) -> bool:
    """Like `fits_broadcast`, but fall back to the sum of `row_bytes` if the planner's estimate is too large.

    The planner estimates a filtered table at its unfiltered size. Returns False if the session disables broadcasts.
    """
    if _get_size_limit(df, _BROADCAST_THRESHOLD) < 0:
        return False
    return (
        fits_broadcast(df)
        or (df.select(F.sum(row_bytes)).first()[0] or 0) <= MAX_MEASURED_BYTES
    )


def _fits_task(df: DataFrame) -> bool:
    return _fits_size_limit(df, "spark.sql.files.maxPartitionBytes")


def estimate_sort_partitions(df: DataFrame) -> int | None:
    """Estimate the partitions needed to sort `df` in memory, or return None if the session's setting is enough."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = _estimated_bytes(df) // SORT_BYTES + 1
    return (
        min(required_partitions, _MAX_WIDENING * shuffle_partitions)
        if required_partitions > shuffle_partitions
        else None
    )


def _estimate_salt_counts(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return the number of salts per hot key hash that keeps each bucket well below one task's share of the rows."""
    sketch = call_function(
        "approx_top_k", key_hash, lit(_MAX_HOT_KEYS), lit(_SKETCH_ITEMS)
    )
    top_keys, n_rows = df.select(sketch, F.count("*")).first()
    rows_per_salt = n_rows // (4 * task_slots(df.sparkSession)) + 1
    return {
        hash_value: count // rows_per_salt + 1
        for hash_value, count in top_keys
        if count > rows_per_salt
    }


def salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of `df` for an inner, left, semi or anti join, and return both sides and the join keys.

    Unless `df` fits in one task, a top-k sketch of the key columns detects hot keys, including null. If there are any,
    `_salt` is added to the join keys: `df` derives it from its `spread_by` column, and hot-key rows of `lookup_df`
    are replicated once per salt value. The sketch evaluates `df`, so join the largest table first.
    """
    if spread_by in keys or _fits_task(df):
        return df, lookup_df, list(keys)
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    salt_counts = _estimate_salt_counts(df, key_hash)
    if not salt_counts:
        return df, lookup_df, list(keys)
    salt_count_map = map_from_arrays(
        array_literal(salt_counts.keys(), "bigint"),
        array_literal(salt_counts.values(), "int"),
    )
    n_salts = coalesce(salt_count_map[key_hash], lit(1))
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df, replicated_df, [*keys, "_salt"]


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: str = "id",
) -> DataFrame:
    """Join to a lookup table with unique keys, broadcasting it if it is small enough and salting hot keys otherwise."""
    keys = [on] if isinstance(on, str) else on
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    df, lookup_df, keys = salt_hot_keys(df, lookup_df, keys, spread_by)
    return df.join(lookup_df, keys, how).drop("_salt")


def join_payloads(
    df: DataFrame,
    payloads_df: DataFrame,
    on: str,
    how: str = "inner",
    spread_by: str = "id",
) -> DataFrame:
    """Like `join_lookup`, but never broadcast the signal payloads, which compress too well for a size estimate."""
    if how == "inner" and fits_broadcast(df):
        return broadcast(df).join(payloads_df, on)
    df, payloads_df, keys = salt_hot_keys(
        df, payloads_df.hint("merge"), [on], spread_by
    )
    return df.join(payloads_df, keys, how).drop("_salt")
