"""Bucketed range joins on patient time intervals, avoiding a per-patient cross join.

A *span* is an interval with `patient_id`, `start_us` and `stop_us` (exclusive), in microseconds. Time is split
into one-hour buckets (the `cell` column). Joins and window functions are keyed by patient and bucket, which
mitigates skew by distributing a hot patient's rows across their whole history.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    when,
)

from signalframe.functions import div
from signalframe.functions.times import MICROS_PER_SECOND, add_seconds
from signalframe.joins import salt_hot_keys
from signalframe.operators.ordering import Ordered

CELL_US = 3600 * MICROS_PER_SECOND
MAX_BROADCAST_SEGMENTS = 1_000_000
_LONG_SPAN_CELLS = 1000
_CELL = ("patient_id", "cell")


def time_bucket(micros: Column) -> Column:
    """Return the bucket index of a timestamp in epoch microseconds. The index is negative before 1970."""
    return div(micros - pmod(micros, CELL_US), CELL_US)


def explode_time_buckets(spans: DataFrame) -> DataFrame:
    """Explode spans into one row per overlapping bucket (`cell`), clipped to that bucket. Empty spans are dropped."""
    buckets = explode(
        sequence(time_bucket(col("start_us")), time_bucket(col("stop_us") - 1))
    )
    clipped_bounds = {
        "start_us": greatest("start_us", col("cell") * CELL_US),
        "stop_us": least("stop_us", (col("cell") + 1) * CELL_US),
    }
    return (
        spans.filter(col("start_us") < col("stop_us"))
        .withColumn("cell", buckets)
        .withColumns(clipped_bounds)
    )


def _clip_spans(spans: DataFrame, wanted: DataFrame) -> DataFrame:
    extents_df = wanted.groupBy("patient_id").agg(
        F.min("start_us").alias("earliest_us"), F.max("stop_us").alias("latest_us")
    )
    clipped_bounds = {
        "start_us": greatest("start_us", "earliest_us"),
        "stop_us": least("stop_us", "latest_us"),
    }
    return spans.join(extents_df.dropna(), "patient_id").withColumns(clipped_bounds)


def _segments(spans: DataFrame, kinds: Sequence[str]) -> DataFrame:
    stop_event = ("stop_us", lit(1), struct("opened_us", "id"))
    start_event = ("start_us", lit(-1), lit(None))
    events_df = explode_time_buckets(spans).select(
        *_CELL,
        "kind",
        stack(lit(2), *stop_event, *start_event).alias("until_us", "step", "span"),
    )
    deltas_df = events_df.groupBy(*_CELL, "until_us").agg(
        F.min("span").alias("span"),
        *(
            F.sum(when(col("kind") == kind, col("step")).otherwise(0)).alias(kind)
            for kind in kinds
        ),
    )
    # Sweep in reverse time order, so each span is first seen at its stop. If any span seen so far covers a
    # segment, the one with the earliest start does too, so a running minimum finds it.
    desc_window = Window.partitionBy(*_CELL).orderBy(desc("until_us"))
    segments_df = deltas_df.select(
        *_CELL,
        lead("until_us").over(desc_window).alias("from_us"),
        "until_us",
        F.min("span").over(desc_window).alias("first"),
        *(F.sum(kind).over(desc_window).alias(kind) for kind in kinds),
    )
    return segments_df.filter(reduce(operator.or_, (col(kind) > 0 for kind in kinds)))


class Timeline:
    """Overlapping spans, each with an `id` and one of `kinds`, flattened into non-overlapping segments.

    A segment has `from_us` and `until_us`, one column per kind counting the spans of that kind that cover it,
    and `first`, the minimum (`opened_us`, `id`) among the covering spans.

    The constructor eagerly estimates the spans' bucket count. This gives an upper bound on the number of
    segments, which are broadcast only if the bound is small. A mistyped year can produce a span of millions of
    buckets, so if any span is very long, all spans are clipped to the time range of their patient's `wanted` spans.
    """

    def __init__(self, spans: DataFrame, kinds: Sequence[str], wanted: DataFrame):
        spans = spans.filter(col("start_us") < col("stop_us")).select(
            "*", col("start_us").alias("opened_us")
        )
        n_buckets = div(col("stop_us") - col("start_us"), CELL_US) + 2
        total_buckets, max_buckets = spans.select(
            coalesce(F.sum(n_buckets), lit(0)), coalesce(F.max(n_buckets), lit(0))
        ).first()
        self._segments = _segments(
            _clip_spans(spans, wanted) if max_buckets > _LONG_SPAN_CELLS else spans,
            kinds,
        )
        self._is_small = 2 * total_buckets <= MAX_BROADCAST_SEGMENTS

    def _join(
        self, df: DataFrame, range_condition: Column, how: str, row_key: str
    ) -> DataFrame:
        if self._is_small:
            segments_df, join_keys = broadcast(self._segments), _CELL
        else:
            df, segments_df, join_keys = salt_hot_keys(
                df, self._segments.hint("merge"), _CELL, row_key
            )
        key_aliases = {key: f"segment_{key}" for key in join_keys}
        key_conditions = [
            col(left_key) == col(right_key)
            for left_key, right_key in key_aliases.items()
        ]
        joined_df = df.join(
            segments_df.withColumnsRenamed(key_aliases),
            [*key_conditions, range_condition],
            how,
        )
        return joined_df.drop("_salt", *key_aliases.values())

    def locate(
        self, points: DataFrame, how: str = "inner", row_key: str = "id"
    ) -> DataFrame:
        """Join each point (`patient_id`, `at_us`) to the segment that contains it. At most one segment matches."""
        at_us = col("at_us")
        bucketed_df = points.withColumn("cell", time_bucket(at_us))
        return self._join(
            bucketed_df,
            (at_us >= col("from_us")) & (at_us < col("until_us")),
            how,
            row_key,
        )

    def intersect(self, spans: DataFrame, row_key: str = "id") -> DataFrame:
        """Join spans to overlapping segments, clipping `start_us` and `stop_us` to each intersection."""
        overlaps = (col("start_us") < col("until_us")) & (
            col("from_us") < col("stop_us")
        )
        joined_df = self._join(explode_time_buckets(spans), overlaps, "inner", row_key)
        clipped_bounds = {
            "start_us": greatest("start_us", "from_us"),
            "stop_us": least("stop_us", "until_us"),
        }
        return joined_df.withColumns(clipped_bounds)


def merge_periods(
    periods: DataFrame, keys: Sequence[str], gap_sec: int, sums: Sequence[str]
) -> DataFrame:
    """Merge periods (`start_ts`, `end_ts`) that overlap or are at most `gap_sec` apart (gaps and islands).

    Returns `keys`, `start_ts`, `end_ts` and the total of each column in `sums`.
    """
    aggregations = [
        F.max("end_ts").alias("end_ts"),
        *(F.sum(name).alias(name) for name in sums),
    ]
    starts_df = periods.groupBy(*keys, "start_ts").agg(*aggregations)
    is_continuation = col("start_ts") <= add_seconds("_latest_end", lit(gap_sec))
    island_start = when(is_continuation, None).otherwise(col("start_ts"))
    ordered = (
        Ordered.of(starts_df, keys, ["start_ts"])
        .running(max_before={"_latest_end": "end_ts"})
        .running(max_before={"_opened": island_start})
    )
    islands = ordered.rows.groupBy(
        *keys, coalesce(island_start, "_opened").alias("start_ts")
    )
    return islands.agg(*aggregations)
