"""Skew-resistant row numbering and running aggregates.

`Window.partitionBy(patient)` sends all of a patient's rows to one task, and one patient may account for a third
of a table. This module instead range-partitions the rows by sort order, applies the window function within each
partition, and combines the result with the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from types import MappingProxyType

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
)

from signalframe.functions import ColumnOrName
from signalframe.session import materialize

Aggregates = Mapping[str, ColumnOrName]

_NO_AGGREGATES: Aggregates = MappingProxyType({})
_PRECEDING_ROWS = Window.unboundedPreceding, -1

# IDs in the same `id_range` differ only in this many low-order bits.
ID_RANGE_BITS = 14


@dataclass(frozen=True)
class Ordered:
    """Rows grouped by `keys` and ordered by `order`, split into evenly sized range partitions (slices)."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    n_slices: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Ordered":
        # Range boundaries are sampled, so checkpoint the partitions to keep them stable across repeated reads.
        partitioned_df = df.repartitionByRange(*keys, *order)
        sliced = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))
        return cls(sliced, keys, order, sliced.rdd.getNumPartitions())

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def running(
        self,
        sum_before: Aggregates = _NO_AGGREGATES,
        max_before: Aggregates = _NO_AGGREGATES,
        sum_all: Aggregates = _NO_AGGREGATES,
    ) -> "Ordered":
        """Add aggregate columns. Each argument maps output column names to the columns to aggregate.

        `sum_before` and `max_before` aggregate the preceding rows of the group, and are 0 and null respectively
        on its first row. `sum_all` aggregates the whole group.
        """
        df, carries = self.sliced, dict.fromkeys(
            [*sum_before, *max_before, *sum_all], lit(None)
        )
        if self.n_slices > 1:
            join_conditions = [
                col(key).eqNullSafe(col(f"_of_{key}")) for key in [*self.keys, "_slice"]
            ]
            df = df.join(
                self._carries(sum_before, max_before, sum_all), join_conditions, "left"
            )
            carries = {name: col(f"_carried_{name}") for name in carries}
        slice_window = Window.partitionBy(*self.keys, "_slice")
        preceding_window = slice_window.orderBy(*self.order).rowsBetween(
            *_PRECEDING_ROWS
        )
        new_columns = {}
        for name, value in sum_before.items():
            new_columns[name] = coalesce(
                F.sum(value).over(preceding_window), lit(0)
            ) + coalesce(carries[name], lit(0))
        for name, value in max_before.items():
            new_columns[name] = greatest(
                F.max(value).over(preceding_window), carries[name]
            )
        for name, value in sum_all.items():
            new_columns[name] = coalesce(carries[name], F.sum(value).over(slice_window))
        df = df.select(
            *self.sliced.columns,
            *(column.alias(name) for name, column in new_columns.items()),
        )
        return replace(self, sliced=df)

    def _carries(
        self, sum_before: Aggregates, max_before: Aggregates, sum_all: Aggregates
    ) -> DataFrame:
        """Compute the per-slice carry-over aggregates for groups that span multiple slices.

        Only a slice's first and last groups can cross its boundaries, so at most two rows per slice are broadcast.
        """
        slice_totals_df = self.sliced.groupBy(*self.keys, "_slice").agg(
            *(
                F.sum(value).alias(name)
                for name, value in {**sum_before, **sum_all}.items()
            ),
            *(F.max(value).alias(name) for name, value in max_before.items()),
        )
        group_window = Window.partitionBy(*self.keys)
        preceding_window = group_window.orderBy("_slice").rowsBetween(*_PRECEDING_ROWS)
        carries_df = slice_totals_df.select(
            *(col(key).alias(f"_of_{key}") for key in [*self.keys, "_slice"]),
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in sum_before
            ),
            *(
                F.max(name).over(preceding_window).alias(f"_carried_{name}")
                for name in max_before
            ),
            *(
                F.sum(name).over(group_window).alias(f"_carried_{name}")
                for name in sum_all
            ),
            count("*").over(group_window).alias("_n_pieces"),
        )
        return broadcast(carries_df.filter(col("_n_pieces") > 1))


def assign_ids(df: DataFrame, order: Sequence[str], after: int) -> DataFrame:
    """Assign consecutive IDs, starting at `after + 1` and following `order`, to rows without an `id`."""
    if "id" not in df.columns:
        df = df.withColumn("id", lit(None).cast("long"))
    numbered_df = (
        Ordered.of(df, [], order)
        .running(sum_before={"_earlier": isnull("id").cast("int")})
        .rows
    )
    return numbered_df.withColumn(
        "id", coalesce("id", col("_earlier") + (after + 1))
    ).drop("_earlier")


def number_by_id(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based row number (`position`), ordered by `id` within each group, and the group size (`n_rows`).

    `id` must be unique, which bounds the row count of an ID range by its width, and `keys` must be non-null.
    Only the per-range counts are sorted and checkpointed, so wide rows are shuffled just once, by `keys` and the
    added `id_range` column. `range_start` is the position of the first row in each range.
    """
    partition_keys = [*keys, "id_range"]
    bucketed_df = df.withColumn("id_range", shiftright("id", ID_RANGE_BITS))
    range_counts = Ordered.of(
        bucketed_df.groupBy(*partition_keys).count(), keys, ["id_range"]
    )
    offsets_df = range_counts.running(
        sum_before={"range_start": "count"}, sum_all={"n_rows": "count"}
    ).rows
    position = (
        col("range_start")
        + row_number().over(Window.partitionBy(*partition_keys).orderBy("id"))
        - 1
    )
    return bucketed_df.join(offsets_df.hint("shuffle_hash"), partition_keys).withColumn(
        "position", position
    )
