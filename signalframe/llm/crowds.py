"""Exact candidate filtering within a *crowd*: a bucket of candidate texts that is too large for one task.

Hashing puts all pages that share a long template in one bucket, even though few of them are similar. To prune the
comparisons, the crowd's shingles are ordered by ascending frequency and the prefix, length and position filters are
applied (Xiao et al., 2008): two texts can be similar only if both have enough shingles left after their first shared
one to reach the required overlap.

Texts that pass the filters are clustered into *groups*, which are split into *blocks* of bounded size. A text is sent
to a block only if that block may contain a match, so the work scales with the number of candidates and pairs of texts
are never materialized as rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from signalframe.joins import join_lookup
from signalframe.session import task_slots
from signalframe.sources.filesystem import scratch_table

# Approximate size limits for a block. A *tile* is the comparison of two blocks.
TEXTS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 250_000

# Tolerance added to the filter bounds, so that rounding errors cannot cause false negatives.
_ROUNDING = 1e-6

# Returns the distinct 64-bit hashes of a text's shingles.
Shingler = Callable[[bytes], np.ndarray]


def n_blocks(fill_factor: float = 1.0) -> Column:
    """Return an aggregate for the number of blocks needed at `fill_factor`, based on row count and `n_shingles`."""
    full_blocks = greatest(
        count("*") / TEXTS_PER_BLOCK, F.sum("n_shingles") / SHINGLES_PER_BLOCK
    )
    return least(ceil(full_blocks / fill_factor), count("*")).cast("int")


def group_by_tile(block_pairs: DataFrame, *keys: str) -> GroupedData:
    """Group rows by `keys` and tile, which is the pair of `block` and `other` sorted into `low` and `high`."""
    tiles = block_pairs.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    # Tiles are small but compute-heavy, so fix the partition count to prevent size-based coalescing.
    return tiles.repartition(
        task_slots(block_pairs.sparkSession), *keys, "low", "high"
    ).groupBy(*keys, "low", "high")


def _namespace_shingles(block: pa.Table, shingler: Shingler) -> list[np.ndarray]:
    """Return each text's shingle hashes, XORed with the crowd id to keep different crowds separate."""
    crowd_id = block["crowd"][0].as_py()
    return [
        shingler(text).view(np.int64) ^ crowd_id for text in block["text"].to_pylist()
    ]


def _build_prefix_index(
    texts: DataFrame, shingler: Shingler, threshold: float
) -> DataFrame:
    """Index the prefix shingles that each text shares with another, as `key`, `n_shingles`, `shingle` and `reach`.

    `reach` is the size of the largest text that can match with this as the first shared shingle. Frequencies are looked
    up for each block's distinct shingles, so template shingles are shuffled once per block rather than once per text.
    """

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            np.concatenate(_namespace_shingles(block, shingler)), return_counts=True
        )
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(shingles)),
                "shingle": shingles,
                "count": counts,
            }
        )

    def extract_prefixes(block: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        shingle_sets = _namespace_shingles(block, shingler)
        shared_shingles = shared_shingles.sort_by("shingle")
        shared_hashes = shared_shingles["shingle"].to_numpy()
        frequencies = shared_shingles["frequency"].to_numpy()
        sizes = np.array(list(map(len, shingle_sets)))
        hashes = np.concatenate(shingle_sets)
        text_idx, hashes = np.stack(
            [np.repeat(np.arange(len(shingle_sets)), sizes), hashes]
        )[:, np.isin(hashes, shared_hashes)]
        hashes = hashes[
            np.lexsort(
                (hashes, -frequencies[shared_hashes.searchsorted(hashes)], text_idx)
            )
        ]
        # A shingle's rank by descending frequency is the maximum overlap possible if it is the first shared shingle.
        max_overlap = (
            np.arange(len(text_idx)) - text_idx.searchsorted(text_idx) + 1 + _ROUNDING
        )
        reach = (max_overlap * (1 + 1 / threshold)).astype(np.int64) - sizes[text_idx]
        columns = {
            "key": block["key"].take(text_idx),
            "n_shingles": sizes[text_idx],
            "shingle": hashes,
            "reach": reach,
        }
        return pa.table(columns).filter(max_overlap >= threshold * sizes[text_idx])

    block_id = xxhash64("crowd", pmod(F.hash("key"), "n_blocks")).alias("block")
    blocks = texts.select("key", "crowd", "text", block_id).repartition(
        task_slots(texts.sparkSession), "block"
    )
    block_counts = scratch_table(
        blocks.groupBy("block").applyInArrow(
            count_shingles, "block bigint, shingle bigint, count bigint"
        )
    )
    shared_df = (
        block_counts.groupBy("shingle")
        .agg(F.sum("count").alias("frequency"))
        .filter(col("frequency") > 1)
    )
    frequencies_df = join_lookup(
        block_counts.drop("count"), shared_df, "shingle", spread_by="block"
    )
    schema = f"key {dict(texts.dtypes)['key']}, n_shingles bigint, shingle bigint, reach bigint"
    return scratch_table(
        blocks.groupBy("block")
        .cogroup(frequencies_df.groupBy("block"))
        .applyInArrow(extract_prefixes, schema)
    )


def _size_bound_aggregates() -> list[Column]:
    return [F.min("n_shingles").alias("smallest"), F.max("reach").alias("furthest")]


def _passes_length_filter() -> Column:
    """Return whether a text may match any of the texts summarized by the joined `_size_bound_aggregates`."""
    return (col("smallest") <= col("reach")) & (col("n_shingles") <= col("furthest"))


class CandidateGroups:
    """Groups candidate texts, given as `key`, binary `text`, a long `crowd` id and that crowd's `n_blocks`."""

    def __init__(self, texts: DataFrame, shingler: Shingler, threshold: float):
        prefixes = _build_prefix_index(texts, shingler, threshold)
        shingle_stats = prefixes.groupBy("shingle").agg(
            count("*").alias("n_holders"), *_size_bound_aggregates()
        )
        shared_prefixes = join_lookup(
            prefixes,
            shingle_stats.filter(col("n_holders") > 1),
            "shingle",
            spread_by="key",
        )
        top_shingle = F.max(struct("n_holders", "shingle", "reach")).over(
            Window.partitionBy("key")
        )
        self._meetings = scratch_table(
            shared_prefixes.filter(_passes_length_filter()).select(
                *prefixes.columns, "n_holders", top_shingle.alias("busiest")
            )
        )

    def groups(self) -> DataFrame:
        """Return the `key`, `group` and `meets_equals` flag of each text that may match another.

        The group id is the most frequent prefix shingle within two hops of a text, which keeps variants of the same
        text together. `meets_equals` is false for texts that can match only shorter texts on their own most frequent
        prefix shingle, and therefore cannot match each other on it.
        """
        top_shingle = struct("busiest.n_holders", "busiest.shingle")
        top_neighbours = self._meetings.groupBy("shingle").agg(
            F.max(top_shingle).alias("nearby")
        )
        can_match_equal_size = bool_or(col("busiest.reach") >= col("n_shingles")).alias(
            "meets_equals"
        )
        joined_df = join_lookup(
            self._meetings, top_neighbours, "shingle", spread_by="key"
        )
        return joined_df.groupBy("key").agg(
            F.max("nearby")["shingle"].alias("group"), can_match_equal_size
        )

    def tiles(self, texts: DataFrame) -> DataFrame:
        """Return each text's `key` and `block`, with one row per `other` block that it must be compared with.

        `texts` must have `n_shingles`, `settled` and the columns returned by `groups`. Callers may reassign groups
        freely. `settled` marks the texts within a group that do not need to be compared with each other.
        """
        is_settled = col("settled")
        category = (
            when(is_settled, "settled")
            .when(col("meets_equals"), "equals")
            .otherwise("shorter")
        )
        cells = texts.select(
            "key", "n_shingles", "settled", xxhash64("group", category).alias("cell")
        )
        sized_cells = join_lookup(
            cells,
            cells.groupBy("cell").agg(n_blocks().alias("n_parts")),
            "cell",
            spread_by="key",
        )
        assignments = scratch_table(
            sized_cells.drop("n_shingles").withColumn(
                "part", pmod(F.hash("key"), "n_parts")
            )
        )
        postings = self._meetings.drop("busiest").join(assignments, "key")

        # If a shingle occurs in at least as many texts as a cell has blocks, one null `part` represents all the blocks.
        part = when(col("n_holders") < col("n_parts"), col("part"))
        target = struct("cell", "n_parts", part.alias("part")).alias("place")
        target_bounds = postings.groupBy("shingle", target).agg(
            *_size_bound_aggregates()
        )
        needs_comparison = _passes_length_filter() & ~(
            is_settled & (col("cell") == col("place.cell"))
        )
        comparisons = join_lookup(
            postings, target_bounds, "shingle", spread_by="key"
        ).filter(needs_comparison)
        comparisons = comparisons.select(
            "key", xxhash64("cell", "part").alias("block"), "place"
        ).distinct()
        target_parts = sequence(
            coalesce("place.part", lit(0)),
            coalesce("place.part", col("place.n_parts") - 1),
        )
        comparisons = comparisons.select(
            "key", "block", "place.cell", explode(target_parts).alias("part")
        )
        return comparisons.select(
            "key", "block", xxhash64("cell", "part").alias("other")
        ).distinct()
