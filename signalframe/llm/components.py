"""Connected components, computed across the cluster for an edge table or locally for one tile's adjacency matrix."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, least, when

from signalframe.joins import join_lookup
from signalframe.sources.filesystem import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `vertex` of a two-column edge table to its `root`, the smallest vertex in its component.

    Roots are omitted from the result, including vertices that have only self-loops.

    Each iteration shortcuts a vertex's edge to its smallest neighbour by pointer jumping, and moves every other edge to
    the smallest neighbours of its endpoints (based on Liu and Tarjan, 2019), roughly halving path lengths. An iteration
    costs one aggregation and two lookup joins, and never collects a component into one task, whatever its size.
    `edges` is read more than once, so materialize it first.
    """
    src, dst = edges.columns
    edges = _orient_edges(edges, col(src), col(dst))
    has_changed = True
    while True:
        parents = edges.groupBy("vertex").agg(F.min("root").alias("root"))
        if not has_changed:
            return parents
        joined_df = join_lookup(
            edges,
            parents.toDF("vertex", "of_vertex"),
            "vertex",
            "left",
            spread_by="root",
        )
        joined_df = join_lookup(
            joined_df,
            parents.toDF("root", "of_root"),
            "root",
            "left",
            spread_by="vertex",
        )
        is_parent_edge = col("root") == col("of_vertex")
        new_src = when(is_parent_edge, col("vertex")).otherwise(col("of_vertex"))
        new_dst = coalesce("of_root", "root")
        updated_edges = scratch_table(
            _orient_edges(
                joined_df,
                new_src,
                new_dst,
                (is_parent_edge & isnull("of_root")).alias("stays"),
            )
        )
        edges = updated_edges.drop("stays")
        has_changed = not updated_edges.filter(~col("stays")).isEmpty()


def _orient_edges(edges: DataFrame, a: Column, b: Column, *keep: Column) -> DataFrame:
    """Direct each edge from its larger endpoint (`vertex`) to its smaller one (`root`), dropping self-loops."""
    return edges.filter(a != b).select(
        greatest(a, b).alias("vertex"), least(a, b).alias("root"), *keep
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each vertex of a symmetric adjacency matrix with the smallest index in its component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = np.array([start] if roots[start] < 0 else [], int)
        while frontier.size:
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
