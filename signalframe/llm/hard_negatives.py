"""Hard negative mining for contrastive training: find rows of another label that score almost as high as a positive.

The positive and negative searches are both exact threshold joins based on L2AP (Anastasiu and Karypis, 2014). Each
anchor queries the top-k rows within one or more score *windows*: an unbounded one for its positives, and a range below
each positive's score for that positive's negatives. Spark pairs anchor blocks with row blocks to form *tiles*. Within
a tile the threshold is lowered until every window is full, so each tile emits only a few rows per window, and Spark
merges the per-tile results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from signalframe.joins import join_lookup
from signalframe.llm.columns import named
from signalframe.llm.vectors import (
    QUANTIZATION_SCALE,
    as_matrix,
    is_valid_vector,
    quantize,
)
from signalframe.session import task_slots
from signalframe.sources.filesystem import scratch_table

# Approximate cap on vector entries per block, and the minimum block size when splitting further to use idle cores.
ENTRIES_PER_BLOCK = 1 << 22
MIN_BLOCK_ROWS = 2048

# Thresholds, in the order they are tried, as fractions of the maximum score possible given the norms.
_LEVELS = (0.8, 0.6, 0.45, 0.35, 0.25, 0.15, 0.0, -math.inf)
_STRIPE = 16
_TASKS_PER_SLOT = 16
_SCORES_PER_PASS = 1 << 18
_MAX_SCORE = 2**63 - 1
_GRID = ("n_row_blocks", "n_anchor_blocks")


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining `n_positives` per anchor and `n_negatives` per positive.

    A negative must score between `min_percent` and `max_percent` of its positive's score. The upper bound excludes
    rows so similar that they are probably mislabelled. Vector entries are multiplied by `scale` and rounded down, so
    scores are exact integers, and ties and bounds are reproducible on any cluster.
    """

    n_positives: int = 5
    n_negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: float = QUANTIZATION_SCALE

    def __post_init__(self):
        if (
            min(self.n_positives, self.n_negatives) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                f"counts must be positive, and percentages in order from 0 to 100: {self}"
            )


def _suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each vector's suffix starting at each stripe, followed by a 0 for the empty suffix."""
    squares = (
        np.square(vectors, dtype=float).reshape(len(vectors), -1, _STRIPE).sum(axis=2)
    )
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1)))[:, ::-1].cumsum(axis=1)[:, ::-1])


class InvertedIndex:
    """Index for finding candidate rows whose score may exceed `level` times a query's norm.

    By the Cauchy-Schwarz inequality, a suffix with a norm below `level` cannot reach that score alone, so it is not
    indexed. Dimensions are indexed in fixed-width *stripes*, and rows are sorted by their number of indexed stripes
    (`depths`). Every posting list is therefore a prefix of `rows`, and a stripe's posting lists form one matrix.
    """

    def __init__(self, vectors: np.ndarray, suffix_norms: np.ndarray, level: float):
        depths = (suffix_norms[:, :-1] * (1 + 1e-9) >= level).sum(axis=1)
        self.rows = np.argsort(-depths, kind="stable")[: np.count_nonzero(depths)]
        self.depths = depths[self.rows]
        self._omitted = suffix_norms[self.rows, self.depths].astype(np.float32)
        self._rounding = suffix_norms[:, 0].max() * (vectors.shape[1] + 16) * 2.0**-22
        self._lists = [
            vectors[
                self.rows[self.depths > stripe],
                stripe * _STRIPE : (stripe + 1) * _STRIPE,
            ].T.astype(np.float32)
            for stripe in range(self.depths.max(initial=0))
        ]

    def candidates(
        self, queries: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and row indices of pairs that may score within bounds, given partial scores and suffix norms."""
        partial = np.zeros((len(queries), len(self.rows)), np.float32)
        norms = _suffix_norms(queries)
        for stripe, postings in zip(
            np.hsplit(queries.astype(np.float32), queries.shape[1] // _STRIPE),
            self._lists,
        ):
            partial[:, : postings.shape[1]] += stripe @ postings
        suffix_bound = norms.astype(np.float32)[:, self.depths] * self._omitted
        slack = norms[:, 0] * self._rounding
        lows = (lows - slack).astype(np.float32)[:, None]
        highs = (highs + slack).astype(np.float32)[:, None]
        query_idx, positions = np.nonzero(
            (partial + suffix_bound >= lows) & (partial - suffix_bound <= highs)
        )
        return query_idx, self.rows[positions]


def _compute_exact_scores(
    queries: np.ndarray, vectors: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    n_batches = len(row_idx) * vectors.shape[1] // _SCORES_PER_PASS + 1
    batches = zip(
        np.array_split(query_idx, n_batches), np.array_split(row_idx, n_batches)
    )
    return np.concatenate(
        [
            np.einsum("pd,pd->p", queries[q_idx], vectors[r_idx])
            for q_idx, r_idx in batches
        ]
    )


def search_score_windows(
    queries: np.ndarray,
    windows: np.ndarray,
    top_k: int,
    vectors: np.ndarray,
    tags: tuple[np.ndarray, np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield the `top_k` rows of `vectors` in each score window, as matrices of query, window, row and score.

    `windows[query, window]` holds the inclusive lower and upper score bounds. Ties are broken by row order. Rows with
    the same tag as the query are excluded. Each successive threshold searches only scores below the previous one, and
    only for windows that are not yet full.
    """
    lows = windows[..., 0]
    highs = windows[..., 1]
    capacity = np.full(windows.shape[:2], top_k)
    query_norms = _suffix_norms(queries)[:, :1]
    suffix_norms = _suffix_norms(vectors)
    for fraction in _LEVELS:
        level = fraction * max(suffix_norms[:, 0].max(), 1)
        cutoffs = (
            np.maximum(lows, (level * query_norms).astype(np.int64) + 1)
            if level >= 0
            else lows
        )
        is_open = (capacity > 0) & (cutoffs <= highs)
        if not is_open.any():
            continue
        index = InvertedIndex(vectors, suffix_norms, level)
        active = np.flatnonzero(is_open.any(axis=1))
        min_scores = cutoffs.min(axis=1, where=is_open, initial=_MAX_SCORE)
        max_scores = highs.max(axis=1, where=is_open, initial=-_MAX_SCORE)
        for batch in np.array_split(
            active, min(len(active) * len(vectors) // _SCORES_PER_PASS + 1, len(active))
        ):
            query_idx, row_idx = index.candidates(
                queries[batch], min_scores[batch], max_scores[batch]
            )
            query_idx, row_idx = np.stack([batch[query_idx], row_idx])[
                :, tags[0][batch[query_idx]] != tags[1][row_idx]
            ]
            scores = _compute_exact_scores(queries, vectors, query_idx, row_idx)
            query_idx, row_idx, scores = np.stack([query_idx, row_idx, scores])[
                :, scores >= min_scores[query_idx]
            ]
            pairs, slots = np.nonzero(
                (cutoffs[query_idx] <= scores[:, None])
                & (scores[:, None] <= highs[query_idx])
            )
            hits = np.stack([query_idx[pairs], slots, row_idx[pairs], scores[pairs]])
            hits = hits[:, np.lexsort((hits[2], -hits[3], hits[1], hits[0]))]
            window_ids = hits[0] * capacity.shape[1] + hits[1]
            hits = hits[
                :,
                np.arange(len(window_ids)) - window_ids.searchsorted(window_ids)
                < capacity.flat[window_ids],
            ]
            np.subtract.at(capacity, (hits[0], hits[1]), 1)
            yield hits
        highs = np.where(is_open, cutoffs - 1, highs)


def _factorize(
    anchors: pa.ChunkedArray, rows: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode two columns with shared integer codes. Anchor values missing from `rows` are encoded as -1."""
    uniques = pc.unique(rows)
    return (
        pc.index_in(anchors, uniques).fill_null(-1).to_numpy(),
        pc.index_in(rows, uniques).to_numpy(),
    )


def _positions_by_code(codes: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    """For each code in `wanted`, return its positions in `codes` in ascending order."""
    order = np.argsort(codes, kind="stable")
    starts, stops = (
        codes[order].searchsorted(wanted, side) for side in ("left", "right")
    )
    return [order[start:stop] for start, stop in zip(starts, stops)]


def _search_tile(tile: pa.Table, n_dims: int, top_k: int, same_label: bool) -> pa.Table:
    """Find the `top_k` matches per anchor and window in one tile. Anchors are the rows with non-null `windows`."""
    anchors = tile.filter(tile["windows"].is_valid())
    rows = tile.filter(tile["windows"].is_null()).sort_by("id")
    queries = as_matrix(anchors["vector"], n_dims)
    vectors = as_matrix(rows["vector"], n_dims)
    # Put the highest-magnitude dimensions first to maximise the length of the unindexed suffixes.
    order = np.argsort(-np.square(vectors, dtype=float).sum(axis=0))
    queries = queries[:, order]
    vectors = vectors[:, order]
    labels = _factorize(anchors["label"], rows["label"])
    bounds = pc.list_flatten(anchors["windows"]).to_numpy()
    if same_label:
        tags = _factorize(anchors["id"], rows["id"])
        groups = zip(
            *(_positions_by_code(codes, np.intersect1d(*labels)) for codes in labels)
        )
    else:
        tags = labels
        groups = (
            [(np.arange(len(anchors)), np.arange(len(rows)))]
            if anchors and rows
            else []
        )

    hits = [np.zeros((4, 0), np.int64)]
    for query_idx, row_idx in groups:
        windows = bounds.reshape(len(anchors), -1, 2)[query_idx]
        group_tags = (tags[0][query_idx], tags[1][row_idx])
        for query, slot, row, score in search_score_windows(
            queries[query_idx], windows, top_k, vectors[row_idx], group_tags
        ):
            hits.append(np.stack([query_idx[query], slot, row_idx[row], score]))
    query, slot, row, score = np.hstack(hits)
    return pa.table(
        {
            "anchor_id": anchors["id"].take(query),
            "slot": slot,
            "id": rows["id"].take(row),
            "score": score,
        }
    )


class _TiledSearch:
    """Block-partitioned top-k search over rows of `id`, `label`, integer `vector` and `is_anchor`.

    The negative search uses a single *grid*: the cross product of all row blocks and all anchor blocks. Positives share
    their anchor's label, so that search hashes labels into *buckets* of roughly one block, each with a grid sized to
    fit. Rows are then compared only with anchors in the same bucket, and a skewed label is still split into blocks.
    """

    def __init__(self, rows: DataFrame):
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        stats = (
            count("*"),
            count_if("is_anchor"),
            F.max(F.size("vector")),
            F.max(squared_norm),
        )
        n_rows, n_anchors, n_dims, max_squared_norm = (
            value or 0 for value in rows.select(*stats).first()
        )
        if max_squared_norm >= _MAX_SCORE:
            raise ValueError(
                "the scores of these vectors exceed a long; lower the scale"
            )
        self._rows = rows.drop("is_anchor")
        self._n_dims = max(math.ceil(n_dims / _STRIPE), 1) * _STRIPE
        parallelism = min(
            rows.sparkSession.sparkContext.defaultParallelism, n_rows // MIN_BLOCK_ROWS
        )
        min_row_blocks, min_anchor_blocks = (
            n * self._n_dims // ENTRIES_PER_BLOCK + 1 for n in (n_rows, n_anchors)
        )
        self._n_blocks = n_row_blocks, n_anchor_blocks = (
            max(min_row_blocks, parallelism),
            min_anchor_blocks,
        )

        self._bucket = pmod(F.hash("label"), n_row_blocks).alias("bucket")
        shape = (
            count("*") / max(n_rows, 1) * n_row_blocks,
            count_if("is_anchor") / max(n_anchors, 1) * n_anchor_blocks,
        )
        grids = (
            rows.groupBy(self._bucket)
            .agg(*(ceil(size).cast("int") for size in shape))
            .toDF("bucket", *_GRID)
        )
        self._grids = scratch_table(grids.filter(col("n_anchor_blocks") > 0))

    def _in_grid(self, rows: DataFrame, same_label: bool) -> DataFrame:
        if same_label:
            return join_lookup(rows.select("*", self._bucket), self._grids, "bucket")
        return rows.withColumns(
            {"bucket": lit(0), **dict(zip(_GRID, map(lit, self._n_blocks)))}
        )

    def deal(self, anchors: DataFrame, same_label: bool) -> DataFrame:
        """Replicate anchors and rows to their tiles (`bucket`, `row_block`, `anchor_block`) and partition by `task`."""
        hashed_block = [pmod(F.hash("id"), count_col) for count_col in _GRID]
        all_blocks = [
            explode(sequence(lit(0), col(count_col) - 1)) for count_col in _GRID
        ]
        queries, corpus = (
            self._in_grid(side, same_label) for side in (anchors, self._rows)
        )
        queries = queries.select(
            "*", all_blocks[0].alias("row_block"), hashed_block[1].alias("anchor_block")
        )
        corpus = corpus.select(
            "*", hashed_block[0].alias("row_block"), all_blocks[1].alias("anchor_block")
        )
        # Tiles are few and expensive, so assign them round-robin rather than by hash, and never coalesce them by size.
        n_tasks = min(
            math.prod(self._n_blocks),
            _TASKS_PER_SLOT * task_slots(anchors.sparkSession),
        )
        tile_index = col("row_block").cast("long") * col("n_anchor_blocks") + col(
            "anchor_block"
        )
        task = (
            (col("bucket").cast("long") * self._n_blocks[1] + tile_index) % n_tasks
        ).cast("int")
        tiled = queries.unionByName(corpus, allowMissingColumns=True).withColumn(
            "task", task
        )
        return tiled.drop(*_GRID).repartitionById(n_tasks, "task")

    def best(self, anchors: DataFrame, top_k: int, same_label: bool) -> DataFrame:
        """Return the `top_k` matches per anchor and window as `anchor_id`, `slot`, `id`, `score` and `rank`.

        Each anchor's `windows` is a flat array of (low, high) score bounds, and `slot` is the index of the window.
        """
        id_type = dict(anchors.dtypes)["id"]
        n_dims = self._n_dims

        def search(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, n_dims, top_k, same_label)

        tiles = self.deal(anchors, same_label).groupBy(
            "task", "bucket", "row_block", "anchor_block"
        )
        hits = tiles.applyInArrow(
            search, f"anchor_id {id_type}, slot bigint, id {id_type}, score bigint"
        )
        rank = row_number().over(
            Window.partitionBy("anchor_id", "slot").orderBy(desc("score"), "id")
        )
        return hits.withColumn("rank", rank).filter(col("rank") <= top_k)


def _negative_score_windows(scores: Column, config: MiningConfig) -> Column:
    """Build the score window for each positive's negatives from sorted `scores`. Missing positives get an empty one."""

    def window_bounds(slot: Column) -> Column:
        score = get(scores, slot).cast("decimal(19, 0)")
        low = ceil(score * config.min_percent / 100)
        high = floor(score * config.max_percent / 100)
        return array(
            coalesce(low, lit(1)).cast("long"), coalesce(high, lit(0)).cast("long")
        )

    return flatten(
        transform(sequence(lit(0), lit(config.n_positives - 1)), window_bounds)
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    config: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Mine triplets as `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    Rows matching `is_anchor` are searched against all rows. Scores are inner products, ranked descending with ties
    broken by the smaller id. An anchor's positives are the top-scoring other rows with its label. A positive's
    negatives are the top-scoring rows with a different label within its score window, ranked from 1. If there are
    fewer matches than `config` requests, all are returned; a positive with a score below zero has no negatives.

    Rows with a null id, label or vector, or with a null or non-finite entry, are skipped. Shorter vectors, including
    empty ones, are zero-padded. Rows are deduplicated by id, keeping the minimum by label and vector. Other columns
    are ignored regardless of their names. Empty input gives an empty result.
    """
    valid = embeddings.filter(
        named(id_column).isNotNull()
        & named(label).isNotNull()
        & is_valid_vector(named(vector))
    )
    fields = {
        "label": named(label),
        "vector": quantize(named(vector), config.scale),
        "is_anchor": is_anchor,
    }
    min_row = F.min(
        struct(*(column.alias(name) for name, column in fields.items()))
    ).alias("least")
    rows = scratch_table(
        valid.groupBy(named(id_column).alias("id")).agg(min_row).select("id", "least.*")
    )
    searcher = _TiledSearch(rows)
    anchors = rows.filter(col("is_anchor")).drop("is_anchor")

    unbounded_window = array(lit(-_MAX_SCORE), lit(_MAX_SCORE))
    nearest = searcher.best(
        anchors.withColumn("windows", unbounded_window),
        config.n_positives,
        same_label=True,
    )
    nearest = nearest.select("anchor_id", col("rank") - 1, "id", "score")
    positives = scratch_table(
        nearest.toDF("anchor_id", "slot", "positive_id", "positive_score")
    )

    scores = sort_array(collect_list("positive_score"), asc=False).alias("scores")
    anchor_scores = positives.groupBy(col("anchor_id").alias("id")).agg(scores)
    queries = anchors.join(
        anchor_scores.select(
            "id", _negative_score_windows(col("scores"), config).alias("windows")
        ),
        "id",
    )
    negatives = searcher.best(queries, config.n_negatives, same_label=False)
    negatives = negatives.withColumnsRenamed(
        {"id": "negative_id", "score": "negative_score"}
    )
    triplets = negatives.join(positives, ["anchor_id", "slot"])
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )
