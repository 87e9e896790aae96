"""Near-duplicate detection by a self-join on the Jaccard similarity of word shingles, reported per document.

1. Documents with the same shingle set are deduplicated into one *text* with a `copies` count.
2. A MinHash LSH forest (Bawa et al., 2005) finds candidate pairs, whose connected components are *neighbourhoods*.
3. Each neighbourhood is verified exactly against the original words. A text belongs to only one, so it is fetched
   once. Large neighbourhoods are first pruned with exact filters that rule out pairs which cannot match.
4. The connected components of the verified pairs (*links*) are the near-duplicate clusters, identified by `class_id`.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    to_json,
    xxhash64,
)

from signalframe.joins import join_lookup
from signalframe.llm.columns import (
    text_digest,
    named,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from signalframe.llm.components import connected_components, label_components
from signalframe.llm.crowds import CandidateGroups, group_by_tile, n_blocks
from signalframe.llm.shingles import (
    compute_minhashes,
    pairwise_overlap_sizes,
    shingle_hashes,
    extract_shingles,
)
from signalframe.session import task_slots, configure_session
from signalframe.sources.filesystem import (
    new_scratch_location,
    scratch_table,
    temporary_tables,
)
from signalframe.sources.pruning import sift

_SIGNATURE = {
    "shingle_set": pa.binary(),
    "n_shingles": pa.int64(),
    "labels": pa.binary(),
    "probe_step": pa.int32(),
}
_DIGIT = np.dtype(">u2")
_WITNESSES = 15


@dataclass(frozen=True)
class LshForest:
    """MinHash LSH forest that finds a pair with Jaccard similarity `threshold` with probability at least `recall`.

    More similar pairs are found with higher probability. More `trees` reach the target recall with longer prefixes,
    and therefore fewer false positives.

    A text's signature is split into one *label* per tree. A tree is stored as its sorted labels, so every node of the
    prefix trie is a contiguous run. Texts are candidates if they share a sufficiently deep node in any tree.

    The depth is tuned on the data. While its signature is computed, each text is also compared with a *probe*: a subset
    of its shingles that just meets the threshold. Starting from full labels, the prefix is shortened one tree at a
    time until both the measured recall on the probes and the theoretical recall reach the target.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    depth: int = 8
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.trees, self.depth) < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1], and the sizes at least 1"
            )
        if self.expected_recall([1] * self.trees) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at this threshold"
            )

    def expected_recall(self, depths: list[int]) -> float:
        return 1 - math.prod(1 - self.threshold**depth for depth in depths)

    def sign(self, text: Column) -> Column:
        """Compute the signature struct: the `shingle_set` digest, `n_shingles`, all trees' `labels` and `probe_step`.

        `probe_step` is the number of prefix-shortening steps needed before the text and its probe share a prefix.
        """
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 32, size=self.trees * self.depth, dtype=np.uint32
        )
        multipliers |= 1

        def compute_signature(text: bytes) -> tuple:
            hashes = shingle_hashes(text, self.shingle_words)
            n_shared = math.ceil(self.threshold * len(hashes))
            probe = compute_minhashes(hashes[:n_shared], multipliers)
            minhashes = np.minimum(
                probe, compute_minhashes(hashes[n_shared:], multipliers)
            )
            prefix_lengths = (
                (probe == minhashes)
                .reshape(self.trees, self.depth)
                .cumprod(axis=1)
                .sum(axis=1)
            )
            probe_step = max(
                (self.depth - 1 - prefix_lengths.max()) * self.trees
                + prefix_lengths.argmax()
                + 1,
                0,
            )
            return (
                xxhash.xxh3_128_digest(hashes),
                len(hashes),
                minhashes.astype(_DIGIT).tobytes(),
                probe_step,
            )

        def compute_signatures(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(compute_signature, texts.to_pylist()), pa.struct(_SIGNATURE)
            )

        schema = "shingle_set binary, n_shingles bigint, labels binary, probe_step int"
        return arrow_udf(compute_signatures, schema)(text.cast("binary"))

    def shorten(self, probes_by_step: Mapping[int, int]) -> list[int]:
        """Choose the prefix length for each tree, given the number of probes first matched at each shortening step."""
        depths = [self.depth] * self.trees
        n_matched = 0
        n_probes = sum(probes_by_step.values())
        for step in range(self.trees * (self.depth - 1)):
            n_matched += probes_by_step.get(step, 0)
            if (
                n_matched >= self.recall * n_probes
                and self.expected_recall(depths) >= self.recall
            ):
                break
            depths[step % self.trees] -= 1
        return depths

    def candidates(self, signed: DataFrame, depths: list[int]) -> DataFrame:
        """Return edges connecting the rows (binary `key` and `labels`) that share a trie node at the given depths.

        A node with n rows emits a star centred on its smallest key instead of O(n^2) edges. The trees are
        range-partitioned, sorted and scanned in batches, so a skewed node is spread across tasks. Its parts are
        reconnected through a synthetic vertex derived from the node.
        """
        label_width = self.depth * _DIGIT.itemsize
        labels = array(
            *(
                substring("labels", 1 + tree * label_width, label_width)
                for tree in range(self.trees)
            )
        )
        leaves = signed.select("key", posexplode(labels).alias("tree", "label"))
        sort_cols = "tree", "label", "key"
        trees = leaves.repartitionByRange(
            task_slots(signed.sparkSession), *sort_cols
        ).sortWithinPartitions(*sort_cols)
        by_run_and_key = [("run", "ascending"), ("key", "ascending")]
        prefix_mask = np.arange(self.depth) < np.array(depths)[:, None]

        def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                tree = batch["tree"].to_numpy()
                digits = np.frombuffer(
                    b"".join(batch["label"].to_numpy(zero_copy_only=False)), _DIGIT
                )
                nodes = np.column_stack(
                    [tree, digits.reshape(len(tree), -1) * prefix_mask[tree]]
                )
                is_run_start = np.append(True, (nodes[1:] != nodes[:-1]).any(axis=1))
                run_starts = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
                keys = pa.record_batch(
                    {"run": run_starts, "key": batch["key"]}
                ).sort_by(by_run_and_key)["key"]
                yield pa.record_batch(
                    {
                        "a": keys.filter(~is_run_start),
                        "b": keys.take(run_starts[~is_run_start]),
                    }
                )
                # Synthetic keys are longer than any real key and sort after them all, so none becomes a component root.
                synthetic_keys = pa.array(
                    [b"\xff" * 16 + node.tobytes() for node in nodes[[0, -1]]],
                    keys.type,
                )
                yield pa.record_batch(
                    {"a": synthetic_keys, "b": keys.take(run_starts[[0, -1]])}
                )

        return trees.mapInArrow(emit_edges, "a binary, b binary")


def verify_candidates(
    texts: DataFrame, forest: LshForest, count_links: bool
) -> DataFrame:
    """Find the verified links among `texts` (`key`, `neighbourhood`, `copies`, `n_shingles` and binary `text`).

    Each linked text produces one or more rows with its `key`, a `root` it is connected to, and a `partners` count.
    With `count_links`, these counts sum to the total `copies` of all other texts it is linked to.

    Most neighbourhoods hold only a few texts and are compared in a single task. Larger ones are split by the exact
    filters of `CandidateGroups`, so a text is compared only with blocks that may contain a match.

    A group that is still large usually consists of variants of one template. The texts close enough to that template,
    the group's *core*, are all linked to each other, so they are counted without pairwise comparison. If only clusters
    are needed, the core is all texts connected to one anchor text within their block. The remaining, loosely similar
    texts produce a quadratic number of candidates and take quadratic time.
    """
    oversized = _find_oversized_groups(texts, "neighbourhood")
    small = join_lookup(texts, oversized, "neighbourhood", "anti", spread_by="key")
    neighbourhood_hash = xxhash64("neighbourhood")
    small = small.select(
        "key",
        "copies",
        "text",
        neighbourhood_hash.alias("block"),
        neighbourhood_hash.alias("other"),
    )
    if oversized.isEmpty():
        return _compare(small, forest)
    large = join_lookup(texts, oversized, "neighbourhood", spread_by="key").withColumn(
        "crowd", neighbourhood_hash
    )
    candidates = CandidateGroups(
        large, partial(shingle_hashes, size=forest.shingle_words), forest.threshold
    )
    grouped = scratch_table(
        texts.drop("neighbourhood").hint("merge").join(candidates.groups(), "key")
    )
    marked = scratch_table(
        _mark_core_members(
            grouped,
            _is_near_template if count_links else _is_connected_to_anchor,
            forest,
        )
    )
    tiled = (
        candidates.tiles(marked)
        .join(grouped.hint("merge"), "key")
        .select(*small.columns)
    )
    return _compare(small.union(tiled), forest).union(_build_core_links(marked))


def _find_oversized_groups(texts: DataFrame, key: str) -> DataFrame:
    """Return the values of column `key` whose texts need more than one block, with their `n_blocks`."""
    return scratch_table(
        texts.groupBy(key).agg(n_blocks().alias("n_blocks")).filter(col("n_blocks") > 1)
    )


# Given a group's reference texts (witnesses) and one block's members, flags the members that are in the group's core.
_CoreRule = Callable[[list[bytes], list[bytes], LshForest], Sequence[bool]]


def _is_near_template(
    witnesses: list[bytes], members: list[bytes], forest: LshForest
) -> list[bool]:
    """Flag the members close enough to the template that any two of them are guaranteed to be linked.

    The template T is the set of shingles present in a majority of `witnesses`. Two texts that lack m and m' shingles of
    T and have e and e' extra ones have an intersection of at least |T| - m - m' and a union of at most |T| + e + e'.
    Their similarity reaches threshold t if each satisfies m + t * e <= (1 - t) * |T| / 2.
    """
    size = forest.shingle_words
    threshold = Fraction(forest.threshold)
    counts = Counter(
        shingle for text in witnesses for shingle in extract_shingles(text, size)
    )
    template = {
        shingle for shingle, count in counts.items() if 2 * count > len(witnesses)
    }
    tolerance = (1 - threshold) * len(template) / 2
    shingle_sets = (extract_shingles(text, size) for text in members)
    return [
        len(template - shingles) + threshold * len(shingles - template) <= tolerance
        for shingles in shingle_sets
    ]


def _is_connected_to_anchor(
    witnesses: list[bytes], members: list[bytes], forest: LshForest
) -> np.ndarray:
    """Flag the members in the same connected component as the anchor: the witness linked to most other witnesses."""
    adjacency = _build_adjacency_matrix(witnesses + members, forest)
    n_witnesses = len(witnesses)
    roots = label_components(adjacency)
    return (
        roots[n_witnesses:]
        == roots[adjacency[:n_witnesses, :n_witnesses].sum(axis=1).argmax()]
    )


def _mark_core_members(
    texts: DataFrame, rule: _CoreRule, forest: LshForest
) -> DataFrame:
    """Replace the `text` column with a `settled` flag, true for texts in the core of an oversized group.

    `rule` is applied per block. Every block of a group gets the same few reference texts (*witnesses*), in the same
    order.
    """
    columns = texts.drop("text").columns

    def mark_block(block: pa.Table) -> pa.Table:
        is_witness = block["is_witness"].to_numpy()
        witnesses = sorted(block["text"].filter(is_witness).to_pylist())
        members = block.filter(~is_witness)
        in_core = rule(witnesses, members["text"].to_pylist(), forest)
        return members.select(columns).append_column(
            "settled", pa.array(in_core, pa.bool_())
        )

    oversized = _find_oversized_groups(texts, "group")
    small = join_lookup(texts, oversized, "group", "anti", spread_by="key").select(
        *columns, lit(False).alias("settled")
    )
    large = join_lookup(texts, oversized, "group", spread_by="key")
    by_copies_desc = Window.partitionBy("group").orderBy(desc("copies"), "key")
    all_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
    witnesses = (
        large.withColumn("nth", F.row_number().over(by_copies_desc))
        .filter(col("nth") <= _WITNESSES)
        .select(
            *large.columns, all_blocks.alias("block"), lit(True).alias("is_witness")
        )
    )
    members = large.withColumns(
        {"block": pmod(F.hash("key"), "n_blocks"), "is_witness": lit(False)}
    )
    blocks = group_by_tile(
        members.unionByName(witnesses).withColumn("other", col("block")), "group"
    )
    return blocks.applyInArrow(
        mark_block, ", ".join(f"`{name}` {dtype}" for name, dtype in small.dtypes)
    ).union(small)


def _build_core_links(texts: DataFrame) -> DataFrame:
    core = texts.filter(col("settled")).select("group", "key", "copies")
    totals = core.groupBy("group").agg(
        F.min("key").alias("root"), F.sum("copies").alias("total")
    )
    n_partners = col("total") - col("copies")
    return join_lookup(core, totals, "group", spread_by="key").select(
        "key", "root", n_partners.alias("partners")
    )


def _compare(paired: DataFrame, forest: LshForest) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("key")
        adjacency = _build_adjacency_matrix(tile["text"].to_pylist(), forest)
        blocks = tile["block"].to_numpy()
        if tile["low"][0] != tile["high"][0]:
            adjacency &= blocks[:, None] != blocks
        n_partners = adjacency @ tile["copies"].to_numpy()
        links = pa.table(
            {
                "key": tile["key"],
                "root": tile["key"].take(label_components(adjacency)),
                "partners": n_partners,
            }
        )
        return links.filter(n_partners > 0)

    return group_by_tile(paired).applyInArrow(
        compare_tile, "key binary, root binary, partners bigint"
    )


def _build_adjacency_matrix(texts: list[bytes], forest: LshForest) -> np.ndarray:
    intersection_sizes, union_sizes = pairwise_overlap_sizes(
        texts, forest.shingle_words
    )
    return (intersection_sizes / union_sizes >= forest.threshold) & ~np.eye(
        len(texts), dtype=bool
    )


def link_similar(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Annotate every row with its near-duplicate cluster (`class_id`) and number of links (`n_links`).

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the forest's threshold. `n_links`
    counts the rows linked to a row, including exact duplicates and identical rows. A cluster is a connected component
    of the links, and `class_id` is its smallest id, or null if all its ids are null.

    Words are compared verbatim and case-sensitively. A text too short for a shingle becomes a single shingle of all
    its words, so null, empty and blank texts are duplicates of each other. Long texts are compared in full. An input
    column that shares a name with an output column is overwritten. Empty input gives an empty result.
    """
    linked, unlinked = _split_by_links(
        _add_row_key(docs, text, id_column), forest, count_links=True
    )
    output_cols = {
        "class_id": coalesce("first.id", "id"),
        "n_links": coalesce("n_links", lit(0)),
    }
    return unpack_columns(
        linked.unionByName(unlinked, allowMissingColumns=True), **output_cols
    )


def drop_similar(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each `link_similar` cluster, with only the input columns."""
    linked, unlinked = _split_by_links(
        _add_row_key(docs, text, id_column), forest, count_links=False
    )
    representatives = linked.filter(
        col("first").isNull() | (col("first.key") == col("key"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(col("row").cast("string"))
    )
    deduplicated = representatives.withColumn("repeat", row_number).filter(
        col("repeat") == 1
    )
    return unpack_columns(deduplicated.select("row").union(unlinked.select("row")))


def _add_row_key(docs: DataFrame, text: str, id_column: str) -> DataFrame:
    """Key each row by a digest of its id and text, which works even when ids are null or duplicated."""
    id_and_text = concat(to_json(array(named(id_column))), text_or_empty(text))
    return pack_columns(
        docs,
        id=named(id_column),
        text=text_or_empty(text),
        key=text_digest(id_and_text),
    )


def _split_by_links(
    rows: DataFrame, forest: LshForest, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may have links, left-joined to `_find_links`, and the rest, which are not shuffled."""
    spark = rows.sparkSession
    location = new_scratch_location(spark)
    with temporary_tables(spark):
        _find_links(rows.drop("row"), forest, count_links).write.parquet(location)
    links = spark.read.parquet(location)
    candidates, unlinked = sift(rows.drop("text"), links.select("key"))
    return candidates.join(links, "key", "left"), unlinked


def _find_links(rows: DataFrame, forest: LshForest, count_links: bool) -> DataFrame:
    """Return each linked row's `key`, its cluster's representative row (`first`) and `n_links`."""
    signed = scratch_table(
        rows.select("key", "id", forest.sign(col("text")).alias("s")).select(
            "key", "id", "s.*"
        )
    )
    first_row = F.min(struct(isnull("id").alias("lacks_id"), "id", "key")).alias(
        "first"
    )
    by_signature = signed.groupBy("shingle_set", "n_shingles", "probe_step", "labels")
    texts = scratch_table(
        by_signature.agg(first_row, F.count("*").alias("copies")).withColumn(
            "key", col("first.key")
        )
    )

    depths = forest.shorten(dict(texts.groupBy("probe_step").count().collect()))
    candidates = _assign_neighbourhoods(rows, texts, forest.candidates(texts, depths))
    verified = scratch_table(verify_candidates(candidates, forest, count_links))

    partner_counts = verified.groupBy("key").agg(F.sum("partners").alias("partners"))
    clusters = connected_components(verified.select("key", "root")).withColumnRenamed(
        "vertex", "key"
    )
    linked = texts.join(partner_counts, "key", "left").join(clusters, "key", "left")
    linked = linked.select(
        "shingle_set",
        "first",
        coalesce("root", "key").alias("class"),
        (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
    )
    linked = scratch_table(linked.filter(col("n_links") > 0))
    representatives = linked.groupBy("class").agg(F.min("first").alias("first"))
    clustered = join_lookup(
        linked.drop("first"), representatives, "class", spread_by="shingle_set"
    )
    members = signed.select("key", "shingle_set").distinct()
    return join_lookup(members, clustered, "shingle_set", spread_by="key").select(
        "key", "first", "n_links"
    )


def _assign_neighbourhoods(
    rows: DataFrame, texts: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the texts that have a candidate match, with their `neighbourhood` and full `text`."""
    components = connected_components(scratch_table(edges.distinct()))
    members = components.select(explode(array("vertex", "root")), "root").toDF(
        "key", "neighbourhood"
    )
    members = scratch_table(members.distinct())
    metadata = texts.select("key", "copies", "n_shingles").join(members, "key")
    contents, _ = sift(
        rows.select("key", col("text").cast("binary")), members.select("key")
    )
    return scratch_table(
        contents.dropDuplicates(["key"]).hint("merge").join(metadata, "key")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.8 over five-word shingles."""
    configure_session(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return link_similar(docs).select("doc_id", "class_id", "n_links")


# DuckDB reference query for `similar_documents`. It compares all texts sharing a shingle, so only suits small tables.
SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
    UNION ALL SELECT doc_id, '', 0 FROM texts WHERE len(words) = 0
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5 OR place = 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, partner FROM links
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
