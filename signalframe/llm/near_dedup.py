"""Near-duplicate detection with MinHash LSH and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

1. Documents with identical shingle sets are deduplicated into one *text*. Its MinHash signature is split into bands,
   and texts that match on a band share an LSH *bucket*.
2. The signature is also compressed into an *odd sketch*, a bitmap in which each sample flips one bit. Shared samples
   cancel in the XOR of two sketches, so the Hamming distance resolves high similarities using 64 bytes per text.
3. Each text is compared with the first text in each of its buckets, the *hub*: first by sketch and then, if that
   passes, by exact Jaccard similarity. This takes linear time and links nearly all duplicates, whatever the cluster size.
4. A bucket whose texts still span several connected components is *unresolved*. Its texts are compared, in the same
   two steps, with all texts in other components that exact filters cannot rule out. Bucket sizes are therefore never
   capped, and no edges are lost.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from signalframe.joins import join_lookup
from signalframe.llm.columns import (
    WORD_PATTERN,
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
)
from signalframe.llm.vectors import as_matrix
from signalframe.session import configure_session
from signalframe.sources.filesystem import (
    new_scratch_location,
    scratch_table,
    temporary_tables,
)
from signalframe.sources.pruning import sift

_WORD_BITS = 64

# A component that fills this fraction of a block gets its own group, to avoid pairing its texts with each other again.
_LARGE_COMPONENT = 0.25


@dataclass(frozen=True)
class MinHashConfig:
    """Parameters for near-duplicate detection over shingles of `shingle_words` words.

    Texts are duplicates if their Jaccard similarity is at least `min_percent` percent. The first `n_bands * band_rows`
    of the `n_samples` MinHash samples determine the LSH buckets, and all samples go into a sketch of `sketch_bits`
    bits. The combined false negative rate of bands and sketches is at most `max_miss` for a pair at the threshold,
    and far lower for more similar pairs.
    """

    shingle_words: int = 3
    min_percent: int = 85
    n_bands: int = 40
    band_rows: int = 8
    n_samples: int = 512
    sketch_bits: int = 512
    max_miss: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.band_rows, self.sketch_bits) < 1
        ):
            raise ValueError(
                f"the percentage must be from 1 to 100, and the sizes at least 1: {self}"
            )
        if (
            self.n_bands * self.band_rows > self.n_samples
            or self.sketch_bits % _WORD_BITS
        ):
            raise ValueError(
                f"the bands must fit in the samples, and the sketch in whole words of 64 bits: {self}"
            )
        if self.band_miss >= self.max_miss:
            raise ValueError(
                f"the bands alone miss a pair with a chance of {self.band_miss:.2g}; use more or shorter"
            )

    @property
    def band_miss(self) -> float:
        return (1 - (self.min_percent / 100) ** self.band_rows) ** self.n_bands

    @cached_property
    def max_distance(self) -> int:
        """The maximum Hamming distance allowed between the sketches of duplicates, from its exact distribution.

        Each sample on which two texts disagree flips two random bits of the XOR.
        """
        similarity = self.min_percent / 100
        set_bit_ratios = np.arange(self.sketch_bits + 1) / self.sketch_bits

        def flip_bit(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * set_bit_ratios, -1) + np.roll(
                pmf * (1 - set_bit_ratios), 1
            )

        pmf = (set_bit_ratios == 0).astype(float)
        for _ in range(self.n_samples):
            pmf = similarity * pmf + (1 - similarity) * flip_bit(flip_bit(pmf))
        return int(np.argmax(1 - pmf.cumsum() <= self.max_miss - self.band_miss))

    def similarity(self, distance: int) -> float:
        """Estimate the Jaccard similarity from the Hamming distance between two sketches."""
        bit_correlation = max(1 - 2 * distance / self.sketch_bits, math.ulp(0))
        return max(
            1 + self.sketch_bits / (4 * self.n_samples) * math.log(bit_correlation), 0.0
        )

    def distance(self, first: Column, second: Column) -> Column:
        """Return the Hamming distance between two sketches."""
        return sum(
            bit_count(first[i].bitwiseXOR(second[i]))
            for i in range(self.sketch_bits // _WORD_BITS)
        )

    def hashes(self, text: bytes) -> np.ndarray:
        return shingle_hashes(text.lower(), self.shingle_words)

    def sign(self, text: Column) -> Column:
        """Return a signature struct: the `shingle_set` digest, `n_shingles`, per-band `buckets`, and the `sketch`."""
        rng = np.random.default_rng(self.seed)
        permutations = rng.integers(1 << 32, size=self.n_samples, dtype=np.uint32) | 1
        multipliers, offsets = (
            rng.integers(1 << 64, size=(2, self.n_samples), dtype=np.uint64) | 1
        )

        def to_list_array(matrix: np.ndarray) -> pa.Array:
            return pa.array(list(matrix.view(np.int64)), pa.list_(pa.int64()))

        def compute_signatures(texts: pa.Array) -> pa.Array:
            shingle_sets = list(map(self.hashes, texts.to_pylist()))
            # Each sample is a 64-bit hash of a permutation and its minimum value.
            samples = (
                np.array(
                    [compute_minhashes(hashes, permutations) for hashes in shingle_sets]
                )
                * multipliers
                + offsets
            )
            bands = samples[:, : self.n_bands * self.band_rows].reshape(
                len(shingle_sets), self.n_bands, -1
            )
            bit_indices = (samples >> 32).astype(
                np.int64
            ) % self.sketch_bits + self.sketch_bits * np.c_[: len(shingle_sets)]
            flip_counts = np.bincount(
                bit_indices.ravel(), minlength=len(shingle_sets) * self.sketch_bits
            ).reshape(len(shingle_sets), -1)
            fields = {
                "shingle_set": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "buckets": to_list_array(bands.sum(axis=2)),
                "sketch": to_list_array(np.packbits(flip_counts & 1, axis=1)),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        schema = "shingle_set binary, n_shingles bigint, buckets array<bigint>, sketch array<bigint>"
        return arrow_udf(compute_signatures, schema)(text.cast("binary"))


def _confirm(paired: DataFrame, sketching: MinHashConfig) -> DataFrame:
    """Verify each tile's candidate pairs by sketch, then by exact Jaccard similarity, and return `component` edges."""
    max_distance = sketching.max_distance
    n_sketch_words = sketching.sketch_bits // _WORD_BITS

    def find_edges(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy()
        sketches = as_matrix(tile["sketch"], n_sketch_words)
        distances = sum(
            np.bitwise_count(word[:, None] ^ word).astype(np.int32)
            for word in sketches.view(np.uint64).T
        )
        is_candidate = (distances <= max_distance) & (components[:, None] != components)
        candidate_indices = np.flatnonzero(is_candidate.any(axis=1))
        components = components[candidate_indices]
        adjacency = is_candidate[np.ix_(candidate_indices, candidate_indices)]
        if candidate_indices.size:
            lowercase_texts = [
                text.lower()
                for text in tile["text"].take(candidate_indices).to_pylist()
            ]
            intersection_sizes, union_sizes = pairwise_overlap_sizes(
                lowercase_texts, sketching.shingle_words
            )
            adjacency &= 100 * intersection_sizes >= sketching.min_percent * union_sizes
        roots = components[label_components(adjacency)]
        return pa.table({"component": components, "root": roots}).filter(
            components != roots
        )

    return scratch_table(
        group_by_tile(paired).applyInArrow(find_edges, "component bigint, root bigint")
    )


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return the `key` of each non-hub text in each `bucket`, along with the bucket's `hub` and `n_texts`."""
    bucket_entries = texts.select("key", explode("buckets").alias("bucket"))
    buckets = bucket_entries.groupBy("bucket").agg(
        F.min("key").alias("hub"), count("*").alias("n_texts")
    )
    shared_buckets = scratch_table(buckets.filter(col("n_texts") > 1))
    members = join_lookup(
        sift(bucket_entries, shared_buckets.select("bucket"))[0],
        shared_buckets,
        "bucket",
        spread_by="key",
    )
    return scratch_table(members.filter(col("key") != col("hub")))


def _find_hub_candidates(
    members: DataFrame, texts: DataFrame, sketching: MinHashConfig
) -> DataFrame:
    """Return `key`, `n_shingles` and `hub` for each text-hub pair whose sketches are within `max_distance`."""
    pairs = (
        members.select("key", "hub")
        .distinct()
        .join(texts.select("key", "n_shingles", "sketch"), "key")
    )
    with_hub_sketch = join_lookup(
        pairs,
        texts.select("key", "sketch").toDF("hub", "hub_sketch"),
        "hub",
        spread_by="key",
    )
    is_close = (
        sketching.distance(col("sketch"), col("hub_sketch")) <= sketching.max_distance
    )
    return scratch_table(
        with_hub_sketch.filter(is_close).select("key", "n_shingles", "hub")
    )


def _build_hub_tiles(candidates: DataFrame) -> DataFrame:
    """Build tiles of one hub and one block of its candidates, salting high-degree hubs to avoid skew."""
    hubs = candidates.groupBy("hub").agg(n_blocks().alias("n_blocks"))
    salted_candidates = join_lookup(candidates, hubs, "hub", spread_by="key").select(
        "key", "hub", pmod(F.hash("key"), "n_blocks")
    )
    replicated_hubs = hubs.select(
        "hub", "hub", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    block = xxhash64("hub", "part")
    return (
        salted_candidates.union(replicated_hubs)
        .toDF("key", "hub", "part")
        .select("key", block.alias("block"), block.alias("other"))
    )


def _attach_text(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join the `text` column onto `wanted` by digest, filtering out nearly all other documents before the shuffle."""
    prefiltered, _ = sift(
        docs.select("digest", col("text").cast("binary")), wanted.select("digest")
    )
    return scratch_table(
        prefiltered.dropDuplicates(["digest"])
        .hint("merge")
        .join(wanted, "digest")
        .drop("digest")
    )


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each row's `component` with its root from `connected_components`, if it has one."""
    with_roots = join_lookup(
        df, roots.toDF("component", "root"), "component", "left", spread_by="key"
    )
    return with_roots.withColumn("component", coalesce("root", "component")).drop(
        "root"
    )


def _find_unresolved_texts(members: DataFrame) -> DataFrame:
    """Return the `key` and `component` of texts in unresolved buckets. Each has already been compared with its hubs."""
    bucket_status = members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_open")
    )
    unresolved = join_lookup(
        members, bucket_status.filter(col("is_open")), "bucket", "semi", spread_by="key"
    )
    return unresolved.groupBy("key").agg(F.min("component").alias("component"))


def _build_remaining_tiles(texts: DataFrame, sketching: MinHashConfig) -> DataFrame:
    """Build tiles that cover every duplicate pair in `texts`, except pairs already in the same large component."""
    single_group_columns = {
        "crowd": lit(0).cast("long"),
        "n_blocks": lit(texts.select(n_blocks()).first()[0]),
    }
    candidate_groups = CandidateGroups(
        texts.withColumns(single_group_columns),
        sketching.hashes,
        sketching.min_percent / 100,
    )
    component_flags = texts.groupBy("component").agg(
        (n_blocks(_LARGE_COMPONENT) > 1).alias("settled")
    )
    grouped = texts.select("key", "n_shingles", "component").join(
        candidate_groups.groups(), "key"
    )
    flagged = join_lookup(
        scratch_table(grouped), component_flags, "component", spread_by="key"
    )
    group = when(col("settled"), col("component")).otherwise(col("group"))
    return candidate_groups.tiles(flagged.withColumn("group", group))


def _assign_components(
    docs: DataFrame, texts: DataFrame, sketching: MinHashConfig
) -> DataFrame:
    """Label each text with its connected `component`."""
    members = _find_shared_buckets(texts)
    hub_candidates = _find_hub_candidates(members, texts, sketching)
    large_bucket_members = members.filter(col("n_texts") > 2)
    keys = (
        hub_candidates.select(explode(array("key", "hub")).alias("key"))
        .union(large_bucket_members.select("key"))
        .distinct()
    )
    candidate_texts = _attach_text(
        docs,
        scratch_table(
            texts.select("key", "digest", "n_shingles", "sketch").join(keys, "key")
        ),
    )

    initial_component = col("key").alias("component")
    hub_tiles = _build_hub_tiles(hub_candidates).join(
        candidate_texts.hint("merge"), "key"
    )
    roots = connected_components(
        _confirm(hub_tiles.select("*", initial_component), sketching)
    )
    texts = _relabel_components(
        texts.select("key", "shingle_set", "id", initial_component), roots
    )
    unresolved = _find_unresolved_texts(
        _relabel_components(
            large_bucket_members.select("key", "bucket", initial_component), roots
        )
    )
    remaining = scratch_table(candidate_texts.hint("merge").join(unresolved, "key"))
    if remaining.isEmpty():
        return texts

    new_edges = _confirm(
        _build_remaining_tiles(remaining, sketching).join(
            remaining.hint("merge"), "key"
        ),
        sketching,
    )
    return (
        texts
        if new_edges.isEmpty()
        else _relabel_components(texts, connected_components(new_edges))
    )


def _cluster_documents(docs: DataFrame, sketching: MinHashConfig) -> DataFrame:
    """Return `n_shingles` and `component_id` per document `digest`. Every input document must contain a word."""
    signatures = scratch_table(
        docs.withColumn("s", sketching.sign(col("text"))).select("id", "digest", "s.*")
    )
    by_signature = signatures.groupBy("shingle_set", "n_shingles", "buckets", "sketch")
    deduplicated = by_signature.agg(
        F.min("id").alias("id"), F.min("digest").alias("digest")
    )
    texts = scratch_table(deduplicated.withColumn("key", monotonically_increasing_id()))

    labelled = scratch_table(_assign_components(docs, texts, sketching))
    component_ids = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    set_components = join_lookup(
        labelled, component_ids, "component", spread_by="key"
    ).select("shingle_set", "component_id")
    distinct_digests = signatures.select(
        "digest", "shingle_set", "n_shingles"
    ).distinct()
    return join_lookup(
        distinct_digests, set_components, "shingle_set", spread_by="digest"
    ).drop("shingle_set")


def mark_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    sketching: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `kept` to every row.

    `component_id` is the smallest id in the row's connected component of near duplicates, or null if all its ids are
    null. `kept` is true for every row whose id equals its `component_id`, including repeated rows. Comparison is
    case-insensitive for ASCII letters only.

    A text shorter than one shingle is treated as a single shingle of all its words. Null, empty and blank texts have
    no shingles and never match. Long texts are not truncated, and the similarity threshold is inclusive. Existing
    columns with the same names as the outputs are overwritten, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    content = text_or_empty(text)
    packed = pack_columns(
        docs, id=named(id_column), text=content, digest=text_digest(content)
    )
    scratch_path = new_scratch_location(spark)
    with temporary_tables(spark):
        _cluster_documents(
            packed.drop("row").filter(col("text").rlike(WORD_PATTERN)), sketching
        ).write.parquet(scratch_path)
    clustered = join_lookup(
        packed.drop("text"), spark.read.parquet(scratch_path), "digest", "left"
    )
    component_id = coalesce("component_id", "id")
    n_shingles = coalesce("n_shingles", lit(0))
    return unpack_columns(
        clustered,
        n_shingles=n_shingles,
        component_id=component_id,
        kept=component_id.eqNullSafe(col("id")),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component, at 85% Jaccard similarity over three-word shingles."""
    configure_session(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return mark_near_duplicates(docs).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


# DuckDB equivalent of `near_duplicates`. It compares all texts that share a shingle, so it only suits small tables.
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER three AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER three = 3 OR place = 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id, n
"""
