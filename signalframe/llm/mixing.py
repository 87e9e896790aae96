"""Mix data sources to target weights using hash-based sampling, without sorting the corpus.

Each document gets a seeded hash (`draw`). A source is repeated for as many full epochs as fit in its target, and the
remainder is sampled from the documents whose hash is below a threshold. The threshold is found from a histogram of
token counts by hash bucket, refining only the bucket that contains the boundary. Sampling is monotonic in the budget,
so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from signalframe.llm.columns import (
    WORD_PATTERN,
    count_matches,
    named,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from signalframe.session import create_local_df, configure_session
from signalframe.sources.filesystem import scratch_table, temporary_tables

_DRAW_BITS = 60
_BITS_PER_LEVEL = 12

Source = str | None
SourceWeights = Mapping[Source, float]


@dataclass(frozen=True)
class SourceQuota:
    """Sampling quota for a source: `epochs` copies of each document, plus one if its hash is below `threshold`."""

    source: Source
    source_size: int
    target: float
    epochs: int
    threshold: int


def allocate_budget(
    sizes: Mapping[Source, int], weights: SourceWeights, budget: float, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate `budget` times the total size by weight, capping sources at `max_epochs` and redistributing the excess."""
    remaining_budget = Fraction(budget) * sum(sizes.values())
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    # Start with the sources that reach their cap first, so that later allocations include their excess.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            remaining_budget * active_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


@dataclass(frozen=True)
class DatasetMixer:
    """Plans and applies dataset mixes. Document size is the word count, or the value of the `size` column if given.

    Null is treated as a separate source, and a null text or size counts as 0. Rows with the same id and text get the
    same hash and are sampled together. One quota per source is collected and broadcast, so a corpus with more than
    `max_sources` sources is rejected. Documents are never split or truncated. Existing columns with the same names as
    the outputs are overwritten, and empty input gives no quotas and an empty mix.
    """

    source: str = "source"
    text: str = "text"
    id_column: str = "doc_id"
    size: str | None = None
    seed: int = 0
    max_epochs: int = 3
    max_sources: int = 100_000

    def plan(
        self,
        docs: DataFrame,
        weights: SourceWeights | Callable[[list[Source]], SourceWeights],
        budgets: Sequence[float] = (1.0,),
    ) -> list[list[SourceQuota]]:
        """Compute per-source quotas for each budget, given as a fraction of the total corpus size.

        `weights` may be a callable that receives the sources sorted by code point, with null last. Sources without
        a weight are excluded from the mix. Each quota's sampled size is within half a document of its target.
        """
        with temporary_tables(docs.sparkSession):
            hashed_docs = scratch_table(self._drawn(docs).drop("row"))
            sizes = dict(
                hashed_docs.groupBy("source").sum("size").take(self.max_sources + 1)
            )
            if len(sizes) > self.max_sources:
                raise ValueError(
                    f"there are more than {self.max_sources} sources; group them or raise max_sources"
                )
            sources = sorted(sizes, key=lambda source: (source is None, source))
            weights = weights(sources) if callable(weights) else weights
            allocations = [
                allocate_budget(sizes, weights, budget, self.max_epochs)
                for budget in budgets
            ]
            remainders = {
                (source, targets[source] % sizes[source])
                for targets in allocations
                for source in sources
                if sizes[source]
            }
            thresholds = _find_sampling_thresholds(
                hashed_docs,
                [(source, remainder) for source, remainder in remainders if remainder],
            )

        def build_quota(source: Source, target: Fraction) -> SourceQuota:
            epochs, remainder = divmod(target, sizes[source] or 1)
            return SourceQuota(
                source,
                sizes[source],
                float(target),
                epochs,
                thresholds.get((source, remainder), 0),
            )

        return [
            [build_quota(source, targets[source]) for source in sources]
            for targets in allocations
        ]

    def mark(self, docs: DataFrame, quotas: Sequence[SourceQuota]) -> DataFrame:
        """Annotate each row with its `size`, its source's `source_size` and `target`, and its number of `copies`."""
        output_columns = {name: col(name) for name in ("size", "source_size", "target")}
        return unpack_columns(
            self._with_quotas(docs, quotas), **output_columns, copies=_copy_count()
        )

    def take(
        self, docs: DataFrame, quotas: Sequence[SourceQuota], numbered: bool = False
    ) -> DataFrame:
        """Return the mixed dataset, with the original columns and one row per sampled copy.

        `numbered` adds a zero-based `copy` index. Include it in the shard key to distribute a row's copies over shards.
        """
        copies = posexplode(array_repeat(lit(0), _copy_count()))
        sampled = self._with_quotas(docs, quotas).select("row", copies)
        return (
            unpack_columns(sampled, copy=col("pos"))
            if numbered
            else unpack_columns(sampled)
        )

    def _drawn(self, docs: DataFrame) -> DataFrame:
        text = text_or_empty(self.text)
        size = (
            coalesce(named(self.size), lit(0)).cast("long")
            if self.size
            else count_matches(text, WORD_PATTERN)
        )
        sample_hash = shiftrightunsigned(
            xxhash64(lit(self.seed), named(self.id_column), text), 64 - _DRAW_BITS
        )
        return pack_columns(
            docs, source=named(self.source).cast("string"), size=size, draw=sample_hash
        )

    def _with_quotas(self, docs: DataFrame, quotas: Sequence[SourceQuota]) -> DataFrame:
        schema = "source string, source_size bigint, target double, epochs int, threshold bigint"
        quotas_df = create_local_df(
            docs.sparkSession, list(map(asdict, quotas)), schema
        ).withColumnRenamed("source", "planned")
        return self._drawn(docs).join(
            broadcast(quotas_df), col("source").eqNullSafe(col("planned")), "left"
        )


def _copy_count() -> Column:
    return coalesce(
        col("epochs") + (col("draw") < col("threshold")).cast("int"), lit(0)
    )


def _find_sampling_thresholds(
    hashed_docs: DataFrame, targets: list[tuple[Source, Fraction]]
) -> dict[tuple[Source, Fraction], int]:
    """For each (source, token count) target, find the hash threshold whose sample is closest to that token count."""
    thresholds = {}
    # Maps each pending search to the bucket containing its boundary and the tokens still needed from that bucket.
    pending = {
        search_id: (0, tokens_needed)
        for search_id, (_, tokens_needed) in enumerate(targets)
    }
    shift = _DRAW_BITS
    while pending:
        rows = [
            {
                "search": search_id,
                "wanted": targets[search_id][0],
                "parent": parent,
                "need": int(tokens_needed),
            }
            for search_id, (parent, tokens_needed) in pending.items()
        ]
        parent_buckets = create_local_df(
            hashed_docs.sparkSession,
            rows,
            "search int, wanted string, parent bigint, need bigint",
        )
        in_parent = col("source").eqNullSafe(col("wanted")) & (
            shiftright("draw", shift) == col("parent")
        )
        candidates = hashed_docs.join(broadcast(parent_buckets), in_parent)
        shift -= _BITS_PER_LEVEL
        for boundary in _find_boundary_buckets(candidates, shift).collect():
            tokens_needed = pending.pop(boundary.search)[1] - boundary.before
            if boundary.lowest == boundary.highest:
                thresholds[targets[boundary.search]] = boundary.lowest + (
                    2 * tokens_needed > boundary.tokens
                )
            else:
                pending[boundary.search] = boundary.bucket, tokens_needed
    return thresholds


def _find_boundary_buckets(candidates: DataFrame, shift: int) -> DataFrame:
    """Sum tokens by hash bucket and return, per search, the bucket where the running total first exceeds `need`."""
    buckets = candidates.groupBy(
        "search", "need", shiftright("draw", shift).alias("bucket")
    )
    aggregates = (
        F.sum("size").alias("tokens"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    running_total = F.sum("tokens").over(Window.partitionBy("search").orderBy("bucket"))
    histogram = buckets.agg(*aggregates).withColumn(
        "before", running_total - col("tokens")
    )
    return histogram.filter(
        (col("before") <= col("need")) & (col("need") < col("before") + col("tokens"))
    )


def rotating_weights(sources: list[Source]) -> SourceWeights:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return {source: index % 3 + 1 for index, source in enumerate(sources)}


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the same size as the corpus."""
    configure_session(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixer = DatasetMixer()
    [quotas] = mixer.plan(docs, rotating_weights)
    annotated = mixer.mark(docs, quotas)
    return annotated.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )
