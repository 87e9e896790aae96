"""Stratified sharding that preserves the corpus's source mixture in every shard, using proportional interleaving.

Rows are ranked within each source by a seeded hash. Rank `r` of `n` gets the fractional rank `(r + phase) / n`, so
sorting all rows by fractional rank interleaves the sources evenly, and any contiguous range has the same mixture as
the whole corpus. That ordering is then split into equal-sized shards.

The shard and slot of a rank depend only on the per-source row counts. Assignments are therefore computed from
counts, and the rows are shuffled only once to be matched with them. No source has to fit in a single task.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from signalframe.functions import div
from signalframe.functions.arrays import array_literal
from signalframe.llm.columns import named, pack_columns, text_or_empty, unpack_columns
from signalframe.session import new_scratch_dir, task_slots, configure_session
from signalframe.sources.filesystem import scratch_table, temporary_tables

N_SHARDS = 24
ROW_OVERHEAD_BYTES = 8


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    source: str = "source",
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's zero-based `shard` and its `slot` within that shard (consecutive from 0).

    Shard sizes differ by at most one row, so some shards are empty if there are fewer rows than shards. A null
    source is treated as a separate source. The result depends on the seed and the rows, but not on their
    partitioning. Rows with the same `key`, including null, get consecutive ranks in one task; add key columns to
    avoid skew if IDs are heavily duplicated. Null or long texts need no special handling. Existing columns with an
    output column's name are overwritten, and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_bands = task_slots(docs.sparkSession)
    hashed_df = pack_columns(
        docs, source=named(source), draw=xxhash64(lit(seed), *map(named, key))
    )
    hashed_df = hashed_df.withColumn(
        "band", _band_index(_hash_to_unit_interval(col("draw")), n_bands)
    )
    assignments_df = _assign_shard_slots(
        _build_fractional_ranks(hashed_df, n_bands, seed), n_bands, n_shards
    )

    # Union the rows and assignments instead of joining them, so that one shuffle by band serves both windows.
    combined_df = hashed_df.unionByName(
        assignments_df, allowMissingColumns=True
    ).repartitionById(n_bands, "band")
    rank_window = Window.partitionBy("band", "source", isnull("place")).orderBy(
        "place", "draw", _content_hash()
    )
    ranked_df = combined_df.withColumn("turn", row_number().over(rank_window))
    matched_df = ranked_df.withColumn(
        "found", F.max("place").over(Window.partitionBy("band", "source", "turn"))
    )
    return unpack_columns(
        matched_df.filter(col("place").isNull()),
        shard=col("found.shard"),
        slot=col("found.slot"),
    )


def write_shards(
    docs: DataFrame,
    location: str,
    n_shards: int,
    seed: int = 0,
    source: str = "source",
    key: Sequence[str] = ("doc_id",),
    single_files: bool = False,
) -> DataFrame:
    """Write the result of `assign_shards` to new `LOCATION/shard=N` partitions and return the written table.

    Each file is sorted by slot. By default, multiple tasks write to a large shard. `single_files` adds a second
    shuffle to write one file per shard, which is useful when there are many small shards.
    """
    with temporary_tables(docs.sparkSession):
        assigned_df = assign_shards(docs, n_shards, seed, source, key)
        output_df = (
            assigned_df.repartitionById(n_shards, "shard")
            if single_files
            else assigned_df
        )
        output_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(location)
    return (
        docs.sparkSession.read.schema(assigned_df.schema)
        .parquet(location)
        .select(*map(named, assigned_df.columns))
    )


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to [0, 1), preserving order."""
    return shiftright(hash_col, 12) / float(1 << 52) + 0.5


def _band_index(unit: Column, n_bands: int) -> Column:
    return least(floor(unit * n_bands), lit(n_bands - 1)).cast("int")


def _content_hash() -> Column:
    """Hash the row to break ties between equal keys. It is cast to a string because maps cannot be hashed."""
    return xxhash64(col("row").cast("string"))


def _build_fractional_ranks(hashed_df: DataFrame, n_bands: int, seed: int) -> DataFrame:
    """Expand row counts into one placeholder per input row, with its `source`, hash `band` and rank `fraction`."""
    source_window = Window.partitionBy("source")
    counts_df = hashed_df.groupBy("source", "band").count()
    totals = {
        "end": F.sum("count").over(source_window.orderBy("band")),
        "n": F.sum("count").over(source_window),
    }
    rank_ranges_df = scratch_table(counts_df.withColumns(totals)).repartitionById(
        n_bands, "band"
    )
    ranks_df = rank_ranges_df.withColumn(
        "rank", explode(sequence(col("end") - col("count"), col("end") - 1))
    )
    # A per-source phase offset prevents many small sources from clustering at the same fractional ranks.
    phase = _hash_to_unit_interval(xxhash64(lit(seed), lit("phase"), "source"))
    return ranks_df.select(
        "source", "band", ((col("rank") + phase) / col("n")).alias("fraction")
    )


def _assign_shard_slots(ranks_df: DataFrame, n_bands: int, n_shards: int) -> DataFrame:
    """Number rows globally by `fraction`, using range buckets and cumulative offsets, then split them into shards."""
    ranks_df = ranks_df.withColumn("stretch", _band_index(col("fraction"), n_bands))
    bucket_sizes = dict(ranks_df.groupBy("stretch").count().collect())
    offsets = list(
        accumulate(
            (bucket_sizes.get(bucket, 0) for bucket in range(n_bands)), initial=0
        )
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("stretch").orderBy("fraction", "source")
    )
    numbered_df = ranks_df.withColumn(
        "position",
        get(array_literal(offsets, "bigint"), "stretch") + rank_in_bucket - 1,
    )

    base_size, n_larger = divmod(offsets[-1], n_shards)
    # The first `n_larger` shards each get one extra row.
    position = col("position")
    in_larger_shard = position < n_larger * (base_size + 1)
    shard = when(in_larger_shard, div(position, base_size + 1)).otherwise(
        div(position - n_larger, max(base_size, 1))
    )
    slot = position - shard * base_size - least(shard, lit(n_larger))
    assignment = struct(shard.cast("int").alias("shard"), slot.alias("slot"))
    return numbered_df.select("source", "band", assignment.alias("place"))


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards balanced by row count, then read them back and return per-document metadata."""
    configure_session(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    shards_df = write_shards(docs, new_scratch_dir(spark, "shards"), N_SHARDS)
    return shards_df.select(
        "doc_id",
        (octet_length(text_or_empty("text")).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )
