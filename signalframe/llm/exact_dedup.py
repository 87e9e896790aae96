"""Exact deduplication by sorting the content.

The normalised texts are range-partitioned on sampled bounds. Spark's external sort then makes equal texts adjacent
within each partition, and each text is compared in full with the previous one. Hashes are only used to assign rows
to partitions, never to test texts for equality.

A range bound can fall inside a large group of duplicates, which spreads that group over many tasks. The resulting
runs are merged using their first rows, of which there are at most a few per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    get,
    inline,
    lag,
    length,
    lit,
    lpad,
    row_number,
    rpad,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from signalframe.functions.arrays import array_literal, bind_once, find_range_index
from signalframe.llm.columns import (
    named,
    pack_columns,
    text_or_empty,
    unpack_columns,
    remove_whitespace,
)
from signalframe.session import task_slots, configure_session
from signalframe.sources.filesystem import scratch_table

_PREFIX_BYTES = 16
_SAMPLES_PER_RANGE = 40


def mark_copies(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    prefer_longest: bool = False,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Annotate every row with `keep_id`, `group_size`, `kept` and the `text_sha256` of its normalised text.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank texts form
    one group. Each group keeps the row with the smallest id, nulls last. With `prefer_longest`, the longest original
    text (in code points) is kept and the id breaks ties. Exactly one row is kept even if rows are identical.

    `carry` lists the input columns to return (default: all); any that share a name with an output column are
    overwritten. Texts of any length are compared in full and shuffled once. Empty input gives an empty result.
    """
    carry = docs.columns if carry is None else list(carry)
    docs = docs.select(*map(named, dict.fromkeys([*carry, id_column, text])))
    range_key = concat(
        _content_key(_normalize_text(text_or_empty(text))), _hex_hash(named(id_column))
    )
    bounds = _sample_range_bounds(docs, range_key)
    partitioned = pack_columns(
        docs, range=find_range_index(range_key, bounds, "string")
    ).repartitionById(len(bounds) + 1, "range")

    row = col("row")
    original_text = coalesce(row[text], lit(""))
    preference = struct(
        (-length(original_text) if prefer_longest else lit(0)).alias("shortness"),
        row[id_column].isNull().alias("lacks_id"),
        row[id_column].alias("id"),
    )
    payload = struct(*(row[name].alias(name) for name in carry))
    rows = partitioned.select(
        "range",
        payload.alias("row"),
        _normalize_text(original_text).alias("content"),
        preference.alias("preference"),
    )
    groups = _merge_boundary_runs(
        scratch_table(_find_duplicate_runs(rows, array_literal(bounds, "string")))
    )
    return unpack_columns(
        groups,
        keep_id=col("best.id"),
        group_size=col("size"),
        kept=col("leads"),
        text_sha256=col("sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    prefer_longest: bool = False,
) -> DataFrame:
    """Return the rows that `mark_copies` flags as `kept`, with only the input columns."""
    aliases = {name: f"c{position}" for position, name in enumerate(docs.columns)}
    marked = mark_copies(
        docs.toDF(*aliases.values()), aliases[text], aliases[id_column], prefer_longest
    )
    return marked.filter(col("kept")).select(*aliases.values()).toDF(*docs.columns)


def _normalize_text(text: Column) -> Column:
    return remove_whitespace(text).cast("binary")


def _hex_hash(value: Column) -> Column:
    return lpad(F.hex(xxhash64(value)), 16, "0")


def _content_key(content: Column) -> Column:
    """Build a key short enough for a range bound: a content prefix, plus a hash to separate texts that share it."""

    def build_key(content: Column) -> Column:
        prefix = rpad(
            F.hex(substring(content, 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"
        )
        return concat(prefix, _hex_hash(content))

    return bind_once(content, build_key)


def _sample_range_bounds(docs: DataFrame, range_key: Column) -> list[str]:
    """Return evenly spaced quantiles of `range_key`. The sample size scales with the task count, not the row count."""
    n_ranges = task_slots(docs.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(docs.count(), 1))
    sample = sorted(
        row[0] for row in docs.sample(fraction, seed=0).select(range_key).collect()
    )
    return (
        sorted({sample[len(sample) * i // n_ranges] for i in range(1, n_ranges)})
        if sample
        else []
    )


def _find_duplicate_runs(rows: DataFrame, range_bounds: Column) -> DataFrame:
    """Sort each range partition and label runs of equal content with their `run` number, `size` and `best` row.

    The content is retained, as `cut_content`, only on the first row (`leads`) of a run that may span a range bound.
    """
    content = col("content")
    range_window = Window.partitionBy("range")
    content_window = range_window.orderBy("content", "preference")
    is_run_start = ~lag(content).over(content_window).eqNullSafe(content)
    flagged = rows.withColumns(
        {"leads": is_run_start, "position": row_number().over(content_window)}
    )

    bounds = array(get(range_bounds, col("range") - 1), get(range_bounds, col("range")))
    on_boundary = bind_once(
        _content_key(content),
        lambda key: exists(bounds, lambda bound: bound.startswith(key)),
    )
    content_cols = {
        "sha256": sha2(content, 256),
        "cut_content": when(col("leads") & on_boundary, content),
    }
    projected = flagged.withColumns(content_cols).drop("content")

    numbered = projected.withColumn(
        "run", count_if("leads").over(range_window.orderBy("position"))
    )
    run_window = Window.partitionBy("range", "run")
    return numbered.withColumns(
        {
            "size": count("*").over(run_window),
            "best": F.min("preference").over(run_window),
        }
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge `size` and `best` across runs of a group that spans partitions. A partition has at most two such runs."""
    groups = runs.filter(col("cut_content").isNotNull()).groupBy("cut_content")
    boundary_runs = groups.agg(
        F.sum("size").alias("whole_size"),
        F.min("best").alias("whole_best"),
        collect_list(struct("range", "run")).alias("pieces"),
    ).select("whole_size", "whole_best", inline("pieces"))
    best = coalesce("whole_best", "best")
    merged = {
        "leads": col("leads") & (col("best") == best),
        "size": coalesce("whole_size", "size"),
        "best": best,
    }
    return runs.join(broadcast(boundary_runs), ["range", "run"], "left").withColumns(
        merged
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the one with the longest original text as `kept`."""
    configure_session(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mark_copies(docs, prefer_longest=True, carry=["doc_id"])


# DuckDB reference query for `exact_copies`.
EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW ranked AS (PARTITION BY content ORDER BY n_points DESC, doc_id)
"""
