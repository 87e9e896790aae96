"""Jobs that import exported tables into a store and maintain its chunk table."""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct

from signalframe.jobs.settings import (
    record_import,
    record_settings,
    get_stored_settings,
)
from signalframe.joins import join_lookup, estimate_sort_partitions
from signalframe.operators import legacy
from signalframe.operators.labels import label_chunks, restate_chunks
from signalframe.operators.widths import infer_payload_width
from signalframe.operators.windows import find_superseded_chunks
from signalframe.schemas import (
    BY_PATIENT_STATE_TYPE,
    BY_STATE_TYPE,
    SIGNAL_TYPES,
    STATES,
    STORE_TABLES,
)
from signalframe.session import run_in_parallel
from signalframe.sources.filesystem import scratch_table, temporary_tables
from signalframe.sources.pruning import KeyFilter
from signalframe.sources.snapshot import Tables
from signalframe.sources.store import MAX_SCAN_FOLDERS, Store

# Below this many chunks, creating, listing and opening a partition directory costs more than writing and reading its rows.
MIN_FOLDER_CHUNKS = 2000


def choose_partition_columns(chunks: DataFrame) -> tuple[str, ...]:
    """Choose partition columns that let queries filtering on patient, state or type skip unrelated data.

    Partitions by patient, state and type unless that would create many small partitions. In that case it partitions by
    state and type, with each patient clustered in contiguous Parquet pages, so the file count scales with data volume
    rather than patient count. The trade-off is that erasing a patient rewrites every state in which they have chunks.
    """
    partition_sizes = chunks.groupBy(*BY_PATIENT_STATE_TYPE).count()
    n_partitions, mean_chunks = partition_sizes.select(count("*"), avg("count")).first()
    return (
        BY_STATE_TYPE
        if n_partitions > MAX_SCAN_FOLDERS and mean_chunks < MIN_FOLDER_CHUNKS
        else BY_PATIENT_STATE_TYPE
    )


def import_tables(
    store: Store,
    source: Tables,
    table_names: Iterable[str] = tuple(STORE_TABLES),
    n_values: int | None = None,
) -> None:
    """Overwrite the store's tables with unmodified copies from `source`.

    Also records the payload width (values per payload). If `n_values` is not given, the width is inferred from the
    data, and is left unset if the valid payloads differ in width.
    """
    with store.change() as change:
        for name in table_names:
            df = source.read(name)
            change.replace(name, df, width=estimate_sort_partitions(df))
            if name == "data_chunks":
                record_import(change, n_values or infer_payload_width(df))


def repartition_chunk_table(
    store: Store, layout: Sequence[str], source: Tables | None = None
) -> None:
    """Rewrite the chunk table with new partition columns. The old table stays readable until the rewrite commits.

    Chunks with an unknown patient or code in a partition column are moved to `rejected_chunks` unchanged. If `source`
    is given, chunks and patients are read from it instead, which migrates exported tables in one step.
    """
    # Range predicates can be pushed down, so the scan for invalid rows skips row groups that contain none.
    validation_rules = {
        "patient_id": col("uncatalogued").isNull(),
        "seizure_state": col("seizure_state").between(min(STATES), max(STATES)),
        "data_type": col("data_type").between(min(SIGNAL_TYPES), max(SIGNAL_TYPES)),
    }
    if not set(layout) <= set(validation_rules):
        raise ValueError(
            f"chunks can be partitioned by {list(validation_rules)}, not by {layout}"
        )
    chunks = (source or store).read("data_chunks")
    is_valid = reduce(
        operator.and_,
        (col(column).isNotNull() & validation_rules[column] for column in layout),
        lit(True),
    )
    with temporary_tables(store.spark), store.change() as change:
        if "patient_id" in layout:
            # Join on the unknown patient ids, which can still be broadcast when the full catalog is too large.
            patient_ids = (
                (source or store).read("patients").select(col("id").alias("patient_id"))
            )
            unknown_ids = (
                chunks.select("patient_id")
                .distinct()
                .join(patient_ids, "patient_id", "anti")
            )
            flagged_ids = scratch_table(unknown_ids.hint("rebalance")).withColumn(
                "uncatalogued", lit(True)
            )
            chunks = join_lookup(chunks, flagged_ids, "patient_id", "left")
        # State and type yield at most a dozen partitions, so each task can write to all of them without a shuffle.
        change.replace(
            "data_chunks",
            chunks.filter(is_valid),
            partition_by=layout,
            arranged="patient_id" not in layout,
        )
        change.append("rejected_chunks", chunks.filter(~is_valid).hint("rebalance"))
        if source:
            record_import(change, None)


def compact_table(store: Store, name: str) -> None:
    """Rewrite a table to compact the small files left by incremental changes."""
    df = store.read(name)
    with store.change() as change:
        change.replace(name, df if store.layout(name) else df.hint("rebalance"))


def relabel_chunks(store: Store, horizon_sec: int | None = None) -> DataFrame:
    """Recompute chunk states from the stored seizures, rewriting only the partitions that contain stale labels.

    If given, `horizon_sec` is saved in the store's settings. Returns the changes: `id`, `patient_id`, `old_state`, `new_state`.
    """
    settings = get_stored_settings(store)
    if horizon_sec is not None:
        settings = replace(settings, horizon_sec=horizon_sec)
    label_args = store.read("seizures"), settings.horizon_sec, settings.window_sec
    labelled = label_chunks(store.read("data_chunks").drop("data"), *label_args)
    stale_chunks = scratch_table(
        labelled.filter(~col("state").eqNullSafe(col("seizure_state")))
    )
    affected_partitions = store.partitions_of("data_chunks", stale_chunks)
    with store.change() as change:
        relabelled = restate_chunks(
            store.read("data_chunks", affected_partitions), *label_args
        )
        change.overwrite("data_chunks", affected_partitions, relabelled, arranged=True)
        record_settings(change, settings)
    return stale_chunks.select(
        "id",
        "patient_id",
        col("seizure_state").alias("old_state"),
        col("state").alias("new_state"),
    )


def exclude_chunks(chunks: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the chunks that are not in `excluded`. Chunks of unaffected recordings bypass the anti join."""
    affected, unaffected = KeyFilter(excluded.select("sample_id")).sift(chunks)
    return unaffected.unionByName(affected.join(excluded.select("id"), "id", "anti"))


def drop_rerun_chunks(store: Store) -> DataFrame:
    """Deduplicate chunks, keeping the latest copy of each window. Returns the dropped chunks with their `kept_id`."""
    chunks = store.read("data_chunks")
    duplicates = scratch_table(find_superseded_chunks(chunks))
    affected_partitions = store.partitions_of(
        "data_chunks", chunks.join(duplicates, "id", "semi")
    )
    with store.change() as change:
        deduplicated = exclude_chunks(
            store.read("data_chunks", affected_partitions), duplicates
        )
        change.overwrite(
            "data_chunks", affected_partitions, deduplicated, arranged=True
        )
    return duplicates


def backfill_legacy_chunks(store: Store) -> DataFrame:
    """Backfill the missing file, channel and time columns of legacy chunks, inferring them from load order.

    A patient is backfilled only if their legacy chunk count equals the number of chunk slots in their unreferenced
    recordings. The remaining patients are written with both counts to `untraced_patients`, which is returned.
    """
    chunks = store.read("data_chunks")
    with temporary_tables(store.spark), store.change() as change:
        recordings = scratch_table(
            legacy.find_unreferenced_samples(store.read("samples"), chunks)
        )
        counts = scratch_table(legacy.count_chunk_slots(recordings, chunks))
        counts_match = col("n_places") == col("n_old_chunks")
        is_legacy = col("sample_id").isNull()
        positions = scratch_table(
            legacy.infer_chunk_positions(
                recordings, chunks, counts.filter(counts_match)
            )
        )
        affected_partitions = store.partitions_of(
            "data_chunks", chunks.filter(is_legacy).join(positions, "id", "semi")
        )
        affected_chunks = store.read("data_chunks", affected_partitions)
        lineage = positions.select("id", struct(*legacy.LINEAGE_COLUMNS).alias("place"))
        backfill_exprs = {
            name: coalesce(col("place")[name], name) for name in legacy.LINEAGE_COLUMNS
        }
        backfilled = (
            affected_chunks.filter(is_legacy)
            .join(lineage, "id", "left")
            .withColumns(backfill_exprs)
            .drop("place")
        )
        change.overwrite(
            "data_chunks",
            affected_partitions,
            affected_chunks.filter(~is_legacy),
            arranged=True,
        )
        change.append("data_chunks", backfilled)
        change.replace("untraced_patients", counts.filter(~counts_match))
    return store.read("untraced_patients")


def repair_legacy_chunks(tables: Tables, output: str) -> tuple[DataFrame, DataFrame]:
    """Deinterleave the channels in the 64-value payloads written by legacy loaders, without the raw files.

    Repaired and interleaved payloads are indistinguishable, so the input is never modified in place. Returns the new
    tables `output/chunks` and `output/quarantine`; the latter holds all other chunks, unchanged, each with a `reason`.
    """
    chunks = tables.read("data_chunks")
    spark = chunks.sparkSession
    with temporary_tables(spark):
        unrepairable = scratch_table(
            legacy.find_unrepairable_chunks(chunks, tables.read("samples"))
        )
        maybe_unrepairable, repairable = KeyFilter(unrepairable.select("id")).sift(
            chunks
        )
        repaired = legacy.deinterleave_chunks(
            repairable.unionByName(maybe_unrepairable.join(unrepairable, "id", "anti"))
        )
        run_in_parallel(
            spark,
            lambda: repaired.write.parquet(f"{output}/chunks"),
            lambda: maybe_unrepairable.join(
                unrepairable.hint("merge"), "id"
            ).write.parquet(f"{output}/quarantine"),
        )
    return spark.read.parquet(f"{output}/chunks"), spark.read.parquet(
        f"{output}/quarantine"
    )
