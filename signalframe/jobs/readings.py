"""Job that loads a long-format dataset (one row per reading) directly into the chunk table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, when

from signalframe.functions import div
from signalframe.jobs.maintenance import import_tables
from signalframe.jobs.settings import resolve_load_settings
from signalframe.jobs.waves import MIN_WAVES, SignalLoad, StoredRecordings
from signalframe.operators.catalog import attach_dataset
from signalframe.operators.ordering import Ordered
from signalframe.operators.readings import pack_readings, with_readings
from signalframe.operators.recordings import (
    SignalSettings,
    samples_to_recordings,
    loading_error_reason,
    without_budget,
)
from signalframe.schemas import CATALOG_TABLES
from signalframe.session import materialize
from signalframe.sources.filesystem import scratch_table, temporary_tables
from signalframe.sources.pruning import KeyFilter
from signalframe.sources.snapshot import Tables
from signalframe.sources.store import Store


def _ensure_catalog(store: Store, catalog: Tables) -> None:
    """Import `catalog` if the store has none. Otherwise require that the store contains it, to avoid id conflicts."""
    if not any(map(store.has_files, CATALOG_TABLES)):
        import_tables(store, catalog, CATALOG_TABLES)
        return
    for name, columns in CATALOG_TABLES.items():
        if not catalog.read(name).select(*columns).subtract(store.read(name)).isEmpty():
            raise ValueError(
                f"the store at {store.location} has a catalog of its own, which lacks some given {name}"
            )


def _sample_id() -> Column:
    return col("sample_id").cast("long")


def _build_pass_filters(reading_counts: DataFrame, n_passes: int) -> list[Column]:
    """Return between 1 and `n_passes` range filters on `sample_id`, each covering a similar number of readings."""
    totals = Ordered.of(reading_counts, [], ["sample_id"]).running(
        sum_before={"before": "count"}, sum_all={"total": "count"}
    )
    buckets = totals.rows.groupBy(div(col("before") * n_passes, "total").alias("share"))
    ranges = sorted(
        buckets.agg(
            F.min("sample_id"), F.max("sample_id"), bool_or(isnull("sample_id"))
        ).collect()
    )
    filters = [
        _sample_id().between(low, high) | (_sample_id().isNull() & has_nulls)
        for _, low, high, has_nulls in ranges
    ]
    return filters or [lit(False)]


def _to_checked_recordings(
    store: Store, samples: DataFrame, settings: SignalSettings
) -> DataFrame:
    """Convert samples to recordings with a `fault` column. Samples with no `flaw` and no `n_bytes` are already loaded."""
    recordings = attach_dataset(
        samples_to_recordings(samples),
        store.read("patients"),
        store.read("datasets"),
        "sample_id",
    )
    fault = coalesce(
        "flaw", when(col("n_bytes").isNotNull(), loading_error_reason(settings))
    )
    return scratch_table(recordings.withColumn("fault", fault))


def load_readings(
    readings: DataFrame,
    catalog: Tables | None,
    location: str,
    settings: SignalSettings | None = None,
    wave_bytes: int | None = None,
    n_passes: int = MIN_WAVES,
) -> DataFrame:
    """Load unordered rows of `sample_id`, `frame_index`, `channel_index` and `reading` as labelled chunks.

    Each recording produces the same chunks as its binary file would. If `catalog` is given, the store is created if
    needed and receives its four tables; otherwise the store's existing catalog is used.

    A recording that fails validation, or has a null, out-of-range, duplicate or missing reading, is skipped entirely.
    There is no error budget. Recordings are committed in waves, as in `load_signals`. Those that already have chunks are
    kept and their readings are never shuffled, so an interrupted load can be resumed by rerunning it.

    Sorting the readings dominates the cost, so it is split into `n_passes`, each covering a range of `sample_id` and
    committed before the next begins. An interruption loses at most one pass, and scratch space holds only one at a time.
    The range filter is pushed down to the scan, so extra passes are cheap if the input is sorted or partitioned by recording.

    Returns this load's rows of `load_report`, with each recording's `fault` and `action` (`loaded`, `kept` or `failed`).
    """
    if n_passes < 1:
        raise ValueError(f"a load needs at least one pass, not {n_passes}")
    spark = readings.sparkSession
    store = Store.create(spark, location) if catalog else Store.open(spark, location)
    settings = resolve_load_settings(store, settings)
    if catalog:
        _ensure_catalog(store, catalog)
    with temporary_tables(spark):
        stored_recordings = StoredRecordings(store)
        samples = store.read("samples")
        reading_counts = scratch_table(
            readings.groupBy(_sample_id().alias("sample_id")).count()
        )
        loaded_ids = scratch_table(
            reading_counts.select("sample_id").join(
                stored_recordings.ids, "sample_id", "semi"
            )
        )
        loaded_samples = samples.join(loaded_ids.toDF("id"), "id", "semi")
        skip_filter = KeyFilter(loaded_ids)
        reports = []
        for pass_filter in _build_pass_filters(
            reading_counts.join(loaded_ids, "sample_id", "anti"), n_passes
        ):
            with temporary_tables(spark):
                pieces = pack_readings(
                    readings.filter(pass_filter), settings.signed, skip_filter
                )
                pass_samples = with_readings(samples, pieces)
                if not reports:
                    pass_samples = pass_samples.unionByName(
                        loaded_samples, allowMissingColumns=True
                    )
                recordings = _to_checked_recordings(store, pass_samples, settings)
                load = SignalLoad(
                    store,
                    recordings,
                    without_budget,
                    pieces,
                    store.read("seizures"),
                    settings,
                    stored_recordings,
                )
                load.run(wave_bytes, min_waves=1)
                reports.append(materialize(load.report))
    return reduce(DataFrame.union, reports)
