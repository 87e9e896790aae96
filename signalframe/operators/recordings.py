"""Validate recordings using the catalog and file sizes, before any signal is decoded."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    row_number,
    size,
    split,
    struct,
    try_mod,
    try_multiply,
    when,
)

from signalframe.functions.lowpass import PAD_FRAMES
from signalframe.joins import join_lookup
from signalframe.operators.catalog import attach_dataset
from signalframe.schemas import HORIZON_SEC
from signalframe.sources.delivery import with_file_size
from signalframe.sources.filesystem import scratch_table
from signalframe.sources.pruning import sift
from signalframe.sources.snapshot import Tables

READING_BYTES = 2


@dataclass(frozen=True)
class SignalSettings:
    """Settings for converting recordings into chunks.

    `allow_rate_drift` accepts sample rates that are not a multiple of `rate_hz`: the decimation factor is rounded
    down, so windows span less time than their timestamps indicate. `max_faults` is the number of invalid files
    allowed per patient before that patient's later files are skipped.
    """

    rate_hz: int = 256
    window_sec: int = 1
    horizon_sec: int = HORIZON_SEC
    signed: bool = False
    allow_rate_drift: bool = False
    max_faults: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.rate_hz, self.window_sec) < 1
            or min(self.horizon_sec, self.max_faults) < 0
        ):
            raise ValueError(
                f"rate and window must be positive, horizon and faults not negative: {self}"
            )

    @property
    def window_frames(self) -> int:
        return self.rate_hz * self.window_sec


def decoding_error_reason() -> Column:
    """Return the reason a file of `n_bytes` cannot be decoded into complete 16-bit frames, or null."""
    n_bytes = col("n_bytes")
    n_channels = col("num_channels")
    return (
        when(n_bytes.isNull(), "missing")
        .when(col("sample_bytes") != READING_BYTES, "width")
        .when(
            (n_channels < 1)
            | (try_mod(n_bytes, n_channels.cast("long") * READING_BYTES) != 0),
            "frames",
        )
    )


def filtering_error_reason(settings: SignalSettings) -> Column:
    """Return the first reason a recording cannot be decoded and downsampled, or null."""
    rate = col("sample_freq")
    has_invalid_drift = (
        lit(False) if settings.allow_rate_drift else rate % settings.rate_hz != 0
    )
    return (
        decoding_error_reason()
        .when((rate < settings.rate_hz) | has_invalid_drift, "rate")
        .when(
            col("n_bytes")
            <= col("num_channels").cast("long") * (PAD_FRAMES * READING_BYTES),
            "short",
        )
    )


def loading_error_reason(settings: SignalSettings) -> Column:
    """Return the first reason a recording cannot be loaded as chunks of a known signal type, or null."""
    return (
        filtering_error_reason(settings)
        .when(size(split("elec_names", ",")) < col("num_channels"), "names")
        .when(col("dataset").isNull() | ~col("dataset").isin("inv", "surf"), "dataset")
    )


def samples_to_recordings(samples: DataFrame) -> DataFrame:
    """Rename the key columns of `samples` to match the chunk schema."""
    return samples.withColumnsRenamed({"id": "sample_id", "pat_id": "patient_id"})


def get_file_sizes(signal_files: DataFrame) -> DataFrame:
    """Return `data_file`, `n_bytes` and an `arrived` flag for each delivered file."""
    return with_file_size(signal_files).select(
        col("path").alias("data_file"), "n_bytes", lit(True).alias("arrived")
    )


def validate_recordings(
    catalog: Tables,
    signal_files: DataFrame,
    settings: SignalSettings,
    only_arrived: bool = False,
) -> DataFrame:
    """Return recordings with their `dataset`, file size and `fault`, optionally only those with a delivered file."""
    how = "inner" if only_arrived else "left"
    with_sizes = join_lookup(
        catalog.read("samples"), get_file_sizes(signal_files), "data_file", how
    )
    recordings = attach_dataset(
        samples_to_recordings(with_sizes),
        catalog.read("patients"),
        catalog.read("datasets"),
        "sample_id",
    )
    return recordings.withColumn("fault", loading_error_reason(settings))


def apply_error_budget(checked: DataFrame, max_faults: int) -> DataFrame:
    """Filter to patients with at least one delivered file and assign each of their recordings a `status`.

    In time order, recordings that follow more than `max_faults` invalid ones are `skipped`; the rest are `failed` or
    `ok`. Only the error that exceeds the budget matters, and each task shuffles at most `max_faults + 1` errors
    per patient, so a patient's recordings are never collected into one partition. `checked` is read several
    times, so materialize it first.
    """
    delivered_patients = scratch_table(
        checked.filter(col("arrived")).select("patient_id").distinct()
    )
    # A delivery may cover only a few of the catalog's patients, so filter out the rest before any shuffle.
    checked, _ = sift(checked, delivered_patients)
    error_rank = row_number().over(
        Window.partitionBy("patient_id").orderBy("start_ts", "sample_id")
    )
    cutoffs = (
        checked.filter(col("fault").isNotNull())
        .select(
            "patient_id",
            struct("start_ts", "sample_id").alias("last_tried"),
            error_rank.alias("nth"),
        )
        .filter(col("nth") == max_faults + 1)
    )
    status = (
        when(struct("start_ts", "sample_id") > col("last_tried"), "skipped")
        .when(col("fault").isNotNull(), "failed")
        .otherwise("ok")
        .alias("status")
    )
    patient_cutoffs = delivered_patients.join(cutoffs, "patient_id", "left")
    return join_lookup(
        checked, patient_cutoffs, "patient_id", spread_by="sample_id"
    ).select(*checked.columns, status)


def without_budget(checked: DataFrame) -> DataFrame:
    """Set each recording's `status` to `failed` or `ok` from its own `fault`, without an error budget."""
    return checked.select(
        "*", when(col("fault").isNull(), "ok").otherwise("failed").alias("status")
    )


def find_undecodable_recordings(
    samples: DataFrame, signal_files: DataFrame
) -> DataFrame:
    """Return recordings whose delivered file does not hold complete 16-bit frames, with the reason in `fault`."""
    delivered = samples_to_recordings(
        join_lookup(samples, get_file_sizes(signal_files), "data_file")
    )
    validated = delivered.select(
        "sample_id", "data_file", "n_bytes", decoding_error_reason().alias("fault")
    )
    return validated.filter(col("fault").isNotNull())


def audit_signal_files(signal_files: DataFrame, samples: DataFrame) -> DataFrame:
    """Compare each file's actual size with the size expected from its first catalog row."""
    expected_bytes = try_multiply(
        col("num_samples").cast("long") * col("num_channels"), "sample_bytes"
    )
    expected_sizes = samples.groupBy(col("data_file").alias("path")).agg(
        F.min("id").alias("sample_id"),
        min_by(expected_bytes, "id").alias("expected_bytes"),
    )
    status = (
        when(col("sample_id").isNull(), "uncatalogued")
        .when(col("n_bytes") < col("expected_bytes"), "shorter")
        .when(col("n_bytes") > col("expected_bytes"), "longer")
        .when(col("n_bytes") == col("expected_bytes"), "match")
        .otherwise("unreadable")
        .alias("status")
    )
    joined = with_file_size(signal_files).join(expected_sizes, "path", "left")
    return joined.select(
        "path",
        "sample_id",
        col("n_bytes").alias("actual_bytes"),
        "expected_bytes",
        status,
    )
