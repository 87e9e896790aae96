"""Catalog lookups across datasets, patients, recordings and channels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, posexplode_outer, when

from signalframe.functions.parsing import parse_electrodes, signal_type
from signalframe.joins import join_lookup


def patient_datasets(
    patients: DataFrame, datasets: DataFrame, how: str = "left"
) -> DataFrame:
    """Return `patient_id`, `dataset_id` and the `dataset` name. An inner join drops patients without a dataset."""
    dataset_names = datasets.select(
        col("id").alias("dataset_id"), col("name").alias("dataset")
    )
    patient_keys = patients.select(col("id").alias("patient_id"), "dataset_id")
    return join_lookup(patient_keys, dataset_names, "dataset_id", how, "patient_id")


def attach_dataset(
    df: DataFrame, patients: DataFrame, datasets: DataFrame, row_key: str = "id"
) -> DataFrame:
    """Add the `dataset` name for each row's `patient_id`, or null if the patient or dataset is not found."""
    patient_keys = patients.select(col("id").alias("patient_id"), "dataset_id")
    dataset_names = datasets.select(
        col("id").alias("dataset_id"), col("name").alias("dataset")
    )
    with_dataset_id = join_lookup(df, patient_keys, "patient_id", "left", row_key)
    return join_lookup(
        with_dataset_id, dataset_names, "dataset_id", "left", row_key
    ).drop("dataset_id")


def attach_electrodes(chunks: DataFrame, samples: DataFrame) -> DataFrame:
    """Add each chunk's `rec_id`, `data_file` and `electrode`, with nulls where the recording or channel is missing."""
    parsed_samples = samples.withColumn("names", parse_electrodes("elec_names"))
    recordings = parsed_samples.select(
        col("id").alias("sample_id"), "rec_id", "data_file", "names"
    )
    return join_lookup(chunks, recordings, "sample_id", "left").select(
        *chunks.columns,
        "rec_id",
        "data_file",
        get("names", "channel_index").alias("electrode")
    )


def classify_channels(
    samples: DataFrame, patients: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Return one row per named channel of each recording, with its `electrode` and `data_type`."""
    recordings = samples.select(
        col("id").alias("sample_id"),
        col("pat_id").alias("patient_id"),
        "elec_names",
        "num_channels",
    )
    channels = attach_dataset(recordings, patients, datasets, "sample_id").select(
        "*",
        posexplode_outer(parse_electrodes("elec_names")).alias(
            "channel_index", "electrode"
        ),
    )
    return channels.filter(col("channel_index") < col("num_channels")).select(
        "sample_id",
        "channel_index",
        "electrode",
        "dataset",
        signal_type("electrode", "dataset").alias("data_type"),
    )


def compare_with_catalog(
    folders: DataFrame, patients: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Add an `action` to each discovered folder, and the `dataset_id` if its patient is already in the catalog.

    For a loadable folder, the action is `new`, `known`, or `conflict` if its dataset does not match the patient's
    dataset in the catalog. For any other folder, the action is its `status`.
    """
    existing_patients = patient_datasets(patients, datasets).select(
        "patient_id",
        "dataset_id",
        col("dataset").alias("stored_dataset"),
        lit(True).alias("stored"),
    )
    action = (
        when(col("status") != "ok", col("status"))
        .when(col("stored").isNull(), "new")
        .when(col("stored_dataset") == col("dataset"), "known")
        .otherwise("conflict")
        .alias("action")
    )
    joined = folders.join(existing_patients, "patient_id", "left")
    return joined.select("patient_id", "folder", "dataset", action, "dataset_id")
