"""Exports for model training and other consumers. Each job writes to a new directory and returns the written data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from signalframe.functions.payloads import decode_payload, payload_status
from signalframe.operators.batching import (
    PAGE_SIZE,
    PATIENT_BATCH_SIZE,
    TOKEN_BATCH_SIZE,
    shuffled_patient_batches,
    token_batches,
)
from signalframe.operators.examples import IDENTITY, Transform, transform_examples
from signalframe.operators.selection import Patients, Selection, select_chunks
from signalframe.session import run_in_parallel


def export_patient_batches(
    chunks: DataFrame,
    output: str,
    patients: Patients | None = None,
    selection: Selection = Selection(),
    page_size: int = PAGE_SIZE,
    batch_size: int = PATIENT_BATCH_SIZE,
    seed: int | None = 0,
    transform: Transform = IDENTITY,
) -> DataFrame:
    """Write each patient's decoded examples in shuffled pages and mini-batches.

    Reading the files under `output/examples/patient_id=N` in filename order yields that patient's examples in
    batch order. Selected chunks that cannot be decoded are written to `output/quarantine`.
    """
    spark = chunks.sparkSession
    selected = select_chunks(chunks, selection, patients).filter(
        col("patient_id").isNotNull()
    )
    with_status = selected.withColumn("status", payload_status("data"))
    valid_chunks = with_status.filter(col("status") == "ok").select(
        "id", "patient_id", "seizure_state", "data_type", "data"
    )
    invalid_chunks = with_status.filter(col("status") != "ok").hint("rebalance")

    def write_examples() -> DataFrame:
        batched = shuffled_patient_batches(valid_chunks, page_size, batch_size, seed)
        examples = transform_examples(batched, transform).sortWithinPartitions(
            "patient_id", "ordinal"
        )
        examples.write.partitionBy("patient_id").parquet(f"{output}/examples")
        return (
            spark.read.schema(examples.schema)
            .parquet(f"{output}/examples")
            .select(*examples.columns)
        )

    return run_in_parallel(
        spark,
        write_examples,
        lambda: invalid_chunks.write.parquet(f"{output}/quarantine"),
    )[0]


def export_token_batches(
    chunks: DataFrame,
    output: str,
    selection: Selection = Selection(),
    batch_size: int = TOKEN_BATCH_SIZE,
) -> DataFrame:
    """Write all patients' examples as byte tokens with labels. Filename order matches batch order."""
    batches = token_batches(
        select_chunks(chunks, selection).filter(col("data").isNotNull()), batch_size
    )
    batches.write.parquet(output)
    return chunks.sparkSession.read.schema(batches.schema).parquet(output)


def export_transformed(
    chunks: DataFrame,
    output: str,
    transform: Transform,
    selection: Selection = Selection(),
) -> DataFrame:
    """Apply `transform` to every selected chunk whose values are finite and write the result."""
    examples = select_chunks(chunks, selection).select(
        "id", "seizure_state", "data_type", "data"
    )
    transform_examples(examples, transform, finite_only=True).write.parquet(output)
    return chunks.sparkSession.read.parquet(output)


def export_decoded(chunks: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write valid chunks with their payloads decoded into a `values` array, and quarantine the rest with a `status`.

    Returns the tables written to `output/chunks` and `output/quarantine`.
    """
    spark = chunks.sparkSession
    is_valid = col("status") == "ok"
    with_status = chunks.withColumn("status", payload_status("data"))
    decoded = (
        with_status.filter(is_valid)
        .withColumn("values", decode_payload("data"))
        .drop("data", "status")
    )
    run_in_parallel(
        spark,
        lambda: decoded.write.parquet(f"{output}/chunks"),
        lambda: with_status.filter(~is_valid)
        .hint("rebalance")
        .write.parquet(f"{output}/quarantine"),
    )
    return spark.read.parquet(f"{output}/chunks"), spark.read.parquet(
        f"{output}/quarantine"
    )
