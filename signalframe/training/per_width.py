"""Classifiers for mixed-width chunks, as found in stores that also hold data from an earlier loader.

Features computed from 64 values are not comparable to those from 256, so every valid width gets its own classifier,
however rare it is. Payloads of all widths are decoded in a single pass.
"""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from signalframe.joins import join_lookup
from signalframe.operators.labels import has_timeline_position
from signalframe.operators.selection import select_chunks
from signalframe.operators.widths import payload_widths
from signalframe.session import create_local_df, submit
from signalframe.sources.filesystem import HadoopFolder, scratch_table, temporary_tables
from signalframe.training.classifier import (
    EPOCHS,
    evaluate,
    fit_and_save,
    aggregate_window_risks,
)
from signalframe.training.features import Task, with_features_by_width
from signalframe.training.model import (
    LinearModel,
    positive_probability,
    predicted_label,
)

WIDTHS_REPORT_FILE = "widths.json"
_MAX_CONCURRENT_FITS = 4


def load_width_classifiers(spark: SparkSession, folder: str) -> dict[int, LinearModel]:
    """Load the classifiers saved by `train_width_classifiers`, keyed by `n_values`."""
    widths = HadoopFolder(spark, folder).read_json(WIDTHS_REPORT_FILE)["loss_per_pass"]
    return {
        int(n_values): LinearModel.load(spark, f"{folder}/width-{n_values}")
        for n_values in widths
    }


def _with_probability(
    featurized: DataFrame, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Score each row with the model for its `n_values`, adding `probability` and the model's `intercept`."""
    schema = "n_values int, intercept double, coefficients array<double>"
    weights = create_local_df(
        featurized.sparkSession, [*map(asdict, models.values())], schema
    )
    scored = join_lookup(featurized, weights, "n_values").withColumn(
        "probability", positive_probability()
    )
    return scored.drop("features", "coefficients")


def train_width_classifiers(
    chunks: DataFrame, output: str, task: Task = Task(), epochs: int = EPOCHS
) -> DataFrame:
    """Fit and save a classifier for every valid width in the selected chunks, ignoring the width set on `task`.

    Only payloads that `payload_widths` flags as corrupt or that contain non-finite values are excluded. If a width has
    a single class, its model always predicts that class. Writes each width's loss, accuracy and ROC AUC to
    `output/metrics`, and the loss histories and excluded chunk counts to `output/widths.json`.

    Returns `output/predictions`: `id`, `n_values`, `label`, and the saved model's `probability` and `predicted`.
    """
    spark = chunks.sparkSession
    # Safe to collect: one row per distinct payload length.
    width_stats = payload_widths(select_chunks(chunks, task.selection)).collect()
    valid_width_counts = {
        row.n_values: row.n_chunks for row in width_stats if row.verdict == "sound"
    }
    with temporary_tables(spark):
        examples = scratch_table(
            with_features_by_width(task.labelled(chunks, "id"), valid_width_counts),
            ("n_values",),
        )

        def fit_width(n_values: int) -> list[float]:
            width_examples = examples.filter(col("n_values") == n_values)
            return fit_and_save(
                width_examples,
                f"{output}/width-{n_values}",
                replace(task, n_values=n_values),
                epochs,
            )

        with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
            futures = {
                n_values: submit(pool, spark, fit_width, n_values)
                for n_values in sorted(valid_width_counts)
            }
        n_examples = examples.count()
        report = {
            "n_examples": n_examples,
            "n_damaged": sum(
                row.n_chunks for row in width_stats if row.verdict != "sound"
            ),
            "n_not_finite": sum(valid_width_counts.values()) - n_examples,
            "loss_per_pass": {
                n_values: future.result() for n_values, future in futures.items()
            },
        }
        HadoopFolder(spark, output).write_json(WIDTHS_REPORT_FILE, report)
        scored = _with_probability(examples, load_width_classifiers(spark, output))
        predicted = scored.select(
            "id",
            "n_values",
            "label",
            "probability",
            predicted_label().alias("predicted"),
        )
        predicted.write.parquet(f"{output}/predictions")
    predictions = spark.read.parquet(f"{output}/predictions")
    evaluate(predictions, "n_values").write.parquet(f"{output}/metrics")
    return predictions


def score_windows_by_width(
    chunks: DataFrame, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Score each chunk with the model for its width, then apply `aggregate_window_risks`.

    Widths without a model are skipped. Chunks scored by a single-class model are counted but do not affect the risk.
    """
    timestamped = chunks.filter(has_timeline_position()).select(
        "id", "patient_id", "chunk_start_ts", "seizure_state", "data"
    )
    scored = _with_probability(with_features_by_width(timestamped, models), models)
    is_trained = F.abs("intercept") < float("inf")
    return aggregate_window_risks(
        scored.withColumn("probability", when(is_trained, col("probability")))
    )
