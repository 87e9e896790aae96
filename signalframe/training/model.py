"""Persistence and scoring for fitted linear classifiers."""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, greatest, lit, ln, when

from signalframe.sources.filesystem import HadoopFolder
from signalframe.training.features import N_FEATURES, map_usable, waveform_features


def feature_dot_product() -> Column:
    """Return the dot product of the `features` and `coefficients` columns."""
    features = col("features")
    coefficients = col("coefficients")
    return sum(features[i] * coefficients[i] for i in range(N_FEATURES))


def positive_probability() -> Column:
    """Return the positive-class probability, using each row's `intercept` and `coefficients`."""
    return 1 / (1 + exp(-col("intercept") - feature_dot_product()))


def log_loss() -> Column:
    """Return the log loss of `probability` against `label`, clipped to stay finite for confident mispredictions."""
    true_class_probability = when(col("label") == 1, col("probability")).otherwise(
        1 - col("probability")
    )
    return -ln(greatest(true_class_probability, lit(1e-300)))


def predicted_label() -> Column:
    return (col("probability") > 0.5).cast("int")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class LinearModel:
    """A logistic model over a payload's `n_values` raw values, or over their waveform features if `on_features`."""

    intercept: float
    coefficients: list[float]
    n_values: int
    on_features: bool

    def save(self, spark: SparkSession, folder: str) -> None:
        HadoopFolder(spark, folder).write_json("model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        return cls(**HadoopFolder(spark, folder).read_json("model.json"))

    def score(self, chunks: DataFrame) -> DataFrame:
        """Score the valid chunks, replacing the `data` column with `probability`."""
        intercept = self.intercept
        coefficients = np.array(self.coefficients)
        on_features = self.on_features

        def predict_proba(values: np.ndarray) -> pa.Array:
            inputs = waveform_features(values) if on_features else values
            # Unlike a matrix product, a row-wise sum guarantees identical scores for identical rows.
            return pa.array(sigmoid(intercept + (inputs * coefficients).sum(axis=1)))

        return map_usable(chunks, self.n_values, predict_proba, "probability double")
