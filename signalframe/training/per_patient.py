"""Train one classifier per patient without collecting a patient's examples into a single task.

Linear discriminant analysis (LDA) needs only sufficient statistics, so Spark aggregates these and each model is
solved from one small row. A second pass calibrates each model by choosing a scale factor for its scores.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    log1p,
    struct,
    transform,
    when,
)

from signalframe.joins import join_lookup
from signalframe.operators.selection import Selection
from signalframe.schemas import ECG
from signalframe.session import materialize
from signalframe.sources.filesystem import scratch_table
from signalframe.training.features import N_FEATURES, Task, with_features
from signalframe.training.model import positive_probability, feature_dot_product

ECG_TASK = Task(Selection(types=(ECG,)))

_RIDGE = 1e-4
_FEATURE_PAIRS = list(itertools.combinations_with_replacement(range(N_FEATURES), 2))

# Candidate scale factors for the discriminant's log-odds. A scale of 0 predicts the patient's class prior, so the
# selected model never has a higher loss than that baseline.
_SCORE_SCALES = (0.0, 0.1, 0.25, 0.5, 1.0, 1.5)


def _fit_discriminants(
    counts: pa.Array, sums: pa.Array, products: pa.Array
) -> pa.Array:
    """Return each patient's LDA coefficients, followed by the offset that centres the score between the class means."""
    counts = counts.flatten().to_numpy().reshape(-1, 2, 1)
    means = sums.flatten().to_numpy().reshape(-1, 2, N_FEATURES) / counts
    gram = np.zeros((len(means), N_FEATURES, N_FEATURES))
    row_idx, col_idx = zip(*_FEATURE_PAIRS)
    gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = (
        products.flatten().to_numpy().reshape(-1, len(_FEATURE_PAIRS))
    )
    pooled_cov = (gram - (counts * means).swapaxes(1, 2) @ means) / counts.sum(
        axis=1, keepdims=True
    )
    mean_diff = (means[:, 1] - means[:, 0])[:, :, None]
    coefficients = np.linalg.solve(pooled_cov + _RIDGE * np.eye(N_FEATURES), mean_diff)[
        :, :, 0
    ]
    parameters = np.column_stack(
        [coefficients, -(coefficients * means.mean(axis=1)).sum(axis=1)]
    )
    return pa.array(list(parameters), pa.list_(pa.float64()))


def _metrics_at_scale(trust: float) -> Column:
    """Aggregate loss and accuracy with scores scaled by `trust`. Loss is the first field, so structs sort by it."""
    label = col("label")
    log_odds = col("prior") + trust * col("score")
    loss = greatest((1 - 2 * label) * log_odds, lit(0)) + log1p(exp(-F.abs(log_odds)))
    is_correct = ((log_odds > 0).cast("int") == label).cast("int")
    return struct(
        avg(loss).alias("loss"),
        lit(trust).alias("trust"),
        avg(is_correct).alias("accuracy"),
    )


def fit_patient_models(examples: DataFrame) -> DataFrame:
    """Fit one model per patient with both classes, from the `patient_id`, `label` and `features` columns.

    Returns each model's `intercept`, `coefficients`, `n_examples`, `loss` and `accuracy`.
    """
    label = col("label")
    features = [col("features")[i] for i in range(N_FEATURES)]
    sums = (
        F.sum(when(label == value, feature).otherwise(0))
        for value in (0, 1)
        for feature in features
    )
    moments = examples.groupBy("patient_id").agg(
        array(F.sum(1 - label), F.sum(label)).alias("counts"),
        array(*sums).alias("sums"),
        array(*(F.sum(features[i] * features[j]) for i, j in _FEATURE_PAIRS)).alias(
            "products"
        ),
    )
    parameters = arrow_udf(_fit_discriminants, "array<double>")(
        "counts", "sums", "products"
    )
    discriminants = scratch_table(
        moments.filter(array_min("counts") > 0).select(
            "patient_id",
            ln(col("counts")[1] / col("counts")[0]).alias("prior"),
            parameters.alias("coefficients"),
        )
    )
    offset = col("coefficients")[N_FEATURES]
    scale = col("best.trust")
    best_scales = (
        join_lookup(examples, discriminants, "patient_id")
        .withColumn("score", feature_dot_product() + offset)
        .groupBy("patient_id")
        .agg(
            count("*").alias("n_examples"),
            least(*map(_metrics_at_scale, _SCORE_SCALES)).alias("best"),
        )
    )
    return discriminants.join(best_scales, "patient_id").select(
        "patient_id",
        (col("prior") + scale * offset).alias("intercept"),
        transform(
            F.slice("coefficients", 1, N_FEATURES), lambda weight: scale * weight
        ).alias("coefficients"),
        "n_examples",
        "best.loss",
        "best.accuracy",
    )


def train_patient_classifiers(
    chunks: DataFrame, output: str, task: Task = ECG_TASK
) -> DataFrame:
    """Fit one model per patient, write the model table to `output`, and score the training examples.

    Returns `id`, `patient_id`, `label`, `trained` and `probability`, which is null for patients without a model.
    """
    task = task.sized_for(chunks)
    labelled = task.labelled(
        chunks.filter(col("patient_id").isNotNull()), "id", "patient_id"
    )
    examples = materialize(with_features(labelled, task.n_values))
    fit_patient_models(examples).write.parquet(output)
    models = chunks.sparkSession.read.parquet(output)
    return join_lookup(examples, models, "patient_id", "left").select(
        "id",
        "patient_id",
        "label",
        col("intercept").isNotNull().alias("trained"),
        positive_probability().alias("probability"),
    )
