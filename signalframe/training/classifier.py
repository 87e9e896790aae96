"""Pre-seizure classifier trained on all patients: a logistic regression on waveform features."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    least,
    lit,
    try_divide,
    when,
)

from signalframe.joins import join_lookup
from signalframe.operators.labels import has_timeline_position
from signalframe.operators.ordering import Ordered
from signalframe.schemas import NONE, PREICTAL
from signalframe.session import run_in_parallel, create_local_df, materialize
from signalframe.sources.filesystem import HadoopFolder, scratch_table
from signalframe.training.features import N_FEATURES, Task, with_features
from signalframe.training.model import (
    LinearModel,
    log_loss,
    positive_probability,
    predicted_label,
)

EPOCHS = 10
_RIDGE = 1e-4


def _fit(
    examples: DataFrame, task: Task, epochs: int
) -> tuple[LinearModel, list[float]]:
    """Fit on `label` and `features`; both classes must be present. Returns the model and its loss history."""
    vectors = examples.select(
        "label", array_to_vector(col("features")).alias("features")
    )
    fitted = LogisticRegression(maxIter=epochs, regParam=_RIDGE, family="binomial").fit(
        vectors
    )
    model = LinearModel(
        fitted.intercept,
        fitted.coefficients.toArray().tolist(),
        task.n_values,
        on_features=True,
    )
    return model, list(fitted.summary.objectiveHistory)


def fit_and_save(
    examples: DataFrame, output: str, task: Task, epochs: int
) -> list[float]:
    """Like `fit_classifier`, but for examples that already have `label` and `features` columns."""
    min_label, max_label = examples.select(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        model = LinearModel(
            math.inf if max_label else -math.inf,
            [0.0] * N_FEATURES,
            task.n_values,
            True,
        )
        losses = []
    else:
        model, losses = _fit(examples, task, epochs)
    model.save(examples.sparkSession, output)
    return losses


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def fit_classifier(
    chunks: DataFrame, output: str, task: Task = Task(), epochs: int = EPOCHS
) -> list[float]:
    """Fit the classifier and save it to `output`. Returns the initial loss and the loss after each pass.

    With fewer than two classes, the intercept is infinite and the model always predicts the class present (0 if none).
    """
    task = task.sized_for(chunks)
    with _cached(with_features(task.labelled(chunks), task.n_values)) as examples:
        return fit_and_save(examples, output, task, epochs)


def train_state_classifier(
    chunks: DataFrame, output: str, task: Task = Task(), epochs: int = EPOCHS
) -> DataFrame:
    """Fit and save the classifier, then evaluate the saved model on the training set, decoding it only once.

    Writes the losses, the accuracy and the number of selected chunks that were unusable to `output/report.json`.
    Returns `output/predictions`: `id`, `label`, `probability` and `predicted`.
    """
    spark, task = chunks.sparkSession, task.sized_for(chunks)
    labelled = task.labelled(chunks, "id")
    with _cached(with_features(labelled, task.n_values)) as examples:
        losses, n_selected = run_in_parallel(
            spark, lambda: fit_and_save(examples, output, task, epochs), labelled.count
        )
        model = LinearModel.load(spark, output)
        weights = {
            "intercept": lit(model.intercept),
            "coefficients": lit(model.coefficients),
        }
        scored = examples.withColumns(weights).select(
            "id", "label", positive_probability().alias("probability")
        )
        scored.withColumn("predicted", predicted_label()).write.parquet(
            f"{output}/predictions"
        )
    predictions = spark.read.parquet(f"{output}/predictions")
    metrics = predictions.agg(
        count("*").alias("n_examples"),
        avg(log_loss()).alias("loss"),
        avg((col("predicted") == col("label")).cast("int")).alias("accuracy"),
    ).first()
    report = {
        **metrics.asDict(),
        "n_unusable": n_selected - metrics.n_examples,
        "loss_per_pass": losses,
    }
    HadoopFolder(spark, output).write_json("report.json", report)
    return predictions


def score_windows(chunks: DataFrame, model: LinearModel) -> DataFrame:
    """Return the mean and max pre-seizure probability across channels for each patient and recorded second.

    Both are null if the model was trained on a single class.
    """
    scored = model.score(
        chunks.filter(has_timeline_position()).select(
            "patient_id", "chunk_start_ts", "seizure_state", "data"
        )
    )
    if math.isinf(model.intercept):
        scored = scored.withColumn("probability", lit(None).cast("double"))
    return aggregate_window_risks(scored)


def aggregate_window_risks(scored: DataFrame) -> DataFrame:
    """Aggregate chunk counts and the mean and max `probability` by patient and recorded second."""
    return scored.groupBy("patient_id", "chunk_start_ts").agg(
        count("*").alias("n_chunks"),
        count_if(col("seizure_state") == PREICTAL).alias("n_preictal"),
        count_if(col("seizure_state") == NONE).alias("n_none"),
        least(avg("probability"), F.max("probability")).alias("risk"),
        F.max("probability").alias("max_risk"),
    )


def evaluate(predictions: DataFrame, group_col: str) -> DataFrame:
    """Return each group's `n_examples`, `loss`, `accuracy` and exact ROC AUC (`roc_area`, null for a single class)."""
    grouped = predictions.filter(col("probability").isNotNull()).groupBy(
        group_col, "probability"
    )
    score_totals = grouped.agg(
        F.sum("label").alias("positives"),
        F.sum(1 - col("label")).alias("negatives"),
        F.sum(log_loss()).alias("loss"),
    )
    ranked = (
        Ordered.of(score_totals, [group_col], ["probability"])
        .running(sum_before={"lower_negatives": "negatives"})
        .rows
    )
    positives = col("positives")
    negatives = col("negatives")
    n_examples = F.sum(positives + negatives)
    concordant_pairs = F.sum(positives * (col("lower_negatives") + negatives / 2))
    return ranked.groupBy(group_col).agg(
        n_examples.alias("n_examples"),
        (F.sum("loss") / n_examples).alias("loss"),
        (
            F.sum(when(predicted_label() == 1, positives).otherwise(negatives))
            / n_examples
        ).alias("accuracy"),
        try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_area"),
    )


def _assign_folds(examples: DataFrame, n_folds: int) -> DataFrame:
    """Return each patient's `fold` and the distinct `labels` of their examples."""
    patients = examples.groupBy("patient_id").agg(collect_set("label").alias("labels"))
    ranked = (
        Ordered.of(patients, [], ["patient_id"])
        .running(sum_before={"rank": lit(1)})
        .rows
    )
    return scratch_table(
        ranked.select(
            "patient_id", "labels", (col("rank") % n_folds).cast("int").alias("fold")
        )
    )


def validate_across_patients(
    chunks: DataFrame,
    output: str,
    task: Task = Task(),
    n_folds: int = 5,
    epochs: int = EPOCHS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run k-fold cross-validation grouped by patient and return out-of-fold predictions.

    Patients are assigned to folds round-robin in ID order. Writes each scored fold's loss, accuracy and ROC AUC
    to `output/metrics`. Returns `id`, `patient_id`, the columns in `keep`, `fold`, `label` and `probability`,
    which is null if the training folds do not contain both classes.
    """
    spark, task = chunks.sparkSession, task.sized_for(chunks)
    labelled = task.labelled(
        chunks.filter(col("patient_id").isNotNull()), "id", "patient_id", *keep
    )
    featurized = materialize(with_features(labelled, task.n_values))
    folds = _assign_folds(featurized, n_folds)
    examples, fold_labels = run_in_parallel(
        spark,
        lambda: materialize(
            join_lookup(featurized, folds.drop("labels"), "patient_id")
        ),
        folds.select("fold", explode("labels").alias("label")).distinct().collect,
    )

    def fit_excluding_fold(fold: int) -> dict:
        model, _ = _fit(examples.filter(col("fold") != fold), task, epochs)
        return {
            "fold": fold,
            "intercept": model.intercept,
            "coefficients": model.coefficients,
        }

    trainable_folds = {
        fold
        for fold, _ in fold_labels
        if {label for other, label in fold_labels if other != fold} == {0, 1}
    }
    model_rows = run_in_parallel(
        spark, *(partial(fit_excluding_fold, fold) for fold in trainable_folds)
    )
    models = create_local_df(
        spark, model_rows, "fold int, intercept double, coefficients array<double>"
    )
    # Safe to broadcast: at most one row per fold.
    predictions = examples.join(broadcast(models), "fold", "left").select(
        "id",
        "patient_id",
        *keep,
        "fold",
        "label",
        positive_probability().alias("probability"),
    )
    evaluate(predictions, "fold").write.parquet(f"{output}/metrics")
    return predictions
