"""Linear baselines trained on raw payload values with class-weighted losses.

Each step is one pass over the cached examples. Tasks return only partial sums, whose size depends on the model alone.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, substring, when

from signalframe.functions import div
from signalframe.functions.payloads import VALUE_BYTES
from signalframe.session import create_local_df, task_slots
from signalframe.sources.filesystem import HadoopFolder
from signalframe.training.epochs import SavedEpochs, add_up
from signalframe.training.features import Task, sized, usable_batches
from signalframe.training.model import LinearModel, sigmoid

_BLOCK_BYTES = 1 << 19


class _CachedExamples(AbstractContextManager):
    """Valid examples, cached as packed single-label blocks to reduce per-row overhead in each pass."""

    def __init__(self, chunks: DataFrame, task: Task):
        n_values = self.n_values = task.n_values
        row_bytes = n_values * VALUE_BYTES
        rows_per_block = max(1, _BLOCK_BYTES // row_bytes)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, values in usable_batches(batches, n_values):
                for label in (0, 1):
                    class_values = values[rows["label"].to_numpy() == label]
                    for start in range(0, len(class_values), rows_per_block):
                        block = class_values[start : start + rows_per_block]
                        yield pa.record_batch(
                            {"label": [label], "data": [block.tobytes()]}
                        )

        blocks = sized(task.labelled(chunks), n_values).mapInArrow(
            pack_blocks, "label bigint, data binary"
        )
        self._n_tasks = blocks.rdd.getNumPartitions()
        if self._n_tasks < task_slots(chunks.sparkSession):
            self._n_tasks = task_slots(chunks.sparkSession)
            blocks = blocks.repartition(self._n_tasks)
        self._blocks = blocks.persist()
        class_counts = (
            div(
                coalesce(F.sum(when(col("label") == label, length("data"))), lit(0)),
                row_bytes,
            )
            for label in (0, 1)
        )
        *self.counts, self._specimen = self._blocks.select(
            *class_counts, F.min(substring("data", 1, row_bytes))
        ).first()

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def mean(
        self, sum_block: Callable[[np.ndarray, int], np.ndarray], size: int
    ) -> np.ndarray:
        """Average a per-example vector of length `size`, given a function that sums it over one block."""
        n_values = self.n_values

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for batch in batches:
                for label, data in zip(batch["label"].to_pylist(), batch["data"]):
                    yield sum_block(
                        np.frombuffer(data.as_buffer()).reshape(-1, n_values), label
                    )

        return add_up(self._blocks, self._n_tasks, compute_partial_sums, size) / sum(
            self.counts
        )

    def standardization(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's mean and inverse standard deviation. The latter is 0 for constant features."""
        # Shift by one example to avoid catastrophic cancellation and give constant features exactly zero variance.
        shift = np.frombuffer(self._specimen)

        def sum_moments(values: np.ndarray, _: int) -> np.ndarray:
            offsets = values - shift
            return np.concatenate(
                [offsets.sum(axis=0), (offsets * offsets).sum(axis=0)]
            )

        first_moment, second_moment = self.mean(sum_moments, 2 * self.n_values).reshape(
            2, -1
        )
        std = np.sqrt(np.maximum(second_moment - first_moment**2, 0))
        return shift + first_moment, 1 / np.where(std > 0, std, np.inf)


def _log_loss_derivatives(
    examples: _CachedExamples, class_weights: list[float], parameters: np.ndarray
) -> tuple:
    """Return the weighted mean log loss, its gradient and its Hessian."""
    size = len(parameters)

    def sum_block(values: np.ndarray, label: int) -> np.ndarray:
        inputs = np.column_stack([np.ones(len(values)), values])
        logits = inputs @ parameters
        probability = sigmoid(logits)
        loss = np.logaddexp(0, -logits if label else logits).sum()
        scaled = inputs * np.sqrt(probability * (1 - probability))[:, None]
        return class_weights[label] * np.concatenate(
            [[loss], (probability - label) @ inputs, (scaled.T @ scaled).ravel()]
        )

    means = examples.mean(sum_block, 1 + size + size * size)
    return means[0], means[1 : 1 + size], means[1 + size :].reshape(size, size)


def _fit_newton(
    examples: _CachedExamples, class_weights: list[float], ridge: float, max_passes: int
) -> tuple[np.ndarray, list, bool]:
    """Minimize the L2-regularized loss. Returns the parameters, the loss history and whether it converged."""
    penalty = np.concatenate([[0.0], np.full(examples.n_values, ridge)])
    parameters = np.zeros(len(penalty))
    step = np.zeros(len(penalty))
    losses = []
    for _ in range(max_passes):
        candidate = parameters + step
        loss, gradient, hessian = _log_loss_derivatives(
            examples, class_weights, candidate
        )
        loss = loss + penalty @ candidate**2
        gradient = gradient + 2 * penalty * candidate
        if losses and not loss <= losses[-1]:
            step = step / 2
            continue
        parameters = candidate
        step = -np.linalg.solve(hessian + np.diag(2 * penalty), gradient)
        losses.append(float(loss))
        if -gradient @ step < 1e-11:
            return parameters + step, losses, True
    return parameters, losses, False


def fit_weighted_logistic(
    chunks: DataFrame,
    output: str,
    task: Task = Task(),
    ridge: float = 0.0005,
    max_passes: int = 50,
) -> DataFrame:
    """Fit a logistic regression to convergence with balanced class weights.

    The loss is the weighted mean log loss plus `ridge` times the squared coefficients. Adjacent values are
    strongly correlated, which slows down gradient descent; Newton's method needs only a few passes.
    Saves `model.json` and `report.json`, and returns `id`, `label`, `weight` and `probability` per example,
    or an empty DataFrame if either class is missing.
    """
    spark = chunks.sparkSession
    labelled = task.labelled(chunks, "id")
    task = task.sized_for(chunks)
    with _CachedExamples(chunks, task) as examples:
        if not all(examples.counts):
            return create_local_df(
                spark, [], "id bigint, label int, weight double, probability double"
            )
        class_weights = [
            sum(examples.counts) / (2 * count) for count in examples.counts
        ]
        parameters, losses, converged = _fit_newton(
            examples, class_weights, ridge, max_passes
        )
    model = LinearModel(
        float(parameters[0]), parameters[1:].tolist(), task.n_values, on_features=False
    )
    model.save(spark, output)
    HadoopFolder(spark, output).write_json(
        "report.json", {"loss_per_iteration": losses, "converged": converged}
    )
    weight = (
        when(col("label") == 1, class_weights[1])
        .otherwise(class_weights[0])
        .alias("weight")
    )
    return model.score(labelled).select("id", "label", weight, "probability")


def _compute_focal_state(
    examples: _CachedExamples,
    parameters: np.ndarray,
    mean: np.ndarray,
    scale: np.ndarray,
) -> dict:
    """Return the loss, mean probability and gradient at `parameters`, plus the state needed to resume training."""
    class_weights = np.array(examples.counts[::-1]) / sum(examples.counts)

    def sum_block(values: np.ndarray, label: int) -> np.ndarray:
        inputs = (values - mean) * scale
        sign = 2 * label - 1
        logits = parameters[0] + inputs @ parameters[1:]
        log_p_correct = -np.logaddexp(0, -sign * logits)
        p_incorrect = sigmoid(-sign * logits)
        focal_weight = class_weights[label] * p_incorrect**2
        logit_grad = (
            sign * focal_weight * (2 * (1 - p_incorrect) * log_p_correct - p_incorrect)
        )
        return np.concatenate(
            [
                [
                    -focal_weight @ log_p_correct,
                    sigmoid(logits).sum(),
                    logit_grad.sum(),
                ],
                logit_grad @ inputs,
            ]
        )

    loss, mean_probability, *gradient = examples.mean(
        sum_block, 2 + len(parameters)
    ).tolist()
    return {
        "loss": loss,
        "mean_probability": mean_probability,
        "parameter_norm": float(np.linalg.norm(parameters)),
        "parameters": parameters.tolist(),
        "gradient": gradient,
        "centre": mean.tolist(),
        "scale": scale.tolist(),
    }


def _next_focal_state(
    examples: _CachedExamples, last: dict | None, step_size: float
) -> dict:
    if last is None:
        return _compute_focal_state(
            examples, np.zeros(1 + examples.n_values), *examples.standardization()
        )
    parameters, gradient, mean, scale = (
        np.array(last[key]) for key in ("parameters", "gradient", "centre", "scale")
    )
    return _compute_focal_state(
        examples, parameters - step_size * gradient, mean, scale
    )


def fit_focal_epochs(
    chunks: DataFrame,
    output: str,
    task: Task = Task(),
    epochs: int = 10,
    step_size: float = 0.1,
) -> DataFrame:
    """Minimize the sigmoid focal loss on standardized values by gradient descent.

    Each class is weighted by the other class's frequency. Every epoch is checkpointed in `output`, and training
    resumes from the latest checkpoint. Returns `epoch`, `loss`, `mean_probability` and `parameter_norm` after each
    step, or an empty DataFrame if either class is missing.
    """
    spark = chunks.sparkSession
    state = None
    history = []
    checkpoints = SavedEpochs(spark, output)
    task = task.sized_for(chunks)
    with _CachedExamples(chunks, task) as examples:
        checkpoints.claim(
            model="focal", task=task, step_size=step_size, examples=examples.counts
        )
        for epoch in range(epochs + 1 if all(examples.counts) else 0):
            state = checkpoints.load_or_train(
                epoch, partial(_next_focal_state, examples, state, step_size)
            )
            history.append(state)
    return create_local_df(
        spark,
        history[1:],
        "epoch int, loss double, mean_probability double, parameter_norm double",
    )
