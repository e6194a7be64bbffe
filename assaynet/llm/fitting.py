"""Shared model training utilities: bounded sampling of labelled data and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from assaynet.llm.expressions import text_of

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str,
    text_col: str,
    max_rows: int,
) -> DataFrame:
    """Return ``id``, ``text`` and ``label`` for a hash-based sample of at most ``max_rows`` labels.

    Null labels and ids are dropped. The limit allows the labels to be broadcast, so no text is
    shuffled.
    """
    all_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    sampled_labels = (
        all_labels.dropna()
        .distinct()
        .orderBy(xxhash64("id"), "id", "label")
        .limit(max_rows)
    )
    texts = docs.select(col(id_col).alias("id"), text_of(text_col).alias("text"))
    return texts.join(broadcast(sampled_labels), "id")


def collect_examples(examples: DataFrame) -> pa.Table:
    """Collect training examples to the driver, deduplicated and sorted by ``id`` and ``label``."""
    key_cols = ["id", "label"]
    first_row = F.min(struct(*examples.drop(*key_cols).columns)).alias("first")
    table = (
        examples.groupBy(*key_cols)
        .agg(first_row)
        .select(*key_cols, "first.*")
        .toArrow()
    )
    return table.sort_by([(name, "ascending") for name in key_cols])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Objective,
    initial_params: np.ndarray,
    max_evaluations: int,
    tolerance: float,
) -> np.ndarray:
    """Minimise an objective that returns its loss and gradient, using L-BFGS.

    Stops early once the relative improvement over the last three steps is at most ``tolerance``.
    """
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    losses = [loss]
    step = _descent_direction(gradient, history)
    for _ in range(max_evaluations - 1):
        if (
            not step.any()
            or len(losses) > 3
            and losses[-4] - loss <= tolerance * abs(loss)
        ):
            break
        new_loss, new_gradient = objective(params + step)
        if not new_loss <= loss + 1e-4 * _dot(gradient, step):
            step = step / 3
            continue
        if _dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        losses.append(loss)
        step = _descent_direction(gradient, history)
    return params


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(_dot(gradient, gradient) ** 0.5, 1e-12)
    direction, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(_dot(param_delta, direction) / _dot(param_delta, grad_delta))
        direction -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    direction *= _dot(param_delta, grad_delta) / _dot(grad_delta, grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _dot(grad_delta, direction) / _dot(param_delta, grad_delta)
        ) * param_delta
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose thread wake-up cost dominates on a busy machine."""
    return np.einsum("i,i", left, right)
