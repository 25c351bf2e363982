"""Shared training utilities for the small classifiers: bounded stratified sampling in Spark and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainshed.llm.frames import uniform

MAX_LABELS = 256
_LBFGS_HISTORY_SIZE = 6


def sample_per_label(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Draw a seeded stratified sample of at most `max_rows` rows (`id`, `label`), giving each label an equal `share`.

    Rows are downsampled before the shuffle. The `place` column holds the row number within each label.
    """
    labelled = df.filter(F.isnotnull("label"))
    label_counts = labelled.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > min(MAX_LABELS, max_rows):
        raise ValueError(
            f"there are more than {min(MAX_LABELS, max_rows)} different labels"
        )
    quota = max_rows // max(len(label_counts), 1)
    fractions = F.create_map(
        *(
            F.lit(item)
            for label, count in label_counts
            for item in (label, (1.1 * quota + 30) / count)
        )
    )
    random_value = uniform(*labelled.columns, seed=seed)
    return (
        labelled.filter(
            random_value < fractions[F.col("label")] if label_counts else F.lit(False)
        )
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("label").orderBy(random_value)),
        )
        .filter(F.col("place") <= quota)
        .withColumn("share", F.lit(quota / max_rows))
    )


def collect_texts(sampled: DataFrame, max_bytes: int) -> tuple[pa.Array, list]:
    """Collect the sampled `text` and `label` values to the driver, limiting each label to its share of `max_bytes`.

    Texts are deduplicated per label. A text that exceeds the budget on its own is truncated, and used only if its
    label has no text that fits.
    """
    byte_budget = F.ceil(F.col("share") * max_bytes).cast("int")
    text_bytes = F.octet_length("text")
    label_window = Window.partitionBy("label").orderBy(
        text_bytes > byte_budget, "place", F.xxhash64("text")
    )
    table = (
        sampled.filter(text_bytes > 0)
        .groupBy("label", "share", "text")
        .agg(F.min("place").alias("place"))
        .withColumn(
            "reached",
            F.sum(text_bytes).over(
                label_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter((F.col("reached") <= byte_budget) | (F.col("reached") == text_bytes))
        .select("label", "reached", F.left("text", byte_budget).alias("text"))
        .toArrow()
        .sort_by([("label", "ascending"), ("reached", "ascending")])
    )
    return table["text"].combine_chunks(), table["label"].to_pylist()


def dot_product(a: np.ndarray, b: np.ndarray) -> float:
    """Return the dot product of the flattened arrays.

    Avoids BLAS, whose threading overhead would dominate across thousands of calls.
    """
    return float(np.einsum("i,i", a.ravel(), b.ravel()))


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)


def minimise_lbfgs(
    loss_and_gradients: Callable[..., tuple[float, Sequence[np.ndarray]]],
    initial_params: Sequence[np.ndarray],
    max_iter: int,
) -> list[np.ndarray]:
    """Minimise a loss over several parameter arrays using L-BFGS (Nocedal, 1980) with backtracking line search."""
    split_indices = np.cumsum([param.size for param in initial_params])[:-1]

    def unflatten(x: np.ndarray) -> list[np.ndarray]:
        return [
            flat.reshape(param.shape)
            for flat, param in zip(
                np.split(x, split_indices), initial_params, strict=True
            )
        ]

    def evaluate(x: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradients = loss_and_gradients(*unflatten(x))
        return value, np.concatenate(gradients, axis=None)

    x, history = np.concatenate(initial_params, axis=None), deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    loss, gradient = evaluate(x)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (slope := dot_product(step, gradient)) < -1e-9 * loss:
            new_loss, new_gradient = evaluate(x + step)
            if new_loss <= loss + 1e-4 * slope:
                break
            step /= 4
        else:
            break
        gradient_diff = new_gradient - gradient
        if (curvature := dot_product(step, gradient_diff)) > 0:
            history.append((step, gradient_diff, curvature))
        x, loss, gradient = x + step, new_loss, new_gradient
    return unflatten(x)


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray, float]]
) -> np.ndarray:
    if not history:
        return gradient / (dot_product(gradient, gradient) ** 0.5 or 1)
    result, alphas = gradient.copy(), []
    for step, gradient_diff, curvature in reversed(history):
        alphas.append(dot_product(step, result) / curvature)
        result -= alphas[-1] * gradient_diff
    _, gradient_diff, curvature = history[-1]
    result *= curvature / dot_product(gradient_diff, gradient_diff)
    for (step, gradient_diff, curvature), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        result += (alpha - dot_product(gradient_diff, result) / curvature) * step
    return result
