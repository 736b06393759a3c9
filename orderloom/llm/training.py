"""Shared training utilities for the small NumPy models: bounded sampling, softmax and the Adam optimizer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_LABELS = 1000

_HASH_RANGE = 2**40


def bounded_sample(
    df: DataFrame,
    max_rows: int,
    columns: Sequence[Column | str] = ("*",),
    cost: Column | None = None,
) -> pa.Table:
    """Collect ``columns`` for a stratified sample of up to ``max_rows`` rows, with equal quotas per non-null ``label``.

    Rows are sampled by a hash of ``id``, deduplicated by id and label, and returned in a pseudorandom order that is
    independent of partitioning. Only slightly more than the quota is shuffled, regardless of class size. A row with a
    ``cost`` above 1 counts as that many rows, and is skipped if it would use more than a tenth of the quota.
    """
    labelled = df.filter(F.col("label").isNotNull() & F.col("id").isNotNull())
    label_counts = (
        labelled.groupBy("label")
        .agg(F.approx_count_distinct("id"))
        .take(MAX_LABELS + 1)
    )
    if len(label_counts) > min(MAX_LABELS, max_rows):
        raise ValueError(
            f"There are more than {min(MAX_LABELS, max_rows)} different labels."
        )
    quota = max_rows // max(len(label_counts), 1)
    fractions = F.create_map(
        *[
            F.lit(item)
            for label, count in label_counts
            for item in (label, (1.5 * quota + 30) / count)
        ]
    )

    sample_hash = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(_HASH_RANGE))
    cost = F.lit(1) if cost is None else F.greatest(cost, F.lit(1))
    sample = (
        labelled.filter(
            sample_hash < fractions[F.col("label")] * _HASH_RANGE
            if label_counts
            else F.lit(False)
        )
        .filter(cost <= max(quota / 10, 1))
        .groupBy("label", sample_hash.alias("draw"))
        .agg(F.min(F.struct(*columns)).alias("row"), F.max(cost).alias("cost"))
        .withColumn(
            "used", F.sum("cost").over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(F.col("used") <= quota)
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )
    return pa.Table.from_struct_array(sample["row"].combine_chunks())


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def cross_entropy_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of each row's cross-entropy loss with respect to its logits."""
    gradients = softmax(logits)
    gradients[np.arange(len(labels)), labels] -= 1
    return gradients


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], epsilon: float = 1e-8) -> None:
        self._parameters = parameters
        self._epsilon = epsilon
        self._steps = 0
        self._moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step to each parameter."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            parameter -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + self._epsilon)
