"""A softmax layer trained on class-balanced mini-batches, with a log of how it learns.

Every step takes a new batch: a uniform class, then a uniform row of it, with
replacement.  The draws are found in Spark; their vectors, whose number is set by
the steps and not by the data, are brought to the driver, where a step is one
small matrix product.  Held-out rows stay in their tasks, which count the right
predictions of all logged states of the layer in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.splits import balanced_sample


@dataclass
class LoggedStep:
    """The layer after a step, with its loss and accuracy on the step's batch."""
    step: int
    weights: np.ndarray
    loss: float
    accuracy: float


def _measure(weights: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Class chances, mean cross-entropy and accuracy."""
    scores = rows @ weights
    scores -= scores.max(axis=1, keepdims=True)
    log_chance = scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))
    loss = -log_chance[np.arange(len(rows)), classes].mean()
    return np.exp(log_chance), float(loss), float((scores.argmax(axis=1) == classes).mean())


def _with_bias(vectors: np.ndarray) -> np.ndarray:
    return np.hstack([vectors, np.ones((len(vectors), 1))])


def descend(vectors: np.ndarray, classes: np.ndarray, n_classes: int, batch: int, rate: float, log_every: int,
            seed: int) -> list[LoggedStep]:
    """One gradient step for every ``batch`` rows in turn, from weights near
    zero; each ``log_every``-th step and the last are logged."""
    rows, steps = _with_bias(vectors), len(vectors) // batch
    weights = np.random.default_rng(seed).normal(0, 0.001, (rows.shape[1], n_classes))
    logged = []
    for step in range(steps):
        x, y = rows[step * batch:(step + 1) * batch], classes[step * batch:(step + 1) * batch]
        slope = _measure(weights, x, y)[0]
        slope[np.arange(batch), y] -= 1
        weights = weights - rate * (x.T @ slope) / batch
        if step % log_every == 0 or step == steps - 1:
            logged.append(LoggedStep(step, weights, *_measure(weights, x, y)[1:]))
    return logged


def fit_on_balanced_batches(train: DataFrame, classes: list[str], label: str, vector: str, order: str, steps: int = 200,
                            batch: int = 100, rate: float = 0.01, log_every: int = 10, seed: int = 11) -> list[LoggedStep]:
    """``descend`` over class-balanced draws from ``train``; ``order`` is unique
    there, so equal seeds give equal batches.  All ``classes`` have rows."""
    drawn = balanced_sample(train.select(order, label, vector), label, steps * batch, seed, order)
    rows = drawn.select("draw_no", label, F.col(vector).cast("array<double>").alias("v")).toArrow().sort_by("draw_no")
    number = {name: i for i, name in enumerate(classes)}
    vectors = rows["v"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    return descend(vectors, np.array([number[c] for c in rows[label].to_pylist()]), len(classes), batch, rate, log_every, seed)


def held_out_accuracy(rows: DataFrame, logged: list[LoggedStep], classes: list[str], label: str, vector: str) -> list[float | None]:
    """The share of ``rows`` that each logged layer predicts right, None without rows."""
    shared = rows.sparkSession.sparkContext.broadcast(np.stack([s.weights for s in logged]))
    number = {name: i for i, name in enumerate(classes)}

    def count(batches):
        layers = shared.value
        for batch in batches:
            if batch.num_rows:
                x = _with_bias(batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1))
                y = np.array([number.get(c, -1) for c in batch.column("c").to_pylist()])
                right = [int(((x @ w).argmax(axis=1) == y).sum()) for w in layers]
                yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "hits": [right]})

    counted = rows.select(F.col(vector).cast("array<double>").alias("v"), F.col(label).alias("c")).mapInArrow(
        count, "n long, hits array<long>")
    n, *right = counted.agg(F.sum("n"), *[F.sum(F.col("hits")[i]) for i in range(len(logged))]).first()
    return [r / n if n else None for r in right]
