"""Training of a network with sigmoid hidden layers by mini-batch gradient steps.

A pass takes every row once.  It is made in rounds: in each round every task
goes through its share of the round's rows in steps of ``batch_size``, starting
from the same weights, and Spark averages what the tasks arrive at.  A task
holds one Arrow batch of sparse rows at a time, so its memory does not grow
with the rows, and the driver holds only the weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one task: enough steps between two averages to get somewhere.
ROWS_PER_TASK = 100_000
LEARNING_RATE = 0.2


def layer_views(weights: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Matrix (inputs x outputs) and bias of each layer, as views of a weight vector in MLlib's order."""
    views, at = [], 0
    for n_in, n_out in zip(layers[:-1], layers[1:]):
        bias = at + n_in * n_out
        views.append((weights[at:bias].reshape(n_in, n_out), weights[bias:bias + n_out]))
        at = bias + n_out
    return views


def first_weights(layers: Sequence[int], seed: int) -> np.ndarray:
    """Random weights to start from, wider for the sigmoid layers than for the last one; biases are zero."""
    weights = np.zeros(sum((n_in + 1) * n_out for n_in, n_out in zip(layers[:-1], layers[1:])))
    rng = np.random.default_rng(seed)
    for i, (matrix, _) in enumerate(layer_views(weights, layers)):
        bound = (4 if i < len(layers) - 2 else 1) * np.sqrt(6 / sum(matrix.shape))
        matrix[:] = rng.uniform(-bound, bound, matrix.shape)
    return weights


def activations(views: list[tuple[np.ndarray, np.ndarray]], rows: np.ndarray) -> list[np.ndarray]:
    """The input and what each layer makes of it; the last are class probabilities."""
    found = [rows]
    for matrix, bias in views[:-1]:
        found.append(1 / (1 + np.exp(-(found[-1] @ matrix + bias))))
    scores = found[-1] @ views[-1][0] + views[-1][1]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return [*found, scores / scores.sum(axis=1, keepdims=True)]


def dense_rows(indices: np.ndarray, values: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Sparse rows, which have ``sizes`` entries each, as a matrix."""
    rows = np.zeros((len(sizes), width))
    rows[np.repeat(np.arange(len(sizes)), sizes), indices] = values
    return rows


class Steps:
    """Gradient steps on one copy of the weights; each weight's step shrinks with the gradients it has seen."""

    def __init__(self, weights: np.ndarray, seen: np.ndarray, layers: Sequence[int]):
        self.weights, self.seen, self.gradient = weights.copy(), seen.copy(), np.empty_like(weights)
        self.views, self.slopes = layer_views(self.weights, layers), layer_views(self.gradient, layers)

    def take(self, rows: np.ndarray, labels: np.ndarray) -> None:
        found = activations(self.views, rows)
        error = found.pop()
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        for (matrix, _), (slope, bias_slope) in zip(reversed(self.views), reversed(self.slopes)):
            below = found.pop()
            slope[:], bias_slope[:] = below.T @ error, error.sum(axis=0)
            if found:
                error = (error @ matrix.T) * below * (1 - below)
        self.seen += self.gradient**2
        self.weights -= LEARNING_RATE * self.gradient / np.sqrt(self.seen + 1e-12)


def dealt_rows(rows: DataFrame, rounds: int) -> tuple[DataFrame, int]:
    """Rows dealt to tasks and rounds for :func:`train_pass`, kept for all passes, and the number of rounds.

    ``rows`` has sparse ``features``, ``labels`` and ``position``, a shuffled,
    distinct number per row.  One task alone has nothing to average, so it
    takes all its rows in one round.
    """
    tasks = max(1, round(rows.count() / ROWS_PER_TASK))
    rounds = rounds if tasks > 1 else 1
    sparse = F.unwrap_udt("features")
    # In order of their rounds, so that a round skips the kept rows of the others.
    return rows.select(sparse.indices.alias("indices"), sparse["values"].alias("values"), F.col("labels").cast("int"),
                       "position", F.pmod("position", F.lit(rounds)).cast("int").alias("round")).repartition(
        tasks, "position").sortWithinPartitions("round", "position").drop("position").persist(), rounds


def train_pass(dealt: DataFrame, rounds: int, weights: np.ndarray, layers: Sequence[int],
               batch_size: int) -> np.ndarray:
    """The weights after one pass over the rows of :func:`dealt_rows`."""
    width = layers[0]

    def run_round(number: int, weights: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            steps, n = Steps(weights, seen, layers), 0
            for batch in batches:
                indices, values, labels = batch.column(0), batch.column(1).flatten().to_numpy(), batch.column(2).to_numpy()
                ends = np.cumsum(sizes := np.diff(indices.offsets))
                indices = indices.flatten().to_numpy()
                for first in range(0, len(labels), batch_size):
                    own = sizes[first:first + batch_size]
                    part = slice(ends[first] - sizes[first], ends[first + len(own) - 1])
                    steps.take(dense_rows(indices[part], values[part], own, width), labels[first:first + batch_size])
                n += len(labels)
            if n:
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(weights), dtype=np.int32), "rows": np.full(
                    len(weights), n), "weight": steps.weights * n, "seen": steps.seen * n})

        found = dealt.where(F.col("round") == number).select("indices", "values", "labels").mapInArrow(
            train, "place int, rows long, weight double, seen double").groupBy("place").agg(
            (F.sum("weight") / F.sum("rows")).alias("weight"), (F.sum("seen") / F.sum("rows")).alias("seen")).toPandas()
        if found.empty:
            return weights, seen
        found = found.sort_values("place")
        return found["weight"].to_numpy(), found["seen"].to_numpy()

    seen = np.zeros_like(weights)
    for number in range(rounds):
        weights, seen = run_round(number, weights, seen)
    return weights
