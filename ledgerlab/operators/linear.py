"""Linear text classifiers trained by mini-batch gradient steps on sparse features.

A text is its word-piece ids; a model holds one weight per piece and class and
one bias per class.  In every epoch each task takes its share of the rows in
steps of ``batch_size``, starting from the same weights, and Spark averages
what the tasks arrive at.  A step touches only the pieces of its rows, so its
cost does not depend on the size of the vocabulary, and no row is ever spread
out to the width of the vocabulary.

Several settings are trained in one pass over the rows; those with equal steps
share the work of laying out a step's rows.  A task holds one Arrow batch of
rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one task: enough steps between two averages to get somewhere.
ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class LinearSettings:
    """How a classifier is trained."""

    learning_rate: float = 0.05
    batch_size: int = 16
    weight_decay: float = 0.01


class SparseRows:
    """Rows of piece ids, each with one extra id for the bias, as flat arrays."""

    def __init__(self, lists: pa.ListArray | pa.ChunkedArray, n_pieces: int):
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        sizes, ids = np.diff(lists.offsets).astype(np.int64), lists.flatten().to_numpy().astype(np.int64)
        self.ends = np.cumsum(sizes + 1)
        self.starts = self.ends - sizes - 1
        bias = np.zeros(len(ids) + len(sizes), bool)
        bias[self.ends - 1] = True
        self.ids = np.full(len(bias), n_pieces)
        self.ids[~bias] = ids
        # A text's pieces weigh as much together as its bias, whatever its length.
        self.weights = np.where(bias, 1.0, 1 / np.sqrt(np.maximum(np.repeat(sizes, sizes + 1), 1)))

    def part(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, weights and row starts of rows ``first`` to before ``last``."""
        a, b = self.starts[first], self.ends[last - 1]
        return self.ids[a:b], self.weights[a:b], self.starts[first:last] - a


def logits_of(weights: np.ndarray, ids: np.ndarray, scale: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Scores of some rows, one column per class."""
    return np.add.reduceat(weights[ids] * scale[:, None], starts, axis=0)


class Steps:
    """Gradient steps of some settings with one batch size, from ``weights`` ``[setting, piece, class]``.

    Each weight's step shrinks with the gradients it has seen; the weights a
    step touches also decay by ``learning_rate * weight_decay``.
    """

    def __init__(self, weights: np.ndarray, settings: Sequence[LinearSettings]):
        self.shape, self.batch_size = weights.shape, settings[0].batch_size
        # The settings side by side: a piece's weights lie together.
        self.weights = weights.transpose(1, 0, 2).reshape(weights.shape[1], -1).copy()
        self.seen = np.full_like(self.weights, 1e-8)
        self.rate = np.repeat([s.learning_rate for s in settings], weights.shape[2])
        self.kept = 1 - self.rate * np.repeat([s.weight_decay for s in settings], weights.shape[2])
        self.place = np.zeros(weights.shape[1], np.int64)

    def take(self, rows: SparseRows, labels: np.ndarray) -> None:
        """One pass over ``rows``."""
        n_settings, n_pieces, n_classes = self.shape
        row = np.repeat(np.arange(len(labels)), rows.ends - rows.starts)
        for first in range(0, len(labels), self.batch_size):
            last = min(first + self.batch_size, len(labels))
            ids, scale, starts = rows.part(first, last)
            in_step = np.zeros(n_pieces, bool)
            in_step[ids] = True
            touched = np.flatnonzero(in_step)
            self.place[touched] = np.arange(len(touched))
            cell = (row[rows.starts[first]:rows.ends[last - 1]] - first) * len(touched) + self.place[ids]
            share = np.bincount(cell, scale, (last - first) * len(touched)).reshape(last - first, len(touched))
            own, seen = self.weights.take(touched, 0), self.seen.take(touched, 0)
            error = (share @ own).reshape(last - first, n_settings, n_classes)
            error -= error.max(axis=2, keepdims=True)
            np.exp(error, error)
            error /= error.sum(axis=2, keepdims=True) * (last - first)
            error[np.arange(last - first), :, labels[first:last]] -= 1 / (last - first)
            gradient = share.T @ error.reshape(last - first, -1)
            seen += gradient * gradient
            self.seen[touched] = seen
            gradient *= self.rate
            gradient /= np.sqrt(seen, seen)
            own *= self.kept
            own -= gradient
            self.weights[touched] = own

    def result(self) -> np.ndarray:
        """The weights as they are now, ``[setting, piece, class]``."""
        n_settings, n_pieces, n_classes = self.shape
        return self.weights.reshape(n_pieces, n_settings, n_classes).transpose(1, 0, 2)


def train_linear(rows: DataFrame, n_pieces: int, n_classes: int, settings: Sequence[LinearSettings], epochs: int = 5,
                 ids: str = "ids", label: str = "labels", order: str = "position") -> np.ndarray:
    """Weights ``[setting, piece or bias, class]`` after ``epochs`` passes over the rows.

    ``order`` is a shuffled, distinct number per row: it deals the rows to
    tasks and puts them in order there.  Without rows all weights are zero.
    """
    n = rows.count()
    tasks = max(1, round(n / ROWS_PER_TASK))
    dealt = rows.select(F.col(ids).alias("ids"), F.col(label).cast("long").alias("label"), F.col(order).alias("place")) \
        .repartition(tasks, F.col("place")).sortWithinPartitions("place").select("ids", "label").persist()
    weights = np.zeros((len(settings), n_pieces + 1, n_classes))
    groups = [[i for i, s in enumerate(settings) if s.batch_size == size] for size in {s.batch_size: 0 for s in settings}]
    cells = ", ".join(f"w{c} double" for c in range(n_classes))

    def run_epoch(start: np.ndarray) -> np.ndarray:
        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            steps, n_rows = [Steps(start[group], [settings[i] for i in group]) for group in groups], 0
            for batch in batches:
                if batch.num_rows:
                    share, labels = SparseRows(batch.column(0), n_pieces), batch.column(1).to_numpy()
                    for step in steps:
                        step.take(share, labels)
                    n_rows += len(labels)
            for group, step in zip(groups, steps) if n_rows else ():
                for number, after in zip(group, step.result() * n_rows):
                    yield pa.RecordBatch.from_pydict({
                        "setting": np.full(len(after), number, np.int32), "piece": np.arange(len(after), dtype=np.int32),
                        **{f"w{c}": after[:, c] for c in range(n_classes)}})

        summed = dealt.mapInArrow(train, f"setting int, piece int, {cells}").groupBy("setting", "piece").agg(
            *(F.sum(f"w{c}").alias(f"w{c}") for c in range(n_classes))).toPandas()
        result = np.zeros_like(start)
        result[summed["setting"], summed["piece"]] = summed.iloc[:, 2:].to_numpy() / n
        return result

    for _ in range(epochs if n else 0):
        weights = run_epoch(weights)
    dealt.unpersist()
    return weights


def linear_logits(weights: np.ndarray, ids: str = "ids") -> Column:
    """Scores of each row, ``array<array<double>>``: one list per setting of ``weights``."""
    n_pieces = weights.shape[1] - 1

    @F.pandas_udf("array<array<double>>")
    def score(lists: pd.Series) -> pd.Series:
        if not len(lists):
            return pd.Series([], dtype=object)
        rows = SparseRows(pa.array(lists, pa.list_(pa.int32())), n_pieces)
        scores = np.stack([logits_of(w, *rows.part(0, len(lists))) for w in weights], axis=1)
        return pd.Series([list(s) for s in scores])

    return score.asNondeterministic()(F.col(ids))
