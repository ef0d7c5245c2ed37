"""Whitening of embeddings: leading principal components scaled to unit variance.

Sums and covariance come from Spark; what is left is one small symmetric
matrix, as wide as a vector is long.  Its leading eigenvalues are found by
slicing the spectrum: the signs in an LDLᵀ factorisation of ``V - s I`` tell
how many eigenvalues lie above ``s``.  Halving an interval isolates the k-th
eigenvalue, Rayleigh quotient iteration then finds it with its vector, and two
more counts certify that it is the k-th and not a neighbour.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS = float(np.finfo(float).eps)
# The pivot choice that bounds the growth of an indefinite factorisation.
PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix above ``shift``, from the inertia of its LDLᵀ factor."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        size = np.abs(a)
        i = int(np.argmax(size.diagonal()))
        r, c = divmod(int(np.argmax(size)), len(a))
        if size[i, i] >= PIVOT * size[r, c]:
            if size[i, i] == 0.0:
                return above
            pivots = [i]
            above += int(a[i, i] > 0)
        else:  # a pivot block of two has one eigenvalue of each sign
            pivots = [r, c]
            above += 1
        rest = np.delete(np.arange(len(a)), pivots)
        side = a[np.ix_(rest, pivots)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivots, pivots)], side.T)
    return above


def _inverse_step(matrix: np.ndarray, shift: float, x: np.ndarray, size: float) -> np.ndarray:
    """``(matrix - shift I)⁻¹ x``, with the shift moved a little where that has no finite answer."""
    eye = np.eye(len(matrix))
    try:
        y = np.linalg.solve(matrix - shift * eye, x)
        if np.isfinite(y).all():
            return y
    except np.linalg.LinAlgError:
        pass
    return np.linalg.solve(matrix - (shift + 8 * EPS * size) * eye, x)


def _refine(matrix: np.ndarray, low: float, high: float, found: np.ndarray, size: float) -> tuple[float, np.ndarray] | None:
    """An eigenpair between ``low`` and ``high`` by Rayleigh quotient iteration, or None if it runs off."""
    d = len(matrix)
    x, shift = np.random.default_rng(len(found)).standard_normal(d), (low + high) / 2
    for step in range(50):
        x -= found.T @ (found @ x)
        x /= np.linalg.norm(x)
        value = float(x @ matrix @ x)
        if step > 2:
            if not low <= value <= high:
                return None
            if np.linalg.norm(matrix @ x - value * x) <= 4 * d * EPS * size:
                return value, x
            shift = value
        x = _inverse_step(matrix, shift, x, size)
    return None


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a positive semidefinite matrix, falling, and their unit vectors as rows.

    Eigenvalues that are zero up to rounding are left out.  The largest entry
    of each vector is positive.  Equal eigenvalues share an arbitrary basis.
    """
    d, size = len(matrix), float(np.trace(matrix))
    near = 8 * d * EPS * size
    counts: dict[float, int] = {}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(matrix, shift)
        return counts[shift]

    values, vectors = [], np.zeros((0, d))
    for k in range(1, min(wanted, above(near) if size > 0 else 0) + 1):
        low = max(s for s, n in counts.items() if n >= k)
        high = min([s for s, n in counts.items() if n < k], default=size + near)
        pair = None
        while pair is None:
            alone = above(low) == k and (k == 1 or above(high) == k - 1)
            if alone or high - low <= near:
                pair = _refine(matrix, low - near, high + near, vectors, size)
                if pair and not (above(pair[0] - near) >= k > above(pair[0] + near)):
                    pair = None
                if pair is None and high - low <= near:
                    raise ArithmeticError(f"eigenvalue {k} does not converge")
            if pair is None:
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= k else (low, middle)
        x = pair[1] * np.sign(pair[1][np.argmax(np.abs(pair[1]))])
        values.append(pair[0])
        vectors = np.vstack([vectors, x])
    return np.array(values), vectors


def fixed_point(vector: str | Column, scale: int = 256) -> Column:
    """``floor(scale * c)`` of each entry as a long; null for a null vector or one with a null or non-finite entry."""
    v = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return F.when(usable, F.transform(v, lambda c: F.floor(c.cast("double") * scale)))


@dataclass
class Whitening:
    """What whitening needs to know of the vectors it was fitted on."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: list[float]
    identity_error: float

    def apply(self, vector: str) -> Column:
        """The whitened components of each vector, strongest first; null for a null vector."""
        n, sums, scaled = self.n, np.array(self.sums, np.int64), _scaled(self)

        @F.pandas_udf("array<double>")
        def whiten(vectors: pd.Series) -> pd.Series:
            out = pd.Series([None] * len(vectors), dtype=object)
            known = np.flatnonzero(vectors.notna())
            if len(known):
                rows = centred(vectors.iloc[known].tolist(), n, sums) @ scaled.T
                for i, row in zip(known, rows):
                    out.iat[i] = row
            return out

        return whiten(F.col(vector))


def _scaled(model: Whitening) -> np.ndarray:
    return model.components / np.sqrt(model.eigenvalues)[:, None]


def matrix_of(vectors: list | pa.ListArray, d: int) -> np.ndarray:
    """Vectors as rows; one shorter than ``d`` ends in zeros."""
    if isinstance(vectors, pa.ListArray):
        if (np.diff(vectors.offsets) == d).all():
            return vectors.flatten().to_numpy().reshape(-1, d)
        vectors = vectors.to_pylist()
    if all(len(v) == d for v in vectors):
        return np.array(vectors, np.int64).reshape(-1, d)
    return np.array([np.pad(np.asarray(v, np.int64), (0, d - len(v))) for v in vectors], np.int64).reshape(-1, d)


def centred(vectors: list | pa.ListArray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n`` of each vector, rounded once."""
    return (matrix_of(vectors, len(sums)) * n - sums) / n


def summed(fit: DataFrame, part: Callable[[pa.ListArray], np.ndarray], kind: str, cells: int) -> np.ndarray:
    """The sum over all vectors of an array with ``cells`` entries that ``part`` computes for a batch of them."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch.column(0)).ravel() for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"cell": np.arange(cells, dtype=np.int32), "v": total})

    table = np.zeros(cells, np.int64 if kind == "long" else float)
    for cell, v in fit.mapInArrow(partial, f"cell int, v {kind}").groupBy("cell").agg(F.sum("v")).collect():
        table[cell] = v
    return table


def fit_whitening(fit: DataFrame, vector: str, components: int = 4) -> Whitening:
    """Mean, covariance and leading components of the integer vectors in ``fit``, each row counted once.

    ``fit`` is read several times and should be stored.  Null vectors are
    passed over; vectors shorter than the longest one end in zeros.  Fewer
    components come back where fewer directions have any variance: none for an
    empty table or equal vectors.
    """
    fit = fit.select(vector).where(F.col(vector).isNotNull())
    n, d = fit.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size(vector)), F.lit(0))).first()
    sums = summed(fit, lambda rows: matrix_of(rows, d).sum(axis=0), "long", d)

    def products(rows: pa.ListArray) -> np.ndarray:
        x = centred(rows, n, sums)
        return x.T @ x

    covariance = summed(fit, products, "double", d * d).reshape(d, d) / max(n, 1)
    values, vectors = leading_eigenpairs((covariance + covariance.T) / 2, components)
    model = Whitening(n, sums.tolist(), values, vectors, (values / max(np.trace(covariance), EPS)).tolist(), 0.0)
    k, scaled = len(values), _scaled(model)

    def moments(rows: pa.ListArray) -> np.ndarray:
        w = centred(rows, n, sums) @ scaled.T
        return np.vstack([w.sum(axis=0), w.T @ w])

    if k:
        mean, *square = summed(fit, moments, "double", (k + 1) * k).reshape(k + 1, k) / n
        model.identity_error = float(np.abs(np.array(square) - np.outer(mean, mean) - np.eye(k)).max())
    return model
