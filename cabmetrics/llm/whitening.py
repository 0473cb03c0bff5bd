"""Whitened embeddings: centred vectors along their principal components, each with variance one.

Components are fitted on each distinct vector once.  Tasks reduce the centred
rows block by block to small triangular factors, which further tasks reduce to
one.  The driver brings that factor to two diagonals with Householder
reflections, finds its singular values with the shifted quotient-difference
algorithm (dqds), which keeps even small ones accurate, and the component of
each from the factorisation twisted where its vector is largest.  No product of
the data with itself is formed, so no digits are lost to squaring.

Entries become whole numbers first, so counts, sums and deviations are exact.
Vectors that are missing or hold missing or non-finite entries are left out, and
so are those of another length than most.  Directions in which the vectors do
not vary have no component: with a single distinct vector there is no row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.plans.output import persist_table

#: Tasks that combine the factors of all others before the last one.
COMBINERS = 16
EPS = float(np.finfo(float).eps)


def complete(vector: Column) -> Column:
    """True for vectors with finite entries only."""
    return vector.isNotNull() & F.forall(vector, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))


def whole_numbers(vector: Column, steps: int) -> Column:
    """Each entry in steps of ``1 / steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for length, own in batch["x"].groupby(batch["x"].map(len)):
            sums = np.append(np.stack(own.to_list()).sum(axis=0, dtype=np.int64), len(own))
            totals[length] = totals.get(length, 0) + sums
    for length, sums in totals.items():
        # The number of vectors comes after the last place.
        yield pd.DataFrame({"length": length, "place": np.arange(length + 1), "total": sums})


def _rows(batches: Iterator[pd.DataFrame], mean: np.ndarray) -> Iterator[np.ndarray]:
    """The centred rows of each batch."""
    for batch in batches:
        own = [x for x in batch["x"] if len(x) == len(mean)]
        if own:
            yield np.stack(own) - mean


def _factor(blocks: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
    """The triangular factor of all rows in ``blocks``, one block at a time."""
    factor = None
    for rows in blocks:
        factor = np.linalg.qr(rows if factor is None else np.vstack([factor, rows]), mode="r")
    if factor is not None:
        yield pd.DataFrame({"factor": [factor.tobytes()]})


def _reduce_rows(batches: Iterator[pd.DataFrame], mean: np.ndarray) -> Iterator[pd.DataFrame]:
    return _factor(_rows(batches, mean))


def _reduce_factors(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    return _factor(np.frombuffer(f).reshape(-1, width) for batch in batches for f in batch["factor"])


def _reflection(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns ``x`` onto its first axis; zero if there is nothing to turn."""
    v = x.astype(float)
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonal(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right-hand rotation of a square matrix brought to two diagonals."""
    a, right = factor.copy(), np.eye(len(factor))
    for i in range(len(a)):
        v = _reflection(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i + 2 < len(a):
            v = _reflection(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a matrix with these two diagonals, largest first, by dqds."""
    largest = max(np.max(diagonal**2), np.max(upper**2, initial=0.0))
    if not largest:
        return np.zeros(len(diagonal))
    # Zeros become numbers too small to count, so that nothing is divided by zero.
    q, e = np.maximum(diagonal**2 / largest, 1e-60).tolist(), (upper**2 / largest).tolist()
    found, shifted = [], 0.0
    while q:
        if not e or e[-1] <= EPS**2 * (shifted + q[-1]):
            found.append(shifted + q.pop())
            e = e[:-1]
            continue
        # The inverses of the unshifted differences add up to those of all values left, so the least value is no smaller than this.
        d, inverses = q[0], 1 / q[0]
        for i in range(len(e)):
            d *= q[i + 1] / (d + e[i])
            inverses += 1 / max(d, 1e-60)
        shift = (1 - 8 * len(q) * EPS) / inverses
        while True:
            new_q, new_e, d = [], [], q[0] - shift
            for i in range(len(e)):
                total = d + e[i]
                if d < 0 or total <= 0:
                    break
                ratio = q[i + 1] / total
                new_q.append(total)
                new_e.append(e[i] * ratio)
                d = d * ratio - shift
            if d >= 0 and len(new_e) == len(e):
                break
            shift = shift / 2 if shift > 1e-60 else 0.0
        q, e, shifted = [*new_q, max(d, 1e-60)], new_e, shifted + shift
    return largest * np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """The right singular vector for a squared singular ``value``.

    The matrix is factorised from the top and from the bottom; both meet at
    the row where the remainder is smallest, and the vector follows from there.
    """
    tiny = 1e-300 + EPS**2 * value
    n, square = len(diagonal), np.where(diagonal == 0, tiny, diagonal**2)
    ratio = upper * diagonal[:-1] / square[:-1]
    down, up = np.zeros(n), np.zeros(n)
    top, bottom = np.zeros(n), np.zeros(n)
    top[0] = -value
    for i in range(n - 1):
        pivot = top[i] + square[i]
        down[i] = square[i] * ratio[i] / (pivot if abs(pivot) > tiny else tiny)
        top[i + 1] = down[i] * ratio[i] * top[i] - value
    bottom[-1] = square[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = square[i] * ratio[i] ** 2 + bottom[i + 1]
        share = square[i] / (pivot if abs(pivot) > tiny else tiny)
        up[i] = ratio[i] * share
        bottom[i] = bottom[i + 1] * share - value
    twist = int(np.argmin(np.abs(top + bottom + value)))
    z = np.zeros(n)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def leading_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal right singular vectors (columns) for the leading squared singular ``values``."""
    found = np.empty((len(diagonal), 0))
    for value in values:
        z = twisted_vector(diagonal, upper, value)
        apart = z - found @ (found.T @ z)
        if np.linalg.norm(apart) < 0.99:
            # An equal value's vector again: take what else belongs to that value.
            matrix = np.diag(diagonal) + np.diag(upper, 1)
            matrix = matrix.T @ matrix - value * (1 + 8 * EPS) * np.eye(len(z))
            apart = np.random.default_rng(found.shape[1]).normal(size=len(z))
            for _ in range(4):
                apart -= found @ (found.T @ apart)
                apart = np.linalg.solve(matrix, apart / np.linalg.norm(apart))
            apart -= found @ (found.T @ apart)
        apart /= np.linalg.norm(apart)
        apart -= found @ (found.T @ apart)
        found = np.column_stack([found, apart / np.linalg.norm(apart)])
    return found


@dataclass
class Whitening:
    """Number of distinct vectors, sums of their entries, the directions (columns, scaled to variance one) and the share of variance of each."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)


def fit(distinct: DataFrame, components: int) -> Whitening:
    """Fit up to ``components`` directions on the vectors of whole numbers in ``x``."""
    counted = distinct.mapInPandas(_sums, "length int, place int, total long")
    sums = counted.groupBy("length", "place").agg(F.sum("total").alias("total")).toPandas()
    if not sums["length"].any():
        return Whitening(0, np.zeros(0, np.int64), np.empty((0, 0)), np.empty(0))
    most = sums[(sums["place"] == sums["length"]) & (sums["length"] > 0)].sort_values(["total", "length"]).iloc[-1]
    n, width = int(most["total"]), int(most["length"])
    own = sums[sums["length"] == width].sort_values("place")["total"].to_numpy(np.int64)[:-1]
    factors = (
        distinct.mapInPandas(partial(_reduce_rows, mean=own / n), "factor binary")
        .repartition(COMBINERS)
        .mapInPandas(partial(_reduce_factors, width=width), "factor binary")
        .repartition(1)
        .mapInPandas(partial(_reduce_factors, width=width), "factor binary")
    )
    factor = np.frombuffer(factors.first()["factor"]).reshape(-1, width)
    factor = np.vstack([factor, np.zeros((width - len(factor), width))])
    diagonal, upper, right = bidiagonal(factor)
    values = squared_singular_values(diagonal, upper)
    leading = values[:components][values[:components] > values[0] * (width * EPS) ** 2]
    vectors = right @ leading_vectors(diagonal, upper, leading)
    return Whitening(n, own, vectors / np.sqrt(leading / n), leading / (factor**2).sum() if len(leading) else leading)


def _products(batches: Iterator[pd.DataFrame], model: Whitening) -> Iterator[pd.DataFrame]:
    total = 0.0
    for rows in _rows(batches, model.mean):
        white = rows @ model.directions
        total = total + white.T @ white
    if not np.isscalar(total):
        yield pd.DataFrame({"place": np.arange(total.size), "total": total.ravel()})


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    size = model.directions.shape[1]
    if not size:
        return 0.0
    sums = distinct.mapInPandas(partial(_products, model=model), "place int, total double").groupBy("place").sum("total").toPandas()
    covariance = sums.sort_values("place").iloc[:, 1].to_numpy().reshape(size, size) / model.n
    return float(np.abs(covariance - np.eye(size)).max())


def whitened(x: Column, model: Whitening) -> Column:
    """``deviation`` (the exact sum of ``(n x - sums)`` squared, missing where it exceeds a long) and ``white``, the place on each component."""

    @F.pandas_udf("deviation long, white array<double>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        rows = np.stack(vectors.to_list()) if len(vectors) else np.empty((0, len(model.sums)), np.int64)
        from_mean = model.n * rows - model.sums
        # Whole numbers wrap around, so a sum that fits is right whatever happened on the way.
        deviation = pd.Series((from_mean * from_mean).sum(axis=1)).astype("Int64")
        rough = ((float(model.n) * rows - model.sums.astype(float)) ** 2).sum(axis=1)
        deviation[rough >= 2.0**63] = pd.NA
        return pd.DataFrame({"deviation": deviation, "white": [*((rows - model.mean) @ model.directions)]})

    return project(x)


def whiten(embeddings: DataFrame, key: str, vector: str, components: int = 4, steps: int = 256) -> DataFrame:
    """A row for every complete vector and component: ``key``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``."""
    rows = embeddings.filter(complete(F.col(vector))).select(F.col(key), whole_numbers(F.col(vector), steps).alias("x"))
    distinct = persist_table(embeddings.sparkSession, rows.select("x").distinct(), "whitening", "distinct")
    model = fit(distinct, components)
    error = identity_error(distinct, model)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (
        rows.filter(F.size("x") == len(model.sums))
        .select(key, whitened(F.col("x"), model).alias("w"))
        .select(key, F.col("w.deviation").alias("deviation"), F.posexplode("w.white").alias("place", "whitened"))
        .select(
            key,
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
