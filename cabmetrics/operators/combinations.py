"""Rows whose measures are odd together, though each may be normal by itself.

Squared Mahalanobis distances are taken from a core of rows.  The core starts
as all rows and is replaced by the rows nearest to it until it stays the same,
so odd rows do not widen the spread that they are measured by.  Each step reads
the rows a few times and brings back sums and counts only.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.operators.positions import value_at_place


def _moments(df: DataFrame, columns: list[str], core: Column, about: np.ndarray, *extra: Column):
    """Mean and covariance of the ``core`` rows, summed as differences from ``about``, and ``extra`` aggregates."""
    off = [F.when(core, F.col(c) - F.lit(float(a))) for c, a in zip(columns, about)]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    row = df.agg(*[F.avg(o) for o in off], *[F.avg(off[i] * off[j]) for i, j in pairs], *extra)
    values = list(row.first())
    shift = np.array(values[: len(columns)], dtype=float)
    covariance = np.empty((len(columns),) * 2)
    for (i, j), product in zip(pairs, values[len(columns):]):
        covariance[i, j] = covariance[j, i] = product - shift[i] * shift[j]
    return about + shift, covariance, values[len(columns) + len(pairs):]


def _squared_distance(columns: list[str], mean: np.ndarray, covariance: np.ndarray) -> Column | None:
    """Squared Mahalanobis distance; None if the covariance has no inverse."""
    spread = np.sqrt(np.clip(np.diag(covariance), 0, None))
    if not (spread > 1e-12 * (1 + np.abs(mean))).all():
        return None
    if np.linalg.eigvalsh(covariance / np.outer(spread, spread))[0] < 1e-12:
        return None
    weights = np.linalg.inv(np.linalg.cholesky(covariance))
    total = F.lit(0.0)
    for i, row in enumerate(weights):
        part = F.lit(0.0)
        for c, m, w in list(zip(columns, mean, row))[: i + 1]:
            part = part + (F.col(c) - F.lit(float(m))) * F.lit(float(w))
        total = total + part * part
    return total


def core_distances(df: DataFrame, columns: list[str], share: float = 0.9, name: str = "oddness") -> DataFrame:
    """``df`` with each row's squared distance from the core, which holds ``share`` of the rows.

    Rows as far away as the last one of the core belong to it too.  No rows
    come back if the ``columns`` (doubles without NULL) depend on each other,
    so that their covariance has no inverse.  ``df`` is read many times.
    """
    nothing = df.withColumn(name, F.lit(None).cast("double")).limit(0)
    n = df.count()
    if not n:
        return nothing
    last = math.ceil(Fraction(str(share)) * n) - 1
    core = F.lit(True)
    mean, _, _ = _moments(df, columns, core, np.zeros(len(columns)))
    mean, covariance, _ = _moments(df, columns, core, mean)
    while True:
        distance = _squared_distance(columns, mean, covariance)
        if distance is None:
            return nothing
        measured = df.withColumn(name, distance)
        nearest = distance <= F.lit(value_at_place(measured, name, last))
        mean, covariance, (moved,) = _moments(df, columns, nearest, mean, F.count_if(nearest != core))
        if not moved:
            return measured
        core = nearest
