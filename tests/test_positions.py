"""Quartiles and positions found range by range, against numpy and a full sort."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType

from cabmetrics.operators import outliers
from cabmetrics.operators.positions import values_at, with_rows_below
from cabmetrics.plans.context import TripContext
from cabmetrics.sources.checks import usable


def test_quartiles_of_a_million_distinct_doubles(spark):
    values = spark.range(1_000_000).select((F.exp(F.rand(3) * 9) - 50).alias("v")).persist()
    fences = outliers.fit_fences(values, "v")
    known = values.toPandas()["v"].to_numpy()
    assert fences.n == len(known) and len(np.unique(known)) > outliers.FEW_VALUES
    assert [fences.q1, fences.q3] == pytest.approx(np.quantile(known, [0.25, 0.75]), rel=1e-14)


@pytest.mark.parametrize("values", [[5.0], [1.0, 2.0], [3.0] * 9 + [4.0], [-1.0, 0.0, 1e300, 2.0, float("inf")], [1, 1, 2, 2, 3, 3, 8.0]])
@pytest.mark.parametrize("ranges", [2, 5, 1000])
def test_values_at_shares_of_small_inputs(spark, values, ranges):
    rows = spark.createDataFrame([(float(v), 2) for v in values] + [(None, 7)], "v double, w long")
    n, found = values_at(rows, "v", "w", (0.0, 0.25, 0.5, 0.75), ranges)
    assert n == 2 * len(values)
    assert found == pytest.approx(np.quantile(np.repeat(values, 2), [0.0, 0.25, 0.5, 0.75]))
    assert values_at(rows.limit(0), "v", "w", (0.5,), ranges) == (0, [None])


def test_rows_below_equal_a_full_sort(spark):
    rng = np.random.default_rng(1)
    counts = {float(v): int(n) for v, n in zip(rng.normal(size=400), rng.integers(1, 90, 400))}
    rows = spark.createDataFrame(list(counts.items()), "v double, n long")
    got = {r["v"]: r["below"] for r in with_rows_below(rows, "v", "n", 7).collect()}
    assert got == {v: sum(n for u, n in counts.items() if u < v) for v in counts}


def test_both_ways_give_the_trips_the_same_fences(spark, data_root, monkeypatch):
    few = TripContext(spark, f"{data_root}/sf0.01").cleaning
    monkeypatch.setattr(outliers, "FEW_VALUES", 0)
    many = TripContext(spark, f"{data_root}/sf0.01").cleaning
    assert many.fences == few.fences and many.rule_rejects == few.rule_rejects


def test_times_need_a_timestamp_and_ids_any_number():
    assert not usable("time", DateType()) and usable("number", DoubleType())
