"""Approximate jobs stay within their stated error against exact brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cabmetrics.operators.kpis import with_ratios
from cabmetrics.plans import cleaning_jobs as C, kpi_jobs as K
from cabmetrics.plans.context import TripContext


def rank_window(sorted_values: np.ndarray, value: float) -> tuple[int, int]:
    """1-based positions (first, last) that ``value`` occupies in ``sorted_values``."""
    lo = int(np.searchsorted(sorted_values, value, side="left")) + 1
    hi = int(np.searchsorted(sorted_values, value, side="right"))
    return lo, hi


def within(sorted_values: np.ndarray, value: float, target: float, tol: float) -> bool:
    """``value`` occurs in the data at some position within ``tol`` of ``target``."""
    lo, hi = rank_window(sorted_values, value)
    return hi >= lo and lo <= target + tol and hi >= target - tol


def test_approx_fences_are_data_values_within_the_rank_tolerance(spark, data_root):
    tables = f"{data_root}/sf0.01"
    ctx = TripContext(spark, tables)
    rows = {r["column"]: r for r in C.approx_iqr_fences(spark, tables).collect()}
    inputs = {"trip_distance": ctx.cleaning.validated, "fare_amount": ctx.cleaning.after_distance}
    for column, df in inputs.items():
        values = np.sort(np.array([r[0] for r in df.select(column).collect()], dtype=float))
        n = len(values)
        r = rows[column]
        assert r["n"] == n
        for q, p in ((r["q1"], 0.25), (r["q3"], 0.75)):
            assert within(values, q, p * n, 0.01 * n)
        assert r["lower"] == r["q1"] - 1.5 * (r["q3"] - r["q1"])
        assert r["upper"] == r["q3"] + 1.5 * (r["q3"] - r["q1"])


def test_approx_zone_quantiles_within_the_rank_tolerance(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {(r["Zone"], r["Borough"]): r for r in K.approx_zone_fare_quantiles(spark, tables).collect()}
    trips = with_ratios(TripContext(spark, tables).eligible).select("Zone", "Borough", "fare_per_mile").toPandas()
    assert len(got) == trips.groupby(["Zone", "Borough"]).ngroups
    for (zone, borough), g in trips.groupby(["Zone", "Borough"]):
        values = np.sort(g.fare_per_mile.to_numpy())
        n = len(values)
        r = got[(zone, borough)]
        assert r["trip_count"] == n
        assert within(values, r["median_fare_per_mile"], 0.5 * n, 0.01 * n + 1)
        assert within(values, r["p90_fare_per_mile"], 0.9 * n, 0.01 * n + 1)


def test_approx_distinct_destinations_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = {r["LocationID"]: r for r in K.approx_distinct_destinations(spark, tables).collect()}
    exact = (
        TripContext(spark, tables)
        .trusted.where(F.col("LocationID").isNotNull())
        .groupBy("LocationID")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.trim("dropoff_location_id")).alias("d"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["LocationID"]]
        assert g["trip_count"] == r["n"]
        if r["d"] < 20:
            assert g["distinct_dropoffs"] == r["d"]
        else:
            assert abs(g["distinct_dropoffs"] - r["d"]) <= round(0.05 * r["d"])


def test_approx_trusted_layer_differs_from_the_exact_one_only_near_the_fences(spark, data_root):
    tables = f"{data_root}/sf0.01"
    exact = TripContext(spark, tables)
    approx = TripContext(spark, tables, exact=False)
    a = approx.trusted.count()
    e = exact.trusted.count()
    assert abs(a - e) <= 0.02 * e
    for got, want in zip(approx.cleaning.fences, exact.cleaning.fences):
        assert abs(got.q1 - want.q1) <= 0.01 * want.q1 and abs(got.q3 - want.q3) <= 0.01 * want.q3
    assert approx.cleaning.rule_rejects == exact.cleaning.rule_rejects
