"""Odd combinations, demand levels, hub scores and surges against plain versions of each."""

from __future__ import annotations

from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from cabmetrics.operators.combinations import core_distances
from cabmetrics.operators.hubs import hub_scores
from cabmetrics.operators.levels import level_starts
from cabmetrics.operators.positions import value_at_place
from cabmetrics.plans import kpi_jobs, movement_jobs


def core_by_sorting(x: np.ndarray) -> np.ndarray:
    core = np.ones(len(x), dtype=bool)
    while True:
        off = x - x[core].mean(axis=0)
        covariance = off[core].T @ off[core] / core.sum()
        odd = np.einsum("ij,jk,ik->i", off, np.linalg.inv(covariance), off)
        nearest = odd <= np.sort(odd)[-(-len(x) * 9 // 10) - 1]
        if (nearest == core).all():
            return odd
        core = nearest


def test_trip_odd_only_in_combination_is_found(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=2000)
    rows = [(i, float(v), float(v + e)) for i, (v, e) in enumerate(zip(x, rng.normal(scale=0.1, size=2000)))]
    points = spark.createDataFrame([*rows, (-1, 1.5, -1.5)], "id long, a double, b double").persist()
    assert [r.id for r in core_distances(points, ["a", "b"]).where("oddness > 25").collect()] == [-1]


@pytest.mark.parametrize("rows", [[], [(1.0, 2.0)] * 5, [(float(i), 2.0 * i) for i in range(30)]])
def test_measures_without_spread_of_their_own_give_no_rows(spark, rows):
    assert core_distances(spark.createDataFrame(rows, "a double, b double"), ["a", "b"]).count() == 0


def test_value_at_place_equals_sorting(spark):
    values = [0.0, 1e-300, 1.0, 1.0, 1.0, 1.0 + 2**-52, 7.5, 1e300]
    df = spark.createDataFrame([(v,) for v in reversed(values)], "v double")
    assert [value_at_place(df, "v", i, 3) for i in (0, 1, 4, 5, 7)] == [values[i] for i in (0, 1, 4, 5, 7)]


def split_by_trying(counts: np.ndarray, shortest: int) -> list[int]:
    n = len(counts)
    penalty = np.mean(np.diff(counts) ** 2) * np.log(n)
    best = []
    for more in range(n // shortest):
        for cuts in combinations(range(shortest, n - shortest + 1), more):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= shortest:
                cost = sum(((counts[a:b] - counts[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                best.append((round(cost + more * penalty, 6), more, edges[:-1]))
    return min(best)[2]


def test_levels_equal_the_best_of_all_splits():
    rng = np.random.default_rng(3)
    for _ in range(60):
        levels = np.repeat(rng.integers(0, 12, size=4), rng.integers(2, 6, size=4))
        counts = (levels + rng.integers(0, 3, size=len(levels))).astype(float)
        if len(counts) >= 6:
            assert level_starts(counts, 3) == split_by_trying(counts, 3)


def test_levels_of_odd_series():
    assert level_starts(np.full(100, 4.0), 14) == [0]
    assert level_starts(np.repeat([1.0, 9.0], 14), 14) == [0, 14]
    assert level_starts(np.repeat([1.0, 9.0], [13, 14]), 14) == [0]
    assert level_starts(np.array([3.0]), 14) == [0]


def solved_scores(flows: dict[tuple[int, int], int]) -> dict[int, float]:
    places = sorted({p for pair in flows for p in pair})
    at, n = {p: i for i, p in enumerate(places)}, len(places)
    moves = np.zeros((n, n))
    for (start, goal), trips in flows.items():
        moves[at[goal], at[start]] = trips
    leaving = moves.sum(axis=0)
    moves = np.where(leaving > 0, moves / np.where(leaving > 0, leaving, 1), 1 / n)
    return dict(zip(places, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


def test_hub_scores_solve_their_equations(spark, data_root):
    # Made-up flows: a dead end, a place without arrivals, trips within a place, two places apart.
    small = {(1, 2): 5, (2, 3): 1, (1, 1): 2, (4, 1): 7, (8, 9): 1, (9, 8): 1}
    df = spark.createDataFrame([(*pair, n) for pair, n in small.items()], "start int, goal int, trips long")
    scores = {r.place: r.score for r in hub_scores(df).collect()}
    assert scores == pytest.approx(solved_scores(small), abs=1e-10)
    assert hub_scores(df.limit(0)).count() == 0

    tables = f"{data_root}/sf0.01"
    flows = {(r.pickup_id, r.dropoff_id): r.trip_count for r in kpi_jobs.pickup_dropoff_flows(spark, tables).collect()}
    ranked = movement_jobs.zone_flow_rank(spark, tables).collect()
    expected = solved_scores(flows)
    assert {r.LocationID: r.flow_score for r in ranked} == pytest.approx(expected, abs=1e-10)
    rounded = [round(s, 9) for s in expected.values()]
    assert all(r.flow_rank == 1 + sum(s > round(r.flow_score, 9) for s in rounded) for r in ranked)
