"""Periods of a daily series between which its level changes."""

from __future__ import annotations

import numpy as np


def level_starts(counts: np.ndarray, shortest: int) -> list[int]:
    """First positions of the periods that fit ``counts`` at the least cost.

    The cost is the squared distance of all counts from their period's mean,
    plus ``2 * v * ln(len(counts))`` for every period after the first, where
    ``v`` is half the mean squared step between neighbours.  Every period has at
    least ``shortest`` counts.  Of equal costs the fewest periods win, then the
    earliest second start, and so on.

    The best split of each tail of the series is found from those of the shorter
    tails, so all splits are covered.
    """
    n = len(counts)
    if n < 2 * shortest:
        return [0]
    centred = counts - counts.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(c)]) for c in (centred, centred**2))
    penalty = np.mean(np.diff(counts) ** 2) * np.log(n)
    cost, periods, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    cost[n] = -penalty
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        within = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(within, 0) + penalty + cost[ends]
        least = total.min()
        tied = ends[total <= least + 1e-9 * abs(least) + 1e-12 * squares[n]]
        end = tied[np.argmin(periods[tied])]  # the first of the fewest
        cost[start], periods[start], following[start] = total[end - start - shortest], periods[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts
