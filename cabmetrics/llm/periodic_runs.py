"""Stretches of a text that repeat themselves, such as a phrase said over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal), at least ``2 q`` and ``SHORTEST`` words long, that no neighbouring word
extends.  ``collapsed`` texts keep the first ``q`` words of each run.

Periods below ``SCANNED`` are found by comparing the text with itself at each
lag.  Longer ones are sought scale by scale.  At a scale with blocks of ``b``
words, periods from ``2 b`` to ``4 b`` are sought: a block is a minimizer if its
hash is the least in some window of ``b`` blocks, and inside a run the
minimizers repeat at the period's distance.  Two equal minimizers so far apart
are a seed, which is extended to both sides.  Blocks inside a run with a period
of ``b / 4`` or less are no minimizers, since they equal too many others.  A
stretch made of such blocks alone lies in one of those runs, and its repetition
in the next with the same period; seeds where two of them meet find it.

The texts of a batch are searched together, end to end and longest first, with
a word of its own after each.  A scale looks only at texts long enough for it.

A missing or blank text has no words and no runs.  Time and memory grow with a
text's length, not with its square, however repetitive it is.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cabmetrics.llm.words import blocks

#: Fewest words of a run.
SHORTEST = 12
#: Periods below this are found by scanning each lag; a power of two.
SCANNED = 32
#: Texts are searched together until they have this many characters.
BLOCK_CHARACTERS = 1 << 21
HIGHEST = np.iinfo(np.uint64).max


def block_hashes(codes: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Hashes of the blocks of 1, 2, 4, ... words at each place, as far as texts are long enough for two of them.

    ``lengths`` are those of the texts with the word after each, longest first.
    """
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    hashes = [mixed ^ mixed >> np.uint64(29)]
    ends = np.cumsum(lengths)
    while True:
        half = 1 << (len(hashes) - 1)
        long_enough = int(np.searchsorted(-lengths, -4 * half, side="right"))
        size = int(ends[long_enough - 1]) - 2 * half + 1 if long_enough else 0
        if size <= 0:
            return hashes
        left, right = hashes[-1][:size], hashes[-1][half : half + size]
        mixed = (left * np.uint64(0xBF58476D1CE4E5B9) + (right ^ right >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        hashes.append(mixed ^ mixed >> np.uint64(32))


def extended(hashes: list[np.ndarray], at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The widest stretches around the places ``at`` in which each word equals the one ``lag`` words on: starts and ends of both together."""
    start, end = at.copy(), at.copy()
    # The longest blocks may match several times in a row, all shorter ones once more.
    for level in range(len(hashes) - 1, -1, -1):
        block, size = hashes[level], 1 << level
        going = np.arange(len(at))
        while len(going):
            a = end[going]
            going = going[a + lag[going] < len(block)]
            a = end[going]
            going = going[block[a] == block[a + lag[going]]]
            end[going] += size
        going = np.arange(len(at))
        while len(going):
            a = start[going] - size
            going = going[(a >= 0) & (a + lag[going] < len(block))]
            a = start[going] - size
            going = going[block[a] == block[a + lag[going]]]
            start[going] -= size
    return start, end + lag


def scanned_runs(codes: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches with this period that are long enough."""
    same = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, end = edges[::2], edges[1::2] + period
    long_enough = end - start >= max(SHORTEST, 2 * period)
    return start[long_enough], end[long_enough]


def sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest of each ``size`` neighbours, a power of two."""
    step = 1
    while step < size:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def minimizer_seeds(block: np.ndarray, size: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags of equal minimizers ``2 size`` to ``4 size`` words apart, outside ``runs`` of much shorter periods."""
    inside = np.zeros(len(block) + 1, np.int32)
    np.add.at(inside, np.minimum(runs[0], len(block)), 1)
    np.add.at(inside, np.minimum(runs[1] - size + 1, len(block)), -1)
    values = np.where(np.cumsum(inside[:-1]) > 0, HIGHEST, block)
    edge = np.full(size - 1, HIGHEST)
    least = sliding(np.minimum, np.concatenate([edge, values, edge]), size)
    # A place is chosen if it is the least of some window that holds it.
    chosen = np.flatnonzero((sliding(np.maximum, least, size) == values) & (values != HIGHEST))
    chosen = chosen[np.argsort(values[chosen], kind="stable")]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for step in range(1, len(chosen)):
        lag = chosen[step:] - chosen[:-step]
        near = (values[chosen[step:]] == values[chosen[:-step]]) & (lag < 4 * size)
        if not near.any():
            break
        near &= lag >= 2 * size
        found.append((chosen[:-step][near], lag[near]))
    at, lag = map(np.concatenate, zip(*found))
    return at, lag


def meeting_seeds(codes: np.ndarray, runs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags where a run of a much shorter period ends inside or right before the next one of the same period."""
    start, end, period = runs[:, np.lexsort((runs[0], runs[2]))]
    meet = (period[1:] == period[:-1]) & (start[1:] <= end[:-1])
    most = np.minimum(np.minimum(end - start, 4 * size - 1)[:-1], (end - start)[1:])[meet]
    count = np.maximum(most - 2 * size + 1, 0)
    seam, period = np.repeat(end[:-1][meet], count), np.repeat(period[1:][meet], count)
    lag = 2 * size + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = seam - lag
    fits = (codes[at] == codes[seam]) & (codes[at + period - 1] == codes[np.minimum(seam + period - 1, len(codes) - 1)])
    return at[fits], lag[fits]


def find_runs(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Start, end and period (one row each) of all runs in texts laid end to end, longest first, each with a word of its own after it.

    ``codes`` are numbers of the words, equal for equal words; ``lengths`` count the word after each text.
    """
    found = [np.empty((3, 0), np.int64)]
    for period in range(1, min(SCANNED, len(codes))):
        start, end = scanned_runs(codes, period)
        found.append(np.stack([start, end, np.full(len(start), period)]))
    runs = smallest_periods(np.concatenate(found, axis=1))
    hashes = block_hashes(codes, lengths)
    size = SCANNED // 2
    while size.bit_length() <= len(hashes):
        block = hashes[size.bit_length() - 1]
        short = runs[:, (runs[2] <= size // 4) & (runs[1] - runs[0] >= size)]
        seeds = [minimizer_seeds(block, size, short), meeting_seeds(codes, short, size)]
        at, lag = map(np.concatenate, zip(*seeds))
        start, end = extended(hashes, at, lag)
        long_enough = end - start >= 2 * lag
        runs = smallest_periods(np.concatenate([runs, np.stack([start, end, lag])[:, long_enough]], axis=1))
        size *= 2
    return runs


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, by start and end, with its smallest period."""
    runs = runs[:, np.lexsort(runs[::-1])]
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[0, 1:] != runs[0, :-1]) | (runs[1, 1:] != runs[1, :-1])
    return runs[:, new]


def search(texts: list[list[bytes]]) -> list[tuple[np.ndarray, bytes]]:
    """The runs of each text (start, length and period, by start, then period) and its collapsed text."""
    if not texts:
        return []
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) + 1 for i in order], np.int64)
    ends = np.cumsum(lengths)
    numbers: dict[bytes, int] = {}
    words = itertools.chain.from_iterable([*texts[i], b""] for i in order)
    codes = np.fromiter(map(numbers.setdefault, words, itertools.count()), np.int64, int(ends[-1]))
    codes[ends - 1] = -np.arange(1, len(ends) + 1)
    runs = find_runs(codes, lengths)
    runs = runs[:, np.lexsort((runs[2], runs[0]))]
    repeated = np.zeros(len(codes) + 1, np.int64)
    np.add.at(repeated, runs[0] + runs[2], 1)
    np.add.at(repeated, runs[1], -1)
    kept = np.cumsum(repeated) == 0
    first = np.searchsorted(runs[0], np.append(ends - lengths, len(codes)))
    out: list = [None] * len(texts)
    for n, i in enumerate(order):
        start, own = int(ends[n] - lengths[n]), runs[:, first[n] : first[n + 1]]
        rows = np.stack([own[0] - start, own[1] - own[0], own[2]], axis=1)
        left = itertools.compress(texts[i], kept[start : ends[n] - 1].tolist()) if len(rows) else texts[i]
        out[i] = rows, b" ".join(left)
    return out


def periodic_runs(text: Column) -> Column:
    """The ``runs`` of a text (``start``, ``length`` and ``period`` in words, by start, then period) and its ``collapsed`` text."""

    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for block in blocks(texts, BLOCK_CHARACTERS):
            rows += [(*runs.T, left.decode()) for runs, left in search([t.encode().split() for t in block])]
        return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    both = found(text)
    return F.struct(
        F.arrays_zip(both["start"], both["length"], both["period"]).alias("runs"), both["collapsed"].alias("collapsed")
    )
