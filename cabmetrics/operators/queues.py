"""First-in, first-out queues over events that are cut into time slots.

Waiting cabs form a queue in each zone.  A dropoff adds a cab, a pickup takes
the one that has waited longest, and a cab that waits longer than ``patience``
leaves.  How many cabs wait at the end of a slot depends on how many waited at
its start only through a sum that is held between two bounds.  So all slots are
summarised at once, the summaries of a zone are run through in order (one small
row per slot), and with the numbers known all slots are worked off at once.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.plans.output import persist_table

NOBODY = 1 << 60


def _lines(drops: np.ndarray, picks: np.ndarray, patience: int) -> list[tuple[int, int, int]]:
    """Each pickup in order: its time, how many cabs had left for lack of patience, and how many had come."""
    drops = sorted(drops)
    return [(t, bisect.bisect_left(drops, t - patience), bisect.bisect_right(drops, t)) for t in sorted(picks)]


def _summary(drops: np.ndarray, picks: np.ndarray, earlier: int, patience: int) -> tuple[int, int, int]:
    """What a slot makes of the number waiting at its start: ``max(min(waiting + more, most), least)``."""
    # After each pickup the next cab in line is min(max(next + step, low), high).
    step, low, high = 0, -NOBODY, NOBODY
    for _, left, here in _lines(drops, picks, patience):
        step, low, high = step + 1, max(low + 1, left + 1), min(max(high + 1, left + 1), here)
    return len(drops) - earlier - step, len(drops) - high, len(drops) - low


def _served(drops: np.ndarray, picks: np.ndarray, line: int, patience: int) -> tuple[int, int]:
    """Pickups that found a cab, and how long these cabs had waited; ``line`` is the first cab still there."""
    served, waited, in_order = 0, 0, sorted(drops)
    for t, left, here in _lines(drops, picks, patience):
        line = max(line, left)
        if line < here:
            served, waited, line = served + 1, waited + t - int(in_order[line]), line + 1
    return served, waited


def _in_order(slots: pd.DataFrame) -> pd.DataFrame:
    """The number of cabs waiting at the start of each slot of a zone."""
    slots, waiting, found = slots.sort_values("slot"), 0, []
    for earlier, more, least, most in slots[["earlier", "more", "least", "most"]].itertuples(index=False):
        # Only cabs that came within the last slot can still be there.
        waiting = min(waiting, earlier)
        found.append(waiting)
        waiting = max(min(waiting + more, most), least)
    return slots[["zone", "slot"]].assign(waiting=found)


def waiting_times(events: DataFrame, patience: int) -> DataFrame:
    """Per ``zone`` and ``slot`` of ``patience`` microseconds: ``pickups``, those ``served`` by a waiting cab, and the microseconds these cabs ``waited``.

    ``events`` hold ``zone``, ``at`` (microseconds) and ``pickup`` (true or
    false).  One row holds the events of one zone in two slots at most.
    """

    @F.pandas_udf("more long, least long, most long")
    def summary(drops: pd.Series, picks: pd.Series, earlier: pd.Series) -> pd.DataFrame:
        rows = [_summary(*slot, patience) for slot in zip(drops, picks, earlier)]
        return pd.DataFrame(rows, columns=["more", "least", "most"], dtype="int64")

    @F.pandas_udf("served long, waited long")
    def serve(drops: pd.Series, picks: pd.Series, line: pd.Series) -> pd.DataFrame:
        rows = [_served(*slot, patience) for slot in zip(drops, picks, line)]
        return pd.DataFrame(rows, columns=["served", "waited"], dtype="int64")

    own = F.floor(F.col("at") / patience)
    # A cab may be taken in the slot after the one it came in.
    visits = F.when(F.col("pickup"), F.array(own)).otherwise(F.array(own, own + 1))
    slots = (
        events.select("zone", "at", "pickup", own.alias("own"), F.explode(visits).alias("slot"))
        .groupBy("zone", "slot")
        .agg(
            F.collect_list(F.when(~F.col("pickup"), F.col("at"))).alias("drops"),
            F.collect_list(F.when(F.col("pickup"), F.col("at"))).alias("picks"),
            F.count_if(F.col("own") < F.col("slot")).alias("earlier"),
        )
    )
    slots = persist_table(events.sparkSession, slots, "waiting_times", "slots")
    starts = (
        slots.select("zone", "slot", "earlier", summary("drops", "picks", "earlier").alias("s"))
        .select("zone", "slot", "earlier", "s.*")
        .groupBy("zone")
        .applyInPandas(_in_order, "zone int, slot long, waiting long")
    )
    busy = slots.where(F.size("picks") > 0).join(starts, ["zone", "slot"])
    return busy.select(
        "zone", "slot", F.size("picks").cast("long").alias("pickups"), serve("drops", "picks", F.col("earlier") - F.col("waiting")).alias("s")
    ).select("zone", "slot", "pickups", "s.*")
