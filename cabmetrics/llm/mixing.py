"""Mixing sources to target weights by weighted fair queueing.

Every source gets a target share of the words.  Its documents are shuffled by
a hash of their id; each one's virtual finish time is the words its source
has sent up to and including it, divided by the source's target.  Sources
smaller than their target queue up again, up to ``max_repeats`` times in all.
Sorted by finish time over all sources, the queue is cut where the total
budget is used up.

The queue is never sorted in one place.  Each source's shuffled documents
fall into hash slots of a few hundred; a running total over the slots' sums
plus one inside each slot gives every document's position, also for a source
that holds most of the rows.  The cut is found from word sums per interval of
finish time, then exactly inside the interval where the budget runs out.

Missing texts have no words and are never taken; a missing source is a source
of its own, last in order.  Ties in the shuffle (repeated rows) are
interchangeable.  Equal inputs give equal mixes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.plans.output import persist_table

SLOT_DOCUMENTS = 256
MAX_SLOTS_LOG2 = 20


@dataclass(frozen=True)
class Mix:
    """``slots``: per source and slot, the words sent before it and the source's figures; ``cut``: the last finish time taken."""

    slots: DataFrame
    slots_log2: int
    cut: float
    max_repeats: int


def _in_order(sizes: DataFrame) -> DataFrame:
    """``sizes`` with the ``number`` of each source in the order of their names, from 0.

    Sources are stored in ranges of names, and each range goes on counting where the one before ended.
    """
    stored = persist_table(
        sizes.sparkSession,
        sizes.repartitionByRange("unnamed", "source_key").withColumn("name_range", F.spark_partition_id()),
        "mixing", "sources",
    )
    earlier = Window.orderBy("name_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = stored.groupBy("name_range").agg(F.count("*").alias("n")).select(
        "name_range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("name_range").orderBy("unnamed", "source_key")
    return (
        stored.withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), "name_range")
        .withColumn("number", F.col("start") + F.col("place"))
        .drop("name_range", "start", "place")
    )


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: int = 3, budget_share: float = 1.0
) -> DataFrame:
    """Words each source should give: ``budget_share`` of all words, shared by weight.

    ``sizes`` has one row per source (``source_key``, ``unnamed``,
    ``source_size``).  Weights repeat over the sources in order.  No target
    exceeds ``max_repeats`` times its source; what a full source leaves goes
    to the others by weight.
    """
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("number") % len(weights)).cast("int"))
    sources = (
        _in_order(sizes)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(max_repeats))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
    )
    # ``level`` is what a unit of weight gets.  It rises as sources fill up, until no other one does.
    budget = (sizes.agg(F.sum("source_size")).first()[0] or 0) * budget_share
    level, before = 0.0, -1.0
    while level > before:
        full = F.col("fills_at") <= level
        used, open_weight = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        before, level = level, (budget - (used or 0.0)) / open_weight
    return sources.select(
        "source_key", "unnamed", "source_size",
        F.when(F.col("fills_at") <= level, F.col("most")).otherwise(F.col("weight") * level).alias("target"),
    )


def queue_key(source: str = "source", doc_id: str = "doc_id") -> list[Column]:
    """The columns that place a document: its source, and its place in the shuffle."""
    return [
        F.coalesce(F.col(source), F.lit("")).alias("source_key"),
        F.col(source).isNull().alias("unnamed"),
        F.shiftrightunsigned(F.xxhash64(F.col(doc_id)), 1).alias("shuffled"),
    ]


def _slot(slots_log2: int) -> Column:
    return F.shiftright(F.col("shuffled"), 63 - slots_log2)


def _positions(queue: DataFrame, slots: DataFrame, slots_log2: int) -> DataFrame:
    """Adds ``position``: the words its source has sent up to and including each document."""
    inside = (
        Window.partitionBy("source_key", "unnamed", "slot")
        .orderBy("shuffled", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        queue.withColumn("slot", _slot(slots_log2))
        .withColumn("inside", F.sum("size").over(inside))
        .join(slots, ["source_key", "unnamed", "slot"])
        .withColumn("position", F.col("before") + F.col("inside"))
    )


def _finish(repeat: Column | int) -> Column:
    """Virtual finish time of a document's copy number ``repeat`` (from 0)."""
    return (repeat * F.col("source_size") + F.col("position")) / F.when(F.col("target") > 0, F.col("target"))


def plan_mix(
    queue: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: int = 3, budget_share: float = 1.0
) -> Mix:
    """Fit targets and the cut on ``queue`` (``queue_key`` columns, ``doc_id`` and ``size``), a stored narrow table."""
    count, total = queue.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    log2 = min(MAX_SLOTS_LOG2, max(1, math.ceil(math.log2(max(count, 1) / SLOT_DOCUMENTS + 1))))
    sums = (
        queue.groupBy("source_key", "unnamed", _slot(log2).alias("slot"))
        .agg(F.sum("size").alias("words"))
    )
    targets = source_targets(
        sums.groupBy("source_key", "unnamed").agg(F.sum("words").alias("source_size")), weights, max_repeats, budget_share
    )
    earlier = Window.partitionBy("source_key", "unnamed").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (
        sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .drop("words")
        .join(targets, ["source_key", "unnamed"])
    )
    budget = total * budget_share
    copies = (
        _positions(queue, slots, log2)
        .filter((F.col("size") > 0) & (F.col("target") > 0))
        .select("size", F.explode(F.array(*[_finish(i) for i in range(max_repeats)])).alias("finish"))
        .filter(F.col("finish") <= 2)
    )
    intervals = float(1 << log2)
    interval = F.floor(F.col("finish") * intervals)
    running = Window.orderBy("interval").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crossed = (
        copies.groupBy(interval.alias("interval"))
        .agg(F.sum("size").alias("words"))
        .withColumn("sent", F.sum("words").over(running))
        .filter(F.col("sent") > budget)
        .orderBy("interval")
        .limit(1)
        .first()
    )
    if crossed is None:
        return Mix(slots, log2, 2.0, max_repeats)
    by_time = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        copies.filter(interval == crossed["interval"])
        .withColumn("sent", F.sum("size").over(by_time) + F.lit(crossed["sent"] - crossed["words"]))
        .filter(F.col("sent") <= budget)
        .agg(F.max("finish"))
        .first()[0]
    )
    # Nothing inside the interval fits: the cut lies just before it.
    cut = last if last is not None else math.nextafter(crossed["interval"] / intervals, 0.0)
    return Mix(slots, log2, cut, max_repeats)


def apply_mix(queue: DataFrame, mix: Mix) -> DataFrame:
    """``queue`` with ``source_size``, ``target``, ``copies`` taken of each document and the words ``taken``."""
    copies = sum(
        (F.when(_finish(i) <= mix.cut, 1).otherwise(0) for i in range(mix.max_repeats)), F.lit(0)
    )
    return (
        _positions(queue, mix.slots, mix.slots_log2)
        .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mix(documents: DataFrame, size: Column, **settings) -> DataFrame:
    """The rows of ``documents`` that the mix takes, each as often as it is taken.

    ``size`` counts the words of a row; ``settings`` go to ``plan_mix``.
    """
    rows = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", size.alias("size"), *queue_key())
    queue = persist_table(documents.sparkSession, rows.drop("row"), "mixing", "queue")
    taken = apply_mix(rows.filter("size > 0"), plan_mix(queue, **settings)).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
