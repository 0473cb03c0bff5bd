"""Positions in the order of all rows, without one task that sorts them all.

Values are cut into ranges of about equal numbers of rows.  Each range's total
is continued from the totals of the ranges below it, so only the rows of one
range are ever sorted together.  Equal values share a range: count them first,
so that a value held by many rows is a single row here.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that values are cut into, at most.
RANGES = 1000


def in_ranges(df: DataFrame, column: str, ranges: int = RANGES, name: str = "value_range") -> DataFrame:
    """``df`` with the number of the range that each value of the double ``column`` lies in."""
    shares = [i / ranges for i in range(1, ranges)]
    cuts = df.agg(F.percentile_approx(column, shares, 20 * ranges)).first()[0] or []
    splits = [float("-inf"), *sorted(set(cuts) - {float("-inf"), float("inf")}), float("inf")]
    if len(splits) < 3:
        return df.withColumn(name, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=column, outputCol=name).transform(df)


def with_rows_below(counts: DataFrame, column: str, weight: str, ranges: int = RANGES) -> DataFrame:
    """``counts`` (one row per value) with ``below``, the sum of ``weight`` over all smaller values."""
    ranged = in_ranges(counts, column, ranges)
    lower = Window.orderBy("value_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    totals = ranged.groupBy("value_range").agg(F.sum(weight).alias("total")).select(
        "value_range", F.coalesce(F.sum("total").over(lower), F.lit(0)).alias("ranges_below")
    )
    inside = Window.partitionBy("value_range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("below", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
        .join(F.broadcast(totals), "value_range")
        .withColumn("below", F.col("below") + F.col("ranges_below"))
        .select(*counts.columns, "below")
    )


def values_at(counts: DataFrame, column: str, weight: str, shares: tuple[float, ...], ranges: int = RANGES) -> tuple[int, list[float | None]]:
    """Number of rows, and the values at ``shares`` of the way from the first to the last, interpolated.

    ``counts`` may hold a value on several rows.  Only the ranges that hold a
    wanted position are sorted.
    """
    ranged = in_ranges(counts.where(F.col(column).isNotNull()), column, ranges)
    totals = sorted(ranged.groupBy("value_range").agg(F.sum(weight)).collect())
    n = int(sum(total for _, total in totals))
    if not n:
        return 0, [None] * len(shares)
    places = [share * (n - 1) for share in shares]
    wanted = {int(p) for p in places} | {min(int(p) + 1, n - 1) for p in places}
    starts, below = {}, 0
    for number, total in totals:
        if any(below <= w < below + total for w in wanted):
            starts[number] = below
        below += total
    before = F.create_map(*[F.lit(x) for pair in starts.items() for x in pair])
    up_to = Window.partitionBy("value_range").orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        ranged.where(F.col("value_range").isin(list(starts)))
        .groupBy("value_range", column)
        .agg(F.sum(weight).alias("n"))
        .select(F.col(column).alias("value"), "n", (F.sum("n").over(up_to) + before[F.col("value_range")]).alias("end"))
    )
    hit = [(F.col("end") > w) & (F.col("end") - F.col("n") <= w) for w in sorted(wanted)]
    found = ends.agg(*[F.max(F.when(h, F.col("value"))) for h in hit]).first()
    value = dict(zip(sorted(wanted), found))

    def at(place: float) -> float:
        low, high = int(place), min(int(place) + 1, n - 1)
        if place == low or value[low] == value[high]:
            return value[low]
        return (high - place) * value[low] + (place - low) * value[high]

    return n, [at(p) for p in places]


def value_at_place(df: DataFrame, column: str, place: int, ranges: int = 10_000) -> float:
    """The value at ``place`` (from 0) in the ascending order of the double ``column``, which has no NULL.

    Rows are counted in equal ranges between the lowest and the highest value,
    then in the range that holds the place, until it holds one value only.
    """
    value = F.col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    while low < high:
        part = F.least(F.floor((value - low) / (high - low) * ranges), F.lit(ranges - 1))
        counts = df.where(value.between(low, high)).groupBy(part.alias("part")).agg(
            F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
        )
        for _, n, low, high in sorted(counts.collect()):
            if place < n:
                break
            place -= n
    return low
