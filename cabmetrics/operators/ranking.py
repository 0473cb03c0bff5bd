"""Average-tie ranks and top-k selection over small grouped results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.functions.time import hour_start, second_start


def average_rank(
    value: str,
    partition_by: Sequence[str] = (),
    decimals: int = 9,
    descending: bool = True,
) -> Column:
    """Rank with ties sharing the mean of the positions they span (1, 2.5, 2.5, 4).

    Values are compared rounded to ``decimals`` so summation noise cannot
    split a true tie.  A NULL value gets a NULL rank.  Meant for grouped
    results (zones, boroughs), not for trip rows: without ``partition_by`` the
    window runs in one task.
    """
    r = F.round(F.col(value), decimals)
    order = r.desc_nulls_last() if descending else r.asc_nulls_last()
    w = Window.partitionBy(*partition_by).orderBy(order)
    ties = Window.partitionBy(*partition_by, r)
    rank = F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / F.lit(2.0)
    return F.when(F.col(value).isNotNull(), rank.cast("double"))


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    partition_by: Sequence[str] = (),
    position: str = "position",
) -> DataFrame:
    """The first ``k`` rows by ``order`` (per partition), numbered 1..k.

    Without partitions this is ``orderBy().limit()``, which Spark runs as a
    distributed top-k (each task keeps k rows); only those k rows are then
    numbered.  With partitions, Spark's window group limit keeps k rows per
    partition before the shuffle.
    """
    if not partition_by:
        head = df.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return head.withColumn(position, F.row_number().over(w))
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def first_by_time(df: DataFrame, n: int, ts: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows ordered by ``ts`` then ``tiebreak`` (rows with a NULL time excluded).

    A plain ``orderBy().limit(n)`` merges n rows from every input split in
    one task, which grows with the number of splits.  Here small count
    histograms of the time column locate a cutoff: first per hour, then per
    second inside the hour where the running count reaches n.  The exact
    top-n then runs only over rows before the end of that second, and
    Parquet skips the row groups after it.  Each histogram brings back one
    row, and reads only the time column.
    """
    c = F.col(ts)
    rows = df.where(c.isNotNull())
    scope, before, cut = rows, 0, None
    for bucket, width in ((hour_start(c), "INTERVAL 1 HOUR"), (second_start(c), "INTERVAL 1 SECOND")):
        counts = scope.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("k"))
        running = F.sum("k").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        hit = (
            counts.withColumn("running", running + F.lit(before))
            .where(F.col("running") >= n)
            .orderBy("b")
            .select("b", "running", "k")
            .first()
        )
        if hit is None:
            break
        start = F.lit(hit["b"].isoformat(sep=" ")).cast("timestamp_ntz")
        cut = start + F.expr(width)
        before = hit["running"] - hit["k"]
        scope = rows.where((c >= start) & (c < cut))
    if cut is not None:
        rows = rows.where(c < cut)
    return rows.orderBy(c, *[F.col(t) for t in tiebreak]).limit(n)
