"""The next document of every document, in descending order of id.

Documents that follow each other meet in groups of a few hundred.  Ids are first
cut into ranges of like numbers of documents and each range then into equal
slots, so gaps between ids and far-off ones leave the groups even.

Documents without an id come last.  Rows that repeat an id follow each other,
ordered by a hash of their text.  A missing text counts as empty.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.operators.positions import RANGES, in_ranges

GROUP_DOCUMENTS = 256
#: Slots of a range, at most; there is a small row for each slot.
MAX_SLOTS = 1 << 10


def in_sequence(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the ``next_text`` of the document with the next smaller id; the first follows the last.

    Each ``group`` also gets a copy of the next group's first document, marked
    ``guest``.  ``at`` orders a group.
    """
    groups = max(1, documents.count() // GROUP_DOCUMENTS)
    ranges = min(RANGES, groups)
    slots = min(MAX_SLOTS, math.ceil(groups / ranges))
    # Every id lies below 2^63.
    value = F.coalesce(-F.col("doc_id").cast("double"), F.lit(2.0**64)).alias("value")
    ranged = in_ranges(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), value), "value", ranges)
    ends = ranged.groupBy("value_range").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    within = F.coalesce(F.try_divide(F.col("value") - F.col("low"), F.col("high") - F.col("low")), F.lit(0.0))
    slot = F.least(F.floor(within * slots), F.lit(slots - 1))
    placed = ranged.join(F.broadcast(ends), "value_range").select(  # one row per range
        "doc_id", "text", (F.col("value_range") * slots + slot).cast("long").alias("own")
    )
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lag("own").over(Window.orderBy("own")), F.max("own").over(everywhere))
    heads = placed.groupBy("own").agg(F.max("doc_id").alias("head")).withColumn("before", before)
    seats = F.array_compact(
        F.array(
            F.struct(F.col("own").alias("group"), F.lit(False).alias("guest")),
            F.when(F.col("doc_id").eqNullSafe(F.col("head")), F.struct(F.col("before").alias("group"), F.lit(True).alias("guest"))),
        )
    )
    order = Window.partitionBy("group").orderBy("guest", F.col("doc_id").desc_nulls_last(), "tie")
    return (
        placed.join(F.broadcast(heads), "own")  # one row per slot
        .select("doc_id", "text", F.inline(seats))
        .withColumn("tie", F.xxhash64("text"))
        .select(
            "group", F.row_number().over(order).alias("at"), "guest", "doc_id", "text", F.lead("text").over(order).alias("next_text")
        )
    )
