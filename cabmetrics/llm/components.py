"""Connected components of a graph held in a DataFrame.

Links are rewritten by alternating large-star and small-star steps until
every node points at its component's smallest member.  Each step is an
aggregation that combines in the tasks and a join that adaptive execution can
split, so a node with very many neighbours is never gathered in one place.
After each round the links are written to the shared folder, so a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.plans.output import persist_table


def _star(links: DataFrame) -> DataFrame:
    """Point the neighbours ``b`` of each ``a`` at the smallest of them and ``a``."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``) that is not its component's smallest."""
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = links.filter("a <> b").select(high, low)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        stars = _star(large)
        small = (
            stars.filter("b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(stars.select("a", F.col("least").alias("b")))
            .distinct()
        )
        links = persist_table(spark, small, "components", "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
