"""Scores of places by where their arrivals come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.plans.output import persist_table

#: Rounds of passing scores on between two writes, which keep the plan short.
ROUNDS = 4


def hub_scores(flows: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """``place`` and ``score`` of all places in ``flows`` (``start``, ``goal``, ``trips``; one row per pair).

    Each place passes ``damping`` of its score on, split by its trips; the rest,
    and what places without departures hold, is spread evenly.  Scores sum to
    1.  Rounds end when they move less than ``tolerance`` in all.
    """
    spark = flows.sparkSession
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("start"))
    # An empty link from each place to itself keeps places without arrivals.
    own = flows.select(F.explode(F.array("start", "goal")).alias("start")).distinct()
    links = flows.select("start", "goal", share.alias("share")).unionByName(
        own.select("start", F.col("start").alias("goal"), F.lit(0.0).alias("share"))
    )
    links = persist_table(spark, links, "hub_scores", "links")
    places = links.where(F.col("share") == 0).select(F.col("start").alias("place")).distinct()
    n = places.count()
    scores = places.select("place", F.lit(1.0 / max(n, 1)).alias("score"))
    everywhere = Window.partitionBy()  # one row per place
    step = 0
    while n:
        for _ in range(ROUNDS):
            arrived = links.join(scores.select("place", "score"), F.col("start") == F.col("place")).groupBy("goal").agg(
                ((1 - damping) / n + damping * F.sum(F.col("share") * F.col("score"))).alias("passed"),
                F.max(F.when(F.col("start") == F.col("goal"), F.col("score"))).alias("before"),
            )
            scores = arrived.select(
                F.col("goal").alias("place"),
                (F.col("passed") + (1 - F.sum("passed").over(everywhere)) / n).alias("score"),
                "before",
            )
        step += 1
        scores = persist_table(spark, scores, "hub_scores", f"scores_{step}")
        if scores.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0] < tolerance:
            break
    return scores.select("place", "score")
