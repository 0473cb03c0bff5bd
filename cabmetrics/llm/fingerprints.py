"""Homomorphic fingerprints of documents, and how alike two of them are.

Each paragraph hashes to a wide vector: ``EXACT`` lanes of 32 bits from its
SHA-256, and ``LIKENESS`` lanes that count its word pairs, each with a hashed
lane and sign.  A document's fingerprint is the sum of its paragraphs'
vectors modulo 2^32 and 2^16.  So the order of paragraphs does not matter,
equal texts have equal fingerprints, and adding or removing a paragraph adds
or subtracts its vector.  The angle between the likeness lanes estimates how
many word pairs two texts share.

Missing texts count as empty: one paragraph without words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.words import words

EXACT, LIKENESS = 8, 128
LANES = EXACT + LIKENESS


def _parts(text: Column) -> Column:
    """The summands of a text's fingerprint: (lane, amount), or (null, hash) for a word pair."""
    paragraphs = F.split(text, "\n")
    pairs = F.flatten(
        F.transform(
            F.transform(paragraphs, words),
            lambda own: F.transform(
                own, lambda w, i: F.struct(F.lit(None).cast("int").alias("lane"), F.xxhash64(w, F.get(own, i + 1)).alias("amount"))
            ),
        )
    )
    digests = F.transform(paragraphs, lambda p: F.sha2(p, 256))
    exact = F.flatten(
        F.transform(
            digests,
            lambda d: F.array(
                *[
                    F.struct(F.lit(k).alias("lane"), F.conv(F.substring(d, 8 * k + 1, 8), 16, 10).cast("long").alias("amount"))
                    for k in range(EXACT)
                ]
            ),
        )
    )
    zeros = F.array(*[F.struct(F.lit(k).alias("lane"), F.lit(0).cast("long").alias("amount")) for k in range(EXACT, LANES)])
    return F.concat(pairs, exact, zeros)


def fingerprints(texts: DataFrame, key: list[str], payload: str) -> DataFrame:
    """Per ``key``: its ``payload`` and ``vectors``, a fingerprint for each of the texts in the array column ``texts``.

    Vectors are summed where the rows are, if those are dealt out by a column of ``key``.
    """
    pair = F.col("lane").isNull()
    summed = (
        texts.select(*key, F.posexplode("texts").alias("nth", "text"), payload)
        .select(*key, "nth", F.inline(F.concat(_parts(F.col("text")), F.array(F.struct(F.lit(-1).alias("lane"), F.lit(0).cast("long").alias("amount"))))), payload)
        .select(
            *key, "nth",
            F.when(pair, F.pmod(F.col("amount"), F.lit(LIKENESS)) + EXACT).otherwise(F.col("lane")).cast("int").alias("lane"),
            F.when(pair, F.when(F.col("amount") < 0, -1).otherwise(1)).otherwise(F.col("amount")).alias("amount"),
            F.when(F.col("lane") == -1, F.col(payload)).alias(payload),
        )
        .groupBy(*key, "nth", "lane", payload)
        .agg(F.sum("amount").alias("amount"))
    )
    modulus = F.when(F.col("lane") < EXACT, F.lit(1 << 32)).otherwise(F.lit(1 << 16))
    lanes = F.sort_array(
        F.collect_list(F.when(F.col("lane") >= 0, F.struct("nth", "lane", F.pmod("amount", modulus).alias("amount"))))
    )
    return summed.groupBy(*key).agg(F.max(payload).alias(payload), lanes["amount"].alias("lanes"))


def as_text(vector: Column) -> Column:
    """A fingerprint in hexadecimal."""
    return F.array_join(
        F.transform(vector, lambda v, i: F.lpad(F.lower(F.hex(v)), F.when(i < EXACT, 8).otherwise(4), F.lit("0"))), ""
    )


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: 1 for equal ones, else the cosine of their likeness lanes."""

    def signed(v: Column) -> Column:
        return F.transform(F.slice(v, EXACT + 1, LIKENESS), lambda x: F.when(x >= 1 << 15, x - (1 << 16)).otherwise(x).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    # A one-element array binds the signed lanes to a name, so they are worked out once.
    cosine = F.get(
        F.transform(
            F.array(F.struct(signed(a).alias("a"), signed(b).alias("b"))),
            lambda v: F.try_divide(dot(v["a"], v["b"]), F.sqrt(dot(v["a"], v["a"]) * dot(v["b"], v["b"]))),
        ),
        F.lit(0),
    )
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(0.999999), F.coalesce(cosine, F.lit(0.0)))))
