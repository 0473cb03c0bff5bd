"""Near duplicates by SimHash and covering locality-sensitive hashing.

A text's fingerprint has 64 bits; each is the majority vote of that bit in
the XXH64 hashes of its word shingles.  Texts whose fingerprints differ in at
most ``radius`` bits are linked, and linked texts form components.

Candidates come from a covering family of bit masks: every bit position gets
a non-zero code of ``radius + 1`` bits, and there is one mask for each
non-zero vector, which keeps the positions whose code has an odd product with
it.  Any ``radius`` codes are orthogonal to some vector, so two fingerprints
that differ in at most ``radius`` bits agree under at least one mask: no pair
is missed.  Fingerprints that agree under a mask form a group; a group beyond
``GROUP_LIMIT`` is split again by masks over the bits not yet kept.  Each
split halves those bits, so groups end up bounded whatever the data.

A missing or blank text has fingerprint zero.  Repeated rows and rows with a
missing id take part like others; a component without any id has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.llm.components import connected_components
from cabmetrics.plans.output import persist_table

BITS = 64
#: Fingerprints compared directly; larger groups are split by further masks.
GROUP_LIMIT = 1024
#: Groups up to this size are compared by shifting the whole batch against itself.
SMALL_GROUP = 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer; ASCII capitals count as small letters."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(shingle_words))))
    hashed = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    if not len(hashed):
        hashed = np.array([xxhash.xxh64_intdigest(b" ".join(tokens), seed=42)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for block in np.array_split(hashed, len(hashed) // 65536 + 1):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashed), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Fingerprints of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def covering_masks(kept: int, radius: int) -> list[int]:
    """The masks that refine ``kept``, over the bits it leaves free."""
    codes = (1 << (radius + 1)) - 1
    free = [i for i in range(BITS) if not kept >> i & 1]
    return [
        kept | sum(1 << bit for n, bit in enumerate(free) if ((n % codes + 1) & vector).bit_count() % 2)
        for vector in range(1, codes + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _compare(masks: np.ndarray, starts: np.ndarray, prints: np.ndarray, radius: int) -> pd.DataFrame:
    """Links inside groups (``starts`` marks each one's first row); members of oversized groups come back with their mask."""
    sizes = np.diff(np.append(starts, len(prints)))
    group = np.repeat(np.arange(len(starts)), sizes)
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    left, right, again = [], [], np.repeat(sizes > GROUP_LIMIT, sizes)
    for shift in range(1, min(SMALL_GROUP, sizes.max(initial=1))):
        a, b = prints[:-shift], prints[shift:]
        near = (group[:-shift] == group[shift:]) & small[shift:]
        near[near] = np.bitwise_count(a[near] ^ b[near]) <= radius
        left.append(a[near])
        right.append(b[near])
    for g in np.flatnonzero((sizes > SMALL_GROUP) & (sizes <= GROUP_LIMIT)):
        own = prints[starts[g] : starts[g] + sizes[g]]
        near = np.bitwise_count(own[:, None] ^ own[None, :]) <= radius
        # Only each local component's links to its first member leave the task.
        label = np.arange(len(own))
        while True:
            least = np.where(near, label[None, :], len(own)).min(axis=1)
            if (least == label).all():
                break
            label = least
        linked = label != np.arange(len(own))
        left.append(own[label[linked]])
        right.append(own[linked])
    a, b = (np.concatenate([*x, np.empty(0, np.int64)]) for x in (left, right))
    return pd.DataFrame(
        {"mask": np.append(np.zeros(len(a), np.int64), masks[again]), "a": np.append(a, prints[again]), "b": np.append(b, prints[again])}
    )


def _links_in_groups(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Compare the members of each (mask, key) group of a sorted partition, holding one group's tail at a time."""
    rest = np.empty((3, 0), np.int64)
    passing = None  # an oversized group whose members are passed on as they come
    for batch in batches:
        rows = np.concatenate([rest, batch[["mask", "key", "print"]].to_numpy(np.int64).T], axis=1)
        if passing is not None:
            more = (rows[0] == passing[0]) & (rows[1] == passing[1])
            yield pd.DataFrame({"mask": rows[0, more], "a": rows[2, more], "b": rows[2, more]})
            rows = rows[:, ~more]
            if not rows.shape[1]:
                rest = rows
                continue
            passing = None
        new = np.append(True, (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1]))
        starts = np.flatnonzero(new)
        last = starts[-1]
        if last:
            yield _compare(rows[0, :last], starts[:-1], rows[2, :last], radius)
        rest = rows[:, last:]
        if rest.shape[1] > GROUP_LIMIT:
            passing = (rest[0, 0], rest[1, 0])
            yield pd.DataFrame({"mask": rest[0], "a": rest[2], "b": rest[2]})
            rest = np.empty((3, 0), np.int64)
    if rest.shape[1]:
        yield _compare(rest[0], np.array([0]), rest[2], radius)


def near_links(spark: SparkSession, prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect every two of the distinct ``print``s within ``radius`` bits, directly or through others."""
    members, masks, found = prints.select(F.lit(0).cast("long").alias("parent"), "print"), [0], None
    while masks:
        children = [(_signed(m), _signed(c)) for m in masks for c in covering_masks(m, radius)]
        # At most 15, 225, ... rows at radius 3: the family's size, not the data's.
        family = F.broadcast(spark.createDataFrame(children, "parent long, mask long"))
        compared = persist_table(
            spark,
            members.join(family, "parent")
            .select("mask", F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print")
            .repartition("mask", "key")
            .sortWithinPartitions("mask", "key")
            .mapInPandas(partial(_links_in_groups, radius=radius), "mask long, a long, b long"),
            "simhash", "links",
        )
        links = compared.filter("mask = 0").select("a", "b")
        found = links if found is None else found.unionByName(links)
        members = compared.filter("mask <> 0").select(F.col("mask").alias("parent"), F.col("a").alias("print"))
        masks = [row[0] % (1 << BITS) for row in members.select("parent").distinct().collect()]
    return found.distinct()


def near_duplicates(documents: DataFrame, shingle_words: int, radius: int, text: str = "text") -> DataFrame:
    """For every row its ``doc_id``, ``content`` (a hash of the text), ``print`` (the fingerprint), ``root`` and ``component_id``.

    Linked rows share a ``root``; ``component_id`` is the smallest id among them.
    """
    spark = documents.sparkSession
    prints = simhash(F.col(text), shingle_words).alias("print")
    hashed = persist_table(spark, documents.select("doc_id", F.xxhash64(text).alias("content"), prints), "simhash", "prints")
    prints = persist_table(spark, hashed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash", "distinct")
    links = near_links(spark, prints, radius)
    roots = connected_components(spark, links)
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return hashed.join(rooted.join(first, "root").select("print", "root", "component_id"), "print")


def keep_one(documents: DataFrame, shingle_words: int, radius: int, text: str = "text") -> DataFrame:
    """One document of each component: the one with the smallest id (rows without an id stay).

    Rows are told apart by id and text, so a text that shares its id with another one is not lost.
    """
    kept = (
        near_duplicates(documents, shingle_words, radius, text)
        .filter("doc_id = component_id")
        .groupBy("root")
        .agg(F.min(F.struct("doc_id", "content")).alias("kept"))
        .select(F.col("kept.doc_id").alias("__id"), F.col("kept.content").alias("__content"))
    )
    own = (F.col("doc_id") == F.col("__id")) & (F.xxhash64(text) == F.col("__content"))
    return (
        documents.join(kept, own, "left_semi")
        .withColumn("__content", F.xxhash64(text))
        .dropDuplicates(["doc_id", "__content"])
        .select(*documents.columns)
        .unionByName(documents.filter("doc_id IS NULL"))
    )
