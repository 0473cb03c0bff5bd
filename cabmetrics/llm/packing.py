"""Packing documents into as few fixed-length sequences as possible.

Texts are tokenized and cut only if longer than a sequence.  What matters for
packing is how many pieces there are of each length, a table no longer than a
sequence.  On that table a reduction by dominance first fixes sequences that
no other choice can beat: a piece that fits with nothing else stands alone,
and a piece joins the largest one that fits if that fills the sequence or if
no two pieces could take its place.  What is left is packed best-fit, longest
first.  The outcome says which ranks of each length go where; pieces are
ranked within their length by hash group, so a length shared by most rows is
never gathered in one task.

A missing or empty text is one piece holding just the end token.  Repeated
rows are packed as documents of their own.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.plans.output import persist_table

#: How a byte-level BPE vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE stored at ``path`` (a tokenizer JSON file)."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {token["content"]: token["id"] for token in spec.get("added_tokens", []) if token.get("special")}
    # The file spells each byte as one character: itself if printable, else one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(printable)))}
    ranks = {
        bytes(byte_of[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if rank not in special.values()
    }
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: whole if it fits, else full ones after a first shorter one."""
    if length <= capacity:
        return [(0, length)]
    first = length % capacity
    starts = range(first, length, capacity)
    return [(0, first)] * bool(first) + [(s, capacity) for s in starts]


def _tokenize(batches: Iterator[pd.DataFrame], path: str, capacity: int, end_id: int) -> Iterator[pd.DataFrame]:
    encode = partial(tokenizer(path).encode, allowed_special="all")
    for batch in batches:
        for first in range(0, len(batch), 1000):
            rows = []
            part = batch.iloc[first : first + 1000]
            for doc_id, text in zip(part["doc_id"], part["text"]):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                rows += [
                    (doc_id, n, start, length, ids[start : start + length].tobytes())
                    for n, (start, length) in enumerate(cut(len(ids), capacity))
                ]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of every document with their token ``ids`` (little-endian unsigned 32-bit), ``end_id`` after the last."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        partial(_tokenize, path=tokenizer_path, capacity=capacity, end_id=end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Layout:
    """Where the pieces of each length go, by their rank within it.

    A run puts ``per_sequence`` pieces of ``length``, from rank ``rank`` on,
    into each sequence from ``sequence`` on, the first at ``offset``.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {length: n for length, n in counts.items() if n}
        self.placed = dict.fromkeys(self.left, 0)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self._fix_dominant()
        self._best_fit()

    def _place(self, length: int, n: int, sequence: int, offset: int, per_sequence: int = 1) -> None:
        self.runs.append((length, self.placed[length], sequence, offset, per_sequence))
        self.placed[length] += n
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]

    def _fix_dominant(self) -> None:
        """Fix the sequences that dominate every other choice for one of their pieces, until none is left."""
        changed = True
        while changed:
            changed = False
            for length in sorted(self.left, reverse=True):
                while length in self.left:
                    room = self.capacity - length
                    others = sorted(x for x, n in self.left.items() if x != length or n > 1)
                    fitting = [x for x in others if x <= room]
                    if not fitting:
                        n, partner = self.left[length], None
                    else:
                        partner = fitting[-1]
                        smallest = fitting[0]
                        spare = self.left[smallest] - (smallest == length)
                        two = 2 * smallest if spare > 1 else smallest + (fitting[1] if len(fitting) > 1 else self.capacity)
                        if partner != room and two <= room:
                            break
                        n = self.left[length] // 2 if partner == length else min(self.left[length], self.left[partner])
                    first, self.sequences = self.sequences, self.sequences + n
                    if partner == length:
                        self._place(length, 2 * n, first, 0, 2)
                    else:
                        self._place(length, n, first, 0)
                        if partner is not None:
                            self._place(partner, n, first, length)
                    changed = True

    def _best_fit(self) -> None:
        """Put what is left, longest first, where the least room remains."""
        open_runs: dict[int, list[tuple[int, int]]] = {}  # by room: (first sequence, how many)
        for length in sorted(self.left, reverse=True):
            while length in self.left:
                n = self.left[length]
                room = min((r for r in open_runs if r >= length), default=None)
                if room is None:
                    room, sequences = self.capacity, math.ceil(n / (self.capacity // length))
                    first, self.sequences = self.sequences, self.sequences + sequences
                else:
                    first, sequences = open_runs[room].pop()
                    if not open_runs[room]:
                        del open_runs[room]
                # A sequence just added to has the least room, so it is filled before the next.
                each = min(room // length, n)
                full = min(sequences, n // each)
                self._place(length, full * each, first, self.capacity - room, each)
                for r, start, count in ((room - each * length, first, full), (room, first + full, sequences - full)):
                    if r and count:
                        open_runs.setdefault(r, []).append((start, count))


def _assign(batches: Iterator[pd.DataFrame], runs: np.ndarray) -> Iterator[pd.DataFrame]:
    """Look up each piece's run by its length and rank."""
    starts = runs[:, 0] << 44 | runs[:, 1]
    for batch in batches:
        length, rank = batch["length"].to_numpy(np.int64), batch["rank"].to_numpy(np.int64)
        run = runs[np.searchsorted(starts, length << 44 | rank, side="right") - 1]
        nth = rank - run[:, 1]
        yield batch.drop(columns="rank").assign(
            sequence_id=run[:, 2] + nth // run[:, 4], offset=run[:, 3] + nth % run[:, 4] * length
        )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Every row of ``pieces`` (``doc_id``, ``piece``, ``length`` and any others) with its ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    pieces = persist_table(spark, pieces, "packing", "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    layout = Layout(counts, capacity)
    runs = np.array(sorted(layout.runs) or [(0, 0, 0, 0, 1)], np.int64)
    groups = min(1 << 20, max(64, sum(counts.values()) // 1024))
    grouped = pieces.withColumn("hash_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = (
        grouped.groupBy("length", "hash_group")
        .count()
        .select(
            "length", "hash_group",
            (F.sum("count").over(Window.partitionBy("length").orderBy("hash_group")) - F.col("count")).alias("before"),
        )
    )
    inside = Window.partitionBy("length", "hash_group").orderBy("doc_id", "piece", "start")
    ranked = (
        grouped.withColumn("inside", F.row_number().over(inside))
        .join(before, ["length", "hash_group"])
        .select(*pieces.columns, (F.col("before") + F.col("inside") - 1).alias("rank"))
    )
    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*pieces.dtypes, ("sequence_id", "bigint"), ("offset", "bigint")])
    return ranked.mapInPandas(partial(_assign, runs=runs), schema)
