"""Byte-level BPE: texts to token ids and back.

A text is split by the vocabulary's pattern, and each part starts as its bytes
and merges its leftmost pair of lowest rank until no pair is in the vocabulary.
A task merges the parts it has not met before together: parts of similar length
are the rows of a padded matrix of ids, and in each round every row merges one
pair.  That takes one column from every row, so the matrix shrinks by a column
a round; rows without a pair left leave it.  Pairs are found in a hash table.
Parts longer than ``WIDEST`` bytes, whose rounds would be many, merge the same
pairs in the same order from a queue.

Ids are binary, four little-endian bytes each.  A missing text counts as empty;
an empty text has no ids.  Memory grows with a batch's texts, and time with
their length, also for a text that is one single part.
"""

from __future__ import annotations

import base64
import bisect
import heapq
import itertools
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cabmetrics.llm.words import blocks

#: Longest part, in bytes, that is merged in a matrix.
WIDEST = 128
#: Rows of one matrix, and parts remembered by a worker, at most.
ROWS, KNOWN = 1 << 14, 1 << 18
#: No pair; above every rank.
NONE = np.iinfo(np.int32).max
SPREAD = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def split_pattern() -> str:
    """Contractions, letters, numbers, other marks and white space, each but contractions with a space before it.

    Letters, numbers and white space are those of the Unicode version that ``tiktoken`` splits by.
    """
    every = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
    bytes_only = {bytes([b]): b for b in range(256)}

    def members(kind: str) -> str:
        found = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=bytes_only, special_tokens={})
        points = np.array([ord(c) for c in found.decode_bytes(found.encode_ordinary(every)).decode()])
        ranges = np.split(points, np.flatnonzero(np.diff(points) > 1) + 1)
        return "".join(f"\\U{r[0]:08x}-\\U{r[-1]:08x}" for r in ranges)

    letters, numbers, space = map(members, (r"\p{L}", r"\p{N}", r"\s"))
    return (
        f"'(?:s|t|re|ve|m|ll|d)| ?(?:[{letters}]+|[{numbers}]+|[^{space}{letters}{numbers}]+)"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


@lru_cache(maxsize=2)
def splitter(pattern: str) -> Callable[[str], list[str]]:
    """The parts of a text; texts without rare scripts and emoji use the shorter classes of a pattern."""
    rare = re.compile("[\U00010000-\U0010ffff]").search
    full = re.compile(pattern).findall
    short = re.compile(re.sub(r"\\U000[1-9a-f]\w{4}-\\U\w{8}|\\U0010\w{4}-\\U\w{8}", "", pattern)).findall
    return lambda text: (full if rare(text) else short)(text)


class Vocabulary:
    """The tokens of a rank file (a base64 token and its rank in each line), and the pairs that merge into one."""

    def __init__(self, ranks: bytes):
        lines = map(bytes.split, ranks.splitlines())
        self.ids = {base64.b64decode(line[0]): int(line[1]) for line in lines if line}
        self.tokens = [b""] * (max(self.ids.values()) + 1)
        for token, rank in self.ids.items():
            self.tokens[rank] = token
        self.pad = len(self.tokens)
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (a, b, rank)
            for token, rank in self.ids.items()
            for cut in range(1, len(token))
            if (a := self.ids.get(token[:cut])) is not None and (b := self.ids.get(token[cut:])) is not None
        ]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self._fill(left * (self.pad + 1) + right, merged)
        self.known: dict[str, bytes] = {}

    def _fill(self, keys: np.ndarray, merged: np.ndarray) -> None:
        """Put each pair in its hash's place or, if that is taken, the next free one."""
        self.shift = np.uint64(64 - max(4, (4 * len(keys)).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.keys, self.merged = np.full(size, -1, np.int64), np.full(size, NONE, np.int32)
        at = self._place(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]], self.merged[at[free]] = keys[free], merged[free]
            left = self.keys[at] != keys
            keys, merged, at = keys[left], merged[left], (at[left] + 1) % size

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * SPREAD >> self.shift).astype(np.int64)

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into, or ``NONE``."""
        keys = left.astype(np.int64) * (self.pad + 1) + right
        at = self._place(keys)
        out = self.merged[at]
        other = np.flatnonzero((self.keys[at] != keys) & (out != NONE))
        while len(other):
            at[other] = (at[other] + 1) % len(self.keys)
            out[other] = self.merged[at[other]]
            other = other[(self.keys[at[other]] != keys[other]) & (out[other] != NONE)]
        return out

    def merge_rows(self, parts: list[bytes]) -> list[bytes]:
        """The ids of parts of similar length, one matrix row each."""
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        columns = np.arange(lengths.max())
        places = (np.cumsum(lengths) - lengths)[:, None] + columns
        ids = self.byte_ids[np.frombuffer(b"".join(parts) + bytes(len(columns)), np.uint8)][places]
        ids[columns >= lengths[:, None]] = self.pad
        best = np.full(ids.shape, NONE, np.int32)
        best[:, :-1] = self.pair(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(parts), -1)
        own, out = np.arange(len(parts)), np.full(ids.shape, self.pad, np.int32)
        while True:
            at = best.argmin(axis=1)
            lowest = best[np.arange(len(own)), at]
            ready = lowest == NONE
            if ready.any():
                out[own[ready], : ids.shape[1]] = ids[ready]
                ids, best, own, at, lowest = (x[~ready] for x in (ids, best, own, at, lowest))
            if not len(own):
                break
            rows = np.arange(len(own))
            ids[rows, at] = lowest
            stay = np.ones(ids.shape, bool)
            stay[rows, at + 1] = False
            ids, best = (x[stay].reshape(len(own), -1) for x in (ids, best))
            # Only the pairs to both sides of the new token have changed.
            last = ids.shape[1] - 1
            after = np.where(at < last, ids[rows, np.minimum(at + 1, last)], self.pad)
            best[rows, at] = self.pair(lowest, after)
            inner = at > 0
            best[rows[inner], at[inner] - 1] = self.pair(ids[rows[inner], at[inner] - 1], lowest[inner])
        real = out != self.pad
        data, ends = out[real].astype("<u4").tobytes(), np.cumsum(4 * real.sum(axis=1)).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def merge_long(self, part: bytes) -> bytes:
        """The ids of one long part, its pairs taken from a queue by rank, then place."""
        ids, n = self.byte_ids[np.frombuffer(part, np.uint8)].tolist(), len(part)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))

        def pair(i: int) -> int | None:
            return self.ids.get(self.tokens[ids[i]] + self.tokens[ids[after[i]]]) if after[i] < n else None

        queue = [(rank, i) for i in range(n) if (rank := pair(i)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            if ids[i] is None or pair(i) != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = rank, None, after[gone]
            if after[i] < n:
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and (new := pair(j)) is not None:
                    heapq.heappush(queue, (new, j))
        return np.array([i for i in ids if i is not None], "<u4").tobytes()

    def learn(self, parts: list[list[str]]) -> None:
        """Remember the ids of all ``parts`` of some texts."""
        new = set(itertools.filterfalse(self.known.__contains__, itertools.chain.from_iterable(parts)))
        if len(self.known) + len(new) > KNOWN:
            self.known.clear()
            new = set(itertools.chain.from_iterable(parts))
        waiting = {}
        for part in new:
            data = part.encode()
            if data in self.ids:
                self.known[part] = self.ids[data].to_bytes(4, "little")
            elif len(data) > WIDEST:
                self.known[part] = self.merge_long(data)
            else:
                waiting[data] = part
        # Neighbours in length share a matrix; a new one starts where the length doubles.
        by_length = sorted(waiting, key=len)
        steps = [bisect.bisect_right(by_length, 1 << n, key=len) for n in range(WIDEST.bit_length())]
        for start, end in zip([0, *steps], steps):
            for first in range(start, end, ROWS):
                bucket = by_length[first : min(first + ROWS, end)]
                self.known.update(zip(map(waiting.__getitem__, bucket), self.merge_rows(bucket)))

    def encode(self, texts: list[str], pattern: str) -> list[bytes]:
        """The ids of each text."""
        parts = [*map(splitter(pattern), texts)]
        self.learn(parts)
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> Vocabulary:
    """The vocabulary of a rank file, built once in each worker."""
    return Vocabulary(ranks)


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file at ``path``, in any store that Spark reads or on the driver's disk."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode(text: Column, ranks: bytes) -> Column:
    """The token ids of a text."""
    pattern = split_pattern()

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        own = vocabulary(ranks)
        return pd.Series([i for block in blocks(texts) for i in own.encode(block, pattern)], dtype=object)

    return ids(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes of the text that has these token ids."""

    @F.pandas_udf("binary")
    def text(ids: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else vocabulary(ranks).decode(i) for i in ids], dtype=object)

    return text(ids)


def round_trip(text: Column, ranks: bytes) -> Column:
    """The token ``ids`` of a text and the ``decoded`` bytes they stand for, from one pass over the texts."""
    pattern = split_pattern()

    @F.pandas_udf("ids binary, decoded binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        own = vocabulary(ranks)
        rows = [(i, own.decode(i)) for block in blocks(texts) for i in own.encode(block, pattern)]
        return pd.DataFrame(rows, columns=["ids", "decoded"])

    return both(text)
