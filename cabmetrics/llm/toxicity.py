"""Toxicity scores that see through disguised words.

Words written with look-alike characters, spaced, split or repeated letters
(as in "w0rd", "w o r d", "wo rd" or "worrd") pass a noisy channel: each
character may stand for itself, for a letter it resembles, or for nothing.  A
Viterbi search finds the most likely reading of that lattice under a character
trigram model counted over all documents.  The same model tells which spaces
split a word.  Words of plain letters, none of them doubled, have only one
reading and skip the search.

The restored text is scored by the word beginnings that labelled documents
show to go with toxicity, each counted as a cause of its own.  Some tell by
being there at all; others, which plain words share now and then, only by
making up a good part of the text.  They are learned from at most ``SAMPLE_ROWS`` labelled rows, picked by a hash of their id.

A missing or empty text has no such words and gets the base score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import filterfalse

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.plans.output import persist_table

#: Labelled documents the score is fitted on, at most.
SAMPLE_ROWS = 10_000
#: Word beginnings kept, and the likelihood ratio each must reach.
VOCABULARY, EVIDENCE = 500, 18.0
#: Logistic weight, and share of toxic texts among those with it, from which a word beginning is telling by itself.
LEAST_WEIGHT, LEAST_SHARE = 0.8, 0.7
#: A beginning found twice or more, in at least this share of the words, also counts as a frequent one, written with the mark.
FREQUENT_SHARE, FREQUENT = 0.01, "*"

LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœ"
SYMBOLS = len(LETTERS) + 1  # 0 stands for everything between words
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou",
}
#: Costs of reading a look-alike as a letter, passing over one, passing over any other mark, and over a repeated letter.
LOOKALIKE_COST, UNREAD_COST, MARK_COST, REPEAT_COST = 1.0, 12.0, 0.5, 0.5
#: Cost of passing over a space, which nearly always parts two words.
SPLIT_COST = 3.0
#: Characters that a word split by spaces is read as far as; only its beginning tells.
LONGEST_SPLIT = 40
#: Readings that a worker remembers, at most.
KNOWN_READINGS = 1 << 18

WORD = re.compile(r"[^\W\d_]+")
#: Marks and look-alikes that disguise letters inside a word, and those that may also stand for its first.
INSIDE, FIRST = r"0-9@$!|+(€£*._-", r"0-9@$!|+(€£"
DISGUISE, AT_START = re.compile(rf"[{INSIDE}]+(?=[^\W\d_])"), re.compile(rf"[{FIRST}]+")
DOUBLED = re.compile(r"([^\W\d_])\1+")
#: Single letters or look-alikes with spaces between them.
SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|+(€£*])(?: (?:[^\W_]|[@$!|+(€£*])){2,}(?!\S)")
#: Two single characters between spaces, as every run of spaced letters has.
SINGLES = re.compile(r" \S \S ")
#: Up to three letters that begin a word.
LEAD = re.compile(f"[{LETTERS}]{{1,3}}")
#: Punctuation around words, not part of them.
AROUND = "\"'“”‘’()[]{}<>.,;:?"


@lru_cache(maxsize=2)
def _codes(lookalikes: bool = False) -> np.ndarray:
    """The number of each character's letter; look-alikes that do not also end sentences have that of the first letter they resemble, if asked for."""
    table = np.zeros(0x110000, np.int32)
    if lookalikes:
        for c, letters in LOOKALIKES.items() - {("!", "il"), ("(", "c"), ("*", "aeiou")}:
            table[ord(c)] = LETTERS.index(letters[0]) + 1
    for n, letter in enumerate(LETTERS, 1):
        table[ord(letter)] = n
    return table


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    codes, total = _codes(), np.zeros(SYMBOLS**3, np.int64)
    block = 1 << 20
    for batch in batches:
        # Blocks of about a million characters; two of them overlap so that no trigram is lost.
        waiting, size = [], 0
        for last, text in zip([False] * len(batch) + [True], [*batch["text"], ""]):
            waiting.append(text or "")
            size += len(waiting[-1])
            if size < block and not last:
                continue
            chars = np.frombuffer(f"  {'  '.join(waiting)}  ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
            for first in range(0, len(chars) - 2, block):
                c = codes[chars[first : first + block + 2]]
                total += np.bincount((c[:-2] * SYMBOLS + c[1:-1]) * SYMBOLS + c[2:], minlength=SYMBOLS**3)
            waiting, size = [], 0
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"trigram": seen, "n": total[seen]})


def letter_costs(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Costs (negative log probabilities) of each letter after two others, counted over all ``documents``.

    The driver gets one row for each trigram of the alphabet at most.
    """
    counted = documents.select(F.col(text).alias("text")).mapInPandas(_count_trigrams, "trigram long, n long")
    rows = counted.groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS**3)
    counts[rows["trigram"].to_numpy()] = rows["n"].to_numpy()
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = counts.sum(axis=0)  # letter after one other
    smooth = (pairs + 0.5) / (pairs + 0.5).sum(axis=1, keepdims=True)
    return -np.log((counts + 20 * smooth[None]) / (counts.sum(axis=2, keepdims=True) + 20)).astype(np.float32)


def restore(word: str, costs: np.ndarray) -> str:
    """The most likely plain reading of a lower-case ``word``."""
    code = {letter: n for n, letter in enumerate(LETTERS, 1)}
    # By the last two letters read: the cost so far and the letters, newest first.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for c in word:
        if c in code:
            readings = [(c, 0.0)]
        else:
            readings = [(x, LOOKALIKE_COST) for x in LOOKALIKES.get(c, "")]
        new: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (cost, read) in paths.items():
            steps = [((b, code[x]), cost + extra + float(costs[a, b, code[x]]), (x, read)) for x, extra in readings]
            if c not in code:
                steps.append(((a, b), cost + (UNREAD_COST if c in LOOKALIKES and c != "*" else MARK_COST), read))
            elif b == code[c]:
                steps.append(((a, b), cost + REPEAT_COST, read))
            for state, total, letters in steps:
                if state not in new or total < new[state][0]:
                    new[state] = (total, letters)
        paths = new
    _, read = min(((cost + float(costs[a, b, 0]), read) for (a, b), (cost, read) in paths.items()), key=lambda p: p[0])
    letters = []
    while read:
        letters.append(read[0])
        read = read[1]
    return "".join(reversed(letters))


def split_words(text: str, costs: np.ndarray) -> Iterator[str]:
    """Neighbouring pieces of a text with single spaces that more likely are one word than several.

    The first of them may be words of their own, so the later ones also come
    without them, each time as far as ``LONGEST_SPLIT`` characters on.
    """
    chars = np.frombuffer(f"  {text}  ".encode("utf-32-le", "surrogatepass"), np.uint32)
    spaces = np.flatnonzero(chars[2:-2] == 32) + 2
    codes = _codes(lookalikes=True)
    a, b, c, d = (codes[chars[spaces + n]] for n in (-2, -1, 1, 2))
    apart = costs[a, b, 0] + costs[b, 0, c] + costs[0, c, d]
    joined = costs[a, b, c] + costs[b, c, d] + SPLIT_COST
    inside = (spaces[(b > 0) & (c > 0) & (joined < apart)] - 2).tolist()
    passed, end = set(inside), 0
    for at in inside:
        if at >= end:
            start, end = text.rfind(" ", 0, at) + 1, text.find(" ", at + 1)
            while end in passed:
                end = text.find(" ", end + 1)
            end = end if end > 0 else len(text)
            while 0 < (space := text.find(" ", start, end)):
                yield text[start : min(end, max(start + LONGEST_SPLIT, text.find(" ", space + 1, end)))].strip(AROUND)
                start = space + 1


def single(word: str) -> str:
    """``word`` with each repeated letter once."""
    return DOUBLED.sub(r"\1", word)


def disguised_words(text: str) -> Iterator[str]:
    """The words of a text with single spaces that hold a disguised letter."""
    end = 0
    for found in DISGUISE.finditer(text):
        at = found.start()
        if at >= end and (text[at - 1 : at].isalpha() if at and text[at - 1] != " " else AT_START.fullmatch(found[0])):
            start, end = text.rfind(" ", 0, at) + 1, text.find(" ", found.end())
            end = end if end > 0 else len(text)
            yield text[start:end]


@lru_cache(maxsize=8)
def shorter(starts: tuple[str, ...]) -> frozenset[str]:
    """All that ``starts`` begin with."""
    return frozenset(s[:n] for s in starts for n in range(len(s)))


def reading_of(word: str, costs: np.ndarray, starts: tuple[str, ...]) -> str | None:
    """The most likely reading of a word, or nothing if it is as plain as written or can begin with none of ``starts``."""
    # Letters that come first, none of them doubled, are read as themselves.
    lead = LEAD.match(word)
    if lead and not lead[0].startswith(starts) and lead[0] not in shorter(starts) and not DOUBLED.search(lead[0]):
        return None
    if word.isalpha():
        once = single(word)
        return restore(word, costs) if once != word and once.startswith(starts) else None
    return restore(word, costs)


def restored_words(
    text: str | None, costs: np.ndarray, known: dict[str, str | None], starts: tuple[str, ...] = ("",)
) -> tuple[Counter[str], Counter[tuple[str, str]]]:
    """The words of a text in lower case, and the disguised ones as their first plain letters and their reading, with counts.

    ``known`` remembers readings.  Words that begin with none of ``starts`` are left out where that can be told before they are read.
    """
    if len(known) > KNOWN_READINGS:
        known.clear()
    text = " ".join((text or "").lower().split())
    words = Counter(WORD.findall(text))
    for word in filterfalse(known.__contains__, words):
        known[word] = reading_of(word, costs, starts)
    readings: Counter[tuple[str, str]] = Counter()
    for word, n in words.items():
        if (reading := known[word]) and reading != word:
            readings[word, reading] += n
    disguised = Counter(disguised_words(text))

    def take(spaced: re.Match[str]) -> str:
        # The first of spaced letters may be a word of its own, such as "a".
        if WORD.search(spaced[0]):
            disguised.update((spaced[0], spaced[0][2:]))
        return "."

    text = SPACED.sub(take, text) if SINGLES.search(f" {text} ") else text
    disguised.update(split_words(text, costs))
    for written, n in disguised.items():
        word = written.replace(" ", "")
        if word not in known:
            known[word] = reading_of(word, costs, starts)
        reading = known[word]
        if reading is None and word.isalpha() and word.startswith(starts) and not DOUBLED.search(word):
            reading = word
        plain = WORD.search(written)
        if reading and plain and plain[0] != reading:
            readings[plain[0], reading] += n
    return words, readings


def beginnings(word: str) -> list[str]:
    """What a word counts as: its first three to seven letters, or all of it if shorter."""
    return [word[:n] for n in range(min(len(word), 3), min(len(word), 7) + 1)]


def evidence(words: Counter[str], readings: Counter[tuple[str, str]], starts: set[str] | None = None) -> set[str]:
    """The beginnings of ``words`` and ``readings``, frequent ones also with their mark; ``starts`` limits them by their first three letters."""
    counts: Counter[str] = Counter()
    for word, n in words.items():
        if starts is None or word[:3] in starts:
            for b in beginnings(word):
                counts[b] += n
    for (plain, reading), n in readings.items():
        if starts is None or reading[:3] in starts:
            for b in beginnings(reading):
                # What the word as written begins with has been counted.
                if not plain.startswith(b):
                    counts[b] += n
    often = max(2, FREQUENT_SHARE * words.total())
    return {*counts, *(b + FREQUENT for b, n in counts.items() if n >= often)}


@dataclass
class ToxicityModel:
    """Character costs, and the share of toxic texts among those with each telling word beginning and with none."""

    costs: np.ndarray
    shares: dict[str, float]
    base: float
    known: dict[str, str | None] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.starts = {w.rstrip(FREQUENT)[:3] for w in self.shares}

    def features(self, text: str | None) -> set[str]:
        words, readings = restored_words(text, self.costs, self.known, tuple(map(single, self.starts)))
        return evidence(words, readings, self.starts) & self.shares.keys()

    def score(self, text: str | None) -> float:
        """One telling word is enough: each is taken to make the text toxic on its own."""
        return 1 - (1 - self.base) * math.prod(1 - self.shares[f] for f in self.features(text))


def _words_of(batches: Iterator[pd.DataFrame], costs: np.ndarray) -> Iterator[pd.DataFrame]:
    known: dict[str, str | None] = {}
    for batch in batches:
        rows = [
            (toxic, sorted(evidence(*restored_words(text, costs, known))))
            for toxic, text in zip(batch["toxic"], batch["text"])
        ]
        yield pd.DataFrame(rows, columns=["toxic", "found"])


def _logistic(x: np.ndarray, y: np.ndarray, rows: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton steps, each row of ``x`` standing for ``rows``; the first one is the intercept."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (rows * (p - y)) + ridge * w
        step = np.linalg.solve((x * (rows * p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _choose(counts: pd.DataFrame, toxic: int, rows: int) -> list[str]:
    """Word beginnings with the strongest evidence for toxicity, one of each family."""
    with_it, of_it = counts["n"].to_numpy(float), counts["n_toxic"].to_numpy(float)
    rate, ours, rest = toxic / rows, of_it / with_it, (toxic - of_it) / np.maximum(rows - with_it, 1)

    def log_likelihood(k: np.ndarray, n: np.ndarray, p: np.ndarray | float) -> np.ndarray:
        p = np.clip(p, 1e-9, 1 - 1e-9)
        return k * np.log(p) + (n - k) * np.log(1 - p)

    ratio = 2 * (
        log_likelihood(of_it, with_it, ours) + log_likelihood(toxic - of_it, rows - with_it, rest)
        - log_likelihood(of_it, with_it, rate) - log_likelihood(toxic - of_it, rows - with_it, rate)
    )
    counts = counts.assign(ratio=np.round(ratio, 6), size=counts["word"].str.len())[(ours > rate) & (ratio >= EVIDENCE)]
    chosen: list[str] = []
    for word in counts.sort_values(["ratio", "size", "word"], ascending=[False, False, True])["word"]:
        plain = word.rstrip(FREQUENT)
        if not any(plain.startswith(c.rstrip(FREQUENT)) or c.startswith(plain) for c in chosen):
            chosen.append(word)
        if len(chosen) == VOCABULARY:
            break
    return chosen


def fit(documents: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Count the character model over all ``documents`` and fit the score on a sample of ``labels`` (``doc_id`` and ``label``)."""
    spark = documents.sparkSession
    costs = letter_costs(documents, text)
    sample = (
        labels.filter(F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE_ROWS)
    )
    # The sample's size is bounded, so it can go to every task.
    labelled = persist_table(
        spark,
        documents.select("doc_id", F.col(text).alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .select("toxic", "text")
        .mapInPandas(partial(_words_of, costs=costs), "toxic int, found array<string>"),
        "toxicity", "labelled",
    )
    rows, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < rows:
        return ToxicityModel(costs, {}, toxic / rows if rows else 0.0)
    counts = (
        labelled.select("toxic", F.explode("found").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
        .filter(F.col("n_toxic") * rows > 2 * F.col("n") * toxic)
        .filter("n_toxic > 2")
        .toPandas()
    )
    chosen = _choose(counts, toxic, rows)
    vocabulary = F.array(*map(F.lit, chosen)).cast("array<string>")
    # Texts with the same evidence count as one row, so the table is small: most have none.
    same = labelled.groupBy("toxic", F.array_intersect("found", vocabulary).alias("found")).agg(F.count("*").alias("rows"))
    table = same.toPandas()
    place = {word: n for n, word in enumerate(chosen)}
    x = np.zeros((len(table), len(chosen)))
    for row, found in enumerate(table["found"]):
        x[row, [place[w] for w in found]] = 1
    y, n = table["toxic"].to_numpy(float), table["rows"].to_numpy(float)
    # Words that merely keep company with telling ones, as in copies of a text, get next to no weight.
    shares = (x.T @ (n * y) + 0.5) / (x.T @ n + 1)
    telling = (_logistic(x, y, n)[1:] >= LEAST_WEIGHT) & (shares >= LEAST_SHARE)
    none = n * ~x[:, telling].any(axis=1)
    words = dict(zip((w for w, t in zip(chosen, telling) if t), map(float, shares[telling])))
    return ToxicityModel(costs, words, float(((none * y).sum() + 0.5) / (none.sum() + 1)))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
