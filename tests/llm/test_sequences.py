"""Token ids, periodic runs and whitened vectors against independent versions, on small made-up rows."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabmetrics.llm import bpe, periodic_runs, whitening

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def reference(ranks):
    own = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own, special_tokens={})


def test_ids_equal_the_reference_tokenizer_for_every_character(ranks, reference):
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(points[i : i + 40]) for i in range(0, len(points), 40)]
    texts += [f"a{c}a {c} 1{c}" for c in points[:0x3100]]
    own = bpe.vocabulary(ranks)
    found = own.encode(texts, bpe.split_pattern())
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == reference.encode_ordinary_batch(texts)
    assert [own.decode(ids).decode() for ids in found] == texts


def test_ids_of_long_and_repetitive_parts(ranks, reference, monkeypatch):
    rng = random.Random(4)
    texts = ["a" * 50_000, " " * 9_000, "=-" * 3_000]
    texts += ["".join(rng.choices("abstn' \n1é漢.", k=rng.randrange(400))) for _ in range(2_000)]
    texts += ["".join(rng.choices("abst", k=rng.randrange(900))) for _ in range(200)]
    own, want = bpe.Vocabulary(ranks), reference.encode_ordinary_batch(texts)
    for widest in (bpe.WIDEST, 8):
        # A short limit sends most parts to the queue.
        monkeypatch.setattr(bpe, "WIDEST", widest)
        own.known.clear()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(texts, bpe.split_pattern())] == want


def test_encoded_columns(spark, ranks):
    texts = [None, "", "two words", "two words", "x" * 300_000, "<|endoftext|>"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    encoded = rows.withColumn("ids", bpe.encode(F.col("text"), ranks)).withColumn("back", bpe.decode(F.col("ids"), ranks))
    assert [bytes(r["back"]).decode() for r in encoded.orderBy("id").collect()] == [t or "" for t in texts]
    both = rows.select("id", bpe.round_trip(F.col("text"), ranks).alias("both")).select("id", "both.*")
    assert both.exceptAll(encoded.select("id", "ids", "back")).count() == 0
    assert encoded.limit(0).count() == both.limit(0).count() == 0


def every_run(words):
    """Runs by comparing the text with itself at every lag, smallest first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(periodic_runs.SHORTEST, 2 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repeated(phrase, length):
    return (phrase * (length // max(len(phrase), 1) + 1))[:length]


PHRASES = st.builds(repeated, st.text("ab", min_size=1, max_size=130), st.integers(1, 400))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.one_of(PHRASES, st.text("abcd", max_size=30)), max_size=4).map("".join), max_size=4))
def test_runs_equal_brute_force(texts):
    found = periodic_runs.search([[c.encode() for c in text] for text in texts])
    for text, (runs, collapsed) in zip(texts, found):
        want = every_run(text)
        assert [tuple(r) for r in runs.tolist()] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert collapsed.decode() == " ".join(c for i, c in enumerate(text) if i not in gone)


def test_runs_that_meet_and_nest():
    """Long runs made of short ones, whose blocks are no minimizers."""
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    for text in ("ab" * 100 + "a" + "ab" * 100 + "a", ("a" * 70 + "b") * 9, ("abaab" * 30 + "b") * 4, fibonacci[-1]):
        ((runs, _),) = periodic_runs.search([[c.encode() for c in text]])
        assert [tuple(r) for r in runs.tolist()] == every_run(text)


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \n ", "no run here", "go on " * 40_000, "so it goes\n" * 6, "so it goes\n" * 6]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = rows.select("id", periodic_runs.periodic_runs(F.col("text")).alias("f")).select("id", "f.*").orderBy("id").collect()
    assert [[tuple(r) for r in row["runs"]] for row in found] == [[], [], [], [], [(0, 80_000, 2)], [(0, 18, 3)], [(0, 18, 3)]]
    assert [row["collapsed"] for row in found] == ["", "", "", "no run here", "go on", "so it goes", "so it goes"]


def test_singular_values_and_vectors():
    rng = np.random.default_rng(2)
    spread = rng.normal(size=(40, 9)) * np.logspace(0, -7, 9)
    tied = np.repeat(np.eye(5), 3, axis=0) @ np.linalg.qr(rng.normal(size=(5, 5)))[0]
    for rows in (spread, tied, np.vstack([np.eye(6), -np.eye(6)]), np.outer(np.arange(5.0), [1, 2, 3]), np.ones((2, 1))):
        factor = np.linalg.qr(rows, mode="r")
        factor = np.vstack([factor, np.zeros((rows.shape[1] - len(factor), rows.shape[1]))])
        diagonal, upper, right = whitening.bidiagonal(factor)
        values = whitening.squared_singular_values(diagonal, upper)
        want = np.linalg.svd(rows, compute_uv=False)
        assert np.allclose(np.sqrt(values)[: len(want)], want, rtol=1e-8, atol=1e-14 * want[0])
        leading = values[:4][values[:4] > 1e-20 * values[0]]
        vectors = right @ whitening.leading_vectors(diagonal, upper, leading)
        assert np.allclose(vectors.T @ vectors, np.eye(len(leading)), atol=1e-13)
        assert np.allclose(rows.T @ (rows @ vectors), vectors * leading, atol=1e-13 * leading[0])


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] + 7).tolist()
    odd = [None, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [], [1.0, 2.0]]
    rows = list(enumerate(data + [data[0]] * 50 + odd))
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("component", F.lit("x"))
    got = whitening.whiten(embeddings, "vec_id", "embedding").toPandas()
    x = np.floor(256 * np.array(data)).astype(int)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 350 * 4 and (got["n"] == 300).all() and got["identity_error"].max() < 1e-9
    for component in range(1, 5):
        own = got[(got["component"] == component) & (got["vec_id"] < 300)].sort_values("vec_id")
        want = (x - x.mean(axis=0)) @ vectors[:, -component] / np.sqrt(values[-component])
        assert np.allclose(own["whitened"], want, atol=1e-9) or np.allclose(own["whitened"], -want, atol=1e-9)
        assert np.allclose(own["explained"], values[-component] / values.sum())
        assert own["deviation"].tolist() == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema), "vec_id", "embedding").count() == 0
