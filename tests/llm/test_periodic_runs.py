"""Runs of repeated words against a plain search. All texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from amrscope.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch with its smallest period, by trying all of them."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_words(rng):
    """Words from a small set, with stretches that repeat."""
    letters = "ab" if rng.random() < 0.5 else "abcdef"
    out = []
    while len(out) < rng.randrange(1, 400):
        part = [rng.choice(letters) for _ in range(rng.randrange(1, 40))]
        out += part * rng.choice([1, 1, 3, 4, 5, 9]) + part[:rng.randrange(len(part))]
    return out


def test_runs_equal_plain_search():
    rng = random.Random(3)
    texts = [made_up_words(rng) for _ in range(150)] + [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 700, list("ab") * 40,
                                                       ["a"] * 300 + ["b"] + ["a"] * 300]
    got = periodic_runs.find_runs([np.array([ord(w) for w in t], np.int64) for t in texts])
    for k, text in enumerate(texts):
        assert list(map(tuple, got[1:, got[0] == k].T.tolist())) == plain_runs(text), text


def test_transform_multiplies():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 1 << 30, (2, 64, 3)).astype(np.uint64)
    prime = int(periodic_runs.PRIME)
    got = periodic_runs._inverse(periodic_runs._reduced(
        periodic_runs._transform(a.copy()) * periodic_runs._transform(b.copy())))
    for column in range(3):
        want = [sum(int(a[i, column]) * int(b[(k - i) % 64, column]) for i in range(64)) % prime for k in range(64)]
        assert got[:, column].tolist() == want


def test_collapsed_documents(spark):
    text = "x " + "go on " * 5 + "then stop"
    rows = [(1, text, "s"), (1, text, "s"), (2, None, None), (None, "", "s"), (3, "no no no no no no", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    got = sorted(periodic_runs.collapse_runs(docs).collect(), key=lambda r: (r.doc_id or 0, r.n_runs))
    assert [(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.collapsed) for r in got] == [
        (None, 0, None, None, None, None, ""), (1, 1, 1, 10, 2, 5000, "x go on then stop"),
        (1, 1, 1, 10, 2, 5000, "x go on then stop"), (2, 0, None, None, None, None, ""), (3, 1, 0, 6, 1, 6000, "no")]
    assert got[1].runs_sha256 == hashlib.sha256(b"1,10,2\n").hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"x go on then stop").hexdigest()
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []


def test_batches_with_and_without_runs(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        texts = ["no run"] * 4 + ["go " * 9] * 2 + ["no run"] * 3
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        got = periodic_runs.collapse_runs(docs).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r.length for r in got] == [None] * 4 + [9] * 2 + [None] * 3


@pytest.mark.parametrize("period", [1, 700, 5000])
def test_long_text(period):
    words = np.arange(period)[np.arange(30_000) % period]
    assert periodic_runs.find_runs([words, words[:10]])[:, 0].tolist() == [0, 0, 30_000, period]
