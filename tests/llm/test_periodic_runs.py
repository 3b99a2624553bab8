"""Periodic runs against brute force. All words here are made up for these tests."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from eventide.llm.periodic_runs import find_runs, periodic_runs, run_summary, runs_of_texts


def brute_force(words):
    """Maximal stretches with their smallest period, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def fibonacci(n):
    a, b = [0], [0, 1]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def loop(rng, n, letters):
    """A random word sequence with repeated parts, some of them repeated within each other."""
    words = [rng.randrange(letters) for _ in range(rng.randrange(1, 12))]
    while len(words) < n:
        part = words[rng.randrange(len(words)) :]
        words += part * rng.randrange(1, 5) + [rng.randrange(letters)] * rng.randrange(3)
    return words[:n]


def sequences():
    yield fibonacci(400)
    yield [i.bit_count() % 2 for i in range(2048)]
    yield [0] * 300
    yield [0] * 100 + [1] + [0] * 100 + [1] + [0] * 99
    yield ([0, 0, 1] * 40)[:-1] + [0] + [0, 1, 0] * 40
    rng = random.Random(3)
    for i in range(300):
        yield loop(rng, rng.randrange(1, 500), 2 + i % 3)
    for q in (1, 2, 3, 5):
        root = [rng.randrange(2) for _ in range(q)] + [2]
        for cut in range(q + 1):
            yield (root * 60)[: 200 + cut] + root * 50 + root[:1] + (root * 60)[cut:]


@pytest.mark.parametrize("words", list(sequences()), ids=lambda w: str(len(w)))
def test_all_runs_are_found(words):
    assert [tuple(r) for r in find_runs(np.array(words, dtype=np.int32), len(words)).tolist()] == brute_force(words)


def test_texts_are_searched_apart_and_exactly():
    texts = [b"", b"a b " * 8 + b"c", b"a b " * 3, b"x " * 11, b"x\t\n" * 12, "é é ".encode() * 12, b"one"]
    runs, collapsed = runs_of_texts(texts)
    assert [r.tolist() for r in runs] == [[], [[0, 16, 2]], [], [], [[0, 12, 1]], [[0, 12, 1]], []]
    assert collapsed == [b"", b"a b c", b"a b a b a b", b" ".join([b"x"] * 11), b"x", "é é".encode(), b"one"]


def test_long_texts_take_seconds():
    began = time.time()
    text = " ".join(f"w{i % 70_001}" for i in range(400_000)).encode()
    runs, _ = runs_of_texts([text, b"again " * 300_000])
    assert [r.tolist() for r in runs] == [[[0, 400_000, 70_001]], [[0, 300_000, 1]]]
    assert time.time() - began < 60


def test_odd_rows(spark):
    rows = [(1, None, 7), (1, "", 7), (None, "a b c " * 5, 7), (None, "a b c " * 5, 7), (2, "u v " * 6 + "w " * 12, 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = run_summary(periodic_runs(table)).drop("runs_sha256", "collapsed_sha256").collect()
    none = (None, None, None, None)
    looped = (None, 1, 0, 15, 3, 5000)
    want = [(1, 0, *none), (1, 0, *none), looped, looped, (2, 2, 0, 12, 2, 6000)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert run_summary(periodic_runs(table.limit(0))).collect() == []
