"""Ranked search against plain Python, on texts that are made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from eventide.llm import lexical_search
from eventide.llm.lexical_search import ImpactTreap, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(documents, items, best=10):
    counts = [(i, Counter(terms(t))) for i, t in documents]
    n_documents, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, words in asked.items():
        found = []
        for i, c in counts:
            m = 100 - 90 + 90 * c.total() * n_documents // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in words if t in c
            )
            if score > 0 and i is not None:
                found.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:best], 1)]
    return sorted(map(str, rows))


def tables():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)] + ["Ünter", "naïve", "日本語", "A1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    documents = [(i, ", ".join(rng.choices(words, weights, k=rng.randrange(80)))) for i in range(1500)]
    documents += [(9, "w299 w299"), (9, "w299 w299"), (None, "w299 w1"), (5000, None), (5001, "!?"), (5002, "w5 " * 50_000)]
    items = [(k, " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for k in range(25)]
    items += [(100, "W299-w299"), (101, None), (102, "unheard"), (None, "w7"), (3, "naïve"), (103, "ünter")]
    return documents, items


@pytest.mark.parametrize("documents_at_once,passes", [(1 << 13, 1_000_000), (1024, 100)])
def test_ranking_equals_brute_force(spark, monkeypatch, documents_at_once, passes):
    monkeypatch.setattr(lexical_search, "RANGE_DOCUMENTS", documents_at_once)
    monkeypatch.setattr(lexical_search, "MOST_TERMS", passes)
    documents, items = tables()
    table = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, score int").coalesce(2)
    got = rank_documents(table, spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(str(tuple(r)) for r in got.collect()) == brute_force(documents, items)


def test_best_columns_of_a_grid():
    rng = np.random.default_rng(4)
    for rows, columns in ((5, 700), (900, 30), (64, 64), (1, 1)):
        grid = rng.integers(0, 9, (rows, columns)) * (rng.random((rows, columns)) < 0.3)
        at = np.nonzero(grid)
        treap = ImpactTreap(*at, grid[at])
        for _ in range(20):
            some = rng.choice(rows, rng.integers(1, min(rows, 12) + 1), replace=False)
            sums = grid[some].sum(axis=0)
            least = max(1, np.sort(sums)[-min(7, columns)])
            found, totals = treap.best_columns(some, 7)
            assert sorted(zip(found.tolist(), totals.tolist())) == [(c, s) for c, s in enumerate(sums.tolist()) if s >= least]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(documents.limit(0), items).collect() == []
    assert rank_documents(documents, items.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in rank_documents(documents, items).collect()] == [(1, 1, 1)]
