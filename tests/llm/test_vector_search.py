"""Vector searches against brute force on random vectors made for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from eventide.llm.bit_sliced_search import top_inner_products
from eventide.llm.tree_search import nearest_neighbours


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(3000, 16)) * 0.3)]
    rows += [(3000 + i, rows[50][1]) for i in range(600)]  # many equal vectors
    rows += [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def usable(table):
    rows = [r for r in table.collect() if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])


def test_top_products_are_exact(table):
    ids, x = usable(table)
    x = np.floor(256 * x).astype(np.int64)
    got = top_inner_products(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    want = []
    for q in np.flatnonzero(ids % 50 == 0)[np.argsort(ids[ids % 50 == 0])]:
        scores = x @ x[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want += [(ids[q], rank, ids[i], scores[i]) for rank, i in enumerate(order, 1)]
    assert [tuple(r) for r in got] == want


def test_nearest_neighbours_reach_the_wanted_recall(table):
    ids, x = usable(table)
    ids, x = ids[(x != 0).any(axis=1)], x[(x != 0).any(axis=1)]
    got = {(r.query_id, r.id): r for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()}
    hits = total = 0
    for q in np.flatnonzero(ids % 50 == 0):
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, far)) if i != q][:10]
        hits += sum((ids[q], ids[i]) in got for i in order)
        total += 10
    assert len(got) == total and hits / total >= 0.9


def test_empty_tables(table):
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
    assert top_inner_products(table.limit(0), table.limit(0)).count() == 0
