"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under one of its
leaves. A query visits leaves best bin first: a priority queue always opens the node
whose centre is nearest. How many leaves a query visits is calibrated: it is widened
until queries with known neighbours find the wanted share of them.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.vectors import best_of_each, matrix, usable_vectors
from eventide.operators.joins import materialize

# Vectors that the tree is fitted on, and queries that calibrate the search.
SAMPLE_ROWS = 16_000
CALIBRATION_QUERIES = 200
BRANCHES = 8
# Sample vectors under which a node is not split further.
LEAF_SAMPLE = 200
WANTED_RECALL = 0.97
# The first leaves of a query report as many neighbours as are wanted, however far.
FULL_LEAVES = 3
# Bounds on the vectors, and on the queries, that one task compares at once.
LEAST_BLOCK, MOST_BLOCK, QUERY_BLOCK = 64, 8192, 1024


@dataclass(frozen=True)
class Tree:
    """Centres of all nodes (node 0 is the root) and each node's children; leaves have none."""

    centres: np.ndarray
    children: list[list[int]]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: from the root, always the child with the nearest centre."""
        at = np.zeros(len(vectors), dtype=np.int64)
        for node, below in enumerate(self.children):  # children come after their parents
            here = np.flatnonzero(at == node)
            if below and len(here):
                at[here] = np.array(below)[_distances(vectors[here], self.centres[below]).argmin(axis=1)]
        return at

    def visits(self, vectors: np.ndarray, most: int | None = None) -> list[list[int]]:
        """The first ``most`` leaves (or all) of each vector in best-bin-first order."""
        out = []
        for near in _distances(vectors, self.centres):
            queue, leaves = [(0.0, 0)], []
            while queue and (most is None or len(leaves) < most):
                _, node = heapq.heappop(queue)
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(queue, (near[child], child))
                else:
                    leaves.append(node)
            out.append(leaves)
        return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, up to rounding."""
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


def fit_tree(sample: np.ndarray, branches: int = BRANCHES, leaf: int = LEAF_SAMPLE, seed: int = 3) -> Tree:
    """Split the sample by k-means again and again until no node has over ``leaf`` vectors."""
    rng = np.random.default_rng(seed)
    centres, children, members = [sample.mean(axis=0)], [[]], [np.arange(len(sample))]
    node = 0
    while node < len(centres):
        own = sample[members[node]]
        if len(own) > leaf:
            middle = own[rng.choice(len(own), branches, replace=False)]
            for _ in range(10):
                nearest = _distances(own, middle).argmin(axis=1)
                for i in range(branches):
                    if (nearest == i).any():
                        middle[i] = own[nearest == i].mean(axis=0)
            nearest = _distances(own, middle).argmin(axis=1)
            used = np.unique(nearest)
            if len(used) > 1:  # equal vectors can't be split
                for i in used:
                    children[node].append(len(centres))
                    centres.append(middle[i])
                    children.append([])
                    members.append(members[node][nearest == i])
        node += 1
    return Tree(np.array(centres), children)


_FOUND = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64()), ("leaf", pa.int64())])


def nearest_in_block(queries: pa.Table, vectors: pa.Table, best: int) -> pa.Table:
    """The ``best`` nearest vectors to each query by exact distance, ties to smaller ids,
    as far as they are within the query's ``within``, a squared distance, if it has one."""
    if not len(queries) or not len(vectors):
        return _FOUND.empty_table()
    q, v = matrix(queries["vector"]), matrix(vectors["vector"])
    query_ids, ids, leaves = queries["id"].to_numpy(), vectors["id"].to_numpy(), vectors["leaf"].to_numpy()
    rough = _distances(q, v)
    rough[query_ids[:, None] == ids] = np.inf
    limit = np.partition(rough, min(best, len(v)) - 1, axis=1)[:, min(best, len(v)) - 1]
    if "within" in queries.column_names:
        limit = np.minimum(limit, queries["within"].to_numpy())
    rows, parts = [], []
    for i in range(len(q)):
        near = np.flatnonzero((rough[i] <= limit[i] * (1 + 1e-9) + 1e-9 * (1 + (q[i] ** 2).sum())) & np.isfinite(rough[i]))
        exact = np.sqrt(((v[near] - q[i]) ** 2).sum(axis=1))
        order = np.lexsort((ids[near], exact))[:best]
        rows.append(np.full(len(order), query_ids[i]))
        parts.append((ids[near][order], exact[order], leaves[near][order]))
    return pa.Table.from_arrays([np.concatenate(rows), *(np.concatenate(x) for x in zip(*parts, strict=True))], schema=_FOUND)


def _calibrated_visits(tree: Tree, filed: DataFrame, sample: DataFrame, best: int, recall: float) -> int:
    """How many leaves a query must visit to find the wanted share of its true neighbours."""
    asked = sample.toArrow()
    vectors = matrix(asked["vector"])

    def nearest(batches):
        for batch in batches:
            yield from nearest_in_block(asked, pa.Table.from_batches([batch]), best).to_batches()

    found = best_of_each(filed.mapInArrow(nearest, "query_id long, id long, score double, leaf long"), best, ["score", "id"])
    order = dict(zip(asked["id"].to_pylist(), tree.visits(vectors), strict=True))
    ranks = np.array([order[r["query_id"]].index(r["leaf"]) for r in found.select("query_id", "leaf").collect()])
    visits, n_leaves = 1, sum(not c for c in tree.children)
    while visits < n_leaves and (ranks < visits).mean() < recall:
        visits += 1
    return visits


def nearest_neighbours(
    table: DataFrame,
    queries: DataFrame,
    best: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = WANTED_RECALL,
) -> DataFrame:
    """The ``best`` nearest vectors found for each query: ``query_id``, ``rank`` from 1, ``id``
    and ``score``, the Euclidean distance in double precision; ties go to smaller ids.

    Both tables hold integer ids and vectors of one length. A query's own id is no
    candidate. Vectors that are null, zero or hold a null or non-finite component take
    no part. Leaves with many vectors are split among tasks, as are many queries.
    """
    filed_schema = "id long, vector array<double>, leaf long"
    vectors = usable_vectors(table, id_col, vector_col, zeros=False)
    asking = usable_vectors(queries, id_col, vector_col, zeros=False)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
    if not len(sample):
        return table.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    known_ids, known = sample["id"].to_numpy(), matrix(sample["vector"])
    tree = fit_tree(known)

    def file_under_leaves(batches):
        for batch in batches:
            leaves = tree.leaves_of(matrix(batch.column("vector"))) if len(batch) else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], names=["id", "vector", "leaf"])

    filed = materialize(vectors.mapInArrow(file_under_leaves, filed_schema))
    calibration = asking.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_QUERIES)
    visits = _calibrated_visits(tree, filed, calibration, best, recall)

    def visit_leaves(batches):
        """Add the leaves to visit, and the distance within which the sample alone has four
        times the neighbours wanted: later leaves need not report anything beyond it."""
        for batch in batches:
            for first in range(0, len(batch), 256):
                some = batch.slice(first, 256)
                asked = matrix(some.column("vector"))
                far = _distances(asked, known)
                far[some.column("id").to_numpy()[:, None] == known_ids] = np.inf
                n = 4 * best
                within = np.partition(far, n - 1, axis=1)[:, n - 1] if len(known) > n else np.full(len(some), np.inf)
                leaves = pa.array(tree.visits(asked, visits), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(within), leaves], names=["id", "vector", "within", "leaves"])

    visiting = asking.mapInArrow(visit_leaves, "id long, vector array<double>, within double, leaves array<long>")
    visiting = visiting.select("id", "vector", "within", F.posexplode("leaves").alias("order", "leaf"))
    within = F.when(F.col("order") < FULL_LEAVES, F.lit(float("inf"))).otherwise(F.col("within"))
    visiting = materialize(visiting.select("id", "vector", within.alias("within"), "leaf"))
    sizes = filed.groupBy("leaf").agg(F.count("*").alias("n")).join(visiting.groupBy("leaf").agg(F.count("*").alias("asked")), "leaf")
    total = filed.count()
    block = min(max(total // sum(not c for c in tree.children), LEAST_BLOCK), MOST_BLOCK)
    blocks = materialize(sizes.select("leaf", F.ceil(F.col("n") / block).alias("parts"), F.ceil(F.col("asked") / QUERY_BLOCK).alias("query_parts")))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Deal a leaf's rows to its parts, and copy them for each part of the other side."""
        rows = rows.join(blocks, "leaf").withColumn("_own", F.pmod(F.xxhash64("id"), own))
        return rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    left = dealt(visiting, "query_parts", "parts").select("id", "vector", "within", "leaf", F.col("_other").alias("part"), F.col("_own").alias("query_part"))
    right = dealt(filed, "parts", "query_parts").select("id", "vector", "leaf", F.col("_own").alias("part"), F.col("_other").alias("query_part"))
    keys = ["leaf", "part", "query_part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda q, v: nearest_in_block(q, v, best), "query_id long, id long, score double, leaf long"
    )
    return best_of_each(found, best, ["score", "id"]).select("query_id", "rank", "id", "score")
