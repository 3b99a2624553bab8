"""Exact top-k by inner product with a bit-sliced index.

The index holds blocks of rows. In a block, each attribute is quantised and stored as
bitmaps, one for each binary digit, with a bit for every row. A query adds these slices
up with bitmap arithmetic, which scores all rows of the block at once. Going from the
most significant slice of the sums downward selects the rows that can be among the
best; their scores are then computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.vectors import best_of_each, matrix, usable_vectors
from eventide.operators.joins import materialize

BLOCK_ROWS, QUERY_ROWS = 4096, 512
# Quantisation steps of the rows' and the queries' attributes in the bitmaps.
ROW_STEP, QUERY_STEP = 8, 4

_INDEX = "block long, ids array<long>, attributes array<long>, slices binary, digits int"


def build_block(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps of the quantised attributes, shifted to be at least 0.

    Returns an array of (attribute, binary digit, 64-row word) and the number of digits.
    """
    quantised = np.rint(rows / ROW_STEP).astype(np.int64)
    digits = max(int(np.abs(quantised).max(initial=0)).bit_length(), 1) + 1
    shifted = (quantised + (1 << (digits - 1))).T
    bits = np.zeros((shifted.shape[0], digits, -(-len(ids) // 64) * 64), dtype=bool)
    for digit in range(digits):
        bits[:, digit, : len(ids)] = (shifted >> digit) & 1
    return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64), digits


def _signed_digits(value: int) -> list[tuple[int, int]]:
    """A number as few powers of two: (exponent, sign) with no two neighbours."""
    out, exponent = [], 0
    while value:
        if value & 1:
            sign = 2 - (value & 3)
            out.append((exponent, sign))
            value -= sign
        value >>= 1
        exponent += 1
    return out


def add_slices(slices: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """Bitmaps of the sums over all attributes of query value times row value, plus a
    constant that is the same for all rows; the least significant one comes first.

    ``slices`` has a bitmap and then its complement for each attribute and digit; a
    complement stands for subtraction. Full adders turn three bitmaps of a weight into
    one of it and one of the next.
    """
    attributes, digits = slices.shape[1:3]
    by_weight: list[list[tuple[int, int, int]]] = []
    for attribute, value in enumerate(query.tolist()):
        for exponent, sign in _signed_digits(value):
            while len(by_weight) < exponent + digits:
                by_weight.append([])
            for digit in range(digits):
                by_weight[exponent + digit].append((int(sign < 0), attribute, digit))
    carried = np.zeros((0, slices.shape[-1]), dtype=np.uint64)
    sums = []
    weight = 0
    while weight < len(by_weight) or len(carried):
        here = carried
        if weight < len(by_weight) and by_weight[weight]:
            side, attribute, digit = np.array(by_weight[weight]).T
            here = np.concatenate([carried, slices[side, attribute, digit]])
        carries = []
        while len(here) > 1:
            if len(here) == 2:
                carries.append(here[:1] & here[1:])
                here = here[:1] ^ here[1:]
                break
            third = len(here) // 3
            a, b, c = here[:third], here[third : 2 * third], here[2 * third : 3 * third]
            half = a ^ b
            carries.append((a & b) | (half & c))
            here = np.concatenate([half ^ c, here[3 * third :]])
        sums.append(here[0] if len(here) else np.zeros(slices.shape[-1], dtype=np.uint64))
        carried = np.concatenate(carries) if carries else carried[:0]
        weight += 1
    return sums


def select_top(sums: list[np.ndarray], rows: np.ndarray, best: int, slack: int) -> np.ndarray:
    """Bitmap of the ``rows`` whose sum is at most ``slack`` below the ``best``-th largest."""
    if int(np.bitwise_count(rows).sum()) <= best:
        return rows
    open_rows, value, wanted = rows, 0, best
    for digit in reversed(range(len(sums))):
        ones = open_rows & sums[digit]
        n = int(np.bitwise_count(ones).sum())
        if n >= wanted:
            open_rows, value = ones, value | 1 << digit
        else:
            open_rows, wanted = open_rows & ~sums[digit], wanted - n
    least = max(value - slack, 0)
    above, level = np.zeros_like(rows), rows
    for digit in reversed(range(len(sums))):
        if least >> digit & 1:
            level = level & sums[digit]
        else:
            above, level = above | (level & sums[digit]), level & ~sums[digit]
    return above | level


def build_index(vectors: DataFrame) -> DataFrame:
    """Index rows of integer vectors (columns ``id`` and ``vector``) in blocks of about BLOCK_ROWS."""
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))

    def build(table: pa.Table) -> pa.Table:
        ids, rows = table["id"].to_numpy(), matrix(table["vector"])
        slices, digits = build_block(ids, rows)
        return pa.table({
            "block": table["block"].slice(0, 1), "ids": pa.array([ids]), "attributes": pa.array([rows.ravel()]),
            "slices": pa.array([slices.tobytes()]), "digits": pa.array([digits], pa.int32()),
        })

    return vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("block").applyInArrow(build, _INDEX)


_FOUND = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


def search_block(queries: pa.Table, index: pa.Table, best: int) -> pa.Table:
    """The ``best`` rows of one index block for each query, by exact score, ties to smaller ids."""
    if not len(queries) or not len(index):
        return _FOUND.empty_table()
    block = index.slice(0, 1).to_pylist()[0]
    ids = np.array(block["ids"])
    rows = np.array(block["attributes"]).reshape(len(ids), -1)
    slices = np.frombuffer(block["slices"], dtype=np.uint64).reshape(rows.shape[1], block["digits"], -1)
    slices = np.stack([slices, ~slices])
    everything = np.packbits(np.arange(slices.shape[-1] * 64) < len(ids), bitorder="little").view(np.uint64)
    lost = np.sqrt(((rows - ROW_STEP * np.rint(rows / ROW_STEP)) ** 2).sum(axis=1).max())
    longest = np.sqrt((rows.astype(float) ** 2).sum(axis=1).max()) + lost
    found = []
    for query_id, query in zip(queries["id"].to_pylist(), matrix(queries["vector"]), strict=True):
        rounded = np.rint(query / QUERY_STEP).astype(np.int64)
        # How far a sum can be from the exact score, by the lengths of what rounding lost.
        error = np.linalg.norm(query) * lost + np.linalg.norm(query - QUERY_STEP * rounded) * longest
        slack = int(2 * error / (ROW_STEP * QUERY_STEP)) + 2
        chosen = select_top(add_slices(slices, rounded), everything, best + 1, slack)
        near = np.flatnonzero(np.unpackbits(chosen.view(np.uint8), bitorder="little"))
        near = near[ids[near] != query_id]
        scores = rows[near] @ query
        order = np.lexsort((ids[near], -scores))[:best]
        found.append((np.full(len(order), query_id), ids[near][order], scores[order]))
    return pa.Table.from_arrays([np.concatenate(x) for x in zip(*found, strict=True)], schema=_FOUND)


def top_inner_products(
    table: DataFrame, queries: DataFrame, best: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """The ``best`` rows for each query by the inner product of floor(scale * x) over all
    components x: ``query_id``, ``rank`` from 1, ``id`` and the integer ``score``; ties go to
    smaller ids. The result is exact.

    Both tables hold integer ids and vectors of one length. A query's own id is no
    candidate. Vectors that are null or hold a null or non-finite component take no part.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")
    index = materialize(build_index(usable_vectors(table, id_col, vector_col).select("id", whole)))
    asking = materialize(usable_vectors(queries, id_col, vector_col).select("id", whole))
    parts = max(1, -(-asking.count() // QUERY_ROWS))
    blocks = index.select("block")
    asked = asking.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    n_blocks = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    left = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<long>")))
    right = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    keys = ["block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        lambda q, i: search_block(q, i, best), "query_id long, id long, score long"
    )
    return best_of_each(found, best, [F.desc("score"), "id"]).select("query_id", "rank", "id", "score")
