"""Documents ranked by the words that they share with short query texts.

The grid of asked terms and documents holds what each term adds to the score of each
document. Documents are taken in ranges; the part of the grid over a range is kept as a
k2-treap: a quadtree of its non-empty cells, down to single entries, in which each cell
stores the largest value below it.

For a query, the paths of all its terms' rows descend together: a range of columns has the
sum of its cells' maxima as bound, and single columns have their exact score. The ranges
with the highest bound are halved first, until no bound reaches the wanted number of best
scores. Tasks carry their best scores from range to range, so later ones are mostly skipped.

Scores are integers: a term's weight, ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, times
a part that grows with its occurrences and falls with the document's length.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from pyspark.sql.window import Window

from eventide.llm.hashing import breaks_at, text_slices, word_hashes
from eventide.operators.joins import materialize

# ASCII letters and digits make up terms, and all other characters outside ASCII.
NOT_TERMS = breaks_at(bytes(b for b in range(128) if not chr(b).isalnum()))
# Queries are searched in passes over the documents, each with about so many terms.
MOST_TERMS = 1_000_000
# Documents and grid entries of one range.
RANGE_DOCUMENTS = 1 << 13
RANGE_ENTRIES = 1 << 21
# Column ranges that are halved at once.
STEP = 64


class ImpactTreap:
    """Quadtree over a sparse grid of positive values with the maximum of each cell.

    ``cells[level]`` holds the maxima of the non-empty cells with sides of 2 ** level, and
    ``below[level]`` the places of their four quarters one level down, -1 for empty ones.
    The last cell of each level stands for all empty ones.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> None:
        bits = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
        codes = np.zeros(len(rows), dtype=np.int64)
        for bit in range(bits):
            codes |= ((columns >> bit & 1) | (rows >> bit & 1) << 1) << 2 * bit
        order = np.argsort(codes, kind="stable")
        codes, values = codes[order], values[order]
        self.cells, self.below = [np.append(values, 0)], [np.zeros((0, 4), dtype=np.int32)]
        for _ in range(bits):
            new = np.ones(len(codes), dtype=bool)
            new[1:] = codes[1:] >> 2 != codes[:-1] >> 2
            starts = np.flatnonzero(new)
            quarters = np.full((len(starts) + 1, 4), -1, dtype=np.int32)
            quarters[np.cumsum(new) - 1, codes & 3] = np.arange(len(codes))
            values = np.maximum.reduceat(values, starts) if len(starts) else values
            codes = codes[starts] >> 2
            self.cells.append(np.append(values, 0))
            self.below.append(quarters)

    def best_columns(self, rows: np.ndarray, wanted: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Columns whose sum over the ``rows`` is at least ``least`` and among the ``wanted``
        highest, with all ties of the last one, and these sums."""
        top = len(self.cells) - 1
        number = count()
        root = np.full((1, len(rows)), 0 if len(self.cells[top]) > 1 else -1)
        waiting = [(-int(self.cells[top][root].sum()), next(number), top, np.zeros(1, np.int64), root)]
        columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while waiting and -waiting[0][0] >= least:
            _, _, level, first, cells = heapq.heappop(waiting)
            bounds = self.cells[level][cells].sum(axis=1)
            keep = bounds >= least
            first, cells, bounds = first[keep], cells[keep], bounds[keep]
            if level == 0:
                columns, sums = np.append(columns, first), np.append(sums, bounds)
                if len(sums) >= wanted:
                    least = max(least, int(np.partition(sums, -wanted)[-wanted]))
                    columns, sums = columns[sums >= least], sums[sums >= least]
                continue
            lower = (rows >> level - 1 & 1) << 1
            cells = np.concatenate([self.below[level][cells, lower], self.below[level][cells, lower | 1]])
            first = np.concatenate([first, first + (1 << level - 1)])
            bounds = self.cells[level - 1][cells].sum(axis=1)
            order = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds >= least)]
            for part in range(0, len(order), STEP):
                some = order[part : part + STEP]
                heapq.heappush(waiting, (-int(bounds[some[0]]), next(number), level - 1, first[some], cells[some]))
        return columns, sums


def _item_terms(items: DataFrame) -> DataFrame:
    """Distinct (``item``, ``term``) pairs for columns ``item`` and ``text``."""

    def terms(batches):
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                hashes, rows, _, _ = word_hashes(data, offsets, NOT_TERMS)
                owner = pa.array(np.repeat(np.arange(first, end), np.diff(rows)))
                yield pa.RecordBatch.from_arrays([batch.column("item").take(owner), pa.array(hashes.view(np.int64))], names=["item", "term"])

    schema = StructType().add("item", items.schema["item"].dataType).add("term", LongType())
    return materialize(items.mapInArrow(terms, schema).distinct())


def _occurrences(documents: DataFrame, asked: np.ndarray) -> DataFrame:
    """For columns ``id`` and ``text``: ``n_terms`` of each document, and which of the
    ``asked`` hashes (ascending) it holds how often."""

    def find(batches):
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                hashes, rows, _, _ = word_hashes(data, offsets, NOT_TERMS)
                at = np.minimum(np.searchsorted(asked, hashes), len(asked) - 1)
                known = asked[at] == hashes
                owner = np.repeat(np.arange(end - first), np.diff(rows))[known]
                pairs, times = np.unique(owner * len(asked) + at[known], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(end - first + 1) * len(asked)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, end - first),
                        pa.array(np.diff(rows).astype(np.int64)),
                        pa.ListArray.from_arrays(ends, pa.array((pairs % len(asked)).astype(np.int32))),
                        pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
                    ],
                    names=["id", "n_terms", "terms", "times"],
                )

    return materialize(documents.mapInArrow(find, "id long, n_terms long, terms array<int>, times array<int>"))


def _ranges(batches):
    """Tables of up to about RANGE_DOCUMENTS rows and RANGE_ENTRIES terms."""
    waiting, rows, entries = [], 0, 0
    for batch in batches:
        for first in range(0, len(batch), 1024):
            part = batch.slice(first, 1024)
            waiting.append(part)
            rows, entries = rows + len(part), entries + len(part.column("terms").flatten())
            if rows >= RANGE_DOCUMENTS or entries >= RANGE_ENTRIES:
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting, rows, entries = [], 0, 0
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _search(batches, items: list[np.ndarray], row_of: np.ndarray, weights: np.ndarray, n_documents: int, n_terms: int, best: int):
    """The ``best`` documents of this task for each item, given as the rows of its terms.

    ``row_of`` and ``weights`` are by term; rows are in order of weight, so that
    neighbouring ones have similar values.
    """
    ids = [np.zeros(0, np.int64)] * len(items)
    scores = [np.zeros(0, np.int64)] * len(items)
    for table in _ranges(batches):
        terms, times = (table[name].combine_chunks() for name in ("terms", "times"))
        column = np.repeat(np.arange(len(table)), terms.value_lengths().to_numpy())
        terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        length = 100 - 90 + 90 * table["n_terms"].to_numpy() * n_documents // n_terms
        values = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[column]))
        treap = ImpactTreap(row_of[terms].astype(np.int64), column, values)
        own = table["id"].to_numpy()
        for i, rows in enumerate(items):
            least = int(scores[i][-1]) if len(scores[i]) == best else 1
            columns, sums = treap.best_columns(rows, best, max(least, 1))
            found, total = np.append(ids[i], own[columns]), np.append(scores[i], sums)
            order = np.lexsort((found, -total))[:best]
            ids[i], scores[i] = found[order], total[order]
    owner = np.repeat(np.arange(len(items)), [len(x) for x in ids])
    if len(owner):
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (owner, np.concatenate(ids), np.concatenate(scores))], names=["item", "id", "score"])


def _ranked(documents: DataFrame, terms: pa.Table, best: int) -> DataFrame:
    """Best documents for the items of some (``item``, ``term``) pairs."""
    spark = documents.sparkSession
    asked, term_of = np.unique(terms["term"].to_numpy().view(np.uint64), return_inverse=True)
    names = terms["item"].combine_chunks().dictionary_encode(null_encoding="encode")
    item_of = names.indices.to_numpy()
    held = _occurrences(documents, asked)
    n_documents, n_terms = held.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    counted = held.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
    holding = np.zeros(len(asked))
    holding[counted["term"].to_numpy()] = counted["n"].to_numpy()
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * holding + 1))).astype(np.int64)
    row_of = np.empty(len(asked), dtype=np.int64)
    row_of[np.argsort(-weights, kind="stable")] = np.arange(len(asked))
    order = np.argsort(item_of, kind="stable")
    items = np.split(row_of[term_of][order], np.cumsum(np.bincount(item_of, minlength=len(names.dictionary)))[:-1])

    def search(batches):
        return _search(batches, items, row_of, weights, n_documents, n_terms, best)

    found = held.where("id IS NOT NULL AND size(terms) > 0").mapInArrow(search, "item long, id long, score long")
    first = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = materialize(found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best))
    labels = pa.table({"item": np.arange(len(names.dictionary)), "item_id": names.dictionary})
    return ranked.join(F.broadcast(spark.createDataFrame(labels)), "item").select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def rank_documents(
    documents: DataFrame, items: DataFrame, best: int = 10, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Only scores above 0 count, and equal ones go by ascending document id. All documents
    count for the statistics, also those with a null id, which are never returned. Document
    ids are integers. Null and empty texts hold no term; repeated document rows are ranked
    one by one; repeated item ids stand for one item with the terms of all their texts. Empty
    tables give no rows. Other columns don't matter.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    terms = _item_terms(items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")))
    passes = -(-terms.count() // MOST_TERMS)
    found = None
    for number in range(passes):
        some = terms.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).toArrow()
        if len(some):
            ranked = _ranked(texts, some, best)
            found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return documents.sparkSession.createDataFrame(
            [], StructType().add("item_id", items.schema[item_col].dataType).add("rank", "integer").add("doc_id", "long").add("score", "long")
        )
    return found
