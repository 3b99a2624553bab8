"""Near-duplicate documents from sketches and rare shingles.

One hash function orders all shingles; a document's sketch is its ``SKETCH``
smallest ones. Inverted lists of the smallest values bring similar documents
together, sketches of two documents' union estimate their similarity, and the full
shingle sets confirm every link.

A long inverted list would give a pair for each two of its documents. Instead, each
document is first compared with the list's most central ones: those whose own values are
the most widely shared, such as the text that a group of edited copies comes from. That
joins most of a large group with few comparisons.

What it leaves apart in long lists is then compared without exception: two similar sets
always share one of their rarest shingles (see :func:`rarest`), and all documents that
do, and are not in one group yet, meet in blocks of bounded size. Documents that share
many of these lie in the same blocks, and blocks of one large group never meet.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType
from pyspark.sql.window import Window

from eventide.llm.components import connected_components
from eventide.llm.hashing import mix64, shingle_hashes, text_slices, word_hashes
from eventide.operators.joins import materialize, sized_lookup

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# Smallest hashes kept of each document, to estimate similarities.
SKETCH = 64
# How many of them have inverted lists. Two documents with a similarity of 0.75 share
# none of their 16 smallest hashes with a probability of at most 0.25 ** 16.
LISTED = 16
# Documents of each list that all others are compared with first.
CENTRAL = 3
# One in so many documents is looked at to tell which shingles are common, so others have
# short lists at any table size. At most MOST_COMMON are kept.
SAMPLED = 16
MOST_COMMON = 1_000_000
# Documents of a block at most, and shingles that it has about. Groups of more than
# OWN_BLOCKS documents have blocks of their own.
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 1 << 19
OWN_BLOCKS = 256
# Shingles that are compared at once within a block.
COLUMNS = 2048
# Texts whose sets are held at once.
ROWS_AT_ONCE = 512

_SIGN = np.uint64(1 << 63)
_SET_KEY = ["n_shingles", "sum_a", "sum_b"]


def _sets(texts: pa.Array, words: int):
    """Sorted distinct shingle hashes of each text."""
    for first, end, data, offsets in text_slices(texts):
        hashes, rows, _, _ = word_hashes(data, offsets)
        shingles, at = shingle_hashes(hashes, rows, words)
        for i in range(end - first):
            yield np.unique(shingles[at[i] : at[i + 1]])


def _described(texts: pa.Array, words: int, chosen: Callable[[np.ndarray], np.ndarray]) -> list[pa.Array]:
    """Size, two checksums and the ``chosen`` hashes of each text's set.

    Hashes become signed integers of the same order.
    """
    sizes, sums, kept = [], [], []
    for found in _sets(texts, words):
        sizes.append(len(found))
        sums.append((found.sum(dtype=np.uint64), mix64(found ^ _SIGN).sum(dtype=np.uint64)))
        kept.append((chosen(found) ^ _SIGN).view(np.int64))
    checks = np.array(sums, dtype=np.uint64).reshape(-1, 2).view(np.int64)
    offsets = np.concatenate(([0], np.cumsum([len(k) for k in kept]))).astype(np.int32)
    values = np.concatenate(kept) if kept else np.zeros(0, dtype=np.int64)
    return [
        pa.array(sizes, pa.int64()), pa.array(checks[:, 0]), pa.array(checks[:, 1]),
        pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
    ]


def shingle_sets(
    documents: DataFrame, words: int = SHINGLE_WORDS, chosen: Callable[[np.ndarray], np.ndarray] = lambda found: found
) -> DataFrame:
    """For columns ``id`` and ``text``: the set's size and checksums, equal only for
    equal sets, and those of its hashes that ``chosen`` picks from them all in ascending order."""
    schema = StructType().add("id", documents.schema["id"].dataType)
    for name in _SET_KEY:
        schema = schema.add(name, LongType())

    def describe(batches):
        for whole in batches:
            for first in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), *_described(batch.column("text"), words, chosen)], names=["id", *_SET_KEY, "hashes"]
                )

    return documents.select("id", "text").mapInArrow(describe, schema.add("hashes", ArrayType(LongType())))


def _sets_of(nodes: DataFrame, texts: DataFrame, words: int, chosen: Callable[[np.ndarray], np.ndarray] = lambda found: found) -> DataFrame:
    """The ``chosen`` hashes of each node, computed from the text of its first document."""
    needed = nodes.select("node", F.col("first_id").alias("id"), *_SET_KEY)
    ids = sized_lookup(needed.select("id").distinct())
    return materialize(
        shingle_sets(texts.join(ids, "id", "left_semi"), words, chosen)
        .join(sized_lookup(needed), ["id", *_SET_KEY])
        .groupBy("node", "n_shingles")
        .agg(F.any_value("hashes").alias("hashes"))
    )


def inverted_lists(sets: DataFrame, listed: int = LISTED) -> DataFrame:
    """Nodes by each of their smallest hashes, with the ``length`` of the hash's list, from 2."""
    smallest = materialize(sets.select("node", F.explode(F.slice("hashes", 1, listed)).alias("hash")))
    return materialize(smallest.join(smallest.groupBy("hash").agg(F.count("*").alias("length")).where("length > 1"), "hash"))


def candidate_pairs(lists: DataFrame, central: int = CENTRAL) -> DataFrame:
    """Pairs (``a`` < ``b``) of nodes in one list, where one of the two is among the list's
    most central nodes. In lists of up to ``central`` + 1 nodes these are all pairs."""
    centrality = lists.groupBy("node").agg(F.sum(F.log("length")).alias("centrality"))
    order = Window.partitionBy("hash").orderBy(F.desc("centrality"), "node")
    # Written first, so that the join below can split a long list among tasks.
    pivots = materialize(
        lists.join(centrality, "node")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= central)
        .select("hash", F.col("node").alias("pivot"))
    )
    return (
        lists.join(pivots, "hash")
        .where("node <> pivot")
        .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b"))
        .distinct()
    )


def _with_both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Attach both nodes' set size and hashes."""
    for side in ("a", "b"):
        pairs = pairs.join(
            sets.select(F.col("node").alias(side), F.col("n_shingles").alias(f"size_{side}"), F.col("hashes").alias(f"hashes_{side}")),
            side,
        )
    return pairs


def _least_share(percent: int, sketch: int = SKETCH) -> float:
    """What similar sets share of their union's sketch at least, but for 4.5 standard deviations."""
    wanted = percent / 100
    return wanted - 4.5 * math.sqrt(wanted * (1 - wanted) / sketch)


def likely_pairs(pairs: DataFrame, sets: DataFrame, percent: int = SIMILAR_PERCENT, sketch: int = SKETCH) -> DataFrame:
    """Keep pairs whose similarity, estimated on the sketch of their union, is not far
    (4.5 standard deviations) below the wanted one, and whose sizes allow it."""
    union = F.slice(F.array_sort(F.array_union("hashes_a", "hashes_b")), 1, sketch)
    common = F.size(F.array_intersect(F.array_intersect("hashes_a", "hashes_b"), union))
    return (
        _with_both(pairs, sets)
        .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
        .where(common >= _least_share(percent, sketch) * F.size(union))
        .select("a", "b")
    )


def linked_pairs(pairs: DataFrame, full: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Keep pairs whose full sets have 100 * intersection >= percent * union."""
    common = F.size(F.array_intersect("hashes_a", "hashes_b"))
    return _with_both(pairs, full).where(100 * common >= percent * (F.col("size_a") + F.col("size_b") - common)).select("a", "b")


def rarest(common: np.ndarray, counts: np.ndarray, percent: int) -> Callable[[np.ndarray], np.ndarray]:
    """Choose so many of a set's rarest hashes that two similar sets share one of them.

    Similar sets have at least ``percent`` of either one's hashes in common. So if all
    hashes are in one order, the first of those in common comes, in both sets, before or
    right after the hashes that may be missing in the other. The order is by ``counts``
    of the ``common`` hashes (ascending), 0 for others; it decides only how many
    dissimilar sets meet, not which similar ones do. The chosen hashes are in that order.
    """

    def chosen(found: np.ndarray) -> np.ndarray:
        seen = np.zeros(len(found), dtype=np.int64)
        if len(common):
            at = np.minimum(np.searchsorted(common, found), len(common) - 1)
            seen = np.where(common[at] == found, counts[at], 0)
        return found[np.argsort(seen, kind="stable")[: len(found) - -(-percent * len(found) // 100) + 1]]

    return chosen


def _common_hashes(nodes: DataFrame, texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that several of a share of the nodes have, ascending, and how many have them."""
    sample = _sets_of(materialize(nodes.where(F.pmod(F.xxhash64("node"), F.lit(SAMPLED)) == 0)), texts, words)
    counted = sample.select(F.explode("hashes").alias("hash")).groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    found = materialize(counted.orderBy(F.desc("n"), "hash").limit(MOST_COMMON)).orderBy("hash").toArrow()
    return found["hash"].to_numpy().view(np.uint64) ^ _SIGN, found["n"].to_numpy()


def shared_hashes(left: pa.Table, right: pa.Table) -> np.ndarray:
    """How many of their ``hashes`` each row on the left and each on the right share."""
    lists = [side["hashes"].combine_chunks() for side in (left, right)]
    sets = [np.asarray(x.flatten()) for x in lists]
    rows = [np.repeat(np.arange(len(x)), np.asarray(x.value_lengths())) for x in lists]
    shared = np.intersect1d(*(np.unique(s) for s in sets), assume_unique=True)
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for first in range(0, len(shared), COLUMNS):
        some = shared[first : first + COLUMNS]
        held = []
        for hashes, row, side in zip(sets, rows, (left, right), strict=True):
            at = np.minimum(np.searchsorted(some, hashes), len(some) - 1)
            has = some[at] == hashes
            held.append(np.zeros((len(side), len(some)), dtype=np.float32))
            held[-1][row[has], at[has]] = 1
        common += held[0] @ held[1].T
    return common.astype(np.int64)


def _sides(table: pa.Table) -> list[pa.Table]:
    """The rows of block ``a`` and those of block ``b``, which may be the same."""
    return [table.filter(pa.array(table["block"].to_numpy() == table[side].to_numpy())) for side in ("a", "b")]


def _likely(table: pa.Table, percent: int) -> pa.Table:
    """Rows whose sketch allows a similar set in another group on the other side."""
    left, right = _sides(table)
    common = shared_hashes(left, right)
    sizes, others = left["n_shingles"].to_numpy()[:, None], right["n_shingles"].to_numpy()
    union = np.minimum(np.minimum(sizes, SKETCH) + np.minimum(others, SKETCH) - common, SKETCH)
    likely = (common >= _least_share(percent) * union) & (left["group"].to_numpy()[:, None] != right["group"].to_numpy())
    likely &= 100 * np.minimum(sizes, others) >= percent * np.maximum(sizes, others)
    kept = [left.filter(pa.array(likely.any(axis=1)))]
    if table["a"][0] != table["b"][0]:
        kept.append(right.filter(pa.array(likely.any(axis=0))))
    return pa.concat_tables(kept).select(["node", "group", "block", "a", "b"])


def _links(table: pa.Table, percent: int) -> pa.Table:
    """Pairs of different groups with a similar set on either side."""
    left, right = _sides(table)
    common = shared_hashes(left, right)
    union = left["n_shingles"].to_numpy()[:, None] + right["n_shingles"].to_numpy() - common
    a, b = np.nonzero(100 * common >= percent * union)
    found = np.sort(np.stack([left["group"].to_numpy()[a], right["group"].to_numpy()[b]], axis=1), axis=1)
    found = np.unique(found[found[:, 0] != found[:, 1]], axis=0)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def rare_entries(nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Inverted lists of the nodes' rarest hashes, where they hold nodes of several groups.

    Of two similar sets, the larger one has one of its chosen hashes among the ``first``
    ones of the smaller, which shares still more of its own. So sets that have only a
    common beginning or template don't meet, however many there are.
    """
    rare = _sets_of(nodes, texts, words, rarest(*_common_hashes(nodes, texts, words), percent))
    shared_at_least = F.ceil(2 * percent * F.col("n_shingles") / (100 + percent) - 1e-9)
    entries = materialize(
        rare.join(nodes.select("node", "group"), "node")
        .select("node", "group", "n_shingles", F.posexplode("hashes").alias("place", "hash"))
        .withColumn("first", F.col("place") <= F.col("n_shingles") - shared_at_least)
        .drop("place")
    )
    lists = entries.groupBy("hash").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.max("first").alias("any_first"), F.count("*").alias("length")
    )
    return materialize(entries.join(sized_lookup(lists.where("low < high AND any_first").select("hash", "length")), "hash"))


def blocks_of(entries: DataFrame) -> DataFrame:
    """Put each node in a ``block``, together with others that have its longest list."""
    members = materialize(
        entries.groupBy("node", "group", "n_shingles").agg(F.max(F.struct("length", "hash")).alias("longest"))
    )
    sizes = members.groupBy("group").agg(F.count("*").alias("size")).where(F.col("size") > OWN_BLOCKS)
    homes = materialize(
        members.join(sized_lookup(sizes), "group", "left")
        .select("node", "n_shingles", F.xxhash64("longest.hash", F.when(F.col("size").isNotNull(), F.col("group"))).alias("home"))
    )
    parts = homes.groupBy("home").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("parts")
    )
    return homes.join(sized_lookup(parts), "home").select(
        "node", F.xxhash64("home", F.pmod(F.xxhash64("node"), "parts")).alias("block")
    )


def meeting_blocks(entries: DataFrame, percent: int) -> DataFrame:
    """The pairs of blocks (``a`` <= ``b``) in which each node has to be compared: with nodes
    of other groups in one of its lists whose set sizes allow a link."""
    found = None
    for smaller in (False, True):
        # Larger sets look for smaller ones that have the hash among their first, and these for them.
        mine, others = (entries.where("first"), entries) if smaller else (entries, entries.where("first"))
        there = others.groupBy("hash", F.col("block").alias("other")).agg(
            F.min("group").alias("low"), F.max("group").alias("high"), F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")
        )
        size = F.col("n_shingles")
        fits = (F.col("most") >= size) & (percent * F.col("least") <= 100 * size) if smaller else (
            (F.col("least") <= size) & (100 * F.col("most") >= percent * size)
        )
        meeting = (
            mine.join(there, "hash")
            .where(fits & ((F.col("low") != F.col("group")) | (F.col("high") != F.col("group"))))
            .select("node", "group", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
        )
        found = meeting if found is None else found.union(meeting)
    return materialize(found.distinct())


def links_between_groups(nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of values of ``group`` that similar nodes link, found by comparing
    all nodes of different groups that share one of their rarest hashes."""
    entries = rare_entries(nodes, texts, words, percent)
    meeting = meeting_blocks(materialize(entries.join(sized_lookup(blocks_of(entries)), "node")), percent)
    likely = materialize(
        meeting.join(nodes.select("node", "n_shingles", "hashes"), "node")
        .groupBy("a", "b")
        .applyInArrow(lambda table: _likely(table, percent), "node long, group long, block long, a long, b long")
    )
    full = _sets_of(materialize(nodes.join(likely.select("node").distinct(), "node")), texts, words)
    return likely.join(full, "node").groupBy("a", "b").applyInArrow(lambda table: _links(table, percent), "a long, b long")


def near_duplicate_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
) -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to), the checksums of its set, and ``stays``, which is false for all but one
    id and set of each group.

    Words are split at ASCII white space, with A-Z lower-cased. A document with
    fewer than ``words`` words has them all as its one shingle; one without words
    has none and is linked with nothing, as are documents with a null id, whose
    component is null. Equal sets form one node of the graph, so copies cost nothing.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(shingle_sets(texts, words, lambda found: found[:SKETCH]))
    nodes = materialize(
        sketches.where("n_shingles > 0 and id is not null")
        .groupBy(*_SET_KEY)
        .agg(F.min("id").alias("first_id"), F.any_value("hashes").alias("hashes"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    lists = inverted_lists(nodes)
    pairs = materialize(likely_pairs(candidate_pairs(lists), nodes, percent))
    paired = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    full = _sets_of(materialize(nodes.join(paired, "node").drop("hashes")), texts, words)
    roots = connected_components(linked_pairs(pairs, full, percent))
    groups = materialize(nodes.join(roots, "node", "left").withColumn("group", F.coalesce("root", "node")).drop("root"))
    crowded = lists.where(F.col("length") > CENTRAL + 1).select("node").distinct()
    merged = connected_components(links_between_groups(materialize(groups.join(crowded, "node")), texts, words, percent))
    grouped = groups.join(merged.withColumnRenamed("node", "group"), "group", "left").select(
        "node", "first_id", F.coalesce("root", "group").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min(F.struct("first_id", "node")).alias("smallest"))
    linked = grouped.join(smallest, "root").select("node", "smallest")
    found = nodes.join(linked, "node").select(
        *_SET_KEY, F.col("smallest.first_id").alias("component"), (F.col("smallest.node") == F.col("node")).alias("first")
    )
    return sketches.drop("hashes").join(found, _SET_KEY, "left").select(
        "id", *_SET_KEY, F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.col("first") & (F.col("id") == F.col("component")), F.lit(True)).alias("stays"),
    )


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop all but one document of each near-duplicate group, the one with the smallest id.

    Columns stay as they are. Documents without words, or with a null id, all stay. Rows
    that share an id are told apart by their texts: of repeated rows one stays at most, and
    a text of its own stays whatever other texts have its id.
    """
    groups = near_duplicate_groups(documents, id_col, text_col).where("id is not null")
    ids = materialize(groups.groupBy("id", *_SET_KEY).agg(F.first("stays").alias("stays"), F.count("*").alias("n")))
    each = ids.groupBy("id").agg(F.sum("n").alias("n"), F.every("stays").alias("stays"))
    special = materialize(each.where("n > 1 or not stays"))
    alone = documents.join(sized_lookup(special.select(F.col("id").alias(id_col))), id_col, "left_anti").select(*documents.columns)
    repeated = sized_lookup(special.where("n > 1").select(F.col("id").alias(id_col)))
    rows = documents.join(repeated, id_col, "left_semi").select(F.struct(*documents.columns).alias("id"), F.col(text_col).alias("text"))
    described = materialize(shingle_sets(rows, chosen=lambda found: found[:0]).select(F.col("id").alias("row"), *_SET_KEY))
    staying = ids.where("stays and n_shingles > 0").select("id", *_SET_KEY)
    one_of_each = (
        described.withColumn("id", F.col("row")[id_col])
        .join(sized_lookup(staying), ["id", *_SET_KEY], "left_semi")
        .groupBy("id", *_SET_KEY)
        .agg(F.first("row").alias("row"))
    )
    return alone.union(described.where("n_shingles = 0").select("row.*")).union(one_of_each.select("row.*"))
