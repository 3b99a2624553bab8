"""Stretches of words that repeat with a period, such as looped lines or boilerplate.

A run is a stretch of consecutive words in which words ``period`` apart are identical,
that is at least twice as long as its smallest period, and that no neighbouring word
extends. All runs of a text are found, whatever their period:

* Short periods, by comparing the text with itself shifted by each of them.
* Longer ones with string synchronising sets. At each scale, a power of two, some
  positions are chosen by the hashes of the windows around them, so that equal stretches
  have their chosen positions at the same places. A run repeats the surroundings of one of
  them a period later, so two chosen positions with equal surroundings propose a period.
* Windows with a far shorter period than their length would have many equal hashes, so no
  position is chosen for them. Their runs are known from smaller scales. Two of these that
  touch may still form a run of a longer period; how they line up tells which ones.

Each proposed period is extended in both directions as far as the words agree.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from eventide.llm.hashing import mix64

SHORTEST_RUN = 12
# Texts are searched together up to so many bytes; a longer one is searched alone.
CHUNK_BYTES = 1 << 20
# The first scale, 2 ** 2, serves periods from 3 * 4 words on.
FIRST_SCALE = 2
RUNS = ArrayType(StructType().add("start", LongType()).add("length", LongType()).add("period", LongType()))

_NEVER = np.uint64((1 << 64) - 1)


def _window_hashes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all windows of 1, 2, 4, ... words, up to the ``longest`` text."""
    levels = [mix64(codes.astype(np.uint64) + np.uint64(1))]
    while 2 << len(levels) - 1 <= longest:
        width = 1 << len(levels) - 1
        levels.append(mix64(levels[-1][:-width] * np.uint64(0x9E3779B97F4A7C15) + levels[-1][width:]))
    return levels


def _agree(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, ahead: bool) -> np.ndarray:
    """How many words agree from positions ``a`` < ``b`` on, or else just before them."""
    total = np.zeros(len(a), dtype=np.int64)
    for scale in reversed(range(len(levels))):
        hashes, width = levels[scale], 1 << scale
        at_a, at_b = (a + total, b + total) if ahead else (a - total - width, b - total - width)
        inside = np.flatnonzero(at_b < len(hashes) if ahead else at_a >= 0)
        total[inside[hashes[at_a[inside]] == hashes[at_b[inside]]]] += width
    return total


def _short_periods(codes: np.ndarray, below: int) -> np.ndarray:
    """Rows (start, end, period) of all runs with a period under ``below``, and of their multiples."""
    found = [np.zeros((0, 3), dtype=np.int64)]
    for period in range(1, min(below, len(codes))):
        same = np.zeros(len(codes) - period + 2, dtype=bool)
        same[1:-1] = codes[period:] == codes[:-period]
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2]
        long = end - start >= period
        found.append(np.stack([start[long], end[long] + period, np.full(long.sum(), period)], axis=1))
    return np.concatenate(found)


def _smallest(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period, by start and end."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _synchronising(levels: list[np.ndarray], scale: int, runs: np.ndarray) -> np.ndarray:
    """The chosen positions: where the smallest hash of the windows that start in the next
    2 ** scale + 1 places is the first one or the last one. Windows with a period of at
    most a third of their length don't count."""
    width = 1 << scale
    hashes = levels[scale].copy()
    dense = runs[(3 * runs[:, 2] <= width) & (runs[:, 1] - runs[:, 0] >= width)]
    marks = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(marks, dense[:, 0], 1)
    np.add.at(marks, dense[:, 1] - width + 1, -1)
    hashes[np.cumsum(marks[:-1]) > 0] = _NEVER
    least = hashes
    for step in range(scale):
        least = np.minimum(least[: -(1 << step)], least[1 << step :])
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero((least != _NEVER) & ((least == hashes[: len(least)]) | (least == hashes[width:])))


def _equal_surroundings(levels: list[np.ndarray], scale: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chosen positions and how far behind them, from 3 to below 6 times 2 ** scale words, others have the
    same words around."""
    near, far = 3 << scale, 6 << scale
    around = levels[scale + 1][chosen]
    order = np.argsort(around, kind="stable")
    around, chosen = around[order], chosen[order]
    starts, periods = [], []
    for lag in range(1, len(chosen)):
        apart = chosen[lag:] - chosen[:-lag]
        close = (around[lag:] == around[:-lag]) & (apart < far)
        if not close.any():
            break
        close &= apart >= near
        starts.append(chosen[:-lag][close])
        periods.append(apart[close])
    return np.concatenate([*starts, np.zeros(0, np.int64)]), np.concatenate([*periods, np.zeros(0, np.int64)])


def _touching_regions(codes: np.ndarray, scale: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods that two touching runs of one far shorter period propose."""
    width = 1 << scale
    dense = runs[(3 * runs[:, 2] <= width) & (runs[:, 1] - runs[:, 0] >= 3 * width)]
    dense = dense[np.lexsort((dense[:, 0], dense[:, 2]))]
    touching = np.flatnonzero((dense[1:, 2] == dense[:-1, 2]) & (dense[1:, 0] <= dense[:-1, 1]) & (dense[1:, 0] > dense[:-1, 0]))
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in touching:
        (start, end, short), (next_start, next_end, _) = dense[at], dense[at + 1]
        root = codes[next_start : next_start + short].tobytes()
        where = codes[start : start + 2 * short - 1].tobytes().find(root)
        while where % codes.itemsize and where >= 0:
            where = codes[start : start + 2 * short - 1].tobytes().find(root, where + 1)
        if where < 0:
            continue  # the two repeat different words
        first = (next_start - start - where // codes.itemsize) % short
        longest = min(6 * width - 1, end - start, next_end - next_start)
        proposed = np.arange(first + -(-(3 * width - first) // short) * short, longest + 1, short)
        starts.append(np.maximum(start, next_start - proposed))
        periods.append(proposed)
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, end, period) of all runs in a sequence of numbers, by start and end.

    Several texts may follow each other, the longest of ``longest`` numbers, if a number
    that is nowhere else stands between them.
    """
    runs = _smallest(_short_periods(codes, min(3 << FIRST_SCALE, longest // 2 + 1)))
    if 6 << FIRST_SCALE > longest:
        return runs
    levels = _window_hashes(codes, longest)
    for scale in range(FIRST_SCALE, len(levels) - 1):
        if 6 << scale > longest:
            break
        proposals = (
            _equal_surroundings(levels, scale, _synchronising(levels, scale, runs)),
            _touching_regions(codes, scale, runs),
        )
        start, period = (np.concatenate(both) for both in zip(*proposals, strict=True))
        before = _agree(levels, start, start + period, ahead=False)
        after = _agree(levels, start, start + period, ahead=True)
        whole = before + after >= period
        found = np.stack([start - before, start + period + after, period], axis=1)[whole]
        if len(found):
            runs = _smallest(np.concatenate([runs, found]))
    return runs


def _chunks(texts: list[bytes]):
    """Slices of a list of texts with about CHUNK_BYTES each."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_BYTES:
            yield texts[first:i]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield texts[first:]


def runs_of_texts(texts: list[bytes], shortest: int = SHORTEST_RUN) -> tuple[list[np.ndarray], list[bytes]]:
    """For each text, rows (start, length, period) of its runs by start and period, and its
    words joined by one space without those that repeat what came one period before them."""
    words = [text.split() for text in texts]
    lengths = np.array([len(w) for w in words])
    offsets = np.concatenate(([0], np.cumsum(lengths + 1)))
    flat = pa.array(chain.from_iterable(words), pa.binary(), size=int(lengths.sum())).dictionary_encode()
    codes = np.empty(offsets[-1], dtype=np.int32)
    between = np.zeros(len(codes), dtype=bool)
    between[offsets[1:] - 1] = True
    codes[~between] = flat.indices.to_numpy()
    codes[between] = len(flat.dictionary) + np.arange(len(texts))
    runs = find_runs(codes, int(lengths.max(initial=0)))
    runs = runs[runs[:, 1] - runs[:, 0] >= shortest]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    marks = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
    np.add.at(marks, runs[:, 1], -1)
    repeats = np.cumsum(marks[:-1]) > 0
    rows = np.searchsorted(runs[:, 0], offsets)
    found, collapsed = [], []
    for i, of_text in enumerate(words):
        mine = runs[rows[i] : rows[i + 1]]
        found.append(np.stack([mine[:, 0] - offsets[i], mine[:, 1] - mine[:, 0], mine[:, 2]], axis=1))
        if len(mine):
            of_text = [of_text[k] for k in np.flatnonzero(~repeats[offsets[i] : offsets[i + 1] - 1])]
        collapsed.append(b" ".join(of_text))
    return found, collapsed


def periodic_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST_RUN) -> DataFrame:
    """One row per document: ``id``, ``runs`` (array of start, length and period in words,
    numbered from 0) of at least ``shortest`` words, and ``collapsed``, the text's words
    without the repeats.

    Words are split at ASCII white space and compared exactly. Null and empty texts have no
    runs and an empty ``collapsed``; texts of any length are searched whole; repeated rows
    and null ids each give a row; an empty table gives none. Other columns don't matter.
    """
    schema = StructType().add("id", documents.schema[id_col].dataType).add("runs", RUNS).add("collapsed", StringType())

    def search(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.large_binary()).to_pylist()]
            first = 0
            for chunk in _chunks(texts):
                found, collapsed = runs_of_texts(chunk, shortest)
                rows = np.concatenate(found)
                ends = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int32)
                structs = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(chunk)),
                        pa.ListArray.from_arrays(pa.array(ends), structs),
                        pa.array(collapsed, pa.binary()).cast(pa.string()),
                    ],
                    names=["id", "runs", "collapsed"],
                )
                first += len(chunk)

    return documents.select(id_col, text_col).mapInArrow(search, schema)


def run_summary(runs: DataFrame) -> DataFrame:
    """Digest of each row of :func:`periodic_runs`: the number of runs, the longest one (the
    first of these, with the smallest period), and checksums of all runs and of the
    collapsed text. Without runs, the longest one's columns are null."""
    return runs.selectExpr(
        "id",
        "CAST(size(runs) AS LONG) AS n_runs",
        "array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period))) AS longest",
        "sha2(array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    ).selectExpr(
        "id", "n_runs", "-longest.start AS start", "longest.length AS length", "-longest.period AS period",
        "1000 * longest.length DIV -longest.period AS exponent_milli", "runs_sha256", "collapsed_sha256",
    )
