"""Corpora as token ids in ORC files.

Documents lie in ascending order of their id. ORC stores the ids of tokens with integer
run-length encoding in stripes that tasks can read in parallel; row indexes and Bloom
filters on the document id let a reader skip the stripes that can't hold a document.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.hashing import text_slices, word_hashes
from eventide.operators.joins import join_lookup

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}
# Known words that an encoder keeps before it starts anew: about 40 bytes each.
MOST_WORDS = 500_000
# Bytes of text whose words are looked up at once.
LOOKUP_BYTES = 1 << 19
_PROBE = "The cat's 3hats\n\tof cafés, (won't) it?! 你好 x2y 'a' -- ABC_d"


def load_tokenizer(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file of the tokenizers library, from ``folder`` or else the
    folder that the environment variable TOKENIZER_DIR names; tasks get it from here."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encode many texts, each distinct word once.

    This gives the same ids as encoding whole texts if the tokenizer ignores case, drops
    white space and never joins letters with digits or signs. A probe tells whether it
    does; other tokenizers, and texts that hold a special token, are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = json.loads(definition).get("added_tokens", [])
        self._special = [t["content"].encode() for t in added]
        # A special token between words shows where the ids of each one end.
        self._mark, self._mark_id = (added[0]["content"], added[0]["id"]) if added else ("", -1)
        self.by_word = False
        if added:
            self._forget()
            probe = np.frombuffer(_PROBE.encode(), dtype=np.uint8)
            by_word, _ = self._encode_words(probe, np.array([0, len(probe)]))
            self.by_word = by_word.tolist() == self._ids([_PROBE])[0]
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        """Known words: their sorted hashes, and where the ids of each lie in ``_store``."""
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._begins, self._sizes = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self._store = np.zeros(0, dtype=np.int32)

    def _runs_of_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that the tokenizer takes as one unit each, and how many each has."""
        encoded = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        sizes = np.bincount(np.array(encoded.word_ids, dtype=np.int64))
        return (np.array(encoded.ids, dtype=np.int32), sizes) if len(sizes) == len(words) else self._marked(words)

    def _marked(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words, with a special token after each one."""
        ids = np.array(self._ids([f" {self._mark} ".join([*words, ""])])[0], dtype=np.int32)
        return ids[ids != self._mark_id], np.diff(np.flatnonzero(ids == self._mark_id), prepend=-1) - 1

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode new words, many in one text."""
        spelled = [w.decode("utf-8", "replace") for w in words]
        letters = np.array([w.isalpha() for w in spelled])
        parts, sizes, order = [self._store], [], []
        for chosen, encode in ((np.flatnonzero(letters), self._runs_of_letters), (np.flatnonzero(~letters), self._marked)):
            for first in range(0, len(chosen), 5000):
                some = chosen[first : first + 5000]
                ids, size = encode([spelled[i] for i in some])
                parts.append(ids)
                sizes.append(size)
                order.append(some)
        hashes = hashes[np.concatenate(order)]
        new_sizes = np.concatenate(sizes)
        begins = len(self._store) + np.cumsum(new_sizes) - new_sizes
        known = np.concatenate([self._hashes, hashes])
        order = np.argsort(known, kind="stable")
        self._hashes = known[order]
        self._begins = np.concatenate([self._begins, begins])[order]
        self._sizes = np.concatenate([self._sizes, new_sizes])[order]
        self._store = np.concatenate(parts)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts after each other, and the offsets of the texts in them."""
        parts, sizes = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]
        for first, last, data, offsets in text_slices(texts, LOOKUP_BYTES):
            raw = data.tobytes()
            if self.by_word and not any(token in raw for token in self._special):
                flat, per_text = self._encode_words(data, offsets)
            else:
                ids = self._ids(texts.slice(first, last - first).fill_null("").to_pylist())
                flat = np.fromiter((i for x in ids for i in x), dtype=np.int32)
                per_text = np.array([len(x) for x in ids], dtype=np.int64)
            if end_id is not None:
                flat = np.insert(flat, np.cumsum(per_text), end_id)
                per_text = per_text + 1
            parts.append(flat)
            sizes.append(per_text)
        return np.concatenate(parts), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, rows, starts, ends = word_hashes(data, offsets, part_signs=True)
        if not len(hashes):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets) - 1, dtype=np.int64)
        words, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._hashes) + len(words) > MOST_WORDS:
            self._forget()
        at = np.searchsorted(self._hashes, words)
        new = np.ones(len(words), dtype=bool)
        inside = at < len(self._hashes)
        new[inside] = self._hashes[at[inside]] != words[inside]
        if new.any():
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._learn(words[new], [raw[a:b] for a, b in spans])
            at = np.searchsorted(self._hashes, words)
        size, begin = self._sizes[at][which], self._begins[at][which]
        total = np.concatenate(([0], np.cumsum(size)))
        return self._store[np.arange(total[-1]) + np.repeat(begin - total[:-1], size)], np.diff(total[rows])


def token_count(text: Column, definition: str) -> Column:
    """Number of tokens of each text; a null text has none."""

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(definition)
        for texts in batches:
            yield pa.array(np.diff(encoder.encode(texts)[1]))

    return counted(text)


def write_tokens(
    documents: DataFrame, path: str, definition: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the token ids of all documents, each followed by ``end_id``, to a new folder.

    Columns: ``doc_id``, ``n_tokens``, ``start_in_file`` (ids of the documents before it
    in its file) and ``ids``. The files hold ascending, disjoint ranges of ids; null ids
    come first. A null text is empty.
    """
    kind = documents.schema[id_col].dataType.simpleString()

    def encoded(batches):
        encoder, start = Encoder(definition), 0
        for batch in batches:
            texts = batch.column("text")
            for first in range(0, len(texts), 2000):
                ids, offsets = encoder.encode(texts.slice(first, 2000), end_id)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(first, 2000),
                    "n_tokens": np.diff(offsets),
                    "start_in_file": start + offsets[:-1],
                    "ids": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                })
                start += int(offsets[-1])

    (
        documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encoded, f"doc_id {kind}, n_tokens long, start_in_file long, ids array<int>")
        .write.options(**ORC_OPTIONS)
        .orc(path)
    )


def read_tokens(files: DataFrame) -> DataFrame:
    """Add to the rows of written files (``spark.read.orc``) ``start``, the number of ids of
    all documents before each one in the whole corpus."""
    named = files.withColumn("file", F.col("_metadata.file_path"))
    sizes = named.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("size"))
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    offsets = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    # One row for each file, so the ids stay where they are instead of being shuffled.
    return join_lookup(named, offsets, "file", "inner").withColumn("start", F.col("before") + F.col("start_in_file")).drop("file", "before")


def ids_checksum(ids: Column) -> Column:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        values = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
        offsets = lists.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.int64())

    return checksum(ids)
