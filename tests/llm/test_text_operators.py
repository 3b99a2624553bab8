"""Scorers, near duplicates, mixing, packing, chat windows and token files.

Texts, chat turns and tables here are made up for these tests.
"""

from __future__ import annotations

import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import chat_windows, near_duplicates, packing, quality, queries, source_mixing, token_files, toxicity
from eventide.llm.hashing import hash_words, text_slices, word_hashes

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
DOCS = "doc_id long, text string, source string, score string"


def docs(spark, texts, sources=None):
    """Documents with an extra column named like one that scorers make."""
    return spark.createDataFrame([(i, t, sources[i] if sources else "s", "x") for i, t in enumerate(texts)], DOCS)


def test_word_hashes_equal_those_of_single_words():
    import pyarrow as pa

    for _, _, data, offsets in text_slices(pa.array(["One  two", None, "", "zwei\tEINS one"])):
        hashes, rows, _, _ = word_hashes(data, offsets)
        assert rows.tolist() == [0, 2, 2, 2, 5]
        assert hashes.tolist() == hash_words(["one", "two", "zwei", "eins", "one"]).tolist()


@pytest.mark.parametrize("query,label,least", [(queries.quality_scores, "quality", 0.99), (queries.toxicity_scores, "toxic", 0.95)])
def test_held_out_accuracy(spark, query, label, least):
    labels = spark.read.parquet(f"{DATA}/labels.parquet")
    got = query(spark, DATA).where("held_out").join(labels, "doc_id")
    assert got.select(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] >= least


@pytest.mark.parametrize("module", [quality, toxicity])
def test_scores_without_labels_and_for_odd_texts(spark, module):
    table = docs(spark, [None, "", "word " * 200_000, "fine", "fine"])
    model = module.fit(table, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    scores = [r.p for r in table.select(module.score(model, F.col("text")).alias("p")).collect()]
    assert len(scores) == 5 and all(0 <= p <= 1 for p in scores)
    assert table.limit(0).select(module.score(model, F.col("text"))).collect() == []


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    texts = [None, "", "  ", "Two words", "two WORDS", " ".join(base)]
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(1, 7)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    table = docs(spark, texts)
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}
    kept = near_duplicates.keep_one_of_each(table)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == set(group)
    assert near_duplicates.near_duplicate_groups(table.limit(0)).count() == 0


def test_mixture_keeps_every_document_and_meets_its_limits(spark):
    sources = ["big"] * 900 + ["small"] * 90 + [None] * 10
    table = docs(spark, ["a b c d"] * 1000, sources).withColumn("mix_pass", F.lit("clash"))
    mixed = source_mixing.mix_sources(table, max_repeats=3)
    rows = mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids"), F.max("mix_weight").alias("w")).collect()
    total = sum(r.n for r in rows)
    assert {r.source: r.ids for r in rows} == {"big": 900, "small": 90, None: 10}
    assert max(r.n / r.ids for r in rows) <= 3.1 and all(abs(r.n / total - r.w) < 0.01 for r in rows)
    assert source_mixing.mix_sources(table.limit(0)).count() == 0


def test_packing_fills_bins_without_overlap(spark):
    sizes = [5, 700, 20_000, 0, None, 1024, 300, 300, 300]
    table = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n long")
    got = packing.pack_documents(table, "n").collect()
    assert {i: n for i, n in enumerate(sizes) if n} == {i: sum(r.n_tokens for r in got if r.doc_id == i) for i in {r.doc_id for r in got}}
    for key in {(r.shard, r.bin) for r in got}:
        own = sorted((r.offset, r.n_tokens, r.capacity) for r in got if (r.shard, r.bin) == key)
        assert [o for o, _, _ in own] == [sum(n for _, n, _ in own[:i]) for i in range(len(own))]
        used = sum(n for _, n, _ in own)
        assert own[0][2] == min(c for c in packing.LENGTHS if c >= used)
    assert packing.pack_documents(table.limit(0), "n").count() == 0


def test_chat_windows_round_trip_with_a_small_budget(spark):
    rng = random.Random(3)
    turns = [(1, 0, "system", "be kind")]
    for i in range(1, 400):
        text = " ".join(["w"] * rng.randrange(1, 90)) + rng.choice(["", "<|im_end|>", "<\\|", "\n<|im_start|>user\n"])
        turns.append((1, i, "assistant" if i % 2 else "us%er\n", text))
    turns += [(2, 0, None, None), (2, 0, None, None), (3, None, "assistant", "x " * 5000)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    budget = chat_windows.WindowBudget(tokens=300, system_tokens=20, history_turns=2, history_tokens=80)
    windows = chat_windows.format_windows(table, budget).persist()
    assert windows.where("conv_id = 1").count() > 20 and windows.where("conv_id = 1").agg(F.max("tokens")).first()[0] <= 300
    assert windows.where("first_turn > 1").where("not startswith(text, '<|im_start|>system')").count() == 0
    read = chat_windows.read_back(windows).orderBy("conv_id", "first_turn").collect()
    back = [(r.conv_id, t.role, t.text) for r in read for t in r.turns]
    assert back == [(c, role or "", text or "") for c, _, role, text in turns]
    learnt = [t for r in read for t in r.targets]
    assert learnt == [text for _, _, role, text in turns if role == "assistant"]


def test_token_files_equal_plain_encoding(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "Don't (stop) at 42,000 cafés… ok?!", "a<|endoftext|>b", "İstanbul ½ e\u0301 '.\"x\"' 你好", "word " * 30_000]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        path = tempfile.mkdtemp() + "/tokens"
        token_files.write_tokens(docs(spark, texts), path, token_files.load_tokenizer(name))
        files = token_files.read_tokens(spark.read.orc(path))
        got = files.withColumn("crc", token_files.ids_checksum(F.col("ids"))).orderBy("doc_id").collect()
        start = 0
        for row, text in zip(got, texts, strict=True):
            ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
            assert (row.ids, row.start, row.crc) == (ids, start, zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
            start += len(ids)


def test_reading_token_files_leaves_the_ids_in_place(spark):
    path = tempfile.mkdtemp() + "/tokens"
    token_files.write_tokens(docs(spark, ["a b", "c"]), path, token_files.load_tokenizer("word_bpe_49k.json"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were large
    try:
        plan = token_files.read_tokens(spark.read.orc(path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
