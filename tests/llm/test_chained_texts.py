"""Texts that only other texts link with the rest of their group are found in large groups."""

from __future__ import annotations

import random

from eventide.llm.near_duplicates import near_duplicate_groups


def brute_force(texts):
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)})
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return dict(enumerate(group))


def check(spark, texts):
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.id: r.component_id for r in found.collect()} == brute_force(texts)


def test_template_with_optional_paragraphs(spark):
    rng = random.Random(1)
    frame = " ".join(f"frame{k}" for k in range(90))
    texts = []
    for _ in range(300):
        choice = [rng.randrange(2) for _ in range(10)]
        texts.append(" ".join([frame, *(f"p{i}v{c}w{k}" for i, c in enumerate(choice) for k in range(21))]))
    check(spark, texts)


def test_chain_of_revisions(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(200)]
    texts = []
    for n in range(400):
        at = rng.randrange(190)
        words[at : at + rng.choice([5, 12, 20])] = [f"r{n}x{k}" for k in range(10)]
        words = words[:200] + [f"t{n}x{k}" for k in range(200 - len(words))]
        texts.append(" ".join(words))
    rng.shuffle(texts)
    check(spark, texts)
