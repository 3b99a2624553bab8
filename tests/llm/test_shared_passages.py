"""Similar texts are found although a passage that many texts share fills their lists."""

from __future__ import annotations

from eventide.llm.near_duplicates import near_duplicate_groups


def test_pairs_within_a_passage_that_all_share(spark):
    passage = " ".join(f"common{i}" for i in range(72))
    rows = []
    for i in range(60):
        own = " ".join(f"own{i}x{k}" for k in range(12))
        rows += [(2 * i, f"{passage} {own}"), (2 * i + 1, f"{passage} {own} end{i}")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(120)}
