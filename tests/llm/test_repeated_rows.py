"""Rows that share an id: one of repeated ones stays, and so does every text of its own."""

from __future__ import annotations

from eventide.llm.near_duplicates import keep_one_of_each


def test_rows_that_share_an_id(spark):
    first, second, third = (" ".join(f"{name}{k}" for k in range(40)) for name in "abc")
    rows = [
        (1, first), (1, first), (1, first), (2, first + " end"),
        (2, second), (3, third), (3, third + " end"), (4, ""), (4, ""), (4, first), (None, first), (None, first),
    ]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    found = sorted(((r.doc_id or 0, r.text.removesuffix(" end")) for r in kept.collect()))
    assert found == [(0, first), (0, first), (1, first), (2, second), (3, third), (4, ""), (4, "")]
