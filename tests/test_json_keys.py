"""Keys of JSON lines: made-up lines with repeated keys, other types and broken text."""

from __future__ import annotations

import json
from collections import defaultdict

from eventide.plans import json_jobs
from eventide.sources.json_keys import key_report
from tests.helpers import sf_dir


def test_keys_by_parent_and_type(spark):
    lines = [
        (5, '{"os": "a", "os": null, "product": {"name": 1, "deep": {"x": 1}}, "tags": [{"y": 1}]}'),
        (3, ' {"os": null, "Event": true} '),
        (1, None), (2, ""), (4, "null"), (6, "[1]"), (7, '{"os": NaN}'), (8, '{"os": 1} {"os": 1}'), (9, '{"os": 1'),
        (10, '{"\\ud800": ' + "9" * 5000 + "}"), (11, "[" * 100_000),
    ]
    found = key_report(spark.createDataFrame(lines, "line_id long, line string")).collect()
    assert {tuple(r) for r in found} == {
        (None, "os", "null", 2, 3, True), (None, "Event", "boolean", 1, 3, False), (None, "product", "object", 1, 5, True),
        ("product", "name", "number", 1, 5, True), ("product", "deep", "object", 1, 5, False),
        (None, "tags", "array", 1, 5, False), (None, "?", "number", 1, 10, False),
    }


def test_counts_of_all_lines(spark):
    want = defaultdict(int)
    for row in spark.read.parquet(f"{sf_dir('odd')}/event_lines.parquet").collect():
        try:
            top = json.loads(row.line)
        except ValueError:
            continue
        for key in top or ():
            want[key] += 1
    got = defaultdict(int)
    for row in json_jobs.event_format_report(spark, sf_dir("odd")).where("parent is null").collect():
        got[row.key] += row.lines
    assert got == want
