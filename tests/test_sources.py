"""File scans and sink combinators."""

from __future__ import annotations

import tempfile
from pathlib import Path

from eventide.sources.files import read_text_files
from eventide.streaming.sinks import fan_out


def test_text_files_keep_every_line(spark):
    folder = Path(tempfile.mkdtemp())
    (folder / "a.txt").write_text("x,y\n\n  \nx,y\n")
    rows = read_text_files(spark, str(folder)).collect()
    assert [r.line for r in rows] == ["x,y", "", "  ", "x,y"]
    assert all(r.file.endswith("a.txt") for r in rows)


def test_fan_out_sends_each_batch_everywhere(spark):
    seen = []
    sink = fan_out(lambda df, i: seen.append(("a", i, df.count())), lambda df, i: seen.append(("b", i, df.count())))
    sink(spark.range(5), 3)
    assert seen == [("a", 3, 5), ("b", 3, 5)]


def test_command_line_writes_a_result(spark):
    from eventide.__main__ import main
    from tests.helpers import sf_dir

    out = tempfile.mkdtemp() + "/result"
    main(["launches_by_os", sf_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
