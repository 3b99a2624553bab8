"""Table layouts, malformed JSON lines, null keys and default side outputs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T
from eventide.plans import app_events, json_jobs, streams
from eventide.sources.json_events import parse_event_json

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_table_may_be_a_file_a_folder_or_several_parts(spark):
    events = spark.read.parquet(f"{DATA}/app_events.parquet")
    folder, parts = tempfile.mkdtemp(), tempfile.mkdtemp()
    events.repartition(3).write.parquet(f"{folder}/app_events.parquet")
    events.where("seq % 2 = 0").write.parquet(f"{parts}/app_events.parquet")
    events.where("seq % 2 = 1").write.parquet(f"{parts}/app_events-2.parquet")
    want = rows(app_events.launches_by_os(spark, DATA))
    for data in (folder, parts):
        assert rows(app_events.launches_by_os(spark, data)) == want
        assert rows(streams.launches_by_os_stream(spark, data)) == want


# Lines made up for this test; only the last two are one JSON object each.
LINES = [
    '{"device":"a"} trailing', '{"device":"a"}{"device":"b"}', '{"device":"a"},{"device":"b"}', "{'device':'a'}", '{"time":NaN}',
    "", " ", "null", "[]", '{"device":"a"', '"text"', '{"product":"x"}', '{"time":"1.5"}', None,
    '{"device":"a","product":{"name":"n","category":"c"},"time":"12"}', ' {"Event":"x","extra":[1]} ',
]


def test_only_single_json_objects_are_accepted(spark):
    parsed = parse_event_json(spark.createDataFrame(list(enumerate(LINES)), "i int, line string"), keep=["i"])
    assert [r.i for r in parsed.rows.orderBy("i").collect()] == [14, 15]
    assert parsed.rejects.count() == 14
    assert parsed.rows.where("i = 14").select("product.name", "time").first() == ("n", 12)


def test_side_outputs_are_written_by_default(spark):
    data = DATA.replace("sf0.001", "sf0.01")
    result = json_jobs.json_event_scan(spark, data)
    folder = result.inputFiles()[0].rsplit("/result/", 1)[0]
    rejected = spark.read.parquet(f"{folder}/quarantine").count()
    assert rejected > 0
    assert result.count() + rejected == spark.read.parquet(f"{data}/event_lines.parquet").count()
