"""Where readers begin and how they split their input. Records, users and events are made up."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from eventide.operators.reports import approx_active_devices_hourly
from eventide.plans import text_inputs, users
from eventide.sources.jdbc import id_ranges
from eventide.sources.json_events import parse_event_json

RECORD = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"


def test_topic_reader_starts_at_the_latest_record_and_goes_on_from_there(spark):
    data = tempfile.mkdtemp()

    def put(*offsets):
        rows = [(topic, 0, o, None, f"{topic}{o}".encode(), None) for o in offsets for topic in ("wc", "other")]
        spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(f"{data}/topic_records.parquet")

    def read(run, starting="latest"):
        return sorted(r.value for r in text_inputs.topic_read(spark, data, run, " wc ,", starting).collect())

    late, early = tempfile.mkdtemp(), tempfile.mkdtemp()
    put(0, 1)
    assert read(late) == []
    assert read(early, "earliest") == ["wc0", "wc1"]
    put(2)
    assert read(late) == read(late) == ["wc2"]
    assert read(early, "earliest") == ["wc0", "wc1", "wc2"]


def test_id_ranges_have_even_numbers_of_rows(spark):
    data = tempfile.mkdtemp()
    ids = [None, None, *range(-50, 950), *(10**12 + i for i in range(1000)), 10**18]
    table = spark.createDataFrame([(i, None, None) for i in ids], "id long, name string, age int")
    table.write.parquet(f"{data}/users.parquet")
    counts = [table.where(condition).count() for condition in id_ranges(table, parts=8)]
    assert len(counts) == 8 and sum(counts) == len(ids) and max(counts) < 1.1 * len(ids) / 8
    read = users.user_table_read_job(spark, data)
    assert sorted(map(str, read.collect())) == sorted(map(str, table.collect()))
    assert id_ranges(table.limit(0)) == ["1 = 1"]
    assert users.user_table_read_job(spark, data).where("id IS NULL").count() == 2


def test_unknown_keys_of_json_lines_are_ignored(spark):
    lines = ['{"device":"a","_end":true}', '{"device":"b"},{"_end":true}', "", '{"device":"c"', '{"device":"d","_end":[1]}', "null"]
    parsed = parse_event_json(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert [r.device for r in parsed.rows.collect()][:1] == ["a"]
    assert {r.line for r in parsed.rejects.collect()} >= {lines[1], lines[2], lines[3], lines[5]}


def test_an_empty_device_name_counts_as_a_device(spark):
    rows = spark.createDataFrame([(0, "", "x"), (0, "", "x"), (0, "a", "y"), (0, None, "y")], "time long, device string, os string")
    got = approx_active_devices_hourly(rows).select("os", F.col("approx_devices").cast("int")).collect()
    assert sorted(map(tuple, got)) == [("x", 1), ("y", 1)]
