"""Transport-independent parts of the connectors."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from eventide.sources.jdbc import latest_per_key, merge_statement
from eventide.sources.topics import decode_records, encode_records, topic_names
from eventide.streaming.kv import ClientHash, as_fields
from eventide.streaming.runner import run_with_restarts


def test_topic_names_are_trimmed():
    assert topic_names(" wc-input , wc-input-b,, ") == ["wc-input", "wc-input-b"]


def test_topic_records_round_trip(spark):
    values = spark.createDataFrame([("a,b",), ("中文,x",), (None,)], "line string")
    records = encode_records(values, "test01", "line")
    assert records.columns == ["topic", "key", "value"]
    shaped = records.selectExpr("topic", "0 AS partition", "0L AS offset", "key", "value", "current_timestamp() AS timestamp")
    back = [r.value for r in decode_records(shaped, "test01").collect()]
    assert sorted(back, key=str) == sorted(["a,b", "中文,x", None], key=str)


def test_merge_statement_text():
    sql = merge_statement("users", "users_staging", "name", ["age"], ["name", "age"])
    assert sql.startswith("MERGE INTO users t USING users_staging s ON t.name = s.name")
    assert "WHEN MATCHED THEN UPDATE SET age = s.age" in sql
    assert sql.endswith("WHEN NOT MATCHED THEN INSERT (name, age) VALUES (s.name, s.age)")


def test_last_write_wins(spark):
    updates = spark.createDataFrame([(1, "a", 5), (3, "a", 7), (2, "b", 1)], "line_id long, name string, age int")
    got = {r.name: r.age for r in latest_per_key(updates, "name", "line_id", ["age"]).collect()}
    assert got == {"a": 7, "b": 1}


class FileHashClient:
    """Stand-in key-value client made up for the test: appends each write to a file."""

    def __init__(self, folder: str):
        self.path = os.path.join(folder, f"{os.getpid()}-{id(self)}.jsonl")
        self.fh = open(self.path, "a")

    def hset(self, name, field, value):
        self.fh.write(json.dumps([name, field, value]) + "\n")

    def close(self):
        self.fh.close()


def test_client_hash_writes_every_field_once_per_batch(spark):
    folder = tempfile.mkdtemp()
    totals = spark.createDataFrame([("a", 3), ("b", 1), ("", 2)], "token string, cnt long").repartition(2)
    ClientHash("wc", lambda: FileHashClient(folder)).write(as_fields(totals, "token", "cnt"), 0)
    writes = []
    for f in os.listdir(folder):
        with open(os.path.join(folder, f)) as fh:
            writes += [tuple(json.loads(line)) for line in fh]
    assert sorted(writes) == [("wc", "", "2"), ("wc", "a", "3"), ("wc", "b", "1")]


def test_restarts_retry_then_give_up():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("lost executor")

    run_with_restarts(flaky, attempts=5, delay_s=0)
    assert len(calls) == 3
    with pytest.raises(RuntimeError):
        run_with_restarts(lambda: (_ for _ in ()).throw(RuntimeError("down")), attempts=2, delay_s=0)
