"""Streams resumed from their checkpoints give the same answer as one batch run."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq

from eventide.plans import app_events, streams, text_inputs
from eventide.plans.json_jobs import json_event_scan
from tests.helpers import sf_dir, spark_rows

DATA = sf_dir("sf0.01")


def write_parts(src: str, name: str, dest: str, order: list[str], parts: range, total: int) -> None:
    """Write chunks ``parts`` of a table, sorted by ``order``, as separate files in arrival order."""
    table = pq.read_table(f"{src}/{name}.parquet").sort_by([(c, "ascending") for c in order])
    size = -(-table.num_rows // total)
    for i in parts:
        path = f"{dest}/{name}-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        stamp = time.time() + i
        os.utime(path, (stamp, stamp))


def rows(df):
    return spark_rows(df)


def test_launch_counts_resume_without_double_counting(spark):
    data, run = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_parts(DATA, "app_events", data, ["arrival_ts", "seq"], range(0, 2), 4)
    streams.start_launches_by_os(spark, data, run, max_files=1).awaitTermination()
    write_parts(DATA, "app_events", data, ["arrival_ts", "seq"], range(2, 4), 4)
    streams.start_launches_by_os(spark, data, run, max_files=1).awaitTermination()
    got = streams.launches_by_os_stream(spark, data, run)
    assert rows(got) == rows(app_events.launches_by_os(spark, DATA))


def test_first_seen_state_survives_restart(spark):
    data, run = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_parts(DATA, "app_events", data, ["arrival_ts", "seq"], range(0, 3), 5)
    streams.start_first_seen(spark, data, run, max_files=1).awaitTermination()
    write_parts(DATA, "app_events", data, ["arrival_ts", "seq"], range(3, 5), 5)
    got = streams.first_seen_flag_stream(spark, data, run)
    assert rows(got) == rows(app_events.first_seen_flag(spark, DATA))


def test_top_products_state_across_batches_and_restart(spark):
    data, run = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_parts(DATA, "app_events", data, ["arrival_ts", "seq"], range(0, 3), 6)
    assert streams.top_products_stream(spark, data, run).count() > 0  # reading leaves open windows open
    write_parts(DATA, "app_events", data, ["arrival_ts", "seq"], range(3, 6), 6)
    got = streams.top_products_stream(spark, data, run)
    single = streams.top_products_stream(spark, DATA)
    assert rows(got) == rows(single)
    assert got.count() == got.select("event", "category", "start_ms", "rnk").distinct().count()
    closed = spark.read.parquet(f"{run}/closed")
    assert 0 < closed.count() == closed.select("event", "category", "end").distinct().count()


def test_repeated_batches_and_late_rows_of_a_window(spark):
    """Rows that are made up for this test, in windows of 10 ms with a delay of 5 ms."""
    from eventide.streaming.runner import run_available
    from eventide.streaming.windows import WindowParts

    run = tempfile.mkdtemp()
    parts = WindowParts(run, "k string", ["seq"], 10, 10, 5)

    def take(batch_id, *rows):
        flagged = parts.flag(spark.createDataFrame(rows, "seq long, time long, k string"), batch_id)
        found = flagged.where("NOT is_late").groupBy("k", "start_ms").count().withColumnRenamed("count", "part")
        parts.add(found, batch_id)
        return sorted(r.seq for r in flagged.where("is_late").collect())

    def closed():
        query = parts.totals(spark).writeStream.outputMode("append").format("parquet").option("path", f"{run}/out")
        run_available(query, f"{run}/checkpoint")
        found = spark.read.schema("end timestamp, k string, total long").parquet(f"{run}/out")
        return sorted((r.k, r.end.microsecond // 1000, r.total) for r in found.collect())

    assert take(0, (1, 3, "a"), (2, 12, "a"), (3, 4, "a")) == []
    assert take(0, (1, 3, "a"), (2, 12, "a"), (3, 4, "a")) == []
    assert closed() == []
    assert take(1, (4, 16, "a"), (5, 5, "b"), (6, 9, None), (7, 40, "a")) == [5, 6]
    assert take(2, (8, 2, "a"), (9, 41, None)) == [8]
    assert closed() == closed() == [("a", 10, 2), ("a", 20, 2)]


def test_word_count_stream_equals_batch(spark):
    data, run = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_parts(DATA, "text_lines", data, ["line_id"], range(0, 3), 3)
    got = streams.stream_word_count_job(spark, data, run)
    assert rows(got) == rows(text_inputs.batch_word_count_job(spark, DATA))


def test_arrival_windows_stream_equals_table(spark):
    from eventide.plans import line_inputs

    data = tempfile.mkdtemp()
    write_parts(DATA, "pair_lines", data, ["arrival_ts", "line_id"], range(0, 3), 3)
    cases = [
        ("sum", None, line_inputs.tumbling_sum),
        ("avg", None, line_inputs.tumbling_avg),
        ("sum", "3 seconds", line_inputs.sliding_sum),
    ]
    for agg, slide, batch_fn in cases:
        got = streams.pair_window_totals_stream(spark, data, tempfile.mkdtemp(), "5 seconds", slide, agg)
        assert rows(got) == rows(batch_fn(spark, DATA)), (agg, slide)


def test_running_totals_continue_across_batches(spark):
    from eventide.plans import line_inputs

    data, run = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_parts(DATA, "pair_lines", data, ["arrival_ts", "line_id"], range(0, 2), 3)
    query, _ = streams.start_running_totals(spark, data, run, max_files=1)
    query.awaitTermination()
    write_parts(DATA, "pair_lines", data, ["arrival_ts", "line_id"], range(2, 3), 3)
    got = streams.running_total_stream(spark, data, run)
    assert rows(got) == rows(line_inputs.running_total(spark, DATA))


def test_count_windows_and_blocks_span_batches(spark):
    from eventide.plans import line_inputs

    data = tempfile.mkdtemp()
    write_parts(DATA, "pair_lines", data, ["arrival_ts", "line_id"], range(0, 4), 4)
    run = tempfile.mkdtemp()
    query, _ = streams.start_running_totals(spark, data, run, max_files=1)
    query.awaitTermination()
    assert rows(streams.count_window_sliding_stream(spark, data, run)) == rows(line_inputs.count_window_sliding(spark, DATA))
    got = streams.block_average_stream(spark, data, run)
    assert rows(got) == rows(line_inputs.block_average_job(spark, DATA))
