"""Queries without reference SQL, checked against brute force or exact answers."""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter
from datetime import timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventide.operators import first_seen, frequent
from eventide.plans import app_events, devices
from tests.helpers import sf_dir

DATA = sf_dir("sf0.01")


def test_first_seen_approx_only_loses_first_flags(spark):
    exact = {(r.seq, r.nu1) for r in app_events.first_seen_flag(spark, DATA).collect()}
    approx_rows = app_events.first_seen_flag_approx(spark, DATA).collect()
    approx = {(r.seq, r.nu1) for r in approx_rows}
    assert len(approx_rows) == app_events.first_seen_flag(spark, DATA).count()
    exact_first = {s for s, f in exact if f == 1}
    approx_first = {s for s, f in approx if f == 1}
    assert approx_first <= exact_first
    assert len(exact_first - approx_first) <= 0.03 * len(exact_first)


def test_an_overfull_filter_misses_devices_but_never_flags_one_twice(spark):
    rows = app_events._startup_rows(spark, DATA)
    exact = {r.seq for r in first_seen.first_seen_flag(rows).where("nu1 = 1").collect()}
    for capacity, least_missed, most_missed in ((20, 1, len(exact)), (5000, 0, 0.03 * len(exact))):
        flagged = first_seen.first_seen_flag_approx(rows, capacity=capacity)
        assert flagged.count() == rows.count()
        found = [r.seq for r in flagged.where("nu1 = 1").collect()]
        assert len(found) == len(set(found)) and set(found) <= exact
        assert least_missed <= len(exact) - len(found) <= most_missed


def test_approx_active_devices_within_five_percent(spark):
    approx = {(r.hour, r.os): r.approx_devices for r in app_events.approx_active_devices_hourly(spark, DATA).collect()}
    events = spark.read.parquet(f"{DATA}/app_events.parquet").where("time is not null and device is not null")
    exact = events.groupBy(F.timestamp_millis(F.col("time") - F.pmod("time", F.lit(3600000))).alias("hour"), "os").agg(
        F.count_distinct("device").alias("n")
    )
    exact = {(r.hour, r.os): r.n for r in exact.collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())


def test_summaries_of_many_values_keep_their_bound_however_they_merge(spark):
    # Value 0 has a fifth of all rows, the others at most two each.
    df = spark.range(0, 20_000, numPartitions=7).select(
        F.lit(None).cast("string").alias("g"), F.when(F.col("id") % 5 == 0, 0).otherwise(F.col("id") % 12_345 + 1).alias("v")
    )
    found = frequent.frequent_values(df, ["g"], "v", least_share=0.1, capacity=10).collect()
    assert [(r.g, r.v, r.total) for r in found] == [(None, 0, 20_000)]
    assert 4000 - 20_000 / 11 <= found[0].cnt <= 4000
    assert frequent.frequent_values(df.where("false"), ["g"], "v", 0.1, 10).count() == 0


def test_heavy_devices_have_over_one_percent_of_a_day(spark):
    for folder in (DATA, sf_dir("odd")):
        events = spark.read.parquet(f"{folder}/app_events.parquet").where("device is not null and time >= 0")
        exact = {
            (r.day, r.device): r.n
            for r in events.groupBy(F.expr("date_from_unix_date(int(floor(time / 86400000)))").alias("day"), "device").agg(F.count("*").alias("n")).collect()
        }
        totals = Counter()
        for (day, _), n in exact.items():
            totals[day] += n
        got = {(r.day, r.device): r for r in devices.heavy_devices_daily(spark, folder).collect()}
        assert {k for k, n in exact.items() if n > 0.01 * totals[k[0]]} <= got.keys()
        for key, r in got.items():
            assert r.total == totals[key[0]] and exact[key] >= 0.009 * r.total and abs(r.cnt - exact[key]) <= 0.001 * r.total
