"""Abandoned carts across restarts and at the edges of their rules; people behind devices."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from eventide.operators.carts import abandoned_carts, cart_runs
from eventide.operators.people import people_across_devices
from eventide.plans import carts, reference_sql
from tests.helpers import duck, duck_rows, sf_dir, spark_rows
from tests.test_streaming import write_parts

DATA = sf_dir("sf0.001")
MINUTE = 60_000


def test_carts_are_reported_once_across_a_restart(spark):
    data, run = tempfile.mkdtemp(), tempfile.mkdtemp()
    write_parts(DATA, "app_events", data, ["arrival_ts", "seq"], range(0, 2), 4)
    carts.abandoned_carts_job(spark, data, run).count()  # reading leaves open carts open
    first = spark.read.parquet(f"{run}/carts").count()
    write_parts(DATA, "app_events", data, ["arrival_ts", "seq"], range(2, 4), 4)
    got = spark_rows(carts.abandoned_carts_job(spark, data, run))
    assert got == duck_rows(duck(DATA), reference_sql("abandoned_carts_job"))
    assert 0 < first < spark.read.parquet(f"{run}/carts").count() <= len(got)


def write_events(spark, folder, rows):
    """Rows made up for a test: seq (also the second of arrival), device, event, time, product."""
    table = spark.createDataFrame(rows, "seq long, device string, event string, time long, name string")
    table.select(
        "seq", "device", "event", "time", F.struct("name").alias("product"), F.timestamp_seconds("seq").alias("arrival_ts")
    ).coalesce(1).write.parquet(f"{folder}/app_events.parquet")


def test_gaps_purchases_copies_and_late_rows(spark):
    folder = tempfile.mkdtemp()
    write_events(spark, folder, [
        (1, "a", "cart", 0, "pen"),
        (2, "a", "cart", 30 * MINUTE, "pen"),  # just within the gap
        (2, "a", "cart", 30 * MINUTE, "pen"),  # delivered again
        (3, "b", "cart", 30 * MINUTE, None),
        (4, "b", "purchase", 60 * MINUTE, None),  # just in time
        (5, "c", "cart", 60 * MINUTE, "cup"),
        (6, "a", "cart", 60 * MINUTE + 1, "cup"),  # a millisecond too late: a new cart
        (7, "c", "purchase", 90 * MINUTE + 1, None),
        (8, "a", "cart", 5 * MINUTE, "hat"),  # late
        (9, None, "cart", 95 * MINUTE, "hat"),
        (10, "d", "cart", -1, "hat"),
        (11, "", "cart", 95 * MINUTE, "hat"),
    ])
    run = tempfile.mkdtemp()
    got = spark_rows(carts.abandoned_carts_job(spark, folder, run))
    assert got == sorted([
        ("a", 0, 30 * MINUTE, 2, 1),
        ("a", 60 * MINUTE + 1, 60 * MINUTE + 1, 1, 1),
        ("c", 60 * MINUTE, 60 * MINUTE, 1, 1),
        ("", 95 * MINUTE, 95 * MINUTE, 1, 1),
    ], key=repr)
    late = spark.read.option("recursiveFileLookup", "true").parquet(f"{run}/late")
    assert [r.seq for r in late.collect()] == [8]


def test_no_events_give_no_carts(spark):
    folder = tempfile.mkdtemp()
    write_events(spark, folder, [])
    assert carts.abandoned_carts_job(spark, folder).count() == 0


def test_people_by_chains_of_accounts(spark):
    chain = [(f"{i:03d}", f"u{j}") for i in range(24) for j in (i, i + 1)]
    shared = [("lab", f"u{i}") for i in range(11)]
    others = [("x", "X"), ("X", "x"), ("x ", "X"), ("x", "X"), ("y", None), ("", "X"), (None, "X"), ("z", "")]
    got = people_across_devices(spark.createDataFrame(chain + shared + others, "device string, uid string"))
    assert spark_rows(got) == sorted(
        [(f"{i:03d}", "000", 24, 25) for i in range(24)] + [("x", "x", 2, 1), ("x ", "x", 2, 1), ("X", "X", 1, 1)], key=repr
    )
    nothing = spark.createDataFrame([], "device string, uid string")
    assert people_across_devices(nothing).count() == 0


def test_a_device_that_never_pauses_fills_any_number_of_carts(spark):
    """60,000 rows of one device, made up for this test, with a purchase after every ninth product."""
    rows = spark.range(60_000).select(
        F.lit("d").alias("device"), (F.col("id") * 1000).alias("time"), F.col("id").alias("seq"),
        (F.col("id") % 10 == 9).alias("bought"), F.when(F.col("id") % 10 < 9, F.lit("pen")).alias("product"),
    )
    runs = cart_runs(rows.where("seq < 59999").unionByName(rows.where("seq = 7")))
    assert spark_rows(abandoned_carts(runs)) == [("d", 59_990_000, 59_998_000, 9, 1)]
    assert runs.count() == 59_999 and runs.select("run").distinct().count() == 6000
