"""Carts that a device fills and then leaves without buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDLE_MS = 1_800_000
LAST_MS = 253_402_300_799_999


def cart_events(events: DataFrame) -> DataFrame:
    """What carts are made of: products put in and purchases, with a device and a time."""
    used = events.where(F.col("device").isNotNull() & F.col("event").isin("cart", "purchase") & F.col("time").between(0, LAST_MS))
    return used.select(
        "device", "time", "seq", "arrival_ts", (F.col("event") == "purchase").alias("bought"), F.col("product.name").alias("product")
    )


def cart_runs(rows: DataFrame, idle_ms: int = IDLE_MS) -> DataFrame:
    """Number the runs of each device's :func:`cart_events`: products put in at most ``idle_ms``
    apart, and the purchase that settles them, if one follows in that time.

    Adds ``run``, its last time ``last_ms`` and whether it ``is_bought``. Rows that are
    delivered again count once. Nothing holds a run as a whole, so devices may have any
    number of rows.
    """
    in_order = Window.partitionBy("device").orderBy("time", "seq")
    starts = F.lag("bought").over(in_order) | (F.col("time") - F.lag("time").over(in_order) > idle_ms)
    numbered = rows.distinct().withColumn("starts", F.coalesce(starts, F.lit(True)).cast("long"))
    run = Window.partitionBy("device", "run")
    return numbered.withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).select(
        *rows.columns, "run", F.max("time").over(run).alias("last_ms"), F.max("bought").over(run).alias("is_bought")
    )


def abandoned_carts(runs: DataFrame) -> DataFrame:
    """One row for each of the :func:`cart_runs` that no purchase settled."""
    return runs.where("NOT is_bought").groupBy("device", "run").agg(
        F.min("time").alias("start_ms"),
        F.max("time").alias("last_ms"),
        F.count(F.lit(1)).alias("adds"),
        F.size(F.collect_set("product")).cast("long").alias("products"),
    ).drop("run")
