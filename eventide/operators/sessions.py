"""Gap-based sessions without sorting a key's rows.

A session is a maximal run of a key's rows whose consecutive times differ by
at most ``gap``. Cut the time axis into buckets of width ``gap``: all rows of
one bucket are less than ``gap`` apart, so they always share a session. Rows
are therefore first *aggregated* per (key, bucket) - a map-side-combined
aggregation that splits even a key holding a third of all rows - and only the
per-bucket summaries are ordered per key to stitch neighbouring buckets whose
boundary gap is at most ``gap``. A key has at most ``time span / gap`` bucket
summaries, so the stitching step stays small whatever the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.timewindows import floor_to


def bucket_summaries(rows: DataFrame, keys: list[str], time_col: str, gap: int, measures: list) -> DataFrame:
    """Per (keys, bucket): first and last time plus the given aggregate columns."""
    return rows.groupBy(*keys, floor_to(time_col, gap).alias("_bucket")).agg(
        F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"), *measures
    )


def stitch_sessions(buckets: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Label each bucket summary with the start time of its session (``_session``)."""
    by_key = Window.partitionBy(*keys).orderBy("_bucket")
    prev_hi = F.lag("_hi").over(by_key)
    starts = buckets.withColumn("_new", F.when(prev_hi.isNull() | (F.col("_lo") - prev_hi > gap), 1).otherwise(0))
    run = by_key.rowsBetween(Window.unboundedPreceding, 0)
    labelled = starts.withColumn("_sid", F.sum("_new").over(run))
    return labelled.withColumn(
        "_session", F.min("_lo").over(Window.partitionBy(*keys, "_sid"))
    ).drop("_new", "_sid")


def session_totals(
    rows: DataFrame,
    keys: list[str],
    time_col: str,
    gap: int,
    measures: dict,
) -> DataFrame:
    """One row per session: keys, ``session_start``, ``session_last`` and the measures
    (each ``name -> (partial aggregate, merge aggregate, column)``).
    """
    partial = [agg(F.col(src)).alias(name) for name, (agg, _, src) in measures.items()]
    buckets = stitch_sessions(bucket_summaries(rows, keys, time_col, gap, partial), keys, gap)
    merged = [merge(F.col(name)).alias(name) for name, (_, merge, _) in measures.items()]
    return buckets.groupBy(*keys, F.col("_session").alias("session_start")).agg(
        F.max("_hi").alias("session_last"), *merged
    )


def device_sessions(events: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Sessions of each device's app events with an inactivity gap of ``gap_ms``.

    Redelivered copies (same ``seq``, identical rows) count once. ``end_ms`` is
    the last event time plus the gap; ``products`` counts distinct non-null
    product names.

    Plan: one pass dedupes the copies; rows are then summarized per (device,
    time bucket, product) - one aggregation that serves both the session
    bounds and the distinct products - and only those summaries are stitched
    into sessions and re-aggregated.
    """
    rows = (
        events.where(F.col("device").isNotNull() & F.col("time").isNotNull())
        .select("seq", "device", "time", "event", F.col("product.name").alias("product"))
        .distinct()
    )
    per_product = rows.groupBy("device", floor_to("time", gap_ms).alias("_bucket"), "product").agg(
        F.min("time").alias("_lo"),
        F.max("time").alias("_hi"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event") == "startup", 1)).alias("startups"),
    )
    buckets = per_product.groupBy("device", "_bucket").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    labels = stitch_sessions(buckets, ["device"], gap_ms).select("device", "_bucket", F.col("_session").alias("start_ms"))
    labelled = per_product.join(labels, ["device", "_bucket"])
    sessions = labelled.groupBy("device", "start_ms").agg(
        (F.max("_hi") + F.lit(gap_ms)).alias("end_ms"),
        F.sum("events").alias("events"),
        F.sum("startups").alias("startups"),
        F.count_distinct("product").alias("products"),
    )
    return sessions.select("device", "start_ms", "end_ms", "events", "startups", "products")
