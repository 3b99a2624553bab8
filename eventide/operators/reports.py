"""Periodic reports over app events: hourly launches, daily new devices, active devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.timeutil import utc_date, utc_hour_start
from eventide.operators.joins import null_safe_join
from eventide.operators.launches import resolved_province, startups


def hourly_launch_report(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Startup events and distinct devices per UTC hour, os, resolved province and nu.

    Rows are first reduced to one per (hour, os, nu, ip, province, device) so
    the province lookup joins distinct combinations, not events; distinct
    devices are then counted after the province is resolved.
    """
    rows = startups(events).where(F.col("time").isNotNull()).select(
        utc_hour_start("time").alias("hour"), "os", "nu", "ip", "province", "device", F.lit(1).alias("one")
    )
    per_device = resolved_province(rows, locations, ["hour", "os", "nu", "device"], {"launches": (F.count, "one")})
    merged = per_device.groupBy("hour", "os", "province", "nu", "device").agg(F.sum("launches").alias("launches"))
    return merged.groupBy("hour", "os", "province", "nu").agg(
        F.sum("launches").alias("launches"),
        F.count("device").alias("devices"),
    ).select("hour", "os", "province", "nu", "launches", "devices")


def new_device_daily_report(events: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """Per UTC day and os: startups, startups the client marked new (nu = 1), and
    devices whose first startup (in arrival order) falls there.
    """
    order_cols = order_cols or ["arrival_ts", "seq"]
    rows = startups(events).where(F.col("device").isNotNull() & F.col("time").isNotNull())
    rows = rows.select("device", "os", "nu", utc_date("time").alias("day"), *order_cols)
    totals = rows.groupBy("day", "os").agg(
        F.count(F.lit(1)).alias("startups"),
        F.count(F.when(F.col("nu") == 1, 1)).alias("claimed_new"),
    )
    pos = F.struct(*[F.col(c) for c in order_cols])
    firsts = rows.groupBy("device").agg(F.min_by(F.struct("day", "os"), pos).alias("_f"))
    first_seen = firsts.groupBy(F.col("_f.day").alias("day"), F.col("_f.os").alias("os")).agg(
        F.count(F.lit(1)).alias("first_seen")
    )
    out = null_safe_join(totals, first_seen, ["day", "os"], "left")
    return out.select("day", "os", "startups", "claimed_new", F.coalesce("first_seen", F.lit(0)).alias("first_seen"))


def approx_active_devices_hourly(events: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Approximate distinct devices per UTC hour and os (a HyperLogLog sketch of 2 ** ``log_buckets`` buckets)."""
    rows = events.where(F.col("time").isNotNull() & F.col("device").isNotNull())
    device = F.concat(F.lit("d"), "device")  # sketches ignore empty texts
    return rows.groupBy(utc_hour_start("time").alias("hour"), "os").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(device, log_buckets)).alias("approx_devices")
    )


def arrival_time_event_counts(events: DataFrame, size: str = "5 seconds", ts_col: str = "arrival_ts") -> DataFrame:
    """Events per event name in tumbling windows of arrival time."""
    return events.groupBy("event", F.window(ts_col, size).alias("w")).agg(F.count(F.lit(1)).alias("cnt")).select(
        "event", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"
    )


FUNNEL_STEPS = ("view", "click", "cart", "purchase")


def product_funnel_hourly(events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Per UTC hour and product category: events of each funnel step (exact
    event names) and the share of views that end in a purchase.
    """
    rows = events.where(F.col("time").isNotNull() & F.col("product").isNotNull()).select(
        utc_hour_start("time").alias("hour"), F.col("product.category").alias("category"), "event"
    )
    counts = rows.groupBy("hour", "category").agg(
        *[F.count(F.when(F.col("event") == s, 1)).alias(f"{s}s") for s in steps]
    )
    first, last = f"{steps[0]}s", f"{steps[-1]}s"
    return counts.withColumn(
        "conversion", F.when(F.col(first) > 0, F.col(last) / F.col(first))
    ).where(sum((F.col(f"{s}s") for s in steps), F.lit(0)) > 0)


def device_retention_daily(events: DataFrame, order_cols: list[str] | None = None, offsets=(1, 7)) -> DataFrame:
    """Daily cohorts of devices by the UTC day of their first startup (in arrival
    order), with how many of them start the app again ``offsets`` days later.
    """
    from eventide.functions.ordering import order_key

    order_cols = order_cols or ["arrival_ts", "seq"]
    starts = startups(events).where(F.col("device").isNotNull() & F.col("time").isNotNull())
    starts = starts.select("device", utc_date("time").alias("day"), order_key(starts.schema, order_cols).alias("_pos"))
    first = starts.groupBy("device").agg(F.min_by("day", "_pos").alias("first_day"))
    active = starts.select("device", "day").distinct()
    offset = F.datediff("day", "first_day")
    joined = active.join(first, "device")
    return joined.groupBy("first_day").agg(
        F.count(F.when(offset == 0, 1)).alias("cohort"),
        *[F.count(F.when(offset == d, 1)).alias(f"day{d}") for d in offsets],
    )
