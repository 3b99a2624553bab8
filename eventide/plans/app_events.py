"""Queries over the app event table (one row per collector delivery)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timeutil import utc_date
from eventide.operators import (
    attribution,
    audience,
    device_state,
    enrich,
    first_seen,
    lateness,
    launches,
    places,
    ranking,
    reports,
    sessions,
)
from eventide.sources import sinks
from eventide.sources.tables import read_table
from eventide.storage import exists, new_run_dir

ARRIVAL_ORDER = ["arrival_ts", "seq"]


def app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_events")


def product_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product events per event, category, product and 5-minute window sliding by 1 minute."""
    return ranking.product_window_counts(app_events(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 products per event, category and sliding 5-minute window."""
    return ranking.top_products(app_events(spark, data_dir))


def top_products_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 products per event, category and window, as one ordered list."""
    return ranking.top_products_list(app_events(spark, data_dir))


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_locations")


def launches_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup events by raw os and nu."""
    return launches.launches_by_os(app_events(spark, data_dir))


def launches_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup events by province resolved from the IP, and raw nu."""
    return launches.launches_by_province(app_events(spark, data_dir), locations(spark, data_dir))


def ip_geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every app event with province and city resolved from its IP."""
    events = app_events(spark, data_dir).select("seq", "ip", "province", "city")
    return enrich.ip_geo_enrich(events, locations(spark, data_dir))


def _startup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    events = app_events(spark, data_dir)
    return launches.startups(events).where(F.col("device").isNotNull()).select(
        "seq", "device", "arrival_ts", "nu"
    )


def first_seen_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every startup event, flagged 1 on its device's first startup in arrival order."""
    out = first_seen.first_seen_flag(_startup_rows(spark, data_dir), "device", ARRIVAL_ORDER)
    return out.select("seq", "device", "arrival_ts", "nu", "nu1")


def first_seen_flag_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-startup flags from one shared Bloom filter, which misses at most 3% of the
    devices. It is sized for 100,000 devices or, when there are more, for the device count.
    """
    rows = _startup_rows(spark, data_dir)
    capacity = first_seen.bloom_capacity_for(rows, "device")
    out = first_seen.first_seen_flag_approx(rows, "device", ARRIVAL_ORDER, capacity=capacity)
    return out.select("seq", "device", "arrival_ts", "nu", "nu1")


def latest_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's attributes as of its latest event time."""
    return device_state.latest_device_state(app_events(spark, data_dir))


def arrival_time_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per name in 5-second tumbling windows of arrival time."""
    return reports.arrival_time_event_counts(app_events(spark, data_dir))


def hourly_launch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startups and distinct devices per hour, os, resolved province and nu."""
    return reports.hourly_launch_report(app_events(spark, data_dir), locations(spark, data_dir))


def new_device_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and os: startups, client-claimed new startups, first-seen devices."""
    return reports.new_device_daily_report(app_events(spark, data_dir), ARRIVAL_ORDER)


def approx_active_devices_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active devices per hour and os."""
    return reports.approx_active_devices_hourly(app_events(spark, data_dir))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device sessions with a 30-minute inactivity gap."""
    return sessions.device_sessions(app_events(spark, data_dir))


def late_event_split_flags(events: DataFrame) -> DataFrame:
    """Product events flagged late when all their sliding windows had closed on arrival."""
    rows = ranking.product_events(events).select("seq", "time", "arrival_ts")
    flagged = lateness.flag_late(
        rows, "time", ARRIVAL_ORDER, ranking.FIVE_MINUTES_MS, ranking.ONE_MINUTE_MS, 20_000
    )
    return flagged.select("seq", "time", "arrival_ts", "is_late")


def late_event_split(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flag the flagship's input rows as on time or late; with ``output_dir``, also
    write the two sets to ``on_time`` and ``late`` there.
    """
    flagged = late_event_split_flags(app_events(spark, data_dir))
    return sinks.write_split(flagged, "is_late", output_dir or new_run_dir(spark, "jobs"))


def product_funnel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """View, click, cart and purchase events per hour and product category, with view-to-purchase conversion."""
    out = reports.product_funnel_hourly(app_events(spark, data_dir))
    return out.select("hour", "category", "views", "clicks", "carts", "purchases", "conversion")


def device_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices first starting the app on each day, and how many start again 1 and 7 days later."""
    return reports.device_retention_daily(app_events(spark, data_dir), ARRIVAL_ORDER).select(
        "first_day", "cohort", "day1", "day7"
    )


def channel_new_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and channel: devices seen starting for the first time, and startups the client marked new."""
    return audience.new_devices_daily(app_events(spark, data_dir)).select("day", "channel", "first_seen", "claimed_new")


def purchase_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the app launch that led to it, and that launch's channel."""
    return attribution.attribute_purchases(app_events(spark, data_dir))


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, the three others that most of the same devices have viewed."""
    return attribution.viewed_together(app_events(spark, data_dir))


def top_products_correction_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Top 3 product lists that late events change, as published and as corrected.

    Late rows, one for each window they missed, are written to ``late`` in ``output_dir``
    and counted from there.
    """
    rows = ranking.product_events(app_events(spark, data_dir).where(audience.has_date()))
    flagged = lateness.flag_window_rows(
        rows, "time", ARRIVAL_ORDER, ranking.FIVE_MINUTES_MS, ranking.ONE_MINUTE_MS, 20_000
    )
    late_path = f"{output_dir or new_run_dir(spark, 'jobs')}/late"
    sinks.write_table(flagged.where("is_late").drop("is_late"), late_path)
    lists = ranking.corrected_lists(
        flagged.where("not is_late"), spark.read.parquet(late_path), ["event", "category", "start_ms"]
    )
    return lists.select(
        "event", "category", "start_ms", (F.col("start_ms") + ranking.FIVE_MINUTES_MS).alias("end_ms"), "published", "corrected"
    )


def event_archive_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Add each event once to an archive by event day, or to a quarantine if its time has no date.

    Both lie in ``output_dir``, as ``part=archive`` and ``part=quarantine``. Run again with
    the same folder, the job adds only events that neither holds yet. Each event is written
    to a single file, so this also completes a run that broke off.
    """
    path = output_dir or new_run_dir(spark, "event_archive")
    events = app_events(spark, data_dir)
    dated = events.dropDuplicates(["seq"]).select(
        "*",
        F.when(audience.has_date(), "archive").otherwise("quarantine").alias("part"),
        F.when(audience.has_date(), utc_date("time")).alias("day"),
    )
    stored = spark.read.schema(dated.schema)
    new = dated.join(stored.parquet(path).select("seq"), "seq", "left_anti") if exists(spark, path) else dated
    new.select(dated.columns).hint("rebalance", "part", "day").write.mode("append").partitionBy("part", "day").parquet(path)
    return stored.parquet(path).where("part = 'archive'").select("day", *events.columns)


def location_lookup_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that the location table can't place, to ask the location service once for each."""
    return places.addresses_to_look_up(app_events(spark, data_dir), locations(spark, data_dir))


def impossible_travel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts used from two places too far apart for the time between."""
    return places.impossible_travel(app_events(spark, data_dir), locations(spark, data_dir))


def watermark_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the top-product windows must wait for 99%, 99.9% or all rows of a day to count fully."""
    rows = ranking.product_events(app_events(spark, data_dir).where(audience.has_date()))
    return lateness.delays_needed(rows, "time", ARRIVAL_ORDER, ranking.ONE_MINUTE_MS, 20_000)
