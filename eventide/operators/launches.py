"""Startup ("launch") counts: events, not devices, by a grouping of raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.enrich import resolve_distinct_ips
from eventide.operators.filters import filter_equals
from eventide.operators.joins import sized_lookup

STARTUP = "startup"


def startups(events: DataFrame, event_value: str = STARTUP) -> DataFrame:
    """Rows whose event is exactly ``event_value`` (case-sensitive, untrimmed)."""
    return filter_equals(events, "event", event_value)


def launches_by(events: DataFrame, *keys: str) -> DataFrame:
    """Count startup events per raw key values; nulls form their own group."""
    return startups(events).groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def launches_by_os(events: DataFrame) -> DataFrame:
    return launches_by(events, "os", "nu").select("os", "nu", "cnt")


def resolved_province(rows: DataFrame, locations: DataFrame, keys: list[str], measures: dict) -> DataFrame:
    """Aggregate ``rows`` by ``keys`` plus ip and own province, resolve the province
    of each distinct IP, then re-aggregate by ``keys`` and the resolved province.

    Aggregating before the lookup join means the join sees one row per distinct
    (keys, ip, province) instead of one per event.
    """
    pre = rows.groupBy(*keys, "ip", "province").agg(
        *[agg(F.col(src)).alias(name) for name, (agg, src) in measures.items()]
    )
    resolved = resolve_distinct_ips(pre, locations).select(
        F.col("ip").alias("_geo_ip"), "geo_province"
    )
    lookup = sized_lookup(resolved)
    joined = pre.join(lookup, pre["ip"] == lookup["_geo_ip"], "left")
    return joined.select(
        *keys,
        F.coalesce("geo_province", "province").alias("province"),
        *measures.keys(),
    )


def launches_by_province(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Count startup events by resolved province and raw nu; unresolved rows keep their own province."""
    rows = startups(events).select("ip", "province", "nu", F.lit(1).alias("one"))
    pre = resolved_province(rows, locations, ["nu"], {"cnt": (F.count, "one")})
    return pre.groupBy("province", "nu").agg(F.sum("cnt").alias("cnt")).select("province", "nu", "cnt")
