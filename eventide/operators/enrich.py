"""IP-to-region enrichment and small-dimension joins.

The location table holds one cached answer of a location service per IP. A
looked-up province or city is *usable* when the answer succeeded
(``status = '1'``) and the value is not null, empty or ``'[]'``; a usable value
replaces the row's own, otherwise the row keeps what it had. Province and city
are replaced independently, and IPs match exactly (no trimming).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.joins import join_lookup, sized_lookup


def _usable(value: Column, status: Column) -> Column:
    return F.when((status == "1") & value.isNotNull() & ~value.isin("", "[]"), value)


def usable_locations(locations: DataFrame) -> DataFrame:
    """``(ip, geo_province, geo_city)`` with unusable values nulled out."""
    s = F.col("status")
    return locations.select(
        "ip",
        _usable(F.col("province"), s).alias("geo_province"),
        _usable(F.col("city"), s).alias("geo_city"),
    ).where(F.col("geo_province").isNotNull() | F.col("geo_city").isNotNull())


def resolve_distinct_ips(events: DataFrame, locations: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Look every distinct IP of ``events`` up once; only IPs with a usable answer remain."""
    ips = events.select(F.col(ip_col).alias("ip")).where(F.col("ip").isNotNull() & (F.col("ip") != "")).distinct()
    return ips.join(usable_locations(locations), "ip")


def ip_geo_enrich(
    events: DataFrame,
    locations: DataFrame,
    ip_col: str = "ip",
    province_col: str = "province",
    city_col: str = "city",
) -> DataFrame:
    """Replace province and city from the IP lookup, keeping the row's own values
    where the lookup gives nothing. Row count is unchanged.
    """
    resolved = resolve_distinct_ips(events, locations, ip_col).withColumnRenamed("ip", "_geo_ip")
    lookup = sized_lookup(resolved)
    joined = events.join(lookup, events[ip_col] == lookup["_geo_ip"], "left")
    cols = []
    for c in events.columns:
        if c == province_col:
            cols.append(F.coalesce("geo_province", province_col).alias(province_col))
        elif c == city_col:
            cols.append(F.coalesce("geo_city", city_col).alias(city_col))
        else:
            cols.append(events[c])
    return joined.select(*cols)


def broadcast_enrich(facts: DataFrame, dim: DataFrame, on: list[str] | str, how: str = "left") -> DataFrame:
    """Join a small dimension to every task, checking its size before broadcasting it."""
    return join_lookup(facts, dim, on, how)
