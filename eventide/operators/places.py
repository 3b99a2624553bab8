"""Where events come from: addresses without a place, and accounts that travel too fast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.audience import has_date
from eventide.operators.joins import join_lookup

# Four numbers from 0 to 255 without leading zeros.
_NUMBER = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"^{_NUMBER}(\.{_NUMBER}){{3}}\z"
_DEGREES = r"[+-]?[0-9]+(\.[0-9]+)?"
EARTH_RADIUS_KM = 6371
HOUR_MS = 3_600_000


def addresses_to_look_up(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Valid addresses of events that the location table can't place, why, and their events."""
    no_place = F.col("province").isNull() | F.col("province").isin("", "[]")
    known = locations.select(
        "ip", F.when(~F.col("status").eqNullSafe("1"), "failed").when(no_place, "no province").otherwise("").alias("reason")
    )
    seen = events.select("seq", F.trim("ip").alias("ip")).where(F.col("ip").rlike(IPV4))
    unplaced = join_lookup(seen, known, "ip").fillna("missing", ["reason"]).where("reason != ''")
    return unplaced.dropDuplicates(["seq"]).groupBy("ip", "reason").agg(F.count(F.lit(1)).alias("events"))


def distance_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance of two places given in degrees; exactly 0 for the same place."""
    north, east = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    chord = north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def impossible_travel(events: DataFrame, locations: DataFrame, max_km_per_hour: int = 1000) -> DataFrame:
    """Events of an account too far from its event just before, by time and then ``seq``.

    Rows are put in order within an account and hour; only the last row of each hour goes on
    to the next one, so an account with a large share of all rows is spread over many tasks.
    """
    lon_lat = F.split("location", ",")
    places = locations.where((F.col("status") == "1") & F.col("location").rlike(rf"^{_DEGREES},{_DEGREES}\z")).select(
        "ip", lon_lat[0].cast("double").alias("lon"), lon_lat[1].cast("double").alias("lat")
    )
    rows = join_lookup(
        events.where(F.col("uid").isNotNull() & F.col("ip").isNotNull() & has_date()).select("uid", "seq", "time", "ip"),
        places, "ip", "inner",
    ).dropDuplicates(["seq"])
    here = F.struct("time", "seq", "lon", "lat")
    in_hour = rows.select("uid", F.floor(F.col("time") / HOUR_MS).alias("hour"), here.alias("here")).withColumn(
        "before", F.lag("here").over(Window.partitionBy("uid", "hour").orderBy("here.time", "here.seq"))
    )
    hours = in_hour.groupBy("uid", "hour").agg(F.max("here").alias("last"))
    earlier = hours.select("uid", "hour", F.lag("last").over(Window.partitionBy("uid").orderBy("hour")).alias("earlier"))
    pairs = in_hour.where("before is not null").unionByName(
        in_hour.where("before is null").drop("before").join(earlier.withColumnRenamed("earlier", "before"), ["uid", "hour"])
    ).where("before is not null")
    return pairs.select(
        "uid", "here.seq", "here.time", F.col("before.seq").alias("prev_seq"),
        distance_km(F.col("before.lon"), F.col("before.lat"), F.col("here.lon"), F.col("here.lat")).alias("distance_km"),
        (F.col("here.time") - F.col("before.time")).alias("elapsed_ms"),
    ).where(F.col("distance_km") * HOUR_MS > max_km_per_hour * F.col("elapsed_ms"))
