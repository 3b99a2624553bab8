"""Who uses the app: rolling active devices, weekly growth, retention cohorts, new devices
per channel, devices that send too much.

Devices are compared as exact text. Rows are first reduced to one per device and
day, with a partial aggregation, so a device that sends a large share of all rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.ordering import order_key
from eventide.functions.timeutil import utc_date
from eventide.operators.frequent import frequent_values
from eventide.operators.launches import startups

# The last millisecond of the year 9999; later times have no calendar date.
LAST_MS = 253_402_300_799_999


def has_date(time_col: str = "time") -> Column:
    """Whether an epoch-ms column holds an instant from 1970 to the year 9999."""
    return F.coalesce(F.col(time_col).between(0, LAST_MS), F.lit(False))


def active_devices_rolling(launches: DataFrame, week: int = 7, month: int = 30) -> DataFrame:
    """Exact distinct devices per UTC day, and over the ``week`` and ``month`` days that end with it.

    A device that is active on a day counts from then until its next active day, or until
    the span has passed if that comes first. So each active day adds one at its start and
    takes one off at its end, and a running sum over the days gives all counts: no device
    is copied into the days of a span.
    """
    active = launches.where(F.col("device").isNotNull() & has_date()).select("device", utc_date("time").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("device").orderBy("day"))

    def change(day: Column, daily: int, weekly: int, monthly: int) -> Column:
        return F.struct(day.alias("day"), F.lit(daily).alias("d"), F.lit(weekly).alias("w"), F.lit(monthly).alias("m"))

    changes = active.withColumn("next", following).select(
        F.inline(F.array(
            change(F.col("day"), 1, 1, 1),
            change(F.least("next", F.date_add("day", week)), 0, -1, 0),
            change(F.least("next", F.date_add("day", month)), 0, 0, -1),
        ))
    )
    per_day = changes.groupBy("day").agg(F.sum("d").alias("daily"), F.sum("w").alias("w"), F.sum("m").alias("m"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "day", "daily", F.sum("w").over(so_far).alias("weekly"), F.sum("m").over(so_far).alias("monthly")
    ).where("daily > 0")


def retention_by_cohort(launches: DataFrame, by: tuple[str, ...] = ("os", "channel"), offsets: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Devices by the UTC day and the ``by`` columns of their first launch (least time, then
    least launch_id), and how many of them launch the app again exactly ``offsets`` days later.
    """
    first = F.struct("time", "launch_id", *by)
    per_day = (
        launches.where(F.col("device").isNotNull() & has_date())
        .groupBy("device", utc_date("time").alias("day"))
        .agg(F.min(first).alias("first"))
    )
    devices = per_day.groupBy("device").agg(F.min("first").alias("first"), F.min("day").alias("cohort_day"), F.collect_set("day").alias("days"))
    returned = [
        F.count_if(F.array_contains("days", F.date_add("cohort_day", n))).alias(f"returned_{n}") for n in offsets
    ]
    return devices.groupBy("cohort_day", *[F.col(f"first.{c}").alias(c) for c in by]).agg(
        F.count(F.lit(1)).alias("devices"), *returned
    )


def new_devices_daily(events: DataFrame, by: str = "channel", order_cols: tuple[str, ...] = ("arrival_ts", "seq")) -> DataFrame:
    """Per UTC day and ``by``: devices whose first startup in arrival order falls there, and
    startups that the client marked new (nu = 1).
    """
    rows = startups(events).where(F.col("device").isNotNull() & has_date()).select(
        "device", utc_date("time").alias("day"), by, "nu", order_key(events.schema, list(order_cols)).alias("pos")
    )
    claimed = rows.groupBy("day", by).agg(F.count_if(F.col("nu") == 1).alias("claimed_new")).withColumn("first_seen", F.lit(0))
    first = rows.groupBy("device").agg(F.min_by(F.struct("day", by), "pos").alias("first")).select(
        "first.*", F.lit(0).alias("claimed_new"), F.lit(1).alias("first_seen")
    )
    return claimed.unionByName(first).groupBy("day", by).agg(
        F.sum("first_seen").alias("first_seen"), F.sum("claimed_new").alias("claimed_new")
    )


def weekly_growth(launches: DataFrame) -> DataFrame:
    """Active devices per week (named by its Monday, UTC): new ones, those kept from the week
    before, those back after a break, and how many of the week before were lost.
    """
    week = F.trunc(utc_date("time"), "week").alias("week")
    active = launches.where(F.col("device").isNotNull() & has_date()).select("device", week).distinct()
    before = F.lag("week").over(Window.partitionBy("device").orderBy("week"))
    last_week = F.date_sub("week", 7)
    per_week = active.withColumn("before", before).groupBy("week").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("before").isNull()).alias("new_devices"),
        F.count_if(F.col("before") == last_week).alias("kept"),
        F.count_if(F.col("before") < last_week).alias("returned"),
    )
    weeks = Window.orderBy("week")  # one row per week
    active_before = F.when(F.lag("week").over(weeks) == last_week, F.lag("active").over(weeks)).otherwise(0)
    return per_week.withColumn("lost", active_before - F.col("kept"))


def heavy_devices_daily(events: DataFrame) -> DataFrame:
    """Devices behind more than 1% of a UTC day's events, with about their events and the day's total.

    Counts are short by less than 0.1% of the total; devices from 0.9% on may be listed too.
    Each task sends on at most 1,000 devices a day, however many there are.
    """
    dated = events.where(F.col("device").isNotNull() & has_date()).select(utc_date("time").alias("day"), "device")
    return frequent_values(dated, ["day"], "device", least_share=0.009, capacity=1000)
