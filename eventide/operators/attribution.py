"""What led to a purchase, and which products the same devices look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ranking import rank_top_n

TEN_MINUTES_MS = 600_000
# A device's products are paired in portions of about this many.
PORTION = 256


def attribute_purchases(events: DataFrame, slot_ms: int = TEN_MINUTES_MS) -> DataFrame:
    """Each purchase with its device's last startup at or before it (ties go to the greatest seq).

    The last startup is looked up within the purchase's time slot first, and then among one
    summary row per earlier slot. So a device that sends a large share of all rows is spread
    over many tasks.
    """
    rows = (
        events.where(F.col("event").isin("purchase", "startup") & F.col("device").isNotNull() & (F.col("time") >= 0))
        .select("seq", "device", "time", "channel", (F.col("event") == "purchase").alias("bought"))
        .dropDuplicates(["seq"])
        .withColumn("slot", F.floor(F.col("time") / slot_ms))
        .withColumn("launch", F.when(~F.col("bought"), F.struct("time", "seq", "channel")))
    )
    earlier = Window.partitionBy("device").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("device", "slot").agg(F.max("launch").alias("last")).select(
        "device", "slot", F.max("last").over(earlier).alias("before")
    )
    # Startups sort before purchases of the same time.
    so_far = Window.partitionBy("device", "slot").orderBy("time", "bought").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("within", F.max("launch").over(so_far)).where("bought").join(before, ["device", "slot"])
    return found.withColumn("launch", F.coalesce("within", "before")).select(
        "seq", "device", "time", F.col("launch.seq").alias("launch_seq"), F.col("launch.channel").alias("channel"),
        (F.col("time") - F.col("launch.time")).alias("lag_ms"),
    )


def viewed_together(events: DataFrame, n: int = 3) -> DataFrame:
    """For every product, the ``n`` others that most of the same devices have viewed.

    Each device counts once for a pair of products. A device with many products is paired
    in portions, so that no task pairs all of them.
    """
    views = (
        events.where(F.col("event") == "view")
        .select("device", F.col("product.name").alias("product"))
        .where("device is not null and product is not null")
        .distinct()
    )
    portions = views.groupBy("device").agg(F.ceil(F.count("*") / PORTION).alias("portions")).where("portions > 1")
    dealt = views.join(portions, "device", "left").withColumn("portions", F.coalesce("portions", F.lit(1)))
    left = dealt.select("device", F.pmod(F.xxhash64("product"), "portions").alias("portion"), "product")
    right = dealt.select("device", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)).alias("portion"), F.col("product").alias("other"))
    pairs = left.join(right, ["device", "portion"]).where("product < other").groupBy("product", "other").agg(F.count("*").alias("devices"))
    both = pairs.select(F.inline(F.array(
        F.struct("product", "other", "devices"),
        F.struct(F.col("other").alias("product"), F.col("product").alias("other"), "devices"),
    )))
    return rank_top_n(both, ["product"], n, "other", "devices").select("product", "rnk", "other", "devices")
