"""Event-time windows of a stream under the per-row watermark rule.

Each micro-batch tells late rows from those that still count in a window (see
:mod:`eventide.operators.lateness`), adds what it counts to the windows that earlier ones left
open, and writes all of them: those that have closed are final, the others go on to the next
micro-batch. So a micro-batch costs what it brings and what is open, and a window that opens
and closes within it is never stored as state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import flag_window_rows
from eventide.storage import exists
from eventide.streaming.snapshot import last_batch, read_batch, read_batches, write_batch_partition


def highest_upto(spark: SparkSession, folder: str, batch_id: int) -> int | None:
    """The largest ``time`` up to a micro-batch, as :func:`highest_before` noted it."""
    noted = f"{folder}/{batch_id}"
    return spark.read.parquet(noted).agg(F.max("time")).first()[0] if exists(spark, noted) else None


def highest_before(folder: str, rows: DataFrame, batch_id: int) -> int | None:
    """The largest ``time`` of earlier micro-batches; notes the one that includes this batch."""
    earlier = highest_upto(rows.sparkSession, folder, batch_id - 1)
    latest = rows.agg(F.greatest(F.max("time"), F.lit(earlier).cast("long")).alias("time"))
    latest.write.mode("append").parquet(f"{folder}/{batch_id}")
    return earlier


class WindowParts:
    """Totals of windows, given by ``end`` and the columns of ``key_schema``, kept under ``root``."""

    def __init__(self, root: str, key_schema: str, order_cols: list[str], size_ms: int, slide_ms: int, delay_ms: int):
        self.root, self.key_schema, self.order_cols = root.rstrip("/"), key_schema, order_cols
        self.size_ms, self.slide_ms, self.delay_ms = size_ms, slide_ms, delay_ms
        self._totals, self._schema = f"{self.root}/totals", f"end timestamp, {key_schema}, total long, is_closed boolean"

    def flag(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """One row per row and window that holds it, with ``start_ms`` and ``is_late``. Rows
        have a non-null ``time``."""
        flagged = flag_window_rows(rows, "time", self.order_cols, self.size_ms, self.slide_ms, self.delay_ms)
        highest = highest_before(f"{self.root}/highest", rows, batch_id)
        if highest is None:
            return flagged
        closed = F.col("start_ms") + (self.size_ms - 1) <= highest - self.delay_ms
        return flagged.withColumn("is_late", F.col("is_late") | closed)

    def add(self, parts: DataFrame, batch_id: int) -> None:
        """Add what a batch, once flagged, adds to its windows: keys, ``start_ms`` and ``part``, one row each."""
        spark = parts.sparkSession
        keys = spark.createDataFrame([], self.key_schema).columns
        end = F.timestamp_millis(F.col("start_ms") + self.size_ms).alias("end")
        before = read_batch(spark, self._totals, self._schema, batch_id - 1).where("NOT is_closed")
        added = parts.select(end, *keys, F.col("part").alias("total"))
        totals = added.unionByName(before.drop("is_closed")).groupBy("end", *keys).agg(F.sum("total").alias("total"))
        highest = highest_upto(spark, f"{self.root}/highest", batch_id)
        is_closed = F.lit(False) if highest is None else F.unix_millis("end") - 1 <= highest - self.delay_ms
        write_batch_partition(totals.withColumn("is_closed", is_closed), self._totals, batch_id)

    def closed_by(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Totals of the windows that closed with a batch."""
        return read_batch(spark, self._totals, self._schema, batch_id).where("is_closed").drop("is_closed")

    def closed(self, spark: SparkSession) -> DataFrame:
        """Totals of all closed windows."""
        return read_batches(spark, self._totals, self._schema).where("is_closed").drop("is_closed")

    def still_open(self, spark: SparkSession) -> DataFrame:
        """Totals so far of the windows that the last batch left open."""
        return read_batch(spark, self._totals, self._schema, last_batch(spark, self._totals)).where("NOT is_closed").drop("is_closed")

    def totals(self, spark: SparkSession) -> DataFrame:
        """All closed windows as a stream, for queries that go on from them; what a repeated
        batch wrote again counts once."""
        keys = spark.createDataFrame([], self.key_schema).columns
        rows = spark.readStream.schema(self._schema).parquet(f"{self._totals}/batch=*/attempt=*").where("is_closed")
        once = rows.withWatermark("end", f"{self.delay_ms + self.size_ms} milliseconds")
        return once.dropDuplicatesWithinWatermark(["end", *keys]).drop("is_closed")
