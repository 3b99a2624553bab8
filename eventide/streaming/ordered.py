"""Stateful stream operators that depend on arrival order.

They run in ``foreachBatch`` on the assumption that micro-batches follow
arrival order (file or topic order). What they write is kept by batch id, so a
replayed batch counts once and a restarted query continues from the checkpoint
without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from eventide.operators import first_seen
from eventide.operators.joins import join_lookup
from eventide.operators.sequences import number_within_key
from eventide.streaming.snapshot import chosen_attempt, read_batches, write_batch_partition


class FirstSeenState:
    """Per-device "seen" state for first-startup flags across micro-batches."""

    def __init__(self, state_path: str, output_path: str, order_cols: list[str], device_col: str = "device"):
        self.state_path = state_path
        self.output_path = output_path
        self.order_cols = order_cols
        self.device_col = device_col

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dev = self.device_col
        rows = batch.where(F.col(dev).isNotNull())
        flagged = first_seen.first_seen_flag(rows, dev, self.order_cols).persist()
        try:
            self._process(spark, flagged, batch_id)
        finally:
            flagged.unpersist()

    def _process(self, spark, flagged: DataFrame, batch_id: int) -> None:
        dev = self.device_col
        seen = read_batches(spark, self.state_path, T.StructType([T.StructField(dev, T.StringType())]), before=batch_id)
        candidates = flagged.where(F.col("nu1") == 1)
        known = candidates.select(dev).join(seen.withColumn("_seen", F.lit(True)), dev, "inner")
        checked = join_lookup(candidates, known, dev, "left").withColumn(
            "nu1", F.when(F.col("_seen"), F.lit(0)).otherwise(F.col("nu1"))
        ).drop("_seen")
        out = flagged.where(F.col("nu1") == 0).unionByName(checked)
        write_batch_partition(out, self.output_path, batch_id)
        new_devices = checked.where(F.col("nu1") == 1).select(dev)
        write_batch_partition(new_devices, self.state_path, batch_id)


class RunningTotals:
    """Per-key running totals across micro-batches, in arrival order.

    Each batch numbers and adds up its own rows, with the skew-proof two-level prefix of
    :func:`eventide.operators.sequences.number_within_key`, and appends one row per key with
    its count and sum. Readers add to each row what the key's earlier batches came to, so a
    batch costs the same however much came before it.
    """

    def __init__(self, root: str, key: str, order_cols: list[str], value_col: str, ts_col: str):
        self.root = root.rstrip("/")
        self.key, self.order_cols, self.value_col, self.ts_col = key, order_cols, value_col, ts_col

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(self.value_col, F.col(self.value_col).cast("long"))
        numbered = number_within_key(rows, self.key, self.order_cols, self.value_col, self.ts_col)
        out = numbered.select(*batch.columns, "n", F.col("running").alias("total"))
        write_batch_partition(out.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{self.root}/rows", batch_id)
        written = batch.sparkSession.read.parquet(chosen_attempt(batch.sparkSession, f"{self.root}/rows/batch={batch_id}"))
        sums = written.groupBy(self.key, "batch_id").agg(F.count("*").alias("n"), F.sum(self.value_col).alias("total"))
        write_batch_partition(sums, f"{self.root}/sums", batch_id)

    def output(self, spark, schema: str) -> DataFrame:
        """The rows of all batches with the columns of ``schema`` and, over all of the key's
        rows so far, ``n`` and ``total``."""
        rows = read_batches(spark, f"{self.root}/rows", f"{schema}, n long, total long, batch_id long")
        key_type = rows.schema[self.key].dataType.simpleString()
        sums = read_batches(spark, f"{self.root}/sums", f"{self.key} {key_type}, batch_id long, n long, total long")
        earlier = Window.partitionBy(self.key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        before = sums.select(
            self.key, "batch_id", F.sum("n").over(earlier).alias("n_before"), F.sum("total").over(earlier).alias("total_before")
        ).where("n_before IS NOT NULL")
        return join_lookup(rows, before, [self.key, "batch_id"]).select(
            *spark.createDataFrame([], schema).columns,
            (F.col("n") + F.coalesce("n_before", F.lit(0))).alias("n"),
            (F.col("total") + F.coalesce("total_before", F.lit(0))).alias("total"),
        )


def count_windows(running: DataFrame, key: str, size: int, slide: int, complete: bool) -> DataFrame:
    """At every ``slide``-th row of a key, ``pos``, the sum of its last ``size`` values.

    That is the difference of two running totals (columns ``n`` and ``total``), ``size`` rows
    apart, so windows may span batches. ``complete`` keeps only windows of ``size`` rows
    (tumbling blocks: ``slide == size``).
    """
    at = running.where((F.col("n") % slide == 0) & (F.col("n") >= (size if complete else 0))).select(key, "n", "total")
    back = running.where((F.col("n") + size) % slide == 0).select(
        key, (F.col("n") + size).alias("n"), F.col("total").alias("total_back")
    )
    return at.join(back, [key, "n"], "left").select(
        key, F.col("n").alias("pos"), (F.col("total") - F.coalesce("total_back", F.lit(0))).alias("total")
    )
