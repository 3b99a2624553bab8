"""Streaming report of abandoned carts.

Each micro-batch takes app events in arrival order, tells late rows from those that count, and
adds the latter to the carts that earlier ones left open. Carts that can no longer change are
reported if they are abandoned; the others go on to the next micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import carts
from eventide.operators.joins import materialize
from eventide.operators.sequences import watermark_before
from eventide.sources.tables import stream_table
from eventide.storage import new_run_dir
from eventide.streaming.runner import run_available
from eventide.streaming.snapshot import last_batch, read_batch, read_batches, write_batch_partition
from eventide.streaming.windows import highest_before, highest_upto

DELAY_MS = 20_000
_ROWS = ["device", "time", "seq", "bought", "product"]
_RUNS = "device string, time long, seq long, bought boolean, product string, run long, last_ms long, is_bought boolean, is_closed boolean"
_CARTS = "device string, start_ms long, last_ms long, adds long, products long"


def _open_runs(spark: SparkSession, run_dir: str, batch_id: int | None) -> DataFrame:
    return read_batch(spark, f"{run_dir}/runs", _RUNS, batch_id).where("NOT is_closed")


def update_abandoned_carts(spark: SparkSession, data_dir: str, run_dir: str, max_files: int | None = None) -> None:
    """Take in all new events and add each cart that is now abandoned to ``run_dir/carts``,
    once; late rows go to ``run_dir/late``."""

    def report(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(carts.cart_events(batch).dropDuplicates(["seq"]))
        before = highest_before(f"{run_dir}/highest", rows, batch_id)
        highest = highest_upto(spark, f"{run_dir}/highest", batch_id)
        earlier = F.lit(None if before is None else before - DELAY_MS).cast("long")
        is_late = F.coalesce(F.col("time") <= F.greatest("wm", earlier), F.lit(False))
        flagged = watermark_before(rows, "time", ["arrival_ts", "seq"], "arrival_ts", DELAY_MS)
        flagged = materialize(flagged.withColumn("is_late", is_late).drop("wm"))
        write_batch_partition(flagged.where("is_late").drop("is_late"), f"{run_dir}/late", batch_id)

        rows = flagged.where("NOT is_late").select(_ROWS).unionByName(_open_runs(spark, run_dir, batch_id - 1).select(_ROWS))
        # All later rows that count come after the watermark: too late for a cart that was
        # bought before it, or left alone for long.
        watermark = F.lit(None if highest is None else highest - DELAY_MS).cast("long")
        settled = F.when(F.col("is_bought"), F.col("last_ms")).otherwise(F.col("last_ms") + carts.IDLE_MS) <= watermark
        runs = carts.cart_runs(rows).withColumn("is_closed", F.coalesce(settled, F.lit(False)))
        write_batch_partition(runs, f"{run_dir}/runs", batch_id)
        closed = read_batch(spark, f"{run_dir}/runs", _RUNS, batch_id).where("is_closed")
        write_batch_partition(carts.abandoned_carts(closed), f"{run_dir}/carts", batch_id)

    events = stream_table(spark, data_dir, "app_events", max_files)
    run_available(events.writeStream.foreachBatch(report), f"{run_dir}/checkpoint")


def abandoned_carts_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Carts that devices left without buying within 30 minutes, under a 20 s watermark. Carts
    still open when the input ends are returned as they stand; with the same ``run_dir``, the
    next run goes on with them.
    """
    run_dir = run_dir.rstrip("/") if run_dir else new_run_dir(spark, "abandoned_carts")
    update_abandoned_carts(spark, data_dir, run_dir)
    still_open = _open_runs(spark, run_dir, last_batch(spark, f"{run_dir}/runs"))
    return read_batches(spark, f"{run_dir}/carts", _CARTS).unionByName(carts.abandoned_carts(still_open))
