"""Continuously updated counts, kept in Spark's state store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.streaming.runner import start
from eventide.streaming.state import aggregation_state


def print_rows(df: DataFrame) -> None:
    """Print rows on the executors that hold them (nothing is collected)."""

    def _print(rows):
        for r in rows:
            print(",".join("" if v is None else str(v) for v in r))

    df.foreachPartition(_print)


def running_counts(
    stream: DataFrame,
    keys: list[str],
    checkpoint: str,
    interval: str | None = None,
    sink: Callable[[DataFrame, int], None] | None = None,
):
    """Count rows per key continuously. The counts and the read position live in
    ``checkpoint``; ``sink`` gets the changed counts (``cnt``) of each micro-batch.
    Returns the started query.
    """
    writer = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")).writeStream.outputMode("update")
    return start(writer.foreachBatch(sink) if sink else writer.format("noop"), checkpoint, interval)


def current_counts(spark: SparkSession, checkpoint: str, key_schema: str) -> DataFrame:
    """The counts that :func:`running_counts` keeps in ``checkpoint``."""
    return aggregation_state(spark, checkpoint, f"{key_schema}, cnt long")
