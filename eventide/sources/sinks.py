"""Table outputs: split writes, quarantines and idempotent per-batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_split(
    df: DataFrame, flag_col: str, output_dir: str, true_name: str = "late", false_name: str = "on_time"
) -> DataFrame:
    """Write rows to two outputs by a boolean column in one pass over the input:
    ``output_dir/part=<true_name>`` and ``output_dir/part=<false_name>``; return
    the written rows.

    The folder must not exist yet; nothing is ever overwritten.
    """
    (
        df.withColumn("part", F.when(F.col(flag_col), F.lit(true_name)).otherwise(F.lit(false_name)))
        .drop(flag_col)
        .write.mode("errorifexists")
        .partitionBy("part")
        .parquet(output_dir)
    )
    written = df.sparkSession.read.parquet(output_dir)
    return written.select(
        *[c for c in df.columns if c != flag_col], (F.col("part") == F.lit(true_name)).alias(flag_col)
    ).select(*df.columns)


def write_table(df: DataFrame, path: str) -> None:
    """Write a new table; the folder must not exist yet, nothing is overwritten."""
    df.write.mode("errorifexists").parquet(path)
