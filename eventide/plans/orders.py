"""Queries over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import enrich
from eventide.sources.tables import read_table


def broadcast_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its supplier's nation and region, null where there is no match."""
    nations = enrich.broadcast_enrich(
        read_table(spark, data_dir, "nation").withColumnRenamed("n_regionkey", "r_regionkey"),
        read_table(spark, data_dir, "region").select("r_regionkey", F.col("r_name").alias("region")),
        "r_regionkey",
    ).select(F.col("n_nationkey").alias("s_nationkey"), F.col("n_name").alias("nation"), "region")
    suppliers = enrich.broadcast_enrich(read_table(spark, data_dir, "supplier").select("s_suppkey", "s_nationkey"), nations, "s_nationkey")
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_suppkey")
    return enrich.broadcast_enrich(
        lines, suppliers.select(F.col("s_suppkey").alias("l_suppkey"), "nation", "region"), "l_suppkey"
    ).select("l_orderkey", "l_linenumber", "l_suppkey", "nation", "region")
