"""Queries over daily traffic log lines ``yyyyMMdd,url,num``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import transforms
from eventide.operators.filters import filter_not_equals
from eventide.plans.outputs import with_side_outputs
from eventide.sources import delimited
from eventide.sources.tables import read_table

EXCLUDED_URL = "mall.example"


def _parsed(spark: SparkSession, data_dir: str) -> delimited.Parsed:
    return delimited.parse_traffic(read_table(spark, data_dir, "traffic_lines"), keep=["line_id"])


def delimited_scan_traffic(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed traffic rows; malformed lines go to the rejects output."""
    parsed = _parsed(spark, data_dir)
    return with_side_outputs(
        parsed, output_dir, lambda: parsed.rows.select("line_id", "dateStr", "url", "num"), {"rejects": lambda: parsed.rejects}
    )


def expand_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed traffic row as is (copy 0) and with num doubled (copy 1)."""
    rows = _parsed(spark, data_dir).rows
    return transforms.expand_rows(rows, "num").select("line_id", "copy", "dateStr", "url", "num")


def traffic_by_url_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Drop the excluded url, emit each row plus a doubled copy, and total num per url.

    The reduction keeps no date, so dateStr is ''.
    """
    parsed = _parsed(spark, data_dir)

    def result() -> DataFrame:
        kept = filter_not_equals(parsed.rows, "url", EXCLUDED_URL)
        expanded = transforms.expand_rows(kept, "num")
        totals = expanded.groupBy("url").agg(F.sum("num").alias("total"))
        return totals.select("url", F.lit("").alias("dateStr"), "total")

    return with_side_outputs(parsed, output_dir, result, {"quarantine": lambda: parsed.rejects})


def traffic_by_day_and_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines and total num per date string and url."""
    rows = _parsed(spark, data_dir).rows
    return rows.groupBy("dateStr", "url").agg(F.count(F.lit(1)).alias("lines"), F.sum("num").alias("total"))
