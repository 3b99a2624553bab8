"""Queries over typed-in line inputs: pairs, numbers and timed lines.

Lines arrive in (arrival_ts, line_id) order. Jobs that reject lines return the
accepted result; with an ``output_dir`` they also write the rejects (and late
lines where relevant) there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timeutil import format_ms
from eventide.operators import lateness, sequences, windows
from eventide.plans.outputs import with_side_outputs
from eventide.sources import delimited, sinks
from eventide.sources.tables import read_table
from eventide.storage import new_run_dir

ARRIVAL_ORDER = ["arrival_ts", "line_id"]


def _pairs(spark: SparkSession, data_dir: str) -> delimited.Parsed:
    lines = read_table(spark, data_dir, "pair_lines")
    return delimited.parse_pairs(lines, keep=["line_id", "arrival_ts"])


def parse_pairs(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean ``key,int`` lines; blank or wrongly shaped lines give ('none', 1)."""
    parsed = _pairs(spark, data_dir)
    return with_side_outputs(
        parsed, output_dir, lambda: parsed.rows.select("line_id", "key", "value"), {"rejects": lambda: parsed.rejects}
    )


def keyed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of the values of every key, no window."""
    rows = _pairs(spark, data_dir).rows
    return rows.groupBy("key").agg(F.sum(F.col("value").cast("long")).alias("total"))


def _numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _pairs(spark, data_dir).rows.withColumn("value", F.col("value").cast("long"))
    return sequences.number_within_key(rows, "key", ARRIVAL_ORDER, "value", "arrival_ts")


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every pair line, its key's total so far in arrival order."""
    rows = _numbered(spark, data_dir)
    return rows.select("line_id", "key", F.col("value").cast("int").alias("value"), F.col("running").cast("long").alias("total"))


def count_window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of every complete block of 5 lines of a key."""
    return sequences.count_window_tumbling(_numbered(spark, data_dir), "key", "value", 5).select("key", "block", "total")


def count_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every 3rd line of a key, the sum of its last 5 values."""
    return sequences.count_window_sliding(_numbered(spark, data_dir), "key", 5, 3).select("key", "pos", "total")


def block_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every complete block of 3 values of a key."""
    return sequences.block_average(_numbered(spark, data_dir), "key", "value", 3).select("key", "block", "avg")


def block_average_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block means of 3 values with integer division truncated toward zero."""
    return sequences.block_average(_numbered(spark, data_dir), "key", "value", 3, truncate=True).select(
        "key", "block", "avg"
    )


def tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed sum per 5-second tumbling window of arrival time."""
    return windows.keyed_window_agg(_pairs(spark, data_dir).rows, ["key"], "arrival_ts", "value", "sum", "5 seconds")


def tumbling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed mean per 5-second tumbling window of arrival time."""
    return windows.keyed_window_agg(_pairs(spark, data_dir).rows, ["key"], "arrival_ts", "value", "avg", "5 seconds")


def sliding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed sum over 5-second windows of arrival time starting every 3 seconds."""
    return windows.keyed_window_agg(
        _pairs(spark, data_dir).rows, ["key"], "arrival_ts", "value", "sum", "5 seconds", "3 seconds"
    )


def session_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed sum per session of arrival time closed by a 3-second gap."""
    return windows.session_sum(_pairs(spark, data_dir).rows, ["key"], "arrival_ts", "value", 3_000_000)


def gapped_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed sum over 3-second windows starting every 5 seconds (lines in the gaps are ignored)."""
    return windows.gapped_window_sum(_pairs(spark, data_dir).rows, ["key"], "arrival_ts", "value", 3_000_000, 5_000_000)


def _numbers(spark: SparkSession, data_dir: str) -> delimited.Parsed:
    lines = read_table(spark, data_dir, "number_lines")
    return delimited.parse_numbers(lines, keep=["line_id", "arrival_ts"])


def parse_numbers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Integer lines under the untrimmed (blank -> 0) and trimmed (blank -> 1) rules."""
    parsed = _numbers(spark, data_dir)
    return with_side_outputs(
        parsed, output_dir, lambda: parsed.rows.select("line_id", "value0", "value1"), {"rejects": lambda: parsed.rejects}
    )


def tumbling_sum_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed sum of integer lines per 5-second tumbling window of arrival time."""
    rows = _numbers(spark, data_dir).rows.where(F.col("value0").isNotNull())
    return windows.keyed_window_agg(rows, [], "arrival_ts", "value0", "sum", "5 seconds")


def tumbling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest integer per 5-second tumbling window of arrival time, under the key 'pk'."""
    rows = _numbers(spark, data_dir).rows.where(F.col("value1").isNotNull()).withColumn("key", F.lit("pk"))
    out = windows.keyed_window_agg(rows, ["key"], "arrival_ts", "value1", "max", "5 seconds")
    return out.withColumnRenamed("max", "max_value").select("key", "window_start", "window_end", "max_value")


def _timed(spark: SparkSession, data_dir: str) -> delimited.Parsed:
    lines = read_table(spark, data_dir, "timed_lines")
    return delimited.parse_timed(lines, keep=["line_id", "arrival_ts"])


def event_time_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed line's event time and the watermark in force at its arrival (2 s delay)."""
    rows = _timed(spark, data_dir).rows
    out = sequences.watermark_before(rows, "time", ARRIVAL_ORDER, "arrival_ts", 2_000)
    return out.select("line_id", "time", "wm")


def _late_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _timed(spark, data_dir).rows
    return lateness.flag_late(rows, "time", ARRIVAL_ORDER, 5_000, 5_000, 2_000)


def late_row_split(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Timed lines flagged late when their 5-second window closed before they arrived."""
    flagged = _late_flags(spark, data_dir).select("line_id", "word", "time", "n", "is_late")
    return sinks.write_split(flagged, "is_late", output_dir or new_run_dir(spark, "jobs"))
    return flagged


def event_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of n per word and 5-second event-time window, every accepted line counted."""
    rows = _timed(spark, data_dir).rows
    return windows.event_time_window_sum(rows, ["word"], "time", "n", 5_000)


def event_time_word_sum_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per word and 5-second event-time window, the sum of n over on-time lines,
    with bounds formatted in UTC; late lines and rejects go to side outputs.
    """
    parsed = _timed(spark, data_dir)
    flagged = lateness.flag_late(parsed.rows, "time", ARRIVAL_ORDER, 5_000, 5_000, 2_000)

    def result() -> DataFrame:
        on_time = flagged.where(~F.col("is_late"))
        sums = windows.event_time_window_sum(on_time, ["word"], "time", "n", 5_000)
        return sums.select(
            "word", "start_ms", "end_ms", format_ms("start_ms").alias("start"), format_ms("end_ms").alias("end"), "total"
        )

    side = {
        "quarantine": lambda: parsed.rejects,
        "late": lambda: flagged.where("is_late").select("line_id", "time", "word", "n"),
    }
    return with_side_outputs(parsed, output_dir, result, side)
