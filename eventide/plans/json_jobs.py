"""Whole jobs over app events delivered as JSON lines.

Each job parses the lines with the fixed event schema and runs the same
operators as the table queries. With an ``output_dir`` it also writes every
rejected line (line_id, file, line) to ``quarantine`` and its result to
``result`` there, parsing the input once. Lines arrive in line_id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import first_seen, launches, ranking
from eventide.operators.filters import filter_not_equals
from eventide.operators.people import people_across_devices
from eventide.plans.outputs import with_side_outputs
from eventide.sources.json_events import Parsed, parse_event_lines
from eventide.sources.json_keys import key_report
from eventide.sources.tables import read_table

LINE_ORDER = ["line_id"]
EVENT_COLUMNS = [
    "device", "deviceType", "os", "event", "net", "channel", "uid", "nu",
    "ip", "province", "city", "time", "version", "product",
]
QUARANTINE = ["line_id", "file", "line"]


def parsed_events(spark: SparkSession, data_dir: str) -> Parsed:
    return parse_event_lines(read_table(spark, data_dir, "event_lines"), keep_line=True)


def _quarantine(parsed: Parsed, also: DataFrame | None = None):
    def frame() -> DataFrame:
        out = parsed.rejects.select(*QUARANTINE)
        return out if also is None else out.unionByName(also.select(*QUARANTINE))

    return {"quarantine": frame}


def json_event_scan(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed event rows of the valid JSON lines; the others go to the quarantine."""
    parsed = parsed_events(spark, data_dir)
    return with_side_outputs(
        parsed, output_dir, lambda: parsed.rows.select("line_id", *EVENT_COLUMNS), _quarantine(parsed)
    )


def _ranked_job(spark: SparkSession, data_dir: str, output_dir: str | None, finish) -> DataFrame:
    """Valid non-startup rows with a product and a time, counted per sliding
    window while the 20 s watermark keeps the window open; rows missing a
    product or a time are quarantined with the unparseable lines.
    """
    parsed = parsed_events(spark, data_dir)
    candidates = filter_not_equals(parsed.rows, "event", launches.STARTUP)
    incomplete = candidates.where(F.col("product").isNull() | F.col("time").isNull())

    def result() -> DataFrame:
        counts = ranking.product_window_counts_on_time(candidates, LINE_ORDER, delay_ms=20_000)
        return finish(counts)

    return with_side_outputs(parsed, output_dir, result, _quarantine(parsed, incomplete))


def json_top_products_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Top 3 products per event, category and sliding 5-minute window, counting a
    line in a window only while the 20 s watermark has not closed it.
    """

    def finish(counts: DataFrame) -> DataFrame:
        return ranking.rank_top_n(counts, ["event", "category", "start_ms"], ranking.TOP_N).select(
            "event", "category", "product", "start_ms", "end_ms", "cnt", "rnk"
        )

    return _ranked_job(spark, data_dir, output_dir, finish)


def json_top_products_list_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The same ranking as one list of up to three (product, cnt) per group."""

    def finish(counts: DataFrame) -> DataFrame:
        lists = ranking.top_n_lists(counts, ["event", "category", "start_ms", "end_ms"], ranking.TOP_N)
        return lists.select("event", "category", "start_ms", "end_ms", "top")

    return _ranked_job(spark, data_dir, output_dir, finish)


def json_launches_by_os_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Startup events by raw os and nu."""
    parsed = parsed_events(spark, data_dir)
    return with_side_outputs(parsed, output_dir, lambda: launches.launches_by_os(parsed.rows), _quarantine(parsed))


def json_launches_by_province_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Startup events by province resolved from each distinct IP, and raw nu."""
    parsed = parsed_events(spark, data_dir)
    locations = read_table(spark, data_dir, "ip_locations")
    return with_side_outputs(
        parsed, output_dir, lambda: launches.launches_by_province(parsed.rows, locations), _quarantine(parsed)
    )


def json_first_seen_device_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every startup line flagged 1 on its device's first startup in line order;
    startup lines without a device are quarantined.
    """
    parsed = parsed_events(spark, data_dir)
    starts = launches.startups(parsed.rows)

    def result() -> DataFrame:
        rows = starts.where(F.col("device").isNotNull()).select("line_id", "device", "time", "nu")
        flagged = first_seen.first_seen_flag(rows, "device", LINE_ORDER)
        return flagged.select("line_id", "device", "time", "nu", "nu1")

    return with_side_outputs(parsed, output_dir, result, _quarantine(parsed, starts.where(F.col("device").isNull())))


def union_event_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """App events from the table and from the JSON lines as one event table, duplicates kept."""
    table = read_table(spark, data_dir, "app_events").select(
        F.lit("table").alias("source"),
        F.col("seq").alias("src_id"),
        "device", "os", "event", "nu", "ip", "time",
        F.col("product.name").alias("product_name"),
        F.col("product.category").alias("product_category"),
    )
    lines = parsed_events(spark, data_dir).rows.select(
        F.lit("lines").alias("source"),
        F.col("line_id").alias("src_id"),
        "device", "os", "event", "nu", "ip", "time",
        F.col("product.name").alias("product_name"),
        F.col("product.category").alias("product_category"),
    )
    return table.unionByName(lines)


def event_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that the event lines really carry, as which JSON type and since when."""
    return key_report(read_table(spark, data_dir, "event_lines"))


def people_across_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """People instead of devices: devices that share an account, over both event feeds."""
    table = read_table(spark, data_dir, "app_events").select("device", "uid")
    return people_across_devices(table.unionByName(parsed_events(spark, data_dir).rows.select("device", "uid")))
