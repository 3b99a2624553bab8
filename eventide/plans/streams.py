"""Streaming jobs. Each query function runs its stream over what is in
``data_dir`` now (``availableNow``), then returns the sink's content; the
``start_*`` functions start the same streams for continuous use.

Checkpoints, state and outputs go under ``run_dir``; by default a new folder
under the session's shared checkpoint folder, so each call starts fresh.
Calling a ``start_*`` function again with the same ``run_dir`` resumes from
its checkpoint and reads only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timeutil import format_ms
from eventide.operators import launches, ranking, tokenize, windows
from eventide.operators.enrich import usable_locations
from eventide.operators.joins import sized_lookup
from eventide.sources import delimited, topics
from eventide.sources.json_events import parse_event_lines
from eventide.sources.tables import read_table, stream_table
from eventide.storage import new_run_dir
from eventide.streaming import counts as stream_counts
from eventide.streaming.changes import LatestRows
from eventide.streaming.kv import ClientHash, HashTable, as_fields
from eventide.streaming.ordered import FirstSeenState, RunningTotals, count_windows
from eventide.streaming.sinks import fan_out
from eventide.streaming.runner import run_available, run_with_restarts, start
from eventide.streaming.snapshot import read_batches, write_batch_partition
from eventide.streaming.state import aggregation_state
from eventide.streaming.windows import WindowParts

ARRIVAL_ORDER = ["arrival_ts", "seq"]
WORD_TOPICS = "wc-input,wc-input-b"
# Size, slide and watermark delay of the word-sum windows.
WORD_WINDOWS_MS = (5_000, 5_000, 2_000)


def _run_dir(spark: SparkSession, name: str, run_dir: str | None) -> str:
    return run_dir.rstrip("/") if run_dir else new_run_dir(spark, name)


# Launch counts -----------------------------------------------------------


def start_launches_by_os(spark, data_dir, run_dir, interval=None, max_files=None):
    events = stream_table(spark, data_dir, "app_events", max_files)
    rows = launches.startups(events).select("os", "nu")
    return stream_counts.running_counts(rows, ["os", "nu"], f"{run_dir}/checkpoint", interval)


def launches_by_os_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Startup counts by os and nu, maintained by a stream with a checkpoint."""
    run_dir = _run_dir(spark, "launches_by_os", run_dir)
    start_launches_by_os(spark, data_dir, run_dir).awaitTermination()
    return stream_counts.current_counts(spark, f"{run_dir}/checkpoint", "os string, nu int")


def start_launches_by_province(spark, data_dir, run_dir, interval=None, max_files=None):
    events = stream_table(spark, data_dir, "app_events", max_files)
    geo = sized_lookup(usable_locations(read_table(spark, data_dir, "ip_locations")).select("ip", "geo_province"))
    rows = (
        launches.startups(events)
        .select("ip", "province", "nu")
        .join(geo, "ip", "left")
        .select(F.coalesce("geo_province", "province").alias("province"), "nu")
    )
    return stream_counts.running_counts(
        rows, ["province", "nu"], f"{run_dir}/checkpoint", interval
    )


def launches_by_province_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Startup counts by resolved province and nu; the location table is static."""
    run_dir = _run_dir(spark, "launches_by_province", run_dir)
    start_launches_by_province(spark, data_dir, run_dir).awaitTermination()
    return stream_counts.current_counts(spark, f"{run_dir}/checkpoint", "province string, nu int")


# Word and token counts ----------------------------------------------------


def start_word_count(spark, data_dir, run_dir, interval=None, max_files=None):
    lines = stream_table(spark, data_dir, "text_lines", max_files)
    words = tokenize.normalized_words(lines, "line").select("word")
    return stream_counts.running_counts(words, ["word"], f"{run_dir}/checkpoint", interval)


def stream_word_count_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running count per normalized word as word lines arrive."""
    run_dir = _run_dir(spark, "word_count", run_dir)
    start_word_count(spark, data_dir, run_dir).awaitTermination()
    return stream_counts.current_counts(spark, f"{run_dir}/checkpoint", "word string")


def topic_tokens(records: DataFrame, topic_list: str = WORD_TOPICS) -> DataFrame:
    """Raw comma tokens of the records of the given topics (null values excluded)."""
    values = topics.decode_records(records, topic_list)
    return tokenize.raw_tokens(values, F.col("value")).select("token")


def start_token_count(spark, data_dir, run_dir, interval="3 seconds", max_files=None, sink=None):
    records = stream_table(spark, data_dir, "topic_records", max_files)
    return stream_counts.running_counts(
        topic_tokens(records), ["token"], f"{run_dir}/checkpoint", interval, sink
    )


def topic_token_count_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Count per raw token over both word topics, from the earliest record."""
    run_dir = _run_dir(spark, "token_count", run_dir)
    start_token_count(spark, data_dir, run_dir, interval=None).awaitTermination()
    return stream_counts.current_counts(spark, f"{run_dir}/checkpoint", "token string")


def kv_sink(hash_store, print_totals: bool = True):
    """A foreachBatch sink writing token totals into a hash, and printing them."""

    def to_hash(batch: DataFrame, batch_id: int) -> None:
        hash_store.write(as_fields(batch, "token", "cnt"), batch_id)

    def to_console(batch: DataFrame, batch_id: int) -> None:
        stream_counts.print_rows(as_fields(batch, "token", "cnt"))

    return fan_out(to_hash, to_console) if print_totals else to_hash


def topic_token_count_to_kv_job(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, client_factory=None
) -> DataFrame:
    """Token totals written continuously to the hash 'wc' (field = token, value =
    total as text). Without a client factory the hash is kept as a table under
    ``run_dir``; the returned rows are the hash's final content.
    """
    run_dir = _run_dir(spark, "token_count_kv", run_dir)
    table = HashTable(f"{run_dir}/hash", "wc")
    store = ClientHash("wc", client_factory) if client_factory else table
    run_with_restarts(
        lambda: start_token_count(spark, data_dir, run_dir, interval=None, sink=kv_sink(store)).awaitTermination()
    )
    if store is table:
        return table.read(spark)
    return as_fields(stream_counts.current_counts(spark, f"{run_dir}/checkpoint", "token string"), "token", "cnt")


# Restartable keyed totals ---------------------------------------------------


def start_pair_sum(spark, data_dir, run_dir, interval="5 seconds", max_files=None):
    """Lowercased ``key,int`` lines summed per key in Spark's state store. A second query
    over the same input puts rejected lines into the quarantine. Returns both."""
    parsed = delimited.parse_lower_pairs(stream_table(spark, data_dir, "pair_lines", max_files), keep=["line_id"])
    sums = parsed.rows.groupBy("key").agg(F.sum(F.col("value").cast("long")).alias("total"))
    rejects = parsed.rejects.writeStream.format("parquet").option("path", f"{run_dir}/quarantine")
    return (
        start(sums.writeStream.outputMode("update").format("noop"), f"{run_dir}/checkpoint", interval),
        start(rejects, f"{run_dir}/rejects_checkpoint", interval),
    )


def restartable_pair_sum_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Totals per trimmed lowercased key, resumable: rerunning with the same
    ``run_dir`` reads only new files and keeps adding to the same totals.
    """
    run_dir = _run_dir(spark, "pair_sum", run_dir)

    def run():
        for query in start_pair_sum(spark, data_dir, run_dir, interval=None):
            query.awaitTermination()

    run_with_restarts(run)
    return aggregation_state(spark, f"{run_dir}/checkpoint", "key string, total long")


# Ordered stateful streams ---------------------------------------------------


def start_first_seen(spark, data_dir, run_dir, interval=None, max_files=None):
    events = stream_table(spark, data_dir, "app_events", max_files)
    rows = launches.startups(events).where(F.col("device").isNotNull()).select("seq", "device", "arrival_ts", "nu")
    state = FirstSeenState(f"{run_dir}/seen", f"{run_dir}/output", ARRIVAL_ORDER)
    return start(rows.writeStream.foreachBatch(state.process), f"{run_dir}/checkpoint", interval)


def first_seen_flag_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Startup events flagged as they stream in; per-device state survives restarts."""
    run_dir = _run_dir(spark, "first_seen", run_dir)
    start_first_seen(spark, data_dir, run_dir).awaitTermination()
    schema = "seq bigint, device string, arrival_ts timestamp, nu int, nu1 int"
    return read_batches(spark, f"{run_dir}/output", schema).select("seq", "device", "arrival_ts", "nu", "nu1")


TOP_KEYS = "event string, category string, product string"
TOP_LIST = "top array<struct<product: string, cnt: long>>"


def _top_lists(totals: DataFrame) -> DataFrame:
    """The highest totals of each event, category and window as one list."""
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("total")).alias("order"), "product", F.col("total").alias("cnt"))))
    lists = totals.groupBy("end", "event", "category").agg(F.slice(ordered, 1, ranking.TOP_N).alias("top"))
    return lists.withColumn("top", F.transform("top", lambda e: F.struct(e["product"].alias("product"), e["cnt"].alias("cnt"))))


def update_top_products(spark, data_dir, run_dir, max_files=None) -> WindowParts:
    """Take in all new events and emit the top list of each window that they closed, once.
    Returns the windows' totals."""
    windows_ms = (ranking.FIVE_MINUTES_MS, ranking.ONE_MINUTE_MS, 20_000)
    parts = WindowParts(f"{run_dir}/windows", TOP_KEYS, ARRIVAL_ORDER, *windows_ms)

    def count(batch: DataFrame, batch_id: int) -> None:
        on_time = parts.flag(ranking.product_events(batch), batch_id).where("NOT is_late")
        parts.add(on_time.groupBy("event", "category", "product", "start_ms").agg(F.count("*").alias("part")), batch_id)
        write_batch_partition(_top_lists(parts.closed_by(spark, batch_id)), f"{run_dir}/closed", batch_id)

    events = stream_table(spark, data_dir, "app_events", max_files)
    run_available(events.writeStream.foreachBatch(count), f"{run_dir}/checkpoint")
    return parts


def top_products_list_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Top 3 products per window of a stream, as one ordered list, under the 20 s watermark
    rule. Windows still open when the input ends are ranked as they stand; with the same
    ``run_dir``, the next run goes on with them.
    """
    run_dir = _run_dir(spark, "top_products", run_dir)
    parts = update_top_products(spark, data_dir, run_dir)
    closed = read_batches(spark, f"{run_dir}/closed", f"end timestamp, event string, category string, {TOP_LIST}")
    end_ms = F.unix_millis("end")
    return closed.unionByName(_top_lists(parts.still_open(spark))).select(
        "event", "category", (end_ms - ranking.FIVE_MINUTES_MS).alias("start_ms"), end_ms.alias("end_ms"), "top"
    )


def top_products_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The streamed top 3 with one row per rank."""
    lists = top_products_list_stream(spark, data_dir, run_dir)
    return lists.select("event", "category", "start_ms", "end_ms", F.posexplode("top").alias("place", "e")).select(
        "event", "category", F.col("e.product").alias("product"), "start_ms", "end_ms",
        F.col("e.cnt").alias("cnt"), (F.col("place") + 1).alias("rnk"),
    )


# Ingestion and publishing -----------------------------------------------------


def start_event_ingest(spark, data_dir, run_dir, interval=None, max_files=None):
    """Parse new JSON event files into the event table and the quarantine."""
    lines = stream_table(spark, data_dir, "event_lines", max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_event_lines(batch)
        flagged = parsed.flagged.persist()
        try:
            rows = parsed.rows.select("line_id", "file", "device", "event", "os", "nu", "time")
            write_batch_partition(rows, f"{run_dir}/events", batch_id)
            write_batch_partition(parsed.rejects, f"{run_dir}/quarantine", batch_id)
        finally:
            flagged.unpersist()

    return start(lines.writeStream.foreachBatch(sink), f"{run_dir}/checkpoint", interval)


def event_lines_ingest_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The typed event table built incrementally from JSON event files."""
    run_dir = _run_dir(spark, "event_ingest", run_dir)
    start_event_ingest(spark, data_dir, run_dir).awaitTermination()
    schema = "line_id bigint, file string, device string, event string, os string, nu int, time bigint"
    return read_batches(spark, f"{run_dir}/events", schema)


def start_publish(spark, data_dir, run_dir, topic="test01", servers=None, interval=None, max_files=None, echo=True):
    """Publish each traffic line as a keyless record; without brokers the topic
    is kept as a table under ``run_dir``.
    """
    lines = stream_table(spark, data_dir, "traffic_lines", max_files).where(F.col("line").isNotNull())
    records = topics.encode_records(lines, topic, "line")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if servers:
                topics.write_topic(batch, servers)
            else:
                write_batch_partition(batch, f"{run_dir}/topic", batch_id)
            if echo:
                stream_counts.print_rows(batch.select(F.col("value").cast("string")))
        finally:
            batch.unpersist()

    return start(records.writeStream.foreachBatch(sink), f"{run_dir}/checkpoint", interval)


def topic_publish_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The records published for every traffic line: topic and value as text."""
    run_dir = _run_dir(spark, "publish", run_dir)
    start_publish(spark, data_dir, run_dir).awaitTermination()
    published = read_batches(spark, f"{run_dir}/topic", "topic string, key binary, value binary")
    return published.select("topic", F.col("value").cast("string").alias("value"))


# Arrival-time windows ---------------------------------------------------------


def start_pair_window_totals(
    spark, data_dir, run_dir, size="5 seconds", slide=None, agg="sum", delay="10 seconds", interval=None, max_files=None
):
    """Keyed window aggregates of pair lines over arrival time, kept up to date.

    The watermark on arrival time lets Spark drop the state of windows that
    can no longer change; changed totals are appended per (key, window_start).
    Returns the query and the schema of the totals.
    """
    lines = stream_table(spark, data_dir, "pair_lines", max_files)
    rows = delimited.parse_pairs(lines, keep=["line_id", "arrival_ts"]).rows.withWatermark("arrival_ts", delay)
    totals = windows.keyed_window_agg(rows, ["key"], "arrival_ts", "value", agg, size, slide)
    latest = LatestRows(f"{run_dir}/totals", ["key", "window_start"])
    return start(totals.writeStream.outputMode("update").foreachBatch(latest.write), f"{run_dir}/checkpoint", interval), totals.schema


def pair_window_totals_stream(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, size="5 seconds", slide=None, agg="sum"
) -> DataFrame:
    """The final per-key window aggregates of a pair-line stream."""
    run_dir = _run_dir(spark, "pair_windows", run_dir)
    query, schema = start_pair_window_totals(spark, data_dir, run_dir, size, slide, agg)
    query.awaitTermination()
    return LatestRows(f"{run_dir}/totals", ["key", "window_start"]).read(spark, schema)


# Event-time word sums ----------------------------------------------------------


def update_word_sums(spark, data_dir, run_dir, max_files=None) -> WindowParts:
    """Take in new ``time,word,n`` lines: per word and 5-second event-time window, the sum of
    n over on-time lines (2 s watermark, per-row rule), emitted once when the window has
    closed. Late lines and rejected lines go to side outputs. Returns the windows' totals."""
    parts = WindowParts(f"{run_dir}/windows", "word string", ["arrival_ts", "line_id"], *WORD_WINDOWS_MS)

    def add_up(batch: DataFrame, batch_id: int) -> None:
        parsed = delimited.parse_timed(batch, keep=["line_id", "arrival_ts"])
        write_batch_partition(parsed.rejects, f"{run_dir}/quarantine", batch_id)
        rows = parts.flag(parsed.rows, batch_id)
        write_batch_partition(rows.where("is_late").select("line_id", "time", "word", "n"), f"{run_dir}/late", batch_id)
        parts.add(rows.where("NOT is_late").groupBy("word", "start_ms").agg(F.sum(F.col("n").cast("long")).alias("part")), batch_id)

    lines = stream_table(spark, data_dir, "timed_lines", max_files)
    run_available(lines.writeStream.foreachBatch(add_up), f"{run_dir}/checkpoint")
    return parts


def event_time_word_sum_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The windows of the word-sum stream, each once; those still open as they stand."""
    run_dir = _run_dir(spark, "word_sums", run_dir)
    parts = update_word_sums(spark, data_dir, run_dir)
    sums = parts.closed(spark).unionByName(parts.still_open(spark))
    end_ms = F.unix_millis("end")
    start_ms = end_ms - WORD_WINDOWS_MS[0]
    return sums.select(
        "word", start_ms.alias("start_ms"), end_ms.alias("end_ms"),
        format_ms(start_ms).alias("start"), format_ms(end_ms).alias("end"), "total",
    )


# Running totals ---------------------------------------------------------------------


PAIRS = "line_id long, arrival_ts timestamp, key string, value long"


def start_running_totals(spark, data_dir, run_dir, interval=None, max_files=None):
    """Pair lines: after every line, its key's total so far. Returns the query and its rows' reader."""
    lines = stream_table(spark, data_dir, "pair_lines", max_files)
    totals = RunningTotals(f"{run_dir}/totals", "key", ["arrival_ts", "line_id"], "value", "arrival_ts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        totals.process(delimited.parse_pairs(batch, keep=["line_id", "arrival_ts"]).rows.select("line_id", "arrival_ts", "key", "value"), batch_id)

    return start(lines.writeStream.foreachBatch(sink), f"{run_dir}/checkpoint", interval), totals


def _running_totals(spark, data_dir, name, run_dir) -> DataFrame:
    query, totals = start_running_totals(spark, data_dir, _run_dir(spark, name, run_dir))
    query.awaitTermination()
    return totals.output(spark, PAIRS)


def running_total_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running totals per key of a pair-line stream, one row per accepted line."""
    out = _running_totals(spark, data_dir, "running_totals", run_dir)
    return out.select("line_id", "key", F.col("value").cast("int").alias("value"), "total")


def count_window_sliding_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """At every 3rd line of a key, the sum of its last 5 values, as a stream."""
    return count_windows(_running_totals(spark, data_dir, "count_sliding", run_dir), "key", 5, 3, complete=False)


def block_average_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Mean of every complete block of 3 values of a key, as a stream."""
    out = count_windows(_running_totals(spark, data_dir, "block_average", run_dir), "key", 3, 3, complete=True)
    return out.select(
        "key", ((F.col("pos") - 1) / 3).cast("long").alias("block"), (F.col("total") / F.lit(3.0)).alias("avg")
    )
