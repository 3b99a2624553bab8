"""Queries over word lines (text files) and topic records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timeutil import epoch_ms, utc_date
from eventide.operators import tokenize, transforms
from eventide.operators.filters import filter_present
from eventide.sources import topics
from eventide.sources.tables import read_table, stream_table
from eventide.storage import new_run_dir

WORD_TOPICS = " wc-input , wc-input-b"


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def topic_values(spark: SparkSession, data_dir: str, topic_list: str = WORD_TOPICS) -> DataFrame:
    """Records of the word topics with their value decoded as UTF-8."""
    return topics.decode_records(read_table(spark, data_dir, "topic_records"), topic_list)


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the word files, unchanged."""
    return text_lines(spark, data_dir).select("line_id", "file", "line")


def filter_present_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are neither null nor blank, unchanged."""
    return filter_present(text_lines(spark, data_dir), "line").select("line_id", "file", "line")


def tokenize_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercased, trimmed, non-blank words of every line with their token position."""
    words = tokenize.normalized_words(text_lines(spark, data_dir), "line", keep=["line_id"])
    return words.select("line_id", F.col("pos").cast("int").alias("pos"), "word")


def batch_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every normalized word over all lines."""
    words = tokenize.normalized_words(text_lines(spark, data_dir), "line")
    return tokenize.word_count(words)


def topic_read(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, topic_list: str = " wc-input , wc-input-b", starting: str = "earliest"
) -> DataFrame:
    """Records of the listed topics with decoded values, read as a stream. With the same
    ``run_dir``, the next run adds only new records."""
    run_dir = run_dir or new_run_dir(spark, "topic_read")
    records, held = stream_table(spark, data_dir, "topic_records"), read_table(spark, data_dir, "topic_records")
    topics.start_topic_reader(spark, records, held, topic_list, run_dir, starting).awaitTermination()
    schema = "topic string, partition int, offset long, timestamp timestamp, value string"
    return spark.read.schema(schema).parquet(f"{run_dir}/records")


def tokenize_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw comma tokens of every topic value; blank values give the token 'none'."""
    recs = read_table(spark, data_dir, "topic_records").select(
        "topic", "partition", "offset", F.col("value").cast("string").alias("value")
    )
    toks = tokenize.raw_tokens(recs, F.col("value"), keep=["topic", "partition", "offset"])
    return toks.select("topic", "partition", "offset", F.col("pos").cast("int").alias("pos"), "token")


def merge_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """File lines split on spaces merged with topic values split on commas, one row per token."""
    lines = text_lines(spark, data_dir)
    recs = read_table(spark, data_dir, "topic_records").select(
        "topic", "partition", "offset", F.col("value").cast("string").alias("value")
    )
    side1 = tokenize.split_tokens(lines, F.col("line"), keep=["line_id"], sep=" ").select(
        F.lit(1).alias("source"),
        F.col("line_id").alias("id"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.col("pos").cast("int").alias("pos"),
        "token",
    )
    side2 = tokenize.split_tokens(recs, F.col("value"), keep=["topic", "partition", "offset"], sep=",").select(
        F.lit(2).alias("source"),
        F.col("offset").alias("id"),
        "topic",
        "partition",
        F.col("pos").cast("int").alias("pos"),
        "token",
    )
    return transforms.union_all(side1, side2)


def merge_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """File lines suffixed 'map1' merged with topic values suffixed 'map2'."""
    lines = text_lines(spark, data_dir)
    recs = read_table(spark, data_dir, "topic_records")
    return transforms.merge_mapped(
        lines,
        recs,
        [
            F.lit(1).alias("source"),
            F.col("line_id").alias("id"),
            F.lit(None).cast("string").alias("topic"),
            F.lit(None).cast("int").alias("partition"),
            F.concat(F.col("line"), F.lit("map1")).alias("text"),
        ],
        [
            F.lit(2).alias("source"),
            F.col("offset").alias("id"),
            "topic",
            "partition",
            F.concat(F.col("value").cast("string"), F.lit("map2")).alias("text"),
        ],
    )


def utf8(value: Column) -> Column:
    return value.cast("string")


def trending_words_job(
    spark: SparkSession, data_dir: str, topic_list: str = WORD_TOPICS, decode: Callable[[Column], Column] = utf8
) -> DataFrame:
    """The ten words of each UTC day whose use in the listed topics rose most against the day before.

    ``decode`` turns a record's binary value into a line of comma-separated words.
    """
    records = read_table(spark, data_dir, "topic_records").where(F.col("topic").isin(topics.topic_names(topic_list)))
    lines = records.select(utc_date(epoch_ms("timestamp")).alias("day"), decode(F.col("value")).alias("line"))
    return tokenize.trending_words(tokenize.normalized_words(lines, "line", keep=["day"]))
