"""Message topics: subscribe, decode, publish.

Topic records have the Kafka record shape (topic, partition, offset, key,
value, timestamp). With the Kafka connector on the classpath, ``read_topics``
and ``write_topic`` talk to brokers; ``decode_records`` and
``encode_records`` are the transport-independent halves and also work on
records stored in tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.storage import exists
from eventide.streaming.runner import start


def topic_names(topics: str | list[str]) -> list[str]:
    """Names from a comma-separated list, each trimmed; empty names are dropped."""
    if isinstance(topics, str):
        topics = topics.split(",")
    return [t.strip() for t in topics if t.strip()]


def read_topics(
    spark: SparkSession,
    servers: str,
    topics: str | list[str],
    starting_offsets: str = "latest",
    group: str | None = None,
    stream: bool = True,
) -> DataFrame:
    """Subscribe to topics. Offsets are tracked in the query checkpoint, which
    overrides ``starting_offsets`` once it exists.
    """
    reader = spark.readStream if stream else spark.read
    r = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topic_names(topics)))
        .option("startingOffsets", starting_offsets)
    )
    if group:
        r = r.option("kafka.group.id", group)
    return decode_records(r.load(), topics)


def start_topic_reader(
    spark: SparkSession,
    records: DataFrame,
    held: DataFrame,
    topics: str | list[str],
    run_dir: str,
    starting: str = "latest",
    interval: str | None = None,
):
    """Append new records of the topics to ``<run_dir>/records``.

    ``records`` is a stream of records and ``held`` what its source holds now. The first
    start notes where to begin: after what is there (``latest``) or with the first record
    (``earliest``). From then on, the checkpoint says which records have been read.
    """
    start_path = f"{run_dir}/start"
    if not exists(spark, f"{start_path}/_SUCCESS"):
        ends = held.groupBy("topic", "partition").agg(F.max("offset").alias("read_upto"))
        ends.where(F.lit(starting == "latest")).write.mode("append").parquet(start_path)
    before = F.broadcast(spark.read.parquet(start_path))  # one row for each partition of a topic
    new = decode_records(records, topics).join(before, ["topic", "partition"], "left")
    new = new.where("read_upto IS NULL OR offset > read_upto").select("topic", "partition", "offset", "timestamp", "value")
    return start(new.writeStream.format("parquet").option("path", f"{run_dir}/records"), f"{run_dir}/checkpoint", interval)


def decode_records(records: DataFrame, topics: str | list[str] | None = None) -> DataFrame:
    """Keep records of the given topics and decode ``value`` as UTF-8 text."""
    if topics is not None:
        records = records.where(F.col("topic").isin(topic_names(topics)))
    return records.select(
        "topic",
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        "timestamp",
        F.col("value").cast("string").alias("value"),
    )


def encode_records(values: DataFrame, topic: str, value_col: str = "value") -> DataFrame:
    """Keyless records of one topic: (topic, key = null, value = UTF-8 bytes)."""
    return values.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col(value_col).cast("binary").alias("value"),
    )


def write_topic(records: DataFrame, servers: str, checkpoint: str | None = None):
    """Publish encoded records; streams need a checkpoint, tables are written once."""
    if records.isStreaming:
        return (
            records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    return None
