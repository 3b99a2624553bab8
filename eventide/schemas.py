"""Explicit schemas of the records the operators exchange."""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

# Fields of an app event as written by the mobile clients (JSON key names).
APP_EVENT_FIELDS = [
    ("device", T.StringType()),
    ("deviceType", T.StringType()),
    ("os", T.StringType()),
    ("event", T.StringType()),
    ("net", T.StringType()),
    ("channel", T.StringType()),
    ("uid", T.StringType()),
    ("nu", T.IntegerType()),
    ("ip", T.StringType()),
    ("province", T.StringType()),
    ("city", T.StringType()),
    ("time", T.LongType()),
    ("version", T.StringType()),
    ("product", PRODUCT),
]

APP_EVENT = T.StructType([T.StructField(n, t) for n, t in APP_EVENT_FIELDS])

# The same fields as read from JSON text: integers arrive either as numbers or
# as digit strings, so they are read as text and validated afterwards.
APP_EVENT_JSON = T.StructType(
    [
        T.StructField(n, T.StringType() if n in ("nu", "time") else t)
        for n, t in APP_EVENT_FIELDS
    ]
)

# One row per collector delivery of an app event.
APP_EVENT_TABLE = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("device", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("net", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("uid", T.StringType()),
        T.StructField("nu", T.IntegerType()),
        T.StructField("ip", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("product", PRODUCT),
        T.StructField("arrival_ts", T.TimestampType(), False),
    ]
)

LINES_TABLE = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TIMED_LINES_TABLE = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("arrival_ts", T.TimestampType(), False),
        T.StructField("line", T.StringType()),
    ]
)

TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

TRAFFIC = T.StructType(
    [
        T.StructField("dateStr", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("num", T.LongType()),
    ]
)

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

WINDOWED_PRODUCT_COUNT = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("cnt", T.LongType()),
    ]
)
