"""Key-value hash sinks: one field per key holding its latest value as text.

``HashTable`` keeps the hash as a table of changed fields. ``ClientHash`` writes through a client created once per task
by a user-supplied factory returning an object with ``hset(name, field, value)``
and ``close()``; writes are idempotent because they set totals, not increments.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.streaming.changes import LatestRows


def as_fields(df: DataFrame, field_col: str, value_col: str) -> DataFrame:
    """``(field, value)`` strings: the value in decimal with no padding."""
    return df.select(F.col(field_col).cast("string").alias("field"), F.col(value_col).cast("string").alias("value"))


class HashTable:
    def __init__(self, path: str, name: str):
        self.name = name
        self.rows = LatestRows(f"{path.rstrip('/')}/{name}", ["field"])

    def write(self, fields: DataFrame, batch_id: int) -> None:
        self.rows.write(fields, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.rows.read(spark, "field string, value string")


class ClientHash:
    def __init__(self, name: str, client_factory: Callable[[], object]):
        self.name = name
        self.client_factory = client_factory

    def write(self, fields: DataFrame, batch_id: int) -> None:
        name, factory = self.name, self.client_factory

        def _write(rows):
            client = factory()
            try:
                for r in rows:
                    client.hset(name, r["field"], r["value"])
            finally:
                client.close()

        fields.foreachPartition(_write)
