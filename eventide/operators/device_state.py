"""Latest known state per key, independent of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: str, order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order_cols``.

    ``max_by`` is combined map-side, so a key with very many rows is reduced
    before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    payload = F.struct(*[F.col(c) for c in [*order_cols, *value_cols]])
    latest = df.groupBy(key).agg(F.max_by(payload, order).alias("_l"))
    return latest.select(key, *[F.col(f"_l.{c}").alias(c) for c in [*order_cols, *value_cols]])


def latest_device_state(events: DataFrame) -> DataFrame:
    """Attributes of each device's latest event by event time (ties: greater seq)."""
    rows = events.where(F.col("device").isNotNull() & F.col("time").isNotNull())
    out = latest_by(rows, "device", ["time", "seq"], ["event", "os", "version", "ip"])
    return out.select("device", "seq", "time", "event", "os", "version", "ip")
