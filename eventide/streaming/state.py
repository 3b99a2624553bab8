"""What a stream's aggregations hold, read from Spark's own state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.storage import exists


def aggregation_state(spark: SparkSession, checkpoint: str, schema: str, operator: int = 0) -> DataFrame:
    """Keys and totals of an aggregation after the stream's last finished micro-batch.

    ``schema`` names the key columns and then the totals, in the order of the aggregation.
    Operators are numbered from the end of the query. A stream that never ran gives no rows.
    """
    empty = spark.createDataFrame([], schema)
    if not exists(spark, f"{checkpoint}/state/{operator}"):
        return empty
    state = spark.read.format("statestore").option("operatorId", operator).load(checkpoint)
    return state.select("key.*", "value.*").toDF(*empty.columns)
