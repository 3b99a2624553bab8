"""Tables of a stream's latest rows, written as changes.

Each micro-batch appends the rows that it changed, so its cost doesn't depend on how many
keys there are. Readers take the newest row of each key. A batch that is written again after
a failure adds the same rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.storage import exists


class LatestRows:
    def __init__(self, path: str, keys: list[str]):
        self.path, self.keys = path.rstrip("/"), keys

    def write(self, changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession, schema: str | StructType) -> DataFrame:
        """The newest row of each key; columns as in ``schema``."""
        empty = spark.createDataFrame([], schema)
        if not exists(spark, self.path):
            return empty
        values = [c for c in empty.columns if c not in self.keys]
        newest = spark.read.parquet(self.path).groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
        return newest.select(*self.keys, "newest.*").select(*empty.columns)
