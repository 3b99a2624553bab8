"""How many texts a Python worker holds at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_ROWS = 1000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_SPARK_DEFAULT = "10000"


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of BATCH_ROWS, unless the session has its own
    setting. Spark's default suits rows of numbers; so many texts fill hundreds of megabytes
    on either side."""
    if spark.conf.get(_SETTING, _SPARK_DEFAULT) == _SPARK_DEFAULT:
        spark.conf.set(_SETTING, str(BATCH_ROWS))
