"""Plain text files as one row per line, as a table or a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_files(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per line with the file it came from (``file``, ``line``).

    Lines are not trimmed or normalized; blank and repeated lines are kept.
    """
    reader = spark.readStream if stream else spark.read
    df = reader.text(path)
    return df.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
