"""Parquet tables of a data folder, read as tables or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _parts(data_dir: str, name: str) -> str:
    """Glob for a table's first part and its later ones, each a file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder as Spark writes it, and any
    later parts ``<name>-<part>.parquet``; filters and projections push into the scan.
    """
    return spark.read.parquet(_parts(data_dir, name))


# Files that one micro-batch takes at most, so that a backlog is worked off in steps.
MAX_FILES_PER_TRIGGER = 1000


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the same files as :func:`read_table` as a stream, in modification-time order.

    The schema is fixed from the existing files, as streams need one.
    """
    path = _parts(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger or MAX_FILES_PER_TRIGGER)).parquet(path)
