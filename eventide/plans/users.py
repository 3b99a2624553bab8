"""Queries over the user table and ``name,age`` update lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import transforms
from eventide.operators.joins import sized_lookup
from eventide.plans.outputs import with_side_outputs
from eventide.sources import delimited
from eventide.sources.jdbc import id_ranges, latest_per_key, read_by_id_ranges
from eventide.sources.tables import read_table
from eventide.storage import new_run_dir

AGE_BOUNDS = (20, 30, 40)


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def _user_lines(spark: SparkSession, data_dir: str) -> delimited.Parsed:
    return delimited.parse_users(read_table(spark, data_dir, "user_lines"), keep=["line_id"])


def user_table_read_job(
    spark: SparkSession, data_dir: str, url: str | None = None, table: str = "user", parts: int = 8
) -> DataFrame:
    """Every user row exactly once, nulls kept, read in ranges of ids with equally many rows.

    With the ``url`` of a database the rows come from its ``table``, else from the data folder.
    """
    if url:
        return read_by_id_ranges(spark, url, table, parts=parts).select("id", "name", "age")
    rows = users(spark, data_dir).select("id", "name", "age")
    return reduce(DataFrame.unionByName, [rows.where(condition) for condition in id_ranges(rows, parts=parts)])


def delimited_scan_users(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed ``name,age`` rows; malformed lines go to the rejects output."""
    parsed = _user_lines(spark, data_dir)
    return with_side_outputs(
        parsed, output_dir, lambda: parsed.rows.select("line_id", "name", "age"), {"rejects": lambda: parsed.rejects}
    )


def apply_age_updates(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``(line_id, name, age)`` updates in line_id order to a user table.

    Every row with the name takes the age of the name's last line; a name no
    row has is inserted once, with id ``max(id) + 1 + first line_id`` - unique,
    and the same however often the batch is replayed.
    """
    last = latest_per_key(updates, "name", "line_id", ["age"])
    first = updates.groupBy("name").agg(F.min("line_id").alias("_first"))
    changes = last.join(first, "name")
    lookup = sized_lookup(changes.select("name", F.col("age").alias("_new_age")))
    updated = table.join(lookup, "name", "left").select(
        "id", "name", F.coalesce("_new_age", "age").alias("age")
    )
    max_id = table.agg(F.max("id")).first()[0] or 0
    inserts = changes.join(
        table.select("name").where(F.col("name").isNotNull()).distinct(), "name", "left_anti"
    ).select((F.lit(max_id) + 1 + F.col("_first")).alias("id"), "name", "age")
    return updated.unionByName(inserts)


def user_age_upsert_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The user table after applying the ``name,age`` lines (update by name, else insert)."""
    parsed = _user_lines(spark, data_dir)
    table = users(spark, data_dir)
    return with_side_outputs(
        parsed,
        output_dir,
        lambda: apply_age_updates(table, parsed.rows).select("id", "name", "age"),
        {"quarantine": lambda: parsed.rejects},
    )


def user_age_bands(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Users with an age band (below 20, 30, 40, or older; null age in band 0),
    written as a table with a folder for each band, by default in a new folder
    under the session's shared checkpoint folder.
    """
    banded = users(spark, data_dir).withColumn("band", transforms.band("age", AGE_BOUNDS))
    output_dir = output_dir or new_run_dir(spark, "jobs")
    banded.write.mode("errorifexists").partitionBy("band").parquet(output_dir)
    return spark.read.parquet(output_dir).select("id", "name", "age", F.col("band").cast("int").alias("band"))
