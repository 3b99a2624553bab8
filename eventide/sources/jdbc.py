"""Relational database tables over JDBC: partitioned reads and merge upserts.

Reads split the table into id ranges so each executor reads a disjoint slice
and every row is read exactly once. Upserts write the batch to a staging
table in parallel and apply it with one ``MERGE`` statement, so the change is
atomic per batch and replaying a batch changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def id_ranges(ids: DataFrame, id_col: str = "id", parts: int = 8) -> list[str]:
    """Conditions that split a table into up to ``parts`` ranges of ids with about equally
    many rows, however the ids are spread. Each row meets one of them; null ids the first.
    """
    shares = [i / parts for i in range(1, parts)]
    found = ids.agg(F.percentile_approx(id_col, shares, 10_000)).first()[0] or []
    cuts = sorted(set(found))
    if not cuts:
        return ["1 = 1"]
    between = [f"{id_col} > {low} AND {id_col} <= {high}" for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
    return [f"{id_col} <= {cuts[0]} OR {id_col} IS NULL", *between, f"{id_col} > {cuts[-1]}"]


def read_by_id_ranges(
    spark: SparkSession, url: str, table: str, id_col: str = "id", parts: int = 8, properties: dict | None = None
) -> DataFrame:
    """Read a whole database table once, with one query for each of its :func:`id_ranges`."""
    props = dict(properties or {})
    ids = spark.read.jdbc(url, f"(SELECT {id_col} FROM {table}) ids", properties=props)
    return spark.read.jdbc(url, table, predicates=id_ranges(ids, id_col, parts), properties=props)


def latest_per_key(updates: DataFrame, key: str, order_col: str, value_cols: list[str]) -> DataFrame:
    """Last write per key: the values of the row with the greatest ``order_col``."""
    latest = updates.groupBy(key).agg(F.max_by(F.struct(*value_cols), F.col(order_col)).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def merge_statement(target: str, staging: str, key: str, set_cols: list[str], insert_cols: list[str]) -> str:
    """A standard SQL ``MERGE`` applying a staging table to a target table."""
    sets = ", ".join(f"{c} = s.{c}" for c in set_cols)
    cols = ", ".join(insert_cols)
    vals = ", ".join(f"s.{c}" for c in insert_cols)
    return (
        f"MERGE INTO {target} t USING {staging} s ON t.{key} = s.{key} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    url: str,
    target: str,
    key: str,
    set_cols: list[str],
    insert_cols: list[str],
    properties: dict | None = None,
    staging: str | None = None,
) -> None:
    """Stage ``batch`` (one row per key) in parallel, then merge it in one statement.

    The staging table is new for every call and dropped after the merge.
    Errors fail the batch; nothing is swallowed.
    """
    props = dict(properties or {})
    staging = staging or f"{target}_staging_{uuid.uuid4().hex[:12]}"
    batch.write.mode("errorifexists").jdbc(url, staging, properties=props)
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(target, staging, key, set_cols, insert_cols))
        conn.commit()
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
