"""Join helpers: size-checked broadcast and null-safe equi-joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.storage import new_run_dir

# Derived lookup tables up to this estimated size are broadcast; larger ones
# are joined by shuffle. The estimate is rows x the schema's default row width.
BROADCAST_BYTES = 64 * 1024 * 1024


def materialize(df: DataFrame) -> DataFrame:
    """Write a derived table once to a new folder under the shared checkpoint
    folder and read it back: later steps reuse it without recomputing it, and
    its lineage is cut (a lost executor re-reads the files).
    """
    path = new_run_dir(df.sparkSession, "tables")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rows times Spark's default width of the schema (strings count 20 bytes)."""
    return rows * max(1, int(df._jdf.schema().defaultSize()))


def sized_lookup(small: DataFrame, byte_limit: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize a lookup table and mark it for broadcast only if its measured
    size is within ``byte_limit``; otherwise it is joined by shuffle.
    """
    small = materialize(small)
    if estimated_bytes(small, small.count()) <= byte_limit:
        return F.broadcast(small)
    return small


def join_lookup(big: DataFrame, small: DataFrame, on: list[str] | str, how: str = "left") -> DataFrame:
    """Join a fact table with a derived lookup table, broadcasting it when it is small."""
    return big.join(sized_lookup(small), on, how)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; key columns appear once."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
