"""Row-level reshaping: row expansion, banding, unions and two-input merges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_fields(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Pick fields, nested fields and constants."""
    return df.select(*cols)


def expand_rows(df: DataFrame, value_col: str = "num", factor: int = 2, copy_col: str = "copy") -> DataFrame:
    """Emit every row twice: copy 0 unchanged, copy 1 with ``value_col`` multiplied by ``factor``."""
    others = [c for c in df.columns if c != value_col]
    pair = F.array(F.col(value_col), F.col(value_col) * F.lit(factor))
    return df.select(*others, F.posexplode(pair).alias(copy_col, value_col)).withColumn(
        copy_col, F.col(copy_col).cast("int")
    )


def band(col: Column | str, bounds: Sequence[int] = (20, 30, 40), null_band: int = 0) -> Column:
    """Band number of a value: 0 below the first bound, 1 below the second, ...;
    ``len(bounds)`` for the rest; ``null_band`` for null.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c.isNull(), F.lit(null_band))
    for i, b in enumerate(bounds):
        expr = expr.when(c < b, F.lit(i))
    return expr.otherwise(F.lit(len(bounds)))


def band_partition(df: DataFrame, col: str, bounds: Sequence[int] = (20, 30, 40), band_col: str = "band") -> DataFrame:
    """Add a band column and lay rows out one band per partition.

    ``repartitionById`` sends band ``i`` to partition ``i`` exactly (a hash
    repartition could put two bands in one partition and leave one empty).
    """
    banded = df.withColumn(band_col, band(col, bounds))
    return banded.repartitionById(len(bounds) + 1, F.col(band_col))


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Merge inputs of one schema by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), others, first)


def merge_mapped(a: DataFrame, b: DataFrame, f: Sequence[Column], g: Sequence[Column]) -> DataFrame:
    """Map two inputs separately to one schema (``f`` for ``a``, ``g`` for ``b``) and merge them."""
    return a.select(*f).unionByName(b.select(*g))
