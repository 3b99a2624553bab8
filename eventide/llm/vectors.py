"""Helpers for tables of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, zeros: bool = True) -> DataFrame:
    """Columns ``id`` and ``vector`` (doubles) of the rows whose vector and components are
    neither null nor infinite nor NaN, nor, without ``zeros``, all zero."""
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return rows.where(finite if zeros else f"{finite} and exists(vector, x -> x <> 0)")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def best_of_each(found: DataFrame, best: int, order: list) -> DataFrame:
    """The ``best`` first rows of each ``query_id`` by ``order``, with their ``rank`` from 1."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= best)
