"""Row filters with explicit null handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import is_blank


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose column equals ``value`` exactly; nulls are dropped."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Drop rows whose column equals ``value`` exactly; nulls are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def filter_present(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose column is null or blank (whitespace only)."""
    return df.where(~is_blank(column))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the columns is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
