"""A quick native estimate of how many tokens a text has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def estimated_tokens(text: Column) -> Column:
    """Runs of letters or digits, and other signs, each counted once; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(0)).cast("long")
