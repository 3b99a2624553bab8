"""Strict integer parsing: optional sign, ASCII digits, range checked.

A value that does not parse gives null, never an error, so callers can route
the row to a rejects output instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int32(c: Column | str) -> Column:
    """Parse text as a 32-bit integer, or null when it is not one."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("int"))


def parse_int64(c: Column | str) -> Column:
    """Parse text as a 64-bit integer, or null when it is not one."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("bigint"))
