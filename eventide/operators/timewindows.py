"""Window assignment on epoch-millisecond times.

Windows are half-open ``[start, start + size)`` with ``start`` a multiple of
``slide`` since the epoch. A tumbling window has ``slide == size``; a sliding
window has ``slide < size`` and a row belongs to several windows; a gapped
window has ``slide > size`` and rows in the gaps belong to none.

These helpers work on plain columns, so they run identically on tables and in
streaming micro-batches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(c: Column | str, step_ms: int) -> Column:
    """Largest multiple of ``step_ms`` not above the value (exact integer math)."""
    c = _col(c)
    return c - F.pmod(c, F.lit(step_ms))


def windows_per_row(size_ms: int, slide_ms: int) -> int:
    return max(1, math.ceil(size_ms / slide_ms))


def window_starts(t: Column | str, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every window holding time ``t`` (newest first)."""
    t = _col(t)
    base = floor_to(t, slide_ms)
    n = windows_per_row(size_ms, slide_ms)
    starts = F.array(*[base - F.lit(k * slide_ms) for k in range(n)])
    return F.filter(starts, lambda s: s + F.lit(size_ms) > t)


def explode_windows(
    df: DataFrame, time_col: str, size_ms: int, slide_ms: int, start_col: str = "start_ms"
) -> DataFrame:
    """One row per (input row, window holding it), adding ``start_col``."""
    return df.withColumn(start_col, F.explode(window_starts(time_col, size_ms, slide_ms)))
