"""Comma-separated line formats, parsed into typed rows plus a rejects output.

Splitting drops trailing empty fields; there is no header and no quoting.
Every parser returns :class:`Parsed` - accepted rows and rejected input rows -
so each input line lands in exactly one of the two.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.numbers import parse_int32, parse_int64
from eventide.functions.text import is_blank, java_split, java_trim, lower_text


class Parsed(NamedTuple):
    """Accepted rows and rejected input rows, both filters over ``flagged``
    (persist it to parse the input once when both are written)."""

    rows: DataFrame
    rejects: DataFrame
    flagged: DataFrame


def _split(df: DataFrame, line_col: str, parsed: dict[str, Column], ok: Column, keep: list[str]) -> Parsed:
    staged = df.select(
        *keep,
        F.col(line_col).alias("_line"),
        *[v.alias(k) for k, v in parsed.items()],
        F.coalesce(ok, F.lit(False)).alias("_ok"),
    )
    rows = staged.where("_ok").select(*keep, *parsed.keys())
    rejects = staged.where(~F.col("_ok")).select(*keep, F.col("_line").alias(line_col))
    return Parsed(rows, rejects, staged)


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def parse_pairs(
    df: DataFrame,
    line_col: str = "line",
    keep: list[str] | None = None,
    default_key: str = "none",
    default_value: int = 1,
) -> Parsed:
    """``key,int`` lines. A blank line or a line that does not have exactly two
    fields gives the default pair; both fields are trimmed; a bad value rejects.
    """
    keep = keep or ["line_id"]
    line = F.col(line_col)
    parts = java_split(line, ",")
    two = F.size(parts) == 2
    blank = is_blank(line)
    raw_value = parse_int32(java_trim(_field(parts, 1)))
    key = F.when(blank | ~two, F.lit(default_key)).otherwise(java_trim(_field(parts, 0)))
    value = F.when(blank | ~two, F.lit(default_value)).otherwise(raw_value)
    ok = line.isNotNull() & value.isNotNull()
    return _split(df, line_col, {"key": key, "value": value}, ok, keep)


def parse_lower_pairs(df: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> Parsed:
    """Lowercased ``key,int`` lines: the key is trimmed, the value is not; extra
    fields are ignored; blank lines, single fields and bad values are rejected.
    """
    keep = keep or ["line_id"]
    line = F.col(line_col)
    parts = java_split(lower_text(line), ",")
    key = java_trim(_field(parts, 0))
    value = parse_int32(_field(parts, 1))
    ok = ~is_blank(line) & (F.size(parts) >= 2) & value.isNotNull()
    return _split(df, line_col, {"key": key, "value": value}, ok, keep)


def parse_numbers(df: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> Parsed:
    """Integer lines under two rules: ``value0`` (blank gives 0, the line is not
    trimmed) and ``value1`` (blank gives 1, the line is trimmed). A line that
    neither rule parses is rejected.
    """
    keep = keep or ["line_id"]
    line = F.col(line_col)
    blank = is_blank(line)
    value0 = F.when(blank, F.lit(0)).otherwise(parse_int32(line))
    value1 = F.when(blank, F.lit(1)).otherwise(parse_int32(java_trim(line)))
    ok = value0.isNotNull() | value1.isNotNull()
    return _split(df, line_col, {"value0": value0, "value1": value1}, ok, keep)


def parse_timed(df: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> Parsed:
    """``time,word,n`` lines: time in epoch ms (64-bit), n a 32-bit integer, no
    trimming, extra fields ignored; short lines and bad numbers are rejected.
    """
    keep = keep or ["line_id"]
    parts = java_split(F.col(line_col), ",")
    t = parse_int64(_field(parts, 0))
    n = parse_int32(_field(parts, 2))
    ok = (F.size(parts) >= 3) & t.isNotNull() & n.isNotNull()
    return _split(df, line_col, {"time": t, "word": _field(parts, 1), "n": n}, ok, keep)


def parse_traffic(df: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> Parsed:
    """``yyyyMMdd,url,num`` lines: date and url as written, num a 64-bit integer
    with optional sign and no spaces; extra fields ignored.
    """
    keep = keep or ["line_id"]
    parts = java_split(F.col(line_col), ",")
    num = parse_int64(_field(parts, 2))
    ok = (F.size(parts) >= 3) & num.isNotNull()
    return _split(df, line_col, {"dateStr": _field(parts, 0), "url": _field(parts, 1), "num": num}, ok, keep)


def parse_users(df: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> Parsed:
    """``name,age`` lines: name as written, age a 32-bit integer; extra fields ignored."""
    keep = keep or ["line_id"]
    parts = java_split(F.col(line_col), ",")
    age = parse_int32(_field(parts, 1))
    ok = (F.size(parts) >= 2) & age.isNotNull()
    return _split(df, line_col, {"name": _field(parts, 0), "age": age}, ok, keep)
