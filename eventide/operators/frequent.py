"""Frequent values of groups of any size, from small summaries that merge.

A summary holds at most ``capacity`` values with a count each. When it grows beyond that,
the largest count that has no place is taken off all counts, and values that come to
nothing are dropped. However the rows are split among tasks and in whatever order the
summaries merge, a count is never too high, and too low by at most the group's rows
divided by ``capacity + 1``.
"""

from __future__ import annotations

from collections import Counter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.hooks import custom_aggregate

# Rows seen, and the counts of the values kept.
Summary = tuple[int, dict]


def merge(a: Summary, b: Summary, capacity: int) -> Summary:
    """The summary of the rows of both."""
    counts = dict(a[1])
    for value, n in b[1].items():
        counts[value] = counts.get(value, 0) + n
    if len(counts) > capacity:
        off = sorted(counts.values(), reverse=True)[capacity]
        counts = {value: n - off for value, n in counts.items() if n > off}
    return a[0] + b[0], counts


def frequent_values(df: DataFrame, group_cols: list[str], value_col: str, least_share: float, capacity: int) -> DataFrame:
    """Values whose count in the summary reaches ``least_share`` of their group's rows.

    One row per group and value: the group's columns, ``value_col``, its ``cnt`` and the
    group's exact ``total``, which leaves out null values. All values with an exact share of
    ``least_share + 1 / (capacity + 1)`` or more are there, and none below ``least_share``.
    """
    kind = df.schema[value_col].dataType
    found = T.ArrayType(T.StructType([
        T.StructField(value_col, kind), T.StructField("cnt", T.LongType()), T.StructField("total", T.LongType())
    ]))

    def add(summary: Summary, columns: dict) -> Summary:
        values = columns[value_col].tolist()
        return merge(summary, (len(values), Counter(values)), capacity)

    def result(summary: Summary) -> list[dict]:
        total, counts = summary
        return [{value_col: v, "cnt": n, "total": total} for v, n in counts.items() if n >= least_share * total]

    summaries = custom_aggregate(
        df.where(F.col(value_col).isNotNull()), group_cols, [value_col],
        lambda: (0, {}), add, lambda a, b: merge(a, b, capacity), result, found, "_found",
    )
    return summaries.select(*group_cols, F.inline("_found"))
