"""Order-dependent operators on keyed rows: running totals, count windows,
block averages and watermarks.

All of them need, for each row, something about the rows of its key that
arrived before it. Sorting every key's rows in one task does not survive a key
that holds a large share of the data, so prefixes are computed in two levels:

1. rows are cut into *arrival buckets* (``bucket_us`` of arrival time); within
   each (key, bucket) a window gives the local running value - these groups
   are small because a bucket is short;
2. per (key, bucket) totals, a small table, get an exclusive running value
   over the buckets of the key, which is joined back and combined with the
   local value.

The bucket summary table has at most one row per key and bucket, so its size
follows the time span and the key count, not the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.joins import join_lookup, null_safe_join, sized_lookup

DEFAULT_BUCKET_US = 1_000_000


def arrival_bucket(ts_col: str, bucket_us: int = DEFAULT_BUCKET_US) -> Column:
    """Bucket number of an arrival TIMESTAMP (monotone in arrival time)."""
    us = F.unix_micros(F.col(ts_col))
    return F.floor(us / F.lit(bucket_us)).cast("long")


_COMBINE = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}


def bucketed_prefix(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    bucket: Column,
    measures: dict[str, tuple[str, str | None]],
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates in ``order_cols`` order within ``keys``.

    ``measures`` maps an output name to ``(kind, column)`` with kind one of
    sum, count, max, min (count ignores the column). ``inclusive`` includes
    the row itself. ``bucket`` must be monotone in the order.
    """
    staged = df.withColumn("_b", bucket)
    upto = 0 if inclusive else -1
    local_w = Window.partitionBy(*keys, "_b").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, upto)

    def agg_expr(kind: str, col: str | None) -> Column:
        if kind == "count":
            return F.count(F.lit(1))
        return _COMBINE[kind](F.col(col))

    local = staged
    for name, (kind, col) in measures.items():
        local = local.withColumn(f"_l_{name}", agg_expr(kind, col).over(local_w))

    totals = staged.groupBy(*keys, "_b").agg(*[agg_expr(k, c).alias(f"_t_{n}") for n, (k, c) in measures.items()])
    kinds = {n: k for n, (k, _) in measures.items()}
    before = _exclusive_prefix(totals, keys, kinds)
    joined = null_safe_join(local, sized_lookup(before), [*keys, "_b"])
    out = joined
    for name, (kind, _) in measures.items():
        lv, pv = F.col(f"_l_{name}"), F.col(f"_p_{name}")
        if kind in ("sum", "count"):
            val = F.coalesce(pv, F.lit(0)) + F.coalesce(lv, F.lit(0))
            if kind == "sum":
                val = F.when(lv.isNull() & pv.isNull(), F.lit(None)).otherwise(val)
        elif kind == "max":
            val = F.greatest(pv, lv)
        else:
            val = F.least(pv, lv)
        out = out.withColumn(name, val)
    drop = ["_b"] + [f"_l_{n}" for n in measures] + [f"_p_{n}" for n in measures]
    return out.drop(*drop)


_MERGE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}
_COMBINE2 = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), "max": F.greatest, "min": F.least}
FANOUT = 4096


def _exclusive_prefix(totals: DataFrame, keys: list[str], kinds: dict[str, str]) -> DataFrame:
    """``(keys, _b, _p_<name>)``: each measure over all earlier buckets of the key.

    Computed in two levels - within groups of ``FANOUT`` consecutive buckets,
    and over the group totals - so no window orders more than a few thousand
    rows per key even across a long time span.
    """
    grouped = totals.withColumn("_g", F.floor(F.col("_b") / F.lit(FANOUT)).cast("long"))
    within = Window.partitionBy(*keys, "_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    inner = grouped.select(
        *keys, "_b", "_g",
        *[_MERGE[k](F.col(f"_t_{n}")).over(within).alias(f"_i_{n}") for n, k in kinds.items()],
    )
    groups = grouped.groupBy(*keys, "_g").agg(*[_MERGE[k](F.col(f"_t_{n}")).alias(f"_t_{n}") for n, k in kinds.items()])
    earlier = Window.partitionBy(*keys).orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    outer = groups.select(
        *keys, "_g", *[_MERGE[k](F.col(f"_t_{n}")).over(earlier).alias(f"_o_{n}") for n, k in kinds.items()]
    )
    both = inner.join(outer, [*keys, "_g"], "left")
    cols = []
    for n, k in kinds.items():
        inner_v, outer_v = F.col(f"_i_{n}"), F.col(f"_o_{n}")
        combine = _COMBINE2["sum" if k in ("sum", "count") else k]
        value = F.when(inner_v.isNull() & outer_v.isNull(), F.lit(None)).otherwise(combine(outer_v, inner_v))
        cols.append(value.alias(f"_p_{n}"))
    return both.select(*keys, "_b", *cols)


def number_within_key(
    df: DataFrame,
    key: str,
    order_cols: list[str],
    value_col: str,
    ts_col: str,
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Add ``n`` (1, 2, ... per key in arrival order) and ``running`` (sum so far)."""
    return bucketed_prefix(
        df,
        [key],
        order_cols,
        arrival_bucket(ts_col, bucket_us),
        {"n": ("count", None), "running": ("sum", value_col)},
    )


def running_total(df: DataFrame, key: str, order_cols: list[str], value_col: str, ts_col: str, total_col: str = "total") -> DataFrame:
    """The key's total so far after every row, in arrival order."""
    out = number_within_key(df, key, order_cols, value_col, ts_col)
    return out.withColumnRenamed("running", total_col).drop("n")


def count_window_tumbling(numbered: DataFrame, key: str, value_col: str, size: int = 5) -> DataFrame:
    """Sum of each complete block of ``size`` consecutive rows of a key
    (``numbered`` carries ``n``). An incomplete last block emits nothing.
    """
    block = F.expr(f"(n - 1) div {int(size)}")
    return (
        numbered.groupBy(key, block.alias("block"))
        .agg(F.count(F.lit(1)).alias("_c"), F.sum(value_col).cast("long").alias("total"))
        .where(F.col("_c") == size)
        .drop("_c")
    )


def count_window_sliding(numbered: DataFrame, key: str, size: int = 5, slide: int = 3) -> DataFrame:
    """At every ``slide``-th row of a key, the sum of its last ``size`` values
    (``numbered`` carries ``n`` and ``running``); early results cover fewer rows.

    The sum is ``running(n) - running(n - size)``, found by an equi-join on
    (key, n) - a unique key, so no key concentrates in one task.
    """
    at = numbered.where(F.col("n") % slide == 0).select(key, "n", "running")
    back = numbered.where(F.pmod(F.col("n") + F.lit(size), F.lit(slide)) == 0).select(
        key, (F.col("n") + F.lit(size)).alias("n"), F.col("running").alias("_back")
    )
    joined = at.join(back, [key, "n"], "left")
    return joined.select(
        key, F.col("n").cast("long").alias("pos"), (F.col("running") - F.coalesce("_back", F.lit(0))).cast("long").alias("total")
    )


def block_average(numbered: DataFrame, key: str, value_col: str, size: int = 3, truncate: bool = False) -> DataFrame:
    """Mean of each complete block of ``size`` rows of a key; with ``truncate``,
    the sum is divided as integers, truncated toward zero.
    """
    blocks = count_window_tumbling(numbered, key, value_col, size)
    if truncate:
        avg = F.expr(f"total div {int(size)}").cast("double")
    else:
        avg = F.col("total") / F.lit(float(size))
    return blocks.select(key, "block", avg.alias("avg"))


def watermark_before(
    df: DataFrame,
    time_col: str,
    order_cols: list[str],
    ts_col: str,
    delay_ms: int,
    wm_col: str = "wm",
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Add the watermark in force when each row arrived: the largest time among
    all earlier rows, minus ``delay_ms`` (null for the first row).
    """
    out = bucketed_prefix(
        df, [], order_cols, arrival_bucket(ts_col, bucket_us), {"_maxt": ("max", time_col)}, inclusive=False
    )
    return out.withColumn(wm_col, F.col("_maxt") - F.lit(delay_ms)).drop("_maxt")
