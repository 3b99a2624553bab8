"""Sliding-window product counts and top-N rankings.

Counts are kept per (event, category, product, window). Rankings order a
group's products by count descending, then product name ascending with null
first, and keep the first ``n``; ties therefore never return more than ``n``
rows.

Row-number ranking with a ``<= n`` filter is planned by Spark as a
``WindowGroupLimit``, which keeps only the top ``n`` per group before the
shuffle, so a group with millions of products never moves them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.filters import filter_not_equals
from eventide.operators.joins import null_safe_join
from eventide.operators.lateness import on_time_window_rows
from eventide.operators.timewindows import explode_windows, floor_to

FIVE_MINUTES_MS = 300_000
ONE_MINUTE_MS = 60_000
TOP_N = 3


def product_events(events: DataFrame, exclude_event: str = "startup") -> DataFrame:
    """Events that carry a product and a time, other than ``exclude_event``.

    Returns columns event, category, product, time plus any arrival columns
    present (arrival_ts, seq, line_id) so later steps can order them.
    """
    kept = filter_not_equals(events, "event", exclude_event).where(
        F.col("product").isNotNull() & F.col("time").isNotNull()
    )
    carry = [c for c in ("arrival_ts", "seq", "line_id") if c in events.columns]
    return kept.select(
        "event",
        F.col("product.category").alias("category"),
        F.col("product.name").alias("product"),
        "time",
        *carry,
    )


def count_windows(
    rows: DataFrame,
    keys: list[str],
    time_col: str = "time",
    size_ms: int = FIVE_MINUTES_MS,
    slide_ms: int = ONE_MINUTE_MS,
) -> DataFrame:
    """Count rows per key and sliding window ``[start_ms, end_ms)``.

    When the size is a multiple of the slide, every row in one slide slot
    belongs to the same windows, so rows are first counted per slot (a partial
    aggregation before any shuffle) and only those counts are fanned out to
    the ``size / slide`` windows.
    """
    if size_ms % slide_ms == 0:
        per_slot = rows.groupBy(*keys, floor_to(time_col, slide_ms).alias("_slot")).agg(
            F.count(F.lit(1)).alias("_n")
        )
        fan = F.array(*[F.lit(k * slide_ms) for k in range(size_ms // slide_ms)])
        windows = per_slot.select(
            *keys, F.transform(fan, lambda k: F.col("_slot") - k).alias("_starts"), "_n"
        ).select(*keys, F.explode("_starts").alias("start_ms"), "_n")
        counted = windows.groupBy(*keys, "start_ms").agg(F.sum("_n").alias("cnt"))
    else:
        counted = (
            explode_windows(rows, time_col, size_ms, slide_ms)
            .groupBy(*keys, "start_ms")
            .agg(F.count(F.lit(1)).alias("cnt"))
        )
    return counted.select(
        *keys, "start_ms", (F.col("start_ms") + F.lit(size_ms)).alias("end_ms"), "cnt"
    )


def product_window_counts(
    events: DataFrame,
    size_ms: int = FIVE_MINUTES_MS,
    slide_ms: int = ONE_MINUTE_MS,
    exclude_event: str = "startup",
) -> DataFrame:
    """Count product events per event, category, product and sliding window.

    Lateness is ignored: every kept row counts.
    """
    rows = product_events(events, exclude_event)
    return count_windows(rows, ["event", "category", "product"], "time", size_ms, slide_ms).select(
        "event", "category", "product", "start_ms", "end_ms", "cnt"
    )


def product_window_counts_on_time(
    events: DataFrame,
    order_cols: list[str],
    size_ms: int = FIVE_MINUTES_MS,
    slide_ms: int = ONE_MINUTE_MS,
    delay_ms: int = 20_000,
    exclude_event: str = "startup",
) -> DataFrame:
    """Like :func:`product_window_counts`, but a row counts in a window only
    while the window is open under the watermark at the row's arrival
    (``order_cols`` give the arrival order).
    """
    rows = product_events(events, exclude_event)
    pairs = on_time_window_rows(rows, "time", order_cols, size_ms, slide_ms, delay_ms)
    counted = pairs.groupBy("event", "category", "product", "start_ms").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return counted.select(
        "event",
        "category",
        "product",
        "start_ms",
        (F.col("start_ms") + F.lit(size_ms)).alias("end_ms"),
        "cnt",
    )


def rank_top_n(
    counts: DataFrame,
    group_cols: list[str],
    n: int = TOP_N,
    item_col: str = "product",
    count_col: str = "cnt",
    rank_col: str = "rnk",
) -> DataFrame:
    """Keep the ``n`` highest counts per group, one row per rank."""
    order = Window.partitionBy(*group_cols).orderBy(
        F.col(count_col).desc(), F.col(item_col).asc_nulls_first()
    )
    return counts.withColumn(rank_col, F.row_number().over(order)).where(F.col(rank_col) <= n)


def top_n_lists(
    counts: DataFrame,
    group_cols: list[str],
    n: int = TOP_N,
    item_col: str = "product",
    count_col: str = "cnt",
    list_col: str = "top",
) -> DataFrame:
    """One row per group with its ``n`` highest counts as an ordered list."""
    ranked = rank_top_n(counts, group_cols, n, item_col, count_col, "_rnk")
    return ranked.groupBy(*group_cols).agg(
        F.transform(
            F.array_sort(
                F.collect_list(F.struct(F.col("_rnk"), F.col(item_col).alias("product"), F.col(count_col).alias("cnt")))
            ),
            lambda e: F.struct(e["product"].alias("product"), e["cnt"].alias("cnt")),
        ).alias(list_col)
    )


def top_products(events: DataFrame, n: int = TOP_N, **window) -> DataFrame:
    """Top ``n`` products per event, category and sliding window."""
    counts = product_window_counts(events, **window)
    return rank_top_n(counts, ["event", "category", "start_ms"], n).select(
        "event", "category", "product", "start_ms", "end_ms", "cnt", "rnk"
    )


def top_products_list(events: DataFrame, n: int = TOP_N, **window) -> DataFrame:
    """Top ``n`` products per event, category and window as one list per group."""
    counts = product_window_counts(events, **window)
    lists = top_n_lists(counts, ["event", "category", "start_ms", "end_ms"], n)
    return lists.select("event", "category", "start_ms", "end_ms", "top")


def corrected_lists(on_time: DataFrame, late: DataFrame, group_cols: list[str], n: int = TOP_N) -> DataFrame:
    """Top lists that late rows change: as ``published`` from the rows on time, and as
    ``corrected`` from all rows. Both inputs hold a row per product event and window.

    Only groups with a late row can change, so only those are counted and ranked again.
    """
    touched = late.select(*group_cols).distinct()
    again = null_safe_join(on_time.select(*group_cols, "product"), touched, group_cols, "left_semi")
    counts = (
        again.withColumn("late", F.lit(0)).unionByName(late.select(*group_cols, "product", F.lit(1).alias("late")))
        .groupBy(*group_cols, "product")
        .agg(F.count_if(F.col("late") == 0).alias("before"), F.count("*").alias("after"))
    )
    group = Window.partitionBy(*group_cols)
    for name in ("before", "after"):
        order = group.orderBy(F.col(name).desc(), F.col("product").asc_nulls_first())
        counts = counts.withColumn(f"{name}_rank", F.row_number().over(order))

    def best(name: str):
        entry = F.struct(F.col(f"{name}_rank").alias("rnk"), "product", F.col(name).alias("cnt"))
        ranked = F.array_sort(F.collect_list(F.when((F.col(f"{name}_rank") <= n) & (F.col(name) > 0), entry)))
        top = F.transform(ranked, lambda e: F.struct(e["product"].alias("product"), e["cnt"].alias("cnt")))
        return F.when(F.size(top) > 0, top)

    lists = counts.where((F.col("before_rank") <= n) | (F.col("after_rank") <= n)).groupBy(*group_cols).agg(
        best("before").alias("published"), best("after").alias("corrected")
    )
    return lists.where(~F.col("published").eqNullSafe(F.col("corrected")))
