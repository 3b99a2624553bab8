"""First-seen flags: is this a device's first startup?

Every startup row is emitted, with ``nu1 = 1`` on the first row of its device
in arrival order and 0 on every later one (redelivered copies of that first
row included).

The first row of each device is found with an aggregation (``min`` of the
arrival position per device, combined map-side), then matched back to the rows
on (device, arrival position). The match key includes the position, so a
device that sends a large share of all rows does not concentrate them in one
task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.ordering import order_key
from eventide.operators.joins import join_lookup, materialize

BLOOM_CAPACITY = 100_000
# With these bits and 4 hashes, a full filter takes about 1% of new devices for known.
BITS_PER_DEVICE = 12
# The filter learns the devices of one part of the input before the next part is looked at.
SLICES = 4


def _first_positions(rows: DataFrame, device_col: str) -> DataFrame:
    """``(device, _pos, _first)``: each device's earliest position (rows carry ``_pos``)."""
    firsts = rows.groupBy(device_col).agg(F.min("_pos").alias("_pos"))
    return firsts.withColumn("_first", F.lit(True))


def first_seen_flag(
    rows: DataFrame,
    device_col: str = "device",
    order_cols: list[str] | None = None,
    flag_col: str = "nu1",
) -> DataFrame:
    """Add ``flag_col``: 1 on the first row of each device in arrival order, else 0.

    Rows with a null device are returned with flag 0. Exactly one row per
    device gets 1, even when the first row was delivered more than once.
    """
    order_cols = order_cols or ["arrival_ts", "seq"]
    staged = rows.withColumn("_pos", order_key(rows.schema, order_cols))
    firsts = _first_positions(staged.where(F.col(device_col).isNotNull()), device_col)
    return _flag_one_copy(staged, firsts, device_col, flag_col)


def _flag_one_copy(staged: DataFrame, firsts: DataFrame, device_col: str, flag_col: str) -> DataFrame:
    """Flag the row at each first position. Copies of it share every column; one gets the 1."""
    keys = [device_col, "_pos"]
    joined = staged.join(firsts, keys, "left")
    copy_no = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(1)))
    flag = F.when(F.col("_first") & (copy_no == 1), 1).otherwise(0)
    return joined.withColumn(flag_col, flag).drop("_first", "_pos")


def bloom_capacity_for(rows: DataFrame, device_col: str, minimum: int = BLOOM_CAPACITY, headroom: float = 1.05) -> int:
    """Filter capacity: ``minimum``, or the approximate distinct device count
    with some headroom when that is larger (one aggregation, combined map-side).
    """
    approx = rows.agg(F.approx_count_distinct(device_col, 0.01)).first()[0] or 0
    return max(minimum, math.ceil(approx * headroom))


def _filter_bits(device: str) -> tuple[Column, Column]:
    """A hash that chooses a device's 64-bit word in the filter, and its 4 bits in that word."""
    places, one = F.xxhash64(device, F.lit(1)), F.lit(1).cast("long")
    at = [F.shiftrightunsigned(places, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(4)]
    return F.xxhash64(device), reduce(Column.bitwiseOR, [F.call_function("shiftleft", one, place) for place in at])


def first_seen_flag_approx(
    rows: DataFrame,
    device_col: str = "device",
    order_cols: list[str] | None = None,
    flag_col: str = "nu1",
    capacity: int = BLOOM_CAPACITY,
) -> DataFrame:
    """First-seen flags from one shared Bloom filter instead of a list of all devices.

    Rows are taken in slices of arrival time. A slice's devices that the filter doesn't know
    get 1 on their first row of the slice and are then added to it. The filter never forgets
    a device, but takes about 1% of new ones for known if it holds ``capacity`` of them, so
    these lose their 1. It is a table of 64-bit words that is joined like any other.
    Rows with a null device get 0.
    """
    order_cols = order_cols or ["arrival_ts", "seq"]
    staged = rows.withColumn("_pos", order_key(rows.schema, order_cols))
    word, bits = _filter_bits(device_col)
    words = max(1, capacity * BITS_PER_DEVICE // 64)
    arrival = F.col(order_cols[0])
    cuts = rows.agg(F.percentile_approx(arrival, [i / SLICES for i in range(1, SLICES)])).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    known, fresh = None, None
    for after, upto in zip(edges[:-1], edges[1:], strict=True):
        in_slice = F.col(device_col).isNotNull()
        if after is not None:
            in_slice &= arrival > F.lit(after)
        if upto is not None:
            in_slice &= arrival <= F.lit(upto)
        firsts = staged.where(in_slice).groupBy(device_col).agg(F.min("_pos").alias("_pos"))
        firsts = firsts.withColumns({"_word": F.pmod(word, F.lit(words)), "_bits": bits})
        if known is not None:
            seen = F.col("_known").bitwiseAND(F.col("_bits")) == F.col("_bits")
            firsts = join_lookup(firsts, known, "_word").where(~F.coalesce(seen, F.lit(False))).drop("_known")
        firsts = materialize(firsts)
        fresh = firsts if fresh is None else fresh.unionByName(firsts)
        known = fresh.groupBy("_word").agg(F.bit_or("_bits").alias("_known"))
    flags = fresh.select(device_col, "_pos", F.lit(True).alias("_first"))
    return _flag_one_copy(staged, flags, device_col, flag_col)
