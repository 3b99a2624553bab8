"""Small hand-made inputs with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt

from eventide.functions import is_blank, java_split, java_trim, parse_int32
from eventide.operators import first_seen, ranking, sequences, transforms
from eventide.plans.users import apply_age_updates
from eventide.sources import delimited

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(ms: int) -> dt.datetime:
    return T0 + dt.timedelta(milliseconds=ms)


def test_java_split_trim_blank(spark):
    df = spark.createDataFrame(
        [("A,\ta ,,b,,",), (",,",), ("",), (",a",), ("a,,\n",), (None,), ("　 ",), (" ",)], "line string"
    )
    got = df.select(java_split("line").alias("parts"), is_blank("line").alias("blank")).collect()
    assert got[0].parts == ["A", "\ta ", "", "b"]
    assert got[1].parts == []
    assert got[2].parts == [""]
    assert got[3].parts == ["", "a"]
    assert got[4].parts == ["a", "", "\n"]
    assert got[5].parts is None
    assert [r.blank for r in got] == [False, False, True, False, False, True, True, False]
    trimmed = spark.createDataFrame([("\x01 a b\t",)], "s string").select(java_trim("s")).first()[0]
    assert trimmed == "a b"


def test_parse_int32_strict(spark):
    df = spark.createDataFrame([("+5",), ("-0",), (" 1",), ("2147483648",), ("1.0",), ("007",)], "s string")
    assert [r[0] for r in df.select(parse_int32("s")).collect()] == [5, 0, None, None, None, 7]


def test_parse_pairs_examples(spark):
    lines = spark.createDataFrame(
        [(1, "a , 2"), (2, "a"), (3, "a,1,2"), (4, "a,1,"), (5, "  "), (6, "b,x"), (7, "k,\t9")], "line_id long, line string"
    )
    parsed = delimited.parse_pairs(lines)
    rows = {r.line_id: (r.key, r.value) for r in parsed.rows.collect()}
    assert rows == {1: ("a", 2), 2: ("none", 1), 3: ("none", 1), 4: ("a", 1), 5: ("none", 1), 7: ("k", 9)}
    assert [r.line_id for r in parsed.rejects.collect()] == [6]


def _numbered(spark, values, key="k"):
    rows = [(i, at(i * 1500), key, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "line_id long, arrival_ts timestamp, key string, value long")
    return sequences.number_within_key(df, "key", ["arrival_ts", "line_id"], "value", "arrival_ts")


def test_count_windows_and_blocks(spark):
    numbered = _numbered(spark, list(range(1, 13)))
    tumbling = sorted(r.total for r in sequences.count_window_tumbling(numbered, "key", "value", 5).collect())
    assert tumbling == [15, 40]
    sliding = sorted((r.pos, r.total) for r in sequences.count_window_sliding(numbered, "key", 5, 3).collect())
    assert sliding == [(3, 6), (6, 20), (9, 35), (12, 50)]
    blocks = _numbered(spark, [2, 4, 6, 1, 1, 1])
    assert sorted(r.avg for r in sequences.block_average(blocks, "key", "value", 3).collect()) == [1.0, 4.0]


def test_block_average_truncates_toward_zero(spark):
    pos = sequences.block_average(_numbered(spark, [1, 2, 2]), "key", "value", 3, truncate=True).collect()
    neg = sequences.block_average(_numbered(spark, [-1, -2, -2, 9]), "key", "value", 3, truncate=True).collect()
    assert [r.avg for r in pos] == [1.0]
    assert [r.avg for r in neg] == [-1.0]


def test_running_total_crosses_buckets(spark):
    # Rows 1.5 s apart fall in different one-second arrival buckets.
    numbered = _numbered(spark, [1, 2, 3, 4])
    got = sorted((r.line_id, r.n, r.running) for r in numbered.collect())
    assert got == [(0, 1, 1), (1, 2, 3), (2, 3, 6), (3, 4, 10)]


def test_top_n_breaks_ties_by_product(spark):
    counts = spark.createDataFrame(
        [("e", "c", p, 0, 300000, n) for p, n in [("d", 3), ("a", 2), ("b", 1), ("c", 1), (None, 1)]],
        "event string, category string, product string, start_ms long, end_ms long, cnt long",
    )
    ranked = ranking.rank_top_n(counts, ["event", "category", "start_ms"]).orderBy("rnk").collect()
    assert [(r.product, r.rnk) for r in ranked] == [("d", 1), ("a", 2), (None, 3)]


def test_first_seen_flags_one_row_per_device_even_with_copies(spark):
    rows = spark.createDataFrame(
        [(1, "d1", at(0)), (1, "d1", at(0)), (2, "d2", at(1)), (3, "d1", at(2))],
        "seq long, device string, arrival_ts timestamp",
    )
    got = sorted((r.seq, r.nu1) for r in first_seen.first_seen_flag(rows).collect())
    assert got == [(1, 0), (1, 1), (2, 1), (3, 0)]


def test_user_upsert_example(spark):
    table = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, None, 7)], "id long, name string, age int")
    updates = spark.createDataFrame([(10, "b", 5), (11, "c", 6), (12, "c", 8)], "line_id long, name string, age int")
    got = sorted((r.id, r.name, r.age) for r in apply_age_updates(table, updates).collect())
    assert got == [(1, "a", 1), (2, "b", 5), (3, None, 7), (15, "c", 8)]


def test_age_bands_and_expand(spark):
    df = spark.createDataFrame([(i, a) for i, a in enumerate([19, 20, 29, 30, 39, 40, None])], "id long, age int")
    banded = transforms.band_partition(df, "age")
    assert [r.band for r in banded.orderBy("id").collect()] == [0, 1, 1, 2, 2, 3, 0]
    per_partition = banded.rdd.glom().map(lambda rows: sorted({r.band for r in rows})).collect()
    assert all(len(bands) <= 1 for bands in per_partition)
    rows = spark.createDataFrame([(1, "d", "u", 7)], "line_id long, dateStr string, url string, num long")
    assert [(r.copy, r.num) for r in transforms.expand_rows(rows).collect()] == [(0, 7), (1, 14)]


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from eventide.plans import app_events, line_inputs
    from tests.helpers import sf_dir

    data = sf_dir("sf0.001")

    def snapshot():
        words = sorted(tuple(r) for r in line_inputs.event_time_word_sum_job(spark, data).collect())
        hours = sorted(
            (r.hour.timestamp() if r.hour else None, r.os or "", r.launches)
            for r in app_events.hourly_launch_report(spark, data).collect()
        )
        days = sorted((str(r.day), r.os or "", r.startups) for r in app_events.new_device_daily_report(spark, data).collect())
        return words, len(hours), days

    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
