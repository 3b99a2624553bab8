"""The event archive run again over more input, late rows kept aside, and busy devices."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import permutations

from eventide.operators import attribution
from eventide.plans import app_events
from eventide.sources.tables import read_table
from tests.helpers import sf_dir, spark_rows


def test_archive_grows_by_new_events_only(spark, tmp_path):
    events = read_table(spark, sf_dir("odd"), "app_events")
    first, both, out = (str(tmp_path / name) for name in ("first", "both", "out"))
    events.where("seq % 3 = 0").write.parquet(f"{first}/app_events.parquet")
    events.write.parquet(f"{both}/app_events.parquet")
    app_events.event_archive_job(spark, first, out)
    app_events.event_archive_job(spark, both, out)
    archive = app_events.event_archive_job(spark, both, out)
    whole = app_events.event_archive_job(spark, both)
    assert spark_rows(archive) == spark_rows(whole)
    stored = [row.seq for row in spark.read.parquet(out).select("seq").collect()]
    assert sorted(stored) == sorted(row.seq for row in events.select("seq").distinct().collect())


def test_correction_keeps_late_rows(spark, tmp_path):
    changed = app_events.top_products_correction_job(spark, sf_dir("sf0.001"), str(tmp_path))
    late = spark.read.parquet(str(tmp_path / "late"))
    assert late.count() > 0
    missed = {(r.event, r.category, r.start_ms) for r in late.collect()}
    assert {(r.event, r.category, r.start_ms) for r in changed.collect()} <= missed


def test_products_of_a_busy_device_are_paired_in_portions(spark, monkeypatch):
    monkeypatch.setattr(attribution, "PORTION", 3)
    baskets = {"busy": [f"p{i:02}" for i in range(20)], "other": ["p01", "p07"], "single": ["p05"]}
    now = dt.datetime(2026, 3, 2)
    rows = [(d, "view", (p, "c"), now) for d, products in baskets.items() for p in products * 2]
    rows += [(None, "view", ("p01", "c"), now), ("other", "click", ("p09", "c"), now), ("other", "view", None, now)]
    views = spark.createDataFrame(rows, "device string, event string, product struct<name: string, category: string>, arrival_ts timestamp")
    counts = Counter(pair for products in baskets.values() for pair in permutations(products, 2))
    want = []
    for product in baskets["busy"]:
        best = sorted((-n, other) for (p, other), n in counts.items() if p == product)[:3]
        want += [(product, i + 1, other, -n) for i, (n, other) in enumerate(best)]
    assert sorted(tuple(r) for r in attribution.viewed_together(views).collect()) == want
