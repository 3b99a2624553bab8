"""Physical plan shapes: built-in paths stay in the JVM, filters reach the scan,
top-N is limited before its shuffle, and no event rows are globally sorted.
"""

from __future__ import annotations

import re

import pytest

from eventide.plans import app_events, json_jobs, line_inputs, text_inputs, traffic
from tests.helpers import sf_dir

DATA = sf_dir("sf0.001")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BUILT_IN = [
    app_events.top_products,
    app_events.launches_by_province,
    app_events.first_seen_flag,
    app_events.first_seen_flag_approx,
    app_events.device_sessions,
    app_events.late_event_split,
    app_events.hourly_launch_report,
    json_jobs.json_top_products_job,
    line_inputs.running_total,
    line_inputs.event_time_watermark,
    line_inputs.session_sum,
    text_inputs.batch_word_count_job,
    traffic.traffic_by_url_job,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", BUILT_IN, ids=lambda f: f.__name__)
def test_built_in_paths_have_no_python(spark, fn):
    text = plan(fn(spark, DATA))
    assert not any(node in text for node in PYTHON_NODES)


def test_flagship_pushes_filters_and_prunes_columns(spark):
    text = plan(app_events.top_products(spark, DATA))
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line)
    assert "IsNotNull(product)" in scan and "IsNotNull(time)" in scan
    read_schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    assert "arrival_ts" not in read_schema and "device" not in read_schema
    assert text.count("WindowGroupLimit") == 2  # partial limit before the shuffle, final after


def test_first_seen_aggregations_are_hash_based(spark):
    text = plan(app_events.first_seen_flag(spark, DATA))
    assert "SortAggregate" not in text and "HashAggregate" in text


def test_no_unpartitioned_window_over_event_rows(spark):
    # The only windows without a partition run over per-window-start summaries.
    text = plan(app_events.top_products(spark, DATA)) + plan(app_events.first_seen_flag(spark, DATA))
    for line in text.splitlines():
        if re.search(r"\bWindow \[", line):
            assert re.search(r"\], \[[^\]]+\], \[", line), line
