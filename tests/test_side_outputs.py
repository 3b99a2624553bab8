"""Jobs with side outputs write every input row to exactly one place."""

from __future__ import annotations

import tempfile

from eventide.plans import app_events, json_jobs, line_inputs, traffic, users
from tests.helpers import sf_dir, spark_rows

DATA = sf_dir("odd")


def fresh() -> str:
    return tempfile.mkdtemp() + "/out"


def test_json_job_quarantine_and_result(spark):
    out = fresh()
    written = json_jobs.json_top_products_job(spark, DATA, out)
    assert spark_rows(written) == spark_rows(json_jobs.json_top_products_job(spark, DATA))
    quarantine = spark.read.parquet(f"{out}/quarantine")
    lines = spark.read.parquet(f"{DATA}/event_lines.parquet")
    valid = json_jobs.json_event_scan(spark, DATA)
    bad = lines.join(valid.select("line_id"), "line_id", "left_anti").count()
    incomplete = valid.where("(event IS NULL OR event <> 'startup') AND (product IS NULL OR time IS NULL)").count()
    assert quarantine.count() == bad + incomplete
    assert quarantine.select("line_id").distinct().count() == quarantine.count()


def test_every_line_is_accepted_or_rejected(spark):
    for fn, table in [
        (traffic.delimited_scan_traffic, "traffic_lines"),
        (users.delimited_scan_users, "user_lines"),
        (line_inputs.parse_pairs, "pair_lines"),
        (line_inputs.parse_numbers, "number_lines"),
        (json_jobs.json_event_scan, "event_lines"),
    ]:
        out = fresh()
        rows = fn(spark, DATA, out)
        rejected = spark.read.parquet(f"{out}/{'quarantine' if table == 'event_lines' else 'rejects'}")
        ids = [r.line_id for r in rows.select("line_id").collect()] + [r.line_id for r in rejected.collect()]
        assert len(ids) == len(set(ids)) == spark.read.parquet(f"{DATA}/{table}.parquet").count(), table


def test_late_outputs_split_rows(spark):
    out = fresh()
    written = line_inputs.late_row_split(spark, DATA, out)
    assert spark_rows(written) == spark_rows(line_inputs.late_row_split(spark, DATA))
    late = spark.read.parquet(f"{out}/part=late").count()
    assert late == line_inputs.late_row_split(spark, DATA).where("is_late").count() and late > 0
    out2 = fresh()
    sums = line_inputs.event_time_word_sum_job(spark, DATA, out2)
    assert spark_rows(sums) == spark_rows(line_inputs.event_time_word_sum_job(spark, DATA))
    assert spark.read.parquet(f"{out2}/late").count() == late
    out3 = fresh()
    assert app_events.late_event_split(spark, DATA, out3).count() == app_events.late_event_split(spark, DATA).count()


def test_outputs_refuse_existing_folders(spark):
    out = fresh()
    traffic.traffic_by_url_job(spark, DATA, out)
    try:
        traffic.traffic_by_url_job(spark, DATA, out)
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "PATH_ALREADY_EXISTS" in str(exc)
    else:
        raise AssertionError("an existing output folder was overwritten")
