"""Plan shape: one exchange for both stages, pushed-down scans, no Python in the batch path."""

from __future__ import annotations

import os
import re

from rackwatch import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _data(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", name)


def test_cascade_has_one_exchange_and_no_python(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(jobs.temperature_alerts(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    assert "Python" not in text and "ArrowEval" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.temperature_warnings(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    read = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "voltage" not in read and "ingest_ts" not in read


def test_time_range_filter_reaches_the_scan(spark, sf001):
    df = jobs.time_range_backfill(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(ts", text)
