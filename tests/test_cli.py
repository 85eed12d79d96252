"""The command line runs a job over a folder of tables and writes its result."""

from __future__ import annotations

import os
import tempfile

from rackwatch.__main__ import job_names, main
from rackwatch.session import OUTPUT_DIR_CONF


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "rack_monitoring_backfill" in listed


def test_runs_a_job(spark):
    previous = spark.conf.get(OUTPUT_DIR_CONF, None)
    out = tempfile.mkdtemp(prefix="rackwatch-cli-") + "/alerts"
    try:
        assert main(["temperature_alerts", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), out]) == 0
    finally:
        if previous is not None:
            spark.conf.set(OUTPUT_DIR_CONF, previous)
    from rackwatch import jobs

    result = spark.read.parquet(out + "/result")
    assert result.columns == ["rack_id", "ts", "seq"]
    expected = jobs.temperature_alerts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert sorted(result.collect()) == sorted(expected.collect())
