"""Every batch job equals its reference SQL on the small tables and on the odd-rows tables."""

from __future__ import annotations

import pytest

from rackwatch import jobs
from rackwatch.plans.sql import reference_sql
from tests.compare import assert_same_bag

BATCH = sorted(reference_sql())


@pytest.mark.parametrize("name", BATCH)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_bag(df, reference_sql()[name], data_dir)


CASCADE_JOBS = [
    "warning_pairs",
    "temperature_alerts",
    "monitor_flags",
    "rack_monitoring_backfill",
    "time_range_backfill",
    "ingestion_time_monitoring",
    "message_backfill_monitoring",
    "events_scaled_pairs",
    "events_scaled_alerts",
    "warning_incidents",
]
