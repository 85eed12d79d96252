"""Batch jobs that write: reruns, hourly upserts, time ranges and the quarantine split."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from rackwatch.plans import backfill
from rackwatch.plans.validation import quarantined_readings
from rackwatch.sources.readings import typed_events
from rackwatch.sources.tables import read_rack_readings, read_racks, table_path


def _tables(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    return read_rack_readings(spark, table_path(data, "rack_readings")), read_racks(spark, table_path(data, "racks"))


def _rows(df):
    return sorted(tuple(r) for r in df.select(*backfill.FLAG_COLUMNS).collect())


def test_rerun_replaces_output(spark):
    readings, racks = _tables(spark, "odd")
    out = tempfile.mkdtemp(prefix="rackwatch-backfill-")
    first = _rows(backfill.rack_monitoring_backfill(readings, racks, out))
    second = _rows(backfill.rack_monitoring_backfill(readings, racks, out))
    assert first == second and len(first) > 0
    alerts = spark.read.parquet(out + "/alerts")
    assert alerts.count() == sum(1 for r in first if r[4])
    assert alerts.columns == ["rack_id", "ts", "seq"]


def test_hours_in_any_order_with_repeats_equal_full_run(spark):
    readings, racks = _tables(spark, "sf0.01")
    full = _rows(backfill.registered_flags(readings, racks))
    table = tempfile.mkdtemp(prefix="rackwatch-hourly-") + "/warnings"
    hours = backfill.event_hours(readings)
    order = hours + random.Random(3).sample(hours, len(hours))
    for hour in order:
        backfill.backfill_hour(readings, racks, table, hour)
    assert _rows(backfill.read_hourly_table(spark, table)) == full


def test_time_range_equals_full_run_restricted(spark):
    readings, racks = _tables(spark, "sf0.01")
    start = datetime(2026, 5, 4, 2, 0, 0, tzinfo=timezone.utc)
    end = datetime(2026, 5, 4, 4, 0, 0, tzinfo=timezone.utc)
    full = backfill.registered_flags(readings, racks)
    expected = _rows(full.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))))
    assert _rows(backfill.range_flags(readings, racks, start, end)) == expected
    # Readings at or after the end never change a row.
    cut = readings.where(F.col("ts") < F.lit(end + timedelta(seconds=1)))
    assert _rows(backfill.range_flags(cut, racks, start, end)) == expected


def test_every_seq_is_usable_or_quarantined(spark):
    readings, racks = _tables(spark, "odd")
    quarantine = quarantined_readings(readings, racks)
    usable = typed_events(readings).join(racks.select("rack_id"), "rack_id", "left_semi").select("seq").distinct()
    all_seqs = readings.select("seq").distinct()
    q = quarantine.select("seq")
    assert q.count() == quarantine.count()
    assert q.intersect(usable).count() == 0
    assert q.union(usable).distinct().count() == all_seqs.count()


def test_jobs_without_any_warning_return_empty_tables(spark):
    from tests.golden import golden_readings

    readings = golden_readings(spark).where(F.col("kind") == "power")
    racks = readings.select("rack_id").distinct()
    out = tempfile.mkdtemp(prefix="rackwatch-empty-")
    assert backfill.rack_monitoring_backfill(readings, racks, out).count() == 0
    assert spark.read.parquet(out + "/alerts").count() == 0
    table = out + "/hourly"
    for hour in backfill.event_hours(readings):
        backfill.backfill_hour(readings, racks, table, hour)
    assert backfill.read_hourly_table(spark, table).count() == 0


def test_time_range_job_takes_its_range_from_the_session(spark):
    from rackwatch import jobs

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    readings, racks = _tables(spark, "sf0.01")
    start = datetime(2026, 5, 4, 5, 30, tzinfo=timezone.utc)
    end = datetime(2026, 5, 4, 6, 15, tzinfo=timezone.utc)
    spark.conf.set("spark.rackwatch.rangeStart", "2026-05-04T07:30:00+02:00")
    spark.conf.set("spark.rackwatch.rangeEnd", "2026-05-04T06:15:00")
    try:
        got = _rows(jobs.time_range_backfill(spark, data))
    finally:
        spark.conf.unset("spark.rackwatch.rangeStart")
        spark.conf.unset("spark.rackwatch.rangeEnd")
    assert got == _rows(backfill.range_flags(readings, racks, start, end)) and len(got) > 0
