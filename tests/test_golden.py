"""The warning and alert rules on hand-built cases, in batch and on a stream."""

from __future__ import annotations

import os
import tempfile
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from rackwatch.plans import monitoring
from rackwatch.sources import schemas
from rackwatch.sources.readings import typed_events
from rackwatch.streaming import jobs as sj
from tests.golden import expected_alerts, expected_warnings, golden_readings, golden_rows


def _utc(ts):
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def _warnings(df):
    return sorted((r.rack_id, _utc(r.ts), r.avg_temperature) for r in df.collect())


def _alerts(df):
    return sorted((r.rack_id, _utc(r.ts)) for r in df.collect())


def test_golden_totals():
    assert len(golden_rows()) == 58
    assert len(expected_warnings()) == 21
    assert len(expected_alerts()) == 7


@pytest.mark.parametrize("bucket_seconds", [None, 1.0, 3.7, 12.5, 3600.0])
def test_golden_batch_any_bucket_width(spark, bucket_seconds):
    typed = typed_events(golden_readings(spark))
    flags = monitoring.cascade(typed, bucket_seconds=bucket_seconds)
    assert _warnings(flags) == expected_warnings()
    assert _alerts(monitoring.alerts(flags)) == expected_alerts()
    only = monitoring.temperature_warnings(typed, bucket_seconds=bucket_seconds)
    assert _warnings(only) == expected_warnings()


def test_golden_copies_count_once(spark):
    readings = golden_readings(spark)
    doubled = readings.unionByName(readings).unionByName(readings.where(F.col("rack_id") == 2))
    flags = monitoring.cascade(typed_events(doubled), bucket_seconds=2.0)
    assert _warnings(flags) == expected_warnings()
    assert _alerts(monitoring.alerts(flags)) == expected_alerts()


def test_time_shift_moves_only_times(spark):
    shifted = golden_readings(spark).withColumn("ts", F.col("ts") + F.expr("INTERVAL 3 DAYS 7 HOURS 0.123456 SECONDS"))
    flags = monitoring.cascade(typed_events(shifted), bucket_seconds=5.0)
    got = _warnings(flags)
    assert [(r, m) for r, _, m in got] == [(r, m) for r, _, m in expected_warnings()]


def _write_files(spark, rows, folder, base_mtime):
    """One Parquet file per list of rows, oldest first."""
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(rows):
        tmp = tempfile.mkdtemp(prefix="rackwatch-chunk-")
        spark.createDataFrame(chunk, schemas.RACK_READINGS).coalesce(1).write.mode("overwrite").parquet(tmp + "/d")
        src = [f for f in os.listdir(tmp + "/d") if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"{base_mtime + i:012d}.parquet")
        os.replace(os.path.join(tmp, "d", src), target)
        os.utime(target, (base_mtime + i, base_mtime + i))


def test_golden_stream_split_reordered_and_restarted(spark):
    rows = golden_rows()
    from tests.golden import at

    cut = at(2.5)
    first = [r for r in rows if r[2] < cut][::-1]
    second = [r for r in rows if r[2] >= cut][::-1]
    work = tempfile.mkdtemp(prefix="rackwatch-stream-")
    feed, out, ckpt = work + "/feed", work + "/out", work + "/ckpt"
    _write_files(spark, [first], feed, 1_000)
    raw = sj.read_stream(spark, feed, schemas.RACK_READINGS)
    sj.await_all(sj.start_rack_monitoring(raw, out, ckpt, text_dir=work + "/text"))
    # Stop after the first file, then resume from the checkpoint with the rest.
    _write_files(spark, [second], feed, 2_000)
    raw = sj.read_stream(spark, feed, schemas.RACK_READINGS)
    sj.await_all(sj.start_rack_monitoring(raw, out, ckpt, text_dir=work + "/text"))
    warnings = sj.read_sink(spark, out + "/warnings", sj.FLAGS_SCHEMA)
    alerts = sj.read_sink(spark, out + "/alerts", sj.ALERTS_SCHEMA)
    assert _warnings(warnings) == expected_warnings()
    assert _alerts(alerts) == expected_alerts()
    printed = spark.read.text(work + "/text/alerts/batch=*").collect()
    assert sorted(r.value for r in printed) == sorted(f"TemperatureAlert({r})" for r, _ in expected_alerts())
    assert spark.read.text(work + "/text/warnings/batch=*").count() == len(expected_warnings())


@pytest.mark.parametrize("bucket_seconds", [None, 0.7, 5.0])
def test_golden_carry_strategy(spark, bucket_seconds):
    readings = golden_readings(spark)
    doubled = readings.unionByName(readings.where(F.col("rack_id") == 9))
    flags = monitoring.cascade(typed_events(doubled), bucket_seconds=bucket_seconds, strategy="carry")
    assert _warnings(flags) == expected_warnings()
    assert _alerts(monitoring.alerts(flags)) == expected_alerts()


def test_very_narrow_buckets_give_the_same_matches(spark):
    typed = typed_events(golden_readings(spark))
    assert _warnings(monitoring.cascade(typed, bucket_seconds=0.1)) == expected_warnings()
    assert monitoring.cascade(typed, bucket_seconds=0.1, strategy="carry").count() == len(expected_warnings())
