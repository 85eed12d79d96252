"""Seeded random readings shaped like rack telemetry, checked against a plain loop."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from rackwatch.plans import monitoring, patterns
from rackwatch.sources import schemas
from rackwatch.sources.readings import typed_events
from tests import brute

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def make_rows(seed: int, n: int = 3000):
    """Made-up readings: a few racks, one of them hot and dense, with ties, copies and gaps."""
    rng = np.random.default_rng(seed)
    rows, seq = [], 0
    start_us = 1_777_852_800_000_000
    for _ in range(n):
        rack = int(rng.choice([1, 2, 3, 4, 7777], p=[0.1, 0.1, 0.1, 0.1, 0.6]))
        t_us = start_us + int(rng.integers(0, 1800)) * 1_000_000 + int(rng.choice([0, 0, 500_000, 999]))
        kind = "temperature" if rng.random() < 0.6 else "power"
        temp = float(np.round(rng.normal(100, 8), 1)) if kind == "temperature" else None
        if kind == "temperature" and rng.random() < 0.03:
            temp = float("nan")
        seq += 1
        rows.append((seq, rack, t_us, kind, temp))
        if rng.random() < 0.02:
            rows.append((seq, rack, t_us, kind, temp))
    return rows


def to_df(spark, rows):
    data = [
        (seq, rack, EPOCH + timedelta(microseconds=t), EPOCH + timedelta(microseconds=t), kind, temp, None if kind == "temperature" else 1.0)
        for seq, rack, t, kind, temp in rows
    ]
    return spark.createDataFrame(data, schemas.RACK_READINGS)


@pytest.mark.parametrize("seed,bucket_seconds", [(1, None), (2, 7.0), (3, 45.0), (4, 0.75)])
def test_cascade_equals_loop(spark, seed, bucket_seconds):
    rows = make_rows(seed)
    expected = brute.flags([(r, t, s, k, v) for s, r, t, k, v in rows])
    flags = monitoring.cascade(typed_events(to_df(spark, rows)), bucket_seconds=bucket_seconds)
    got = sorted(
        (r.rack_id, r.t, r.seq, r.avg_temperature, r.is_alert)
        for r in flags.select("rack_id", F.unix_micros("ts").alias("t"), "seq", "avg_temperature", "is_alert").collect()
    )
    assert got == expected
    assert len(expected) > 20


@pytest.mark.parametrize("bucket_seconds", [None, 5.0, 61.0])
def test_adjacent_pairs_equal_loop(spark, bucket_seconds):
    rows = make_rows(11, 1500)
    expected = brute.predecessors([(r, t, s, k, v) for s, r, t, k, v in rows])
    pairs = patterns.adjacent_pairs(typed_events(to_df(spark, rows)), bucket_seconds=bucket_seconds)
    got = sorted((r.rack_id, r.seq, r.prev_seq) for r in pairs.collect())
    assert got == expected


def test_other_racks_change_nothing(spark):
    rows = make_rows(5)
    base = monitoring.cascade(typed_events(to_df(spark, rows)), bucket_seconds=10.0).where("rack_id = 7777")
    noisy = rows + [(10_000 + i, 1, t, k, v) for i, (_, _, t, k, v) in enumerate(rows)]
    more = monitoring.cascade(typed_events(to_df(spark, noisy)), bucket_seconds=10.0).where("rack_id = 7777")
    assert sorted(base.collect()) == sorted(more.collect())


def test_every_alert_is_a_warning(spark):
    flags = monitoring.cascade(typed_events(to_df(spark, make_rows(6))))
    alerts = monitoring.alerts(flags)
    assert alerts.join(flags, ["rack_id", "ts", "seq"], "left_anti").count() == 0


@pytest.mark.parametrize("bucket_seconds", [None, 1.5, 20.0])
def test_incidents_equal_loop(spark, bucket_seconds):
    from rackwatch.plans.reports import warning_incidents

    rows = make_rows(21, 4000)
    expected = brute.incidents(brute.flags([(r, t, s, k, v) for s, r, t, k, v in rows]))
    flags = monitoring.cascade(typed_events(to_df(spark, rows)), bucket_seconds=bucket_seconds)
    got = sorted(
        (r.rack_id, r.s, r.start_seq, r.e, r.warnings, r.alerts, r.peak_avg_temperature)
        for r in warning_incidents(flags, bucket_seconds=bucket_seconds)
        .select(
            "rack_id",
            F.unix_micros("start_ts").alias("s"),
            "start_seq",
            F.unix_micros("end_ts").alias("e"),
            "warnings",
            "alerts",
            "peak_avg_temperature",
        )
        .collect()
    )
    assert got == expected
    assert any(g[4] > 3 for g in got)


@pytest.mark.parametrize("seed,bucket_seconds", [(7, None), (8, 0.5), (9, 4.0)])
def test_carry_strategy_equals_loop(spark, seed, bucket_seconds):
    rows = make_rows(seed)
    expected = brute.flags([(r, t, s, k, v) for s, r, t, k, v in rows])
    flags = monitoring.cascade(typed_events(to_df(spark, rows)), bucket_seconds=bucket_seconds, strategy="carry")
    got = sorted(
        (r.rack_id, r.t, r.seq, r.avg_temperature, r.is_alert)
        for r in flags.select("rack_id", F.unix_micros("ts").alias("t"), "seq", "avg_temperature", "is_alert").collect()
    )
    assert got == expected
