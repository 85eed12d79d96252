"""The watermark-only drop report against a plain loop over the log."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np

from rackwatch.plans.validation import watermark_drops
from rackwatch.sources import schemas

BASE = datetime(2026, 5, 4, tzinfo=timezone.utc)


def test_drops_equal_running_maximum_loop(spark):
    rng = np.random.default_rng(3)
    rows, latest = [], BASE
    for seq in range(1, 2001):
        # Made-up log: mostly on time, some readings minutes to an hour late.
        latest = latest + timedelta(milliseconds=int(rng.integers(0, 3000)))
        lag = timedelta(seconds=float(rng.choice([0.2, 1, 30, 400, 3600], p=[0.6, 0.2, 0.1, 0.07, 0.03])))
        ts = latest - lag
        rows.append((seq, int(rng.integers(1, 5)), ts, latest, "temperature", 90.0, None))
    df = spark.createDataFrame(rows, schemas.RACK_READINGS)
    expected, seen = [], None
    for seq, _, ts, _, _, _, _ in rows:
        if seen is not None and ts < seen - timedelta(minutes=5):
            expected.append(seq)
        seen = ts if seen is None else max(seen, ts)
    got = sorted(r.seq for r in watermark_drops(df, 300.0, ranges=7).collect())
    assert got == expected and len(expected) > 10
