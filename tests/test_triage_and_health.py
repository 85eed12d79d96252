"""Alert triage and message health on hand-worked cases made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from rackwatch.plans import triage
from rackwatch.plans.feed_health import feed_health
from rackwatch.sources import schemas
from tests.golden import at


def test_alerts_show_the_last_voltage_and_racks_alerting_nearby(spark):
    nan = float("nan")
    alerts = [
        (1, 1000, 10), (1, 1100, 11), (2, 1100, 12), (3, 1299.999, 13), (3, 1300, 14), (4, 1400, 15), (1, 1400, 16), (5, 1400, 17), (9, 1400, 18)
    ]
    flags = spark.createDataFrame([(r, at(t), s, 100.0 + s, True) for r, t, s in alerts], schemas.WARNING_FLAGS)
    power = [(1, 0, 1, 230.0), (1, 999, 2, nan), (1, 1000, 9, 229.0), (1, 1100, 20, 1.0), (2, 1200, 3, 5.0), (3, 1, 4, None)]
    readings = spark.createDataFrame(
        [(r, at(t), s, "power", v) for r, t, s, v in power], "rack_id long, ts timestamp, seq long, kind string, voltage double"
    )
    places = [(1, "north", "a"), (2, "north", "a"), (3, "north", "b"), (4, "north", None), (5, "south", "a")]
    racks = spark.createDataFrame([(r, site, hall, 1, 1, f"r{r}", at(0)) for r, site, hall in places], schemas.RACKS)
    for width in (None, 3.0):
        found = triage.alert_triage(flags, readings, racks, bucket_seconds=width).collect()
        assert sorted((r.seq, r.voltage, r.site_racks, r.hall_racks) for r in found) == [
            (10, 229.0, 0, 0),
            (11, 229.0, 1, 1),
            (12, None, 1, 1),
            # Rack 1 alerted 199.999 s before, rack 2 too.
            (13, None, 2, 0),
            (14, None, 2, 0),
            # Rack 2's alert is exactly 5 minutes old and no longer counts.
            (15, None, 2, None),
            (16, 1.0, 2, 0),
            (17, None, 0, 0),
        ]


def test_message_health_counts_each_offset_once(spark):
    rows = [
        (0, 1, at(3600), None, at(3599)), (1, 2, at(3500), None, at(3100)), (1, 2, at(3500), None, at(3100)),
        (2, 1, at(3700), None, at(3701)), (3, 2, at(3400.5), "not_json", None), (4, 1, at(3701), None, at(3401)),
    ]
    parsed = spark.createDataFrame(rows, "msg_offset long, partition_id int, received_at timestamp, reason string, _ts timestamp")
    for offsets in (1, 2, 1_000_000):
        found = feed_health(parsed, range_offsets=offsets).withColumn("hour", F.hour("hour")).orderBy("partition_id")
        assert [tuple(r)[:1] + tuple(r)[2:] for r in found.collect()] == [(1, 3, 0, 0, 0, 1, 0.0), (2, 2, 1, 1, 1, 0, 299.5)]
