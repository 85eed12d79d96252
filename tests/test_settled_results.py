"""Late corrections, combined feeds, reconciliation and stored results, on hand-worked cases made up for the tests."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from rackwatch import jobs
from rackwatch.plans import combined, corrections, monitoring, patterns, reconciliation, sweep, validation
from rackwatch.plans.reports import alert_summary
from rackwatch.profiles import Profile
from rackwatch.session import job_dir
from rackwatch.sources import schemas
from rackwatch.sources.readings import typed_events
from tests.golden import at, golden_readings


def _reading(seq, rack, time, temperature, delay=0.0):
    kind = "power" if temperature is None else "temperature"
    return seq, rack, at(time), at(time + delay), kind, temperature, None


LATE = 301.0


def _late_readings(spark):
    rows = [
        # Rack 1: a late hot reading completes two warnings.
        _reading(1, 1, 100, 110.0), _reading(2, 1, 108, 120.0, LATE), _reading(3, 1, 116, 130.0),
        # Rack 2: a late cool reading breaks the second of two warnings; without it that one alerted.
        _reading(4, 2, 100, 100.0), _reading(5, 2, 101, 110.0), _reading(6, 2, 102, 90.0, LATE), _reading(7, 2, 103, 120.0),
        # Rack 3: a late reading between two hot ones changes the mean and ends a pair of warnings.
        _reading(8, 3, 200, 100.0), _reading(9, 3, 203, 104.0, LATE), _reading(10, 3, 204, 110.0),
        # Rack 4 has a late reading that changes nothing, rack 5 none.
        _reading(11, 4, 0, None, LATE), _reading(12, 5, 0, 100.0), _reading(13, 5, 1, 101.0),
    ]
    return spark.createDataFrame(rows + rows[1:2], schemas.RACK_READINGS)


def test_late_corrections_turn_the_live_result_into_the_full_one(spark):
    readings = _late_readings(spark)
    typed = typed_events(readings, keep=("ingest_ts",))
    changes = corrections.late_corrections(corrections.readings_near_late_ones(typed)).persist()
    assert sorted((r.seq, r.change, r.live_avg_temperature, r.live_is_alert, r.avg_temperature, r.is_alert) for r in changes.collect()) == [
        (2, "add", None, None, 115.0, False),
        (3, "add", None, None, 125.0, True),
        (7, "withdraw", 115.0, True, None, None),
        (9, "add", None, None, 102.0, False),
        (10, "update", 105.0, False, 107.0, True),
    ]
    live = monitoring.monitor_flags(monitoring.cascade(validation.on_time_readings(readings)))
    full = monitoring.monitor_flags(monitoring.cascade(typed))
    once = corrections.corrected(live, changes)
    assert sorted(once.collect()) == sorted(full.collect())
    assert sorted(corrections.corrected(once, changes).collect()) == sorted(full.collect())
    on_time = corrections.readings_near_late_ones(typed.where("seq > 11"))
    assert corrections.late_corrections(on_time).count() == 0


def test_both_feeds_form_one_sequence(spark):
    def feed(*rows):
        made = [(rack, at(time), at(arrival), seq, "temperature", value) for rack, time, arrival, seq, value in rows]
        return spark.createDataFrame(made, "rack_id long, ts timestamp, arrival timestamp, seq long, kind string, temperature double")

    readings = feed((1, 0, 0, 1, 100.0), (1, 4, 4, 2, 104.0), (2, 0, 5, 3, 100.0), (2, 0, 5, 3, 100.0), (3, 0, 9, 4, 100.0))
    # Equal offsets in both feeds; on rack 2 equal times and arrivals; on rack 3 an earlier arrival at the same time.
    messages = feed((1, 2, 2, 1, 90.0), (1, 5, 5, 2, 106.0), (2, 0, 5, 1, 110.0), (3, 0, 8, 4, 120.0))
    for strategy in ("copies", "carry"):
        found = combined.combined_flags(readings, messages, strategy=strategy).collect()
        assert sorted((r.rack_id, r.feed, r.seq, r.avg_temperature, r.is_alert) for r in found) == [
            (1, "messages", 2, 105.0, False),
            (2, "messages", 1, 105.0, False),
            (3, "readings", 4, 110.0, False),
        ]


def test_warnings_of_one_time_pair_up_in_order(spark):
    columns = "rack_id long, ts timestamp, seq long, avg_temperature double"
    nan = float("nan")
    published = [(1, at(0), 5, 100.0), (1, at(0), 7, 101.0), (1, at(0), 7, 101.0), (2, at(0), 8, None), (3, at(0), 9, nan), (4, at(1), 10, 100.0005)]
    recomputed = [(1, at(0), 1, 100.0), (1, at(0), 2, 101.5), (1, at(0), 3, 102.0), (2, at(0), 4, 100.0), (3, at(0), 5, 100.0), (4, at(1), 6, 100.0), (4, at(2), 7, 100.0)]
    extra = [(5, at(0), 11, None)]
    found = reconciliation.reconcile(spark.createDataFrame(published + extra, columns), spark.createDataFrame(recomputed, columns))
    assert sorted((r.rack_id, r.nth, r.status) for r in found.collect()) == [
        (1, 2, "different"), (1, 3, "missing"), (2, 1, "different"), (3, 1, "different"), (4, 1, "missing"), (5, 1, "extra")
    ]


def test_reruns_replace_results_and_hours_refresh_alone(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _ in range(2):
        result = jobs.monitor_flags(spark, source)
    stored = spark.read.option("recursiveFileLookup", "true").parquet(job_dir(spark, "monitor_flags", source) + "/warnings")
    assert stored.count() == stored.select("seq").distinct().count() == result.count() > 0

    data = str(tmp_path)
    for name in ("rack_readings", "racks"):
        shutil.copy(f"{source}/{name}.parquet", data)
    before = {r.seq: r for r in jobs.hourly_incremental_backfill(spark, data).collect()}
    hour = min(before.values(), key=lambda r: r.ts).ts.replace(minute=0, second=0, microsecond=0)
    # All readings become cool, but only one hour is refreshed.
    cool = spark.read.parquet(f"{source}/rack_readings.parquet").withColumn("temperature", F.lit(20.0))
    changed = tempfile.mkdtemp(prefix="rackwatch-cool-")
    cool.coalesce(1).write.parquet(changed + "/out")
    part = next(f for f in os.listdir(changed + "/out") if f.endswith(".parquet"))
    os.replace(f"{changed}/out/{part}", f"{data}/rack_readings.parquet")
    after = {r.seq: r for r in jobs.hourly_incremental_backfill(spark, data, [hour.astimezone()]).collect()}
    assert after == {seq: r for seq, r in before.items() if r.ts.replace(minute=0, second=0, microsecond=0) != hour}
    assert 0 < len(after) < len(before)


def test_pattern_reports_on_the_hand_built_racks(spark):
    typed = typed_events(golden_readings(spark))

    def by_rack(df):
        return {r.rack_id: r["count"] for r in df.where("rack_id IN (3, 6, 8, 9, 10, 11)").groupBy("rack_id").count().collect()}

    # Rack 6 has gaps of exactly 10 s and of 9.999 s, rack 9 gaps of 18 and 19 s.
    assert by_rack(patterns.pairs_within(typed, 10.0)) == {3: 2, 6: 1, 8: 5, 9: 5, 10: 7, 11: 4}
    # Only rack 11 has three hot readings in a row among these.
    assert by_rack(patterns.three_hot_readings(typed)) == {11: 1}
    assert by_rack(patterns.custom_sequence_matches(typed, patterns.power_then_hot(), 10.0)) == {3: 1, 10: 2, 11: 1}
    swept = sweep.sweep_flags(typed.where("rack_id = 1"), {"low": Profile(100.0, 10.0, 20.0), "high": Profile(102.0, 10.0, 20.0)})
    assert [r.profile for r in swept.collect()] == ["low"]


def test_published_warnings_and_the_summary(spark):
    columns = "rack_id long, ts timestamp, seq long, avg_temperature double"
    warnings = [(1, at(0), 1, 100.0), (1, at(19.999), 2, 101.0), (1, at(39.999), 3, 102.0), (1, at(40), 4, 101.5), (2, at(1), 5, 100.0), (1, at(40), 4, 101.5)]
    pairs = monitoring.feed_pairs(spark.createDataFrame(warnings, columns))
    assert sorted((r.seq, r.prev_seq) for r in monitoring.warning_pairs(pairs).collect()) == [(2, 1), (4, 3)]
    assert [r.seq for r in monitoring.alerts(pairs).collect()] == [2]
    racks = spark.createDataFrame([(1, "north", "a", 1, 1, "r1", at(0))], schemas.RACKS)
    (row,) = alert_summary(monitoring.monitor_flags(pairs), racks).collect()
    assert (row.site, row.hall, row.warnings, row.alerts, row.alerting_racks) == ("north", "a", 4, 1, 1)
