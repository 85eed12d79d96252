"""Stream forms give the batch results: arrival-time monitoring, the alert stage, message ingest."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rackwatch.plans import monitoring
from rackwatch.plans.validation import is_late
from rackwatch.sources import messages as msg
from rackwatch.sources import schemas
from rackwatch.sources.readings import typed_events
from rackwatch.sources.tables import read_messages, read_rack_readings, read_warning_feed, table_path
from rackwatch.streaming import jobs as sj
from tests.golden import at, golden_rows


def _data(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _slices(spark, df, order, slices):
    """Writes ``df`` as files of consecutive ``order`` values, oldest first."""
    work = tempfile.mkdtemp(prefix="rackwatch-feed-")
    df.repartitionByRange(slices, order).sortWithinPartitions(order).write.parquet(work + "/parts")
    os.makedirs(work + "/feed")
    for i, f in enumerate(sorted(f for f in os.listdir(work + "/parts") if f.endswith(".parquet"))):
        os.replace(f"{work}/parts/{f}", f"{work}/feed/{i:05d}.parquet")
        os.utime(f"{work}/feed/{i:05d}.parquet", (1_000 + i, 1_000 + i))
    return work


def _repeat_last_batch(checkpoint):
    """Forgets that the last micro-batch was finished, as when a job dies right after writing its output."""
    commits = [f for f in os.listdir(checkpoint + "/commits") if f.isdigit()]
    os.remove(f"{checkpoint}/commits/{max(commits, key=int)}")
    if os.path.exists(f"{checkpoint}/commits/.{max(commits, key=int)}.crc"):
        os.remove(f"{checkpoint}/commits/.{max(commits, key=int)}.crc")


def _run_in_pieces(work, start, stops, repeat=True):
    """Runs a stream over ever more of the feed files, stopping after each number of files in ``stops``."""
    files = sorted(os.listdir(work + "/feed"))
    os.makedirs(work + "/live")
    done = 0
    for stop in [*stops, len(files)]:
        for f in files[done:stop]:
            os.link(f"{work}/feed/{f}", f"{work}/live/{f}")
        start(work + "/live")
        done = stop
        if repeat:
            _repeat_last_batch(work + "/ckpt")
            start(work + "/live")


def test_arrival_stream_equals_batch(spark):
    readings = read_rack_readings(spark, table_path(_data("sf0.001"), "rack_readings"))
    work = _slices(spark, readings, "seq", 4)

    def start(folder):
        raw = sj.read_stream(spark, folder, schemas.RACK_READINGS)
        sj.await_all(sj.start_arrival_monitoring(raw, work + "/out", work + "/ckpt", state_partitions=2))

    _run_in_pieces(work, start, [1, 3])
    streamed = sj.read_sink(spark, work + "/out/warnings", sj.FLAGS_SCHEMA)
    batch = monitoring.monitor_flags(
        monitoring.cascade(typed_events(readings, time="ingest_ts"), time="ingest_ts"), time="ingest_ts"
    ).withColumnRenamed("ingest_ts", "ts")
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert batch.count() > 0
    alerts = sj.read_sink(spark, work + "/out/alerts", sj.ALERTS_SCHEMA)
    assert sorted(alerts.collect()) == sorted(monitoring.alerts(batch).collect())


def test_arrival_matches_come_out_while_the_feed_is_quiet(spark):
    work = tempfile.mkdtemp(prefix="rackwatch-live-")
    out = work + "/out"
    os.makedirs(work + "/feed")
    raw = sj.read_stream(spark, work + "/feed", schemas.RACK_READINGS)
    query = sj.start_arrival_monitoring(raw, out, work + "/ckpt", available_now=False, state_partitions=2)
    try:
        # Two readings that arrive apart, without an event time, and then nothing more.
        for seq, temperature in ((1, 100.0), (2, 104.0)):
            row = (seq, 5, None, at(3.0 * seq), "temperature", temperature, None)
            spark.createDataFrame([row], schemas.RACK_READINGS).coalesce(1).write.mode("append").parquet(work + "/feed")
            query.processAllAvailable()
        found = sj.read_sink(spark, out + "/warnings", sj.FLAGS_SCHEMA).collect()
        assert [(r.rack_id, r.seq, r.avg_temperature, r.is_alert) for r in found] == [(5, 2, 102.0, False)]
    finally:
        query.stop()


def test_message_ingest_stream_stores_each_message_once_across_restarts(spark):
    messages = read_messages(spark, table_path(_data("odd"), "telemetry_messages"))
    # A third of the log partitions is read two hours behind the others.
    behind = F.when(F.col("partition_id") % 3 == 0, F.expr("received_at - INTERVAL 2 HOURS"))
    messages = messages.withColumn("received_at", F.coalesce(behind, "received_at"))
    work = _slices(spark, messages, "msg_offset", 4)
    files = sorted(os.listdir(work + "/feed"))
    # Start with half the files, stop, then resume with all of them.
    os.makedirs(work + "/live")
    for f in files[:2]:
        os.link(f"{work}/feed/{f}", f"{work}/live/{f}")
    raw = sj.read_stream(spark, work + "/live", schemas.TELEMETRY_MESSAGES)
    sj.await_all(sj.start_message_ingest(raw, work + "/telemetry", work + "/quarantine", work + "/ckpt"))
    for f in files[2:]:
        os.link(f"{work}/feed/{f}", f"{work}/live/{f}")
    raw = sj.read_stream(spark, work + "/live", schemas.TELEMETRY_MESSAGES)
    sj.await_all(sj.start_message_ingest(raw, work + "/telemetry", work + "/quarantine", work + "/ckpt"))
    got = spark.read.parquet(work + "/telemetry").drop("batch", "hour", "partition_id")
    expected = msg.ingest_messages(messages)
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
    rejected = spark.read.parquet(work + "/quarantine").drop("batch", "hour")
    assert got.count() + rejected.count() == messages.select("msg_offset").distinct().count()
    assert sorted(rejected.collect()) == sorted(msg.quarantine_messages(messages).select(*rejected.columns).collect())


@pytest.mark.parametrize("table, folder, stops", [("telemetry_messages", "odd", [2]), ("gateway_messages", "sf0.01", [1, 2, 4])])
def test_message_monitoring_is_the_same_wherever_it_stops(spark, table, folder, stops):
    messages = read_messages(spark, table_path(_data(folder), table))
    work = _slices(spark, messages, "msg_offset", 5)

    def start(folder):
        raw = sj.read_stream(spark, folder, schemas.TELEMETRY_MESSAGES)
        sj.await_all(sj.start_message_monitoring(raw, work + "/out", work + "/quarantine", work + "/ckpt"))

    _run_in_pieces(work, start, stops)
    streamed = sj.read_sink(spark, work + "/out/warnings", sj.FLAGS_SCHEMA)
    readings = msg.valid_readings(msg.parse_messages(messages))
    on_time = readings.where(~is_late("received_at", "ts", 300.0))
    batch = monitoring.monitor_flags(monitoring.cascade(on_time))
    assert sorted(streamed.collect()) == sorted(batch.collect())
    alerts = sj.read_sink(spark, work + "/out/alerts", sj.ALERTS_SCHEMA)
    assert sorted(alerts.collect()) == sorted(monitoring.alerts(batch).collect())
    rejected = spark.read.parquet(work + "/quarantine").select("msg_offset", "reason")
    assert sorted(rejected.collect()) == sorted(msg.quarantine_messages(messages).select("msg_offset", "reason").collect())


def test_clocks_ahead_and_partitions_behind_change_no_other_rack(spark):
    hour = 3600.0

    def row(seq, rack, time, arrived, temperature=110.0):
        return seq, rack, at(time), at(arrived), "temperature", temperature, None

    slices = [
        [row(1, 1, 0, 1), row(2, 2, 3 * hour, 2)],  # rack 2 sends a time three hours ahead
        [row(3, 1, 5, 6, 120.0), row(4, 2, 10, 11), row(5, 3, hour, hour)],
        [row(6, 3, hour + 4, hour + 4), row(7, 4, 100, 101), row(8, 1, 9, 400)],  # rack 4 is read an hour behind; 8 is late
        [row(9, 4, 104, 105), row(10, 2, 15, 16, 130.0), row(11, 1, 12, 401, 90.0)],
    ]
    work = tempfile.mkdtemp(prefix="rackwatch-clocks-")
    for rows in slices:
        spark.createDataFrame(rows, schemas.RACK_READINGS).coalesce(1).write.mode("append").parquet(work + "/feed")
        raw = sj.read_stream(spark, work + "/feed", schemas.RACK_READINGS)
        sj.await_all(sj.start_rack_monitoring(raw, work + "/out", work + "/ckpt"))
    found = sj.read_sink(spark, work + "/out/warnings", sj.FLAGS_SCHEMA).collect()
    assert sorted((r.rack_id, r.seq, r.avg_temperature) for r in found) == [(1, 3, 115.0), (2, 10, 120.0), (3, 6, 110.0), (4, 9, 110.0)]


def test_feed_alert_stream_restarts_without_duplicates(spark):
    feed = read_warning_feed(spark, table_path(_data("odd"), "warning_feed"))
    work = _slices(spark, feed, "seq", 4)

    def start(folder):
        raw = sj.read_stream(spark, folder, schemas.WARNING_FEED)
        sj.await_all(sj.start_feed_alerts(raw, work + "/out", work + "/ckpt"))

    _run_in_pieces(work, start, [2])
    streamed = sj.read_sink(spark, work + "/out/alerts", sj.ALERTS_SCHEMA)
    on_time = feed.where(F.unix_micros("ingest_ts") - F.unix_micros("ts") <= 300_000_000)
    batch = monitoring.alerts(monitoring.feed_pairs(on_time))
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert streamed.count() > 0


def test_state_partitions_apply_to_the_query_only(spark):
    work = tempfile.mkdtemp(prefix="rackwatch-parts-")
    spark.createDataFrame(golden_rows(), schemas.RACK_READINGS).coalesce(1).write.parquet(work + "/feed")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    raw = sj.read_stream(spark, work + "/feed", schemas.RACK_READINGS)
    query = sj.start_arrival_monitoring(raw, work + "/out", work + "/ckpt", state_partitions=3)
    sj.await_all(query)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3
