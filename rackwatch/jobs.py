"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes a session and the folder holding the tables
(``rack_readings.parquet``, ``racks.parquet``, ``telemetry_messages.parquet``,
``warning_feed.parquet``, ``gateway_messages.parquet``, ``gateway_warnings.parquet``,
``events.parquet``) and returns the job's result as a DataFrame. Jobs that write
tables put them under the session's output root (see ``rackwatch.session``), in a
folder that each rerun over the same tables replaces, and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackwatch.operators.copies import drop_redelivered
from rackwatch.plans import (
    backfill,
    combined,
    corrections,
    feed_health,
    monitoring,
    patterns,
    reconciliation,
    rendering,
    reports,
    sweep,
    triage,
    validation,
)
from rackwatch.plans.events_monitoring import events_flags, events_warnings
from rackwatch.profiles import DEFAULT_PROFILE, EVENTS_PROFILE
from rackwatch.session import (
    RANGE_END_CONF,
    RANGE_START_CONF,
    bucket_seconds,
    instant_setting,
    match_strategy,
    job_dir,
)
from rackwatch.sources import messages as msg
from rackwatch.sources.events import events_telemetry
from rackwatch.sources.readings import typed_events
from rackwatch.sources.schemas import WARNING_FLAGS
from rackwatch.sources.tables import (
    read_events,
    read_messages,
    read_rack_readings,
    read_racks,
    read_warning_feed,
    table_path,
)

# Default range of the time-range backfill: 02:00 to 04:00 UTC on 4 May 2026, half-open.
RANGE_START = datetime(2026, 5, 4, 2, 0, 0, tzinfo=timezone.utc)
RANGE_END = datetime(2026, 5, 4, 4, 0, 0, tzinfo=timezone.utc)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rack_readings(spark, table_path(data_dir, "rack_readings"))


def _racks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_racks(spark, table_path(data_dir, "racks"))


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_events(_readings(spark, data_dir))


def _flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.cascade(
        _typed(spark, data_dir), DEFAULT_PROFILE, bucket_seconds=bucket_seconds(spark), strategy=match_strategy(spark)
    )


# Readings and pattern steps


def telemetry_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable readings as typed temperature or power events, one per seq."""
    return patterns.distinct_readings(_typed(spark, data_dir))


def hot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable temperature readings at or above 100."""
    return patterns.hot_readings(_typed(spark, data_dir))


def adjacent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable reading with its rack's immediately preceding usable reading."""
    return patterns.adjacent_pairs(_typed(spark, data_dir), bucket_seconds=bucket_seconds(spark))


def pairs_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent reading pairs less than 10 s apart."""
    return patterns.pairs_within(_typed(spark, data_dir), 10.0, bucket_seconds=bucket_seconds(spark))


def hot_pair_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning-pattern matches with both readings kept whole."""
    return patterns.hot_pair_matches(_typed(spark, data_dir), bucket_seconds=bucket_seconds(spark))


def warning_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warning expanded into one row per matched reading."""
    matches = patterns.hot_pair_matches(_typed(spark, data_dir), bucket_seconds=bucket_seconds(spark))
    return patterns.warning_members(matches)


def three_hot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three consecutive hot readings within 10 s."""
    return patterns.three_hot_readings(_typed(spark, data_dir), bucket_seconds=bucket_seconds(spark))


def custom_sequence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hot reading right after a power reading, within 10 s."""
    return patterns.custom_sequence_matches(
        _typed(spark, data_dir), patterns.power_then_hot(), 10.0, bucket_seconds=bucket_seconds(spark)
    )


# Warnings and alerts


def temperature_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two adjacent hot readings less than 10 s apart: rack, time and mean."""
    return monitoring.temperature_warnings(_typed(spark, data_dir), DEFAULT_PROFILE, bucket_seconds=bucket_seconds(spark))


def warning_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warning with the rack's previous warning less than 20 s earlier."""
    return monitoring.warning_pairs(_flags(spark, data_dir))


def temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning pairs whose mean strictly rose."""
    return monitoring.alerts(_flags(spark, data_dir))


def monitor_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every warning once with its alert flag, delivered to a warnings and an alerts table."""
    out = job_dir(spark, "monitor_flags", data_dir)
    return backfill.write_results(monitoring.monitor_flags(_flags(spark, data_dir)), out)


def threshold_sweep_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings and alert flags under four profiles, in one pass."""
    return sweep.sweep_flags(_typed(spark, data_dir), bucket_seconds=bucket_seconds(spark))


# Whole jobs


def rack_monitoring_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, quarantine, match and write warnings and alerts of registered racks."""
    out = job_dir(spark, "rack_monitoring_backfill", data_dir)
    return backfill.rack_monitoring_backfill(
        _readings(spark, data_dir), _racks(spark, data_dir), out, bucket_seconds=bucket_seconds(spark)
    )


def hourly_incremental_backfill(spark: SparkSession, data_dir: str, hours: list[datetime] | None = None) -> DataFrame:
    """One run per event-time hour, latest first, each replacing its hour in one stored table.

    ``hours`` names those to refresh, by default all that have readings; other hours
    of the table stay as they are. Returns the whole table.
    """
    readings, racks = _readings(spark, data_dir), _racks(spark, data_dir)
    table = job_dir(spark, "hourly_incremental_backfill", data_dir) + "/warnings"
    hours = backfill.event_hours(readings) if hours is None else hours
    if not hours:
        return spark.createDataFrame([], WARNING_FLAGS)
    for hour in sorted(hours, reverse=True):
        backfill.backfill_hour(readings, racks, table, hour, bucket_seconds=bucket_seconds(spark))
    return backfill.read_hourly_table(spark, table)


def time_range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings and alert flags completed in [start, end).

    The range comes from ``spark.rackwatch.rangeStart`` and
    ``spark.rackwatch.rangeEnd`` (ISO-8601 instants), by default 02:00 to
    04:00 UTC on 4 May 2026.
    """
    start = instant_setting(spark, RANGE_START_CONF, RANGE_START)
    end = instant_setting(spark, RANGE_END_CONF, RANGE_END)
    return backfill.range_flags(
        _readings(spark, data_dir), _racks(spark, data_dir), start, end, bucket_seconds=bucket_seconds(spark)
    )


def rack_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings, alerts and alerting racks per site, hall and hour, for registered racks."""
    # The summary's join with the registry also keeps registered racks only.
    return reports.alert_summary(monitoring.monitor_flags(_flags(spark, data_dir)), _racks(spark, data_dir))


def warning_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of linked warnings per rack: start, end, size, alerts and peak mean."""
    return reports.warning_incidents(_flags(spark, data_dir), bucket_seconds=bucket_seconds(spark))


def alert_triage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert with its rack's place and last voltage, and how many other racks alert nearby."""
    flags = monitoring.monitor_flags(_flags(spark, data_dir))
    return triage.alert_triage(flags, _typed(spark, data_dir), _racks(spark, data_dir), bucket_seconds=bucket_seconds(spark))


def ingestion_time_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitoring rules with arrival time as the clock; warnings and alerts written apart."""
    typed = typed_events(_readings(spark, data_dir), time="ingest_ts")
    flags = monitoring.cascade(
        typed, DEFAULT_PROFILE, time="ingest_ts", bucket_seconds=bucket_seconds(spark), strategy=match_strategy(spark)
    )
    result = monitoring.monitor_flags(flags, time="ingest_ts").withColumnRenamed("ingest_ts", "ts")
    return backfill.write_results(result, job_dir(spark, "ingestion_time_monitoring", data_dir))


def late_reading_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings to add, withdraw or update once late readings are in.

    Writes the live result, the corrections, and the settled result that they lead to.
    """
    out = job_dir(spark, "late_reading_corrections", data_dir)
    width = bucket_seconds(spark)
    on_time = validation.on_time_readings(_readings(spark, data_dir))
    live = backfill.write_results(monitoring.monitor_flags(monitoring.cascade(on_time, bucket_seconds=width)), out + "/live")
    near = corrections.readings_near_late_ones(typed_events(_readings(spark, data_dir), keep=("ingest_ts",)))
    near.write.mode("overwrite").parquet(out + "/near_late_readings")
    near = spark.read.schema(near.schema).parquet(out + "/near_late_readings")
    changes = _write_table(corrections.late_corrections(near, bucket_seconds=width), data_dir, "late_reading_corrections", "corrections")
    backfill.write_results(corrections.corrected(live, changes), out + "/settled")
    return changes


def combined_feed_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings and alerts over the readings of both feeds together, written to two tables."""
    readings = typed_events(_readings(spark, data_dir), keep=("ingest_ts",)).withColumnRenamed("ingest_ts", "arrival")
    parsed = msg.valid_readings(msg.parse_messages(_messages(spark, data_dir))).withColumnRenamed("received_at", "arrival")
    flags = combined.combined_flags(readings, parsed, bucket_seconds=bucket_seconds(spark), strategy=match_strategy(spark))
    return backfill.write_results(flags, job_dir(spark, "combined_feed_monitoring", data_dir))


# Validation side outputs


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct unusable readings with the first failed check, written to a table."""
    quarantine = validation.quarantined_readings(_readings(spark, data_dir), _racks(spark, data_dir))
    return _write_table(quarantine, data_dir, "reading_quarantine", "quarantine")


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable readings that arrived more than 5 minutes after their event time, written to a side table."""
    return _write_table(validation.late_readings(_readings(spark, data_dir)), data_dir, "late_readings", "late")


# Rendering


def rendered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable reading as its printed event record."""
    return rendering.rendered_events(_typed(spark, data_dir))


def rendered_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed warning and alert records, also written as two text folders."""
    lines = rendering.rendered_results(_flags(spark, data_dir))
    out = job_dir(spark, "rendered_results", data_dir)
    table = f"{out}/lines"
    lines.write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    rendering.write_text_sinks(written, f"{out}/warnings_text", f"{out}/alerts_text")
    return written


# Published warnings


def _feed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_warning_feed(spark, table_path(data_dir, "warning_feed"))
    return monitoring.feed_pairs(feed, DEFAULT_PROFILE, bucket_seconds=bucket_seconds(spark))


def warning_feed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published warnings paired with the rack's previous one less than 20 s earlier."""
    return monitoring.warning_pairs(_feed_pairs(spark, data_dir))


def warning_feed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising-temperature alerts over published warnings, written to an alerts table."""
    return _write_table(monitoring.alerts(_feed_pairs(spark, data_dir)), data_dir, "warning_feed_alerts", "alerts")


def warning_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings that a gateway published against those recomputed from its messages: missing, extra and differing ones."""
    readings = msg.valid_readings(msg.parse_messages(_messages(spark, data_dir, "gateway_messages")))
    recomputed = monitoring.temperature_warnings(readings, DEFAULT_PROFILE, bucket_seconds=bucket_seconds(spark))
    published = read_warning_feed(spark, table_path(data_dir, "gateway_warnings"))
    return reconciliation.reconcile(published, recomputed)


# Message log


def _messages(spark: SparkSession, data_dir: str, table: str = "telemetry_messages") -> DataFrame:
    return read_messages(spark, table_path(data_dir, table))


def _write_table(df: DataFrame, data_dir: str, job: str, table: str) -> DataFrame:
    path = f"{job_dir(df.sparkSession, job, data_dir)}/{table}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def message_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagging, late, early, invalid and redelivered messages per partition and hour of arrival."""
    return feed_health.feed_health(msg.parse_messages(_messages(spark, data_dir, "gateway_messages")))


def telemetry_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages as typed readings, one per offset, written to a telemetry table."""
    return _write_table(msg.ingest_messages(_messages(spark, data_dir)), data_dir, "telemetry_message_ingest", "telemetry")


def telemetry_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid messages with the first rule they break, one per offset, written to a quarantine table."""
    return _write_table(
        msg.quarantine_messages(_messages(spark, data_dir)), data_dir, "telemetry_message_quarantine", "quarantine"
    )


def message_backfill_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings and alerts over every valid archived message; quarantine and results written."""
    out = job_dir(spark, "message_backfill_monitoring", data_dir)
    # Parse every body once into a staging table; both outputs read from it.
    staged = f"{out}/parsed"
    checked = msg.staged_messages(msg.parse_messages(_messages(spark, data_dir)))
    checked.write.mode("overwrite").partitionBy("status").parquet(staged)
    parsed = spark.read.schema(checked.schema).parquet(staged)
    drop_redelivered(msg.rejected_messages(parsed.where(F.col("status") == "rejected"))).write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    readings = msg.valid_readings(parsed.where(F.col("status") == "valid"))
    flags = monitoring.cascade(
        readings, DEFAULT_PROFILE, bucket_seconds=bucket_seconds(spark), strategy=match_strategy(spark)
    )
    return backfill.write_results(monitoring.monitor_flags(flags), out)


# Generic events table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, "events"))


def events_telemetry_adapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events as rack telemetry."""
    return events_telemetry(_events(spark, data_dir))


def events_scaled_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings over events: threshold 30, bound 12 h."""
    return events_warnings(_events(spark, data_dir), EVENTS_PROFILE)


def events_scaled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent event warnings less than 24 h apart."""
    flags = events_flags(_events(spark, data_dir), EVENTS_PROFILE, bucket_seconds(spark), match_strategy(spark))
    return monitoring.warning_pairs(flags)


def events_scaled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising-temperature alerts over events."""
    flags = events_flags(_events(spark, data_dir), EVENTS_PROFILE, bucket_seconds(spark), match_strategy(spark))
    return monitoring.alerts(flags)
