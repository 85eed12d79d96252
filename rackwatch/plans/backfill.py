"""Batch monitoring jobs that write their results.

Every job writes warnings (one row per warning, with ``is_alert``) and alerts
as separate tables from one computation: the alerts table is read from the
written warnings table, so the matching runs once and the written table cuts
the lineage. Writes replace earlier output, so a rerun never duplicates rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackwatch.functions.timecols import floor_div
from rackwatch.plans import monitoring
from rackwatch.plans.validation import quarantined_readings, registered
from rackwatch.profiles import DEFAULT_PROFILE, Profile
from rackwatch.session import match_strategy
from rackwatch.sources import schemas
from rackwatch.sources.readings import typed_events

FLAG_COLUMNS = ["rack_id", "ts", "seq", "avg_temperature", "is_alert"]


def write_results(flags: DataFrame, out_dir: str) -> DataFrame:
    """Writes ``out_dir``/warnings and ``out_dir``/alerts; returns the warnings table as written.

    The alerts table has the columns that identify a warning, without its mean.
    """
    spark = flags.sparkSession
    flags.write.mode("overwrite").parquet(f"{out_dir}/warnings")
    written = spark.read.schema(flags.schema).parquet(f"{out_dir}/warnings")
    written.where("is_alert").drop("avg_temperature", "is_alert").write.mode("overwrite").parquet(f"{out_dir}/alerts")
    return written


def registered_flags(
    readings: DataFrame,
    racks: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
    bucket_seconds: float | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Warnings with alert flags over usable readings of registered racks.

    Racks are independent, so leaving out an unregistered rack's readings
    equals dropping its results: the registry filter runs on the small result
    rather than on every reading.
    """
    strategy = strategy or match_strategy(readings.sparkSession)
    flags = monitoring.cascade(typed_events(readings), profile, bucket_seconds=bucket_seconds, strategy=strategy)
    return registered(monitoring.monitor_flags(flags), racks)


def rack_monitoring_backfill(
    readings: DataFrame,
    racks: DataFrame,
    out_dir: str,
    profile: Profile = DEFAULT_PROFILE,
    bucket_seconds: float | None = None,
) -> DataFrame:
    """Whole batch job: quarantine, warnings and alerts, all written under ``out_dir``."""
    quarantined_readings(readings, racks).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return write_results(registered_flags(readings, racks, profile, bucket_seconds), out_dir)


def _in_range(df: DataFrame, start: datetime, end: datetime, column: str = "ts") -> DataFrame:
    return df.where((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))


def range_flags(
    readings: DataFrame,
    racks: DataFrame,
    start: datetime,
    end: datetime,
    profile: Profile = DEFAULT_PROFILE,
    bucket_seconds: float | None = None,
) -> DataFrame:
    """Warnings completed in [start, end), identical to a full run restricted to it.

    Reads the lookback before ``start`` (an alert depends on less than the sum
    of both bounds of earlier event time) and nothing at or after ``end``; the
    time filter reaches the Parquet scan.
    """
    lookback = timedelta(seconds=profile.lookback_seconds)
    window = _in_range(readings, start - lookback, end)
    flags = registered_flags(window, racks, profile, bucket_seconds)
    return _in_range(flags, start, end)


def hour_label(hour: datetime) -> str:
    return hour.astimezone(timezone.utc).strftime("%Y%m%d%H")


def backfill_hour(
    readings: DataFrame,
    racks: DataFrame,
    table_dir: str,
    hour: datetime,
    profile: Profile = DEFAULT_PROFILE,
    bucket_seconds: float | None = None,
) -> None:
    """Recomputes one event-time hour and replaces that hour's partition of the table.

    The partition holds exactly the warnings completed in the hour, so the
    write is an upsert keyed by seq; rerunning an hour leaves the table
    unchanged, and hours can run in any order.
    """
    start = hour.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)
    flags = range_flags(readings, racks, start, start + timedelta(hours=1), profile, bucket_seconds)
    flags.select(*FLAG_COLUMNS).write.mode("overwrite").parquet(f"{table_dir}/hour={hour_label(start)}")


def event_hours(readings: DataFrame) -> list[datetime]:
    """The distinct event-time hours of usable readings: a small aggregate, one row per hour."""
    hour_us = 3_600_000_000
    hours = typed_events(readings).select(floor_div(F.unix_micros(F.col("ts")), hour_us).alias("h")).distinct()
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    return sorted(epoch + timedelta(hours=r.h) for r in hours.collect())


def read_hourly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return (
        spark.read.schema(schemas.WARNING_FLAGS)
        .option("basePath", table_dir)
        .parquet(f"{table_dir}/hour=*")
        .select(*FLAG_COLUMNS)
    )
