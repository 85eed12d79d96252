"""Operational reports over the monitoring result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.functions.timecols import floor_div
from rackwatch.operators.contiguity import Frame, home_rows, with_latest_mark
from rackwatch.operators.membership import BROADCAST_KEY_LIMIT

HOUR_US = 3_600_000_000


def alert_summary(flags: DataFrame, racks: DataFrame, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Warnings, alerts and alerting racks per site, hall and event-time hour.

    ``flags`` is the monitoring result; the inner join with the registry
    keeps registered racks only and brings their site and hall. The registry side
    is broadcast only when its row count is within ``limit``. Partial
    aggregation runs before the shuffle, so each task sends one row per
    (site, hall, hour) it saw.
    """
    place = racks.select("rack_id", "site", "hall")
    if place.count() <= limit:
        place = F.broadcast(place)
    hour = F.timestamp_micros(floor_div(F.unix_micros(F.col("ts")), HOUR_US) * F.lit(HOUR_US))
    return (
        flags.join(place, "rack_id")
        .groupBy("site", "hall", hour.alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("warnings"),
            F.count(F.when(F.col("is_alert"), F.lit(1))).alias("alerts"),
            F.count_distinct(F.when(F.col("is_alert"), F.col("rack_id"))).alias("alerting_racks"),
        )
    )


def warning_incidents(flags: DataFrame, bucket_seconds: float | None = None) -> DataFrame:
    """Sustained overheating: runs of linked warnings per rack.

    ``flags`` is the warning cascade (with ``prev_seq``). A warning without a
    previous warning within the alert bound starts an incident; each later
    warning linked to its predecessor belongs to the same incident. Output:
    rack_id, start_ts, start_seq, end_ts, warnings, alerts,
    peak_avg_temperature. The incident start is carried across time buckets,
    so a long incident never gathers its warnings in one task before the
    per-incident aggregation, which combines partial results.
    """
    frame = Frame("rack_id", "ts", ("seq",))
    starts = F.when(F.col("prev_seq").isNull(), F.struct(F.col("ts").alias("ts"), F.col("seq").alias("seq")))
    marked = with_latest_mark(
        flags.select("rack_id", "ts", "seq", "avg_temperature", "is_alert", "prev_seq"),
        frame,
        starts,
        "_start",
        bucket_seconds=bucket_seconds,
    )
    return (
        home_rows(marked)
        .groupBy("rack_id", F.col("_start.ts").alias("start_ts"), F.col("_start.seq").alias("start_seq"))
        .agg(
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("warnings"),
            F.count(F.when(F.col("is_alert"), F.lit(1))).alias("alerts"),
            F.max("avg_temperature").alias("peak_avg_temperature"),
        )
    )
