"""Adapter from a generic events table to rack telemetry.

Each user becomes a rack and each event a reading, so that the same matching
rules can be tried on any event log. Click, view and error events become
temperature readings; every other event, including one with no type, becomes
a power reading, so it still breaks runs of hot readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Event types read as temperature readings, compared exactly (case and spaces count).
TEMPERATURE_EVENT_TYPES = ("click", "view", "error")

# Tie-break after (ts, seq) among distinct events of one user: kind, then value
# (nulls first), then the remaining raw columns so that equal rows sit together.
EVENT_ORDER = ("seq", "kind", "_value", "event_type", "props")


def events_as_readings(events: DataFrame) -> DataFrame:
    """Events with user and time set, as readings; whole-row copies are not yet removed.

    Columns: rack_id, ts (TIMESTAMP_NTZ), seq, kind, temperature, voltage,
    plus ``_value``, event_type and props, which order and de-duplicate rows.
    """
    is_temp = F.coalesce(F.col("event_type").isin(*TEMPERATURE_EVENT_TYPES), F.lit(False))
    return events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("user_id").alias("rack_id"),
        "ts",
        F.col("event_id").alias("seq"),
        F.when(is_temp, F.lit("temperature")).otherwise(F.lit("power")).alias("kind"),
        F.when(is_temp, F.col("value")).alias("temperature"),
        F.when(~is_temp, F.col("value")).alias("voltage"),
        F.col("value").alias("_value"),
        "event_type",
        "props",
    )


def events_telemetry(events: DataFrame) -> DataFrame:
    """One telemetry row per distinct event row with user and time set."""
    return (
        events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .dropDuplicates()
        .transform(events_as_readings)
        .select("rack_id", "ts", "seq", "kind", "temperature", "voltage")
    )
