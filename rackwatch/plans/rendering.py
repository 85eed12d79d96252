"""Printed records of events, warnings and alerts, and the text sinks that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.operators.copies import drop_redelivered
from rackwatch.functions.render import alert_line, event_line, warning_line


def rendered_events(typed: DataFrame) -> DataFrame:
    """seq and the event's printed record, one row per distinct seq."""
    lines = typed.select(
        "seq", event_line(F.col("rack_id"), F.col("kind"), F.col("temperature"), F.col("voltage")).alias("line")
    )
    return drop_redelivered(lines)


def rendered_results(flags: DataFrame) -> DataFrame:
    """One warning line per warning and one alert line per alert.

    ``flags`` is the monitoring result (one row per warning with is_alert),
    so both record kinds come from one computation.
    """
    warning = F.struct(F.lit("warning").alias("record"), warning_line(F.col("rack_id"), F.col("avg_temperature")).alias("line"))
    alert = F.struct(F.lit("alert").alias("record"), alert_line(F.col("rack_id")).alias("line"))
    lines = F.when(F.col("is_alert"), F.array(warning, alert)).otherwise(F.array(warning))
    return flags.select("rack_id", "ts", "seq", F.inline(lines))


def write_text_sinks(lines: DataFrame, warnings_dir: str, alerts_dir: str) -> None:
    """Writes warning lines and alert lines to two text folders, replacing them."""
    lines.where(F.col("record") == "warning").select("line").write.mode("overwrite").text(warnings_dir)
    lines.where(F.col("record") == "alert").select("line").write.mode("overwrite").text(alerts_dir)
