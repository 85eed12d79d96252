"""Triage of alerts: is one rack, its power supply or the cooling of the room at fault?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackwatch.functions.predicates import POWER
from rackwatch.functions.timecols import floor_div, seconds_to_micros
from rackwatch.operators.contiguity import DEFAULT_BUCKET_SECONDS, Frame, home_rows, with_latest_mark
from rackwatch.operators.membership import BROADCAST_KEY_LIMIT


def with_last_voltage(alerts: DataFrame, readings: DataFrame, bucket_seconds: float | None = None) -> DataFrame:
    """Adds voltage and voltage_ts: the rack's latest known voltage before each alert, however old.

    ``readings`` are typed events. Power readings and alerts form one sequence per
    rack, in time buckets that pass their last voltage on.
    """
    known = (F.col("kind") == POWER) & F.col("voltage").isNotNull() & ~F.isnan("voltage")
    power = readings.where(known).select("rack_id", "ts", "seq", F.struct("voltage", "ts").alias("power"))
    rows = alerts.withColumn("is_alert", F.lit(True)).unionByName(power, allowMissingColumns=True)
    marked = with_latest_mark(rows, Frame("rack_id", "ts", ("seq",)), F.col("power"), "last", bucket_seconds=bucket_seconds)
    return home_rows(marked.where("is_alert")).select(
        *alerts.columns, F.col("last.voltage").alias("voltage"), F.col("last.ts").alias("voltage_ts")
    )


def with_racks_alerting_nearby(alerts: DataFrame, seconds: float) -> DataFrame:
    """Adds site_racks and hall_racks: other racks there with an alert at most just under ``seconds`` before, or at once.

    A rack counts from each alert until ``seconds`` later or its next alert, so never
    twice at a time; running sums of these changes give the counts. Sites are cut into
    time buckets, and an alert that still counts in the next bucket is copied there.
    """
    span = seconds_to_micros(seconds)
    width = max(span, seconds_to_micros(DEFAULT_BUCKET_SECONDS))
    at = F.unix_micros("ts")
    buckets = F.sequence(floor_div(at, width), floor_div(at + F.lit(span - 1), width))
    dealt = alerts.select("*", at.alias("_at"), F.posexplode(buckets).alias("_copy", "_bucket"))
    following = F.lead("_at").over(Window.partitionBy("rack_id", "_bucket").orderBy("_at", "seq"))
    changes = F.array(
        F.struct(F.col("_at").alias("at"), F.lit(1).alias("change")),
        F.struct(F.least(F.col("_at") + F.lit(span), following).alias("at"), F.lit(-1).alias("change")),
    )
    changed = dealt.withColumn("_changes", changes).select("*", F.inline("_changes"))

    def others(*place: str):
        upto = Window.partitionBy(*place, "_bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("change").over(upto) - 1

    counted = changed.withColumn("site_racks", others("site")).withColumn("hall_racks", others("site", "hall"))
    return counted.where("_copy = 0 AND change = 1").select(
        *alerts.columns, "site_racks", F.when(F.col("hall").isNotNull(), F.col("hall_racks")).alias("hall_racks")
    )


def alert_triage(
    flags: DataFrame,
    readings: DataFrame,
    racks: DataFrame,
    seconds: float = 300.0,
    bucket_seconds: float | None = None,
    limit: int = BROADCAST_KEY_LIMIT,
) -> DataFrame:
    """Every alert of a registered rack with its place, last known voltage and the other racks alerting nearby.

    ``flags`` is the monitoring result and ``readings`` the typed events behind it.
    Later readings never change a row. A rack without a hall has no hall_racks.
    """
    place = racks.select("rack_id", "site", "hall", "label").distinct()
    if place.count() <= limit:
        place = F.broadcast(place)
    alerts = flags.where("is_alert").select("rack_id", "ts", "seq", "avg_temperature").join(place, "rack_id")
    return with_racks_alerting_nearby(with_last_voltage(alerts, readings, bucket_seconds), seconds).select(
        "rack_id", "ts", "seq", "avg_temperature", "site", "hall", "label", "voltage", "voltage_ts", "site_racks", "hall_racks"
    )
