"""Settling a live result once late readings are in.

A live job leaves late readings out. A late reading can only change matches that
complete up to one lookback after it, so only the readings around it are matched
again, with and without the late ones. Comparing the two gives the warnings to add,
to withdraw and to update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.functions.timecols import floor_div, seconds_to_micros
from rackwatch.operators.membership import keep_members
from rackwatch.plans import monitoring
from rackwatch.plans.validation import DEFAULT_ALLOWED_LATENESS_SECONDS, is_late
from rackwatch.profiles import DEFAULT_PROFILE, Profile

ADD, WITHDRAW, UPDATE = "add", "withdraw", "update"


def readings_near_late_ones(
    readings: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
    allowed_lateness_seconds: float = DEFAULT_ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """The typed readings (with ingest_ts) that matches near late readings depend on.

    Time is cut into slots of one lookback. A late reading touches its own slot and
    the next one; matches there need the slot before as well. Columns: rack_id, ts, seq,
    kind, temperature, ``late``, and ``touched``, which marks the slots whose matches count.
    """
    slot = floor_div(F.unix_micros("ts"), seconds_to_micros(profile.lookback_seconds))
    place = F.struct("rack_id", slot.alias("slot"))
    late = is_late("ingest_ts", "ts", allowed_lateness_seconds)
    placed = readings.select("rack_id", "ts", "seq", "kind", "temperature", late.alias("late"), place.alias("place"))

    def slots(*steps: int) -> DataFrame:
        moved = [F.struct("place.rack_id", (F.col("place.slot") + step).alias("slot")) for step in steps]
        return placed.where("late").select(F.explode(F.array(*moved)).alias("place"))

    near = keep_members(placed, slots(-1, 0, 1), "place")
    touched = slots(0, 1).distinct().withColumn("touched", F.lit(True))
    return near.join(touched, "place", "left").drop("place").fillna(False, "touched")


def late_corrections(near: DataFrame, profile: Profile = DEFAULT_PROFILE, bucket_seconds: float | None = None) -> DataFrame:
    """One row for each warning that late readings change, given ``readings_near_late_ones``.

    ``change`` is add, withdraw or update. live_avg_temperature and live_is_alert are
    what the live job found, avg_temperature and is_alert what all readings give.
    """
    touched = near.where("touched").select("seq").distinct()

    def flags(readings: DataFrame) -> DataFrame:
        found = monitoring.monitor_flags(monitoring.cascade(readings, profile, bucket_seconds=bucket_seconds))
        return found.join(touched, "seq", "left_semi")

    live = flags(near.where("NOT late")).select(
        "rack_id", "ts", "seq", F.col("avg_temperature").alias("live_avg_temperature"), F.col("is_alert").alias("live_is_alert")
    )
    change = (
        F.when(F.col("live_is_alert").isNull(), ADD)
        .when(F.col("is_alert").isNull(), WITHDRAW)
        .when((F.col("avg_temperature") != F.col("live_avg_temperature")) | (F.col("is_alert") != F.col("live_is_alert")), UPDATE)
    )
    both = live.join(flags(near), ["rack_id", "ts", "seq"], "full").withColumn("change", change)
    return both.where("change IS NOT NULL").select(
        "rack_id", "ts", "seq", "change", "live_avg_temperature", "live_is_alert", "avg_temperature", "is_alert"
    )


def corrected(flags: DataFrame, corrections: DataFrame) -> DataFrame:
    """A stored result after the corrections. Applying them again changes nothing."""
    current = corrections.where(F.col("change") != WITHDRAW).select(flags.columns)
    return flags.join(corrections.select("seq"), "seq", "left_anti").select(flags.columns).unionByName(current)
