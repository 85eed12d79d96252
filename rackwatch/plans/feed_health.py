"""Health of a message log: what distorts live monitoring, by partition and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackwatch.functions.timecols import floor_div, seconds_to_micros
from rackwatch.plans.reports import HOUR_US

# Offsets that one task reads in order. Longer logs add ranges, each a single row of the summary.
RANGE_OFFSETS = 1_000_000


def with_read_lag(messages: DataFrame, range_offsets: int = RANGE_OFFSETS) -> DataFrame:
    """Adds ``lag_us``: how far a message's arrival lies behind the latest arrival up to its offset, in microseconds.

    The running maximum is taken within ranges of offsets; the maximum of all earlier
    ranges comes from a summary with one row for each.
    """
    ranged = messages.withColumn("_range", floor_div(F.col("msg_offset"), range_offsets))
    latest = ranged.groupBy("_range").agg(F.max("received_at").alias("_latest"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = latest.select("_range", F.max("_latest").over(earlier).alias("_before"))
    upto = Window.partitionBy("_range").orderBy("msg_offset")
    running = ranged.withColumn("_running", F.max("received_at").over(upto)).join(before, "_range")
    lag = F.unix_micros(F.greatest("_running", "_before")) - F.unix_micros("received_at")
    return running.withColumn("lag_us", lag).drop("_range", "_running", "_before")


def feed_health(parsed: DataFrame, late_seconds: float = 300.0, range_offsets: int = RANGE_OFFSETS) -> DataFrame:
    """Counts of messages by partition_id and hour of arrival, and their greatest read lag.

    ``parsed`` comes from ``parse_messages``. Rows that repeat an offset are one
    message, counted as redelivered. A valid message is late when it arrives more than
    ``late_seconds`` after its event time, and ahead when its event time lies after
    its arrival.
    """
    # Bodies stay out of the shuffle: copies agree in what was read from them.
    checked = parsed.select(
        "msg_offset", "partition_id", "received_at", F.col("reason").isNotNull().alias("is_invalid"), F.col("_ts").alias("event_time")
    )
    messages = checked.groupBy(*checked.columns).agg(F.count("*").alias("copies"))
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    hour = F.timestamp_micros(floor_div(F.unix_micros("received_at"), HOUR_US) * F.lit(HOUR_US))
    return (
        with_read_lag(messages, range_offsets)
        .groupBy("partition_id", hour.alias("hour"))
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.col("copies") - 1).alias("redelivered"),
            F.count_if("is_invalid").alias("invalid"),
            F.count_if(~F.col("is_invalid") & (delay > seconds_to_micros(late_seconds))).alias("late"),
            F.count_if(~F.col("is_invalid") & (delay < 0)).alias("ahead"),
            (F.max("lag_us") / 1_000_000).alias("max_read_lag_s"),
        )
    )
