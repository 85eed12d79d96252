"""Side outputs of reading validation: quarantined and late readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackwatch.functions.timecols import seconds_to_micros
from rackwatch.operators.copies import drop_redelivered
from rackwatch.operators.membership import flag_members, keep_members
from rackwatch.sources.readings import UNKNOWN_RACK, reading_problem, typed_events

DEFAULT_ALLOWED_LATENESS_SECONDS = 300.0


def quarantined_readings(readings: DataFrame, racks: DataFrame) -> DataFrame:
    """Every distinct seq a monitoring job cannot use, with the first failed check.

    Checks: no_rack, no_time, bad_kind, then unknown_rack (rack not in the
    registry). The registry is broadcast when its size is proven small, so the
    readings are scanned once and never shuffled for the check.
    """
    flagged = flag_members(readings.select("seq", "rack_id", "ts", "kind"), racks, "rack_id", "_registered")
    reason = F.coalesce(reading_problem("ts"), F.when(F.col("_registered").isNull(), F.lit(UNKNOWN_RACK)))
    checked = flagged.select("seq", "rack_id", "ts", "kind", reason.alias("reason"))
    return drop_redelivered(checked.where(F.col("reason").isNotNull()))


def registered(df: DataFrame, racks: DataFrame) -> DataFrame:
    """Rows of racks present in the registry."""
    return keep_members(df, racks, "rack_id")


def lateness_seconds(arrival: str, event: str) -> F.Column:
    """Arrival minus event time in seconds, exact to the microsecond."""
    return (F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(event))) / F.lit(1_000_000.0)


def is_late(arrival: str, event: str, allowed_lateness_seconds: float) -> F.Column:
    """True when a row arrived more than the allowed lateness after its event time."""
    gap = F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(event))
    return F.coalesce(gap > F.lit(seconds_to_micros(allowed_lateness_seconds)), F.lit(False))


def late_readings(readings: DataFrame, allowed_lateness_seconds: float = DEFAULT_ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Usable readings that arrived later than allowed; a live job drops exactly these."""
    usable = typed_events(readings, keep=("ingest_ts",))
    late = usable.where(is_late("ingest_ts", "ts", allowed_lateness_seconds))
    return drop_redelivered(
        late.select("seq", "rack_id", "ts", "ingest_ts", lateness_seconds("ingest_ts", "ts").alias("lateness_s"))
    )


def on_time_readings(readings: DataFrame, allowed_lateness_seconds: float = DEFAULT_ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Typed usable readings that arrived within the allowed lateness."""
    usable = typed_events(readings, keep=("ingest_ts",))
    return usable.where(~is_late("ingest_ts", "ts", allowed_lateness_seconds))


# Log-offset ranges of the watermark report hold about this many readings each.
ROWS_PER_RANGE = 5_000_000


def watermark_drops(
    readings: DataFrame,
    delay_seconds: float = DEFAULT_ALLOWED_LATENESS_SECONDS,
    ranges: int | None = None,
) -> DataFrame:
    """Readings a job with only an event-time watermark drops, taking the log order as arrival.

    The watermark when a reading arrives is the latest event time among the
    usable readings that arrived before it, minus the delay; the reading is
    dropped when its event time is older. This is the strictest cut, as if
    every reading were its own micro-batch; larger micro-batches drop a
    subset. The running maximum is computed per contiguous range of log
    offsets plus a prefix over the ranges' maxima, never in one task. Unless
    given, the number of ranges follows the row count (about five million
    readings each), so the per-range summary that is broadcast has a size
    known before the join.
    """
    usable = drop_redelivered(typed_events(readings, keep=("ingest_ts",)))
    bounds = usable.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count("seq").alias("n")).first()
    if bounds is None or bounds.lo is None:
        return usable.select("seq", "rack_id", "ts", "ingest_ts", F.col("ts").alias("watermark")).where(F.lit(False))
    if ranges is None:
        ranges = max(1, -(-bounds.n // ROWS_PER_RANGE))
    width = max(1, -(-(bounds.hi - bounds.lo + 1) // ranges))
    t = F.unix_micros(F.col("ts"))
    ranged = usable.withColumn("_r", ((F.col("seq") - F.lit(bounds.lo)) / F.lit(width)).cast("long")).withColumn(
        "_t", t
    )
    before_range = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (
        ranged.groupBy("_r")
        .agg(F.max("_t").alias("_range_max"))
        .select("_r", F.max("_range_max").over(before_range).alias("_prefix_max"))
    )
    before_row = Window.partitionBy("_r").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.col("_running_max"), F.col("_prefix_max"))
    watermark = seen - F.lit(seconds_to_micros(delay_seconds))
    return (
        ranged.withColumn("_running_max", F.max("_t").over(before_row))
        .join(F.broadcast(prefix), "_r", "left")
        .where(F.col("_t") < watermark)
        .select("seq", "rack_id", "ts", "ingest_ts", F.timestamp_micros(watermark).alias("watermark"))
    )
