"""Temperature warnings and rising-temperature alerts.

Warning: two adjacent readings of a rack, both hot, less than the warning
bound apart; its mean is (first + second) / 2. Alert: two adjacent warnings
of a rack less than the alert bound apart whose mean strictly rose. Power and
cool readings take part in adjacency, so they break runs; readings of other
racks never do.

Both stages run over one (rack, time bucket) frame whose lookback is the sum
of the two bounds, so the plan has one exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.functions.predicates import is_hot, rose
from rackwatch.functions.timecols import seconds_to_micros
from rackwatch.operators.contiguity import TIME_US, Frame, drop_copies, home_rows, spread, with_predecessor
from rackwatch.profiles import DEFAULT_PROFILE, Profile


def _warnings_in_frame(
    readings: DataFrame,
    profile: Profile,
    frame: Frame,
    order: tuple[str, ...],
    lookback_seconds: float,
    bucket_seconds: float | None,
    distinct_on: tuple[str, ...],
) -> DataFrame:
    hot = is_hot(F.col("kind"), F.col("temperature"), profile.threshold)
    carried = list(dict.fromkeys([frame.key, frame.time, "seq", "temperature", *order, *distinct_on]))
    base = readings.select(*carried, hot.alias("_hot"))
    rows = spread(base, frame, lookback_seconds, bucket_seconds)
    rows = drop_copies(rows, frame, distinct_on)
    prev = frame.previous(F.struct(F.col(TIME_US).alias("t"), F.col("_hot").alias("hot"), F.col("temperature")))
    rows = rows.withColumn("_p", prev)
    is_warning = (
        F.col("_p").isNotNull()
        & F.col("_p.hot")
        & F.col("_hot")
        & (F.col(TIME_US) - F.col("_p.t") < F.lit(seconds_to_micros(profile.warning_seconds)))
    )
    return rows.where(is_warning).select(
        frame.key,
        "_bucket",
        "_home",
        TIME_US,
        frame.time,
        *[c for c in order if c not in (frame.time,)],
        ((F.col("_p.temperature") + F.col("temperature")) / F.lit(2.0)).alias("avg_temperature"),
    )


def _pair_columns(prev: Column, profile: Profile) -> list[Column]:
    """prev_* columns and is_alert, given the previous warning as a struct (t, ts, seq, avg_temperature)."""
    within = F.col(TIME_US) - prev["t"] < F.lit(seconds_to_micros(profile.alert_seconds))
    paired = prev.isNotNull() & within
    return [
        F.when(paired, prev["ts"]).alias("prev_ts"),
        F.when(paired, prev["seq"]).alias("prev_seq"),
        F.when(paired, prev["avg_temperature"]).alias("prev_avg_temperature"),
        F.coalesce(paired & rose(prev["avg_temperature"], F.col("avg_temperature")), F.lit(False)).alias("is_alert"),
    ]


def _warning_struct(frame: Frame) -> Column:
    return F.struct(F.col(TIME_US).alias("t"), F.col(frame.time).alias("ts"), F.col("seq"), F.col("avg_temperature"))


def _pairs_in_frame(warnings: DataFrame, profile: Profile, frame: Frame) -> DataFrame:
    with_prev = warnings.withColumn("_v", frame.previous(_warning_struct(frame)))
    return with_prev.select("*", *_pair_columns(F.col("_v"), profile)).drop("_v")


def _cascade_carry(
    readings: DataFrame,
    profile: Profile,
    frame: Frame,
    order: tuple[str, ...],
    distinct_on: tuple[str, ...],
    bucket_seconds: float | None,
) -> DataFrame:
    """Copy-free cascade: each bucket's first reading and first warning take their
    predecessor from the rack's earlier buckets through a per-bucket summary."""
    hot = is_hot(F.col("kind"), F.col("temperature"), profile.threshold)
    carried = list(dict.fromkeys([frame.key, frame.time, "seq", "temperature", *order, *distinct_on]))
    base = readings.select(*carried, hot.alias("_hot"))
    reading = F.struct(F.col(TIME_US).alias("t"), F.col("_hot").alias("hot"), F.col("temperature"))
    rows = with_predecessor(base, frame, reading, "_p", distinct_on=distinct_on, bucket_seconds=bucket_seconds)
    is_warning = (
        F.col("_p").isNotNull()
        & F.col("_p.hot")
        & F.col("_hot")
        & (F.col(TIME_US) - F.col("_p.t") < F.lit(seconds_to_micros(profile.warning_seconds)))
    )
    warnings = home_rows(rows.where(is_warning)).select(
        frame.key,
        frame.time,
        *[c for c in order if c != frame.time],
        ((F.col("_p.temperature") + F.col("temperature")) / F.lit(2.0)).alias("avg_temperature"),
    )
    paired = with_predecessor(warnings, frame, _warning_struct(frame), "_v", bucket_seconds=bucket_seconds)
    return home_rows(paired.select("*", *_pair_columns(F.col("_v"), profile)).drop("_v"))


def cascade(
    readings: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
    *,
    time: str = "ts",
    order: tuple[str, ...] = ("seq",),
    distinct_on: tuple[str, ...] = ("seq",),
    bucket_seconds: float | None = None,
    strategy: str = "copies",
) -> DataFrame:
    """Every warning with its pairing to the previous warning and its alert flag.

    ``readings`` are typed events (rack_id, ``time``, seq, kind, temperature).
    Output: rack_id, ``time``, seq, avg_temperature, prev_ts, prev_seq,
    prev_avg_temperature (null when the previous warning is missing or not
    within the alert bound), is_alert.

    ``strategy="copies"`` (default) copies the 30 s lookback into each time
    bucket: one shuffle and one sort for both stages, at about 5% more rows.
    ``strategy="carry"`` copies nothing and passes each bucket's last reading
    and last warning on to the next one instead, so buckets can be as narrow
    as a very dense rack needs; it costs a second sort of the readings.
    """
    frame = Frame("rack_id", time, tuple(order))
    if strategy == "carry":
        return _cascade_carry(readings, profile, frame, order, distinct_on, bucket_seconds)
    if strategy != "copies":
        raise ValueError(f"unknown strategy {strategy!r}")
    warnings = _warnings_in_frame(
        readings, profile, frame, order, profile.lookback_seconds, bucket_seconds, distinct_on
    )
    return home_rows(_pairs_in_frame(warnings, profile, frame))


def temperature_warnings(
    readings: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
    *,
    time: str = "ts",
    order: tuple[str, ...] = ("seq",),
    distinct_on: tuple[str, ...] = ("seq",),
    bucket_seconds: float | None = None,
) -> DataFrame:
    """Warnings only (rack_id, ``time``, seq, avg_temperature); the frame needs
    just the warning bound of lookback."""
    frame = Frame("rack_id", time, tuple(order))
    warnings = _warnings_in_frame(
        readings, profile, frame, order, profile.warning_seconds, bucket_seconds, distinct_on
    )
    return home_rows(warnings).select("rack_id", time, "seq", "avg_temperature")


def warning_pairs(flags: DataFrame, time: str = "ts") -> DataFrame:
    """Warnings paired with the rack's previous warning within the alert bound."""
    return flags.where(F.col("prev_seq").isNotNull()).select(
        "rack_id", time, "seq", "avg_temperature", "prev_ts", "prev_seq", "prev_avg_temperature"
    )


def monitor_flags(flags: DataFrame, time: str = "ts") -> DataFrame:
    """Every warning once with ``is_alert``: one result for both sinks."""
    return flags.select("rack_id", time, "seq", "avg_temperature", "is_alert")


def alerts(flags: DataFrame, time: str = "ts") -> DataFrame:
    return flags.where(F.col("is_alert")).select("rack_id", time, "seq")


def feed_pairs(
    warnings: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
    *,
    bucket_seconds: float | None = None,
) -> DataFrame:
    """The alert stage alone over published warnings (rack_id, ts, seq, avg_temperature).

    Repeated seqs count once. Output as ``cascade``.
    """
    frame = Frame("rack_id", "ts", ("seq",))
    base = warnings.select("rack_id", "ts", "seq", "avg_temperature")
    rows = drop_copies(spread(base, frame, profile.alert_seconds, bucket_seconds), frame, ("seq",))
    return home_rows(_pairs_in_frame(rows, profile, frame))
