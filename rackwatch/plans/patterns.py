"""Building blocks of the warning pattern, each usable on its own.

All take typed readings (see ``sources.readings.typed_events``) in which
redelivered copies may still occur; copies share a seq and count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.functions.predicates import POWER, is_hot
from rackwatch.functions.timecols import seconds_to_micros
from rackwatch.operators.copies import drop_redelivered
from rackwatch.operators.contiguity import TIME_US, Frame, drop_copies, home_rows, spread, with_predecessor
from rackwatch.operators.sequence import match_sequence
from rackwatch.profiles import DEFAULT_PROFILE

READING_FRAME = Frame("rack_id", "ts", ("seq",))


def hot(threshold: float = DEFAULT_PROFILE.threshold) -> Column:
    """Step condition of the warning pattern."""
    return is_hot(F.col("kind"), F.col("temperature"), threshold)


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per seq. Copies are identical, so any one of them is kept."""
    return drop_redelivered(readings)


def hot_readings(readings: DataFrame, threshold: float = DEFAULT_PROFILE.threshold) -> DataFrame:
    """Usable temperature readings at or above the threshold (inclusive).

    Filtering before de-duplicating keeps the shuffle to the hot rows.
    """
    return distinct_readings(readings.where(hot(threshold)).select("rack_id", "ts", "seq", "temperature"))


def adjacent_pairs(readings: DataFrame, bucket_seconds: float | None = None) -> DataFrame:
    """Every reading with its rack's immediately preceding reading, of any kind and age."""
    value = F.struct(F.col("ts"), F.col("seq"), F.col("kind"))
    rows = with_predecessor(
        readings.select("rack_id", "ts", "seq", "kind"),
        READING_FRAME,
        value,
        "_p",
        distinct_on=("seq",),
        bucket_seconds=bucket_seconds,
    )
    return home_rows(rows.where(F.col("_p").isNotNull())).select(
        "rack_id",
        "ts",
        "seq",
        "kind",
        F.col("_p.ts").alias("prev_ts"),
        F.col("_p.seq").alias("prev_seq"),
        F.col("_p.kind").alias("prev_kind"),
    )


def pairs_within(readings: DataFrame, bound_seconds: float = 10.0, bucket_seconds: float | None = None) -> DataFrame:
    """Adjacent readings less than ``bound_seconds`` apart (exclusive bound)."""
    base = readings.select("rack_id", "ts", "seq", "kind")
    rows = drop_copies(spread(base, READING_FRAME, bound_seconds, bucket_seconds), READING_FRAME, ("seq",))
    prev = READING_FRAME.previous(F.struct(F.col(TIME_US).alias("t"), "ts", "seq", "kind"))
    rows = rows.withColumn("_p", prev)
    close = F.col("_p").isNotNull() & (F.col(TIME_US) - F.col("_p.t") < F.lit(seconds_to_micros(bound_seconds)))
    return home_rows(rows.where(close)).select(
        "rack_id",
        "ts",
        "seq",
        "kind",
        F.col("_p.ts").alias("prev_ts"),
        F.col("_p.seq").alias("prev_seq"),
        F.col("_p.kind").alias("prev_kind"),
    )


def _readings_pattern(
    readings: DataFrame,
    steps: Sequence[tuple[str, Column]],
    within_seconds: float,
    fields: Sequence[str] = ("temperature",),
    bucket_seconds: float | None = None,
) -> DataFrame:
    return match_sequence(
        readings,
        key="rack_id",
        time="ts",
        order=("seq",),
        steps=steps,
        within_seconds=within_seconds,
        fields=fields,
        distinct_on=("seq",),
        bucket_seconds=bucket_seconds,
    )


def hot_pair_matches(
    readings: DataFrame,
    threshold: float = DEFAULT_PROFILE.threshold,
    within_seconds: float = DEFAULT_PROFILE.warning_seconds,
    bucket_seconds: float | None = None,
) -> DataFrame:
    """Warning-pattern matches with both readings kept whole: rack_id, first, second."""
    return _readings_pattern(
        readings, [("first", hot(threshold)), ("second", hot(threshold))], within_seconds, bucket_seconds=bucket_seconds
    )


def warning_members(matches: DataFrame) -> DataFrame:
    """One row per reading of each warning, naming the step it filled."""
    def step(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("step"),
            *[F.col(f"{name}.{c}").alias(c) for c in ("seq", "ts", "temperature")],
        )

    return matches.select(
        "rack_id",
        F.col("second.seq").alias("warning_seq"),
        F.inline(F.array(step("first"), step("second"))),
    ).select("rack_id", "warning_seq", "step", "seq", "ts", "temperature")


def three_hot_readings(
    readings: DataFrame,
    threshold: float = DEFAULT_PROFILE.threshold,
    within_seconds: float = DEFAULT_PROFILE.warning_seconds,
    bucket_seconds: float | None = None,
) -> DataFrame:
    """Three consecutive hot readings, first to last less than the bound apart."""
    steps = [("a", hot(threshold)), ("b", hot(threshold)), ("c", hot(threshold))]
    m = _readings_pattern(readings, steps, within_seconds, bucket_seconds=bucket_seconds)
    mean = (F.col("a.temperature") + F.col("b.temperature") + F.col("c.temperature")) / F.lit(3.0)
    return m.select(
        "rack_id",
        F.col("c.ts").alias("ts"),
        F.col("c.seq").alias("seq"),
        F.col("a.ts").alias("first_ts"),
        F.col("a.seq").alias("first_seq"),
        mean.alias("avg_temperature"),
    )


def power_then_hot(threshold: float = DEFAULT_PROFILE.threshold) -> list[tuple[str, Column]]:
    """Step conditions: a power reading, then a hot reading."""
    return [("first", F.col("kind") == POWER), ("second", hot(threshold))]


def custom_sequence_matches(
    readings: DataFrame,
    steps: Sequence[tuple[str, Column]] | None = None,
    within_seconds: float = 10.0,
    bucket_seconds: float | None = None,
) -> DataFrame:
    """Two-step pattern with caller-supplied conditions: first_ts, first_seq, ts, seq per match."""
    steps = list(steps) if steps is not None else power_then_hot()
    if len(steps) != 2:
        raise ValueError("this report shows two-step patterns")
    first, second = steps[0][0], steps[1][0]
    m = _readings_pattern(readings, steps, within_seconds, fields=(), bucket_seconds=bucket_seconds)
    return m.select(
        "rack_id",
        F.col(f"{first}.ts").alias("first_ts"),
        F.col(f"{first}.seq").alias("first_seq"),
        F.col(f"{second}.ts").alias("ts"),
        F.col(f"{second}.seq").alias("seq"),
    )
