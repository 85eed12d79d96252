"""Strict contiguity per key, split into event-time buckets.

Matching needs each row's immediate predecessor in its key's (time, tie-break)
order. A window partitioned by the key alone would put a hot key's whole
history into one task, so rows are partitioned by (key, time bucket) instead.
A row is also copied into the following buckets whose start it precedes by at
most ``lookback``. Inside a bucket, every row of the bucket then sees all rows
of its key in the ``lookback`` before it, which is all a time-bounded pattern
can reach: if a row's true predecessor is older than that, the local window
shows no predecessor, and no bounded match was possible anyway. Results are
kept only for a row's home bucket, so each match appears exactly once.

The price is the copies: a fraction ``lookback / bucket_width`` of the rows
is shuffled twice. One exchange and one sort serve every stage computed over
the same frame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rackwatch.functions.timecols import epoch_micros, floor_div, seconds_to_micros

BUCKET = "_bucket"
HOME = "_home"
TIME_US = "_t_us"

# Default bucket width: ten minutes of event time, at least eight lookbacks.
DEFAULT_BUCKET_SECONDS = 600.0

# Most buckets one row may be copied into; a narrower bucket is widened to keep within it.
MAX_COPIES_PER_ROW = 64


def bucket_width_seconds(lookback_seconds: float, bucket_seconds: float | None = None) -> float:
    """Bucket width: the given one, else ten minutes but at least eight lookbacks."""
    if bucket_seconds is not None:
        if bucket_seconds <= 0:
            raise ValueError("bucket width must be positive")
        return float(bucket_seconds)
    return max(DEFAULT_BUCKET_SECONDS, 8.0 * lookback_seconds)


@dataclass(frozen=True)
class Frame:
    """A key, an event-time column and the tie-break order within equal times."""

    key: str
    time: str
    order: tuple[str, ...]

    def window(self) -> WindowSpec:
        """Window over one key's rows of one bucket, in event-time order (nulls first)."""
        return Window.partitionBy(self.key, BUCKET).orderBy(F.col(TIME_US), *[F.col(c) for c in self.order])

    def previous(self, value: Column | str, offset: int = 1) -> Column:
        """The value of the row ``offset`` places earlier in the key's order."""
        return F.lag(value, offset).over(self.window())


def spread(
    df: DataFrame,
    frame: Frame,
    lookback_seconds: float,
    bucket_seconds: float | None = None,
) -> DataFrame:
    """Adds ``_t_us``, ``_bucket`` and ``_home``; rows near a bucket's start are copied into it.

    Rows with a null key or time are dropped; callers filter them first. A
    bucket so narrow that a row would go into more than MAX_COPIES_PER_ROW of
    them is widened; the matches are the same for any width.
    """
    lookback = seconds_to_micros(lookback_seconds)
    narrowest = lookback // (MAX_COPIES_PER_ROW - 2) + 1
    width = max(seconds_to_micros(bucket_width_seconds(lookback_seconds, bucket_seconds)), narrowest)
    dtype = df.schema[frame.time].dataType
    timed = df.where(F.col(frame.key).isNotNull() & F.col(frame.time).isNotNull()).withColumn(
        TIME_US, epoch_micros(F.col(frame.time), dtype)
    )
    home = floor_div(F.col(TIME_US), width)
    last = floor_div(F.col(TIME_US) + F.lit(lookback), width)
    return (
        timed.withColumn("_home_bucket", home)
        .withColumn(BUCKET, F.explode(F.sequence(F.col("_home_bucket"), last)))
        .withColumn(HOME, F.col(BUCKET) == F.col("_home_bucket"))
        .drop("_home_bucket")
    )


def drop_copies(df: DataFrame, frame: Frame, columns: Sequence[str]) -> DataFrame:
    """Keeps one row of each run of rows equal in event time and ``columns``.

    Valid when the frame's order is total on ``columns``, so that equal rows
    sit next to each other, e.g. redelivered copies that share a log offset.
    It costs no shuffle beyond the frame's own.
    """
    current = F.struct(F.col(TIME_US), *[F.col(c) for c in columns])
    prev = F.col("_prev_copy")
    return (
        df.withColumn("_prev_copy", frame.previous(current))
        .where(prev.isNull() | ~prev.eqNullSafe(current))
        .drop("_prev_copy")
    )


def home_rows(df: DataFrame) -> DataFrame:
    """Rows in their own bucket, without the frame's helper columns."""
    return df.where(F.col(HOME)).drop(HOME, BUCKET, TIME_US)


def with_predecessor(
    df: DataFrame,
    frame: Frame,
    value: Column,
    name: str,
    *,
    distinct_on: Sequence[str] = (),
    bucket_seconds: float | None = None,
) -> DataFrame:
    """Adds column ``name``: ``value`` of each row's immediate predecessor, however old.

    Rows are bucketed without copies. Inside a bucket the predecessor comes
    from the window; a bucket's first row takes the last row of the key's
    nearest earlier non-empty bucket. That last row comes from a per-bucket
    summary (one row per key and bucket, aggregated where the rows already
    sit), so the rows themselves are shuffled once. Output keeps ``_home``,
    ``_bucket`` and ``_t_us``; use ``home_rows`` to drop them.
    """
    # Both branches below start from this one exchange, which Spark then
    # computes once and reuses: the rows are scanned and shuffled once.
    # Without a lookback every row sits in its home bucket only.
    shuffled = spread(df, frame, 0.0, bucket_seconds).drop(HOME).repartition(F.col(frame.key), F.col(BUCKET))
    rows = drop_copies(shuffled, frame, distinct_on) if distinct_on else shuffled
    rows = rows.withColumn(name, frame.previous(value)).withColumn(HOME, F.lit(True))
    order_key = F.struct(F.col(TIME_US), *[F.col(c) for c in frame.order])
    # Copies share time and order, so the summary needs no de-duplication.
    last = shuffled.groupBy(frame.key, BUCKET).agg(F.max_by(value, order_key).alias("_last"))
    by_bucket = Window.partitionBy(frame.key).orderBy(BUCKET)
    carry = last.select(frame.key, BUCKET, F.lag("_last").over(by_bucket).alias("_carry"))
    joined = rows.join(carry, on=[frame.key, BUCKET], how="left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.col("_carry"))).drop("_carry")


def with_latest_mark(
    df: DataFrame,
    frame: Frame,
    mark: Column,
    name: str,
    *,
    bucket_seconds: float | None = None,
) -> DataFrame:
    """Adds column ``name``: the latest non-null ``mark`` at or before each row, however old.

    Like ``with_predecessor``: a running last-non-null inside each bucket,
    and for rows with no mark yet in their bucket, the latest mark of the
    key's earlier buckets, from a one-row-per-bucket summary. Rows are
    shuffled once. Output keeps ``_bucket`` and ``_t_us`` with ``_home`` set.
    """
    shuffled = (
        spread(df.withColumn("_mark", mark), frame, 0.0, bucket_seconds)
        .drop(HOME)
        .repartition(F.col(frame.key), F.col(BUCKET))
    )
    upto = frame.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = shuffled.withColumn(name, F.last("_mark", ignorenulls=True).over(upto))
    order_key = F.struct(F.col(TIME_US), *[F.col(c) for c in frame.order])
    # One summary row per non-empty bucket, null where the bucket has no mark,
    # so every bucket finds the carry from its predecessors.
    marked_order = F.when(F.col("_mark").isNotNull(), order_key)
    last = shuffled.groupBy(frame.key, BUCKET).agg(F.max_by(F.col("_mark"), marked_order).alias("_last"))
    earlier = Window.partitionBy(frame.key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(frame.key, BUCKET, F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    joined = rows.join(carry, on=[frame.key, BUCKET], how="left")
    return (
        joined.withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
        .drop("_carry", "_mark")
        .withColumn(HOME, F.lit(True))
    )
