"""Event time as whole microseconds, so time bounds compare exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def seconds_to_micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def epoch_micros(ts: Column, dtype: T.DataType) -> Column:
    """Microseconds since the epoch for a TIMESTAMP or TIMESTAMP_NTZ column.

    A TIMESTAMP_NTZ is measured as wall-clock time with no zone, so the
    session time zone and its daylight-saving jumps never change a gap.
    """
    if isinstance(dtype, T.TimestampNTZType):
        seconds = (ts - F.expr(_NTZ_EPOCH)).cast("interval second")
        return (seconds.cast("decimal(24,6)") * F.lit(1_000_000)).cast("long")
    return F.unix_micros(ts)


def floor_div(x: Column, width: int) -> Column:
    """Floor division of a BIGINT column by a positive constant."""
    return ((x - F.pmod(x, F.lit(width))) / F.lit(width)).cast("long")
