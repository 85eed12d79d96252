"""Step conditions of the monitoring patterns, as null-safe Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEMPERATURE = "temperature"
POWER = "power"
KINDS = (TEMPERATURE, POWER)


def normalized_kind(kind: Column) -> Column:
    """Kind trimmed of spaces and lower-cased; null when it names no known kind."""
    k = F.lower(F.trim(kind))
    return F.when(k.isin(*KINDS), k)


def usable_number(x: Column) -> Column:
    """True when ``x`` is set and not NaN (NaN compares as greatest in Spark)."""
    return x.isNotNull() & ~F.isnan(x)


def is_hot(kind: Column, temperature: Column, threshold: float) -> Column:
    """A temperature reading at or above ``threshold``; never null.

    Null and NaN temperatures are not hot, and neither is any power reading,
    whatever its temperature column holds.
    """
    return F.coalesce(
        (kind == TEMPERATURE) & usable_number(temperature) & (temperature >= F.lit(float(threshold))),
        F.lit(False),
    )


def rose(previous: Column, current: Column) -> Column:
    """Strict rise between two means that are both set and not NaN; never null."""
    return F.coalesce(
        usable_number(previous) & usable_number(current) & (previous < current),
        F.lit(False),
    )
