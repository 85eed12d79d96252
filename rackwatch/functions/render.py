"""Text records as the monitoring program prints them.

A number is written as the shortest decimal that reads back as the same
double, always with a digit after the point (``100.0``, ``99.95``); NaN is
written ``NaN`` and a missing value ``null``. Spark's own double-to-text cast
already gives the shortest digits, but switches to an exponent outside
[1e-3, 1e7); ``plain_double`` moves the point back into place instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCIENTIFIC = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def plain_double(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, without an exponent."""
    text = x.cast("string")

    def part(i: int) -> Column:
        return F.regexp_extract(text, _SCIENTIFIC, i)

    sign = part(1)
    # Significant digits without the point; a lone trailing "0" fraction is no digit.
    digits = F.concat(part(2), F.regexp_replace(part(3), r"^0$", ""))
    n = F.length(digits)
    exp = F.when(part(4) == "", F.lit(0)).otherwise(part(4).cast("int"))
    int_len = exp + 1
    # Exponent e >= 0: the point goes after e + 1 digits, padding with zeros.
    large = F.when(
        n <= int_len,
        F.concat(digits, F.repeat(F.lit("0"), int_len - n), F.lit(".0")),
    ).otherwise(
        F.concat(
            F.substr(digits, F.lit(1), int_len),
            F.lit("."),
            F.substr(digits, int_len + 1, n - int_len),
        )
    )
    # Exponent e < 0: "0." then -e - 1 zeros, then the digits.
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(~text.rlike(_SCIENTIFIC), text)
        .otherwise(F.concat(sign, F.when(exp >= 0, large).otherwise(small)))
    )


def record(name: str, *fields: Column) -> Column:
    """``Name(a, b)``: a record name with its fields, comma and space between."""
    parts = [F.lit(name + "(")]
    for i, field in enumerate(fields):
        if i:
            parts.append(F.lit(", "))
        parts.append(field)
    parts.append(F.lit(")"))
    return F.concat(*parts)


def event_line(rack_id: Column, kind: Column, temperature: Column, voltage: Column) -> Column:
    """``TemperatureEvent(R, V)`` or ``PowerEvent(R, V)`` by the reading's kind."""
    rack = rack_id.cast("string")
    return F.when(kind == "temperature", record("TemperatureEvent", rack, plain_double(temperature))).when(
        kind == "power", record("PowerEvent", rack, plain_double(voltage))
    )


def warning_line(rack_id: Column, avg_temperature: Column) -> Column:
    """``TemperatureWarning(R, M)``."""
    return record("TemperatureWarning", rack_id.cast("string"), plain_double(avg_temperature))


def alert_line(rack_id: Column) -> Column:
    """``TemperatureAlert(R)``."""
    return record("TemperatureAlert", rack_id.cast("string"))
