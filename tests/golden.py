"""Hand-built readings, one rack per case, with the warnings and alerts each rule implies.

Times are seconds after 2024-01-01 00:00:00 UTC; ``T`` is a temperature
reading and ``P`` a power reading; seq follows the listed order. The values
are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from rackwatch.sources import schemas

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)
NAN = float("nan")

CASES = {
    1: "T101@0 T103@1",
    2: "T100@0 T110@1 T120@2 T130@3",
    3: "T110@0 P100@1 T110@2",
    4: "T110@0 T99.99@1 T110@2",
    5: "T100@0 T100@1",
    6: "T110@0 T110@10 T110@19.999",
    7: "T120@0 T110@1 T120@2 T100@3",
    8: "T100@0 T102@1 P100@2 T50@3 T110@4 T112@5",
    9: "T100@0 T100@1 P100@2 T110@20 T110@21 P100@22 T120@40 T120@40.999",
    10: "T110@0 T110@1 P100@2 T130@3 T130@4 P100@5 T120@6 T120@7",
    11: "T110@0 T120@0 T130@0 P100@0 T140@0",
    12: "T110@0 TNaN@1 T110@2 TNULL@3 T110@4",
    13: "T100@0 T100@9.999 P100@15 T110@29 T110@29.998",
}

# Expected warnings as (rack, seconds, mean) and alerts as (rack, seconds).
WARNINGS = [
    (1, 1, 102.0),
    (2, 1, 105.0), (2, 2, 115.0), (2, 3, 125.0),
    (5, 1, 100.0),
    (6, 19.999, 110.0),
    (7, 1, 115.0), (7, 2, 115.0), (7, 3, 110.0),
    (8, 1, 101.0), (8, 5, 111.0),
    (9, 1, 100.0), (9, 21, 110.0), (9, 40.999, 120.0),
    (10, 1, 110.0), (10, 4, 130.0), (10, 7, 120.0),
    (11, 0, 115.0), (11, 0, 125.0),
    (13, 9.999, 100.0), (13, 29.998, 110.0),
]
ALERTS = [(2, 2), (2, 3), (8, 5), (9, 40.999), (10, 4), (11, 0), (13, 29.998)]


def at(seconds: float) -> datetime:
    return BASE + timedelta(microseconds=round(seconds * 1_000_000))


def golden_rows() -> list[tuple]:
    rows, seq = [], 0
    for rack, text in CASES.items():
        for token in text.split():
            kind_letter, rest = token[0], token[1:]
            value_text, time_text = rest.split("@")
            value = {"NaN": NAN, "NULL": None}.get(value_text)
            if value_text not in ("NaN", "NULL"):
                value = float(value_text)
            ts = at(float(time_text))
            seq += 1
            if kind_letter == "T":
                rows.append((seq, rack, ts, ts, "temperature", value, None))
            else:
                rows.append((seq, rack, ts, ts, "power", None, value))
    return rows


def golden_readings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(golden_rows(), schemas.RACK_READINGS)


def expected_warnings() -> list[tuple]:
    return sorted((r, at(s), m) for r, s, m in WARNINGS)


def expected_alerts() -> list[tuple]:
    return sorted((r, at(s)) for r, s in ALERTS)
