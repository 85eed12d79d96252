"""Printed records: shortest round-trip decimals with a digit after the point."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rackwatch.functions.render import event_line, plain_double, warning_line


def python_text(v):
    if v is None:
        return "null"
    if v != v:
        return "NaN"
    text = np.format_float_positional(v, unique=True, trim="0")
    if "." not in text:
        text += ".0"
    if text.endswith("."):
        text += "0"
    return text


def test_plain_double_matches_shortest_repr(spark):
    rng = np.random.default_rng(7)
    values = [100.0, 99.95, -273.2, 3276.7, 0.0, -0.5, 1e-3, 9.999e-4, 1e7 - 0.5, 12345678.9, 1.5e-7, None, float("nan")]
    values += [float(x) for x in rng.normal(100, 30, 200)] + [float(x) for x in (rng.normal(100, 30, 50) / 2)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.s for r in df.select(plain_double(F.col("v")).alias("s")).collect()]
    assert got == [python_text(v) for v in values]


def test_record_lines(spark):
    df = spark.createDataFrame(
        [(3, "temperature", 101.0, None), (3, "power", None, 99.5), (7, "temperature", None, None)],
        "rack_id long, kind string, temperature double, voltage double",
    )
    lines = [r.line for r in df.select(event_line(F.col("rack_id"), F.col("kind"), F.col("temperature"), F.col("voltage")).alias("line")).collect()]
    assert lines == ["TemperatureEvent(3, 101.0)", "PowerEvent(3, 99.5)", "TemperatureEvent(7, null)"]
    w = spark.createDataFrame([(2, 105.0)], "rack_id long, avg double").select(warning_line(F.col("rack_id"), F.col("avg")))
    assert w.first()[0] == "TemperatureWarning(2, 105.0)"
