"""Text sinks hold exactly the printed records, one line each."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from rackwatch.plans import monitoring, rendering
from rackwatch.sources.readings import typed_events
from tests.golden import golden_readings


def test_text_sinks_round_trip(spark):
    flags = monitoring.cascade(typed_events(golden_readings(spark)))
    lines = rendering.rendered_results(flags)
    out = tempfile.mkdtemp(prefix="rackwatch-text-")
    rendering.write_text_sinks(lines, out + "/warnings", out + "/alerts")
    warnings = [r.value for r in spark.read.text(out + "/warnings").collect()]
    alerts = [r.value for r in spark.read.text(out + "/alerts").collect()]
    assert len(warnings) == 21 and len(alerts) == 7
    assert Counter(alerts) == Counter(["TemperatureAlert(2)"] * 2 + [f"TemperatureAlert({r})" for r in (8, 9, 10, 11, 13)])
    assert "TemperatureWarning(1, 102.0)" in warnings and "TemperatureWarning(13, 100.0)" in warnings
    expected = [r.line for r in lines.where(F.col("record") == "warning").collect()]
    assert Counter(warnings) == Counter(expected)
