"""Several threshold and time-bound profiles in one pass over the readings.

All profiles share one (rack, time bucket) frame with the largest lookback.
Per profile, the predecessor test is a column over the shared lag, and the
previous warning is the last non-null warning before the row, a running
window that needs no filter and no further window stage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackwatch.functions.predicates import is_hot, rose
from rackwatch.functions.timecols import seconds_to_micros
from rackwatch.operators.contiguity import BUCKET, HOME, TIME_US, Frame, drop_copies, spread
from rackwatch.profiles import SWEEP_PROFILES, Profile


def sweep_flags(
    readings: DataFrame,
    profiles: Mapping[str, Profile] = SWEEP_PROFILES,
    bucket_seconds: float | None = None,
) -> DataFrame:
    """Rows of the monitoring result for each profile: profile, rack_id, ts, seq, avg_temperature, is_alert."""
    frame = Frame("rack_id", "ts", ("seq",))
    lookback = max(p.lookback_seconds for p in profiles.values())
    base = readings.select("rack_id", "ts", "seq", "kind", "temperature")
    rows = drop_copies(spread(base, frame, lookback, bucket_seconds), frame, ("seq",))
    prev = frame.previous(F.struct(F.col(TIME_US).alias("t"), "kind", "temperature"))
    rows = rows.withColumn("_p", prev)
    before = Window.partitionBy(frame.key, BUCKET).orderBy(F.col(TIME_US), *[F.col(c) for c in frame.order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    outputs = []
    for name, p in profiles.items():
        hot_now = is_hot(F.col("kind"), F.col("temperature"), p.threshold)
        hot_prev = is_hot(F.col("_p.kind"), F.col("_p.temperature"), p.threshold)
        close = F.col(TIME_US) - F.col("_p.t") < F.lit(seconds_to_micros(p.warning_seconds))
        warn = F.coalesce(F.col("_p").isNotNull() & hot_prev & hot_now & close, F.lit(False))
        avg = (F.col("_p.temperature") + F.col("temperature")) / F.lit(2.0)
        mark = F.when(warn, F.struct(F.col(TIME_US).alias("t"), avg.alias("avg")))
        outputs.append((name, p, warn, avg, mark))
    rows = rows.select(
        "*",
        *[w.alias(f"_w_{n}") for n, _, w, _, _ in outputs],
        *[a.alias(f"_a_{n}") for n, _, _, a, _ in outputs],
        *[F.last(m, ignorenulls=True).over(before).alias(f"_v_{n}") for n, _, _, _, m in outputs],
    )
    found = []
    for name, p, _, _, _ in outputs:
        v = F.col(f"_v_{name}")
        within = F.col(TIME_US) - v["t"] < F.lit(seconds_to_micros(p.alert_seconds))
        alert = F.coalesce(v.isNotNull() & within & rose(v["avg"], F.col(f"_a_{name}")), F.lit(False))
        found.append(
            F.struct(
                F.lit(name).alias("profile"),
                F.col(f"_w_{name}").alias("is_warning"),
                F.col(f"_a_{name}").alias("avg_temperature"),
                alert.alias("is_alert"),
            )
        )
    warnings = F.filter(F.array(*found), lambda x: x["is_warning"])
    return (
        rows.where(F.col(HOME))
        .select("rack_id", "ts", "seq", F.inline(warnings))
        .select("profile", "rack_id", "ts", "seq", "avg_temperature", "is_alert")
    )
