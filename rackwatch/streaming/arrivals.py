"""Matching in order of arrival, with the state of each rack kept between micro-batches.

A rack's readings follow each other by log offset and none is late, so a match is
complete as soon as its last reading arrives. All that a rack needs to remember
is its last reading and its last warning: one small row. It is kept for as long as
the rack reports, since a stopped job may resume between two readings of a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rackwatch.functions.predicates import is_hot
from rackwatch.functions.timecols import seconds_to_micros
from rackwatch.profiles import DEFAULT_PROFILE, Profile

# Last reading, then last warning. Times are in microseconds; LONG_AGO stands for none.
_STATE = "seq long, t long, hot boolean, temperature double, warned_t long, avg_temperature double"
_FLAGS = "rack_id long, t long, seq long, avg_temperature double, is_alert boolean"
LONG_AGO = -(2**62)


def arrival_flags(readings: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Each warning with its alert flag (rack_id, ts, seq, avg_temperature, is_alert), over a stream of typed readings.

    ``ts`` is the time of arrival. Repeated offsets count once.
    """
    warning_bound, alert_bound = seconds_to_micros(profile.warning_seconds), seconds_to_micros(profile.alert_seconds)

    def match(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = state.get if state.exists else (-1, LONG_AGO, False, 0.0, LONG_AGO, 0.0)
        rows = pd.concat(parts).sort_values("seq").drop_duplicates("seq")
        rows = rows[rows.seq > last[0]]
        if not len(rows):
            return
        before = pd.DataFrame([last[:4]], columns=["seq", "t", "hot", "temperature"])
        rows = pd.concat([before, rows[before.columns]], ignore_index=True)
        previous = rows.shift(fill_value=0)
        hot = rows.hot.astype(bool) & previous.hot.astype(bool) & (rows.t - previous.t < warning_bound)
        found = rows.assign(avg_temperature=(previous.temperature + rows.temperature) / 2)[hot & (rows.index > 0)]
        found = found[["t", "seq", "avg_temperature"]]

        warned = pd.concat([pd.DataFrame([(last[4], -1, last[5])], columns=found.columns), found], ignore_index=True)
        earlier = warned.shift()
        alert = (warned.t - earlier.t < alert_bound) & (earlier.avg_temperature < warned.avg_temperature)
        newest, warning = rows.iloc[-1], warned.iloc[-1]
        state.update((int(newest.seq), int(newest.t), bool(newest.hot), float(newest.temperature), int(warning.t), float(warning.avg_temperature)))
        if len(found):
            yield warned.assign(rack_id=key[0], is_alert=alert)[1:][["rack_id", "t", "seq", "avg_temperature", "is_alert"]]

    hot = is_hot(F.col("kind"), F.col("temperature"), profile.threshold)
    rows = readings.select(
        "rack_id", "seq", F.unix_micros("ts").alias("t"), hot.alias("hot"), F.when(hot, F.col("temperature")).otherwise(0.0).alias("temperature")
    )
    found = rows.groupBy("rack_id").applyInPandasWithState(match, _FLAGS, _STATE, "append", GroupStateTimeout.NoTimeout)
    return found.select("rack_id", F.timestamp_micros("t").alias("ts"), "seq", "avg_temperature", "is_alert")
