"""Monitoring over both telemetry feeds: typed readings and parsed messages of a rack form one sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.plans import monitoring
from rackwatch.profiles import DEFAULT_PROFILE, Profile

# Feeds in the order in which readings of the same time and arrival follow each other.
FEEDS = ("readings", "messages")


def combined_flags(
    readings: DataFrame,
    messages: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
    bucket_seconds: float | None = None,
    strategy: str = "copies",
) -> DataFrame:
    """Warnings with their alert flag: rack_id, ts, feed and seq of the completing reading, avg_temperature, is_alert.

    Both inputs are typed readings with the time of ``arrival``. Each feed has
    offsets of its own, so a repeated one counts once within its feed, and equal
    readings of both feeds count separately. A rack's readings are ordered by ts, then
    arrival, feed and seq.
    """
    columns = ["rack_id", "ts", "arrival", "seq", "kind", "temperature"]
    first, second = (df.select(*columns, F.lit(number).alias("feed")) for number, df in enumerate((readings, messages)))
    flags = monitoring.cascade(
        first.unionByName(second),
        profile,
        order=("arrival", "feed", "seq"),
        distinct_on=("feed", "seq"),
        bucket_seconds=bucket_seconds,
        strategy=strategy,
    )
    feed = F.element_at(F.array(*map(F.lit, FEEDS)), F.col("feed") + 1).alias("feed")
    return flags.select("rack_id", "ts", feed, "seq", "avg_temperature", "is_alert")
