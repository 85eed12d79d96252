"""Warnings, warning pairs and alerts over the generic events table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rackwatch.plans import monitoring
from rackwatch.profiles import EVENTS_PROFILE, Profile
from rackwatch.sources.events import EVENT_ORDER, events_as_readings


def events_flags(
    events: DataFrame,
    profile: Profile = EVENTS_PROFILE,
    bucket_seconds: float | None = None,
    strategy: str = "copies",
) -> DataFrame:
    """The warning-and-alert cascade over events read as readings.

    Whole-row copies count once; they are removed inside the matching frame,
    so no separate de-duplication shuffle is needed.
    """
    return monitoring.cascade(
        events_as_readings(events),
        profile,
        order=EVENT_ORDER,
        distinct_on=EVENT_ORDER,
        bucket_seconds=bucket_seconds,
        strategy=strategy,
    )


def events_warnings(events: DataFrame, profile: Profile = EVENTS_PROFILE, bucket_seconds: float | None = None) -> DataFrame:
    return monitoring.temperature_warnings(
        events_as_readings(events),
        profile,
        order=EVENT_ORDER,
        distinct_on=EVENT_ORDER,
        bucket_seconds=bucket_seconds,
    )
