"""Matching parameters: hot threshold and the two time bounds."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    """Threshold and time bounds of the warning and alert rules.

    A reading is hot when its temperature is at least ``threshold``. Two
    adjacent hot readings less than ``warning_seconds`` apart make a warning;
    two adjacent warnings less than ``alert_seconds`` apart with a strictly
    higher second mean make an alert. Both bounds are exclusive.
    """

    threshold: float = 100.0
    warning_seconds: float = 10.0
    alert_seconds: float = 20.0

    @property
    def lookback_seconds(self) -> float:
        """Event time an alert can depend on before its own reading."""
        return self.warning_seconds + self.alert_seconds


# The monitoring program's constants: threshold 100, warning bound 10 s, alert bound 20 s.
DEFAULT_PROFILE = Profile(100.0, 10.0, 20.0)

# Profile for the generic events table, whose keys see an event hours apart:
# threshold 30, warning bound 12 h, alert bound 24 h.
EVENTS_PROFILE = Profile(30.0, 43200.0, 86400.0)

# Profiles compared side by side by the threshold sweep.
SWEEP_PROFILES = {
    "p1": Profile(100.0, 10.0, 20.0),
    "p2": Profile(95.0, 10.0, 20.0),
    "p3": Profile(100.0, 5.0, 10.0),
    "p4": Profile(105.0, 20.0, 40.0),
}
