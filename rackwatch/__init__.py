"""rackwatch: keyed, time-bounded, strictly contiguous sequence matching on Spark.

The package finds patterns such as "two adjacent hot readings of one rack less
than 10 s apart" in rack telemetry, in batch (window functions over a
rack-and-time-bucket partitioning) and on streams (event-time windows with a
watermark). Every operator is a DataFrame-to-DataFrame function, so Catalyst
sees the whole plan.
"""

from rackwatch.profiles import DEFAULT_PROFILE, Profile

__all__ = ["DEFAULT_PROFILE", "Profile"]
