"""Removal of redelivered copies.

A redelivered row repeats its log offset and equals the first delivery in
every column. A whole-row distinct therefore keeps exactly one row per
offset; it runs as a hash aggregate with a map-side combine, so copies in one
input split never reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_redelivered(df: DataFrame) -> DataFrame:
    """One row per offset, given that rows sharing an offset are equal in every column."""
    return df.distinct()
