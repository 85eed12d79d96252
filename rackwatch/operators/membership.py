"""Semi and anti joins against a key set, broadcasting it only when it is proven small.

The key set is counted first (a cheap distributed aggregate). Below the limit
it is broadcast and the large side is never shuffled; above it the join is a
shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key sets up to this many rows are broadcast: a few tens of MB of BIGINT keys.
BROADCAST_KEY_LIMIT = 2_000_000


def distinct_keys(keys: DataFrame, key: str) -> DataFrame:
    return keys.select(key).where(F.col(key).isNotNull()).distinct()


def _join(df: DataFrame, keys: DataFrame, key: str, how: str, limit: int) -> DataFrame:
    ids = distinct_keys(keys, key)
    if ids.count() <= limit:
        ids = F.broadcast(ids)
    return df.join(ids, on=key, how=how)


def keep_members(df: DataFrame, keys: DataFrame, key: str, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``keys``."""
    return _join(df, keys, key, "left_semi", limit)


def drop_members(df: DataFrame, keys: DataFrame, key: str, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Rows of ``df`` whose ``key`` is null or does not occur in ``keys``."""
    return _join(df, keys, key, "left_anti", limit)


def flag_members(
    df: DataFrame, keys: DataFrame, key: str, flag: str, limit: int = BROADCAST_KEY_LIMIT
) -> DataFrame:
    """Adds boolean column ``flag``: true when ``key`` occurs in ``keys``, null otherwise.

    A left join against the distinct keys, so each row of ``df`` is kept once
    and the large side is read in a single pass.
    """
    ids = distinct_keys(keys, key).withColumn(flag, F.lit(True))
    if ids.count() <= limit:
        ids = F.broadcast(ids)
    return df.join(ids, on=key, how="left")
