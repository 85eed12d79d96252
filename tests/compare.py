"""Result comparison as multisets, with times as epoch microseconds and NaN equal to NaN."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rackwatch.functions.timecols import epoch_micros

TABLES = ("rack_readings", "racks", "telemetry_messages", "warning_feed", "events", "gateway_messages", "gateway_warnings")


def _micros_expr(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return epoch_micros(col, dtype)
    if isinstance(dtype, T.StructType):
        return F.struct(*[_micros_expr(col[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    return col


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with timestamps as epoch microseconds, struct fields included."""
    cols = [_micros_expr(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields]
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        delta = v - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_bag(df: DataFrame, sql: str, data_dir: str) -> int:
    names, expected = duck_rows(sql, data_dir)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    ce, cg = Counter(expected), Counter(got)
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(expected)} expected, {len(got)} got)"
    return len(got)
