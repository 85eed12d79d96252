"""User code in patterns: vectorised step conditions, match mappers and flat mappers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rackwatch.operators.sequence import match_sequence
from rackwatch.sources.readings import typed_events, with_ingestion_time
from tests.golden import expected_warnings, golden_readings


@F.pandas_udf(T.BooleanType())
def hot_udf(kind: pd.Series, temperature: pd.Series) -> pd.Series:
    return (kind == "temperature") & temperature.notna() & (temperature >= 100)


@F.pandas_udf(T.DoubleType())
def mean_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return (a + b) / 2


def _pairs(spark):
    typed = typed_events(golden_readings(spark))
    step = hot_udf(F.col("kind"), F.col("temperature"))
    return match_sequence(
        typed,
        key="rack_id",
        time="ts",
        order=["seq"],
        steps=[("first", step), ("second", step)],
        within_seconds=10,
        fields=["temperature"],
        distinct_on=["seq"],
        bucket_seconds=4.0,
    )


def test_vectorised_step_condition_and_mapper(spark):
    m = _pairs(spark)
    warnings = m.select(
        "rack_id",
        F.col("second.ts").alias("ts"),
        mean_udf(F.col("first.temperature"), F.col("second.temperature")).alias("avg"),
    )
    got = sorted((r.rack_id, r.ts.replace(tzinfo=None), r.avg) for r in warnings.collect())
    assert got == [(r, t.replace(tzinfo=None), a) for r, t, a in expected_warnings()]


def test_flat_mapper_emits_any_number_of_rows(spark):
    m = _pairs(spark)
    # One row per step, and none for matches in rack 2.
    rows = m.where("rack_id <> 2").select(
        "rack_id", F.inline(F.array(F.col("first"), F.col("second")))
    )
    assert rows.count() == 2 * (len(expected_warnings()) - 3)


def test_ingestion_time_stamp_kept_or_added(spark):
    df = golden_readings(spark)
    assert with_ingestion_time(df).select("ingest_ts").collect() == df.select("ingest_ts").collect()
    stamped = with_ingestion_time(df.drop("ingest_ts"))
    assert stamped.where(F.col("ingest_ts").isNull()).count() == 0


def test_copies_count_once_with_a_tie_break_column(spark):
    typed = typed_events(golden_readings(spark)).withColumn("source", F.lit("a"))
    # The same readings again from another source are distinct rows, not copies.
    both = typed.unionByName(typed.withColumn("source", F.lit("b")))
    step = F.col("kind") == "temperature"
    m = match_sequence(
        both,
        key="rack_id",
        time="ts",
        order=["seq", "source"],
        steps=[("first", step), ("second", step)],
        within_seconds=1000,
        distinct_on=["seq", "source"],
    )
    once = match_sequence(
        both.unionByName(both),
        key="rack_id",
        time="ts",
        order=["seq", "source"],
        steps=[("first", step), ("second", step)],
        within_seconds=1000,
        distinct_on=["seq", "source"],
    )
    assert m.count() == once.count() > 0
    assert "source" in m.schema["first"].dataType.fieldNames()
