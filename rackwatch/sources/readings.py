"""Validation of rack readings: which rows a monitoring job can use, and why not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.functions.predicates import TEMPERATURE, POWER, normalized_kind

NO_RACK = "no_rack"
NO_TIME = "no_time"
BAD_KIND = "bad_kind"
UNKNOWN_RACK = "unknown_rack"


def reading_problem(time: str = "ts") -> Column:
    """First failed row-level check, or null for a usable reading.

    Checks in order: rack id set, event time set, kind (trimmed, lower-cased)
    is temperature or power. Null or NaN temperatures are usable.
    """
    return (
        F.when(F.col("rack_id").isNull(), F.lit(NO_RACK))
        .when(F.col(time).isNull(), F.lit(NO_TIME))
        .when(normalized_kind(F.col("kind")).isNull(), F.lit(BAD_KIND))
    )


def typed_events(df: DataFrame, time: str = "ts", keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable readings as typed events; copies are not yet removed.

    The kind decides the type: a temperature on a power reading, or a voltage
    on a temperature reading, is dropped. Columns: rack_id, ``time``, seq,
    kind, temperature, voltage and any ``keep`` columns.
    """
    kind = normalized_kind(F.col("kind"))
    return df.where(F.col("rack_id").isNotNull() & F.col(time).isNotNull() & kind.isNotNull()).select(
        "rack_id",
        time,
        "seq",
        kind.alias("kind"),
        F.when(kind == TEMPERATURE, F.col("temperature")).alias("temperature"),
        F.when(kind == POWER, F.col("voltage")).alias("voltage"),
        *keep,
    )


def with_ingestion_time(df: DataFrame, column: str = "ingest_ts") -> DataFrame:
    """Keeps an arrival-time column the source provides, else stamps the current time.

    A stored arrival time is preferred: ``current_timestamp()`` has one value
    per query (per micro-batch on streams), so bounds measured with it are
    measured between batches.
    """
    if column in df.columns:
        return df
    return df.withColumn(column, F.current_timestamp())
