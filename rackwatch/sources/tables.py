"""Parquet readers with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rackwatch.sources import schemas


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_rack_readings(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.RACK_READINGS)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.TELEMETRY_MESSAGES)


def read_warning_feed(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.WARNING_FEED)


def read_racks(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.RACKS)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.EVENTS)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
