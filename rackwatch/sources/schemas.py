"""Explicit schemas of the inputs; readers never infer a schema."""

from pyspark.sql import types as T

RACK_READINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("rack_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("voltage", T.DoubleType()),
    ]
)

TELEMETRY_MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

WARNING_FEED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("rack_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("avg_temperature", T.DoubleType()),
    ]
)

RACKS = T.StructType(
    [
        T.StructField("rack_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("hall", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("slot", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("installed_at", T.TimestampType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

# Outputs: one row per warning with its alert flag, and one row per alert.
WARNING_FLAGS = T.StructType(
    [
        T.StructField("rack_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("is_alert", T.BooleanType()),
    ]
)

ALERTS = T.StructType(WARNING_FLAGS.fields[:3])
