"""Parsing and validation of the raw JSON message log.

Each body is parsed once into a VARIANT on the JVM, and the JSON type of
every field is read from it, so a quoted number is told apart from a number
and a missing field from a JSON null, without Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.operators.copies import drop_redelivered
from rackwatch.functions.predicates import POWER, TEMPERATURE, normalized_kind

NOT_JSON = "not_json"
BAD_RACK = "bad_rack"
BAD_KIND = "bad_kind"
BAD_TS = "bad_ts"
BAD_VALUE = "bad_value"

# Event time text: date, 'T', time with milliseconds, then Z or a +HH:MM / -HH:MM offset.
TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})$"
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def _end_mark(body: Column) -> Column:
    """Follows the body inside an array, to show that nothing stands between the body's object and its end.

    A hash of the body, so that no body can hold its own mark.
    """
    return F.xxhash64(body)


def _field_type(v: Column, name: str) -> Column:
    """JSON type name of a field of the body: BIGINT, DOUBLE, DECIMAL(p,s), STRING, VOID for null; null if absent."""
    return F.schema_of_variant(F.variant_get(v, f"$[0].{name}", "variant"))


def _assess(v: Column, body: Column) -> Column:
    """Reason (null if valid) and typed fields of one body, parsed as an array with its end mark after it.

    The body is a JSON object exactly when its text starts with a brace, which
    is far cheaper to test than the type of the whole value, and the mark is
    the second and last element: further text or objects would move it.
    """
    ends = (F.try_variant_get(v, "$[1]", "bigint") == _end_mark(body)) & F.try_variant_get(v, "$[2]", "string").isNull()
    is_object = F.coalesce(ends & body.rlike(r"^\s*\{"), F.lit(False))
    rack_type = _field_type(v, "rack")
    kind_type = _field_type(v, "kind")
    ts_type = _field_type(v, "ts")
    value_type = _field_type(v, "value")
    kind = normalized_kind(F.try_variant_get(v, "$[0].kind", "string"))
    ts_text = F.try_variant_get(v, "$[0].ts", "string")
    event_time = F.try_to_timestamp(ts_text, F.lit(TS_FORMAT))
    value_ok = value_type.isNull() | value_type.isin("VOID", "BIGINT", "DOUBLE", "FLOAT") | value_type.startswith(
        "DECIMAL"
    )
    bad_ts = (
        F.coalesce(ts_type != "STRING", F.lit(True))
        | ~F.coalesce(ts_text.rlike(TS_PATTERN), F.lit(False))
        | event_time.isNull()
    )
    reason = (
        F.when(~is_object, F.lit(NOT_JSON))
        .when(F.coalesce(rack_type != "BIGINT", F.lit(True)), F.lit(BAD_RACK))
        .when(F.coalesce(kind_type != "STRING", F.lit(True)) | kind.isNull(), F.lit(BAD_KIND))
        .when(bad_ts, F.lit(BAD_TS))
        .when(~value_ok, F.lit(BAD_VALUE))
    )
    return F.struct(
        reason.alias("reason"),
        F.try_variant_get(v, "$[0].rack", "bigint").alias("_rack"),
        kind.alias("_kind"),
        event_time.alias("_ts"),
        F.try_variant_get(v, "$[0].value", "double").alias("_value"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Adds ``reason`` (first failed check, null if valid) and the typed reading columns.

    Checks in order: not_json (null, empty, or anything but one JSON object), bad_rack
    (missing, null or not a JSON integer), bad_kind (missing, not a string, or
    not temperature or power after trimming and lower-casing), bad_ts
    (missing, not a string, or not of the expected form), bad_value (present
    and neither null nor a JSON number).

    The body is parsed once per message. The parsed value is assessed in a
    projection of its own, which the optimizer does not merge into the parse
    because the value is used many times; the assessment is then expanded with
    ``inline``, so later filters on the reason stay above that generator and
    cannot copy the parse into themselves.
    """
    columns = messages.columns
    # Of a repeated key the last value counts.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    marked = F.concat(F.lit("["), F.col("body"), F.lit(","), _end_mark(F.col("body")).cast("string"), F.lit("]"))
    parsed = messages.withColumn("_parsed", F.try_parse_json(marked))
    assessed = parsed.select(*columns, _assess(F.col("_parsed"), F.col("body")).alias("_assessment"))
    return assessed.select(*columns, F.inline(F.array(F.col("_assessment"))))


def staged_messages(parsed: DataFrame) -> DataFrame:
    """Parsed messages ready to be written once: a ``status`` of valid or rejected, typed
    fields, and the body only where it is needed (rejected messages), so the staging table
    stays small."""
    valid = F.col("reason").isNull()
    return parsed.select(
        "msg_offset",
        "partition_id",
        "received_at",
        F.when(~valid, F.col("body")).alias("body"),
        "reason",
        "_rack",
        "_kind",
        "_ts",
        "_value",
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
    )


def valid_readings(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings of valid messages; redelivered copies are not yet removed.

    Columns: rack_id, ts (UTC instant), seq (the offset), kind, temperature,
    voltage, received_at, and the message columns in ``keep``.
    """
    return parsed.where(F.col("reason").isNull()).select(
        F.col("_rack").alias("rack_id"),
        F.col("_ts").alias("ts"),
        F.col("msg_offset").alias("seq"),
        F.col("_kind").alias("kind"),
        F.when(F.col("_kind") == TEMPERATURE, F.col("_value")).alias("temperature"),
        F.when(F.col("_kind") == POWER, F.col("_value")).alias("voltage"),
        "received_at",
        *keep,
    )


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Invalid messages with their reason and unchanged body; copies not yet removed."""
    return parsed.where(F.col("reason").isNotNull()).select("msg_offset", "partition_id", "received_at", "reason", "body")


def ingest_messages(messages: DataFrame) -> DataFrame:
    """One typed reading per distinct offset of a valid message."""
    return drop_redelivered(valid_readings(parse_messages(messages)))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct offset of an invalid message."""
    return drop_redelivered(rejected_messages(parse_messages(messages)))
