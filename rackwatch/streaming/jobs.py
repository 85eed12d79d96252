"""Streaming monitoring jobs: sources, matching and idempotent sinks.

Results go to two sinks (warnings with their alert flag, and alerts) from one
computation through ``foreachBatch``. Each micro-batch writes into folders
named by its batch id with overwrite, so a batch replayed after a restart
replaces its own output and never duplicates rows. Checkpoints record source
offsets, so a stopped job resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from rackwatch.plans import monitoring
from rackwatch.plans.rendering import rendered_results, write_text_sinks
from rackwatch.plans.validation import DEFAULT_ALLOWED_LATENESS_SECONDS, is_late, lateness_seconds
from rackwatch.profiles import DEFAULT_PROFILE, Profile
from rackwatch.sources import messages as msg
from rackwatch.sources import schemas
from rackwatch.sources.readings import typed_events
from rackwatch.streaming.arrivals import arrival_flags
from rackwatch.streaming.board import board_writer
from rackwatch.streaming.settling import ARRIVED, settling_writer

FLAGS_SCHEMA = schemas.WARNING_FLAGS
ALERTS_SCHEMA = schemas.ALERTS


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = 1) -> DataFrame:
    """A folder of Parquet files as a stream, oldest file first, with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def _start(writer, checkpoint_dir: str, available_now: bool, state_partitions: int | None = None) -> StreamingQuery:
    """Starts a query; ``state_partitions`` sets its number of state partitions.

    A stream fixes its shuffle and state partitions when its checkpoint is
    created, from the session setting at start. The setting is changed only
    while the query starts (the query keeps its own copy) and then restored.
    """
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if state_partitions is None:
        return writer.start()
    spark = SparkSession.getActiveSession()
    previous = spark.conf.get(PARTITIONS_CONF)
    spark.conf.set(PARTITIONS_CONF, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS_CONF, previous)


def two_sink_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing warnings and alerts of one micro-batch, idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        flags = batch.persist()
        try:
            for name, rows in (("warnings", monitoring.monitor_flags(flags)), ("alerts", monitoring.alerts(flags))):
                rows.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")
        finally:
            flags.unpersist()

    return write


def read_sink(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Everything a two-sink job wrote to one of its folders."""
    return spark.read.schema(schema).option("basePath", folder).parquet(f"{folder}/batch=*").select(
        *schema.fieldNames()
    )


def on_time_readings(raw: DataFrame, allowed_lateness_seconds: float) -> DataFrame:
    """Usable readings that are not late; late ones are left out and break nothing."""
    typed = typed_events(raw, keep=("ingest_ts",))
    return typed.where(~is_late("ingest_ts", "ts", allowed_lateness_seconds))


def _text_sinks(text_dir: str | None) -> Callable[[DataFrame, int], None] | None:
    if text_dir is None:
        return None

    def write(flags: DataFrame, batch_id: int) -> None:
        folders = (f"{text_dir}/{name}/batch={batch_id}" for name in ("warnings", "alerts"))
        write_text_sinks(rendered_results(flags), *folders)

    return write


def _start_settling(
    raw: DataFrame,
    readings_of: Callable[[DataFrame, int], DataFrame],
    out_dir: str,
    checkpoint_dir: str,
    profile: Profile,
    allowed_lateness_seconds: float,
    available_now: bool,
    text_dir: str | None = None,
    archive_dir: str | None = None,
) -> StreamingQuery:
    write = settling_writer(
        out_dir,
        readings_of,
        partial(monitoring.cascade, profile=profile),
        {"warnings": monitoring.monitor_flags, "alerts": monitoring.alerts},
        lookback_seconds=profile.lookback_seconds,
        lateness_seconds=allowed_lateness_seconds,
        text_sinks=_text_sinks(text_dir),
        archive_dir=archive_dir,
    )
    return _start(raw.writeStream.foreachBatch(write), checkpoint_dir, available_now)


def start_rack_monitoring(
    raw: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    profile: Profile = DEFAULT_PROFILE,
    allowed_lateness_seconds: float = DEFAULT_ALLOWED_LATENESS_SECONDS,
    available_now: bool = True,
    text_dir: str | None = None,
    archive_dir: str | None = None,
) -> StreamingQuery:
    """Live monitoring of a rack-readings stream in event time, writing both sinks.

    Readings later than allowed are dropped; no other reading is, whatever the
    clocks of other racks (see ``rackwatch.streaming.settling``). The sinks are
    complete after every micro-batch. ``text_dir`` adds the printed warning and
    alert records as text folders. ``archive_dir`` carries on from a backfill
    (see ``rackwatch.streaming.handover``).
    """

    def readings(batch: DataFrame, batch_id: int) -> DataFrame:
        return on_time_readings(batch, allowed_lateness_seconds).withColumnRenamed("ingest_ts", ARRIVED)

    return _start_settling(
        raw, readings, out_dir, checkpoint_dir, profile, allowed_lateness_seconds, available_now, text_dir, archive_dir
    )


def start_status_board(
    raw: DataFrame,
    racks: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    profile: Profile = DEFAULT_PROFILE,
    allowed_lateness_seconds: float = DEFAULT_ALLOWED_LATENESS_SECONDS,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps ``out_dir``/board current: the latest temperature, voltage, warning and alert of every registered rack.

    Readings later than allowed are dropped. One that arrives out of order replaces nothing newer.
    """

    def readings(batch: DataFrame, batch_id: int = 0) -> DataFrame:
        return on_time_readings(batch, allowed_lateness_seconds).withColumnRenamed("ingest_ts", ARRIVED)

    write_matches = settling_writer(
        out_dir,
        readings,
        partial(monitoring.cascade, profile=profile),
        {"warnings": monitoring.monitor_flags},
        lookback_seconds=profile.lookback_seconds,
        lateness_seconds=allowed_lateness_seconds,
    )
    write = board_writer(out_dir, racks, readings, write_matches)
    return _start(raw.writeStream.foreachBatch(write), checkpoint_dir, available_now)


def start_late_sink(
    raw: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    allowed_lateness_seconds: float = DEFAULT_ALLOWED_LATENESS_SECONDS,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Side output of late readings (stateless, exactly once through the file sink)."""
    typed = typed_events(raw, keep=("ingest_ts",))
    late = typed.where(is_late("ingest_ts", "ts", allowed_lateness_seconds)).select(
        "seq", "rack_id", "ts", "ingest_ts", lateness_seconds("ingest_ts", "ts").alias("lateness_s")
    )
    writer = late.writeStream.format("parquet").option("path", out_dir)
    return _start(writer, checkpoint_dir, available_now, state_partitions)


def start_arrival_monitoring(
    raw: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    profile: Profile = DEFAULT_PROFILE,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Monitoring timed by arrival: each match is written by the micro-batch that brings its last reading.

    Live, micro-batches follow each other at once, so warnings and alerts come out
    within seconds, and the last ones need no further reading. Readings without an
    event time take part.
    """
    typed = typed_events(raw, time="ingest_ts")
    flags = arrival_flags(typed.withColumnRenamed("ingest_ts", "ts"), profile)
    return _start(flags.writeStream.foreachBatch(two_sink_writer(out_dir)), checkpoint_dir, available_now, state_partitions)


def start_feed_alerts(
    raw_feed: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    profile: Profile = DEFAULT_PROFILE,
    allowed_lateness_seconds: float = DEFAULT_ALLOWED_LATENESS_SECONDS,
    available_now: bool = True,
) -> StreamingQuery:
    """Alert stage over a stream of published warnings, to ``out_dir``/alerts; late warnings are dropped."""

    def warnings(batch: DataFrame, batch_id: int) -> DataFrame:
        on_time = batch.where(~is_late("ingest_ts", "ts", allowed_lateness_seconds))
        return on_time.select("rack_id", "ts", "seq", "avg_temperature", F.col("ingest_ts").alias(ARRIVED))

    write = settling_writer(
        out_dir,
        warnings,
        partial(monitoring.feed_pairs, profile=profile),
        {"alerts": monitoring.alerts},
        lookback_seconds=profile.alert_seconds,
        lateness_seconds=allowed_lateness_seconds,
    )
    return _start(raw_feed.writeStream.foreachBatch(write), checkpoint_dir, available_now)


def _received_hour() -> Column:
    """Hours since 1970 at which a message was received."""
    return F.floor(F.unix_micros("received_at") / 3_600_000_000).cast("long")


def _unstored(messages: DataFrame, folder: str, offset: str, hours: list[int], batch_id: int) -> DataFrame:
    """Messages whose offset no earlier micro-batch stored in ``folder``. Only the folders of ``hours`` are read."""
    wanted = ",".join(map(str, hours))
    reader = messages.sparkSession.read.schema(f"{offset} long, hour long, batch long").option("basePath", folder)
    try:
        stored = reader.parquet(f"{folder}/hour={{{wanted}}}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return messages
    earlier = stored.where(F.col("batch") < batch_id).select(F.col(offset).alias("msg_offset"))
    return messages.join(earlier, "msg_offset", "left_anti")


def _store(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Writes a micro-batch's rows by hour of receipt. The first one replaces the table, a repeated one its own rows."""
    mode = "dynamic" if batch_id else "static"
    writer = rows.withColumn("batch", F.lit(batch_id).cast("long")).write.partitionBy("hour", "batch")
    writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(folder)


def message_ingest_writer(telemetry_dir: str, quarantine_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that stores each message once, as a typed reading or in quarantine.

    Copies of a message share their receive time, so a message already stored
    can only be among those of the same hour. That holds however long after
    the others a log partition is read, and it needs no state. A replayed
    micro-batch replaces its own output and ignores it when it looks for copies.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.withColumn("hour", _received_hour()).dropDuplicates(["msg_offset"])
        hours = [r.hour for r in fresh.select("hour").distinct().collect()] if batch_id else []
        if hours:
            for folder, offset in ((telemetry_dir, "seq"), (quarantine_dir, "msg_offset")):
                fresh = _unstored(fresh, folder, offset, hours, batch_id)
        parsed = msg.parse_messages(fresh).persist()
        try:
            outputs = (
                (msg.valid_readings(parsed, keep=("partition_id", "hour")), telemetry_dir),
                (msg.rejected_messages(parsed).withColumn("hour", _received_hour()), quarantine_dir),
            )
            for rows, folder in outputs:
                _store(rows, folder, batch_id)
        finally:
            parsed.unpersist()

    return write


def start_message_ingest(
    raw_messages: DataFrame, telemetry_dir: str, quarantine_dir: str, checkpoint_dir: str, *, available_now: bool = True
) -> StreamingQuery:
    """Parses the message log as a stream into a telemetry table and a quarantine table.

    Both tables are partitioned by the hour of receipt and by micro-batch.
    """
    writer = raw_messages.writeStream.foreachBatch(message_ingest_writer(telemetry_dir, quarantine_dir))
    return _start(writer, checkpoint_dir, available_now)


def start_message_monitoring(
    raw_messages: DataFrame,
    out_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    *,
    profile: Profile = DEFAULT_PROFILE,
    allowed_lateness_seconds: float = DEFAULT_ALLOWED_LATENESS_SECONDS,
    available_now: bool = True,
) -> StreamingQuery:
    """Messages parsed and validated in the stream, then matched; each invalid one is quarantined once.

    A reading received more than the allowed lateness after its event time is
    dropped; no other is, even if its log partition is read long after the others
    or another reading's time lies ahead. The results are the same wherever and
    however often the job stops.
    """

    def readings(batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = msg.parse_messages(batch)
        rejected = msg.rejected_messages(parsed).withColumn("hour", _received_hour()).dropDuplicates(["msg_offset"]).persist()
        hours = [r.hour for r in rejected.select("hour").distinct().collect()] if batch_id else []
        fresh = _unstored(rejected, quarantine_dir, "msg_offset", hours, batch_id) if hours else rejected
        _store(fresh, quarantine_dir, batch_id)
        rejected.unpersist()
        valid = msg.valid_readings(parsed).where(~is_late("received_at", "ts", allowed_lateness_seconds))
        return valid.select("rack_id", "ts", "seq", "kind", "temperature", F.col("received_at").alias(ARRIVED))

    return _start_settling(raw_messages, readings, out_dir, checkpoint_dir, profile, allowed_lateness_seconds, available_now)


def await_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Waits for bounded (available-now) runs to finish; raises a query's failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))

