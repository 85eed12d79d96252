"""A stored table with the latest state of every registered rack, brought up to date by each micro-batch.

What is known of a rack is kept as a few latest values, so a micro-batch reads only
its own readings and one row for each rack, however long the stream has run. Two
folders take turns for these rows: a micro-batch that is repeated after a failure
still finds what the one before it knew. Warnings that later readings may still
change are shown, but not remembered until they are settled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rackwatch.sources import schemas

# What is remembered of each rack: its latest values with their times; seq decides between equal times.
_KNOWN = ("reading", "temperature", "voltage", "warning", "alert")
_VALUE = "struct<ts: timestamp, seq: bigint, value: double>"
_STORED_WARNINGS = T.StructType([*schemas.WARNING_FLAGS.fields, T.StructField("batch", T.LongType())])
_STATE = "rack_id bigint, " + ", ".join(f"{name} {_VALUE}" for name in _KNOWN)


def _latest(rows: DataFrame, **values: tuple[Column, Column]) -> DataFrame:
    """One row for each rack: for each name, the latest ``value`` among the rows where ``condition`` holds."""
    found = [
        F.max(F.when(condition, F.struct("ts", "seq", value.cast("double").alias("value")))).cast(_VALUE).alias(name)
        for name, (condition, value) in values.items()
    ]
    return rows.groupBy("rack_id").agg(*found)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Each rack's latest reading, known temperature and known voltage, from typed events."""

    def known(name: str) -> tuple[Column, Column]:
        return F.col(name).isNotNull() & ~F.isnan(name), F.col(name)

    return _latest(readings, reading=(F.lit(True), F.lit(None)), temperature=known("temperature"), voltage=known("voltage"))


def latest_warnings(flags: DataFrame) -> DataFrame:
    """Each rack's latest warning and alert."""
    mean = F.col("avg_temperature")
    return _latest(flags, warning=(F.lit(True), mean), alert=(F.col("is_alert"), mean))


def latest_of(*known: DataFrame) -> DataFrame:
    """Brings together what several tables know of each rack."""
    rows = known[0].sparkSession.createDataFrame([], _STATE)
    for table in known:
        rows = rows.unionByName(table, allowMissingColumns=True)
    return rows.groupBy("rack_id").agg(*[F.max(name).alias(name) for name in _KNOWN])


def status_board(racks: DataFrame, known: DataFrame) -> DataFrame:
    """One row for each row of ``racks``, with nulls for what its rack lacks; other racks don't appear."""
    return racks.join(known, "rack_id", "left").select(
        "rack_id",
        "site",
        "hall",
        F.col("reading.ts").alias("last_ts"),
        F.col("temperature.value").alias("temperature"),
        F.col("temperature.ts").alias("temperature_ts"),
        F.col("voltage.value").alias("voltage"),
        F.col("voltage.ts").alias("voltage_ts"),
        F.col("warning.ts").alias("warning_ts"),
        F.col("warning.value").alias("avg_temperature"),
        F.col("alert.ts").alias("alert_ts"),
    )


def board_writer(
    out_dir: str,
    racks: DataFrame,
    readings_of: Callable[[DataFrame], DataFrame],
    write_matches: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that rewrites ``out_dir``/board after ``write_matches`` has stored the warnings.

    ``write_matches`` puts settled warnings into the micro-batch's own folder of
    ``out_dir``/warnings, and those still open into the folder of the next.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_matches(batch, batch_id)
        spark = batch.sparkSession
        table = f"{out_dir}/warnings"
        reader = spark.read.schema(_STORED_WARNINGS).option("basePath", table)
        warnings = reader.parquet(f"{table}/batch={{{batch_id},{batch_id + 1}}}")
        settled, still_open = (latest_warnings(warnings.where(F.col("batch") == number)) for number in (batch_id, batch_id + 1))
        known = [latest_readings(readings_of(batch)), settled]
        if batch_id:
            known.append(spark.read.schema(_STATE).parquet(f"{out_dir}/known/{(batch_id - 1) % 2}"))
        folder = f"{out_dir}/known/{batch_id % 2}"
        latest_of(*known).write.mode("overwrite").parquet(folder)
        stored = spark.read.schema(_STATE).parquet(folder)
        status_board(racks, latest_of(stored, still_open)).write.mode("overwrite").parquet(f"{out_dir}/board")

    return write
