"""Event-time matching on a log, exact whatever the clocks and partitions do.

Each rack has a clock of its own: the latest arrival among its readings, less
the allowed lateness. Readings later than allowed are left out, and a rack's
readings arrive in order, so nothing can change before that clock any more. No
other rack moves it: neither one whose clock runs hours ahead nor one whose log
partition is read hours behind.

A micro-batch matches its readings together with those that earlier ones left
open. What lies before the rack's clock is settled and goes to the batch's own
folder. Matches after it go to the folder of the *next* batch, which will replace
them. So the results are complete after every micro-batch, also when the feed
then falls quiet, and hold each match once. A micro-batch that is repeated after a
failure replaces all that it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.functions.timecols import seconds_to_micros

# Column with the time at which a reading arrived.
ARRIVED = "arrived"


def _clocks(rows: DataFrame) -> DataFrame:
    """Latest arrival of each rack, now and before this micro-batch (null for a new rack)."""
    latest = F.unix_micros(ARRIVED)
    return rows.groupBy("rack_id").agg(F.max(latest).alias("_now"), F.max(F.when(F.col("_carried"), latest)).alias("_before"))


def settling_writer(
    out_dir: str,
    readings_of: Callable[[DataFrame, int], DataFrame],
    matches_of: Callable[[DataFrame], DataFrame],
    sinks: dict[str, Callable[[DataFrame], DataFrame]],
    *,
    lookback_seconds: float,
    lateness_seconds: float,
    text_sinks: Callable[[DataFrame, int], None] | None = None,
    archive_dir: str | None = None,
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that matches readings and writes each result table under ``out_dir``.

    ``readings_of`` takes a micro-batch and its number and gives the readings that
    are on time (rack_id, ts, seq, ``arrived`` and what the pattern needs).
    ``matches_of`` gives their matches (rack_id, ts, ...), each depending on less than
    ``lookback_seconds`` of earlier readings. ``sinks`` names the result tables, each
    with what it takes from the matches. ``text_sinks`` takes all matches of a batch folder.

    A micro-batch reads and rewrites the open readings: those of the last
    ``lateness_seconds`` and ``lookback_seconds``, and those from clocks ahead.
    Two folders take turns, so a repeated micro-batch still finds its input.
    ``archive_dir`` holds the readings that a backfill left open; the first
    micro-batch takes them up, and adds to the backfill's tables.
    """
    lateness, lookback = seconds_to_micros(lateness_seconds), seconds_to_micros(lookback_seconds)

    def open_dir(batch_id: int) -> str:
        return f"{out_dir}/open/{batch_id % 2}"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = readings_of(batch, batch_id)
        rows = fresh.withColumn("_carried", F.lit(False))
        earlier = open_dir(batch_id - 1) if batch_id else archive_dir
        if earlier:
            carried = spark.read.schema(fresh.schema).parquet(earlier)
            rows = rows.unionByName(carried.withColumn("_carried", F.lit(True)))
        rows = rows.persist()
        clocks = _clocks(rows).persist()
        time = F.unix_micros("ts")
        fresh_matches = F.col("_before").isNull() | (time >= F.col("_before") - lateness)
        matches = matches_of(rows.drop("_carried")).join(clocks, "rack_id").where(fresh_matches).persist()
        try:
            settled = time < F.col("_now") - lateness
            for number, part in ((batch_id, matches.where(settled)), (batch_id + 1, matches.where(~settled))):
                for name, rows_of in sinks.items():
                    _replace(rows_of(part), f"{out_dir}/{name}", number, first=not number and not archive_dir)
                if text_sinks is not None:
                    text_sinks(part, number)
            still_open = rows.join(clocks, "rack_id").where(time >= F.col("_now") - lateness - lookback)
            still_open.select(fresh.columns).write.mode("overwrite").parquet(open_dir(batch_id))
        finally:
            for table in (matches, clocks, rows):
                table.unpersist()

    return write


def _replace(rows: DataFrame, table: str, batch_id: int, first: bool) -> None:
    """Writes a micro-batch's rows to its folder; the first one of a stream replaces the whole table."""
    if first:
        writer = rows.withColumn("batch", F.lit(batch_id).cast("long")).write.partitionBy("batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(table)
    else:
        rows.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

