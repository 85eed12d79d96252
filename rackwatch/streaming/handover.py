"""From archive to live: a batch backfill of history, then a stream that carries on without a seam.

A live reading that is on time is at most the allowed lateness older than the
handover. So the archive alone settles all matches before that. Later ones may
still change: the backfill stores them where the first micro-batch will replace them,
and leaves the stream the readings that they depend on.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rackwatch.plans import monitoring
from rackwatch.plans.validation import DEFAULT_ALLOWED_LATENESS_SECONDS
from rackwatch.profiles import DEFAULT_PROFILE, Profile
from rackwatch.sources.readings import typed_events
from rackwatch.streaming import jobs
from rackwatch.streaming.settling import ARRIVED


def _archive_dir(out_dir: str) -> str:
    return out_dir + "/archive_open"


def _live(spark: SparkSession, out_dir: str) -> bool:
    """Whether the stream has finished a micro-batch: the first one stores its open readings last."""
    try:
        spark.read.schema("seq long").parquet(out_dir + "/open/0")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def backfill_archive(
    archive: DataFrame,
    handover: datetime,
    out_dir: str,
    profile: Profile = DEFAULT_PROFILE,
    allowed_lateness_seconds: float = DEFAULT_ALLOWED_LATENESS_SECONDS,
) -> None:
    """Writes warnings and alerts of the readings that arrived before ``handover``, however late, under ``out_dir``.

    A repeated backfill replaces its own results and leaves those of a stream that has taken over.
    """
    spark = archive.sparkSession
    # To the stream, all of them arrived at the handover: its first matches begin where the settled ones end.
    readings = typed_events(archive, keep=("ingest_ts",)).withColumn("ingest_ts", F.lit(handover)).withColumnRenamed("ingest_ts", ARRIVED)
    settled_until = handover - timedelta(seconds=allowed_lateness_seconds)
    flags = monitoring.cascade(readings, profile).persist()
    parts = [(-1, flags.where(F.col("ts") < F.lit(settled_until)))]
    if not _live(spark, out_dir):
        still_open = readings.where(F.col("ts") >= F.lit(settled_until - timedelta(seconds=profile.lookback_seconds)))
        still_open.write.mode("overwrite").parquet(_archive_dir(out_dir))
        parts.append((0, flags.where(F.col("ts") >= F.lit(settled_until))))
    write = jobs.two_sink_writer(out_dir)
    for number, part in parts:
        write(part, number)
    flags.unpersist()


def start_after_archive(raw: DataFrame, out_dir: str, checkpoint_dir: str, **options) -> StreamingQuery:
    """Live monitoring that carries on from ``backfill_archive``, in the same tables; options as for start_rack_monitoring."""
    return jobs.start_rack_monitoring(raw, out_dir, checkpoint_dir, archive_dir=_archive_dir(out_dir), **options)
