"""Where jobs put what they write.

Jobs write result tables under an output root. It is taken from the session
setting ``spark.rackwatch.outputDir`` when set, else from a folder inside the
cluster's shared checkpoint folder (``spark.checkpoint.dir``). Nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.rackwatch.outputDir"
BUCKET_SECONDS_CONF = "spark.rackwatch.bucketSeconds"
MATCH_STRATEGY_CONF = "spark.rackwatch.matchStrategy"
RANGE_START_CONF = "spark.rackwatch.rangeStart"
RANGE_END_CONF = "spark.rackwatch.rangeEnd"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session was started with."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder for outputs: set spark.checkpoint.dir or "
            f"{OUTPUT_DIR_CONF} on the session"
        )
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/rackwatch-output"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder of a job's results over one folder of tables. It is always the same, so that a rerun replaces them."""
    source = re.sub(r"[^A-Za-z0-9.]+", "-", data_dir).strip("-")
    return f"{output_root(spark)}/{job}/{source}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for what only one run of ``job`` uses."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def bucket_seconds(spark: SparkSession) -> float | None:
    """Event-time bucket width for matching, from ``spark.rackwatch.bucketSeconds``.

    Unset means the operators' default (ten minutes, at least eight
    lookbacks). A smaller width splits a very dense rack into more tasks, at
    the price of copying the lookback into more buckets.
    """
    value = spark.conf.get(BUCKET_SECONDS_CONF, None)
    return float(value) if value else None


def match_strategy(spark: SparkSession) -> str:
    """How the warning-and-alert cascade crosses bucket edges: ``copies`` (default) or ``carry``."""
    return spark.conf.get(MATCH_STRATEGY_CONF, "copies") or "copies"


def instant_setting(spark: SparkSession, name: str, default: datetime) -> datetime:
    """An ISO-8601 instant from a session setting (UTC when it has no offset), else ``default``."""
    value = spark.conf.get(name, None)
    if not value:
        return default
    parsed = datetime.fromisoformat(value)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
