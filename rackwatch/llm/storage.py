"""Intermediate tables of the text operators, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rackwatch.session import new_run_dir

# Settings that hold while a table is written. Spark deletes the shuffle files of a query when it
# ends, and Python workers get a few megabytes at a time, however long the texts of a table are.
WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under the session's output root and returns the written table.

    This cuts the lineage: later steps, and retries after a lost executor, read
    the files instead of recomputing what led to them. The shuffle files behind
    them are of no more use, so they go at once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = {key: spark.conf.get(key, None) for key in WRITE_CONF}
    try:
        for key, value in WRITE_CONF.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)
