"""Comparison of warnings published upstream with warnings recomputed from the same readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackwatch.operators.copies import drop_redelivered

MISSING, EXTRA, DIFFERENT = "missing", "extra", "different"

# Means that lie further apart than this differ.
TOLERANCE = 0.001


def _numbered(warnings: DataFrame, mean: str) -> DataFrame:
    """Warnings with their place among those of the same rack and time."""
    nth = F.row_number().over(Window.partitionBy("rack_id", "ts").orderBy("seq"))
    return warnings.select("rack_id", "ts", nth.alias("nth"), F.struct(F.col("avg_temperature").alias("avg")).alias(mean))


def reconcile(published: DataFrame, recomputed: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Warnings that only one side has, and those whose means differ.

    Both sides have rack_id, ts, seq and avg_temperature. They pair up by rack and
    time; of several with both in common, the first by seq pairs with the first, and so
    on. ``status`` is missing (only recomputed), extra (only published) or different;
    a published mean that is null or NaN always differs. Repeated published rows count once.
    """
    published = drop_redelivered(published.select("rack_id", "ts", "seq", "avg_temperature"))
    pairs = _numbered(published, "published").join(_numbered(recomputed, "recomputed"), ["rack_id", "ts", "nth"], "full")
    ours, theirs = F.col("recomputed.avg"), F.col("published.avg")
    status = (
        F.when(F.col("published").isNull(), MISSING)
        .when(F.col("recomputed").isNull(), EXTRA)
        .when(theirs.isNull() | F.isnan(theirs) | (F.abs(theirs - ours) > tolerance), DIFFERENT)
    )
    found = pairs.withColumn("status", status).where("status IS NOT NULL")
    return found.select("rack_id", "ts", "nth", "status", theirs.alias("published_avg"), ours.alias("recomputed_avg"))
