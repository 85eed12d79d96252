"""Connected components of a large graph by repeated star contraction (distributed union-find).

Each round links every node's neighbours to the smallest one, first the larger
neighbours, then the smaller ones. The number of rounds grows with the logarithm
of the longest path. Edges never leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.storage import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = both.where("b > a").join(least, "a")
    return larger.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Takes and returns edges with ``a`` above ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """Component (its smallest node) for each node that isn't itself the smallest of its component.

    ``first`` and ``second`` are long columns; edges with a null end, loops and
    repeated edges add nothing.
    """
    a, b = F.col(first), F.col(second)
    current = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    current, before = saved(current, "component-edges"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        current = saved(_small_star(_large_star(current)), "component-edges")
