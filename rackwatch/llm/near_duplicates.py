"""Near-duplicate documents by HyperMinHash: compressed MinHash signatures of word shingles.

Every shingle is hashed anew for each of REGISTERS buckets. A bucket keeps its
smallest hash, not as 64 bits but as the number of leading zeros and the few bits
that follow the first one. Documents that agree in a band of registers form candidate
clusters. Within these the share of equal registers, less those that agree by chance,
estimates the Jaccard similarity; pairs that may reach the threshold are then
compared by their full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.components import connected_components
from rackwatch.llm.jaccard_join import shingle_sets
from rackwatch.llm.similar_sets import Screen, candidate_clusters, cluster_links
from rackwatch.llm.storage import saved
from rackwatch.llm.text import mix
from rackwatch.operators.membership import keep_members

# Sets of similarity 0.85 miss all of 32 bands of 6 with a chance below one in a million.
BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10

# Estimates lie up to this many standard deviations below the similarity.
DEVIATIONS = 5

# Odd factors that hash shingles, themselves well-mixed hashes, for each bucket.
_FACTORS = np.random.default_rng(86).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Shingles are hashed for all buckets while they are in the processor's cache.
CHUNK = 30_000

# Stands for a missing doc_id.
NO_ID = 2**63 - 1


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of REGISTERS 16-bit values for each set of shingle hashes; none of the sets may be empty."""
    least = np.empty((REGISTERS, len(sets)), np.uint64)
    sizes = np.array([len(s) for s in sets])
    groups = np.cumsum(sizes) // CHUNK
    for rows in np.split(np.arange(len(sets)), np.flatnonzero(np.diff(groups)) + 1):
        if len(rows):
            shingles = np.concatenate([sets[row] for row in rows])
            starts = np.cumsum(sizes[rows]) - sizes[rows]
            for bucket, factor in enumerate(_FACTORS):
                least[bucket, rows] = np.minimum.reduceat(shingles * factor, starts)
    fraction, exponent = np.frexp(np.maximum(least, np.uint64(1)).T.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int64)
    return (zeros << MANTISSA_BITS | mantissa).astype("<u2")


def estimate(equal: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of a set with others, from how many of their registers are equal.

    Two different smallest hashes u share a register if both fall into its range,
    whose width is about 0.72 u / 2**MANTISSA_BITS. Over all u that has a chance
    of about 0.72 / 2**MANTISSA_BITS * n m / (n + m)**2.
    """
    by_chance = 0.72 / 2**MANTISSA_BITS * size * sizes / (size + sizes) ** 2
    return (equal / REGISTERS - by_chance) / (1 - by_chance)


def register_screen(percent: int) -> Screen:
    """Rules out pairs whose estimated similarity lies clearly below ``percent``."""
    goal = percent / 100
    least = goal - DEVIATIONS * (goal * (1 - goal) / REGISTERS) ** 0.5

    def prepare(rows: pd.DataFrame, sets: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
        held = np.frombuffer(b"".join(rows.registers), "<u2").reshape(len(rows), REGISTERS)
        sizes = np.array([len(s) for s in sets], np.float64)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            return estimate((held[others] == held[i]).sum(axis=1), sizes[i], sizes[others]) >= least

        return near

    return prepare


def _content(elements: np.ndarray) -> int:
    return int(np.sum(elements * (elements >> np.uint64(1)), dtype=np.uint64).view(np.int64))


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Size, content hash and registers of each document's set of shingles."""

    def sign(batches):
        for rows in batches:
            sets = list(shingle_sets(rows.text, words))
            filled = [i for i, s in enumerate(sets) if len(s)]
            held = np.full(len(sets), None, object)
            held[filled] = [r.tobytes() for r in registers([sets[i] for i in filled])] if filled else []
            sizes = [len(s) for s in sets]
            yield pd.DataFrame({"doc_id": rows.doc_id, "n_shingles": sizes, "id": [_content(s) for s in sets], "registers": held})

    return docs.mapInPandas(sign, "doc_id long, n_shingles long, id long, registers binary")


def _band_keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of each set's bands of registers, with its id for each."""
    ids = batch.column("id").to_numpy(zero_copy_only=False)
    held = np.frombuffer(b"".join(batch.column("registers").to_pylist()), "<u2").reshape(len(ids), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(ids), BANDS))
    for row in range(0, ROWS, 3):
        keys = mix(keys ^ (held[:, :, row] << np.uint64(40) | held[:, :, row + 1] << np.uint64(24) | held[:, :, row + 2] << np.uint64(8)))
    yield keys.ravel(), np.repeat(ids, BANDS)


def _texts(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The text of a document for each wanted set (id, doc_id, registers)."""

    def name(batches):
        for rows in batches:
            yield pd.DataFrame({"id": [_content(s) for s in shingle_sets(rows.text, words)], "text": rows.text})

    near = keep_members(docs, wanted, "doc_id").select("doc_id", "text")
    return near.mapInPandas(name, "id long, text string").join(wanted.select("id", "registers"), "id")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 85) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id and kept, one row for each document.

    Documents link when 100 * common >= percent * united over their sets of
    distinct ``words``-word shingles. A text with fewer words is one shingle; a
    null or blank text has an empty set and links with nothing. component_id is
    the smallest doc_id that links lead to, and kept says whether the document
    has that id itself. Rows without a doc_id take part, but stay only as a group
    without any id, all of them; rows that repeat a doc_id are compared each by
    its own text. Other columns are ignored.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    signed = saved(_signatures(docs, words), "document-registers")
    first = F.struct("doc_id", "registers", "n_shingles")
    sets = signed.where("n_shingles > 0").groupBy("id").agg(F.min(first).alias("first"))
    sets = saved(sets.select("id", "first.*"), "distinct-registers")
    n_sets = sets.count()

    near = candidate_clusters(sets.select("id", "registers"), _band_keys, n_sets, BANDS * n_sets)
    clusters = saved(near.join(sets.select("id", F.col("n_shingles").alias("size")), "id"), "near-duplicate-clusters")
    wanted = sets.join(clusters.select("id"), "id", "left_semi")
    links = cluster_links(
        _texts(docs, wanted, words), clusters, partial(shingle_sets, words=words), percent, register_screen(percent)
    )
    linked = connected_components(links, "a", "b").toDF("id", "component")

    group = F.coalesce("component", "id").alias("group")
    grouped = sets.select("id", "doc_id").join(linked, "id", "left").select("id", "doc_id", group)
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = saved(grouped.join(smallest, "group").select("id", "component_id"), "near-duplicate-groups")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    found = signed.select("doc_id", "n_shingles", "id").join(named, "id", "left").withColumn("component_id", component)
    return found.select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif("component_id", F.lit(NO_ID)).alias("component_id"),
        (F.col("doc_id") == F.col("component_id")).alias("kept"),
    )
