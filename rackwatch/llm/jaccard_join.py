"""Similarity join of documents on their word shingles, by partition enumeration.

Two sets with a Jaccard similarity of at least ``threshold`` differ in few
elements compared with their sizes. Sets are banded by size. For each band the
range of element hashes is cut into parts, and each part into sub-parts; a
signature stands for a set's elements in all but a few sub-parts of one part.
There are so many parts that two similar sets always agree in at least one
signature, so no link is lost. Documents that share signatures form candidate
clusters, within which links are checked exactly, block by block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.components import connected_components
from rackwatch.llm.similar_sets import candidate_clusters, cluster_links, split_clusters
from rackwatch.llm.storage import saved
from rackwatch.llm.text import distinct, mix, shingles, words_of
from rackwatch.operators.membership import keep_members

# Shingles are counted in this many slots, by their hash. Those of a slot with COMMON more
# than the average, as a share of all documents, count as common.
SLOT_BITS = 18
COMMON = 0.001
RARE_WEIGHT = 64


def most_different(total: int, percent: int) -> int:
    """Largest symmetric difference of two linked sets whose sizes add up to ``total``."""
    return (100 - percent) * total // (100 + percent)


def _largest(band: int, percent: int) -> int:
    """Largest set size of a band. Sets can be linked within a band and with the next one only."""
    return int((100 / percent) ** (band + 1))


@lru_cache(maxsize=1024)
def _plan(band: int, percent: int) -> tuple[int, int, np.ndarray, int]:
    """Parts, sub-parts, chosen sub-parts of each signature, and spare parts of a size band."""
    differ = most_different(2 * _largest(band, percent), percent)
    if differ < 8:
        parts, split, missing, spare = 1, differ + 3, differ, 0
    else:
        spare = max(1, differ // 6)
        parts, split, missing = differ // 2 + 1 + spare, 3, 1
    chosen = list(combinations(range(split), split - missing))
    choice = np.zeros((len(chosen), split), np.uint64)
    for row, kept in enumerate(chosen):
        choice[row, list(kept)] = 1
    return parts, split, choice, spare


def _bands(size: int, percent: int) -> list[int]:
    """The size band of a set and, if it can be linked with a set of the next band, that one too.

    Sets that can only be linked with equal sets need no signatures.
    """
    if not most_different(2 * size + 1, percent):
        return []
    band = int(np.log(size) / np.log(100 / percent))
    band += (_largest(band, percent) < size) - (band > 0 and _largest(band - 1, percent) >= size)
    return [band, band + 1] if 100 * size >= percent * (_largest(band, percent) + 1) else [band]


def _signatures(elements: np.ndarray, common: np.ndarray, percent: int, salt: int = 0) -> np.ndarray:
    """Signatures of a sorted set of hashes; ``common`` says for each slot if its shingles are common.

    Each ``salt`` deals the elements into parts in another way.

    Signatures of few or common elements bring unrelated sets together. Similar
    sets agree in more parts than there are spare ones, so each set can do
    without the weakest signatures of that many parts: of the signatures that two
    sets share, both keep the strongest.
    """
    found = []
    weights = np.where(common[_slots(elements)], 1, RARE_WEIGHT)
    if salt:
        elements = mix(elements + np.uint64(salt))
        order = np.argsort(elements)
        elements, weights = elements[order], weights[order]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(elements, dtype=np.uint64)])
    weights = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weights, dtype=np.uint64)])
    for band in _bands(len(elements), percent):
        parts, split, choice, spare = _plan(band, percent)
        width = np.uint64(2**64 // (parts * split) + 1)
        edges = np.searchsorted(elements, np.arange(1, parts * split, dtype=np.uint64) * width)
        edges = np.concatenate([[0], edges, [len(elements)]])
        content = (sums[edges[1:]] - sums[edges[:-1]]).reshape(parts, split)
        strength = (weights[edges[1:]] - weights[edges[:-1]]).reshape(parts, split) @ choice.T
        names = np.arange(strength.size, dtype=np.uint64).reshape(strength.shape) + np.uint64(band << 40)
        values = mix(content @ choice.T + mix(names))
        found.append(values[strength >= np.sort(strength.min(axis=1))[spare]])
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _slots(elements: np.ndarray) -> np.ndarray:
    return (elements & np.uint64(2**SLOT_BITS - 1)).astype(np.int64)


def _common_slots(docs: DataFrame, words: int, n_docs: int, elements: int) -> np.ndarray:
    """Says for each slot if its shingles are common. All documents are counted; the result has a fixed size."""

    def count(batches):
        seen = np.zeros(2**SLOT_BITS, np.int64)
        for rows in batches:
            for found in shingle_sets(rows.text, words):
                np.add.at(seen, _slots(found), 1)
        slots = np.flatnonzero(seen)
        yield pd.DataFrame({"slot": slots, "n": seen[slots]})

    counts = docs.mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    common = np.zeros(2**SLOT_BITS, bool)
    often = elements / 2**SLOT_BITS + COMMON * n_docs + 10
    common[[row.slot for row in counts.where(F.col("n") > often).select("slot").toLocalIterator()]] = True
    return common


def shingle_sets(texts: Iterable[str | None], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    return (distinct(shingles(hashes, words)) for hashes in words_of(texts))


def _measured(docs: DataFrame, words: int) -> DataFrame:
    """Size and content hash of each document's set."""

    def measure(batches):
        for rows in batches:
            found = [
                (len(s), int(np.sum(s * (s >> np.uint64(1)), dtype=np.uint64).view(np.int64)))
                for s in shingle_sets(rows.text, words)
            ]
            sizes, content = zip(*found) if found else ((), ())
            yield pd.DataFrame({"doc_id": rows.doc_id, "n_shingles": sizes, "content": content})

    return docs.mapInPandas(measure, "doc_id long, n_shingles long, content long")


def _signed(
    batch: pa.RecordBatch, common: np.ndarray, words: int, percent: int, salt: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Signatures of each document's set, with its id for each."""
    for doc_id, elements in zip(batch.column("id").to_pylist(), shingle_sets(batch.column("text").to_pylist(), words)):
        found = _signatures(elements, common, percent, salt)
        yield found, np.full(len(found), doc_id, np.int64)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links, with one row for each document.

    Documents link when 100 * common >= percent * united over their sets of
    distinct ``words``-word shingles. A text with fewer words is one shingle; a
    null or blank text has an empty set and links with nothing. component_id is
    the smallest doc_id that links lead to. Each doc_id should occur once; rows
    without one get their own set size and no component. Other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text")
    sized = saved(_measured(docs, words), "shingle-sets")
    filled = sized.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = filled.groupBy("content").agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("size"))
    same = saved(same, "distinct-sets")

    # One document stands for all with an equal set.
    firsts = keep_members(docs, same.withColumnRenamed("id", "doc_id"), "doc_id")
    n_docs, counted = sized.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    common = _common_slots(docs, words, n_docs, counted)
    n_sets, elements = same.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    signed = partial(_signed, common=common, words=words, percent=percent)
    firsts = firsts.withColumnRenamed("doc_id", "id")
    near = candidate_clusters(firsts, signed, n_sets, elements)
    clusters = saved(near.join(same.select("id", "size"), "id"), "candidate-clusters")
    clusters = split_clusters(firsts, clusters, lambda salt: partial(signed, salt=salt))
    texts = keep_members(docs, clusters.withColumnRenamed("id", "doc_id"), "doc_id").toDF("id", "text")
    links = cluster_links(texts, clusters, partial(shingle_sets, words=words), percent)
    linked = connected_components(links, "a", "b").toDF("id", "component")

    groups = same.join(linked, "id", "left").select("content", F.coalesce("component", "id").alias("component_id"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return sized.join(groups, "content", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id")
    )
