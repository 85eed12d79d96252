"""Ranked lexical search: the best documents for each text of a query set.

Documents are scored by how often they hold a query's terms, rarer terms and
shorter documents counting more. Every task turns its share of the documents
into lists, one for each term, with the highest scores first, and reads all
lists of a query side by side (the threshold algorithm without random access).
What has been read gives each document a lower and an upper bound: a term not
yet met can add no more than the list's next entry. Reading goes on until no
unread document can enter the best ones and all of their scores are exact. The
best of all tasks are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackwatch.llm.storage import saved
from rackwatch.llm.text import distinct, words_of

# Distinct terms of the queries that go over the documents together.
TERMS_TOGETHER = 200_000

# List entries that a task holds at a time, and entries read from each list in the first step.
ENTRIES_HELD = 2_000_000
FIRST_READ = 128

# The candidates of a query are ranked in this many slices before they meet.
SLICES = 64

Query = tuple[object, np.ndarray]


def _query_blocks(queries: DataFrame) -> Iterator[list[Query]]:
    """The queries (id, distinct term hashes) in blocks of a bounded number of terms. Those without terms find nothing."""
    block, size = [], 0
    for row in queries.select("item_id", "text").distinct().toLocalIterator():
        terms = distinct(next(words_of([row.text], plain=True)))
        if size and size + len(terms) > TERMS_TOGETHER:
            yield block
            block, size = [], 0
        if len(terms):
            block.append((row.item_id, terms))
            size += len(terms)
    if block:
        yield block


def _indexed(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """For each document with any terms: their number, and which of ``terms`` it holds, how often each."""

    def index(batches):
        for batch in batches:
            lengths, held, counts = [], [], []
            for words in words_of(batch.column("text").to_pylist(), plain=True):
                at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                found, often = np.unique(at[terms[at] == words], return_counts=True)
                lengths.append(len(words))
                held.append(found.astype("<i4").tobytes())
                counts.append(often.astype("<i4").tobytes())
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(held, pa.binary()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "held", "counts"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(index, "doc_id long, n_terms long, held binary, counts binary").where("n_terms > 0")


def _statistics(index: DataFrame, n_terms: int) -> tuple[np.ndarray, int, int]:
    """How many documents hold each term, how many there are, and how many terms they have in all."""

    def count(batches):
        seen = np.zeros(n_terms + 2, np.int64)
        for rows in batches:
            seen[:n_terms] += np.bincount(np.frombuffer(b"".join(rows.held), "<i4"), minlength=n_terms)
            seen[n_terms:] += len(rows), int(rows.n_terms.sum())
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"term": at, "n": seen[at]})

    totals = index.select("n_terms", "held").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    seen = np.zeros(n_terms + 2, np.int64)
    for row in totals.toLocalIterator():
        seen[row.term] = row.n
    return seen[:n_terms], int(seen[-2]), int(seen[-1])


def read_lists(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, best: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``best``, with their exact scores.

    Each list holds document numbers and what the term adds to them, highest
    first. A score below ``least`` is of no use. Ties with the last of the best
    are kept.
    """
    lower = np.zeros(n_docs, np.int64)
    seen = np.zeros((len(lists), n_docs), bool)
    open_docs = np.ones(n_docs, bool)
    start, step = 0, FIRST_READ
    while True:
        for row, (docs, scores) in enumerate(lists):
            docs, scores = docs[start : start + step], scores[start : start + step]
            wanted = open_docs[docs]
            lower[docs[wanted]] += scores[wanted]
            seen[row, docs[wanted]] = True
        start, step = start + step, 2 * step
        unread = np.array([scores[start] if start < len(scores) else 0 for _, scores in lists], np.int64)
        upper = lower + unread.sum() - unread @ seen
        if n_docs > best:
            least = max(least, int(np.partition(lower, n_docs - best)[n_docs - best]))
        open_docs &= upper >= least
        entered = open_docs & (lower > 0)
        if unread.sum() < least:
            open_docs = entered
            if (upper[entered] == lower[entered]).all():
                found = np.flatnonzero(entered)
                return found, lower[found]


def _searched(index: DataFrame, queries: list[np.ndarray], weights: np.ndarray, mean_length: tuple[int, int], best: int) -> DataFrame:
    """The best documents of each task for each query, given as numbers of terms."""
    n_docs, n_terms = mean_length

    def held_lists(rows: pd.DataFrame) -> tuple[list, np.ndarray]:
        terms = np.frombuffer(b"".join(rows.held), "<i4")
        counts = np.frombuffer(b"".join(rows.counts), "<i4").astype(np.int64)
        owner = np.repeat(np.arange(len(rows)), rows.held.str.len() // 4)
        length = 50 + 50 * rows.n_terms.to_numpy() * n_docs // n_terms
        scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length[owner]))
        order = np.lexsort((-scores, terms))
        edges = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        return [(owner[order[a:b]], scores[order[a:b]]) for a, b in zip(edges, edges[1:])], rows.doc_id.to_numpy()

    def search(batches):
        top = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for rows in _gathered(batches):
            lists, ids = held_lists(rows)
            for number, terms in enumerate(queries):
                scores, docs = top[number]
                least = int(scores[-1]) if len(scores) == best else 1
                found, exact = read_lists([lists[t] for t in terms], len(ids), best, least)
                scores, docs = np.append(scores, exact), np.append(docs, ids[found])
                order = np.lexsort((docs, -scores))[:best]
                top[number] = scores[order], docs[order]
        for number, (scores, docs) in enumerate(top):
            if len(docs):
                yield pd.DataFrame({"query": number, "doc_id": docs, "score": scores})

    return index.where("doc_id IS NOT NULL").mapInPandas(search, "query int, doc_id long, score long")


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins batches until they hold about ENTRIES_HELD list entries."""
    held, size = [], 0
    for rows in batches:
        held.append(rows)
        size += int(rows.held.str.len().sum()) // 4
        if size >= ENTRIES_HELD:
            yield pd.concat(held)
            held, size = [], 0
    if size:
        yield pd.concat(held)


def _ranked(found: DataFrame, best: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def best_documents(docs: DataFrame, queries: DataFrame, best: int = 50) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters and digits and of all other alphabets; A-Z
    count as a-z. A term's weight is floor(1000 ln((2N + 2) / (2 df + 1))) for N
    documents with terms, df of them with this one. In a document with tf of it,
    it adds weight * (10^9 tf div (1000 tf + 20 m)), where m is 50 plus 50 times
    the document's length as a share of the mean, rounded down. Only scores above
    zero count; equal ones are ranked by doc_id. A document without one counts in the
    statistics but is never returned. Rows that repeat a doc_id are ranked
    each by itself. Equal queries count once; texts without terms find and are found
    by nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    id_type = queries.schema["item_id"].dataType.simpleString()
    results = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for block in _query_blocks(queries):
        terms = distinct(np.concatenate([words for _, words in block]))
        index = saved(_indexed(docs, terms), "term-index")
        held_by, n_docs, n_terms = _statistics(index, len(terms))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held_by], np.int64)
        numbers = [np.searchsorted(terms, words) for _, words in block]
        found = _searched(index, numbers, weights, (n_docs, n_terms), best).withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)))
        ranked = _ranked(_ranked(found, best, "query", "slice"), best, "query")
        ids = spark.createDataFrame([(number, item_id) for number, (item_id, _) in enumerate(block)], f"query int, item_id {id_type}")
        results = results.unionByName(saved(ranked.join(F.broadcast(ids), "query").select(results.columns), "search-results"))
    return results
