"""Benchmark passages in documents, found by greedy string tiling.

A document that shares a run of words with a benchmark item is tiled against it:
the longest common run that is still free in both is found by Karp-Rabin hashing
and marked, again and again, until only short runs are left. Tiles can lie in any
order, so reordered passages are found as well. The item counts as leaked when
tiles cover enough of it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.text import powers, shingles, words_of

SHORTEST_TILE = 5
COVERAGE = 0.8

# Benchmarks of more characters than this are compared in several blocks.
BLOCK_CHARS = 20_000_000

_LEAK = "doc_id long, item_id long, coverage double, tiles array<struct<item_start:int,doc_start:int,length:int>>"


class _RunHashes:
    """Karp-Rabin hashes of the free runs of any length in a sequence of word hashes."""

    def __init__(self, words: np.ndarray, longest: int) -> None:
        self.free = np.ones(len(words), bool)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(len(words)), dtype=np.uint64)])
        self.shift = powers(longest + 1)[longest - np.arange(len(words))]

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of ``length`` words of which none is marked."""
        taken = np.concatenate([[0], np.cumsum(~self.free)])
        starts = np.flatnonzero(taken[length:] == taken[:-length])
        return starts, (self.sums[starts + length] - self.sums[starts]) * self.shift[starts]


def tiling(item: np.ndarray, doc: np.ndarray, shortest: int = SHORTEST_TILE) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two sequences of word hashes: (item start, document start, length)."""
    longest = max(len(item), len(doc))
    a, b = _RunHashes(item, longest), _RunHashes(doc, longest)
    tiles: list[tuple[int, int, int]] = []
    limit = min(len(item), len(doc))
    while True:
        low, high = shortest - 1, limit  # the longest common free run has at least low words and at most high
        while low < high:
            middle = (low + high + 1) // 2
            if np.isin(a.runs(middle)[1], b.runs(middle)[1]).any():
                low = middle
            else:
                high = middle - 1
        if low < shortest:
            return tiles
        limit = low
        a_starts, a_hashes = a.runs(low)
        b_starts, b_hashes = b.runs(low)
        common = np.isin(b_hashes, a_hashes)
        places: dict[int, list[int]] = {}
        for start, value in zip(b_starts[common][::-1].tolist(), b_hashes[common][::-1].tolist()):
            places.setdefault(value, []).append(start)
        for start, value in zip(a_starts.tolist(), a_hashes.tolist()):
            if not a.free[start : start + low].all():
                continue
            while places.get(value):
                at = places[value].pop()
                if b.free[at : at + low].all():
                    a.free[start : start + low] = False
                    b.free[at : at + low] = False
                    tiles.append((start, at, low))
                    break


class _Items:
    """Benchmark items with an index of their shortest runs."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        self.ids, self.words = ids, list(words_of(texts))
        seeds = [shingles(w, SHORTEST_TILE) if len(w) >= SHORTEST_TILE else w[:0] for w in self.words]
        owner = np.repeat(np.arange(len(ids)), [len(s) for s in seeds])
        place = np.concatenate([np.arange(len(s)) for s in seeds] or [np.empty(0, int)])
        seeds = np.concatenate(seeds or [np.empty(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner, self.place = seeds[order], owner[order], place[order]

    def candidates(self, doc: np.ndarray, coverage: float) -> list[int]:
        """Items of which shared runs could cover enough."""
        if len(doc) < SHORTEST_TILE or not len(self.seeds):
            return []
        runs = shingles(doc, SHORTEST_TILE)
        at = np.minimum(np.searchsorted(self.seeds, runs), len(self.seeds) - 1)
        hits = np.unique(runs[self.seeds[at] == runs])
        if not len(hits):
            return []
        low, high = np.searchsorted(self.seeds, hits), np.searchsorted(self.seeds, hits, "right")
        rows = np.concatenate([np.arange(x, y) for x, y in zip(low, high)])
        found = []
        for item in np.unique(self.owner[rows]):
            covered = np.zeros(len(self.words[item]), bool)
            places = self.place[rows[self.owner[rows] == item]]
            covered[(places[:, None] + np.arange(SHORTEST_TILE)).ravel()] = True
            if covered.mean() >= coverage:
                found.append(int(item))
        return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row for each document and benchmark item of which tiles cover at least ``coverage``.

    ``benchmark`` holds item_id and text. Items of fewer than SHORTEST_TILE words
    are too short to tell a leak from chance and match nothing, as do null texts
    on either side. The benchmark goes to the tasks in blocks of bounded size.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1

    def find_in(block: pd.DataFrame):
        def find(batches):
            index = _Items(block.item_id.tolist(), block.text.tolist())
            for rows in batches:
                found = []
                for doc_id, words in zip(rows.doc_id, words_of(rows.text)):
                    for item in index.candidates(words, coverage):
                        tiles = tiling(index.words[item], words)
                        share = sum(t[2] for t in tiles) / len(index.words[item])
                        if share >= coverage:
                            named = [dict(zip(("item_start", "doc_start", "length"), t)) for t in tiles]
                            found.append((doc_id, index.ids[item], share, named))
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "coverage", "tiles"])

        return find

    leaks = None
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toPandas()
        part = docs.select("doc_id", "text").mapInPandas(find_in(block), _LEAK)
        leaks = part if leaks is None else leaks.unionByName(part)
    return leaks
