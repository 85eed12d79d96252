"""Near-duplicate lines across documents: one line of each group of similar lines stays.

Equal lines are merged first. Each distinct line gets a one-permutation MinHash
signature of its character shingles, longer ones for long lines: any two long
lines of one language share many short shingles. Lines that agree in one band of
the signature form candidate clusters, within which their Jaccard similarity is
checked exactly. The more lines there are, the more unrelated ones are chained by
chance; in large clusters, only lines that agree in a band are compared. Distributed union-find joins the similar ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.components import connected_components
from rackwatch.llm.similar_sets import BLOCK_SIZE, cluster_links, linked_clusters, sharing_groups, signature_links
from rackwatch.llm.storage import saved
from rackwatch.llm.text import distinct, inverse_powers, mix, powers

# A changed character alters up to this many shingles, so that short lines need short ones.
SHINGLE_CHARS = 5
PERCENT = 80

# The signature holds the smallest shingle in each of so many ranges.
RANGES = 100


class Banding(NamedTuple):
    """Length of a signature's shingles, and how its ranges are dealt into bands."""

    chars: int
    bands: int
    rows: int


# Lines of similarity 0.8 agree in at least one of 20 bands of 5 with a chance above 0.999.
# A changed character alters 9 of the longer shingles where it altered 5, which leaves a
# similarity of about 0.65: they agree in one of 25 bands of 4 with a chance above 0.99.
SHORT, LONG = Banding(SHINGLE_CHARS, 20, 5), Banding(9, 25, 4)

# Lines whose longer shingles fill fewer ranges than the first number (about 60 shingles) are
# compared as short ones, and those that fill the second (about 30) as long ones. Similar lines fill
# about equally many, so that two of them always have a signature of one kind in common.
SHORT_BELOW, LONG_FROM = 45, 26

NONE = np.uint64(2**64 - 1)

# Stands for a missing doc_id, after all others.
NO_ID = 2**63 - 1

# Short texts are hashed together, about this many characters at a time.
CHUNK_CHARS = 200_000
LINES_TOGETHER = 500


class HashedLines(NamedTuple):
    """Character shingles of many lines: hash and line of each shingle, and hash and place of each line."""

    shingles: np.ndarray
    owner: np.ndarray
    names: np.ndarray
    text: np.ndarray
    number: np.ndarray


def hash_lines(texts: list[str], chars: int = SHINGLE_CHARS) -> HashedLines:
    """Hashes all lines of some texts that aren't blank. A line shorter than a shingle is one shingle."""
    letters = np.frombuffer(("\n".join(texts) + "\n").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.flatnonzero(letters == 10)
    starts = np.append(0, ends[:-1] + 1)
    text = np.repeat(np.arange(len(texts)), [t.count("\n") + 1 for t in texts])
    number = np.arange(len(ends)) - np.searchsorted(text, text)
    filled = np.add.reduceat(letters > 32, starts) > 0
    starts, ends, text, number = starts[filled], ends[filled], text[filled], number[filled]
    lengths = ends - starts

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(letters.astype(np.uint64)) * powers(len(letters)), dtype=np.uint64)])
    back = inverse_powers(len(letters))
    names = mix((sums[ends] - sums[starts]) * back[starts] + lengths.astype(np.uint64))
    count = np.maximum(lengths - chars + 1, 1)
    owner = np.repeat(np.arange(len(starts)), count)
    at = np.arange(len(owner)) + np.repeat(starts - (np.cumsum(count) - count), count)
    until = np.minimum(at + chars, ends[owner])
    return HashedLines(mix((sums[until] - sums[at]) * back[at]), owner, names, text, number)


def line_sets(lines: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each line."""
    lines = [line or "" for line in lines]
    for at in range(0, len(lines), LINES_TOGETHER):
        part = lines[at : at + LINES_TOGETHER]
        hashed = hash_lines(part)
        rows = hashed.text[hashed.owner]
        bounds = np.searchsorted(rows, np.arange(len(part) + 1)).tolist()
        yield from (distinct(hashed.shingles[a:b]) for a, b in zip(bounds, bounds[1:]))


def smallest_shingles(lines: HashedLines) -> np.ndarray:
    """The signature of each line, one column each: NONE for ranges without a shingle."""
    least = np.full(len(lines.names) * RANGES, NONE)
    place = lines.owner * RANGES + (lines.shingles // np.uint64(2**64 // RANGES + 1)).astype(np.int64)
    np.minimum.at(least, place, lines.shingles)
    return least.reshape(-1, RANGES).T.copy()


def band_keys(least: np.ndarray, banding: Banding) -> np.ndarray:
    """One key for each band of each signature, one row for each line.

    Empty ranges borrow from the next filled one, so that those of a band lie far
    apart: neighbours would often hold the same shingle in a short line.
    """
    own = np.arange(RANGES, dtype=np.int32)[:, None]
    filled = np.where(least == NONE, np.int32(2 * RANGES), own)
    ahead = np.minimum.accumulate(np.concatenate([filled, filled + RANGES])[::-1])[: RANGES - 1 : -1]
    least = np.take_along_axis(least, ahead % RANGES, axis=0) + (ahead - own).astype(np.uint64)
    first = np.arange(banding.bands, dtype=np.uint64) + np.uint64(banding.chars * RANGES)
    key = np.repeat(first[:, None], least.shape[1], axis=1)
    for i in range(banding.rows):
        key = mix(key * np.uint64(31) + least[i * banding.bands : (i + 1) * banding.bands])
    return key.T


def line_signatures(lines: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Band keys of those lines that aren't blank, with the hash of the line for each row of keys."""
    hashed = hash_lines(lines, LONG.chars)
    least = smallest_shingles(hashed)
    filled = (least != NONE).sum(axis=0)
    short, long = filled < SHORT_BELOW, filled >= LONG_FROM
    if long.any():
        yield band_keys(least[:, long], LONG), hashed.names[long]
    if short.any():
        hashed = hash_lines([lines[i] for i in hashed.text[short]])
        yield band_keys(smallest_shingles(hashed), SHORT), hashed.names


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds ``row``, a hash of doc_id and text: rows may lack an id or share one with another text."""
    return docs.withColumn("row", F.xxhash64("doc_id", "text"))


def _marked(docs: DataFrame) -> DataFrame:
    """One row for each line that isn't blank: its place, a hash of its text, and its number of shingles."""

    def mark(batches):
        for rows in batches:
            texts = [t or "" for t in rows.text]
            ends = np.cumsum([len(t) for t in texts])
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // CHUNK_CHARS)) + 1):
                lines = hash_lines([texts[i] for i in part]) if len(part) else None
                if lines is None or not len(lines.names):
                    continue
                yield pd.DataFrame({
                    "doc_id": rows.doc_id.to_numpy()[part[lines.text]],
                    "row": rows.row.to_numpy()[part[lines.text]],
                    "line": lines.number,
                    "id": lines.names.view(np.int64),
                    "size": np.bincount(lines.owner, minlength=len(lines.names)),
                })

    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "row", "text").mapInPandas(
        mark, "doc_id long, row long, line int, id long, size int"
    )


def _signed(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All band keys of the lines of some texts, with the hash of the line for each."""
    lines = list(dict.fromkeys(line for text in batch.column("text").to_pylist() for line in (text or "").split("\n")))
    for at in range(0, len(lines), LINES_TOGETHER):
        for keys, names in line_signatures(lines[at : at + LINES_TOGETHER]):
            yield keys.ravel(), np.repeat(names.view(np.int64), keys.shape[1])


def _texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The text of each line (id) for which ``places`` has a row and a number."""

    def pick(batches):
        for rows in batches:
            lines = [text.split("\n") for text in rows.text]
            yield pd.DataFrame({
                "id": np.concatenate([*rows.ids, np.empty(0, np.int64)]).astype(np.int64),
                "text": [split[i] for split, numbers in zip(lines, rows.numbers) for i in numbers],
            })

    listed = F.collect_list(F.struct("id", "line")).alias("listed")
    wanted = places.groupBy("row").agg(listed).select("row", F.col("listed.id").alias("ids"), F.col("listed.line").alias("numbers"))
    return docs.join(wanted, "row").select("text", "ids", "numbers").mapInPandas(pick, "id long, text string").dropDuplicates(["id"])


def _compared(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """The groups (id, cluster, size) of lines to compare: small clusters whole, large ones by the bands in which lines agree."""
    large = clusters.groupBy("cluster").agg(F.sum("size").alias("elements")).where(F.col("elements") > BLOCK_SIZE)
    members = saved(clusters.join(large, "cluster", "left_semi"), "large-line-clusters")
    n = members.count()
    if not n:
        return clusters
    agreeing = sharing_groups(texts.join(members.select("id"), "id", "left_semi"), _signed, LONG.bands * n)
    groups = agreeing.join(members.select("id", "size"), "id").select("id", "cluster", "size")
    return saved(clusters.join(large, "cluster", "left_anti").select("id", "cluster", "size").unionByName(groups), "line-groups-to-compare")


def duplicate_lines(docs: DataFrame) -> DataFrame:
    """Lines to drop from each row of ``docs``: doc_id, row, n_lines, and ``dropped``, which lists their numbers from 0.

    Of similar lines, in whatever documents, the first stays, by doc_id and then
    place; rows without a doc_id come last. Lines are similar from PERCENT on over
    their character shingles; case doesn't count. Signatures miss up to one in a
    hundred of the least similar of them. Blank lines always stay. A null text has no lines. Rows equal in doc_id and text count as one document; ``row``
    tells all others apart. Other columns are ignored.
    """
    docs = _keyed(docs.select("doc_id", "text"))
    lines = saved(_marked(docs), "lines")
    place = F.struct("doc_id", "row", "line")
    near = linked_clusters(signature_links(docs.select("text"), _signed, LONG.bands * lines.count()))
    first = lines.groupBy("id").agg(F.min(F.struct("row", "line")).alias("at"), F.max("size").alias("size"))
    clusters = saved(near.join(first, "id").select("id", "cluster", "size", "at.row", "at.line"), "line-clusters")
    texts = saved(_texts(docs, clusters), "line-texts")
    links = cluster_links(texts, _compared(texts, clusters.select("id", "cluster", "size")), line_sets, PERCENT)
    linked = connected_components(links, "a", "b").toDF("id", "component")

    group = F.coalesce("component", "id").alias("group")
    grouped = saved(lines.join(linked, "id", "left").select("doc_id", "row", "line", group), "line-groups")
    repeated = grouped.groupBy("group").agg(F.min(place).alias("first"), F.count("*").alias("lines")).where("lines > 1")
    extra = grouped.join(repeated, "group").where(place != F.col("first"))
    dropped = extra.groupBy("row").agg(F.array_sort(F.collect_set("line")).alias("dropped"))
    none = F.expr("CAST(array() AS array<int>)")
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines")
    return docs.select("doc_id", "row", n_lines).join(dropped, "row", "left").select(
        "doc_id", "row", "n_lines", F.coalesce("dropped", none).alias("dropped")
    )


def remove_lines(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the lines that duplicate_lines ``found`` in them."""
    listed = found.where(F.size("dropped") > 0).select(F.col("row").alias("_row"), F.col("dropped").alias("_dropped")).distinct()
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_dropped", i))
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    return keyed.join(listed, "_row", "left").withColumn("text", text).select(docs.columns)
