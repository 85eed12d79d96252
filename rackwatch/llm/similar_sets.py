"""Exact similarity links among sets that share signatures.

Signatures only say which sets may be similar. Their candidate clusters are
compared block by block, so that no task meets more than two blocks. A screen,
such as a parity sketch, rules out most pairs, and sets already connected aren't
compared again, so a cluster gives fewer links than it has members in each pair
of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.components import connected_components
from rackwatch.llm.storage import saved
from rackwatch.llm.text import mix
from rackwatch.operators.membership import BROADCAST_KEY_LIMIT

SKETCH_WORDS = 16

# Sets compared in one task: two blocks of about this many elements each.
BLOCK_SIZE = 2_000_000

# Signatures that one task gathers before it passes them on, and that one group of the exchange should hold.
SIGNATURES_HELD = 1_000_000

# The bits of a signature that are exchanged: enough to tell hundreds of billions of them apart.
EXCHANGED_BITS = np.uint64(2**64 - 2**16)

# Candidate clusters of more members, or of more than BLOCK_SIZE elements, are split again.
LARGE_CLUSTER = 5_000

# Near copies share most signatures. So many of each item's own are exchanged first, to find them cheaply.
FIRST_SIGNATURES = 8

SetsOf = Callable[[Iterable[str | None]], Iterator[np.ndarray]]
SignaturesOf = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]
# Takes a cluster's rows and their sets; says which of some others the one at a place may be similar to.
Screen = Callable[[pd.DataFrame, list[np.ndarray]], Callable[[int, np.ndarray], np.ndarray]]

_PACKED = "bucket long, signatures binary, ids binary"


def _by_byte(values: np.ndarray) -> bytes:
    """The first bytes of all 64-bit values, then their second ones, and so on: those that are alike compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_bytes(parts: list[bytes], kind: type) -> np.ndarray:
    """All values that ``_by_byte`` turned into ``parts``."""
    rows = [np.frombuffer(part, np.uint8).reshape(8, -1).T for part in parts]
    return np.ascontiguousarray(np.concatenate(rows)).view(kind).ravel()


def _hubs(signatures: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct signatures with the smallest id of each, and distinct links of the other ids to it."""
    order = np.argsort(signatures)
    signatures, ids = signatures[order], ids[order]
    starts = np.flatnonzero(np.append(True, signatures[1:] != signatures[:-1]))
    hubs = np.minimum.reduceat(ids, starts)
    hub = np.repeat(hubs, np.diff(np.append(starts, len(ids))))
    linked = np.flatnonzero(ids != hub)
    linked = linked[np.lexsort((hub[linked], ids[linked]))]
    a, b = ids[linked], hub[linked]
    fresh = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])) if len(a) else np.empty(0, bool)
    return signatures[starts], hubs, a[fresh], b[fresh]


def _first_signatures(batch: pa.RecordBatch, signatures_of: SignaturesOf) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The smallest of each id's signatures under a few different scramblings."""
    salts = mix(np.arange(1, FIRST_SIGNATURES + 1, dtype=np.uint64))[:, None]
    for signatures, ids in signatures_of(batch):
        if len(ids):
            starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            least = np.minimum.reduceat(mix(signatures + salts), starts, axis=1)
            yield least.ravel(), np.tile(ids[starts], FIRST_SIGNATURES)


def candidate_clusters(items: DataFrame, signatures_of: SignaturesOf, n_items: int, n_signatures: int) -> DataFrame:
    """Connects ids that share a signature; returns (id, cluster) for those that share any.

    ``items`` has a column ``id``. ``signatures_of`` gives aligned arrays of
    signatures (unsigned) and ids for a batch of items, those of an id side by
    side. The two numbers, of items and of signatures in all, may be rough. Near
    copies are connected first, by a few signatures each; in the full exchange one
    id then stands for all of them, so that they don't report the same links over
    and over.
    """
    first = signature_links(items, partial(_first_signatures, signatures_of=signatures_of), FIRST_SIGNATURES * n_items)
    near = connected_components(first, "id", "hub")
    stand_in = near.toDF("id", "stand_in")
    if near.count() <= BROADCAST_KEY_LIMIT:
        stand_in = F.broadcast(stand_in)
    standing = items.join(stand_in, "id", "left").withColumn("id", F.coalesce("stand_in", "id")).select(items.columns)
    links = signature_links(standing, signatures_of, n_signatures).unionByName(near.toDF("id", "hub"))
    return linked_clusters(links)


def linked_clusters(links: DataFrame) -> DataFrame:
    """Clusters (id, cluster) that links (id, hub) form."""
    linked = connected_components(links, "id", "hub")
    return linked.unionByName(linked.select(F.col("component").alias("node"), "component").distinct()).toDF("id", "cluster")


def _within_clusters(batch: pa.RecordBatch, signatures_of: SignaturesOf) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Signatures that only members of one cluster can share."""
    own, cluster = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("id", "cluster"))
    order = np.argsort(own)
    for signatures, ids in signatures_of(batch):
        names = cluster[order[np.searchsorted(own, ids, sorter=order)]].view(np.uint64)
        yield mix(signatures + mix(names)), ids


def split_clusters(items: DataFrame, clusters: DataFrame, salted: Callable[[int], SignaturesOf]) -> DataFrame:
    """Splits large candidate clusters (id, cluster, size) of ``items`` by further signatures.

    The more items there are, the more unrelated ones share a signature by chance,
    until chains of them connect a large part of all. ``salted`` gives independent
    signatures for each number from 1, at most about ``size`` for each item.
    Similar items must share one for every number, so that no split parts them;
    chance rarely connects the same items again. Splitting ends when it no longer
    halves the number of items in large clusters.
    """
    before, salt = None, 0
    while True:
        sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("size").alias("elements"))
        large = sizes.where((F.col("n") > LARGE_CLUSTER) | ((F.col("n") > 2) & (F.col("elements") > BLOCK_SIZE)))
        members = saved(clusters.join(large.select("cluster"), "cluster", "left_semi"), "large-clusters")
        n, elements = members.agg(F.count("*"), F.sum("size")).first()
        if not n or (before and 2 * n > before):
            return clusters
        before, salt = n, salt + 1
        named = members.select("id", "cluster")
        texts = items.join(F.broadcast(named) if n <= BROADCAST_KEY_LIMIT else named, "id")
        found = candidate_clusters(texts, partial(_within_clusters, signatures_of=salted(salt)), n, elements)
        split = members.select("id", "size").join(found, "id").select(clusters.columns)
        clusters = saved(clusters.join(members.select("id"), "id", "left_anti").select(clusters.columns).unionByName(split), "split-clusters")


def _gathered(batches: Iterable[pa.RecordBatch], signatures_of: SignaturesOf) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The signatures of all batches, as exchanged, and their ids, about SIGNATURES_HELD at a time."""
    held, size = [], 0
    for batch in batches:
        for signatures, ids in signatures_of(batch):
            if len(ids):
                held.append((signatures & EXCHANGED_BITS, ids))
                size += len(ids)
            if size >= SIGNATURES_HELD:
                signatures, ids = map(np.concatenate, zip(*held))
                held, size = [], 0
                yield signatures, ids
    if held:
        signatures, ids = map(np.concatenate, zip(*held))
        yield signatures, ids


def signature_links(items: DataFrame, signatures_of: SignaturesOf, expected: int) -> DataFrame:
    """Links (id, hub) that connect the ids that share a signature, of about ``expected`` in all.

    The signatures are dealt into groups by range. Tasks pass them on in
    packed arrays, each once with its smallest id, so a frequent one costs a
    group no more than one entry for each array. Links found on the way travel
    in groups of their own, below zero.
    """
    buckets = max(1, expected // SIGNATURES_HELD)

    def packed(signatures: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        signatures, hubs, ids, linked = _hubs(signatures, ids)
        bucket = ((signatures >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        edges = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
        rows = [(int(bucket[a]), _by_byte(signatures[a:b]), _by_byte(hubs[a:b])) for a, b in zip(edges, edges[1:])]
        if len(ids):
            rows.append((-1 - int(mix(signatures[:1])[0]) % buckets, _by_byte(ids), _by_byte(linked)))
        types = (pa.int64(), pa.binary(), pa.binary())
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "signatures", "ids"])

    def pack(batches):
        for signatures, ids in _gathered(batches, signatures_of):
            yield packed(signatures, ids)

    def link(rows: pa.Table) -> pa.Table:
        found = rows.column("bucket")[0].as_py() < 0
        first = _from_bytes(rows.column("signatures").to_pylist(), np.int64 if found else np.uint64)
        second = _from_bytes(rows.column("ids").to_pylist(), np.int64)
        a, b = (first, second) if found else _hubs(first, second)[2:]
        return pa.table({"id": a, "hub": b})

    return items.mapInArrow(pack, _PACKED).groupBy("bucket").applyInArrow(link, "id long, hub long")


def _sharers(signatures: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that share a signature with others, each with a name for those that share it."""
    order = np.lexsort((ids, signatures))
    signatures, ids = signatures[order], ids[order]
    fresh = np.append(True, (signatures[1:] != signatures[:-1]) | (ids[1:] != ids[:-1]))
    signatures, ids = signatures[fresh], ids[fresh]
    starts = np.flatnonzero(np.append(True, signatures[1:] != signatures[:-1]))
    members = np.diff(np.append(starts, len(ids)))
    names = np.repeat(np.add.reduceat(mix(ids.view(np.uint64)), starts).view(np.int64), members)
    shared = np.repeat(members > 1, members)
    return ids[shared], names[shared]


def sharing_groups(items: DataFrame, signatures_of: SignaturesOf, expected: int) -> DataFrame:
    """Groups (id, cluster) of all ids that share one signature, of about ``expected`` in all.

    An id may be in several groups; groups of the same ids count once. Unlike
    candidate clusters, groups don't grow together through chance links.
    """
    buckets = max(1, expected // SIGNATURES_HELD)

    def pack(batches):
        for signatures, ids in _gathered(batches, signatures_of):
            order = np.argsort(signatures)
            signatures, ids = signatures[order], ids[order]
            bucket = ((signatures >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
            rows = [(int(bucket[a]), _by_byte(signatures[a:b]), _by_byte(ids[a:b])) for a, b in zip(edges, edges[1:])]
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(arrays, ["bucket", "signatures", "ids"])

    def group(rows: pa.Table) -> pa.Table:
        signatures = _from_bytes(rows.column("signatures").to_pylist(), np.uint64)
        ids, names = _sharers(signatures, _from_bytes(rows.column("ids").to_pylist(), np.int64))
        return pa.table({"id": ids, "cluster": names})

    return items.mapInArrow(pack, _PACKED).groupBy("bucket").applyInArrow(group, "id long, cluster long").distinct()


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Parity bits of each set: two sets differ in at least as many elements as in bits."""
    bits = np.zeros((len(sets), SKETCH_WORDS), np.uint64)
    for row, elements in enumerate(sets):
        at = (elements & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64)
        odd = np.bincount(at, minlength=64 * SKETCH_WORDS) & 1
        bits[row] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
    return bits


def parity_screen(percent: int) -> Screen:
    """Rules out pairs that differ in too many parity bits, or too much in size, to reach ``percent``."""

    def prepare(rows: pd.DataFrame, sets: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = np.array([len(s) for s in sets])
        bits = _sketches(sets)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            differ = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
            differ = np.maximum(differ, abs(sizes[others] - sizes[i]))
            return (100 + percent) * differ <= (100 - percent) * (sizes[others] + sizes[i])

        return near

    return prepare


def _links(ids: np.ndarray, sets: list[np.ndarray], left: np.ndarray, percent: int, near: Callable) -> list[tuple[int, int]]:
    """Links that join the sets into their components.

    ``left`` marks the rows of the first block; if it marks some rows but not
    all, only pairs across the two blocks are compared.
    """
    component = np.arange(len(ids))
    across = not left.all()
    found = []
    for i in np.flatnonzero(left):
        others = np.flatnonzero(~left) if across else np.arange(i + 1, len(ids))
        others = others[component[others] != component[i]]
        for j in others[near(i, others)]:
            if component[j] != component[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    component[component == component[j]] = component[i]
                    found.append((int(ids[i]), int(ids[j])))
    return found


def cluster_links(
    items: DataFrame, clusters: DataFrame, sets_of: SetsOf, percent: int, screen: Screen | None = None
) -> DataFrame:
    """Exact links (a, b) within candidate clusters (id, cluster, size), for items (id, text).

    ``screen`` rules out pairs before their sets are compared, by default a
    parity sketch, which never errs; it may use further columns of the items.

    A cluster of more than BLOCK_SIZE set elements is dealt into blocks, and
    each pair of blocks is compared by a task of its own. Small clusters share
    groups, to spare the cost of a group each.
    """
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_SIZE).cast("int").alias("blocks"))
    member = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    groups = saved(clusters.agg(F.ceil(F.sum("size") / BLOCK_SIZE).cast("int").alias("groups")), "cluster-size")
    n_groups = groups.first().groups or 1
    task = F.when(F.col("blocks") > 1, F.col("cluster")).otherwise(-1 - F.pmod(F.xxhash64("cluster"), F.lit(n_groups)))
    dealt = member.select("id", "cluster", "block", task.alias("task"), F.explode(pairs).alias("pair"))

    screen = screen or parity_screen(percent)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, members in rows.groupby("cluster", sort=False):
            sets = list(sets_of(members.text))
            left = (members.block == members.low).to_numpy()
            found += _links(members.id.to_numpy(), sets, left, percent, screen(members, sets))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return (
        items.join(dealt, "id")
        .select(*items.columns, "cluster", "block", "task", "pair.low", "pair.high")
        .groupBy("task", "low", "high")
        .applyInPandas(compare, "a long, b long")
    )
