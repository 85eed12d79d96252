"""Exact duplicates through a sharded cuckoo-filter index of live text digests.

Texts are equal when they agree after every run of ASCII white space became one
space. The index is a table with one row for each live digest. Each shard is
handled by one task, which keeps a cuckoo filter of the shard's digests in front
of their bucketed entries: a miss proves a digest new, a hit is compared with
the entries of its bucket. A filter that overflows is rebuilt at twice the size
from the stored digests.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.storage import saved

SLOTS = 4
MAX_MOVES = 200
_ENTRY = "text_sha256 string, keep_id long, group_size long"

# Stands for a missing doc_id inside the index; sorts after every other id.
NO_ID = 2**63 - 1


class CuckooIndex:
    """Live digests (hex text) with a value each; supports insertion, lookup and deletion."""

    def __init__(self, buckets: int = 1024) -> None:
        self.entries: dict[int, dict[str, list]] = {}
        self.size = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets  # a power of two, so that the partner bucket is found by exclusive or
        self.slots = array("H", bytes(2 * SLOTS * buckets))

    def _place(self, digest: str) -> tuple[int, int]:
        print_ = int(digest[:4], 16) or 1
        return int(digest[4:16], 16) & (self.buckets - 1), print_

    def _partner(self, bucket: int, print_: int) -> int:
        return bucket ^ (print_ * 0x5BD1E995 & (self.buckets - 1))

    def _find(self, digest: str) -> int | None:
        """Slot that holds the digest's fingerprint, if any does."""
        bucket, print_ = self._place(digest)
        for b in (bucket, self._partner(bucket, print_)):
            for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                if self.slots[slot] == print_:
                    return slot
        return None

    def _add(self, digest: str) -> bool:
        bucket, print_ = self._place(digest)
        for b in (bucket, self._partner(bucket, print_)):
            for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                if not self.slots[slot]:
                    self.slots[slot] = print_
                    return True
        for move in range(MAX_MOVES):
            slot = bucket * SLOTS + (move + print_) % SLOTS
            self.slots[slot], print_ = print_, self.slots[slot]
            bucket = self._partner(bucket, print_)
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.slots[slot]:
                    self.slots[slot] = print_
                    return True
        return False

    def _resize(self) -> None:
        """Doubles the filter until all stored digests fit."""
        stored = [d for bucket in self.entries.values() for d in bucket]
        self._clear(2 * self.buckets)
        while not all(self._add(d) for d in stored):
            self._clear(2 * self.buckets)

    @staticmethod
    def _bucket(digest: str) -> int:
        return int(digest[4:12], 16)

    def get(self, digest: str) -> list | None:
        """The digest's value, which callers may change in place; None if it isn't live."""
        if self._find(digest) is None:
            return None
        return self.entries.get(self._bucket(digest), {}).get(digest)

    def insert(self, digest: str, value: list) -> None:
        """Adds a digest that isn't live."""
        self.entries.setdefault(self._bucket(digest), {})[digest] = value
        self.size += 1
        if not self._add(digest):
            self._resize()

    def delete(self, digest: str) -> bool:
        """Removes a digest; returns whether it was live."""
        bucket = self.entries.get(self._bucket(digest), {})
        if self._find(digest) is None or digest not in bucket:
            return False
        self.slots[self._find(digest)] = 0
        del bucket[digest]
        self.size -= 1
        return True

    def items(self) -> Iterator[tuple[str, list]]:
        for bucket in self.entries.values():
            yield from bucket.items()


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _partial_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds up equal digests within each batch, so that a hot text sends one row a batch."""
    for rows in batches:
        groups = rows.groupby("text_sha256", sort=False)["doc_id"]
        yield pd.DataFrame({"keep_id": groups.min(), "group_size": groups.size()}).reset_index()


def _fill_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs one shard's changes through its index. A size of 0 deletes the digest."""
    index = CuckooIndex()
    for rows in batches:
        for digest, keep_id, size in zip(rows.text_sha256, rows.keep_id, rows.group_size):
            found = index.get(digest)
            if not size:
                index.delete(digest)
            elif found is None:
                index.insert(digest, [keep_id, size])
            else:
                found[0] = min(found[0], keep_id)
                found[1] += size
    live = [(digest, *value) for digest, value in index.items()]
    for at in range(0, len(live), 50_000):
        yield pd.DataFrame(live[at : at + 50_000], columns=["text_sha256", "keep_id", "group_size"])


def _counts(digests: DataFrame) -> DataFrame:
    doc_id = F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id")
    return digests.select(doc_id, "text_sha256").mapInPandas(_partial_counts, _ENTRY)


def build_index(digests: DataFrame) -> DataFrame:
    """Index of ``digests`` (doc_id, text_sha256): smallest doc_id and number of rows by digest."""
    return _counts(digests).repartition("text_sha256").mapInPandas(_fill_shard, _ENTRY)


def update_index(index: DataFrame, added: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """The index after deleting the digests of ``withdrawn`` and then adding the rows of ``added``.

    Both hold doc_id and text_sha256. A text withdrawn earlier counts as new
    when it arrives again.
    """
    gone = withdrawn.select("text_sha256", F.lit(NO_ID).alias("keep_id"), F.lit(0).cast("long").alias("group_size"))
    changes = (
        index.withColumn("step", F.lit(0))
        .unionByName(gone.distinct().withColumn("step", F.lit(1)))
        .unionByName(_counts(added).withColumn("step", F.lit(2)))
    )
    return changes.repartition("text_sha256").sortWithinPartitions("step").drop("step").mapInPandas(_fill_shard, _ENTRY)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each document: which row of its group of equal texts stays, and the group's size.

    The smallest doc_id stays. Null texts count as empty. A row without a
    doc_id stays only if its text has no row with one; of rows that repeat the
    smallest doc_id itself, all are marked as kept. Other columns are ignored.
    Documents without a copy need no lookup; the rest join their index entry,
    where adaptive execution splits a hot text.
    """
    digests = saved(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "text-digests")
    groups = saved(build_index(digests).where("group_size > 1"), "text-copies")
    single = F.col("group_size").isNull()
    keep_id = F.when(single, F.col("doc_id")).otherwise(F.nullif(F.col("keep_id"), F.lit(NO_ID)))
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
