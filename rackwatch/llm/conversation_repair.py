"""Repair of conversation structure: the cheapest edits that make a conversation fit for training.

A repaired conversation is empty or consists of an optional system turn and
pairs of a user and an assistant turn. Each conversation is first reduced to a
signature, one letter a turn for its role and fault. Read from the end, the
signatures of all conversations form one acyclic word graph: those that end
alike share the nodes of that ending. Each node holds, for every state of the
grammar, the lowest cost of what follows and the first letter of the best edits,
linked to the rest of them, so this is worked out once for all conversations that
share the ending.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rackwatch.llm.storage import saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

# Letter of a turn that must go. Others have the initial of their role, in upper case if truncated; OTHER is for further roles.
LOST, OTHER = "x", "o"

# States of the grammar, named by the turn before; each lists the states that a turn leads to, by its initial.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {USER: "user", ASSISTANT: "assistant"}

# The state that a new or renamed turn leads to.
FORCED = (USER, USER, ASSISTANT, USER)

# Pairs of neighbouring initials that a sound conversation has.
LEGAL = ("su", "ua", "au")

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]

ROWS_TOGETHER = 5_000


class Ending(NamedTuple):
    """The best edits from a node and grammar state on: their cost, the first one, and what follows it."""

    cost: int
    edit: str
    rest: Ending | None


# After the last turn, a conversation may stop at its start or after an assistant turn.
_DONE = Ending(0, "", None)
END = (_DONE, Ending(6, INSERT, Ending(3, INSERT, _DONE)), Ending(3, INSERT, _DONE), _DONE)


def node_before(letter: str, after: tuple[Ending, ...]) -> tuple[Ending, ...]:
    """The node for ``letter`` followed by the ending ``after``: the best edits for each grammar state.

    Of equally cheap edits the one with the first letter in the alphabet wins. Each
    edit leads to one state only, so this settles all ties.
    """
    extra = TRUNCATED_COST if letter.isupper() else 0
    options = []
    for state, allowed in enumerate(NEXT):
        found = [Ending(after[state].cost + COST[DELETE], DELETE, after[state])]
        if letter != LOST:
            renamed = after[FORCED[state]]
            found.append(Ending(renamed.cost + COST[REROLE] + extra, REROLE, renamed))
            if letter.lower() in allowed:
                kept = after[allowed[letter.lower()]]
                found.append(Ending(kept.cost + extra, KEEP, kept))
        options.append(min(found, key=lambda e: (e.cost, e.edit)))
    # New turns before this one: two in a row are enough, as more only lead back to the same states.
    best = list(options)
    for _ in range(2):
        best = [
            min(option, Ending(best[FORCED[state]].cost + COST[INSERT], INSERT, best[FORCED[state]]), key=lambda e: (e.cost, e.edit))
            for state, option in enumerate(options)
        ]
    return tuple(best)


def best_edits(reversed_signatures: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits for each signature, given from its end; sorted ones share the most nodes.

    The nodes of the current signature are held, one for each of its endings.
    """
    nodes, current, answer = [END], "", (0, "")
    for letters in reversed_signatures:
        if letters != current:
            shared = next((i for i, (a, b) in enumerate(zip(letters, current)) if a != b), min(len(letters), len(current)))
            del nodes[shared + 1 :]
            for letter in letters[shared:]:
                nodes.append(node_before(letter, nodes[-1]))
            current, ending, edits = letters, nodes[-1][START], []
            answer_cost = ending.cost
            while ending is not None:
                edits.append(ending.edit)
                ending = ending.rest
            answer = answer_cost, "".join(edits)
        yield answer


def _map_rows(df: DataFrame, compute: Callable[[Iterator[tuple]], Iterator[tuple]], names: str) -> DataFrame:
    """Passes the rows of each partition through ``compute``, one after another. ``names`` lists the columns after conv_id."""
    schema = T.StructType([df.schema["conv_id"], *T.StructType.fromDDL(names).fields])
    packed = to_arrow_schema(schema)

    def run(batches):
        rows = compute(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        while part := list(islice(rows, ROWS_TOGETHER)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), packed)], schema=packed)

    return df.mapInArrow(run, schema)


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with a digest of their text, which settles the order of rows that share a turn and role."""
    text = F.coalesce("text", F.lit(" "))
    role = F.coalesce("role", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.md5(text).alias("digest"), text.alias("text"))


def _sign(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Signature and faults of each conversation, from its turns in order."""
    for conv_id, turns in groupby(rows, itemgetter(0)):
        letters, faults, before = [], Counter(), None
        numbers, low, high = 0, None, None
        for _, turn, role, fault in turns:
            faults[fault] += 1
            initial = role[:1]
            faults["illegal"] += before is not None and before + initial not in LEGAL
            before = initial
            if turn is not None and turn != high:
                numbers, low, high = numbers + 1, turn if low is None else low, turn
            letter = initial if initial in ("s", "u", "a") else OTHER
            letters.append(LOST if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        gaps = high - low + 1 - numbers if numbers else 0
        counts = (faults[name] for name in ("blank", "duplicate", "truncated", "illegal"))
        yield conv_id, "".join(reversed(letters)), gaps, *counts


def signatures(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its signature, read from the end, and how many faults of each kind it has."""
    # Each conversation lies in one partition from here on, so the window only sorts.
    repeated = F.expr("row_number() OVER (PARTITION BY conv_id, role, digest ORDER BY turn) > 1")
    marked = _marked(turns).select(
        "conv_id",
        "turn",
        "role",
        "digest",
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
    )
    fault = F.when(F.col("blank"), "blank").when(F.col("repeated"), "duplicate").when(F.col("truncated"), "truncated")
    ordered = (
        marked.repartition("conv_id")
        .withColumn("repeated", repeated)
        .sortWithinPartitions("conv_id", "turn", "role", "digest")
        .select("conv_id", "turn", "role", fault.alias("fault"))
    )
    return _map_rows(ordered, _sign, "signature string, " + ", ".join(f"{name} long" for name in COUNTS))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.

    ``turns`` has conv_id, turn, role and text. Turns are taken in order, those
    without a number first; rows that share one are ordered by role. A turn's first
    fault counts: blank, duplicate (role and text came before) or truncated (doesn't
    end in a full stop, question or exclamation mark). Keeping a turn is free,
    renaming its role to user or assistant costs 3, deleting it 4, and adding an
    empty user or assistant turn 3. Blank and duplicate turns must go; a truncated
    one that stays costs 3 more. ``audit`` has the initial of each edit, in order
    (of equally cheap ones the first in the alphabet). gaps counts the missing turn
    numbers, and illegal the neighbours whose roles can't follow each other. A null
    role or text counts as one space, and rows without a conv_id as one conversation.
    Other columns are ignored.
    """
    signed = saved(signatures(turns), "conversation-signatures")
    # Conversations with equal signatures are many; their ids spread them over several partitions.
    sorted_ends = signed.repartitionByRange("signature", F.xxhash64("conv_id")).sortWithinPartitions("signature")

    def plan(rows: Iterator[tuple]) -> Iterator[tuple]:
        held = []

        def endings() -> Iterator[str]:
            for row in rows:
                held.append(row)
                yield row[1]

        for cost, audit in best_edits(endings()):
            conv_id, _, *faults = held.pop()
            yield conv_id, *faults, cost, audit

    names = ", ".join(f"{name} long" for name in COUNTS)
    return _map_rows(sorted_ends.select("conv_id", "signature", *COUNTS), plan, names + ", cost long, audit string")


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's audit, followed by its turns in order: conv_id, role (null for the audit) and text."""
    first = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.lit("").alias("digest"), F.col("audit").alias("text"))
    both = first.withColumn("step", F.lit(0)).unionByName(_marked(turns).withColumn("step", F.lit(1)))
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "step", "turn", "role", "digest").select("conv_id", "role", "text")


def _repair(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Applies each conversation's edits; yields its id and an iterator over its repaired turns (role, text, edit)."""

    def edited(turns: Iterator[tuple]) -> Iterator[tuple]:
        state = START
        for edit in next(turns)[2]:
            _, role, text = (None, None, "") if edit == INSERT else next(turns)
            if edit == KEEP:
                state = NEXT[state][role[0]]
            elif edit != DELETE:
                state = FORCED[state]
                role = ROLES[state]
            if edit != DELETE:
                yield role, text, edit

    for conv_id, turns in groupby(rows, itemgetter(0)):
        yield conv_id, edited(turns)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0, without gaps), role, text, edit."""

    def write(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, repaired in _repair(rows):
            for turn, (role, text, edit) in enumerate(repaired):
                yield conv_id, turn, role, text, edit

    return _map_rows(_with_plans(turns, plans), write, "turn long, role string, text string, edit string")


def repair_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as one line ``role:text`` a turn: conv_id, repaired_sha256."""

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, repaired in _repair(rows):
            whole, separator = hashlib.sha256(), ""
            for role, text, _ in repaired:
                whole.update(f"{separator}{role}:{text}".encode("utf-8", "surrogatepass"))
                separator = "\n"
            yield conv_id, whole.hexdigest()

    return _map_rows(_with_plans(turns, plans), digest, "repaired_sha256 string")


def repair_report(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text, for each of ``conv_ids`` (conv_id).

    Columns as in plan_repairs, and repaired_sha256. A conversation of which no
    turn is left has zeros, no edits and the digest of an empty text.
    """
    plans = saved(plan_repairs(turns), "conversation-plans")
    digests = repair_digests(turns, plans).withColumnRenamed("conv_id", "_id")
    found = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id").withColumnRenamed("conv_id", "_id")
    every = conv_ids.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return every.fillna(0, [*COUNTS, "cost"]).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
