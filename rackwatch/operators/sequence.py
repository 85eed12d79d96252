"""General keyed sequence matching with strict contiguity and a time bound.

A pattern is an ordered list of named steps, each a boolean condition on one
row. A match is a run of consecutive rows of one key (no row of that key in
between) in which row ``i`` meets step ``i``, and the last row is less than
``within`` after the first. Matches may overlap. Conditions are evaluated
before the shuffle, so any Column (including a vectorised UDF) can be a step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackwatch.functions.timecols import seconds_to_micros
from rackwatch.operators.contiguity import TIME_US, Frame, drop_copies, home_rows, spread


def match_sequence(
    df: DataFrame,
    *,
    key: str,
    time: str,
    order: Sequence[str],
    steps: Sequence[tuple[str, Column]],
    within_seconds: float,
    fields: Sequence[str] = (),
    distinct_on: Sequence[str] | None = None,
    bucket_seconds: float | None = None,
) -> DataFrame:
    """One row per match: ``key`` and one struct per step, named by the step.

    Each struct holds ``time``, the ``order`` columns and ``fields`` of the row
    that filled the step. A step condition that is null counts as false.
    ``distinct_on`` names columns whose equal rows count once (redelivered
    copies); the order must be total on them.
    """
    if len(steps) < 1:
        raise ValueError("a pattern needs at least one step")
    names = [name for name, _ in steps]
    if len(set(names)) != len(names):
        raise ValueError("step names must be distinct")
    carried = list(dict.fromkeys([time, *order, *fields]))
    copy_only = [c for c in (distinct_on or ()) if c not in carried and c != key]
    flags = [F.coalesce(cond, F.lit(False)).alias(f"_step{i}") for i, (_, cond) in enumerate(steps)]
    base = df.select(key, *carried, *copy_only, *flags)
    frame = Frame(key, time, tuple(order))
    spread_rows = spread(base, frame, within_seconds, bucket_seconds)
    if distinct_on:
        spread_rows = drop_copies(spread_rows, frame, distinct_on)
    n = len(steps)
    member = F.struct(F.col(TIME_US), *[F.col(c) for c in carried], *[F.col(f"_step{i}") for i in range(n)])
    bound = seconds_to_micros(within_seconds)
    members = [frame.previous(member, n - 1 - i) if i < n - 1 else member for i in range(n)]
    with_members = spread_rows.select(
        key, "_bucket", "_home", TIME_US, *[m.alias(f"_m{i}") for i, m in enumerate(members)]
    )
    cond = F.lit(True)
    for i in range(n):
        cond = cond & F.col(f"_m{i}").isNotNull() & F.col(f"_m{i}._step{i}")
    cond = cond & (F.col(TIME_US) - F.col(f"_m0.{TIME_US}") < F.lit(bound))
    matched = home_rows(with_members.where(cond))
    return matched.select(
        key,
        *[F.struct(*[F.col(f"_m{i}.{c}").alias(c) for c in carried]).alias(name) for i, name in enumerate(names)],
    )
