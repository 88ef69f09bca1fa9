"""Join shapes of dimensional models: validity ranges and weighted bridges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_validity(facts: DataFrame, periods: DataFrame, on: Sequence[str] | str, ts: str,
                  start: str, end: str, how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` keeping rows with ``start <= ts <= end`` (both ends kept)."""
    keys = [on] if isinstance(on, str) else list(on)
    cond = [facts[k] == periods[k] for k in keys]
    cond.append(facts[ts].between(periods[start], periods[end]))
    joined = facts.join(periods, cond, how)
    for k in keys:
        joined = joined.drop(periods[k])
    return joined


def allocate_through_bridge(facts: DataFrame, bridge: DataFrame, key: str, measure: str,
                            weight: str | None = None, out: str | None = None) -> DataFrame:
    """Join facts to every member of their group through a bridge.

    Without ``weight`` the measure repeats for each member, which inflates
    totals by the group size; with ``weight`` (1 / group size) it is
    allocated, so member totals add up to the fact total.
    """
    joined = facts.join(bridge, key)
    if weight is None:
        return joined
    name = out or measure
    return joined.withColumn(name, F.col(measure) * F.col(weight))


#: Rows that a task gets of a table that :func:`spread` deals out.
ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``keys`` in parts of at most about a million.

    Adaptive execution sizes tasks by compressed bytes.  Narrow rows of keys
    compress to a few bytes each, so one of its tasks may sort and group many
    millions of them in memory.  A table that fits one part is left to it.
    """
    parts = -(-rows // ROWS_PER_TASK)
    if parts < 2:
        return df
    # with fewer parts than the session's, a join would deal the rows out again
    return df.repartition(max(parts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def look_up(facts: DataFrame, members: DataFrame, rows: int, key: str) -> DataFrame:
    """Join facts, of which there are about ``rows``, to ``members``, a smaller table with one row per ``key``.

    Many facts are not sorted for it: they stream past a hash table of the
    members, so a task's memory does not grow with them, nor with a frequent key.
    """
    return facts.join(members.hint("shuffle_hash") if rows > ROWS_PER_TASK else members, key)
