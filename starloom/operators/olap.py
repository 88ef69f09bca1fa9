"""Subtotals: cube, rollup and their partial forms, with flags and labels.

Spark evaluates every grouping set in one pass (an ``Expand`` feeding one
hash aggregate with map-side partial aggregation), so asking for all 2^n
subtotal levels costs one shuffle of partially aggregated rows, not n scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cube_sets(keys: Sequence[str]) -> list[list[str]]:
    """All subsets of ``keys``, largest first."""
    return [list(c) for n in range(len(keys), -1, -1) for c in combinations(keys, n)]


def rollup_sets(keys: Sequence[str]) -> list[list[str]]:
    """The prefixes of ``keys``, longest first."""
    return [list(keys[:n]) for n in range(len(keys), -1, -1)]


def grouping_sets_for(kind: str, keys: Sequence[str], fixed: Sequence[str] = ()) -> list[list[str]]:
    """Grouping sets of ``GROUP BY fixed, CUBE(keys)`` or ``ROLLUP(keys)``."""
    if kind == "cube":
        inner = cube_sets(keys)
    elif kind == "rollup":
        inner = rollup_sets(keys)
    elif kind == "plain":
        inner = [list(keys)]
    else:
        raise ValueError(f"unknown subtotal kind {kind!r}")
    return [list(fixed) + s for s in inner]


def subtotals(df: DataFrame, keys: Sequence[str], measures: Sequence[Column], kind: str = "cube",
              fixed: Sequence[str] = (), flags: Mapping[str, str] | None = None,
              labels: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Aggregate ``measures`` over the subtotal levels of ``kind``.

    ``flags`` maps a key to the name of an int column that is 1 where the key
    is rolled up.  ``labels`` maps a key to ``(column name, label)``: the
    column shows the label where the key is rolled up and the key's value as
    text otherwise, so a real NULL key stays NULL.  Rolled-up keys are NULL.
    """
    all_keys = list(fixed) + list(keys)
    sets = grouping_sets_for(kind, keys, fixed)
    extra = []
    for key, name in (flags or {}).items():
        extra.append(F.grouping(key).cast("int").alias(name))
    for key, (name, label) in (labels or {}).items():
        extra.append(F.when(F.grouping(key) == 1, F.lit(label))
                     .otherwise(F.col(key).cast("string")).alias(name))
    grouped = df.groupingSets([[F.col(k) for k in s] for s in sets], *[F.col(k) for k in all_keys])
    return grouped.agg(*measures, *extra)


def label_null_keys(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Show a label for any NULL key, whether rolled up or missing in the data."""
    return df.withColumns({k: F.coalesce(F.col(k).cast("string"), F.lit(v)) for k, v in labels.items()})
