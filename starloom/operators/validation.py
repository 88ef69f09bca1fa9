"""Validation of declared constraints, as jobs that report violations.

Parquet tables do not enforce keys, references or column limits, so each
rule is checked by a job.  Every check aggregates before it shuffles: a value
that occurs in a third of all rows is combined map-side into one partial
count per task, so no task ever holds all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: NULL rows and total rows of the table, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    counts = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                      for i, c in enumerate(columns)])
    return (counts.select(F.col("_total").alias("total_rows"), F.explode(pairs).alias("_p"))
            .select(F.lit(table).alias("table_name"), F.col("_p.column_name").alias("column_name"),
                    F.col("_p.null_rows").cast("bigint").alias("null_rows"),
                    F.col("total_rows").cast("bigint").alias("total_rows")))


def key_text(columns: Sequence[str]) -> Column:
    """The parts of a key in decimal, joined by '|', with 'NULL' for a missing part."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in columns])


def duplicate_keys(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values occurring in two or more rows, or with a NULL part.

    ``occurrences`` is the row count and ``distinct_rows`` the number of
    different rows (1 means exact copies).  One count over the key columns
    finds the keys; whole rows are read again and compared for those only.
    """
    parts = [F.col(c).alias(f"_k{i}") for i, c in enumerate(key)]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    wanted = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where((F.col("_n") > 1) | any_null).select(*parts))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(key)])
    whole = df.join(wanted, same, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (whole.groupBy(*key).agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(table).alias("table_name"), key_text(key).alias("key_value"),
                    F.col("occurrences").cast("bigint"), F.col("distinct_rows").cast("bigint")))


def orphan_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                      child_name: str, parent_name: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, in one row.

    The child column is reduced to (value, rows) before the anti-join, so the
    join moves one row per distinct value rather than one per child row.
    """
    values = (child.where(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    parents = parent.select(F.col(parent_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    orphans = values.join(parents, "_v", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("orphan_values"),
    ).select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
             "orphan_rows", "orphan_values")


def length_above(col: str, limit: int) -> Column:
    """True where a text has more than ``limit`` characters (NULL never violates)."""
    return F.coalesce(F.char_length(F.col(col)) > limit, F.lit(False))


def outside_range(col: str, lo=None, hi=None) -> Column:
    """True where a value lies below ``lo`` or above ``hi`` (NULL never violates)."""
    c = F.col(col)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return F.coalesce(cond, F.lit(False))


def violation_counts(df: DataFrame, table: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per (column, rule) with the number of violating rows, in one scan."""
    counts = df.agg(*[F.count_if(cond).alias(f"_v{i}") for i, (_, cond) in enumerate(rules)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_v{i}").alias("violations"))
                      for i, (c, _) in enumerate(rules)])
    return (counts.select(F.explode(pairs).alias("_p"))
            .select(F.lit(table).alias("table_name"), F.col("_p.column_name").alias("column_name"),
                    F.col("_p.violations").cast("bigint").alias("violations")))


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union of DataFrames with equal columns, by name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
