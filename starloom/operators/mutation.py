"""Table changes expressed as transformations instead of in-place updates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def add_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add typed, all-NULL columns."""
    return df.withColumns({name: F.lit(None).cast(dtype) for name, dtype in columns.items()})


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove columns, failing loudly if one does not exist."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.drop(*names)


def update_where(df: DataFrame, cond, assignments: Mapping[str, object]) -> DataFrame:
    """Set columns on rows where ``cond`` is true; other rows keep their values.

    All assignments read the original row, as one SQL ``UPDATE`` does.
    """
    cond = _c(cond) if not isinstance(cond, str) else F.expr(cond)
    return df.withColumns({
        name: F.when(cond, value if isinstance(value, Column) else F.lit(value)).otherwise(F.col(name))
        for name, value in assignments.items()
    })


def update_sequence(df: DataFrame, steps) -> DataFrame:
    """Apply updates in order; later steps see the results of earlier ones."""
    for cond, assignments in steps:
        df = update_where(df, cond, assignments)
    return df


def delete_where(df: DataFrame, cond) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL are kept."""
    cond = F.expr(cond) if isinstance(cond, str) else cond
    return df.filter(~F.coalesce(cond, F.lit(False)))
