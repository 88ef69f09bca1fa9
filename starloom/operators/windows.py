"""Rankings, running and moving aggregates, top-N and top-percent filters.

Every frame is explicit ``ROWS``: a missing period is skipped, never counted
as zero, and Spark's default ``RANGE`` frame (which merges ties) is avoided.
Windows without a partition key run in one task; they are meant for
aggregated inputs whose size is bounded by a dimension (months, models,
regions), never for base fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_cols(order: Sequence) -> list[Column]:
    cols = []
    for item in order:
        if isinstance(item, Column):
            cols.append(item)
        elif isinstance(item, tuple):
            name, ascending = item
            c = F.col(name) if isinstance(name, str) else name
            cols.append(c.asc_nulls_last() if ascending else c.desc_nulls_last())
        else:
            cols.append(F.col(item).asc_nulls_last())
    return cols


def window(order: Sequence, partition: Sequence[str] = ()):
    """A window spec ordered by ``order`` (names, Columns or (name, asc))."""
    spec = Window.partitionBy(*partition) if partition else Window
    return spec.orderBy(*_order_cols(order))


def running(order: Sequence, partition: Sequence[str] = ()):
    """ROWS frame from the first row of the partition to the current row."""
    return window(order, partition).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing(order: Sequence, rows: int, partition: Sequence[str] = ()):
    """ROWS frame of the current row and up to ``rows - 1`` rows before it."""
    return window(order, partition).rowsBetween(-(rows - 1), Window.currentRow)


def rank_rows(df: DataFrame, order: Sequence, name: str = "rank", partition: Sequence[str] = (),
              method: str = "rank") -> DataFrame:
    """Add a rank (``rank``, ``dense_rank``, ``row_number`` or ``percent_rank``)."""
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number,
          "percent_rank": F.percent_rank}[method]
    return df.withColumn(name, fn().over(window(order, partition)))


def cumulative(df: DataFrame, measure: str, order: Sequence, name: str,
               partition: Sequence[str] = ()) -> DataFrame:
    """Running total of ``measure``."""
    return df.withColumn(name, F.sum(measure).over(running(order, partition)))


def moving(df: DataFrame, measure: str, order: Sequence, name: str, rows: int = 3,
           partition: Sequence[str] = (), agg: str = "sum") -> DataFrame:
    """Sum or mean of ``measure`` over the current and ``rows - 1`` earlier rows."""
    fn = {"sum": F.sum, "avg": F.avg}[agg]
    return df.withColumn(name, fn(measure).over(trailing(order, rows, partition)))


def top_n(df: DataFrame, measure: str, n: int, name: str = "rank", largest: bool = True,
          partition: Sequence[str] = ()) -> DataFrame:
    """Rows whose rank by ``measure`` is at most ``n``; ties are all kept."""
    ranked = rank_rows(df, [(measure, not largest)], name, partition)
    return ranked.filter(F.col(name) <= n)


def top_percent(df: DataFrame, measure: str, threshold: float, name: str = "percent_rank") -> DataFrame:
    """Rows whose ascending percent rank by ``measure`` is at least ``threshold``."""
    ranked = rank_rows(df, [(measure, True)], name, method="percent_rank")
    return ranked.filter(F.col(name) >= threshold)


def rows_at_max(df: DataFrame, measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the column's maximum.

    The maximum is a one-row aggregate; joining on the value (an equi-join
    against a single broadcast row) keeps the base rows distributed.
    """
    top = df.agg(F.max(measure).alias("_max"))
    return df.join(F.broadcast(top), F.col(measure) == F.col("_max"), "left_semi")
