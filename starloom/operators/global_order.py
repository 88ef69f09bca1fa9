"""Ranks and running totals over a whole table, without a window that runs in one task.

Rows are sorted in ranges, every range is ranked and summed by itself, and what
comes before it is added.  That is known from one small row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_and_total(df: DataFrame, measure: str, tie: str, rank: str = "rank", total: str = "running_total") -> DataFrame:
    """``df`` with the rank of each row by ``measure``, the largest first, and the running total.

    Equal values share a rank and the next ones are skipped.  The running total
    takes equal values by ``tie``, smallest first.  ``measure`` has no NULLs
    and (measure, tie) no repeats.  Equal values may fill several ranges.
    """
    order = [F.col(measure).desc(), F.col(tie).asc()]
    # written down, so that a lost executor cannot deal the rows out anew
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    summary = ranges.groupBy("_range").agg(F.count("*").alias("n"), F.sum(measure).alias("sum"), F.max(measure).alias("first"),
                                           F.min(measure).alias("last"))
    lasts = (ranges.join(F.broadcast(summary.select("_range", "last")), "_range").where(F.col(measure) == F.col("last"))
             .groupBy("_range").agg(F.count("*").alias("ties")))
    rows = summary.join(lasts, "_range").select("_range", "n", "sum", "first", "last", "ties").orderBy("_range").collect()
    before, since, previous, carried = 0, 0, None, []
    sums = rows[0]["sum"] * 0 if rows else 0
    for r in rows:  # one row per range, however many rows the table has
        same = previous is not None and r["first"] == previous
        carried.append((r["_range"], before, sums, since if same else before, same))
        if not same or r["last"] != r["first"]:
            since = before + r["n"] - r["ties"]
        before, sums, previous = before + r["n"], sums + r["sum"], r["last"]
    kind = ranges.select(F.sum(measure)).dtypes[0][1]
    offsets = df.sparkSession.createDataFrame(carried, f"_range int, _before bigint, _sum {kind}, _since bigint, _same boolean")
    here = Window.partitionBy("_range").orderBy(*order)
    by_value = Window.partitionBy("_range").orderBy(order[0])
    head = F.first(measure).over(by_value)
    return (ranges.join(F.broadcast(offsets), "_range")
            .withColumns({"_head": F.col("_same") & (F.col(measure) == head), "_rank": F.rank().over(by_value),
                          total: F.sum(measure).over(here.rowsBetween(Window.unboundedPreceding, 0)) + F.col("_sum")})
            .withColumn(rank, F.when(F.col("_head"), F.col("_since") + 1).otherwise(F.col("_before") + F.col("_rank")))
            .select(*df.columns, rank, total))
