"""Writing tables: replace-on-rerun parquet tables and their row counts."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, order: Sequence[str] | None = None,
                partition_by: Sequence[str] | None = None, replace: bool = False) -> None:
    """Write ``df`` as a parquet table at ``path``.

    An existing table at ``path`` makes the write fail unless ``replace`` is
    set; the jobs set it only for the table folders they name themselves, so
    that a rerun replaces its own earlier output.

    With ``order`` the rows are range-partitioned and sorted by those keys,
    so each file holds a contiguous, sorted key range (readers get min/max
    statistics that prune row groups); reading back does not promise order.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_tables(tables: Mapping[str, DataFrame], target: str,
                 orders: Mapping[str, Sequence[str]] | None = None, parallel: int = 8,
                 replace: bool = True) -> dict[str, str]:
    """Write several tables under ``target``, one folder per table name; returns name -> path.

    With ``replace`` (the default) a table folder from an earlier run is
    replaced; ``target`` itself and anything else in it is left alone.

    The writes are independent Spark jobs, so up to ``parallel`` of them are
    submitted at once: small dimension jobs run on executors left idle by
    the large fact jobs instead of waiting for them.
    """
    paths = {name: os.path.join(target, name) for name in tables}
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(paths)))) as pool:
        futures = [pool.submit(write_table, df, paths[name], (orders or {}).get(name), None, replace)
                   for name, df in tables.items()]
        for f in futures:
            f.result()
    return paths


def table_counts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """One row per written table with its row count, read back from storage."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, path in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def insert_rows(target: DataFrame, rows) -> DataFrame:
    """``target`` with literal ``rows`` appended by position, coerced to its types.

    Each row is a tuple in the target's column order; values are cast to the
    target's types (so '5' goes into an integer column as 5, and a value
    that does not fit fails instead of being silently dropped).
    """
    fields = target.schema.fields
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(fields, row)]) for row in rows]
    if not structs:
        return target
    added = target.sparkSession.range(1).select(F.inline(F.array(*structs)))
    return target.unionByName(added)
