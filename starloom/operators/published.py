"""Several tables published together, so that readers never see a mix of old and new.

A set of tables lives in a folder of its own for every version.  A version
counts once its marker exists, which is created last and in one step; a run
that dies before leaves the version before it in place.  Earlier versions stay,
for readers that still use them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import path_exists, touch


class PublishedTables:
    """The versions of a set of tables under ``path``.  One writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _marker(self, version: int) -> str:
        return os.path.join(self.path, "published", str(version))

    def _folder(self, version: int) -> str:
        return os.path.join(self.path, "versions", str(version))

    def latest(self) -> int | None:
        """The number of the latest published version."""
        version = 0
        while path_exists(self.spark, self._marker(version)):
            version += 1
        return version - 1 if version else None

    def publish(self, write: Callable[[str], object]) -> int:
        """Let ``write`` fill the next version's folder with its tables, then publish them at once.

        ``write`` has to replace what a run that died may have left in the folder.
        """
        latest = self.latest()
        version = 0 if latest is None else latest + 1
        write(self._folder(version))
        touch(self.spark, self._marker(version))
        return version

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """``table`` as of a version, by default the latest.  Readers of several tables pass one version to all."""
        version = self.latest() if version is None else version
        if version is None:
            raise ValueError(f"nothing is published under {self.path}")
        return self.spark.read.parquet(os.path.join(self._folder(version), table))

    def read_all(self, table: str, schema: T.StructType) -> DataFrame:
        """``table`` over all published versions, for tables to which each version only adds rows."""
        latest = self.latest()
        if latest is None:
            return self.spark.createDataFrame([], schema)
        folders = [os.path.join(self._folder(version), table) for version in range(latest + 1)]
        return self.spark.read.schema(schema).parquet(*folders)


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows_before, rows_added, rows_removed, rows_after.

    Rows are compared in all columns, NULL equals NULL, and of equal rows as
    many count as are more or fewer than before.
    """
    marked = (before.select("*", F.lit(1).alias("_was"), F.lit(0).alias("_is"))
              .unionByName(after.select("*", F.lit(0).alias("_was"), F.lit(1).alias("_is"))))
    rows = marked.groupBy(*before.columns).agg(F.sum("_was").alias("_was"), F.sum("_is").alias("_is"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return rows.agg(total(F.col("_was")).alias("rows_before"), total(F.greatest(F.col("_is") - F.col("_was"), F.lit(0))).alias("rows_added"),
                    total(F.greatest(F.col("_was") - F.col("_is"), F.lit(0))).alias("rows_removed"), total(F.col("_is")).alias("rows_after"))
