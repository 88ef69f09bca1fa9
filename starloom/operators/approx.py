"""Approximate aggregates for reviews over very large inputs.

Both keep their working state per group small and fixed (a quantile sketch or
a theta sketch) and merge it map-side, so a group holding a
large share of the rows never has to be gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def approx_quartiles(df: DataFrame, group: str, value: str, count_name: str,
                     accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate q1, median and q3 of ``value`` per group.

    ``percentile_approx`` returns values that occur in the data; with
    ``accuracy`` a its rank error is at most n / a, i.e. 0.01 % of the group.
    """
    q = F.percentile_approx(value, list(QUARTILES), accuracy)
    return (df.groupBy(group)
            .agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
            .select(group, count_name,
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Approximate distinct count of ``value`` per group, in one pass.

    A theta sketch of 2^16 hashes counts smaller groups exactly and larger
    ones with a relative standard error of about 0.4 %.
    """
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg(value, 16))
    return df.groupBy(*keys).agg(sketch.cast("double").alias(name))
