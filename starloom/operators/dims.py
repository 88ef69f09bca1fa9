"""Dimension builders: time members, weighted groups and labelled codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.formats import month_text, year_month_key, year_text


def time_dim(df: DataFrame, date_col: str, key_name: str) -> DataFrame:
    """One member per month that occurs: 'yyyyMM' key, 'yyyy' year, 'MM' month."""
    return (df.select(year_month_key(date_col).alias(key_name),
                      year_text(date_col).alias("year"),
                      month_text(date_col).alias("month"))
            .where(F.col(key_name).isNotNull())
            .distinct())


def weighted_group_dim(parents: DataFrame, members: DataFrame, key: str, member: str,
                       parent_cols: Sequence[str], weight_name: str, list_name: str) -> DataFrame:
    """Parents with a weight of 1 / member rows and their ordered member list.

    Members are listed in ascending numeric order (2 before 10), written in
    decimal, joined by '_', with repeats kept.  Parents without members and
    members of unknown parents give no row.  The member list of one parent
    is bounded by the size of the member table, so it is built in one group.
    """
    groups = (members.where(F.col(member).isNotNull()).groupBy(key)
              .agg((F.lit(1.0) / F.count(F.col(member))).alias(weight_name),
                   F.array_join(F.transform(F.array_sort(F.collect_list(member)),
                                            lambda x: x.cast("string")), "_").alias(list_name)))
    return parents.select(key, *parent_cols).join(groups, key)
