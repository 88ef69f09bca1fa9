"""Keeping the whole sales warehouse up to date, and knowing what each refresh changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.published import PublishedTables, row_changes
from starloom.plans.maintenance import MERGE_CUTOFF
from starloom.plans.sales_jobs import SalesSources, warehouse_tables, write_warehouse
from starloom.session import stable_path


def refresh(store: PublishedTables, sources: SalesSources) -> int:
    """Publish the warehouse (version 1, snowflake) of ``sources`` as the store's next version."""
    return store.publish(lambda folder: write_warehouse(sources, folder, 1))


def warehouse_changes(store: PublishedTables, sources: SalesSources, before: int, after: int) -> DataFrame:
    """One row per warehouse table: its rows in both versions, and how many were added and removed."""
    changes = [row_changes(store.read(name, before), store.read(name, after)).select(F.lit(name).alias("table_name"), "*")
               for name in warehouse_tables(sources, 1)]
    return reduce(DataFrame.unionByName, changes)


def refresh_sales_warehouse(spark: SparkSession, root: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """What the orders and customer records from ``cutoff`` on change in each table of the sales warehouse.

    The warehouse of all earlier rows is published first and then refreshed with the rest.
    """
    store = PublishedTables(spark, stable_path(spark, "published_warehouse", f"{root}|{cutoff}"))
    earlier, everything = SalesSources(spark, root), SalesSources(spark, root)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    for table, arrived in (("order_headers", "entered_at"), ("customer_accounts", "updated_at")):
        earlier.raw[table] = earlier.raw[table].where(F.col(arrived) < cut)
    before = refresh(store, earlier)
    return warehouse_changes(store, everything, before, refresh(store, everything))
