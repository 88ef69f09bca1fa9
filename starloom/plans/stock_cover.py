"""How long the stock in each warehouse will last, and how much is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.demand import FIRST_MONTH, monthly_demand
from starloom.sources import read_table

#: Months of demand that a warehouse should hold.
WANTED_MONTHS = 3


def stock_cover(inventories: DataFrame, demand: DataFrame, products: DataFrame, first: int) -> DataFrame:
    """One row per warehouse and stocked product that is known: its stock against the demand of the year before ``first``.

    ``demand`` has the ordered quantity by product and month (see
    :func:`starloom.plans.demand.monthly_demand`), ``first`` being a month of
    that numbering.  Warehouses that stock a product share its demand equally.
    ``months_of_cover`` is NULL where nothing is in demand.
    """
    year = (demand.where(F.col("month").between(first - 12, first - 1))
            .groupBy("product_id").agg(F.sum("quantity").alias("_ordered")))
    stocked = inventories.groupBy("product_id").agg(F.count("*").alias("_warehouses"))
    rows = (inventories.select("product_id", "warehouse_id", "quantity_on_hand")
            .join(products.select("product_id"), "product_id", "left_semi")
            .join(stocked.join(year, "product_id", "left"), "product_id")
            .withColumn("_ordered", F.coalesce("_ordered", F.lit(0))))
    monthly = F.col("_ordered") / (12 * F.col("_warehouses"))
    # whole units needed, rounded up in whole numbers: ``div`` cuts towards zero, which rounds negative numbers up
    needed = F.expr(f"({WANTED_MONTHS} * _ordered) div (12 * _warehouses)"
                    f" + if(({WANTED_MONTHS} * _ordered) % (12 * _warehouses) > 0, 1, 0)")
    return rows.select("product_id", "warehouse_id", "quantity_on_hand", monthly.alias("monthly_demand"),
                       F.when(F.col("_ordered") > 0, F.col("quantity_on_hand") / monthly).alias("months_of_cover"),
                       F.greatest(needed - F.col("quantity_on_hand"), F.lit(0)).cast("bigint").alias("shortage"))


def stock_cover_by_warehouse(spark: SparkSession, root: str, first_month: str = FIRST_MONTH) -> DataFrame:
    """Months that each warehouse's stock lasts at the demand of the year before ``first_month``, and the shortage."""
    products = read_table(spark, root, "products")
    demand = monthly_demand(read_table(spark, root, "order_headers"), read_table(spark, root, "order_lines"), products)
    year, month = map(int, first_month.split("-"))
    return stock_cover(read_table(spark, root, "inventories"), demand, products, year * 12 + month - 1)
