"""Revenue from the order lines themselves, and how long customers keep ordering.

Both count an order in its latest version, without direct orders that lack a
sales rep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.formats import year_month_key
from starloom.operators.joins import join_validity
from starloom.plans import sales as S
from starloom.plans.maintenance import latest_versions
from starloom.session import stable_path
from starloom.sources import read_table, read_tables
from starloom.sources.sinks import write_table


def latest_orders(orders: DataFrame) -> DataFrame:
    """Each order once, as last entered, without direct orders that lack a sales rep."""
    return S.drop_direct_without_rep(latest_versions(orders.select(
        "order_id", "customer_id", "order_mode", "order_date", "promotion_id", "sales_rep_id", "entered_at")))


def lines_once(lines: DataFrame) -> DataFrame:
    """Order lines without the copies that were sent again.

    The lines are dealt out by order, so that a join with orders needs no
    second shuffle of them.
    """
    line = F.min(F.struct("product_id", "quantity", "unit_price")).alias("line")
    return (lines.select("order_id", "line_item_id", "product_id", "quantity", "unit_price").repartition("order_id")
            .groupBy("order_id", "line_item_id").agg(line).select("order_id", "line.*"))


def revenue_fact(orders: DataFrame, lines: DataFrame, customers: DataFrame, nation: DataFrame,
                 promotions: DataFrame) -> DataFrame:
    """Quantity, list revenue and discounted revenue by promotion, product, month and region.

    Lines with a NULL price add to the quantity alone; so do lines under a
    promotion without a known discount to the list revenue.
    """
    periods = promotions.select("promotion_id", "start_date", "end_date", "discount")
    sold = (join_validity(orders.select("order_id", "customer_id", "order_date", "promotion_id"), periods,
                          "promotion_id", "order_date", "start_date", "end_date")
            .join(customers.select("customer_id", "country_id"), "customer_id")
            .join(S.countries(nation).select("country_id", "region_id"), "country_id"))
    price = S.discounted_price("unit_price", "discount")
    return (lines.join(sold, "order_id")
            .groupBy("promotion_id", "product_id", year_month_key("order_date").alias("order_time_id"), "region_id")
            .agg(F.sum("quantity").alias("quantity"),
                 F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(31,2)").alias("gross_revenue"),
                 F.sum(F.col("quantity") * price).cast("decimal(38,4)").alias("net_revenue")))


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Customers by the quarter of their first order, and how many of them order in each later quarter.

    Every customer is reduced to the quarters with orders, and these to one
    count per cohort and quarter.  Only those counts, bounded by the calendar,
    meet in a single window.
    """
    quarter = F.year("order_date") * 4 + F.quarter("order_date") - 1
    per_customer = orders.groupBy("customer_id").agg(F.collect_set(quarter).alias("active"))
    counts = (per_customer.select("customer_id", F.array_min("active").alias("first"), F.explode("active").alias("quarter"))
              .groupBy("first", "quarter").agg(F.count("customer_id").alias("customers")))
    cohorts = (counts.withColumn("last", F.max("quarter").over(Window.partitionBy()))
               .groupBy("first", "last")
               .agg(F.map_from_entries(F.collect_list(F.struct("quarter", "customers"))).alias("customers"))
               .withColumn("cohort_size", F.col("customers")[F.col("first")]).where("cohort_size > 0"))
    name = F.concat(F.floor(F.col("first") / 4).cast("string"), F.lit("Q"), (F.col("first") % 4 + 1).cast("string"))
    return (cohorts.select("*", F.explode(F.sequence("first", "last")).alias("quarter"))
            .withColumn("active_customers", F.coalesce(F.col("customers")[F.col("quarter")], F.lit(0).cast("long")))
            .select(name.alias("cohort"), (F.col("quarter") - F.col("first")).alias("quarters_since"), "cohort_size",
                    "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def net_revenue_fact(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of the order lines by promotion, product, month and region, written."""
    r = read_tables(spark, root, ["order_headers", "order_lines", "customer_accounts", "nation", "promotions"])
    path = stable_path(spark, "revenue_fact", root)
    write_table(revenue_fact(latest_orders(r["order_headers"]), lines_once(r["order_lines"]),
                             S.customer_countries(r["customer_accounts"]), r["nation"], r["promotions"]),
                path, replace=True)
    return spark.read.parquet(path)


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first quarter order again, quarter by quarter."""
    return retention_cohorts(latest_orders(read_table(spark, root, "order_headers")))
