"""What customers bring: their share of all sales, and sales by the credit they had when they ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.formats import year_month_key
from starloom.operators.global_order import rank_and_total
from starloom.operators.olap import label_null_keys
from starloom.plans import sales as S
from starloom.plans.maintenance import latest_versions
from starloom.session import ensure_checkpoint_dir, stable_path
from starloom.sources import read_table
from starloom.sources.sinks import write_table


def current_orders(orders: DataFrame) -> DataFrame:
    """Each order in its latest version, without direct orders that lack a sales rep."""
    return S.drop_direct_without_rep(latest_versions(orders))


def sales_concentration(orders: DataFrame) -> DataFrame:
    """Customers ranked by total sales, with the running total and its share of all sales."""
    totals = orders.groupBy("customer_id").agg(F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(22,2)").alias("total_sales"))
    ranked = rank_and_total(totals, "total_sales", "customer_id", "sales_rank", "cumulative_sales")
    customers, everything = totals.agg(F.count("*"), F.sum("total_sales")).first()
    share = F.col("cumulative_sales").cast("double") / F.lit(float(everything)) if everything else F.lit(None).cast("double")
    return ranked.select("customer_id", "total_sales", F.col("sales_rank").cast("bigint").alias("sales_rank"),
                         ((F.col("sales_rank") - 1) / F.lit(max(customers - 1, 1))).alias("percent_rank"),
                         F.col("cumulative_sales").cast("decimal(32,2)").alias("cumulative_sales"), share.alias("cumulative_share"))


def customer_sales_concentration(spark: SparkSession, root: str) -> DataFrame:
    """How much of the business the largest customers bring."""
    ensure_checkpoint_dir(spark)
    return sales_concentration(current_orders(read_table(spark, root, "order_headers")))


def credit_at_order(orders: DataFrame, history: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Orders and sales by month, region and credit band of the customer as they were on the day of the order.

    ``history`` has the customers' versions (see :func:`starloom.plans.sales.customer_history`).
    A day before the first version takes that one; what is unknown is shown as such.
    Orders are summed by customer and day first, so a customer with a third of
    all orders meets the versions with one row a day.
    """
    days = (orders.groupBy("customer_id", "order_date")
            .agg(F.count("*").alias("orders"), F.sum("total_price").alias("total_sales")))
    day = F.to_date("valid_from")
    versions = history.groupBy("customer_id", day.alias("since")).agg(
        F.max_by(F.struct("country_id", "credit_type"), "valid_from").alias("last"),
        F.min_by(F.struct("country_id", "credit_type"), "valid_from").alias("first"))
    matched = (days.join(versions, (days.customer_id == versions.customer_id) & (F.col("since") <= F.col("order_date")))
               .groupBy(days.customer_id, "order_date").agg(F.max_by("last", "since").alias("state")))
    earliest = versions.groupBy("customer_id").agg(F.min_by("first", "since").alias("earliest"))
    placed = (days.join(matched, ["customer_id", "order_date"], "left").join(earliest, "customer_id", "left")
              .select("order_date", "orders", "total_sales", F.coalesce("state", "earliest").alias("state"))
              .select("order_date", "orders", "total_sales", "state.country_id", "state.credit_type"))
    names = S.countries(nation).join(S.regions(region), "region_id").select("country_id", "region_name")
    labelled = label_null_keys(placed.join(F.broadcast(names), "country_id", "left"),
                               {"region_name": "Unknown", "credit_type": "Unknown"})
    return (labelled.groupBy(year_month_key("order_date").alias("order_time_id"), "region_name", "credit_type")
            .agg(F.sum("orders").alias("orders"), F.sum("total_sales").cast("decimal(22,2)").alias("total_sales")))


def sales_by_credit_at_order(spark: SparkSession, root: str) -> DataFrame:
    """Sales by region and credit band as they were when each order was placed, written."""
    history = S.customer_history(read_table(spark, root, "customer_accounts"))
    rows = credit_at_order(current_orders(read_table(spark, root, "order_headers")), history,
                           read_table(spark, root, "nation"), read_table(spark, root, "region"))
    path = stable_path(spark, "sales_by_credit_at_order", root)
    write_table(rows, path, replace=True)
    return spark.read.parquet(path)
