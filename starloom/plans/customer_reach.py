"""How many different customers a category reaches, at every level of time, category and region.

Distinct counts do not add up, so each month keeps a sketch of its customers
per category and region.  Sketches merge: years and totals come from the
stored months, and new orders only rebuild the months that they change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.formats import year_month_key
from starloom.plans import sales as S
from starloom.plans.maintenance import MERGE_CUTOFF, MonthlyStore
from starloom.session import stable_path
from starloom.sources import read_table

# 2^14 hashes a sketch: exact up to that many customers, above it a standard error of 0.8 %
SKETCH_SIZE = 14


class CustomerSketches(MonthlyStore):
    """A sketch of the customers who bought, by month, category and region.

    ``customers`` has each customer's country; ``regions`` each country's ``region_name``.
    """

    schema = T.StructType([
        T.StructField("category_id", T.IntegerType()), T.StructField("region_name", T.StringType()),
        T.StructField("buyers", T.BinaryType()), T.StructField("month", T.StringType())])

    def __init__(self, spark: SparkSession, path: str, lines: DataFrame, products: DataFrame, customers: DataFrame,
                 regions: DataFrame):
        super().__init__(spark, path)
        self.lines, self.products, self.customers, self.regions = lines, products, customers, regions

    def summary(self, latest: DataFrame) -> DataFrame:
        orders = S.drop_direct_without_rep(latest).select("order_id", "customer_id", year_month_key("order_date").alias("month"))
        placed = (orders.join(self.customers, "customer_id").join(self.regions, "country_id")
                  .select("order_id", "customer_id", "month", "region_name"))
        bought = (self.lines.select("order_id", "product_id").join(placed, "order_id")
                  .join(self.products.select("product_id", "category_id"), "product_id"))
        return (bought.groupBy("category_id", "region_name", "month")
                .agg(F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("buyers"))
                .select(*self.schema.fieldNames()))


def customers_at_all_levels(sketches: DataFrame) -> DataFrame:
    """Estimated customers for every month, year and all time, by category, region, both and neither."""
    periods = (["year", "month"], ["year"], [])
    others = (["category_id", "region_name"], ["category_id"], ["region_name"], [])
    keys = ["year", "month", "category_id", "region_name"]
    label = lambda key, text: F.when(F.grouping(key) == 1, F.lit(text)).otherwise(F.col(key).cast("string"))
    period = F.when(F.grouping("month") == 0, F.col("month")).otherwise(label("year", "All Years"))
    return (sketches.withColumn("year", F.substring("month", 1, 4))
            .groupingSets([[F.col(k) for k in p + o] for p in periods for o in others], *keys)
            .agg(period.alias("period"), label("category_id", "All Categories").alias("category"),
                 label("region_name", "All Regions").alias("region"),
                 F.theta_sketch_estimate(F.theta_union_agg("buyers", SKETCH_SIZE)).cast("double").alias("customers"))
            .select("period", "category", F.col("region").alias("region_name"), "customers"))


def category_customers_all_levels(spark: SparkSession, root: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Different customers per category, month, year and region with every subtotal.

    Orders entered before ``cutoff`` are counted first; the later ones then rebuild only their months.
    """
    regions = (S.countries(read_table(spark, root, "nation"))
               .join(S.regions(read_table(spark, root, "region")), "region_id").select("country_id", "region_name"))
    store = CustomerSketches(spark, stable_path(spark, "customer_sketches", f"{root}|{cutoff}"),
                             read_table(spark, root, "order_lines"), read_table(spark, root, "products"),
                             S.customer_countries(read_table(spark, root, "customer_accounts")), F.broadcast(regions))
    orders, cut = read_table(spark, root, "order_headers"), F.lit(cutoff).cast("timestamp_ntz")
    store.apply(orders.where(F.col("entered_at") < cut), 0)
    store.apply(orders.where(F.col("entered_at") >= cut), 1)
    return customers_at_all_levels(store.current())
