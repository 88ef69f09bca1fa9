"""How complete the reported sales are: what late entries still change, and which orders are never reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.formats import year_month_key
from starloom.operators.dedupe import rekey_duplicates
from starloom.plans import sales as S
from starloom.sources import read_table


def sales_as_reported(orders: DataFrame) -> DataFrame:
    """Orders and sales of each month as known at the end of every month of entry.

    A version of an order counts from the month it was entered until the next
    version's.  These additions and removals are summed by month first; only
    the sums, a row per pair of months at most, are carried on over time.
    """
    month = lambda name: F.trunc(F.col(name).cast("date"), "month")
    versions = orders.dropDuplicates(["order_id", "entered_at"]).withColumn(
        "replaced_at", F.lead("entered_at").over(Window.partitionBy("order_id").orderBy("entered_at")))
    changes = F.array(F.struct(month("entered_at").alias("since"), F.lit(1).alias("sign")),
                      F.struct(month("replaced_at").alias("since"), F.lit(-1).alias("sign")))
    price = F.when(F.col("sign") == 1, F.col("total_price")).otherwise(-F.col("total_price"))
    sums = (S.drop_direct_without_rep(versions)
            .select(year_month_key("order_date").alias("order_time_id"), "total_price", F.inline(changes))
            .where(F.col("since").isNotNull()).groupBy("order_time_id", "since")
            .agg(F.sum("sign").alias("orders"), F.sum(price).alias("total_sales"),
                 F.sum(F.when(F.col("total_price").isNotNull(), F.col("sign"))).alias("priced")))

    by_time = Window.partitionBy("order_time_id").orderBy("since")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    last = F.lit(orders.agg(F.max(month("entered_at"))).first()[0]).cast("date")
    until = F.coalesce(F.add_months(F.lead("since").over(by_time), -1), last)
    known = sums.select("order_time_id", "since", until.alias("until"),
                        *[F.sum(name).over(so_far).alias(name) for name in ("orders", "total_sales", "priced")])
    monthly = (known.where("orders > 0")
               .withColumn("reported_at", F.explode(F.expr("sequence(since, until, interval 1 month)"))))
    final = F.max(F.when(F.col("reported_at") == last, F.col("orders"))).over(Window.partitionBy("order_time_id"))
    return monthly.select("order_time_id", year_month_key("reported_at").alias("reported_at"), "orders",
                          F.when(F.col("priced") > 0, F.col("total_sales")).cast("decimal(22,2)").alias("total_sales"),
                          (F.col("orders") / final).alias("completeness"))


def monthly_sales_as_reported(spark: SparkSession, root: str) -> DataFrame:
    """Sales of each month as they were known at every later month end."""
    return sales_as_reported(read_table(spark, root, "order_headers"))


def orders_by_cause(orders: DataFrame, lines: DataFrame, customers: DataFrame, promotions: DataFrame,
                    nation: DataFrame) -> DataFrame:
    """Every order row, by year, under the first reason that keeps it out of the sales fact, or as reported."""
    rows = rekey_duplicates(orders.withColumn("entered_id", F.col("order_id")), "order_id", S.ORDER_WINNER, unique=False)
    known = lambda table, key, name: table.select(key).distinct().withColumn(name, F.lit(True))
    joined = (rows.join(known(lines, "order_id", "has_lines"), "order_id", "left")
              .join(S.customer_countries(customers).withColumn("has_record", F.lit(True)), "customer_id", "left")
              .join(known(nation.select(F.col("n_nationkey").alias("country_id")), "country_id", "has_country"), "country_id", "left")
              .join(promotions.select("promotion_id", "start_date", "end_date"), "promotion_id", "left"))
    no_lines = F.col("has_lines").isNull()
    cause = (F.when((F.col("order_mode") == "direct") & F.col("sales_rep_id").isNull(), "direct_without_rep")
             .when(no_lines & (F.col("order_id") != F.col("entered_id")), "repeated_order")
             .when(no_lines, "no_lines")
             .when(F.col("has_record").isNull(), "unknown_customer")
             .when(F.col("has_country").isNull(), "unknown_country")
             .when(F.col("start_date").isNull(), "unknown_promotion")
             .when(~F.col("order_date").between(F.col("start_date"), F.col("end_date")), "outside_promotion")
             .otherwise("reported"))
    return (joined.groupBy(F.date_format("order_date", "yyyy").alias("year"), cause.alias("cause"))
            .agg(F.count("*").alias("orders"), F.sum("total_price").cast("decimal(22,2)").alias("total_price")))


def unreported_sales_by_cause(spark: SparkSession, root: str) -> DataFrame:
    """Which orders reach the sales fact, and why the others do not."""
    return orders_by_cause(*(read_table(spark, root, name) for name in
                             ("order_headers", "order_lines", "customer_accounts", "promotions", "nation")))
