"""OLAP reports over the sales, customer and employee facts.

Every report aggregates first and applies its window to the aggregated rows,
so the window input is bounded by dimension sizes (seasons x regions,
regions, titles per department, cities per country, warehouses x months per
product name), never by the number of fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.bands import season_dim
from starloom.functions.formats import format_money
from starloom.operators.olap import subtotals
from starloom.operators.windows import cumulative, moving, rank_rows
from starloom.plans.sales import countries, product_month_sales, regions


def online_orders_cube(fact: DataFrame) -> DataFrame:
    """Online fact rows by year x season with every subtotal and a grand total.

    It counts fact rows, not orders.  The season description comes from the
    four-row season dimension, joined as a broadcast.
    """
    seasons = F.broadcast(season_dim(fact.sparkSession))
    online = (fact.where(F.col("order_mode") == "online")
              .select(F.substring("order_time_id", 1, 4).alias("year"), "season_id")
              .join(seasons, "season_id"))
    cubed = subtotals(online, ["year", "season_desc"], [F.count(F.lit(1)).alias("online_orders")],
                      kind="cube",
                      labels={"year": ("years", "All Years"), "season_desc": ("season", "All Seasons")})
    return cubed.select("years", "season", "online_orders")


def average_sales_rollup(fact: DataFrame, region: DataFrame) -> DataFrame:
    """Mean sales per fact row by year, then region, with subtotals, as money."""
    rows = (fact.select(F.substring("order_time_id", 1, 4).alias("yr"), "region_id", "total_sales")
            .join(regions(region), "region_id"))
    rolled = subtotals(rows, ["yr", "region_name"], [F.sum("total_sales").alias("_sum"), F.count("total_sales").alias("_n")],
                       kind="rollup",
                       labels={"yr": ("year", "All Years"), "region_name": ("region", "All Regions")})
    # whole units straight from the exact sum, so that the mean is rounded only once
    units = F.when(F.col("_n") > 0, F.expr("(200 * abs(_sum) + 100 * _n) div (200 * _n)") * F.signum("_sum").cast("int"))
    return rolled.select("year", "region", format_money(units, 0).alias("average_sales"))


def sales_by_promotion(details: DataFrame, promotions: DataFrame) -> DataFrame:
    """Sales by promotion label and year; an order counts once per line, as in the sales fact.

    The detail rows are summed per promotion and year before labels are attached.
    """
    year = F.substring("order_time_id", 1, 4).alias("year")
    sums = details.groupBy("promotion_id", year).agg(F.sum("total_price").alias("_sales"))
    return (sums.join(promotions.select("promotion_id", "discount"), "promotion_id")
            .groupBy("discount", "year").agg(F.sum("_sales").cast("decimal(22,2)").alias("total_sales")))


def warehouse_stock_value(inventories: DataFrame, products: DataFrame, warehouses: DataFrame,
                          geography: DataFrame) -> DataFrame:
    """Stock of each warehouse at list price, with the total of its region."""
    value = F.col("quantity_on_hand") * F.col("list_price")
    stock = (inventories.join(products.select("product_id", "list_price"), "product_id")
             .groupBy("warehouse_id").agg(F.sum(value).cast("decimal(31,2)").alias("stock_value"))
             .join(warehouses.select("warehouse_id", "warehouse_name", "location_id"), "warehouse_id")
             .join(geography.select("location_id", "region_name"), "location_id"))
    regional = F.sum("stock_value").over(Window.partitionBy("region_name")).cast("decimal(38,2)")
    return stock.select("warehouse_id", "warehouse_name", "region_name", "stock_value",
                        regional.alias("region_stock_value"))


def season_region_rank(fact: DataFrame, region: DataFrame) -> DataFrame:
    """Total sales by season and region, ranked highest first, as money."""
    sums = (fact.select("season_id", "region_id", "total_sales")
            .groupBy("season_id", "region_id").agg(F.sum("total_sales").alias("_sum"))
            .join(regions(region), "region_id")
            .groupBy(F.col("season_id").alias("seasons"), F.col("region_name").alias("regions"))
            .agg(F.sum("_sum").alias("_sum")))
    ranked = rank_rows(sums, [("_sum", False)], "sales_rank")
    return ranked.select("seasons", "regions", format_money("_sum", 3).alias("total_sales"),
                         F.col("sales_rank").cast("int"))


def high_credit_regions(customer_fact: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """High-credit customers per region, percent-ranked with the most first."""
    sums = (customer_fact.where(F.col("credit_type") == "High")
            .join(countries(nation).select("country_id", "region_id"), "country_id")
            .join(regions(region), "region_id")
            .groupBy("region_name").agg(F.sum("no_of_customers").alias("number_of_customers")))
    return rank_rows(sums, [("number_of_customers", False)], "percent_rank", method="percent_rank")


def _title_totals(employee_fact: DataFrame, departments: DataFrame, jobs: DataFrame, measure: str) -> DataFrame:
    return (employee_fact.select("department_id", "job_id", measure)
            .join(departments.select("department_id"), "department_id")
            .join(jobs.select("job_id", "job_title"), "job_id")
            .groupBy("department_id", "job_title").agg(F.sum(measure).alias("_sum")))


def job_headcount_rank(employee_fact: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Job titles ranked by headcount within each department."""
    sums = _title_totals(employee_fact, departments, jobs, "number_of_employees")
    ranked = rank_rows(sums, [("_sum", False)], "job_rank", partition=["department_id"])
    return ranked.select("department_id", "job_title", F.col("_sum").alias("total_employees"),
                         F.col("job_rank").cast("int"))


def job_salary_rank(employee_fact: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Job titles ranked by salary cost within each department, as money."""
    sums = _title_totals(employee_fact, departments, jobs, "total_salary")
    ranked = rank_rows(sums, [("_sum", False)], "job_rank", partition=["department_id"])
    return ranked.select("department_id", "job_title", format_money("_sum", 2).alias("total_salary_expense"),
                         F.col("job_rank").cast("int"))


def cumulative_city_salary(employee_fact: DataFrame, locations: DataFrame, nation: DataFrame) -> DataFrame:
    """Salary by city with a running total over each country's cities."""
    sums = (employee_fact.groupBy("location_id").agg(F.sum("total_salary").alias("_loc"))
            .join(locations.select("location_id", "city", "country_id"), "location_id")
            .join(countries(nation).select("country_id", F.col("country_name").alias("country")), "country_id")
            .groupBy("city", "country").agg(F.sum("_loc").alias("_sum")))
    with_cum = cumulative(sums, "_sum", [("city", True)], "_cum", partition=["country"])
    return with_cum.select("city", "country", format_money("_sum", 0).alias("total_salary"),
                           format_money("_cum", 0).alias("cum_salary"))


def moving_product_sales(fact: DataFrame, product_dim: DataFrame, inventories: DataFrame,
                         warehouses: DataFrame) -> DataFrame:
    """Sales by product name, warehouse and month with a three-row moving sum.

    Each fact row counts once per warehouse stocking its product
    (unweighted).  The fact is summed to product x month first, so the bridge
    multiplies only those rows.
    """
    sums = (product_month_sales(fact)
            .join(product_dim.select("product_id", "product_name"), "product_id")
            .join(inventories.select("product_id", "warehouse_id"), "product_id")
            .join(warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id")
            .groupBy("product_name", "warehouse_name", "order_time_id")
            .agg(F.sum("total_sales").alias("_sum")))
    with_moving = moving(sums, "_sum", [("warehouse_name", True), ("order_time_id", True)], "_mov",
                         rows=3, partition=["product_name"])
    return with_moving.select("product_name", "warehouse_name", "order_time_id",
                              format_money("_sum", 0).alias("total_sales"),
                              format_money("_mov", 0).alias("moving_3_month_sales"))


def customer_credit_cube(customer_fact: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Customers by region, country and credit band with every subtotal.

    Rolled-up keys are labelled 'All Regions', 'All Countries' and 'All
    Credit Types'; a real NULL credit band (unknown limit) stays NULL.
    """
    rows = (customer_fact.join(countries(nation), "country_id").join(regions(region), "region_id")
            .select("region_name", "country_name", "credit_type", "no_of_customers"))
    cubed = subtotals(rows, ["region_name", "country_name", "credit_type"],
                      [F.sum("no_of_customers").alias("customers")], kind="cube",
                      labels={"region_name": ("region", "All Regions"),
                              "country_name": ("country", "All Countries"),
                              "credit_type": ("credit_band", "All Credit Types")})
    return cubed.select("region", "country", "credit_band", F.col("customers").cast("bigint"))
