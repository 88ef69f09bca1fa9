"""Runnable sales-warehouse jobs: each takes a session and a source folder.

Jobs that the warehouse keeps as tables write them under the shared
checkpoint folder, in a folder fixed per source folder so that a rerun
replaces the earlier table, and return what they wrote, read back from
storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.bands import credit_type_dim, season_dim
from starloom.operators.approx import approx_distinct, approx_quartiles
from starloom.session import path_exists, stable_path
from starloom.sources import read_table, read_tables
from starloom.sources.sinks import table_counts, write_table, write_tables
from starloom.plans import sales as S
from starloom.plans import sales_reports as R


def _read(spark, root, *names):
    return read_tables(spark, root, names)


def _written(spark: SparkSession, root: str, df: DataFrame, label: str, order=None) -> DataFrame:
    """Write ``df`` as table ``label`` of the sources in ``root`` and read it back.

    The folder is the same on every run over ``root``, so a rerun replaces
    the table instead of adding another copy.
    """
    path = stable_path(spark, label, root)
    write_table(df, path, order, replace=True)
    return spark.read.parquet(path)


class SalesSources:
    """Cleaned sales sources of one folder, built lazily and shared by jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = read_tables(spark, root, [
            "order_headers", "order_lines", "customer_accounts", "promotions", "nation", "region",
            "products", "inventories", "warehouses", "staff", "jobs", "departments", "locations"])
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def orders(self) -> DataFrame:
        return self._get("orders", lambda: S.clean_order_headers(self.raw["order_headers"]))

    @property
    def kept_orders(self) -> DataFrame:
        """The cleaned orders with their ids as entered: enough for their dates and modes."""
        return S.drop_direct_without_rep(self.raw["order_headers"])

    @property
    def order_members(self) -> DataFrame:
        """The modes and days of the kept orders, each pair once, stored: the orders are read once for all their dimensions."""
        return self._get("order_members", lambda: self.kept_orders.select("order_mode", "order_date").distinct().checkpoint())

    @property
    def customer_countries(self) -> DataFrame:
        return S.customer_countries(self.raw["customer_accounts"])

    @property
    def customers(self) -> DataFrame:
        return self._get("customers", lambda: S.clean_customer_accounts(self.raw["customer_accounts"]))

    @property
    def staff(self) -> DataFrame:
        return self._get("staff", lambda: S.clean_staff(self.raw["staff"]))

    @property
    def sales_fact(self) -> DataFrame:
        r = self.raw
        return self._get("sales_fact", lambda: S.sales_order_fact(
            self.orders, r["order_lines"], self.customer_countries, r["nation"], r["promotions"]))

    @property
    def details(self) -> DataFrame:
        r = self.raw
        return self._get("details", lambda: S.sales_detail_rows(
            self.orders, r["order_lines"], self.customer_countries, r["nation"], r["promotions"]))

    @property
    def customer_fact(self) -> DataFrame:
        return self._get("customer_fact", lambda: S.customer_credit_fact(self.customers, self.raw["nation"]))

    @property
    def employee_fact(self) -> DataFrame:
        r = self.raw
        return self._get("employee_fact", lambda: S.employee_salary_fact(
            self.staff, r["jobs"], r["departments"], r["locations"]))

    @property
    def product_dim(self) -> DataFrame:
        r = self.raw
        return self._get("product_dim", lambda: S.product_weighted_dim(r["products"], r["inventories"]))


# ---------------------------------------------------------------- cleaning jobs

def clean_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers (latest record per customer), written ordered by key."""
    df = S.clean_customer_accounts(read_table(spark, root, "customer_accounts"))
    return _written(spark, root, df, "clean_customers", ["customer_id"])


def clean_order_headers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders (re-keyed duplicates, no direct order without rep), written ordered."""
    df = S.clean_order_headers(read_table(spark, root, "order_headers"))
    return _written(spark, root, df, "clean_orders", ["order_id"])


def order_cleaning_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many order rows the cleaning re-keys and drops."""
    return S.order_cleaning_counts(read_table(spark, root, "order_headers"))


def clean_staff(spark: SparkSession, root: str) -> DataFrame:
    """Repaired staff, written ordered by employee id."""
    df = S.clean_staff(read_table(spark, root, "staff"))
    return _written(spark, root, df, "clean_staff", ["employee_id"])


def rekey_duplicate_orders_unique(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated order row gets its own new id above the maximum."""
    return S.rekey_orders_unique(read_table(spark, root, "order_headers"))


# ---------------------------------------------------------------- dimensions

def order_time_dim(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a cleaned order was placed ('yyyyMM', year, month), written."""
    return _written(spark, root, S.order_time_dim(SalesSources(spark, root).kept_orders), "order_time_dim")


def job_time_dim(spark: SparkSession, root: str) -> DataFrame:
    """Months in which some employee was hired ('yyyyMM', year, month), written."""
    return _written(spark, root, S.job_time_dim(SalesSources(spark, root).staff), "job_time_dim")


def order_type_dim(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order modes of the cleaned orders, exactly as stored, written."""
    return _written(spark, root, S.order_type_dim(SalesSources(spark, root).kept_orders), "order_type_dim")


def product_weighted_dim(spark: SparkSession, root: str) -> DataFrame:
    """Stocked products with 1 / stock rows and their ordered warehouse list, written."""
    return _written(spark, root, SalesSources(spark, root).product_dim, "product_dim")


def observed_credit_bands(spark: SparkSession, root: str) -> DataFrame:
    """The credit bands some cleaned customer falls into."""
    return S.observed_credit_bands(SalesSources(spark, root).customers)


def geography_flat_dim(spark: SparkSession, root: str) -> DataFrame:
    """Each location with its city, country and region in one row, written."""
    r = _read(spark, root, "locations", "nation", "region")
    return _written(spark, root, S.geography_flat_dim(r["locations"], r["nation"], r["region"]), "location_dim")


def product_price_history_dim(spark: SparkSession, root: str) -> DataFrame:
    """Each product's unit prices under each promotion with the discounted price, written."""
    src = SalesSources(spark, root)
    df = S.product_price_history_dim(src.raw["order_lines"], src.orders, src.raw["promotions"])
    return _written(spark, root, df, "product_history_dim")


# ---------------------------------------------------------------- facts

def sales_order_fact(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact by order mode, product, month, region and season, written."""
    return _written(spark, root, SalesSources(spark, root).sales_fact, "sales_fact")


def customer_credit_fact(spark: SparkSession, root: str) -> DataFrame:
    """Customers by country and credit band, written."""
    return _written(spark, root, SalesSources(spark, root).customer_fact, "customer_fact")


def employee_salary_fact(spark: SparkSession, root: str) -> DataFrame:
    """Salary cost and headcount by hire month, job, department and location, written."""
    return _written(spark, root, SalesSources(spark, root).employee_fact, "employee_fact")


def _fact_lines(src: SalesSources) -> DataFrame:
    """The detail rows the sales fact sums, as (product_id, order_time_id, total_sales).

    Summing them to product x month gives the same totals as summing the
    fact rows (NULL prices are skipped either way) with one shuffle fewer,
    for reports that only need those two keys.
    """
    return src.details.select("product_id", "order_time_id", F.col("total_price").alias("total_sales"))


def weighted_warehouse_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales allocated to warehouses by each product's weight factor, per month."""
    src = SalesSources(spark, root)
    return S.weighted_warehouse_sales(_fact_lines(src), src.product_dim, src.raw["inventories"])


# ---------------------------------------------------------------- reports

def report_online_orders_cube(spark: SparkSession, root: str) -> DataFrame:
    """Online sales fact rows by year and season with every subtotal."""
    return R.online_orders_cube(SalesSources(spark, root).sales_fact)


def report_average_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Mean sales per fact row by year, then region, with subtotals, as money."""
    src = SalesSources(spark, root)
    return R.average_sales_rollup(src.sales_fact, src.raw["region"])


def report_season_region_rank(spark: SparkSession, root: str) -> DataFrame:
    """Total sales by season and region, ranked highest first, as money."""
    src = SalesSources(spark, root)
    return R.season_region_rank(src.sales_fact, src.raw["region"])


def season_region_sales_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """From the raw order sources to sales ranked by season and region."""
    src = SalesSources(spark, root)
    return R.season_region_rank(src.sales_fact, src.raw["region"])


def report_high_credit_regions(spark: SparkSession, root: str) -> DataFrame:
    """Regions percent-ranked by their number of high-credit customers."""
    src = SalesSources(spark, root)
    return R.high_credit_regions(src.customer_fact, src.raw["nation"], src.raw["region"])


def report_job_headcount_rank(spark: SparkSession, root: str) -> DataFrame:
    """Job titles ranked by headcount within each department."""
    src = SalesSources(spark, root)
    return R.job_headcount_rank(src.employee_fact, src.raw["departments"], src.raw["jobs"])


def report_job_salary_rank(spark: SparkSession, root: str) -> DataFrame:
    """Job titles ranked by salary cost within each department, as money."""
    src = SalesSources(spark, root)
    return R.job_salary_rank(src.employee_fact, src.raw["departments"], src.raw["jobs"])


def report_cumulative_city_salary(spark: SparkSession, root: str) -> DataFrame:
    """Salary cost by city with a running total over each country's cities."""
    src = SalesSources(spark, root)
    return R.cumulative_city_salary(src.employee_fact, src.raw["locations"], src.raw["nation"])


def report_moving_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales by product name, warehouse and month with a three-row moving sum."""
    src = SalesSources(spark, root)
    return R.moving_product_sales(_fact_lines(src), src.product_dim, src.raw["inventories"],
                                  S.clean_warehouses(src.raw["warehouses"]))


def report_sales_by_promotion(spark: SparkSession, root: str) -> DataFrame:
    """Sales by promotion label and year, adding up to the sales fact."""
    src = SalesSources(spark, root)
    return R.sales_by_promotion(src.details, src.raw["promotions"])


def report_warehouse_stock_value(spark: SparkSession, root: str) -> DataFrame:
    """Stock of each warehouse at list price, with the total of its region."""
    r = _read(spark, root, "inventories", "products", "warehouses", "locations", "nation", "region")
    return R.warehouse_stock_value(r["inventories"], r["products"], r["warehouses"],
                                   S.geography_flat_dim(r["locations"], r["nation"], r["region"]))


def customer_history_dim(spark: SparkSession, root: str) -> DataFrame:
    """Which country, credit limit and credit band each customer had, and from when to when, written."""
    return _written(spark, root, S.customer_history(read_table(spark, root, "customer_accounts")), "customer_history_dim")


# ---------------------------------------------------------------- checks on the built fact

def reconcile_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sales fact that :func:`sales_order_fact` wrote with its detail rows, month by month.

    The fact is written first if that has not been done for ``root``.
    """
    path = stable_path(spark, "sales_fact", root)
    fact = spark.read.parquet(path) if path_exists(spark, f"{path}/_SUCCESS") else sales_order_fact(spark, root)
    return reconcile_fact(SalesSources(spark, root).details, fact)


def reconcile_fact(details: DataFrame, fact: DataFrame) -> DataFrame:
    """Detail rows and totals against the fact's totals, per month."""
    d = details.groupBy("order_time_id").agg(
        F.count(F.lit(1)).alias("detail_rows"),
        F.coalesce(F.sum("total_price"), F.lit(0).cast("decimal(22,2)")).alias("detail_total"))
    f = fact.groupBy("order_time_id").agg(
        F.coalesce(F.sum("total_sales"), F.lit(0).cast("decimal(22,2)")).alias("fact_total"))
    zero = F.lit(0).cast("decimal(22,2)")
    return (d.join(f, "order_time_id", "full")
            .select("order_time_id",
                    F.coalesce("detail_rows", F.lit(0).cast("bigint")).alias("detail_rows"),
                    F.coalesce("detail_total", zero).cast("decimal(22,2)").alias("detail_total"),
                    F.coalesce("fact_total", zero).cast("decimal(22,2)").alias("fact_total"))
            .withColumn("difference", (F.col("fact_total") - F.col("detail_total")).cast("decimal(23,2)")))


# ---------------------------------------------------------------- approximate reviews at scale

def approx_credit_limit_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate credit-limit quartiles per region (rank error at most 1 %)."""
    src = SalesSources(spark, root)
    rows = (src.customers.where(F.col("credit_limit").isNotNull())
            .select("credit_limit", "country_id")
            .join(S.countries(src.raw["nation"]).select("country_id", "region_id"), "country_id")
            .join(S.regions(src.raw["region"]), "region_id"))
    return approx_quartiles(rows, "region_name", "credit_limit", "customers")


def approx_online_orders_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct online orders by year and season (exact for small counts)."""
    details = (SalesSources(spark, root).details.where(F.col("order_mode") == "online")
               .select(F.substring("order_time_id", 1, 4).alias("year"), "season_id", "order_id"))
    return approx_distinct(details, ["year", "season_id"], "order_id", "approx_orders")


# ---------------------------------------------------------------- warehouse builds

def warehouse_tables(src: SalesSources, version: int) -> dict[str, DataFrame]:
    """The tables of warehouse version 1 (snowflake) or 2 (star)."""
    spark, r = src.spark, src.raw
    tables = {
        "promotion_dim": r["promotions"],
        "order_type_dim": S.order_type_dim(src.order_members),
        "order_time_dim": S.order_time_dim(src.order_members),
        "product_dim": src.product_dim,
        "credit_type_dim": credit_type_dim(spark),
        "job_type_dim": S.job_type_dim(r["jobs"]),
        "department_dim": r["departments"],
        "job_time_dim": S.job_time_dim(src.staff),
        "inventory_bridge": r["inventories"].select("product_id", "warehouse_id"),
        "season_dim": season_dim(spark),
        "customer_fact": src.customer_fact,
        "employee_fact": src.employee_fact,
        "sales_fact": src.sales_fact,
    }
    warehouses = S.clean_warehouses(r["warehouses"])
    if version == 1:
        tables.update({
            "country_dim": S.countries(r["nation"]),
            "region_dim": S.regions(r["region"]),
            "location_dim": S.location_dim(r["locations"]),
            "warehouse_dim": warehouses.select("warehouse_id", "warehouse_name", "location_id"),
        })
    else:
        tables.update({
            "location_dim": S.geography_flat_dim(r["locations"], r["nation"], r["region"]),
            "product_history_dim": S.product_price_history_dim(r["order_lines"], src.orders, r["promotions"]),
            "warehouse_dim": warehouses,
        })
    return tables


def write_warehouse(src: SalesSources, target: str, version: int) -> dict[str, str]:
    """Clean the sources, write them, then build and write every warehouse table; returns name -> path.

    The cleaned orders, customers and staff are written first and every
    dimension and fact is built from those written tables, so the cleaning
    runs once and later stages do not recompute its lineage.
    """
    staged = os.path.join(target, "_cleaned")
    cleaned = {"orders": src.orders, "customers": src.customers, "staff": src.staff}
    paths = write_tables(cleaned, staged)
    for name, path in paths.items():
        src._cache[name] = src.spark.read.parquet(path)
    return write_tables(warehouse_tables(src, version), target)


def build_warehouse(spark: SparkSession, root: str, target: str, version: int) -> DataFrame:
    """Write the warehouse of the sources in ``root``; one row count per table."""
    return table_counts(spark, write_warehouse(SalesSources(spark, root), target, version))


def sales_warehouse_v1_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the snowflaked warehouse (17 tables); one row count per table."""
    return build_warehouse(spark, root, stable_path(spark, "warehouse_v1", root), 1)


def sales_warehouse_v2_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the star warehouse (16 tables); one row count per table."""
    return build_warehouse(spark, root, stable_path(spark, "warehouse_v2", root), 2)


def report_customer_credit_cube(spark: SparkSession, root: str) -> DataFrame:
    """Customers by region, country and credit band, with all subtotals."""
    src = SalesSources(spark, root)
    return R.customer_credit_cube(src.customer_fact, src.raw["nation"], src.raw["region"])
