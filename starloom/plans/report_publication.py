"""The management reports, built from one warehouse and published together."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.published import PublishedTables
from starloom.plans import sales_reports as R
from starloom.plans.sales_jobs import SalesSources, write_warehouse
from starloom.session import stable_path
from starloom.sources.sinks import table_counts, write_tables

#: Sources that both the warehouse and the reports read; they are copied first, so that a change during the run shows in neither.
SHARED_SOURCES = ("nation", "region", "jobs", "departments", "locations", "inventories")


def management_reports(warehouse: dict[str, DataFrame], sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight reports by name, from written warehouse tables and the sources that name their keys."""
    sales, customers, staff = (warehouse[f"{fact}_fact"] for fact in ("sales", "customer", "employee"))
    nation, region, jobs, departments, locations, inventories = (sources[name] for name in SHARED_SOURCES)
    return {
        "report_online_orders_cube": R.online_orders_cube(sales),
        "report_average_sales_rollup": R.average_sales_rollup(sales, region),
        "report_season_region_rank": R.season_region_rank(sales, region),
        "report_high_credit_regions": R.high_credit_regions(customers, nation, region),
        "report_job_headcount_rank": R.job_headcount_rank(staff, departments, jobs),
        "report_job_salary_rank": R.job_salary_rank(staff, departments, jobs),
        "report_cumulative_city_salary": R.cumulative_city_salary(staff, locations, nation),
        "report_moving_product_sales": R.moving_product_sales(sales, warehouse["product_dim"], inventories,
                                                              warehouse["warehouse_dim"]),
    }


def publish_reports(store: PublishedTables, sources: SalesSources) -> dict[str, str]:
    """Build the warehouse and its reports as the store's next version; returns report name -> path.

    Readers see the reports of the version before until all eight are written.
    """
    spark, paths = sources.spark, {}
    read = lambda written: {name: spark.read.parquet(path) for name, path in written.items()}

    def write(folder: str) -> None:
        copies = read(write_tables({name: sources.raw[name] for name in SHARED_SOURCES}, os.path.join(folder, "sources")))
        sources.raw.update(copies)
        warehouse = read(write_warehouse(sources, os.path.join(folder, "warehouse"), 1))
        paths.update(write_tables(management_reports(warehouse, copies), folder))

    store.publish(write)
    return paths


def publish_sales_reports(spark: SparkSession, root: str) -> DataFrame:
    """Publish the eight management reports as one set; one row per report with its number of rows."""
    store = PublishedTables(spark, stable_path(spark, "published_reports", root))
    counts = table_counts(spark, publish_reports(store, SalesSources(spark, root)))
    return counts.select(F.col("table_name").alias("report_name"), "row_count")
