"""Plan shapes the jobs rely on at scale: map-side partial aggregation before
shuffles, pruned scans and partitioned windows."""

import os

from pyspark.sql import functions as F

from starloom.operators.dedupe import first_per_key
from starloom.plans import sales_jobs
from starloom.plans.sales_jobs import SalesSources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_survivor_choice_combines_map_side(spark):
    # One key holds a third of the rows.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"),
                                     F.col("id").alias("t"))
    out = first_per_key(df, ["k"], [("t", False)])
    plan = _plan(out)
    assert "partial_min" in plan
    assert out.where("k = 0").first().t == 2997


def test_fact_scan_reads_only_the_line_columns_it_needs(spark, data_dir):
    src = SalesSources(spark, os.path.join(data_dir, "sf0.001"))
    plan = src.sales_fact._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "order_lines.parquet" in line]
    assert scans and all("ReadSchema: struct<order_id:bigint,product_id:bigint>" in line for line in scans)


def test_partitioned_windows_shuffle_on_their_keys(spark, data_dir):
    df = sales_jobs.report_moving_product_sales(spark, os.path.join(data_dir, "sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Window" in plan and "hashpartitioning(product_name" in plan
    assert "SinglePartition" not in plan
