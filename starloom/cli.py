"""Run one job from the command line and show or write its result.

    python -m starloom <job> <source folder> [--out <folder>] [--show N]

The source folder holds one parquet table per source.  With ``--out`` the
result is written there as parquet; an existing folder is never replaced,
the run stops instead.  Without ``--out`` the first rows are shown.  ``python -m starloom --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from starloom.plans import (baskets, charter, checks, customer_sales, customer_value, demand, maintenance,
                            order_likelihood, report_publication, sales_jobs, staff_chain, stock_cover, team_sales,
                            warehouse_refresh)


def jobs() -> dict:
    """Every job that reads the operational sources directly, by name."""
    names = {
        sales_jobs: ["clean_customer_accounts", "clean_order_headers", "clean_staff", "order_cleaning_counts",
                     "rekey_duplicate_orders_unique", "order_time_dim", "job_time_dim", "order_type_dim",
                     "product_weighted_dim", "observed_credit_bands", "geography_flat_dim",
                     "product_price_history_dim", "sales_order_fact", "customer_credit_fact",
                     "employee_salary_fact", "weighted_warehouse_sales", "report_online_orders_cube",
                     "report_average_sales_rollup", "report_season_region_rank", "season_region_sales_end_to_end",
                     "report_high_credit_regions", "report_job_headcount_rank", "report_job_salary_rank",
                     "report_cumulative_city_salary", "report_moving_product_sales", "report_customer_credit_cube",
                     "reconcile_sales_fact", "approx_credit_limit_quartiles", "approx_online_orders_by_season",
                     "sales_warehouse_v1_build", "sales_warehouse_v2_build"],
        charter: ["charter_star_build", "charter_fuel_slice", "charter_fuel_cube_flags", "charter_fuel_cube_labelled",
                  "charter_fuel_rollup", "charter_fuel_partial_cube", "charter_fuel_partial_rollup",
                  "charter_month_rank", "charter_hours_rankings", "charter_hours_rank_by_model",
                  "charter_fuel_rank_two_ways", "charter_top_models_by_fuel", "charter_top_revenue_months",
                  "charter_cumulative_revenue", "charter_moving_avg_revenue", "charter_cumulative_fuel_two_ways"],
        checks: ["check_required_columns", "check_duplicate_keys", "check_orphan_references", "check_column_bounds",
                 "quarantine_invalid_orders"],
        maintenance: ["incremental_sales_fact_merge", "customer_accounts_upsert"],
        customer_sales: ["net_revenue_fact", "customer_retention_cohorts"],
        staff_chain: ["staff_management_chain"],
        team_sales: ["sales_by_management_team"],
        baskets: ["products_bought_together"],
        demand: ["product_demand_forecast", "demand_forecast_error"],
        customer_value: ["customer_sales_concentration", "sales_by_credit_at_order"],
        warehouse_refresh: ["refresh_sales_warehouse"],
        report_publication: ["publish_sales_reports"],
        stock_cover: ["stock_cover_by_warehouse"],
        order_likelihood: ["customers_likely_to_order", "order_likelihood_accuracy"],
    }
    return {name: getattr(module, name) for module, listed in names.items() for name in listed}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="starloom", description="Run a warehouse or report job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source", nargs="?", help="folder of source parquet tables")
    parser.add_argument("--out", help="write the result here as parquet (the folder must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.source:
        parser.error(f"unknown job {args.job!r} or missing source folder")
    from pyspark.sql import SparkSession
    from starloom.session import DEFAULT_CONF, ensure_checkpoint_dir
    builder = SparkSession.builder.appName(f"starloom-{args.job}")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    result = available[args.job](spark, args.source)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
