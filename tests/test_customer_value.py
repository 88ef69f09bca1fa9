"""Global ranks, the concentration of sales, and sales by the credit at order time."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from oracle import compare, duck_connection
from starloom.operators.global_order import rank_and_total
from starloom.plans import customer_value as value
from starloom.plans import customer_value_sql as sql
from starloom.plans.sales import customer_history


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, statement", [(value.customer_sales_concentration, sql.CUSTOMER_SALES_CONCENTRATION_SQL),
                                            (value.sales_by_credit_at_order, sql.SALES_BY_CREDIT_AT_ORDER_SQL)])
def test_matches_reference_sql(spark, data_dir, folder, job, statement):
    root = os.path.join(data_dir, folder)
    ok, message = compare(job(spark, root), duck_connection(root), statement)
    assert ok, message


@pytest.mark.parametrize("values", [[0] * 200, [5] * 90 + [3] * 90 + [1] * 20, list(range(200)), [7], []])
def test_ranks_and_totals_across_ranges(spark, values):
    random.seed(2)
    rows = list(enumerate(random.sample(values, len(values))))
    found = rank_and_total(spark.createDataFrame(rows, "id long, v long").repartition(3), "v", "id").collect()
    total, expected = 0, []
    for key, v in sorted(rows, key=lambda r: (-r[1], r[0])):
        total += v
        expected.append((key, v, 1 + sum(w > v for w in values), total))
    assert sorted(map(tuple, found)) == sorted(expected)


def test_no_window_runs_in_one_task(spark):
    plan = rank_and_total(spark.range(100).withColumn("v", F.col("id") % 3), "v", "id")._jdf.queryExecution().toString()
    assert "SinglePartition" not in plan


def test_credit_at_order_by_lookup(spark):
    # made-up customers: 1 has a third of the orders and changes often, 2 has one record, 3 none
    random.seed(3)
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)
    at = lambda n, hour: dt.datetime.combine(day(n), dt.time(hour))
    records = [(1, "x", "x", c, l, at(n, h)) for c, l, n, h in ((0, 100, 5, 1), (0, 9000, 5, 9), (1, 9000, 20, 3), (None, None, 30, 0))]
    records += [(2, "x", "x", 1, 2000, at(40, 0))]
    accounts = spark.createDataFrame(records, "customer_id long, cust_name string, cust_email string, country_id int, credit_limit int, updated_at timestamp_ntz")
    orders = [(random.choice((1, 1, 2, 3)), day(random.randrange(60)), 10) for _ in range(300)]
    nation = spark.createDataFrame([(0, "a", 0), (1, "b", 1)], "n_nationkey int, n_name string, n_regionkey int")
    region = spark.createDataFrame([(0, "R0"), (1, "R1")], "r_regionkey int, r_name string")
    expected = {}
    for customer, date, _ in orders:
        own = [r for r in records if r[0] == customer]
        known = [r for r in own if r[5].date() <= date] or own[:1]
        country, limit = (known[-1][3], known[-1][4]) if known else (None, None)
        band = "Unknown" if limit is None else "Low" if limit <= 1500 else "Med" if limit <= 3500 else "High"
        key = (f"{date:%Y%m}", "Unknown" if country is None else f"R{country}", band)
        expected[key] = expected.get(key, 0) + 1
    table = spark.createDataFrame(orders, "customer_id long, order_date date, total_price int")
    found = value.credit_at_order(table, customer_history(accounts), nation, region).collect()
    assert {tuple(r)[:3]: r.orders for r in found} == expected and all(r.total_sales == 10 * r.orders for r in found)
