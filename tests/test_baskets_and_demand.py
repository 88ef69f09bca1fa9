"""Products bought together and the demand forecast, on small made-up orders and the tables."""

import datetime as dt
import os
import random
from collections import Counter
from itertools import permutations

import pytest

from oracle import compare, duck_connection
from starloom.operators import joins
from starloom.plans import baskets, demand
from starloom.plans.baskets_sql import PRODUCTS_BOUGHT_TOGETHER_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bought_together_matches_reference_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    ok, message = compare(baskets.products_bought_together(spark, root), duck_connection(root), PRODUCTS_BOUGHT_TOGETHER_SQL)
    assert ok, message


def test_orders_of_many_products_are_paired_completely(spark):
    random.seed(1)
    orders = {1: range(60), 2: range(0, 60, 7), 3: [5], 4: [1, 2], 5: []}
    rows = spark.createDataFrame([(o, p) for o, own in orders.items() for p in own], "order_id long, product_id long")
    found = {tuple(r)[:2]: r.orders_together for r in baskets.orders_together(rows, block=8).collect()}
    assert found == Counter(pair for own in orders.values() for pair in permutations(own, 2))


def test_products_of_many_orders_are_paired_in_many_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    rows = spark.range(3000).selectExpr("id div 3 AS order_id", "id % 3 AS product_id")
    together = baskets.orders_together(rows)
    together.explain()
    assert "order_id" in (dealt := next(x for x in capsys.readouterr().out.splitlines() if "REPARTITION_BY_NUM" in x)) and ", 30)" in dealt
    assert {tuple(r) for r in together.collect()} == {(*pair, 1000) for pair in permutations(range(3), 2)}


def test_products_are_moved_to_their_order_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    rows = spark.createDataFrame([(None, 1), (None, 2), *((o, p) for o in range(100) for p in (o % 3, 3, 4))],
                                 "order_id long, product_id long").checkpoint()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        together = baskets.orders_together(rows)
        found = {tuple(r)[:2]: r.orders_together for r in together.collect()}
        plan = together._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(order_id" in line and "Reused" not in line]
    assert len(moved) == 1
    assert found == Counter(pair for o in range(100) for pair in permutations((o % 3, 3, 4), 2))


def test_top_partners_shares_and_ties(spark):
    # orders 1-4; product 9 is unknown
    lines = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2), (4, 9), (4, 1)],
                                  "order_id long, product_id long")
    products = spark.createDataFrame([(1,), (2,), (3,), (4,)], "product_id long")
    found = [tuple(r) for r in baskets.bought_together(lines, products, most=1).orderBy("product_id").collect()]
    assert found == [(1, 1, 2, 2, 0.5, 1.0), (2, 1, 1, 2, 1.0, 1.0), (3, 1, 1, 2, 1.0, 1.0)]


def test_monthly_demand_counts_latest_orders_and_single_lines(spark):
    at = dt.datetime(2020, 1, 1)
    orders = spark.createDataFrame([(1, dt.date(2020, 1, 5), at), (1, dt.date(2020, 2, 5), at + dt.timedelta(1)),
                                    (2, dt.date(2020, 2, 9), at)], "order_id long, order_date date, entered_at timestamp_ntz")
    lines = spark.createDataFrame([(1, 1, 7, 2), (1, 1, 7, 2), (1, 2, 7, 3), (2, 1, 7, -1), (2, 2, 8, 5), (3, 1, 7, 9)],
                                  "order_id long, line_item_id int, product_id long, quantity int")
    found = demand.monthly_demand(orders, lines, spark.createDataFrame([(7,)], "product_id long"))
    assert [tuple(r) for r in found.collect()] == [(7, 2020 * 12 + 1, 4)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_is_no_worse_than_the_plain_one(spark, data_dir, folder):
    error = demand.demand_forecast_error(spark, os.path.join(data_dir, folder)).first()
    assert 0 < error.forecast_error <= error.plain_error


def test_later_orders_change_no_forecast(spark):
    first = 2023 * 12
    rows = [(p, month, (p * month) % 9) for p in (1, 2) for month in range(first - 70, first + 12, p)]
    table = lambda keep: spark.createDataFrame([r for r in rows if keep(r[1])] or [(1, 0, 0)], "product_id long, month int, quantity long")
    predict = lambda history: sorted(map(tuple, demand.forecasts(history, first).collect()))
    whole, past = table(lambda month: True), table(lambda month: month < first)
    assert predict(whole) == predict(past) and len(predict(whole)) == 24
    assert demand.best_way(whole, first) == demand.best_way(past, first)
    assert all(value >= 0 for row in predict(whole) for value in row[2:])
